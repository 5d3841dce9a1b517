"""SentencePiece encoding with streaming Viterbi, and decoding.

The best path through the piece lattice is found left to right. With a unigram model, a transition
adds the piece's log probability. With a BPE model, a transition is either valid or invalid, and the
only valid path is the byte-pair encoding. In both cases the ids match SentencePiece's.
"""

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabclock.llm import arrays
from cabclock.llm.piece_model import (
    PieceModel,
    broadcast_file,
    map_in_trie_order,
    pretokenize,
)
from cabclock.llm.workers import Columns, with_computed_columns, with_text_columns

_START_CELL = ("", 0.0, "", ())


def with_piece_ids(
    docs: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Add token ``ids``, without BOS or EOS, and ``lossless``: whether they round-trip to the text.

    Null or empty text has no ids. The only lossy case is U+2581, which decodes to a space.
    """
    model_bc = broadcast_file(docs.sparkSession, model_path)
    PieceModel.load(
        model_bc.value
    )  # Fail fast on the driver if the model is unsupported.

    def encode_words(words: pa.Array) -> pa.ListArray:
        return map_in_trie_order(
            words, StreamingViterbi(PieceModel.load(model_bc.value)).encode_each
        )

    word_cache = arrays.WordCache(encode_words)

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets = word_cache.concatenated(*pretokenize(texts))
        decoded = _decode(PieceModel.load(model_bc.value), ids, offsets)
        return arrays.to_list_array(ids, offsets), pc.equal(decoded, texts)

    schema = "ids array<int>, lossless boolean"
    return with_text_columns(docs, text_col, encode_batch, schema, 8 * arrays.MEGABYTE)


def with_decoded_text(
    df: DataFrame, model_path: str, ids_col: str = "ids"
) -> DataFrame:
    """Add ``decoded``, the text decoded from an array of token ids.

    A null array decodes to an empty string. Null, control, unknown and out-of-vocabulary ids are
    skipped. Byte ids that form invalid UTF-8 decode to U+FFFD.
    """
    model_bc = broadcast_file(df.sparkSession, model_path)

    def decode_batch(id_lists: pa.Array) -> Iterator[Columns]:
        yield [_decode(PieceModel.load(model_bc.value), *arrays.to_ragged(id_lists))]

    non_null_ids = F.coalesce(
        F.array_compact(F.col(ids_col).cast("array<long>")), F.array()
    )
    return with_computed_columns(df, non_null_ids, decode_batch, "decoded string")


class StreamingViterbi:
    """Encodes a character stream, buffering only the cells whose path is still undecided.

    A later piece can start no earlier than the partially matched suffix, which is shorter than the
    longest piece. Only paths ending in that window survive. Once their backpointers converge on
    one boundary, everything before it is final: its ids are committed and its cells dropped.
    """

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        # One cell per boundary: its suffix, plus the best path's score, last piece and last ids.
        self._cells = [_START_CELL]

    @property
    def pending(self) -> int:
        """The number of characters whose ids are not yet committed."""
        return len(self._cells) - 1

    def feed(self, chars: str) -> list[int]:
        """Consume more characters and return the newly committed ids."""
        ids = []
        window_size = self._model.max_piece_length
        for start in range(0, len(chars), window_size):
            self._extend(chars[start : start + window_size])
            boundary = self._convergence()
            ids += self._path_to(boundary)
            del self._cells[:boundary]
        return ids

    def finish(self) -> list[int]:
        """End the stream, reset the encoder and return the best path's remaining ids."""
        ids = self._path_to(self.pending)
        self._cells[:] = [_START_CELL]
        return ids

    def encode_each(self, words: Iterator[tuple[str, int]]) -> pa.ListArray:
        """Encode words separately, given each one's common prefix length with the previous word.

        All paths converge at the end of a word. A word of up to two windows is committed there,
        and the next word reuses the cells of their common prefix.
        """
        cells = self._cells
        max_buffered_chars = 2 * self._model.max_piece_length
        values, offsets = array("i"), [0]
        for word, prefix_length in words:
            del cells[prefix_length + 1 :]
            remainder = word[len(cells) - 1 :]
            if len(word) <= max_buffered_chars:
                self._extend(remainder)
                values.extend(self._path_to(len(word)))
            else:
                values.extend(self.feed(remainder) + self.finish())
            offsets.append(len(values))
        return arrays.to_list_array(values, offsets)

    def _extend(self, chars: str) -> None:
        cells = self._cells
        steps = self._model.steps
        is_bpe = self._model.is_bpe
        suffix = cells[-1][0]
        for char in chars:
            suffix, pieces = steps[suffix + char]
            best_score = -math.inf
            for piece, length, ids, transition_scores in pieces:
                _, score, prev_piece, _ = cells[-length]
                score += transition_scores[prev_piece]
                if score > best_score:
                    best_score = score
                    best_cell = (suffix, score, piece, ids)
                    if is_bpe:
                        break
            cells.append(best_cell)

    def _convergence(self) -> int:
        """Return the last boundary shared by all surviving paths."""
        cells = self._cells
        frontier = set(range(self.pending - len(cells[-1][0]), len(cells)))
        while len(frontier) > 1:
            frontier.remove(latest := max(frontier))
            frontier.add(latest - len(cells[latest][2]))
        return frontier.pop()

    def _path_to(self, boundary: int) -> list[int]:
        cells, path = self._cells, []
        while boundary:
            _, _, piece, ids = cells[boundary]
            path[:0] = ids
            boundary -= len(piece)
        return path


def _decode(model: PieceModel, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    is_oov = (ids < 0) | (ids >= len(model.spellings))
    data, byte_offsets = arrays.to_utf8_buffers(
        model.spellings.take(pa.array(ids, mask=is_oov)).fill_null(b"")
    )
    byte_strings = arrays.to_binary_array(data, byte_offsets[offsets]).to_pylist()
    return pa.array(
        [text.removeprefix(b" ").decode(errors="replace") for text in byte_strings]
    )
