"""A SentencePiece vocabulary as a lattice: the pieces ending at each position, and transitions.

Byte-pair encoding appears to need the whole text, but a piece sequence is the encoding of its text
if and only if each adjacent pair re-encodes to the same two pieces (van Antwerpen and Neubeck,
"So many tokens, so little time", 2024). This allows left-to-right dynamic programming.
"""

import math
import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from cabclock.llm import arrays

# SentencePiece encodes a space as this character, and treats this character as a space.
_SPACE_MARK = "\u2581"
_NORMALISATION_PROBE = " A  \ufb01\t"
_MAX_REMEMBERED = 1_000_000
_COMPARED_CHARS = 24


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a vocabulary file's bytes, so executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


class Piece(NamedTuple):
    """A vocabulary piece, or an out-of-vocabulary character with its byte fallback ``ids``."""

    text: str
    length: int
    ids: tuple[int, ...]
    # Score for appending this piece, keyed by the previous piece's text; -inf if invalid.
    score_after: dict[str, float]


class _MemoDict(dict):
    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key):
        value = self[key] = self._compute(key)
        return value


class PieceModel:
    """A lossless BPE or unigram model, with byte fallback and no normalisation.

    ``steps[suffix + char]`` returns the next *suffix*, the longest suffix of the text that is a
    proper prefix of a piece, and the pieces ending at this character, longest first. The initial
    suffix is empty. User-defined symbols are treated like other pieces.
    """

    def __init__(self, model_bytes: bytes) -> None:
        model = SentencePieceProcessor(model_proto=model_bytes)
        pieces = model.id_to_piece(list(range(len(model))))
        self._byte_ids = [
            piece_id for piece_id in range(len(model)) if model.is_byte(piece_id)
        ]
        self._ids = {
            piece.replace(_SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(pieces)
            if not (
                model.is_byte(piece_id)
                or model.is_control(piece_id)
                or model.is_unknown(piece_id)
            )
        }
        expected = f" {_NORMALISATION_PROBE}".replace(" ", _SPACE_MARK)
        if (
            model.normalize(_NORMALISATION_PROBE) != expected
            or len(self._byte_ids) != 256
        ):
            raise ValueError(
                "The model must have byte fallback and only add a leading space"
            )
        if any(" " in text.lstrip(" ") for text in self._ids):
            raise ValueError("No piece may reach from one word into the next")

        self._scores = {
            text: model.get_score(piece_id) for text, piece_id in self._ids.items()
        }
        # BPE models store merge ranks, whereas unigram models store log probabilities.
        self.is_bpe = all(score.is_integer() for score in self._scores.values())
        self.max_piece_length = max(map(len, self._ids))
        self._beginnings = {
            text[:end] for text in self._ids for end in range(len(text))
        }
        bytes_by_id = {piece_id: text.encode() for text, piece_id in self._ids.items()}
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        self.spellings = pa.array(
            [bytes_by_id.get(piece_id, b"") for piece_id in range(len(model))]
        )
        self.steps = _MemoDict(self._step)
        self._pieces = _MemoDict(self._piece)
        self._remembered = 0

    @staticmethod
    @lru_cache(maxsize=1)
    def load(model_bytes: bytes) -> "PieceModel":
        return PieceModel(model_bytes)

    def _step(self, text: str) -> tuple[str, tuple[Piece, ...]]:
        self._make_room()
        suffixes = [text[start:] for start in range(len(text) + 1)]
        next_suffix = next(s for s in suffixes if s in self._beginnings)
        return next_suffix, tuple(
            self._pieces[s] for s in suffixes if s in self._ids or len(s) == 1
        )

    def _piece(self, text: str) -> Piece:
        in_vocab = text in self._ids
        ids = (
            [self._ids[text]]
            if in_vocab
            else [self._byte_ids[byte] for byte in text.encode()]
        )
        return Piece(
            text, len(text), tuple(ids), _MemoDict(partial(self._transition, text))
        )

    def _transition(self, text: str, before: str) -> float:
        self._make_room()
        if not self.is_bpe:
            return self._scores.get(text, 0.0)
        return (
            0.0
            if self._merged(before + text) in ([before, text], [text])
            else -math.inf
        )

    def _merged(self, text: str) -> list[str]:
        """Apply standard BPE merges. Only called on the concatenated text of two pieces."""
        get_score, no_merge = self._scores.get, -math.inf
        symbols = list(text)
        merge_scores = [
            get_score(text[i : i + 2], no_merge) for i in range(len(text) - 1)
        ]
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i > 0:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], no_merge)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], no_merge)
        return symbols

    def _make_room(self) -> None:
        self._remembered += 1
        if self._remembered > _MAX_REMEMBERED:
            self.steps.clear()
            self._pieces.clear()
            self._remembered = 0


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Apply the model's space handling and split before each run of spaces.

    No piece crosses these boundaries.
    """
    texts = pc.replace_substring(texts, _SPACE_MARK, " ")
    texts = pc.if_else(
        pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
    )
    data, offsets = arrays.to_utf8_buffers(texts)
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[1:-1] &= data[:-1] != ord(" ")
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return arrays.to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, offsets
    )


def map_in_trie_order(
    words: pa.Array, func: Callable[[Iterator[tuple[str, int]]], pa.ListArray]
) -> pa.ListArray:
    """Apply a left-to-right algorithm to sorted words, so it can reuse work on common prefixes.

    ``func`` receives each word with the length of a prefix it shares with the previous word. Its
    results are returned in the original order of ``words``.
    """
    sort_indices = pc.sort_indices(words)
    return func(_with_common_prefix_lengths(words.take(sort_indices))).take(
        np.argsort(sort_indices)
    )


def _with_common_prefix_lengths(
    words: pa.Array, step: int = 20_000
) -> Iterator[tuple[str, int]]:
    for start in range(0, len(words), step):
        batch = words[start : start + step].to_pylist()
        chars = (
            np.array(batch, f"U{_COMPARED_CHARS}")
            .view(np.uint32)
            .reshape(len(batch), -1)
        )
        mismatches = (chars[1:] != chars[:-1]) | (chars[1:] == 0)
        mismatches[:, -1] = True
        yield from zip(batch, [0, *mismatches.argmax(axis=1).tolist()])
