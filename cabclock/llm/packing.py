"""Pack tokenised documents into as few training sequences as possible, cutting none needlessly.

Pieces are dealt at random into shards of bounded size, so that each shard has the corpus's mix of
lengths, and each shard is solved by ``bin_completion``. Sharding costs at most the rounding up of
each shard to whole sequences, about one sequence in ten thousand.
"""

import math
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabclock.llm import arrays, bin_completion
from cabclock.llm.piece_model import broadcast_file
from cabclock.llm.workers import Columns, map_batches, map_groups, clean_text_column
from cabclock.sources.scratch import materialize_with_metrics

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# A piece's serial number and its place, under the only names that no caller's column can have.
_PLACEMENT_SCHEMA = "sequence_id long, offset struct<sequence_id: long, offset: long>"
_ID_BYTES = 4
_WORDS_PER_CALL = 200
_SEPARATOR = "\x01"
_SPACING_PROBE = " of the  year,\n\tit's 42 \r\n"


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    text: str = "text",
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and cut what exceeds ``max_tokens`` into full pieces.

    A piece has ``doc_id``, its number ``piece`` from 0, its ``start`` in the document, its
    ``length``, and its ``ids`` as little-endian unsigned 32-bit integers. A null or empty text is
    the end id alone. Rows with null or repeated ids are cut like any other. ``tokenizer_path`` is
    a file of the ``tokenizers`` library.
    """
    content = broadcast_file(docs.sparkSession, tokenizer_path)
    known_words = arrays.WordCache(
        lambda words: _encode_words(_load_tokenizer(content.value), words)
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        tokenizer = _load_tokenizer(content.value)
        if _ignores_spacing(tokenizer):
            return known_words.concatenated(*arrays.split_words(texts))
        return arrays.to_ragged(_encode_each(tokenizer, texts.to_pylist()))

    def cut(batch: pa.RecordBatch) -> Iterator[Columns]:
        for part in arrays.iter_batch_slices(batch, 8 * arrays.MEGABYTE):
            ids, offsets = encode(part["text"])
            ids = np.insert(ids.astype("<u4"), offsets[1:], end_id)
            sizes = np.diff(offsets) + 1
            first_piece = arrays.lengths_to_offsets(-(-sizes // max_tokens))
            row = arrays.row_indices(first_piece)
            piece = np.arange(len(row)) - first_piece[row]
            length = np.minimum(sizes[row] - piece * max_tokens, max_tokens)
            packed = arrays.to_binary_array(
                ids, _ID_BYTES * arrays.lengths_to_offsets(length)
            )
            yield part["doc_id"].take(row), piece, piece * max_tokens, length, packed

    docs = docs.select(
        F.col("doc_id").cast("long"), clean_text_column(text).alias("text")
    )
    return map_batches(docs, cut, _CHUNK_SCHEMA)


def pack_chunks(
    pieces: DataFrame,
    max_tokens: int,
    shard_pieces: int = 20_000,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Add ``sequence_id`` and the gapless ``offset`` in that sequence to rows with a ``length``.

    Every row is placed exactly once, with all its columns; columns with those two names are
    replaced. A length that is null or outside 1 to ``max_tokens`` raises a ``ValueError``.
    ``steps_per_piece`` bounds the search in each shard, which then keeps the best packing so far.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length")
    # Each piece starts in a sequence of its own. The numbers are fixed by writing them down.
    alone = {
        "sequence_id": F.monotonically_increasing_id(),
        "offset": F.lit(0).cast("long"),
    }
    pieces, (short_count, unfit_count) = materialize_with_metrics(
        pieces.withColumns(alone),
        F.count_if(length < max_tokens),
        F.count_if(length.isNull() | ~length.between(1, max_tokens)),
    )
    if unfit_count:
        raise ValueError(
            f"{unfit_count} pieces have no length between 1 and {max_tokens}"
        )

    shard_count = max(1, math.ceil(short_count / shard_pieces))
    short = pieces.where(length < max_tokens)
    shard = F.pmod(F.xxhash64("sequence_id"), F.lit(shard_count))
    dealt = short.select(
        shard.alias("shard"), F.col("sequence_id").alias("serial"), length
    )
    solve = partial(_pack_shard, capacity=max_tokens, steps_per_piece=steps_per_piece)
    places = map_groups(dealt, ["shard"], solve, _PLACEMENT_SCHEMA)
    placed = short.drop("offset").join(places, "sequence_id")
    placed = placed.withColumns({name: F.col("offset")[name] for name in alone})
    return pieces.where(length == max_tokens).unionByName(placed)


def assemble_sequences(placed: DataFrame) -> DataFrame:
    """Per ``sequence_id``: its ``ids``, and the ``doc_ids`` and ``offsets`` of its pieces."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "parts.ids", F.lit(b""), lambda ids, more: F.concat(ids, more)
        ).alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _pack_shard(shard: pa.Table, capacity: int, steps_per_piece: int) -> Columns:
    """A sequence takes the serial number of its first piece. The order of rows has no effect."""
    shard = shard.sort_by([("length", "ascending"), ("serial", "ascending")])
    bins = bin_completion.pack(
        shard["length"].to_pylist(), capacity, steps_per_piece * len(shard)
    )
    lengths = np.concatenate(bins)
    serials = np.empty(len(shard), np.int64)
    serials[np.argsort(lengths, kind="stable")] = shard["serial"].to_numpy()
    bin_offsets = arrays.lengths_to_offsets([len(filling) for filling in bins])
    first = bin_offsets[arrays.row_indices(bin_offsets)]
    starts = arrays.lengths_to_offsets(lengths)[:-1]
    place = [serials[first], starts - starts[first]]
    return serials, pa.StructArray.from_arrays(place, ["sequence_id", "offset"])


@lru_cache(maxsize=1)
def _load_tokenizer(content: bytes) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # A task has one core.
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _ignores_spacing(tokenizer: Tokenizer) -> bool:
    """Whether white space only separates words, so that each distinct word is encoded once."""
    whole = _encode_each(tokenizer, [_SPACING_PROBE])
    return whole.flatten().equals(
        _encode_each(tokenizer, _SPACING_PROBE.split()).flatten()
    )


def _encode_each(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    """A call costs more than a word, so words go in together with a separator word after each."""
    separator = _encode_each(tokenizer, [_SEPARATOR])[0].as_py()
    parts = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        group = words[start : start + _WORDS_PER_CALL].to_pylist()
        ids, _ = arrays.to_ragged(
            _encode_each(tokenizer, [f" {_SEPARATOR} ".join([*group, ""])])
        )
        ends = np.flatnonzero(ids == separator[0]) if len(separator) == 1 else []
        if len(ends) == len(group):
            offsets = np.append(0, ends - np.arange(len(ends)))
            parts.append(arrays.to_list_array(np.delete(ids, ends), offsets))
        else:
            parts.append(_encode_each(tokenizer, group))
    return pa.concat_arrays(parts)
