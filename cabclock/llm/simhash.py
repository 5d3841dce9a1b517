"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if some *variant* is within
``r // 2`` bits of one and ``ceil(r / 2)`` bits of the other. Each distinct fingerprint therefore
emits all variants within half the radius, and fingerprints are matched on equal variants.

A radius of 3 produces 2,081 variants, which would be larger than the document itself. They are
therefore shuffled by bit prefix in compressed form: one row represents all variants of a
fingerprint with the same prefix, and the receiving task expands them. A skewed prefix would
overload that task, so its variants are expanded before the shuffle and partitioned by their full
value, which at most 2,081 distinct fingerprints can share.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabclock.llm import arrays
from cabclock.llm.workers import Columns, map_batches, map_groups, with_text_columns
from cabclock.operators.components import component_roots
from cabclock.operators.joins import join_lookup, broadcast_if_small
from cabclock.sources.scratch import materialize, materialize_with_metrics

_SEED = 42
_MIN_PREFIX_BITS = 10
_VARIANT_BUNDLE_SCHEMA = (
    "bucket long, flipped long, flips_left tinyint, fingerprint long, node long"
)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def with_fingerprint(
    docs: DataFrame, shingle_words: int = 3, text: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` column containing the 64-bit SimHash as a signed long.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is 1 if it is set in the XXH64 of
    more than half of the shingles, including duplicates. A text shorter than one shingle is treated
    as a single shingle, and a text with no words has fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_text_columns(docs, text, compute, "fingerprint long")


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the minimum ``doc_id`` in the connected component, so components with the
    same minimum id are merged. A row with a null id is grouped with the rows that have an identical
    fingerprint; if none of them has an id, its ``component_id`` is null.
    """
    fingerprints = with_fingerprint(docs.select("doc_id", text), shingle_words, text)
    return group_fingerprints(
        materialize(fingerprints.select("doc_id", "fingerprint")), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, text: str = "text"
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each near-duplicate group, with all its columns.

    If several rows share that id, only one is kept. Rows with a null id are dropped.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance, text)
    canonical_fingerprint = F.when(
        F.col("doc_id") == F.col("component_id"), F.col("fingerprint")
    )
    id_stats = groups.groupBy("doc_id").agg(
        F.min(canonical_fingerprint).alias("keep"), F.count("*").alias("rows")
    )
    # Most ids map to a single row that is kept. Join only the rest to avoid shuffling the texts.
    flagged_ids, (flagged_count, duplicate_id_count) = materialize_with_metrics(
        id_stats.where(F.isnull("keep") | (F.col("rows") > 1)),
        F.count("*"),
        F.count("keep"),
    )
    docs_with_id = docs.where(F.col("doc_id").isNotNull())
    deduplicated = docs_with_id.join(
        broadcast_if_small(flagged_ids, flagged_count), "doc_id", "left_anti"
    )
    if duplicate_id_count:
        packed_docs = docs.select(
            "doc_id", F.col(text).alias("text"), F.struct("*").alias("row")
        )
        duplicate_id_rows = packed_docs.join(
            broadcast_if_small(flagged_ids.dropna(), duplicate_id_count), "doc_id"
        )
        canonical_rows = with_fingerprint(duplicate_id_rows, shingle_words).where(
            "fingerprint = keep"
        )
        deduplicated = deduplicated.unionByName(
            canonical_rows.dropDuplicates(["doc_id"]).select("row.*")
        )
    return deduplicated.to(docs.schema)


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, variants_per_task: int = 4_000_000
) -> DataFrame:
    """Group a materialized ``doc_id``/``fingerprint`` table as in ``group_near_duplicates``."""
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    nodes = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").cast("long").alias("node"), F.count("*").alias("copies")
    )
    is_duplicate = F.col("copies") > 1
    nodes, (node_count, duplicate_count) = materialize_with_metrics(
        nodes.where(F.col("node").isNotNull()), F.count("*"), F.count_if(is_duplicate)
    )
    balls = _Balls.for_count(node_count, max_distance, variants_per_task)
    # Repartition: an input split holds so many fingerprints that their bundles would overload a task.
    num_partitions = 4 * node_count * balls.bundles_each // variants_per_task + 1
    repartitioned = nodes.repartition(num_partitions, "fingerprint")
    roots = component_roots(_build_edges(repartitioned, balls, variants_per_task))

    duplicates = nodes.where(is_duplicate).select("fingerprint", "node")
    joined = join_lookup(
        fingerprints, duplicates, ["fingerprint"], "left", duplicate_count
    )
    joined = joined.withColumn("node", F.coalesce("node", "doc_id"))
    joined = join_lookup(joined, roots, ["node"], "left", roots.count())
    return joined.select(
        "doc_id", "fingerprint", F.coalesce("root", "node").alias("component_id")
    )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fingerprint), 16, "0"))


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    hashes, offsets = _hash_shingles(texts, shingle_words)
    bin_offsets = 256 * arrays.row_indices(offsets)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        .reshape(-1, 256)
        .astype(float)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > np.diff(offsets)[:, None]
    return [np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()]


def _hash_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and row offsets, slicing shingles from one space-delimited buffer."""
    words, word_offsets = arrays.split_words(pc.ascii_lower(texts))
    empty = pa.scalar("", words.type)
    space = pa.scalar(" ", words.type)
    data, word_starts = arrays.to_utf8_buffers(
        pc.binary_join_element_wise(words, empty, space)
    )
    word_counts = np.diff(word_offsets)
    offsets = arrays.lengths_to_offsets(
        np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    )
    row_idx = arrays.row_indices(offsets)
    start_word = np.arange(offsets[-1]) + (word_offsets - offsets)[row_idx]
    end_word = np.minimum(start_word + size, word_offsets[1:][row_idx])
    buffer = data.tobytes()
    spans = zip(
        memoryview(word_starts[start_word]), memoryview(word_starts[end_word] - 1)
    )
    hashes = (xxh64_intdigest(buffer[start:end], _SEED) for start, end in spans)
    return np.fromiter(hashes, "<u8", len(start_word)), offsets


def _build_edges(
    nodes: DataFrame, balls: "_Balls", variants_per_task: int
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as the full near-duplicate graph."""
    prefix = F.shiftrightunsigned("fingerprint", balls.suffix_bits)
    prefix_counts = (
        nodes.groupBy(prefix.alias("prefix")).count().select("*", balls.prefix_flips())
    )
    bucket_loads = prefix_counts.groupBy(
        F.col("prefix").bitwiseXOR(F.col("flipped")).alias("bucket")
    ).agg(F.sum(F.col("count") * F.col("variants")).alias("load"))
    skewed, (skewed_count, skewed_load) = materialize_with_metrics(
        bucket_loads.where(F.col("load") > variants_per_task),
        F.count("*"),
        F.sum("load"),
    )
    prefix_mask = F.shiftleft("flipped", balls.suffix_bits)
    bundles = nodes.select("fingerprint", "node", balls.prefix_flips()).select(
        prefix.bitwiseXOR(F.col("flipped")).alias("bucket"),
        prefix_mask.alias("flipped"),
        "flips_left",
        "fingerprint",
        "node",
    )
    if skewed_count:
        skewed = broadcast_if_small(skewed, skewed_count)
        # A pre-expanded variant uses about 16 times the memory of one generated within the task.
        buckets = math.ceil(16 * skewed_load / variants_per_task)
        expand = partial(balls.spell_out, buckets=buckets)
        expanded = map_batches(
            bundles.join(skewed, "bucket", "left_semi"), expand, _VARIANT_BUNDLE_SCHEMA
        )
        bundles = bundles.join(skewed, "bucket", "left_anti").unionByName(expanded)
    return map_groups(bundles, ["bucket"], balls.meet, "a long, b long")


@dataclass(frozen=True)
class _Balls:
    """Hamming balls around fingerprints, with their variants compressed into *bundles*.

    A bundle represents the variants obtained by XORing its fingerprint with ``flipped`` and then
    flipping up to ``flips_left`` of the lowest ``suffix_bits`` bits.
    """

    max_distance: int
    suffix_bits: int

    @classmethod
    def for_count(
        cls, num_fingerprints: int, max_distance: int, variants_per_task: int
    ) -> "_Balls":
        """Choose the prefix length so that an average bucket uses a quarter of a task's capacity."""
        num_variants = num_fingerprints * _hamming_ball_size(
            64, (max_distance + 1) // 2
        )
        prefix_bits = max(
            _MIN_PREFIX_BITS, (4 * num_variants // variants_per_task).bit_length()
        )
        return cls(max_distance, 64 - prefix_bits)

    @property
    def radius(self) -> int:
        return (self.max_distance + 1) // 2

    @property
    def bundles_each(self) -> int:
        return _hamming_ball_size(64 - self.suffix_bits, self.radius)

    def prefix_flips(self) -> Column:
        """Generate one row per prefix flip mask, with its number of ``variants``."""
        struct_literals = [
            f"({mask}L, {flips_left}Y, {_hamming_ball_size(self.suffix_bits, flips_left)}L)"
            for flips_left in range(self.radius + 1)
            for mask in _flip_masks(64 - self.suffix_bits, self.radius - flips_left)
        ]
        fields = "flipped: long, flips_left: tinyint, variants: long"
        return F.inline(
            F.expr(f"array({', '.join(struct_literals)})").cast(
                f"array<struct<{fields}>>"
            )
        )

    def spell_out(self, bundles: pa.RecordBatch, buckets: int) -> Iterator[Columns]:
        """Expand bundles to one row per variant, hashed into ``buckets`` negative bucket ids."""
        chunk_size = max(
            1, 500_000 // _hamming_ball_size(self.suffix_bits, self.radius)
        )
        for start in range(0, len(bundles), chunk_size):
            chunk = bundles.slice(start, chunk_size)
            fingerprints = chunk["fingerprint"].to_numpy()
            nodes = chunk["node"].to_numpy()
            for rows, variants in self._variants(chunk, self.radius):
                rows = np.repeat(rows, variants.shape[1])
                variants = variants.ravel()
                bucket = -1 - _hash_to_slots(variants, 48) % buckets
                no_flips = np.zeros(len(rows), np.int8)
                yield bucket, variants ^ fingerprints[rows], no_flips, fingerprints[
                    rows
                ], nodes[rows]

    def meet(self, bundles: pa.Table) -> Columns:
        """Return a spanning forest of the verified pairs that collide in one bucket.

        A fingerprint within ``max_distance // 2`` bits of a variant is a near duplicate of every
        fingerprint that emits it, so each is linked to one such representative instead of pairwise.
        """
        fingerprints = bundles["fingerprint"].to_numpy()
        nodes = bundles["node"].to_numpy()
        inner_variants = list(self._variants(bundles, self.max_distance // 2))
        keys, first_idx = np.unique(
            np.concatenate([v.ravel() for _, v in inner_variants]), return_index=True
        )
        representatives = np.concatenate(
            [np.repeat(rows, v.shape[1]) for rows, v in inner_variants]
        )[first_idx]
        filter_bits = len(keys).bit_length() + 5
        bloom_filter = np.zeros(1 << filter_bits, bool)
        bloom_filter[_hash_to_slots(keys, filter_bits)] = True

        pairs = []
        for rows, variants in self._variants(bundles, self.radius):
            hits = np.flatnonzero(
                bloom_filter[_hash_to_slots(variants.ravel(), filter_bits)]
            )
            candidates = variants.ravel()[hits]
            key_idx = np.searchsorted(keys, candidates).clip(max=len(keys) - 1)
            is_match = keys[key_idx] == candidates
            pairs.append(
                rows[hits[is_match] // variants.shape[1]] * len(fingerprints)
                + representatives[key_idx[is_match]]
            )
        a, b = np.divmod(np.unique(np.concatenate(pairs)), len(fingerprints))
        distance = np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
        is_edge = (distance > 0) & (distance <= self.max_distance)
        node_ids, endpoints = np.unique(
            np.stack([nodes[a[is_edge]], nodes[b[is_edge]]]), return_inverse=True
        )
        roots = node_ids[
            arrays.label_components(*endpoints.reshape(2, -1), len(node_ids))
        ]
        return node_ids[node_ids != roots], roots[node_ids != roots]

    def _variants(
        self, bundles, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bundle indices and, for each bundle, a row of its variants within ``radius`` bits."""
        flipped = bundles["flipped"].to_numpy()
        base_variants = bundles["fingerprint"].to_numpy() ^ flipped
        flips_used = np.bitwise_count(flipped.view(np.uint64)).astype(np.int8)
        max_flips = np.minimum(bundles["flips_left"].to_numpy(), radius - flips_used)
        for flips in range(radius + 1):
            rows = np.flatnonzero(max_flips >= flips)
            yield rows, base_variants[rows, None] ^ _flip_masks(self.suffix_bits, flips)


@cache
def _flip_masks(bits: int, flips: int) -> np.ndarray:
    """Return all masks of width ``bits`` with exactly ``flips`` bits set."""
    bit_combinations = combinations([1 << bit for bit in range(bits)], flips)
    return np.array([sum(combination) for combination in bit_combinations], np.int64)


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(math.comb(bits, flips) for flips in range(radius + 1))


def _hash_to_slots(values: np.ndarray, bits: int) -> np.ndarray:
    return (
        values.view(np.uint64) * arrays.GOLDEN_RATIO_64 >> np.uint64(64 - bits)
    ).view(np.int64)
