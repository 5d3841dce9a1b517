"""Near-duplicate embedding detection using cross-polytope LSH and cosine similarity verification.

A pair is a candidate if one vector probes the other's primary bucket. Pairs are never materialized
as rows. Each task computes a bucket's similarity matrix and returns, per vector, its link count and
one spanning forest edge. Three optimizations avoid quadratic blowup on large duplicate groups:

- Exact duplicates are collapsed into one weighted vector.
- Vectors within half the threshold angle of a dense region's centroid form a *core*. By the
  triangle inequality they are all linked, so they are counted and only compared with vectors
  outside their core.
- The rest of a large bucket is split into blocks. Each block pair (a *tile*) is a separate task.

Vectors are shuffled at their input precision and upcast only for comparison.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from cabclock.llm import arrays
from cabclock.llm.cross_polytope import CrossPolytopeHash
from cabclock.llm.workers import Columns, map_groups, with_computed_columns
from cabclock.operators.components import component_roots
from cabclock.operators.joins import join_lookup
from cabclock.sources.scratch import materialize, materialize_with_metrics

# Only vectors with the same label and dimensionality are compared.
_SPACE_KEYS = ["label", "dimensions"]
_BUCKET_KEYS = [*_SPACE_KEYS, "bucket"]
_MATCH_SCHEMA = "serial long, links long, a long, b long"
_DENSE_REGIONS_SCHEMA = "spots array<struct<core: int, centre: array<double>>>"

# Cores are only an optimization. Dense regions beyond this limit fall back to block comparison.
_MAX_CORES = 256
_MIN_DENSE_BUCKET_SIZE = 16


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.93,
    recall: float = 0.997,
    block_rows: int = 256,
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``(vec_id, embedding, label)`` row.

    Two vectors are linked if they are LSH candidates, share a label and have a double-precision
    cosine similarity of at least ``min_cosine``. ``component_id`` is the minimum ID in the
    connected component. Pairs at the threshold are found with probability ``recall``, and more
    similar pairs with higher probability.

    A row has no links if its ID or label is null, or if its vector is null, empty, all zeros or
    has a null or non-finite element. Vectors of different dimensionality are never linked.
    Duplicate rows link to each other, and linked vectors that share an ID share a component.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The cosine of near duplicates lies above 0 and is at most 1")
    max_label_count = embeddings.groupBy("label").count().agg(F.max("count")).first()[0]
    index = CrossPolytopeHash.tuned(max_label_count or 0, min_cosine, recall)
    rows = _with_digest(embeddings)
    distinct = rows.where(F.col("digest").isNotNull()).groupBy(
        "digest", "label", "vector"
    )
    distinct = distinct.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    hashed = with_computed_columns(
        distinct.withColumn("dimensions", F.size("vector")),
        F.col("vector"),
        partial(_assign_buckets, index=index),
        "buckets array<long>, packed_buckets binary",
    )
    vectors = materialize(hashed.withColumn("serial", F.monotonically_increasing_id()))

    core_members = _find_core_members(vectors, min_cosine)
    verify = partial(_verify_candidates, min_cosine=min_cosine, index=index)
    tiles = _tiles(
        vectors, core_members.select("serial", "core"), index.probes, block_rows
    )
    matches = map_groups(tiles, ["lot"], verify, _MATCH_SCHEMA)
    matches = materialize(matches.unionByName(core_members.drop("core")))

    link_counts = matches.groupBy("serial").agg(F.sum("links").alias("links"))
    results = (
        vectors.join(link_counts, "serial", "left")
        .join(component_roots(matches), "node", "left")
        .select(
            "digest",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("root", "node").alias("component_id"),
        )
    )
    linked = results.where(F.col("n_links") > 0)
    return join_lookup(
        rows.select("vec_id", "digest"), linked, ["digest"], "left"
    ).select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )


def _with_digest(embeddings: DataFrame) -> DataFrame:
    """Add a ``digest`` that identifies exact duplicates. It is null for invalid rows."""
    vector = F.col("embedding")
    if embeddings.schema["embedding"].dataType.elementType != FloatType():
        vector = vector.cast("array<double>")
    rows = embeddings.select(
        F.col("vec_id").cast("long"), "label", vector.alias("vector")
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("label").isNotNull()
        & F.forall("vector", lambda x: F.abs(x) < math.inf)
        & F.exists("vector", lambda x: x != 0)
    )
    digest = F.unhex(F.sha2(F.to_json(F.struct("label", "vector")), 256))
    return rows.withColumn("digest", F.when(is_valid, digest))


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize rows as doubles, scaling by the largest magnitude first to avoid overflow."""
    matrix = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_unit_vector(vectors: DataFrame) -> DataFrame:
    """Add the L2-normalized vector as ``unit``, using the same method as ``_normalize_rows``."""

    def divide_elements(values: Column, divisor: Column) -> Column:
        return F.zip_with(
            values, F.array_repeat(divisor, "dimensions"), lambda x, y: x / y
        )

    vector = F.col("vector").cast("array<double>")
    unit = F.col("unit")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    scaled = vectors.withColumn("unit", divide_elements(vector, max_abs))
    return scaled.withColumn("unit", divide_elements(unit, F.sqrt(_dot(unit, unit))))


def _assign_buckets(vectors: pa.Array, index: CrossPolytopeHash) -> Iterator[Columns]:
    lengths = vectors.value_lengths().to_numpy()
    buckets = np.empty((len(vectors), index.tables * index.probes), np.int64)
    for length in np.unique(lengths):
        mask = lengths == length
        buckets[mask] = index.buckets(_normalize_rows(_to_matrix(vectors.filter(mask))))
    yield list(buckets), [row.tobytes() for row in index.pack(buckets)]


def _find_core_members(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return each core member's in-core link count and an edge ``(a, b)`` to the minimum node."""
    # The margin prevents rounding errors from admitting a pair just below the threshold.
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    nearby = F.filter(
        "spots", lambda region: _dot(region.centre, F.col("unit")) >= half_angle_cosine
    )
    candidates = _with_unit_vector(
        vectors.join(F.broadcast(_find_dense_regions(vectors, min_cosine)), _SPACE_KEYS)
    )
    members = candidates.select(
        "serial", "node", "copies", F.explode(nearby["core"]).alias("core")
    )
    members = materialize(members)
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("size"), F.min("node").alias("b")
    )
    links = F.col("size") - F.col("copies")
    members = members.join(F.broadcast(cores), "core")
    return members.select(
        "serial", "core", links.alias("links"), F.col("node").alias("a"), "b"
    )


def _find_dense_regions(vectors: DataFrame, min_cosine: float) -> DataFrame:
    """Return the centroids of the largest primary buckets, grouped by label and dimensionality.

    Centroids are kept only if they are far enough apart that their cores cannot overlap.
    """
    bucketed = vectors.withColumn("bucket", F.col("buckets")[0])
    dense_buckets = (
        bucketed.groupBy(_BUCKET_KEYS)
        .count()
        .where(F.col("count") >= _MIN_DENSE_BUCKET_SIZE)
    )
    dense_buckets = dense_buckets.orderBy(F.desc("count"), *_BUCKET_KEYS).limit(
        _MAX_CORES
    )
    vector_sums = (
        _with_unit_vector(bucketed.join(F.broadcast(dense_buckets), _BUCKET_KEYS))
        .select(*_BUCKET_KEYS, "count", F.posexplode("unit"))
        .groupBy(*_BUCKET_KEYS, "count", "pos")
        .agg(F.struct("pos", F.sum("col").alias("total")).alias("axis"))
        .groupBy(*_BUCKET_KEYS, "count")
        .agg(F.array_sort(F.collect_list("axis"))["total"].alias("direction"))
    )
    regions_by_space = {}
    for core_id, row in enumerate(
        sorted(vector_sums.collect(), key=lambda row: -row["count"])
    ):
        centroid = np.array(row.direction) / np.linalg.norm(row.direction)
        regions = regions_by_space.setdefault((row.label, row.dimensions), [])
        if all(centroid @ other < min_cosine for _, other in regions):
            regions.append((core_id, centroid.tolist()))
    schema = f"{vectors.select(_SPACE_KEYS).schema.toDDL()}, {_DENSE_REGIONS_SCHEMA}"
    return vectors.sparkSession.createDataFrame(
        [(*key, value) for key, value in regions_by_space.items()], schema
    )


def _dot(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x
    )


def _tiles(
    vectors: DataFrame, cores: DataFrame, probes: int, block_rows: int
) -> DataFrame:
    """Return one row per vector and ``tile`` for each bucket that contains a candidate pair.

    If a bucket has members of exactly one core, they get dedicated blocks, numbered after the
    others and never paired with each other. Vector data is joined in only after block assignment.
    Most tiles are tiny, so they are sent to Python in batches (``lot``) of about ``block_rows``.
    """
    probe_rows = vectors.join(cores, "serial", "left").select(
        *_SPACE_KEYS, "serial", "core", F.posexplode("buckets").alias("probe", "bucket")
    )
    core_size = F.when(F.min("core") == F.max("core"), F.count("core")).otherwise(0)
    bucket_stats = probe_rows.groupBy(_BUCKET_KEYS).agg(
        F.ceil((F.count("*") - core_size) / block_rows).alias("open_blocks"),
        F.ceil(core_size / block_rows).alias("core_blocks"),
        ((F.count("*") > 1) & F.bool_or(F.col("probe") % probes == 0)).alias(
            "has_pair"
        ),
        F.count("*").alias("visitors"),
    )
    open_blocks = F.col("open_blocks")
    core_blocks = F.col("core_blocks")
    bucket_stats, (bucket_count, tile_rows) = materialize_with_metrics(
        bucket_stats.where(F.col("has_pair") & (open_blocks > 0)),
        F.count("*"),
        F.zeroifnull(F.sum(F.col("visitors") * open_blocks)),
    )

    salt = F.xxhash64("serial")
    in_core_block = F.col("core").isNotNull() & (core_blocks > 0)
    block = F.when(in_core_block, open_blocks + F.pmod(salt, core_blocks)).otherwise(
        F.pmod(salt, open_blocks)
    )
    partner_count = open_blocks + F.when(in_core_block, 0).otherwise(core_blocks)
    assigned = join_lookup(
        probe_rows, bucket_stats, _BUCKET_KEYS, "inner", bucket_count
    ).select(
        *_BUCKET_KEYS,
        "serial",
        "core",
        block.alias("block"),
        partner_count.alias("partners"),
    )
    payload = vectors.select("serial", "node", "copies", "vector", "packed_buckets")
    assigned = assigned.join(payload, "serial")
    assigned = assigned.withColumn(
        "partners", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    low = F.least("block", "partners")
    high = F.greatest("block", "partners")
    assigned = assigned.withColumns(
        {"tile": F.shiftleft(low, 32) + high, "one_block": low == high}
    )
    batch_count = tile_rows // block_rows + 1
    return assigned.withColumn(
        "lot", F.pmod(F.xxhash64(*_BUCKET_KEYS, "tile"), F.lit(batch_count))
    )


def _verify_candidates(
    lot: pa.Table, min_cosine: float, index: CrossPolytopeHash
) -> Columns:
    """Return a duplicate-weighted link count and spanning forest edge for each verified row."""
    keys = [*_BUCKET_KEYS, "tile"]
    lot = lot.sort_by([(key, "ascending") for key in keys])
    key_changes = sum(
        pc.not_equal(lot[key][1:], lot[key][:-1]).to_numpy() for key in keys
    )
    values, offsets = arrays.to_ragged(lot["vector"].combine_chunks())
    probed = index.unpack(
        arrays.to_utf8_buffers(lot["packed_buckets"].combine_chunks())[0]
    )
    weights = lot["copies"].to_numpy()
    nodes = lot["node"].to_numpy()
    link_counts = np.zeros_like(weights)
    roots = nodes.copy()
    for start, end in pairwise([0, *np.flatnonzero(key_changes) + 1, len(lot)]):
        matrix = _normalize_rows(
            values[offsets[start] : offsets[end]].reshape(end - start, -1)
        )
        links = matrix @ matrix.T >= min_cosine
        np.fill_diagonal(links, False)
        if links.any():
            links &= _deduplicate_candidate_pairs(
                lot[start:end], probed[start:end], index.probes
            )
            link_counts[start:end] = (links | links.T) @ weights[start:end]
            roots[start:end] = nodes[
                start + arrays.label_components(*links.nonzero(), end - start)
            ]
    has_links = link_counts > 0
    return [
        column[has_links]
        for column in (lot["serial"].to_numpy(), link_counts, nodes, roots)
    ]


def _deduplicate_candidate_pairs(
    tile: pa.Table, probed: np.ndarray, probes: int
) -> np.ndarray:
    """Return a mask that selects each candidate pair once, in the lowest bucket it collides in."""
    bucket = tile["bucket"][0].as_py()
    primary = probed[:, ::probes]
    lower_ids = np.unique(primary[primary < bucket])
    seen = (
        _incidence_matrix(primary, lower_ids) @ _incidence_matrix(probed, lower_ids).T
        > 0
    )
    is_primary = (primary == bucket).any(axis=1)
    core = tile["core"].to_numpy()
    block = tile["block"].to_numpy()
    # A null core is converted to NaN, which compares unequal to everything.
    pairs = (
        (is_primary[:, None] | is_primary) & ~(seen | seen.T) & (core[:, None] != core)
    )
    return (
        np.triu(pairs, 1)
        if tile["one_block"][0].as_py()
        else pairs & (block[:, None] < block)
    )


def _incidence_matrix(buckets: np.ndarray, sorted_ids: np.ndarray) -> np.ndarray:
    """Return a binary matrix marking which of ``sorted_ids`` appear in each row of ``buckets``."""
    indices = np.searchsorted(sorted_ids, buckets)
    rows, columns = np.nonzero(np.append(sorted_ids, -1)[indices] == buckets)
    matrix = np.zeros((len(buckets), len(sorted_ids)), np.float32)
    matrix[rows, indices[rows, columns]] = 1
    return matrix
