import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cabclock.llm import bin_completion, packing, queries
from cabclock.llm.piece_model import vocabulary_path
from cabclock.sources.dataset import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import parametrize_data_dirs, collect_rows


def min_bins_brute_force(sizes: list[int], capacity: int) -> int:
    """Return the optimal bin count by minimizing (bin count, last bin load) for each subset."""
    dp = [(1, 0)]
    for mask in range(1, 1 << len(sizes)):
        transitions = [
            (*dp[mask ^ 1 << i], size) for i, size in enumerate(sizes) if mask >> i & 1
        ]
        dp.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for n, load, size in transitions
            )
        )
    return dp[-1][0]


def expected_pieces(tokenizer_name: str, texts: list, chunk_size: int) -> Counter:
    tokenizer = Tokenizer.from_file(vocabulary_path(tokenizer_name))
    chunk_counts = Counter()
    for doc_id, text in enumerate(texts):
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), chunk_size)):
            chunk = token_ids[start : start + chunk_size]
            chunk_counts[doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)] += 1
    return chunk_counts


def count_sequences(packed_rows: list, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_bin_completion_is_optimal_and_improves_on_best_fit_decreasing():
    rng, n_improved = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([11, 30, 100])
        low, high = rng.choice([(0.01, 1), (0.15, 0.5), (0.2, 0.6)])
        fractions = [rng.uniform(low, high) for _ in range(rng.randint(1, 10))]
        sizes = [max(1, int(capacity * fraction)) for fraction in fractions]

        bins = bin_completion.pack(sizes, capacity)

        assert (
            sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= capacity
        )
        assert len(bins) == min_bins_brute_force(sizes, capacity)
        n_improved += len(bins) < len(
            bin_completion.best_fit_decreasing(sizes, capacity)
        )
    assert n_improved >= 10


@pytest.mark.parametrize("max_steps", [0, 50, 5_000])
def test_bin_completion_packs_all_items_when_step_limit_is_reached(max_steps):
    rng = random.Random(2)
    sizes = [rng.randint(200, 500) for _ in range(600)]

    bins = bin_completion.pack(sizes, 1000, max_steps)

    assert sorted(sum(bins, [])) == sorted(sizes) and max(map(sum, bins)) <= 1000
    bins_saved = len(bin_completion.best_fit_decreasing(sizes, 1000)) - len(bins)
    assert bins_saved > 0 if max_steps == 5_000 else bins_saved >= 0


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 40_000),
        "a " * 63,
        "a " * 64,
        "a " * 127,
    ]

    chunks_df = packing.tokenize_into_chunks(
        documents(spark, texts), vocabulary_path(name), 64, end_id=1
    )

    assert collect_rows(chunks_df.withColumn("ids", F.crc32("ids"))) == expected_pieces(
        name, texts, 64
    )


def test_sharded_packing_stays_efficient_with_many_duplicate_rows(spark):
    rng = random.Random(3)
    rows = (
        [(7, 37)] * 1000
        + [(doc_id, rng.randint(1, 60)) for doc_id in range(2000)]
        + [(None, 100)] * 2
    )
    chunks_df = spark.createDataFrame(rows, "doc_id long, length long").coalesce(2)
    chunks_df = with_conflicting_columns(
        chunks_df, "offset", "sequence_id", "shard", "serial"
    )

    packed_rows = packing.pack_chunks(chunks_df, 100, shard_pieces=1000).collect()

    assert Counter((row.doc_id, row.length) for row in packed_rows) == Counter(rows)
    assert {(row.shard, row.serial) for row in packed_rows} == {("clutter", "clutter")}
    assert (
        count_sequences(packed_rows, 100)
        <= sum(length for _, length in rows) / 100 * 1.1
    )


def test_assemble_sequences_concatenates_chunks_in_order(spark):
    docs_df = create_documents_df(
        spark, [(1, "a b c"), (1, "a b c"), (None, None), (2, "d e f g h i")]
    )
    tokenizer_path = vocabulary_path(queries.PACKING_TOKENIZER)
    chunks_df = packing.tokenize_into_chunks(
        with_conflicting_columns(docs_df, "length", "ids"), tokenizer_path, 8, end_id=1
    )

    sequences = packing.assemble_sequences(packing.pack_chunks(chunks_df, 8)).collect()

    actual = sorted(sequences, key=lambda row: row.offsets)
    assert [(row.doc_ids, row.offsets) for row in actual] == [
        ([1, 1], [0, 4]),
        ([2, None], [0, 7]),
    ]
    assert np.flatnonzero(np.frombuffer(actual[1].ids, "<u4") == 1).tolist() == [6, 7]


def test_empty_input_returns_no_chunks(spark):
    assert queries.packing_plan(documents(spark, [])).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack_chunks(
            spark.range(1).select(F.lit(length).cast("long").alias("length")), 10
        )


@parametrize_data_dirs("sf0.01")
def test_query_packs_all_tokens_into_minimum_number_of_sequences(spark, data_dir):
    texts = collect_sorted_by_id(read_table(spark, data_dir, "documents"), "text")

    packed_rows = queries.packed_sequences(spark, data_dir).collect()

    expected = expected_pieces(queries.PACKING_TOKENIZER, texts, 4096)
    assert Counter(row[:5] for row in packed_rows) == expected
    assert count_sequences(packed_rows, 4096) == -(
        -sum(row.length for row in packed_rows) // 4096
    )
