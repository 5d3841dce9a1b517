import re
from functools import reduce

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cabclock.llm import syncmers
from cabclock.llm.syncmers import CHARACTER_PATTERN, Syncmers, with_anchors
from cabclock.sources.dataset import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, parametrize_data_dirs


def closed_syncmer_positions(symbols: list[str], k: int, s: int) -> list[int]:
    def signed_hash(smer: list[str]) -> int:
        value = reduce(
            lambda seed, symbol: xxh64_intdigest(symbol.encode(), seed), smer, 42
        )
        return value - (value >> 63 << 64)

    positions = []
    for start in range(len(symbols) - k + 1):
        smer_hashes = [
            signed_hash(symbols[i : i + s]) for i in range(start, start + k - s + 1)
        ]
        if min(smer_hashes) in (smer_hashes[0], smer_hashes[-1]):
            positions.append(start)
    return positions or [0] * bool(symbols)


def compare_pairs(spark, pairs: list[tuple], compare_fn) -> list:
    rows = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = spark.createDataFrame(rows, "no int, one string, other string").coalesce(
        1
    )
    columns = "one", "other"
    anchors_df = pairs_df.withColumns(
        {column: Syncmers().anchors(F.col(column)) for column in columns}
    )
    return collect_sorted_by_id(
        anchors_df.withColumn("result", compare_fn(*map(F.col, columns))), "result"
    )


@pytest.mark.parametrize(
    ("settings", "pattern"),
    [
        (Syncmers(), "[!-\u2e7f]{1,24}|[^\x00-\u2e7f]"),
        (Syncmers(2, 1), "[!-\u2e7f]{1,24}|[^\x00-\u2e7f]"),
        (Syncmers(12, 4, CHARACTER_PATTERN), "(?s)."),
    ],
    ids=["words", "pairs", "characters"],
)
def test_anchors_match_reference_closed_syncmers(spark, settings, pattern):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 400), "same " * 30, "x" * 1000]

    actual = collect_sorted_by_id(
        with_anchors(documents(spark, texts), settings), "anchors.position"
    )

    tokenized_texts = [re.findall(pattern, text or "") for text in texts]
    assert actual == [
        closed_syncmer_positions(symbols, settings.k, settings.s)
        for symbols in tokenized_texts
    ]


def test_long_text_anchors_have_bounded_gaps_and_expected_density(spark):
    (positions,) = collect_sorted_by_id(
        with_anchors(documents(spark, [generate_text(2, 150_000)])), "anchors.position"
    )

    assert max(b - a for a, b in zip([-1, *positions], [*positions, 150_000 - 6])) <= 5
    assert len(positions) == pytest.approx(150_000 / 3, rel=0.02)


def test_locates_shared_passage_regardless_of_context(spark):
    passages = [generate_text(seed, 11) for seed in range(10, 30)]
    pairs = [
        (
            f"{generate_text(1, 40)} {p} {generate_text(2, 9)}",
            f"{generate_text(3, 7)} {p} {p}",
        )
        for p in passages
    ]

    for matches in compare_pairs(spark, pairs, syncmers.matching_positions):
        assert {match.position - match.other_position for match in matches} == {40 - 7}


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_text(seed, 2000) for seed in range(3))
    pairs = [(a, a), (f"{a} {b}", f"{a} {c}"), (a, b)]
    pairs += [(None, ""), (a, None), ("ab", "ab"), ("a", "b")]

    def compare_fingerprints(*anchor_columns):
        fingerprints = map(syncmers.fingerprint, anchor_columns)
        return syncmers.jaccard_similarity(
            *map(syncmers.fingerprint_hashes, fingerprints)
        )

    assert compare_pairs(spark, pairs, compare_fingerprints) == [
        1,
        pytest.approx(1 / 3, abs=0.02),
        0,
        1,
        0,
        1,
        0,
    ]


def test_preserves_null_and_duplicate_rows(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "a b"), (1, "a b"), (None, None)]), "anchors"
    )

    actual = (
        with_anchors(docs_df)
        .select("doc_id", syncmers.fingerprint(F.col("anchors")))
        .collect()
    )

    assert actual[0] == actual[1] and len(actual[0][1]) == 8 and actual[2] == (None, "")
    assert with_anchors(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        Syncmers(3, 3)


@parametrize_data_dirs("sf0.001")
def test_plan_tokenizes_once_without_python_udfs_or_shuffle(spark, data_dir):
    plan = get_executed_plan(with_anchors(read_table(spark, data_dir, "documents")))

    assert plan.count("regexp_extract_all") == 1
    assert not re.search("Python|Arrow|Exchange", plan)
