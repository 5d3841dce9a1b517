import random

import pytest
from pyspark.sql import functions as F

from cabclock.llm import queries, token_counts
from cabclock.sources.dataset import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, parametrize_data_dirs, collect_rows


def prefix_counts(sentencepiece, text: str | None) -> list[int]:
    text = text or ""
    return [len(sentencepiece.encode(text[:end])) for end in range(len(text) + 1)]


def test_prefix_counts_match_encoding_each_prefix_separately(
    spark, model_path, sentencepiece
):
    rng = random.Random(1)
    random_texts = [
        sentencepiece.decode(rng.choices(range(259, 32_000), k=25)) for _ in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 80),
        *random_texts,
        *[text.replace(" ", "") for text in random_texts],
    ]

    counts_df = token_counts.with_prefix_counts(documents(spark, texts), model_path)

    assert collect_sorted_by_id(counts_df, "prefix_counts") == [
        prefix_counts(sentencepiece, t) for t in texts
    ]


def test_token_budget_keeps_longest_prefix_when_counts_are_non_monotonic(
    spark, model_path, sentencepiece
):
    text = "An international understanding matters"
    budget = 3
    counts = prefix_counts(sentencepiece, text)
    fit_chars = len("An international understanding")
    assert counts[fit_chars] == budget < max(counts[:fit_chars])
    docs_df = documents(spark, [text])
    counts_col = F.col("prefix_counts")

    budget_df = token_counts.with_token_budget(docs_df, model_path, budget)
    lookups_df = token_counts.with_prefix_counts(docs_df, model_path).select(
        token_counts.truncate(F.col("text"), counts_col, F.lit(budget)),
        *[
            token_counts.tokens_in_prefix(counts_col, F.lit(n_chars))
            for n_chars in (-1, 9, 999, None)
        ],
    )

    assert collect_sorted_by_id(budget_df, "n_tokens", "over_limit", "fit_chars") == [
        (4, True, fit_chars)
    ]
    assert lookups_df.first() == (text[:fit_chars], 0, counts[9], 4, None)


def test_very_long_texts_are_counted_without_truncation(
    spark, model_path, sentencepiece
):
    texts = [generate_text(2, 150_000), "ab" * 100_000]
    budget = len(sentencepiece.encode(texts[1]))

    counts_df = token_counts.with_token_budget(
        documents(spark, texts), model_path, budget
    )

    expected = [(len(sentencepiece.encode(texts[0])), True), (budget, False)]
    assert collect_sorted_by_id(counts_df, "n_tokens", "over_limit") == expected


def test_token_budget_preserves_duplicate_and_null_rows(spark, model_path):
    docs_df = create_documents_df(spark, [(1, "cat"), (1, "cat"), (None, None)])

    counts_df = token_counts.with_token_budget(
        with_conflicting_columns(docs_df, "n_tokens", "row"), model_path, 0
    )

    assert collect_rows(
        counts_df, "doc_id", "n_tokens", "over_limit", "fit_chars", "row"
    ) == {
        (1, 1, True, 0, "clutter"): 2,
        (None, 0, False, 0, "clutter"): 1,
    }
    assert (
        token_counts.with_token_budget(documents(spark, []), model_path, 5).collect()
        == []
    )
    with pytest.raises(ValueError, match="negative"):
        token_counts.with_token_budget(docs_df, model_path, -1)


@parametrize_data_dirs("sf0.01")
def test_token_counts_query_matches_sentencepiece_without_shuffle(
    spark, data_dir, sentencepiece
):
    texts = collect_sorted_by_id(read_table(spark, data_dir, "documents"), "text")
    expected_counts = map(len, sentencepiece.encode(texts))

    counts_df = queries.token_counts(spark, data_dir)

    expected = [
        (len(text.encode()), count, count > 4096)
        for text, count in zip(texts, expected_counts)
    ]
    assert (
        collect_sorted_by_id(counts_df, "n_bytes", "n_tokens", "over_limit") == expected
    )
    plan = get_executed_plan(counts_df)
    assert "Exchange" not in plan and plan.count("computed(") == 1
