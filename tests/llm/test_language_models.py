import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cabclock.llm import queries
from cabclock.llm.ppm import score_documents
from cabclock.llm.unigram import baseline_scores
from cabclock.sources.dataset import read_table, table_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    tokenize_ascii,
    collect_sorted_by_id,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import parametrize_data_dirs

TEXTS = [
    *EDGE_CASE_TEXTS,
    *[generate_text(seed, 60) for seed in range(20)],
    *["abracadabra"] * 12,
]


class ReferencePpm:
    """Reference PPM model that processes one byte at a time with an explicit exclusion set."""

    def __init__(self, texts: list, order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for context, symbol in self.events(text):
                for start in range(order + 1):
                    self.followers[context[start:]][symbol] += 1

    def events(self, text: str | None) -> list[tuple[bytes, int]]:
        padded = b"\xff" * self.order + (text or "").encode() + b"\xfe"
        return [
            (padded[i - self.order : i], padded[i])
            for i in range(self.order, len(padded))
        ]

    def probability(self, context: bytes, symbol: int) -> float:
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = self.followers[context[start:]]
            included_total = sum(
                count for byte, count in counts.items() if byte not in excluded
            )
            if symbol in counts:
                return escape_prob * counts[symbol] / (included_total + len(counts))
            if included_total:
                escape_prob *= len(counts) / (included_total + len(counts))
            excluded |= set(counts)
        return escape_prob / (255 - len(excluded))

    def score(self, text: str | None) -> float:
        event_counts = Counter(self.events(text))
        return sum(
            count * math.log10(self.probability(*event))
            for event, count in event_counts.items()
        )


def as_words(text: str | None) -> str:
    return b" ".join(tokenize_ascii(text)).decode()


def reference_baseline(train_texts: list, texts: list) -> list[tuple]:
    counts = Counter(
        token for text in train_texts for token in [*tokenize_ascii(text), "end"]
    )
    total, rows = counts.total(), []
    for text in texts:
        frequencies = [counts[token] for token in [*tokenize_ascii(text), "end"]]
        score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in frequencies
        )
        rows.append(
            (len(frequencies), sum(map(bool, frequencies)), total, pytest.approx(score))
        )
    return rows


@pytest.mark.parametrize("context", [b"abra", b"zbra", b"\xff\xff\xff\xff", b"????"])
def test_reference_ppm_probabilities_sum_to_one(context):
    model = ReferencePpm(TEXTS, 4)

    assert sum(
        model.probability(context, symbol) for symbol in range(255)
    ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "head_bytes"), [(2, 0), (4, 20_000), (6, 10**7)])
def test_ppm_scores_match_reference_regardless_of_broadcast_size(
    spark, order, head_bytes
):
    model = ReferencePpm(TEXTS[::2], order)

    scores_df = score_documents(
        documents(spark, TEXTS), F.col("doc_id") % 2 == 0, order, head_bytes
    )

    assert collect_sorted_by_id(scores_df, "score") == pytest.approx(
        [model.score(text) for text in TEXTS]
    )


def test_as_words_normalizes_case_and_whitespace(spark):
    model = ReferencePpm([*map(as_words, TEXTS)], 4)

    scores_df = score_documents(documents(spark, TEXTS), F.lit(True), as_words=True)

    assert collect_sorted_by_id(scores_df, "score") == pytest.approx(
        [model.score(as_words(text)) for text in TEXTS]
    )


@pytest.mark.parametrize("head_bytes", [0, 500, 10**7])
def test_baseline_matches_laplace_smoothing_regardless_of_broadcast_size(
    spark, head_bytes
):
    scores_df = baseline_scores(
        documents(spark, TEXTS), F.col("doc_id") % 2 == 0, head_bytes
    )

    assert collect_sorted_by_id(
        scores_df, *scores_df.columns[1:]
    ) == reference_baseline(TEXTS[::2], TEXTS)


def test_held_out_text_has_lower_bits_per_byte_than_reversed_text(spark):
    texts = [
        generate_text(1, 200_000),
        generate_text(2, 200),
        generate_text(2, 200)[::-1],
    ]

    scores_df = score_documents(documents(spark, texts), F.col("doc_id") == 0)

    train_bpb, held_out_bpb, reversed_bpb = collect_sorted_by_id(
        scores_df, "bits_per_byte"
    )
    assert (
        held_out_bpb == pytest.approx(train_bpb, rel=0.1)
        and reversed_bpb > 3 * held_out_bpb
    )


def test_scores_all_symbols_with_empty_training_set_and_null_or_duplicate_ids(spark):
    docs_df = create_documents_df(
        spark, [(1, "ab c"), (1, "ab c"), (None, None), (None, "")]
    )
    docs_df = with_conflicting_columns(docs_df, "learn", "unit", "score")
    null_predicate = F.lit(None).cast("boolean")

    scores = dict(
        score_documents(docs_df, null_predicate).select("doc_id", "score").collect()
    )

    assert scores == pytest.approx(
        {1: -10 * math.log10(255), None: -2 * math.log10(255)}
    )
    assert set(baseline_scores(docs_df, null_predicate).collect()) == {
        (1, 6, 0, 0, 0),
        (None, 2, 0, 0, 0),
    }


@pytest.mark.parametrize("score", [score_documents, baseline_scores])
def test_empty_input_returns_no_scores(spark, score):
    assert score(documents(spark, []), F.lit(True)).collect() == []


def test_query_preserves_document_with_null_id(spark, tmp_path):
    docs_df = create_documents_df(spark, [(1, "one"), (None, "two words")])
    docs_df.write.parquet(table_path(str(tmp_path), "documents"))

    scores_df = queries.language_model_scores(spark, str(tmp_path))

    assert dict(scores_df.select("doc_id", "n_tokens").collect()) == {1: 2, None: 3}


@parametrize_data_dirs("sf0.001")
def test_query_excludes_held_out_documents_from_training(spark, data_dir):
    texts = collect_sorted_by_id(read_table(spark, data_dir, "documents"), "text")
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(len(texts))
    ]
    train_texts = [
        text for text, is_held_out in zip(texts, held_out_mask) if not is_held_out
    ]

    actual = sorted(queries.language_model_scores(spark, data_dir).collect())

    assert [row.held_out for row in actual] == held_out_mask
    assert [row[2:6] for row in actual] == reference_baseline(train_texts, texts)
    model = ReferencePpm([*map(as_words, train_texts)], 4)
    assert [row.score for row in actual] == pytest.approx(
        [model.score(as_words(t)) for t in texts]
    )
