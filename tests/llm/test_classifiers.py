import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabclock.llm import queries
from cabclock.llm.labelled import in_fold, sample_labelled_docs
from cabclock.llm.quality import (
    Gaussian,
    fit_quality,
    compute_text_statistics,
    with_quality,
)
from cabclock.llm.toxicity import fit_toxicity, with_toxicity
from cabclock.sources.dataset import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    documents,
    insulting,
    junk,
    create_labels_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import parametrize_data_dirs, collect_rows

CLASSIFIERS = {
    "quality": (fit_quality, with_quality),
    "toxicity": (fit_toxicity, with_toxicity),
}


def train_classifier(
    spark, fit_fn, negatives: list[str], positives: list[str], **options
):
    labels = [0] * len(negatives) + [1] * len(positives)
    return fit_fn(
        documents(spark, negatives + positives),
        create_labels_df(spark, enumerate(labels)),
        **options,
    )


@pytest.fixture(scope="module")
def models(spark) -> dict:
    clean_texts = [generate_text(seed, 40 + seed) for seed in range(150)]
    return {
        "quality": train_classifier(
            spark, fit_quality, [*map(junk, range(200, 260))], clean_texts
        ),
        "toxicity": train_classifier(
            spark, fit_toxicity, clean_texts, [*map(insulting, range(200, 260))]
        ),
    }


def test_sample_is_capped_and_ignores_order_duplicates_and_invalid_labels(spark):
    docs_df = documents(spark, [f"text {i}" for i in range(400)])
    rows = [(i, int(i < 5)) for i in range(398)] + [(398, None), (399, 7), (None, 1)]

    sample = collect_rows(
        sample_labelled_docs(docs_df, create_labels_df(spark, rows), 30)
    )

    assert sorted(label for _, label in sample.elements()) == [0] * 30 + [1] * 5
    duplicated_df = docs_df.union(docs_df).repartition(3)
    assert (
        collect_rows(
            sample_labelled_docs(
                duplicated_df, create_labels_df(spark, rows[::-1] * 2), 30
            )
        )
        == sample
    )


def test_toxicity_detects_unseen_misspellings(spark, models):
    # Misspellings of the synthetic insults.
    misspelled_texts = [
        insulting(seed, [word])
        for seed, word in enumerate(["GRUMBLEWAKK!", "snorkpifle"])
    ]

    scored_df = with_toxicity(
        documents(spark, [*misspelled_texts, generate_text(999, 90)]),
        models["toxicity"],
    )

    assert [score >= 0.7 for score in collect_sorted_by_id(scored_df, "toxicity")] == [
        True,
        True,
        False,
    ]


def test_toxicity_ignores_symbols_around_words(models):
    plain_text = insulting(998)
    obfuscated_text = " ".join(f"**{word}###" for word in plain_text.split())

    scores = models["toxicity"].scores(pa.array([plain_text, obfuscated_text]))

    assert scores[0] == scores[1] >= 0.7


def test_partial_ngram_overlap_does_not_flag_short_text_as_toxic(models):
    # The benign words share one or two n-grams with the synthetic insults.
    texts = ["a sack", "grub", "snow", "you grumblewack, you snorkpiffle"]

    assert (models["toxicity"].scores(pa.array(texts)) >= 0.7).tolist() == [
        False
    ] * 3 + [True]


def test_max_bytes_excludes_longest_training_examples(spark):
    toxic_texts = [insulting(seed) * 30 for seed in range(5)]

    model = train_classifier(
        spark, fit_toxicity, [generate_text(1, 50)], toxic_texts, max_bytes=2000
    )

    assert model.scores(pa.array(toxic_texts)).tolist() == [0.5] * 5


def test_quality_rejects_junk_and_accepts_clean_text_of_varying_length(spark, models):
    texts = [
        *map(junk, range(900, 904)),
        generate_text(904, 6),
        generate_text(905, 100),
        generate_text(906, 20_000),
    ]

    scored_df = with_quality(documents(spark, texts), models["quality"])

    assert [score >= 0.3 for score in collect_sorted_by_id(scored_df, "quality")] == [
        False
    ] * 4 + [True] * 3


def test_cholesky_log_density_matches_gaussian_formula():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, 4))
    mean = rng.normal(size=4)
    covariance = np.cov(rng.normal(size=(4, 9)))

    squared_distances = [
        (point - mean) @ np.linalg.solve(covariance, point - mean) for point in points
    ]
    expected = -(np.array(squared_distances) + np.linalg.slogdet(covariance)[1]) / 2
    assert Gaussian.of(mean, covariance).log_density(points) == pytest.approx(expected)


def test_text_statistics_are_independent_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["a a a", "a b a b", "b"]

    unbatched_stats = np.vstack(
        [compute_text_statistics(pa.array([text])) for text in texts]
    )

    assert np.array_equal(compute_text_statistics(pa.array(texts)), unbatched_stats)


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_scores_all_edge_case_rows(spark, models, name):
    score_fn = CLASSIFIERS[name][1]
    model = models[name]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x" * 500_000),
        (50, "same row"),
        (50, "same row"),
    ]

    scored_rows = score_fn(
        with_conflicting_columns(create_documents_df(spark, rows), name, "label"), model
    ).collect()

    assert [(row.doc_id, row.text, row.label) for row in scored_rows] == [
        (*r, "clutter") for r in rows
    ]
    assert all(0 <= row[name] <= 1 for row in scored_rows)
    assert scored_rows[0][name] == scored_rows[1][name] == scored_rows[2][name] < 0.3
    assert score_fn(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("name", CLASSIFIERS)
@pytest.mark.parametrize("examples", [[], ["just one class"]], ids=len)
def test_missing_training_class_yields_neutral_score(spark, name, examples):
    fit_fn, score_fn = CLASSIFIERS[name]

    scored_df = score_fn(
        documents(spark, ["some text"]), train_classifier(spark, fit_fn, examples, [])
    )

    assert collect_sorted_by_id(scored_df, name) == [0.5]


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_fits_with_one_empty_example_per_class(spark, name):
    fit_fn, score_fn = CLASSIFIERS[name]

    scored_df = score_fn(
        documents(spark, ["some text"]), train_classifier(spark, fit_fn, [None], [" "])
    )

    assert collect_sorted_by_id(scored_df, name) == [pytest.approx(0.5)]


@parametrize_data_dirs("sf0.1")
@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 3, 1, 0.7),
        (queries.quality_scores, "quality", 5, 0, 0.3),
    ],
)
def test_held_out_predictions_meet_accuracy_and_recall_targets(
    spark, data_dir, query, label, folds, fold, threshold
):
    labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", label).collect()
    )

    scored_rows = query(spark, data_dir).collect()

    assert len(scored_rows) == read_table(spark, data_dir, "documents").count()
    for row in scored_rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert row.predicted == (row.score >= threshold)
    held_out_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in scored_rows
        if r.held_out and r.doc_id in labels
    ]
    y_true, y_pred = np.array(held_out_pairs).T
    assert (y_true == y_pred).mean() >= 0.98
    assert min((y_pred[y_true == value] == value).mean() for value in (0, 1)) >= 0.88


@parametrize_data_dirs("sf0.01")
@pytest.mark.parametrize(
    ("rate", "label", "score", "fold"),
    [
        (queries.rate_toxicity, "toxic", "toxicity", (3, 1)),
        (queries.rate_quality, "quality", "quality", (5, 0)),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, data_dir, rate, label, score, fold
):
    docs_df = read_table(spark, data_dir, "documents")
    labels_df = read_table(spark, data_dir, "labels")
    flipped_df = labels_df.withColumn(
        label, F.col(label).bitwiseXOR(in_fold(*fold).cast("int"))
    )

    assert collect_sorted_by_id(
        rate(docs_df, flipped_df), score
    ) == collect_sorted_by_id(rate(docs_df, labels_df), score)
