import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cabclock.llm.piece_model import vocabulary_path
from cabclock.llm.queries import PACKING_TOKENIZER
from cabclock.sources.dataset import read_table, table_path
from tests.llm.corpus import (
    create_documents_df,
    insulting,
    junk,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

CLEAN_DOCS = {doc_id: generate_text(doc_id, 60 + doc_id) for doc_id in range(120)} | {
    120: generate_text(120, 12_000)
}
LOW_QUALITY_DOCS = {doc_id: junk(doc_id) for doc_id in range(200, 280)}
TOXIC_DOCS = {doc_id: insulting(doc_id) for doc_id in range(300, 380)}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[5],
    401: CLEAN_DOCS[5],
    402: f"{CLEAN_DOCS[120]} The end.",
}
EMPTY_DOCS = {500: None, 501: ""}
CONFLICTING_COLUMNS = "quality", "toxicity", "row", "label", "fingerprint", "length"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Write a test corpus in which about a quarter of the documents are unlabelled."""
    base_dir = str(tmp_path_factory.mktemp("corpus"))
    rows = [
        *(
            CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | EMPTY_DOCS
        ).items(),
        (7, CLEAN_DOCS[7]),
        (None, CLEAN_DOCS[8]),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), *CONFLICTING_COLUMNS
    )
    docs_df.write.parquet(table_path(base_dir, "documents"))
    labelled_ids = [
        doc_id
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS | TOXIC_DOCS
        if doc_id % 16 < 12
    ]
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS), int(doc_id in TOXIC_DOCS))
        for doc_id in labelled_ids
    ] + [(500, None, None)]
    labels_df = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    labels_df.coalesce(1).write.parquet(table_path(base_dir, "labels"))
    return base_dir


@pytest.mark.parametrize(
    ("name", "rejected"),
    [
        ("quality", {*LOW_QUALITY_DOCS, *EMPTY_DOCS}),
        ("toxicity", {*TOXIC_DOCS}),
        ("near_duplicates", {*DUPLICATE_DOCS, 501, None}),
    ],
)
def test_filter_stage_drops_only_targeted_rows_and_preserves_schema(
    spark, corpus_dir, name, rejected
):
    docs_df = read_table(spark, corpus_dir, "documents")

    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)

    assert filtered_df.dtypes == docs_df.dtypes
    assert set(collect_rows(filtered_df)) == {
        row for row in collect_rows(docs_df) if row[0] not in rejected
    }


def test_pipeline_packs_each_clean_document_exactly_once(spark, corpus_dir):
    chunk_counts = collect_rows(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "piece"
    )

    assert {doc_id for doc_id, _ in chunk_counts} == set(CLEAN_DOCS)
    assert set(chunk_counts.values()) == {1} and (120, 3) in chunk_counts


def test_cli_writes_token_ids_of_clean_documents(spark, corpus_dir, tmp_path):
    tokenizer = Tokenizer.from_file(vocabulary_path(PACKING_TOKENIZER))
    output_path = str(tmp_path / "sequences")
    expected = []
    actual = []
    for doc_id, text in CLEAN_DOCS.items():
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, token_ids[start : start + 4096])
            for start in range(0, len(token_ids), 4096)
        ]

    corpus_pipeline.main([corpus_dir, output_path])

    for sequence in spark.read.parquet(output_path).collect():
        chunks = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        assert sum(map(len, chunks)) <= 4096
        actual += [
            (doc_id, token_ids.tolist())
            for doc_id, token_ids in zip(sequence.doc_ids, chunks)
        ]
    assert sorted(actual) == sorted(expected)


def test_pipeline_handles_empty_tables(spark, corpus_dir, tmp_path):
    for table_name in ("documents", "labels"):
        read_table(spark, corpus_dir, table_name).limit(0).write.parquet(
            table_path(str(tmp_path), table_name)
        )

    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
