import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from cabclock.llm import piece_model, queries
from cabclock.llm.piece_codec import StreamingViterbi, with_decoded_text, with_piece_ids
from cabclock.llm.piece_model import PieceModel
from cabclock.sources.dataset import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import parametrize_data_dirs


@pytest.fixture(scope="module")
def model(model_path) -> PieceModel:
    return PieceModel(Path(model_path).read_bytes())


@pytest.fixture
def definition(model_path):
    """Return a fresh SentencePiece ModelProto that tests can modify."""
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    return model_pb2.ModelProto.FromString(Path(model_path).read_bytes())


def test_token_ids_match_sentencepiece_and_round_trip(spark, model_path, sentencepiece):
    long_word = generate_text(3, 5_000).replace(" ", "")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(2, 100_000),
        long_word,
        f"{long_word[:40]} {long_word[:20]}z",
    ]

    encoded_df = with_piece_ids(documents(spark, texts), model_path)
    actual = collect_sorted_by_id(
        with_decoded_text(encoded_df, model_path), "ids", "decoded", "lossless"
    )

    texts = [text or "" for text in texts]
    assert actual == [
        (sentencepiece.encode(text), text.replace("\u2581", " "), "\u2581" not in text)
        for text in texts
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("  aeinst=.\r\né漢🫠", min_size=1), min_size=1))
def test_streaming_encoder_is_independent_of_chunk_boundaries(
    model, sentencepiece, chunks
):
    encoder = StreamingViterbi(model)

    token_ids = [
        token_id for chunk in [" ", *chunks] for token_id in encoder.feed(chunk)
    ] + encoder.finish()

    assert token_ids == sentencepiece.encode("".join(chunks))


@pytest.mark.parametrize(
    "text", [generate_text(4, 900).replace(" ", ""), "a" * 3000, " " * 3000], ids=len
)
def test_streaming_encoder_buffer_is_bounded(model, text):
    encoder = StreamingViterbi(model)

    for char in text:
        encoder.feed(char)
        assert encoder.pending <= 3 * model.max_piece_length


def test_lattice_cache_eviction_does_not_change_token_ids(
    model, sentencepiece, monkeypatch
):
    monkeypatch.setattr(piece_model, "_MAX_REMEMBERED", 20)
    encoder = StreamingViterbi(model)
    text = generate_text(5, 300)

    assert encoder.feed(f" {text}") + encoder.finish() == sentencepiece.encode(text)


def test_unigram_viterbi_path_matches_sentencepiece(definition):
    # Reuse the vocabulary with synthetic log probabilities.
    rng = random.Random(1)
    definition.trainer_spec.model_type = definition.trainer_spec.UNIGRAM
    for piece in definition.pieces[259:]:
        piece.score = rng.uniform(-14, -4)
    model_bytes = definition.SerializeToString()
    reference_tokenizer = SentencePieceProcessor(model_proto=model_bytes)
    encoder = StreamingViterbi(PieceModel(model_bytes))

    for text in [generate_text(seed, 12) for seed in range(30)] + ["né 🫠🫠 漢"]:
        assert encoder.feed(
            f" {text}"
        ) + encoder.finish() == reference_tokenizer.encode(text)


def test_rejects_model_with_lossy_normalization(definition):
    definition.normalizer_spec.remove_extra_whitespaces = True

    with pytest.raises(ValueError, match="leading space"):
        PieceModel(definition.SerializeToString())


def test_decoding_skips_special_and_invalid_token_ids(spark, model_path, sentencepiece):
    cat_id, lead_byte_id = sentencepiece.piece_to_id(["\u2581cat", "<0xC3>"])
    rows = [
        (0, None),
        (1, []),
        (2, [1, cat_id, None, -5, 10**12, 0, cat_id, 2]),
        (3, [cat_id, lead_byte_id]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<long>").coalesce(1)

    decoded_df = with_decoded_text(encoded_df, model_path)

    assert collect_sorted_by_id(decoded_df, "decoded") == [
        "",
        "",
        "cat cat",
        "cat\ufffd",
    ]


def test_preserves_null_and_duplicate_rows(spark, model_path, sentencepiece):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "cat"), (1, "cat"), (None, None)]), "ids"
    )

    actual = with_piece_ids(docs_df, model_path).select("doc_id", "ids").collect()

    assert actual == [(1, sentencepiece.encode("cat"))] * 2 + [(None, [])]
    assert with_piece_ids(documents(spark, []), model_path).collect() == []


@parametrize_data_dirs("sf0.01")
def test_query_matches_sentencepiece(spark, data_dir, sentencepiece):
    texts = collect_sorted_by_id(read_table(spark, data_dir, "documents"), "text")

    actual = collect_sorted_by_id(
        queries.piece_ids(spark, data_dir), "ids", "n_tokens", "lossless"
    )

    assert actual == [
        (token_ids, len(token_ids), True) for token_ids in sentencepiece.encode(texts)
    ]
