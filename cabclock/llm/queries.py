"""Queries that run each operator on its full table in a data directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabclock.llm import main_text, packing, simhash
from cabclock.llm.embedding_dedup import group_similar_embeddings
from cabclock.llm.labelled import in_fold
from cabclock.llm.piece_codec import with_piece_ids
from cabclock.llm.piece_model import vocabulary_path
from cabclock.llm.ppm import score_documents
from cabclock.llm.quality import fit_quality, with_quality
from cabclock.llm.token_counts import with_token_budget
from cabclock.llm.toxicity import fit_toxicity, with_toxicity
from cabclock.llm.unigram import baseline_scores
from cabclock.llm.workers import clean_text_column
from cabclock.sources.dataset import read_table

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
MIN_QUALITY = 0.3
TOXIC_FROM = 0.7


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and how much of it fits in one sequence."""
    docs = read_table(spark, data_dir, "documents")
    doc_counts = with_token_budget(docs, vocabulary_path(PIECE_MODEL), SEQUENCE_TOKENS)
    n_bytes = F.octet_length(clean_text_column("text")).cast("long").alias("n_bytes")
    return doc_counts.select("doc_id", n_bytes, "n_tokens", "over_limit", "fit_chars")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded = with_piece_ids(
        read_table(spark, data_dir, "documents"), vocabulary_path(PIECE_MODEL)
    )
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), "lossless"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, using weights fitted on pages with article markup."""
    pages = read_table(spark, data_dir, "pages")
    weights = main_text.fit_weights(main_text.label_by_markup(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return main_text.with_main_text(pages, weights).select(
        "page_id", "url", "text", n_chars
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate embeddings within each label, flagging each group's first as kept."""
    groups = group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return _to_predictions(
        rate_toxicity(docs, labels), "toxicity", TOXIC_FROM, _toxicity_holdout()
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    return _to_predictions(
        rate_quality(docs, labels), "quality", MIN_QUALITY, _quality_holdout()
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHashes of three-word shingles are within Hamming distance 3."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.group_near_duplicates(docs, shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", simhash.as_hex(F.col("fingerprint")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a PPM model and a unigram baseline.

    Both models use the same lowercased words. A seventh of the documents is held out. Rows sharing
    an id, including a null id, are scored as parts of one document.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    ppm_scores = score_documents(docs, ~held_out, as_words=True).withColumnRenamed(
        "doc_id", "scored"
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("scored"))
    scores = (
        baseline_scores(docs, ~held_out).join(ppm_scores, join_condition).drop("scored")
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def rate_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality``, training on the non-holdout documents that have a ``quality`` label."""
    train_labels = labels.where(~_quality_holdout()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return with_quality(docs, fit_quality(docs, train_labels))


def rate_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``toxicity``, training on the non-holdout documents that have a ``toxic`` label."""
    train_labels = labels.where(~_toxicity_holdout()).select(
        "doc_id", F.col("toxic").alias("label")
    )
    return with_toxicity(docs, fit_toxicity(docs, train_labels))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign document chunks to sequences, replacing each chunk's token ids with a checksum."""
    chunks = _pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_chunks(chunks, SEQUENCE_TOKENS)


def token_sequences(docs: DataFrame) -> DataFrame:
    """Tokenise and pack documents into sequences of token ids, ready for training."""
    return packing.assemble_sequences(
        packing.pack_chunks(_pieces(docs), SEQUENCE_TOKENS)
    )


def _pieces(docs: DataFrame) -> DataFrame:
    tokenizer_path = vocabulary_path(PACKING_TOKENIZER)
    return packing.tokenize_into_chunks(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )


def _quality_holdout() -> Column:
    return in_fold(5, 0)


def _toxicity_holdout() -> Column:
    return in_fold(3, 1)


def _to_predictions(
    scored_docs: DataFrame, score_col: str, threshold: float, held_out: Column
) -> DataFrame:
    scores = scored_docs.select(
        "doc_id", held_out.alias("held_out"), F.col(score_col).alias("score")
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
