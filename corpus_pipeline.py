"""Filter, deduplicate and pack raw documents into training sequences.

The quality and toxicity filters run first, so that each near-duplicate cluster is represented by a
document that passed both. Each stage processes the full output of the previous stage.
"""

import argparse
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabclock.llm import queries, simhash
from cabclock.sources.dataset import read_table
from cabclock.sources.scratch import IterationCheckpointer


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the quality classifier, preserving all columns.

    Null and empty texts are dropped. Unless both classes have labels, all other rows are kept.
    """
    scored_docs = queries.rate_quality(
        _nest_row(docs), read_table(spark, sf_dir, "labels")
    )
    return _filter_and_unnest_rows(scored_docs, F.col("quality") >= queries.MIN_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the toxicity classifier, preserving all columns.

    Null and empty texts are kept. Unless both classes have labels, all rows are kept.
    """
    scored_docs = queries.rate_toxicity(
        _nest_row(docs), read_table(spark, sf_dir, "labels")
    )
    return _filter_and_unnest_rows(scored_docs, F.col("toxicity") < queries.TOXIC_FROM)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the lowest id and preserving all columns.

    Null and empty texts form one cluster. Rows with a null id are dropped.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's chunks to training sequences. A null or empty text counts as one token."""
    return queries.packing_plan(docs)


STAGES = [
    ("quality", drop_junk),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, checkpointing each stage's output to Parquet."""
    return _apply_stages(spark, sf_dir, STAGES)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like ``run``, but return the packed token ids instead of the packing plan."""
    return queries.token_sequences(_apply_stages(spark, sf_dir, STAGES[:-1]))


def main(argv: Sequence[str] | None = None) -> None:
    """Write the training sequences. Cluster settings come from ``spark-submit``."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="the folder of the tables documents and labels"
    )
    parser.add_argument("output", help="a new Parquet folder")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    training_sequences(spark, args.data_dir).write.parquet(args.output)


def _apply_stages(
    spark: SparkSession, sf_dir: str, stages: Iterable[tuple[str, Callable]]
) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in stages:
        docs, _ = checkpointer.advance(stage(spark, docs, sf_dir), F.count("*"))
    return docs


def _nest_row(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so that a score cannot overwrite a column of the same name."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _filter_and_unnest_rows(scored_docs: DataFrame, condition: Column) -> DataFrame:
    return scored_docs.where(condition).select("row.*")


if __name__ == "__main__":
    main()
