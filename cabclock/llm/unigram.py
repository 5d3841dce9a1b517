"""A word unigram model with add-one smoothing, used as a baseline for language model scores."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.llm import arrays
from cabclock.llm.unit_counts import (
    UnitTokenizer,
    count_units,
    sum_unit_values,
    select_training_texts,
)
from cabclock.sources.scratch import materialize_with_metrics


def baseline_scores(
    docs: DataFrame,
    learn: Column,
    head_bytes: int = 16 * arrays.MEGABYTE,
    text: str = "text",
) -> DataFrame:
    """Fit the model on rows where ``learn`` is true, then score all rows.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. For each
    ``doc_id``, returns ``n_tokens``, ``n_known`` (tokens seen in training), the corpus-wide
    ``train_tokens``, and the log10 probability ``base_score``. A null or empty text has only the
    end token. Rows with the same id, or with a null id, are scored as parts of one document.
    """
    texts = select_training_texts(docs, learn, text)
    tokenizer = UnitTokenizer(_tokenize, "string")
    is_known = F.col("count") > 0
    counts, (train_tokens, vocab_size) = materialize_with_metrics(
        count_units(texts, tokenizer),
        F.zeroifnull(F.sum("count")),
        F.count_if(is_known),
    )
    log_prob = F.log10(F.col("count") + 1) - math.log10(train_tokens + vocab_size + 1)
    token_scores = counts.withColumns(
        {"known": is_known.cast("int"), "score": log_prob}
    )
    by_document = sum_unit_values(
        texts, tokenizer, token_scores, ["known", "score"], head_bytes
    ).groupBy("doc_id")
    return by_document.agg(
        F.sum("n_units").alias("n_tokens"),
        F.sum("known").cast("long").alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        F.sum("score").alias("base_score"),
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words and append an empty-string end token, which no word can equal."""
    words, offsets = arrays.split_words(pc.ascii_lower(texts))
    data, starts = arrays.to_utf8_buffers(words)
    tokens = arrays.to_binary_array(
        data, np.insert(starts, offsets[1:], starts[offsets[1:]])
    )
    return tokens.view(pa.large_string()).cast(pa.string()), offsets + np.arange(
        len(offsets)
    )
