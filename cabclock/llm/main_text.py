"""Main text extraction from web pages by maximum subsequence (Pasternack and Roth, 2009).

Words score positively and tags negatively. Articles are long runs of words with few tags, so the
contiguous region with the highest total score is the article, and one linear scan finds it.

A token's weight depends on its kind and its location relative to the page's marked article element:
inside, outside, or unmarked if there is no such element. The probability that such a token is
content is estimated from labelled pages. Words score that probability; tags are penalised in
proportion to its complement.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabclock.functions.hashing import hash_to_unit_interval
from cabclock.llm.html_tokens import Page, tokenize
from cabclock.llm.workers import (
    Columns,
    map_batches,
    clean_text_column,
    with_text_columns,
)

Weights = dict[tuple[str, str], float]

# Penalty, measured in words, for a tag that never occurs in content.
_TAG_COST = 6.0

# Prior content probabilities by kind and location, and the prior's pseudocount in tokens.
_PRIOR_BY_KIND = {
    "word": 0.9,
    "link_word": 0.1,
    "inline": 0.9,
    "paragraph": 0.95,
    "item": 0.7,
    "container": 0.2,
    "furniture": 0.2,
}
_PRIOR_BY_LOCATION = {"inside": 0.99, "outside": 0.01, "unmarked": None}
_PRIOR_TOKENS = 20


def label_by_markup(
    pages: DataFrame, max_pages: int = 5_000, html_col: str = "html"
) -> DataFrame:
    """Sample about ``max_pages`` pages by ``page_id`` hash and label them from their markup.

    The content span is the page's marked article element. Pages without one get null bounds.
    """

    def find_content_spans(markups: pa.Array) -> Columns:
        spans = [_marked_span(tokenize(markup)) for markup in markups.to_pylist()]
        return list(zip(*spans))

    sample = pages.where(
        hash_to_unit_interval(F.col("page_id")) * pages.count() < max_pages
    )
    return with_text_columns(
        sample, html_col, find_content_spans, "content_start long, content_end long"
    )


def fit_weights(labelled_pages: DataFrame, html_col: str = "html") -> Weights:
    """Fit token weights on pages whose content is ``html[content_start:content_end]``.

    Bounds are in code points, and rows with a null bound are ignored. With no labelled pages, the
    weights come from the priors alone.
    """

    def count_tokens(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts = Counter()
        for markup, start, end in zip(*batch.drop_null().to_pydict().values()):
            page = tokenize(markup)
            for token, location in zip(page.tokens, _token_locations(page)):
                # Tokens on marked pages also train the weights for unmarked pages.
                for location_key in {location, "unmarked"}:
                    counts[
                        token.kind, location_key, start <= token.position < end
                    ] += token.size
        if counts:
            yield [*zip(*counts), list(counts.values())]

    pages = labelled_pages.select(
        clean_text_column(html_col).alias("html"), "content_start", "content_end"
    )
    batch_counts = map_batches(
        pages, count_tokens, "kind string, place string, content boolean, n long"
    )
    totals = batch_counts.groupBy("kind", "place", "content").sum("n").collect()
    return weights_from_counts(Counter({tuple(key): n for *key, n in totals}))


def weights_from_counts(counts: Counter) -> Weights:
    """Compute smoothed weights from token counts keyed by ``(kind, location, is_content)``."""
    weights = {}
    for kind, kind_prior in _PRIOR_BY_KIND.items():
        for location, location_prior in _PRIOR_BY_LOCATION.items():
            content_count = counts[kind, location, True]
            other_count = counts[kind, location, False]
            pseudocount = _PRIOR_TOKENS * (location_prior or kind_prior)
            p_content = (content_count + pseudocount) / (
                content_count + other_count + _PRIOR_TOKENS
            )
            weights[kind, location] = (
                p_content if kind.endswith("word") else _TAG_COST * (p_content - 1)
            )
    return weights


def with_main_text(
    pages: DataFrame, weights: Weights, html_col: str = "html"
) -> DataFrame:
    """Add ``text``: the blocks of the highest-scoring region in page order, one per line.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles
    and boilerplate are dropped even inside the region. Null, empty or wordless pages produce an
    empty string. Ties go to the first region.
    """
    extract = partial(main_text, weights=weights)
    return with_text_columns(
        pages,
        html_col,
        lambda markups: [list(map(extract, markups.to_pylist()))],
        "text string",
    )


def main_text(markup: str, weights: Weights) -> str:
    page = tokenize(markup)
    tokens = page.tokens
    start, end = find_best_region(
        [
            token.size * weights[token.kind, location]
            for token, location in zip(tokens, _token_locations(page))
        ]
    )
    if start == end:
        return ""
    # Expand a region that starts or ends at an inline tag to the enclosing block boundaries.
    while start > 0 and tokens[start - 1].text != "\n":
        start -= 1
    while end < len(tokens) and tokens[end].text != "\n":
        end += 1
    blocks = "".join([token.text for token in tokens[start:end]]).split("\n")
    return "\n".join([" ".join(words) for block in blocks if (words := block.split())])


def find_best_region(scores: Sequence[float]) -> tuple[int, int]:
    """Return the maximum subarray's bounds (Kadane's algorithm); empty if no sum is positive."""
    best_sum, best_region = 0.0, (0, 0)
    running_sum, start = 0.0, 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum, best_region = running_sum, (start, end)
    return best_region


def _token_locations(page: Page) -> list[str]:
    if page.marked is None:
        return ["unmarked"] * len(page.tokens)
    return [
        "inside" if i in page.marked else "outside" for i in range(len(page.tokens))
    ]


def _marked_span(page: Page) -> tuple[int | None, int | None]:
    if page.marked is None:
        return None, None
    return (
        page.tokens[page.marked[0]].position,
        page.tokens[page.marked[-1]].position + 1,
    )
