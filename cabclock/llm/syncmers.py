"""Document fingerprints from closed syncmers (Edgar, 2021), using only built-in Spark functions.

A text is a sequence of symbols, words by default. A *k-mer* (``k`` consecutive symbols) is an
*anchor* if its minimum-hash *s-mer* (``s`` consecutive symbols) is at its start or end. Selection
depends only on the k-mer itself, so a copied passage has the same anchors in any context.
Every passage of ``2k - s - 1`` symbols contains at least one anchor, and about ``2 / (k - s + 1)``
of all k-mers are anchors.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Very long words are split. Scripts from U+2E80 up use no spaces, so each character is a symbol.
WORD_PATTERN = r"[!-\x{2E7F}]{1,24}|[^\x00-\x{2E7F}]"
CHARACTER_PATTERN = r"(?s)."

_HASH_DIGITS = 8


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer extractor.

    ``symbols`` is a regex matching one symbol, such as ``WORD_PATTERN`` or ``CHARACTER_PATTERN``.
    """

    k: int = 7
    s: int = 2
    symbols: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError(
                "The inner run must be shorter than the k-mer, and not empty"
            )

    def anchors(self, text: Column) -> Column:
        """Return an array of each anchor's ``position`` (zero-based, in symbols) and ``hash``.

        A text too short to contain an anchor is treated as a single anchor. A null text, or any
        other text without symbols, has no anchors.
        """
        symbols = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.symbols), 0
        )
        return _evaluate_once(symbols, self._anchors_of)

    def _anchors_of(self, symbols: Column) -> Column:
        def hash_smer(_: Column, start: Column) -> Column:
            return F.xxhash64(
                *[F.get(symbols, start + offset) for offset in range(self.s)]
            )

        def fall_back_to_full_text(anchors: Column) -> Column:
            too_short = (F.size(anchors) == 0) & (F.size(symbols) > 0)
            return F.when(too_short, F.array(_anchor(F.lit(0), symbols))).otherwise(
                anchors
            )

        return _evaluate_once(
            _evaluate_once(F.transform(symbols, hash_smer), self._closed),
            fall_back_to_full_text,
        )

    def _closed(self, smer_hashes: Column) -> Column:
        """Select the closed syncmers, given the hash of the s-mer starting at each position."""
        last_offset = self.k - self.s

        def is_closed(start: Column) -> Column:
            boundary_min = F.least(smer_hashes[start], smer_hashes[start + last_offset])
            inner_hashes = [
                smer_hashes[start + offset] for offset in range(1, last_offset)
            ]
            return reduce(
                and_,
                [boundary_min <= smer_hash for smer_hash in inner_hashes],
                F.lit(True),
            )

        def build_anchor(start: Column) -> Column:
            return _anchor(
                start,
                *[
                    smer_hashes[start + offset]
                    for offset in (*range(0, last_offset, self.s), last_offset)
                ],
            )

        starts = F.when(
            F.size(smer_hashes) >= self.k,
            F.sequence(F.lit(0), F.size(smer_hashes) - self.k),
        )
        return F.transform(
            F.filter(starts.otherwise(F.array()), is_closed), build_anchor
        )


def with_anchors(
    docs: DataFrame, syncmers: Syncmers = Syncmers(), text: str = "text"
) -> DataFrame:
    """Add an ``anchors`` column without a shuffle; see ``Syncmers.anchors``."""
    return docs.withColumn("anchors", syncmers.anchors(F.col(text)))


def fingerprint(anchors: Column) -> Column:
    """Concatenate anchor hashes in text order, 8 hex digits each. Equal texts give equal results."""
    hex_hashes = F.transform(
        anchors["hash"], lambda value: F.lpad(F.hex(value), _HASH_DIGITS, "0")
    )
    return F.array_join(hex_hashes, "")


def fingerprint_hashes(stored: Column) -> Column:
    """Parse a stored ``fingerprint`` back into the hashes of ``anchors["hash"]``."""
    hex_hashes = F.regexp_extract_all(stored, F.lit(f".{{{_HASH_DIGITS}}}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, 10).cast("long"))


def jaccard_similarity(hashes: Column, other_hashes: Column) -> Column:
    """Return the Jaccard similarity of two sets of anchor hashes, or 1.0 if both are empty."""
    intersection_size = F.size(F.array_intersect(hashes, other_hashes))
    return F.coalesce(
        F.try_divide(intersection_size, F.size(F.array_union(hashes, other_hashes))),
        F.lit(1.0),
    )


def matching_positions(anchors: Column, other_anchors: Column) -> Column:
    """Return the ``position`` and ``other_position`` of each hash present in both texts.

    For a repeated hash, the first occurrences are paired. Consecutive matches with the same offset
    indicate a copied passage.
    """

    def encode_positions(side: Column, sign: int) -> Column:
        return F.transform(
            side,
            lambda anchor: F.struct(
                anchor["hash"], (sign * (anchor.position + 1)).alias("at")
            ),
        )

    def match_adjacent(merged: Column) -> Column:
        def match_next(left: Column, index: Column) -> Column:
            right = F.get(merged, index + 1)
            pair = F.struct(
                (-left.at - 1).alias("position"), (right.at - 1).alias("other_position")
            )
            return F.when(
                (left["hash"] == right["hash"]) & (left.at < 0) & (right.at > 0), pair
            )

        return F.sort_array(F.array_compact(F.transform(merged, match_next)))

    # Negate one side's positions so that sorting makes the two first occurrences adjacent.
    return _evaluate_once(
        F.sort_array(
            F.concat(encode_positions(anchors, -1), encode_positions(other_anchors, 1))
        ),
        match_adjacent,
    )


def _anchor(position: Column, *content: Column) -> Column:
    digest = F.shiftrightunsigned(F.xxhash64(*content), 64 - 4 * _HASH_DIGITS)
    return F.struct(position.alias("position"), digest.alias("hash"))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often a lambda uses it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]
