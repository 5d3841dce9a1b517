"""Window functions over groups that are too large for one task.

A standard window sends each group to a single task. Here the rows are first range-partitioned into
*blocks* of roughly equal size. Windows run within each block, and cross-block state, such as the
running total or the preceding row, is carried over through one summary row per block.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cabclock.sources.scratch import materialize

_GROUP, _BLOCK = "_group", "_block"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class BlockFunction:
    """A window function evaluated across blocks in three steps."""

    # Aggregates a block into a summary, given each row's sort key.
    summarize: Callable[[Column], Column]
    # Computes a block's carry-over value, given the summaries and a window over the group's blocks.
    inherit: Callable[[Column, WindowSpec], Column]
    # Computes a row's result, given the carry-over value and a window over the block's rows.
    finish: Callable[[Column, WindowSpec], Column]


def running_sum(value: Column) -> BlockFunction:
    """Return the group's cumulative sum through the current row. ``value`` must not be null."""
    return BlockFunction(
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carry, window: F.zeroifnull(carry)
        + F.sum(value).over(window.rowsBetween(*_CUMULATIVE_FRAME)),
    )


def group_sum(value: Column) -> BlockFunction:
    """Return the sum over the whole group."""
    return BlockFunction(
        lambda _: F.sum(value),
        lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        lambda total, window: F.coalesce(
            total, F.sum(value).over(window.rowsBetween(*_UNBOUNDED_FRAME))
        ),
    )


def previous_row(*columns: str) -> BlockFunction:
    """Return the previous row's ``columns`` as a struct, or null for the group's first row."""
    row = F.struct(*columns)
    return BlockFunction(
        lambda sort_key: F.max_by(row, sort_key),
        lambda summary, window: F.lag(summary).over(window),
        lambda carry, window: F.coalesce(F.lag(row).over(window), carry),
    )


def next_row(*columns: str) -> BlockFunction:
    """Return the next row's ``columns`` as a struct, or null for the group's last row."""
    row = F.struct(*columns)
    return BlockFunction(
        lambda sort_key: F.min_by(row, sort_key),
        lambda summary, window: F.lead(summary).over(window),
        lambda carry, window: F.coalesce(F.lead(row).over(window), carry),
    )


def last_non_null(value: Column) -> BlockFunction:
    """Forward-fill: return the last non-null value up to and including the current row."""
    return BlockFunction(
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, window: F.last(summary, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        lambda carry, window: F.coalesce(
            F.last(value, True).over(window.rowsBetween(*_CUMULATIVE_FRAME)), carry
        ),
    )


@dataclass(frozen=True)
class OrderedBlocks:
    """Grouped, ordered rows range-partitioned into blocks. Create with ``OrderedBlocks.of``."""

    _rows: DataFrame
    _order: Sequence[str]
    _block_count: int

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedBlocks":
        """Range-partition ``df`` into one block per shuffle partition, or fewer for small inputs.

        Null keys form their own group. The ``order`` columns must have no ties within a group.
        """
        blocks = df.repartitionByRange(*keys, *order).withColumns(
            {
                _GROUP: F.struct(*keys) if keys else F.lit(0),
                _BLOCK: F.spark_partition_id(),
            }
        )
        # Range boundaries are sampled, so materialize to give every reader the same blocks.
        blocks = materialize(blocks)
        return cls(blocks, order, _block_count=len(blocks.inputFiles()))

    def with_columns(self, **functions: BlockFunction) -> "OrderedBlocks":
        """Add one new column for each function."""
        window = Window.partitionBy(_GROUP, _BLOCK).orderBy(*self._order)
        # One task per block; hash partitioning would give some tasks several and others none.
        blocks = self._rows.repartitionById(self._block_count, _BLOCK)
        carry_df = F.broadcast(self._inherited(functions))
        df = blocks.join(carry_df, [_GROUP, _BLOCK], "left").withColumns(
            {
                name: function.finish(F.col(name), window)
                for name, function in functions.items()
            }
        )
        return replace(self, _rows=df)

    def where(self, condition: Column) -> "OrderedBlocks":
        """Filter rows, preserving their blocks, so later functions see only the matching rows."""
        return replace(self, _rows=materialize(self._rows.where(condition)))

    def rows(self) -> DataFrame:
        return self._rows.drop(_GROUP, _BLOCK)

    def _inherited(self, functions: dict[str, BlockFunction]) -> DataFrame:
        """Compute carry-over values for groups that span multiple blocks.

        Returns at most two rows per block, as only its first and last groups can cross a boundary.
        """
        sort_key = F.struct(*self._order)
        window = Window.partitionBy(_GROUP).orderBy(_BLOCK)
        summaries = self._rows.groupBy(_GROUP, _BLOCK).agg(
            *[
                function.summarize(sort_key).alias(name)
                for name, function in functions.items()
            ]
        )
        carry_columns = {
            name: fn.inherit(F.col(name), window) for name, fn in functions.items()
        }
        spans_blocks = F.count("*").over(window.rowsBetween(*_UNBOUNDED_FRAME)) > 1
        return (
            summaries.withColumns({**carry_columns, "_cut": spans_blocks})
            .where("_cut")
            .drop("_cut")
        )
