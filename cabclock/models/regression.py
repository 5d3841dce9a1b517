"""Stagewise linear regression on one feature: a global fit followed by per-group corrections.

Each stage fits a per-group regression to the residuals of the previous stages. Corrections for
small groups shrink towards zero and unseen groups get none, so every row has a prediction. The
input is scanned once to compute five sums per combination of group keys. These are sufficient
statistics for least squares, so all stages are fitted from them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.functions.hashing import row_hash
from cabclock.functions.numbers import is_finite
from cabclock.operators.joins import join_lookup
from cabclock.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class Stage:
    """A per-group linear correction. Null keys form their own group."""

    by: tuple[str, ...]
    # Shrinkage strength: a group with this many rows gets half of its unregularized correction.
    prior_rows: float = 10.0


@dataclass(frozen=True)
class Task:
    """The target column, feature column and correction stages of one regression."""

    target: str
    feature: str
    stages: Sequence[Stage] = ()


def compute_sufficient_stats(
    rows: DataFrame, tasks: Sequence[Task], also_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the row count (``rows``) and each task's sufficient statistics per group in one scan.

    A task's statistics only include rows where both its feature and its target are finite.
    """

    def build_stats_struct(task: Task) -> Column:
        x, y = F.col(task.feature), F.col(task.target)
        terms = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y}
        both_finite = is_finite(x + y)
        totals = [
            F.sum(F.when(both_finite, term)).alias(name) for name, term in terms.items()
        ]
        return F.struct(*totals).alias(task.target)

    keys = {
        *also_by,
        *(name for task in tasks for stage in task.stages for name in stage.by),
    }
    by_group = rows.groupBy(*sorted(keys))
    return materialize(
        by_group.agg(F.count("*").alias("rows"), *map(build_stats_struct, tasks))
    )


@dataclass(frozen=True)
class StagedRegression:
    feature: str
    intercept: float
    slope: float
    # One (stage, per-group coefficients, group count) tuple per stage.
    corrections: Sequence[tuple[Stage, DataFrame, int]] = ()

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        target: str,
        feature: str,
        stages: Sequence[Stage] = (),
        default: float = 0.0,
    ) -> "StagedRegression":
        """Fit on rows with a finite feature and target; if there are none, predict ``default``."""
        task = Task(target, feature, stages)
        return cls.from_sums(compute_sufficient_stats(rows, [task]), task, default)

    @classmethod
    def from_sums(
        cls, stats: DataFrame, task: Task, default: float = 0.0
    ) -> "StagedRegression":
        """Fit one task from the output of ``compute_sufficient_stats``."""
        keys = {name for stage in task.stages for name in stage.by}
        sums = stats.select(*keys, f"{task.target}.*").where(F.col("n") > 0)
        intercept, slope = sums.agg(*_ridge_coefficients(0.0)).first()
        if intercept is None:
            return cls(task.feature, default, 0.0)

        sums = _residual_sums(sums, F.lit(intercept), F.lit(slope))
        corrections = []
        for stage in task.stages:
            groups = sums.groupBy(row_hash(stage.by).alias("_group"))
            coeffs, (group_count,) = materialize_with_metrics(
                groups.agg(*_ridge_coefficients(stage.prior_rows)), F.count("*")
            )
            corrections.append((stage, coeffs, group_count))
            sums = _join_coefficients(sums, *corrections[-1])
            sums = _residual_sums(sums, F.col("_intercept"), F.col("_slope")).drop(
                *coeffs.columns
            )
        return cls(task.feature, intercept, slope, corrections)

    def predict(self, rows: DataFrame, output_column: str) -> DataFrame:
        """Add predictions as ``output_column``, which is null only where the feature is null."""
        x = F.col(self.feature)
        rows = rows.withColumn(output_column, self.intercept + self.slope * x)
        for stage, coeffs, group_count in self.corrections:
            corrected = F.col(output_column) + F.zeroifnull(
                F.col("_intercept") + F.col("_slope") * x
            )
            rows = _join_coefficients(rows, stage, coeffs, group_count)
            rows = rows.withColumn(output_column, corrected).drop(*coeffs.columns)
        return rows


def _ridge_coefficients(prior_rows: float) -> list[Column]:
    """Build the aggregates for a ridge fit. A constant feature gives slope 0, not undefined."""
    n, x, y, xx, xy = map(F.sum, ["n", "x", "y", "xx", "xy"])
    slope = (xy - x * y / n) / (xx - x * x / n + max(prior_rows, 1.0))
    intercept = y / (n + prior_rows) - slope * x / n
    return [intercept.alias("_intercept"), slope.alias("_slope")]


def _residual_sums(sums: DataFrame, intercept: Column, slope: Column) -> DataFrame:
    """Return the sufficient statistics of the residuals from the given linear fit."""
    n, x, y, xx, xy = map(F.col, ["n", "x", "y", "xx", "xy"])
    return sums.withColumns(
        {"y": y - intercept * n - slope * x, "xy": xy - intercept * x - slope * xx}
    )


def _join_coefficients(
    rows: DataFrame, stage: Stage, coeffs: DataFrame, group_count: int
) -> DataFrame:
    keyed = rows.withColumn("_group", row_hash(stage.by))
    return join_lookup(keyed, coeffs, ["_group"], "left", group_count)
