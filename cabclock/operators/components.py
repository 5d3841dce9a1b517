"""Connected components by alternating star contraction.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabclock.operators.joins import join_lookup
from cabclock.sources.scratch import IterationCheckpointer


def component_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its component's ``root``.

    Node IDs are integers, and the root is the component's smallest. Roots have no output row.
    """
    high = F.greatest("a", "b").alias("high")
    low = F.least("a", "b").alias("low")
    links = links.where(F.col("a") != F.col("b")).select(high, low)
    # An iteration only lowers endpoint IDs or merges edges, so unchanged totals mean convergence.
    totals = [F.count("*"), F.sum(F.col("high").cast("decimal(20)") + F.col("low"))]
    checkpointer = IterationCheckpointer()
    previous_metrics = None
    while True:
        links, metrics = checkpointer.advance(links.distinct(), *totals)
        link_count = metrics[0]
        if metrics == previous_metrics or link_count == 0:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        links = _small_star(_large_star(links, link_count), link_count)
        previous_metrics = metrics


def _large_star(links: DataFrame, link_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _lowest_neighbours(links).withColumnRenamed("high", "low")
    joined = join_lookup(links, min_neighbours, ["low"], "left", link_count)
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(links: DataFrame, link_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(
        links, _lowest_neighbours(links), ["high"], "inner", link_count
    )
    high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("lowest").alias("low"))


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("high").agg(F.min("low").alias("lowest"))
