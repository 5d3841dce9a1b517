"""Stationary distribution of a random walk on a weighted graph (PageRank).

The iteration solves for *arrivals*, the visits that come from another node or from teleportation.
Self-loops are applied at the end in closed form, which saves most iterations::

    arrivals = teleport + inflow
    inflow = sum over incoming transitions of (arrivals at the source * transition share)

Once an iteration changes no node's arrivals by more than ``e * teleport``, each is within a factor
``1 +/- e`` of the solution, so the relative error bound holds even for the lowest-scoring node.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabclock.errors import NotConvergedError
from cabclock.functions.numbers import sum_or_zero
from cabclock.operators.joins import broadcast_if_small
from cabclock.sources.scratch import (
    IterationCheckpointer,
    materialize,
    materialize_with_metrics,
)

_MAX_ITERATIONS = 1000


def visit_shares(
    edges: DataFrame, follow: float = 0.85, accuracy: float = 0.001
) -> DataFrame:
    """Return each ``node`` and its PageRank ``score`` for edges ``(source, target, weight)``.

    Weights must be positive. With probability ``follow`` (the damping factor) the walk takes an
    edge in proportion to its weight; otherwise, and at dangling nodes, it teleports to a random
    node. Scores sum to 1, each with a relative error below ``accuracy``.
    """
    if not 0 <= follow < 1:
        raise ValueError("The walk needs a chance to jump")
    edges, (total_weight,) = materialize_with_metrics(edges, F.sum("weight"))
    nodes, (node_count,) = materialize_with_metrics(
        _compute_node_weights(edges, follow), F.count("*")
    )
    if node_count == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    transitions = materialize(_build_transitions(edges, nodes, node_count, follow))

    # Arrivals average 1 throughout. Initialize the inflow in proportion to incoming edge weight.
    state = nodes.withColumn(
        "inflow", follow * node_count * F.col("incoming") / total_weight
    )
    teleport = 1 - follow
    delta = F.col("inflow") - F.col("arrivals_before")
    checkpointer = IterationCheckpointer()
    for _ in range(_MAX_ITERATIONS):
        arrivals = state.select("node", (F.col("inflow") + teleport).alias("arrivals"))
        state, (mean_inflow, *delta_bounds) = checkpointer.advance(
            _step(transitions, broadcast_if_small(arrivals, node_count)),
            F.avg("inflow"),
            F.min(delta),
            F.max(delta),
        )
        teleport = 1 - mean_inflow
        # Normalizing the scores to sum to 1 can double the error.
        if all(
            abs(value + teleport) <= teleport * accuracy / (2 + accuracy)
            for value in delta_bounds
        ):
            return _scores(state.join(nodes, "node"), teleport)
    raise NotConvergedError("The visit shares did not settle")


def _compute_node_weights(edges: DataFrame, follow: float) -> DataFrame:
    """Compute each node's ``incoming`` and ``outgoing`` weight and visits per arrival (``stay``)."""

    def build_endpoint(node_column: str, is_outgoing: bool) -> Column:
        return F.struct(
            F.col(node_column).alias("node"), F.lit(is_outgoing).alias("leaves")
        )

    def sum_weight_if(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("weight")))

    endpoints = edges.select(
        "*",
        F.inline(
            F.array(build_endpoint("source", True), build_endpoint("target", False))
        ),
    )
    is_outgoing = F.col("leaves")
    self_loop_weight = sum_weight_if(is_outgoing & (F.col("source") == F.col("target")))
    self_loop_prob = follow * F.zeroifnull(
        F.try_divide(self_loop_weight, sum_weight_if(is_outgoing))
    )
    return endpoints.groupBy("node").agg(
        sum_weight_if(~is_outgoing).alias("incoming"),
        sum_weight_if(is_outgoing).alias("outgoing"),
        (1 / (1 - self_loop_prob)).alias("stay"),
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, follow: float
) -> DataFrame:
    """Compute the share of a node's arrivals that propagates to each other node.

    Every node also gets a self-loop with share 0, which keeps the node in each iteration's result
    and carries over its arrivals from the previous iteration.
    """
    out_edges = edges.where(F.col("source") != F.col("target")).withColumnRenamed(
        "source", "node"
    )
    share = follow * F.col("stay") * F.col("weight") / F.col("outgoing")
    transitions = out_edges.join(broadcast_if_small(nodes, node_count), "node")
    self_loops = nodes.select(
        "node", F.col("node").alias("target"), F.lit(0.0).alias("share")
    )
    return transitions.select("node", "target", share.alias("share")).unionByName(
        self_loops
    )


def _step(transitions: DataFrame, arrivals: DataFrame) -> DataFrame:
    is_self_loop = F.col("node") == F.col("target")
    by_target = transitions.join(arrivals, "node").groupBy("target")
    return by_target.agg(
        F.sum(F.col("arrivals") * F.col("share")).alias("inflow"),
        F.sum(F.when(is_self_loop, F.col("arrivals"))).alias("arrivals_before"),
    ).withColumnRenamed("target", "node")


def _scores(state: DataFrame, teleport: float) -> DataFrame:
    visits = state.select(
        "node", ((F.col("inflow") + teleport) * F.col("stay")).alias("visits")
    )
    total = visits.agg(F.sum("visits")).scalar()
    return visits.select("node", (F.col("visits") / total).alias("score"))
