"""Compute the connected components of an edge list by iterative graph contraction."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.sources.scratch import materialize, release

# Ranking nodes by value contracts a star centered on its smallest node in one step. After this many steps, nodes are
# ranked by a hash reseeded each step, which is expected to shrink any graph, even a long chain, by a constant factor.
_STEPS_BY_VALUE = 2


def _rank(step: int, node: str) -> Column:
    return F.col(node) if step < _STEPS_BY_VALUE else F.xxhash64(node, F.lit(step))


def _find_representatives(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbors."""
    rank = partial(_rank, step)
    min_endpoint = F.when(rank("one") < rank("other"), F.col("one")).otherwise(
        F.col("other")
    )
    candidates = edges.select(
        F.explode(F.array("one", "other")).alias("node"),
        min_endpoint.alias("component"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("component", rank("component")).alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabeled = edges.join(labels.toDF("one", "left"), "one").join(
        labels.toDF("other", "right"), "other"
    )
    non_loops = relabeled.filter(F.col("left") != F.col("right"))
    return non_loops.select(
        F.least("left", "right").alias("one"),
        F.greatest("left", "right").alias("other"),
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``one``, ``other``) with its ``component``, the ID of a member node.

    Each step merges every node into a representative and drops the resulting self-loops. Steps are materialized,
    so losing an executor recomputes at most one step. Representatives are computed with partial aggregation, and
    the joins read plain tables, which lets Spark split the skewed partition of a high-degree node.
    """
    edges = materialize(edges.select("one", "other"))
    step_labels = []
    while not step_labels or not edges.isEmpty():
        step_labels.append(materialize(_find_representatives(edges, len(step_labels))))
        previous_edges = edges
        edges = materialize(_contract_edges(edges, step_labels[-1]))
        release(previous_edges)
    release(edges)

    components = step_labels.pop()
    for labels in reversed(step_labels):
        joined = labels.join(components.toDF("component", "later"), "component", "left")
        resolved = materialize(
            joined.select("node", F.coalesce("later", "component").alias("component"))
        )
        release(labels, components)
        components = resolved
    return components
