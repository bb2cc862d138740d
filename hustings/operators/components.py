"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge count never increases, and long paths halve in length at each step instead of shrinking
one edge at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hustings.operators.skew import salted_join
from hustings.sources.folders import materialize


def _find_min_roots(links: DataFrame, by: Sequence[str]) -> DataFrame:
    return links.groupBy(*by, "node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Replace each edge's root with that root's own minimum root, if it has one."""
    min_roots = _find_min_roots(links, by).withColumnRenamed("node", "root")
    joined = salted_join(links, min_roots, [*by, "root"], "left", spread_by=["node"])
    return joined.select(*by, "node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep only each node's minimum root and connect its other roots to that minimum."""
    joined = salted_join(
        links, _find_min_roots(links, by), [*by, "node"], spread_by=["root"]
    )
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(*by, node.alias("node"), F.col("lowest").alias("root"))


def _has_converged(links: DataFrame, by: Sequence[str]) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = links.select(
        *by, F.posexplode(F.array("node", "root")).alias("as_root", "name")
    )
    degrees = endpoints.groupBy(*by, "name").agg(
        F.count("*").alias("n"), F.min("as_root").alias("as_root")
    )
    return degrees.filter((F.col("as_root") == 0) & (F.col("n") > 1)).isEmpty()


def find_connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Map each ``node`` in the ``a``-``b`` edge list to ``root``, its component's minimum node.

    Root nodes have no output row. Each ``by`` group is treated as a separate graph.
    """
    endpoints = [F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")]
    links = materialize(
        edges.filter(F.col("a") != F.col("b")).select(*by, *endpoints).distinct()
    )
    step, next_step = _small_star, _large_star
    while not _has_converged(links, by):
        links = materialize(step(links, by).distinct())
        step, next_step = next_step, step
    return links
