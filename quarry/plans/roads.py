"""Cheapest routes over the directed road network.

Input table ``road_links``: directed ``(src, dst, cost)`` links; costs are non-negative except
rare nulls and -1 markers, which are not usable links. Links may repeat with other costs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import shortest_paths
from quarry.session import read_table

SOURCE_NODE = 1
MAX_STEPS = 500


def _routes(spark: SparkSession, root: str, source: int, max_steps: int):
    return shortest_paths(read_table(spark, root, "road_links"), source, max_steps=max_steps)


def cheapest_routes(spark: SparkSession, root: str, source: int = SOURCE_NODE,
                    max_steps: int = MAX_STEPS) -> DataFrame:
    """Cost and predecessor of every node reachable from ``source``.

    Raises RuntimeError if costs still fall after ``max_steps``.
    """
    found = _routes(spark, root, source, max_steps)
    if not found.converged:
        raise RuntimeError(f"routes are not final after {max_steps} steps; raise max_steps")
    return found.distances.select(
        F.col("node").cast("bigint").alias("node"), "cost", F.col("prev").cast("bigint").alias("prev"))


def cheapest_routes_status(spark: SparkSession, root: str, source: int = SOURCE_NODE,
                           max_steps: int = MAX_STEPS) -> DataFrame:
    """Whether relaxation converged within its step cap, and the steps it took."""
    res = _routes(spark, root, source, max_steps)
    return spark.createDataFrame([(res.converged, res.steps, max_steps)],
                                 "converged boolean, steps int, max_steps int")
