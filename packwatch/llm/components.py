"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from packwatch.sources.sinks import materialize


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """Return ``node`` and ``component``, its smallest reachable node, for every
    node that has a link to another one.

    Every link is turned towards the smallest neighbour of its larger and then
    of its smaller end, until each node points straight at its component.  The
    number of rounds grows with the logarithm of the longest chain.  Minima are
    partial aggregates and only links move between tasks, so neither a node
    with very many links nor a very large component is gathered in one place.
    Links with a NULL end are ignored.
    """
    a, b = F.col(left), F.col(right)
    edges = materialize(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "links",
    )
    seen = _summary(edges)
    while seen[0]:
        edges = materialize(_towards_low(_towards_high(edges)), "links")
        now = _summary(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _summary(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.select(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]


def _towards_high(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        edges.select("low", "high")
    )
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (
        both.join(least, "node")
        .where("other > node")
        .select(F.col("other").alias("high"), F.col("least").alias("low"))
        .distinct()
    )


def _towards_low(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.select("high", F.col("least").alias("low"))).distinct()
