"""Connected components of a link table, by alternating star steps on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import staged, with_group


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b), where component is the smallest node it can reach.

    Each round ties the larger neighbours of every node to its smallest one, then each node and its smaller neighbours
    to the smallest of these.  Paths shorten by about half a round, so rounds grow with the logarithm of the longest
    path.  Each round's links are written once to the shared folder.  Links with a null end are left out.
    """
    state, now = None, staged(_directed(links), "links")
    while True:
        after = _state(now)
        if after == state:
            break
        state = after
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = _with_least(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = _with_least(_directed(near))
        tied = down.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            down.select("a", F.col("least").alias("b")))
        now = staged(_directed(tied), "links")
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(now.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _directed(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _with_least(links: DataFrame) -> DataFrame:
    """Add the smallest of each node `a` and its neighbours `b`."""
    found = with_group(links, "a", "b", "_min", F.min("b"))
    return found.withColumn("least", F.least("a", "_min")).drop("_min")


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
