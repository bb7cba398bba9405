"""Ranks, running totals and neighbours in a global order, without pulling all rows of the table or of a group into one task.

A window over a whole table or a large group is one task's work.  Here Spark sorts the rows by range, and each range keeps its
number and every row its place there (`in_order`).  What a row needs from earlier ranges is a small table, one row per range
and group, and windows reach over one range only.  The order must be total (end it with a unique key) so that the result doesn't
depend on the ranges.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.session import staged


def in_order(df: DataFrame, order: list[Column], keys: list[str]) -> DataFrame:
    """The rows sorted by keys and order, with _range and _place (from 0) of each."""
    ordered = df.orderBy(*keys, *order).withColumn("_id", F.monotonically_increasing_id())
    place = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return staged(ordered.select(*df.columns, F.shiftrightunsigned("_id", 33).alias("_range"), place.alias("_place")), "ordered")


def with_running_totals(df: DataFrame, order: list[Column], values: list[str], prefix: str = "cum_", keys: list[str] | None = None) -> DataFrame:
    """Add `prefix+v` = inclusive running total of each column in `values` over the total order `order`, within each group of
    the non-null `keys`; null values count as 0."""
    keys = keys or []
    rows = in_order(df, order, keys)
    number = {v: F.coalesce(F.col(v).cast("double"), F.lit(0.0)) for v in values}
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy(*keys, "_range").agg(*[F.sum(n).alias(f"_sum_{v}") for v, n in number.items()]).select(
        *keys, "_range", *[F.coalesce(F.sum(f"_sum_{v}").over(before), F.lit(0.0)).alias(f"_before_{v}") for v in values])
    here = Window.partitionBy(*keys, "_range").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(earlier, [*keys, "_range"]).select(
        *df.columns, *[(F.sum(n).over(here) + F.col(f"_before_{v}")).alias(f"{prefix}{v}") for v, n in number.items()])


def with_previous(df: DataFrame, order: list[Column], column: str, keys: list[str]) -> DataFrame:
    """Give each row the value that `column` has in the row before it, within each group of the non-null `keys`; a group's first
    row gets the value of its last."""
    rows = in_order(df, order, keys)
    ranges = Window.partitionBy(*keys).orderBy("_range")
    whole = ranges.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ends = rows.groupBy(*keys, "_range").agg(F.max_by(F.struct(column), "_place").alias("_end"))
    ends = ends.select(*keys, "_range", F.coalesce(F.lag("_end").over(ranges), F.last("_end").over(whole)).alias("_end"))
    here = F.lag(F.struct(column)).over(Window.partitionBy(*keys, "_range").orderBy("_place"))
    moved = rows.join(ends, [*keys, "_range"]).withColumn("_moved", F.coalesce(here, "_end")[column])
    return moved.select(*[F.col("_moved").alias(column) if c == column else c for c in df.columns])


#: Precision of the sketch that narrows down a percentile, and the most values read back without one.
SKETCH_ACCURACY = 100_000


def exact_percentile(df: DataFrame, column: str, share: float, accuracy: int = SKETCH_ACCURACY) -> float | None:
    """The interpolated percentile of the non-null values of a column (None without any), exact at every size.

    A sketch of bounded size gives two values with the wanted rank between them; the values below are only counted, and
    of those between, at most about 8 / accuracy of all, each different one is read back with its count.
    """
    values = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    around = [max(share - 4 / accuracy, 0.0), min(share + 4 / accuracy, 1.0)]
    n, (low, high) = values.agg(F.count("*"), F.coalesce(F.percentile_approx("v", around, accuracy),
                                                         F.array(F.lit(0.0), F.lit(0.0)))).first()
    if n == 0:
        return None
    below = 0
    if n > accuracy:
        below = values.where(F.col("v") < low).count()
        values = values.where(F.col("v").between(low, high))
    found = values.groupBy("v").count().toPandas().sort_values("v")
    last = found["count"].cumsum().to_numpy() + below  # rank of each value's last row, from 1
    position = share * (n - 1)
    lower, upper = (float(found["v"].iloc[last.searchsorted(rank + 1)]) for rank in (math.floor(position),
                                                                                     math.ceil(position)))
    return lower + (upper - lower) * (position - math.floor(position))


def with_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based rank (row number) over the total order `order`."""
    rows = in_order(df, order, [])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(earlier), "_range").select(*df.columns, (F.col("_before") + F.col("_place") + 1).alias(name))
