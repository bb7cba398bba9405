"""Duplicate registrations on arrival: a pair is reported when its later registration comes in.

Which registrations resemble each other follows from the registry's details, and is worked out once.  The stream of arrivals then
only has to say when both of a pair are there: its state is two times per pair of which one has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT = "beneficiary_id_a string, beneficiary_id_b string, combined_score double, arrived_a timestamp, arrived_b timestamp"
BOTH_ARRIVED = "arrived_a IS NOT NULL AND arrived_b IS NOT NULL"


def arrived_pairs(arrivals: DataFrame, pairs: DataFrame) -> DataFrame:
    """Since when both registrations of each scored pair have been there, as far as is known (a running table, update mode).

    `arrivals` is a stream of beneficiary_id and ingested_at; a registration may come again, and counts from its first time.
    """
    members = pairs.select("beneficiary_id_a", "beneficiary_id_b", "combined_score", F.explode(F.array("beneficiary_id_a", "beneficiary_id_b")).alias("beneficiary_id"))
    came = arrivals.select("beneficiary_id", "ingested_at").join(members, "beneficiary_id")
    return came.groupBy("beneficiary_id_a", "beneficiary_id_b", "combined_score").agg(*[
        F.min(F.when(F.col("beneficiary_id") == F.col(f"beneficiary_id_{side}"), F.col("ingested_at"))).alias(f"arrived_{side}") for side in "ab"])


def reported_duplicates(reports: DataFrame) -> DataFrame:
    """The pairs that the stream has reported: the later registration (at equal times the greater id), the earlier one, their
    score, and when the later one came."""
    pair = reports.groupBy("beneficiary_id_a", "beneficiary_id_b", "combined_score").agg(F.min("arrived_a").alias("a"), F.min("arrived_b").alias("b"))
    a_is_new = F.col("a") > F.col("b")
    return pair.select(
        F.when(a_is_new, F.col("beneficiary_id_a")).otherwise(F.col("beneficiary_id_b")).alias("new_id"),
        F.when(a_is_new, F.col("beneficiary_id_b")).otherwise(F.col("beneficiary_id_a")).alias("earlier_id"),
        "combined_score", F.greatest("a", "b").alias("detected_at"))
