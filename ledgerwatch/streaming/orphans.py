"""Payments to unregistered beneficiaries, while both the payment log and the registry arrive as streams.

One stateful stream reads both logs, keyed by groups of beneficiaries.  Its state is a single time per beneficiary: since when
they have been registered, as far as is known.  A payment that came before that time is reported at once.  When a registration
comes, or an earlier one than known, a row with the time clears what was reported before.  Reading the sink puts both together, so
the result doesn't depend on how the logs interleave, and what is kept doesn't grow with a beneficiary's payments.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerwatch.streaming.payments import key_group

REPORT = "row_id long, disbursement_id string, beneficiary_id string, ingested_at timestamp, registers boolean"


def _judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Report payments from before the registration, and the registration when it gets earlier."""
    known, news = dict(zip(*state.get)) if state.exists else {}, False
    for rows in batches:
        first = rows[rows["registers"]].sort_values("at", kind="mergesort").drop_duplicates("beneficiary_id")
        first = first[~(first["at"] >= first["beneficiary_id"].map(known).astype("float64"))]  # also where none is known
        if len(first):
            known.update(zip(first["beneficiary_id"].tolist(), first["at"].astype("int64").tolist()))
            news = True
        payments = rows[~rows["registers"]]
        reported = payments[~(payments["at"] >= payments["beneficiary_id"].map(known).astype("float64"))]
        if len(first) or len(reported):
            yield pd.concat([first, reported]).drop(columns=["at", "key_group"])
    if news:
        state.update((list(known), list(known.values())))


def orphaned_payment_reports(payments: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Reported payments, and registrations that clear them (with `registers`), as they become known.

    `arrivals` has the beneficiary_id and ingested_at of registrations.  Payments without a beneficiary are always reported.
    """
    paid = payments.select("row_id", "disbursement_id", "beneficiary_id", "ingested_at", F.lit(False).alias("registers"))
    registered = arrivals.where(F.col("beneficiary_id").isNotNull() & F.col("ingested_at").isNotNull()).select(
        F.lit(-1).cast("long").alias("row_id"), F.lit("").alias("disbursement_id"), "beneficiary_id", "ingested_at", F.lit(True).alias("registers"))
    both = paid.where(F.col("beneficiary_id").isNotNull()).unionByName(registered)
    judged = both.select("*", F.unix_micros("ingested_at").alias("at"), key_group("beneficiary_id")).groupBy("key_group").applyInPandasWithState(
        _judge, REPORT, "beneficiaries array<string>, registered_at array<long>", "append", GroupStateTimeout.NoTimeout)
    return judged.unionByName(paid.where(F.col("beneficiary_id").isNull()))


def orphaned_payments(reports: DataFrame) -> DataFrame:
    """What the reports say now: payments whose payee wasn't registered yet, and since when it has been (cleared_at)."""
    cleared = reports.where("registers").groupBy("beneficiary_id").agg(F.min("ingested_at").alias("cleared_at"))
    reported = reports.where("NOT registers").join(cleared, "beneficiary_id", "left")
    return reported.where(F.col("cleared_at").isNull() | (F.col("cleared_at") > F.col("ingested_at"))).select(
        "row_id", "disbursement_id", "beneficiary_id", "ingested_at", "cleared_at")
