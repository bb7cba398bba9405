"""Payment deliveries: CSV files that arrive from time to time and may be sent again.

Each delivery is a part of the clean payment table with versions of its own.  Loading it again gives its part a new version
and touches no other, so the table doesn't depend on the order of loading or on how often a delivery came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.operators.clean import clean_payments_core, mark_orphans
from ledgerwatch.sources import tables, versions

COLUMNS = ["delivery", "row_id", "disbursement_id", "beneficiary_id", "bank_account_number", "disbursement_cycle",
           "branch_or_agent_code", "ingested_at", "status_clean", "disbursement_date_clean", "amount_pkr_clean", "data_quality_flags"]


def load_delivery(spark: SparkSession, root: str, delivery: str, *files: str) -> str:
    """Clean the CSV files of one delivery and make them its part of the table; returns the name of the new version.

    `delivery` names the part, such as 2025-03.  The files need the payment log's core columns; others may be missing.
    """
    if not delivery or set(delivery) & set("/:="):
        raise ValueError(f"a delivery needs a name that can be a folder: {delivery!r}")
    rows = tables.read_csv(spark, *files)
    missing = set(schemas.CORE_COLUMNS[schemas.PAYMENTS]) - set(rows.columns)
    if missing:
        raise ValueError(f"delivery {delivery} lacks {sorted(missing)}")
    absent = [c for c in schemas.SOURCE_COLUMNS[schemas.PAYMENTS] if c not in rows.columns]
    clean = clean_payments_core(rows.withColumns({c: F.lit(None).cast("string") for c in absent}) if absent else rows)
    return versions.write(clean.withColumn("delivery", F.lit(delivery)).select(*COLUMNS), f"{root}/payments/{delivery}")


def read_payments(spark: SparkSession, root: str, registry: DataFrame) -> DataFrame:
    """The clean payments of all deliveries, with orphans judged against the registry as it is now."""
    paths = [versions.current_path(spark, folder) for folder in versions.folders(spark, f"{root}/payments")]
    if not paths:
        raise FileNotFoundError(f"no delivery has been loaded into {root}")
    return mark_orphans(spark.read.parquet(*paths).select(*COLUMNS), registry)
