"""The table store the jobs hand results over through: Parquet folders under one shared root.

Layout under `root`:
  clean/<table>/run_id=<id>   per-run clean copy          clean/<table>/latest   its newest copy, in versions
  store/<table>               loaded tables (beneficiaries, national_id_records, disbursements,
                              record_linkage_matches, fraud_signals); result tables are appended per run_id
  run_audit                   ingest status rows
Overwrites are whole-table or whole-partition, so re-running a step leaves the same tables (idempotent).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch.sources import versions
from ledgerwatch.sources.tables import path_exists

SIGNAL_SCHEMA = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("entity_type", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("signal_type", T.StringType()),
    T.StructField("score", T.DecimalType(6, 4)),
    T.StructField("run_id", T.StringType()),
    T.StructField("beneficiary_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
MATCH_SCHEMA = T.StructType([
    T.StructField("beneficiary_id", T.StringType()),
    T.StructField("matched_record_id", T.StringType()),
    T.StructField("match_method", T.StringType()),
    T.StructField("confidence_score", T.DecimalType(5, 4)),
    T.StructField("is_flagged", T.BooleanType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
STORE_TABLES = ["beneficiaries", "national_id_records", "disbursements", "record_linkage_matches", "fraud_signals"]
RESULT_TABLES = {"record_linkage_matches": MATCH_SCHEMA, "fraud_signals": SIGNAL_SCHEMA}
#: What the runs report about themselves: signals per type, and the tuned linkage threshold with its metrics.
REPORT_SCHEMA = T.StructType([
    T.StructField("method", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])
APPENDED = RESULT_TABLES | {"run_reports": REPORT_SCHEMA}
RUN_KEYS = {"record_linkage_matches": ["match_method", "run_id"]}


def now_utc():
    return datetime.now(timezone.utc).replace(tzinfo=None)


def write_clean(df: DataFrame, root: str, table: str, run_id: str) -> DataFrame:
    """Write a clean table twice, as the run's copy and as the newest version of its latest copy; return the latter."""
    df.write.mode("overwrite").parquet(f"{root}/clean/{table}/run_id={run_id}")
    spark = df.sparkSession
    versions.write(spark.read.parquet(f"{root}/clean/{table}/run_id={run_id}"), f"{root}/clean/{table}/latest")
    return read_clean(spark, root, table)


def read_clean(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The latest copy of a clean table."""
    return versions.read(spark, f"{root}/clean/{table}/latest")


def table_path(root: str, table: str) -> str:
    return f"{root}/store/{table}"


def overwrite_table(df: DataFrame, root: str, table: str, columns: list[str]) -> DataFrame:
    """Replace a store table with `df`'s listed columns, in that order; returns the table as stored."""
    df.select(*columns).write.mode("overwrite").parquet(table_path(root, table))
    return df.sparkSession.read.parquet(table_path(root, table))


def empty_result_table(spark: SparkSession, root: str, table: str) -> None:
    spark.createDataFrame([], RESULT_TABLES[table]).write.mode("overwrite").parquet(table_path(root, table))


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    path = table_path(root, table)
    if table in APPENDED and not path_exists(spark, path):
        return spark.createDataFrame([], APPENDED[table])
    if table in APPENDED:  # with its schema, or a run id such as 0042 would come back as a number
        names = [f.name for f in APPENDED[table].fields]
        return spark.read.schema(APPENDED[table]).parquet(path).select(*names)
    return spark.read.parquet(path)


def append_results(df: DataFrame, root: str, table: str, created_at: datetime | None = None) -> DataFrame:
    """Append result rows stamped with a creation time to a result table (partitioned by method and run_id so one run
    can be read back without scanning the others); re-appending a run of a method replaces that run's partition."""
    stamp = created_at or now_utc()
    fields = APPENDED[table].fields
    out = df.withColumn("created_at", F.lit(stamp).cast("timestamp"))
    out = out.select(*[F.col(f.name) if f.name in out.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    path = table_path(root, table)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*RUN_KEYS.get(table, ["method", "run_id"]))
     .parquet(path))
    return out


def run_inventory(signals: DataFrame) -> DataFrame:
    """Per (method, run_id): rows, first creation time and the sorted distinct signal types, oldest run first."""
    inv = signals.groupBy("method", "run_id").agg(
        F.count("*").alias("n_rows"),
        F.min("created_at").alias("first_created"),
        F.array_join(F.array_sort(F.collect_set("signal_type")), ", ").alias("signal_types"),
    )
    return inv.orderBy("first_created", "method", "run_id")


def latest_run_signals(signals: DataFrame, method: str, run_id: str | None = None, prefix: bool = False) -> DataFrame:
    """Rows of `method`'s newest run (latest creation time), or of the named run; an unknown run id is an error.

    The newest run is found with one aggregate (max_by over run ids) and joined back; the run_id partitioning
    prunes the scan to that run.
    """
    match = F.col("method").startswith(method) if prefix else (F.col("method") == method)
    rows = signals.where(match)
    if run_id is None:
        newest = rows.agg(F.max_by("run_id", "created_at").alias("run_id")).first()["run_id"]
        if newest is None:
            raise ValueError(f"no signals stored for method {method!r}")
        run_id = newest
    elif rows.where(F.col("run_id") == run_id).limit(1).count() == 0:
        raise ValueError(f"unknown run_id {run_id!r} for method {method!r}")
    return rows.where(F.col("run_id") == run_id).drop("created_at", "beneficiary_id")
