"""Spark session settings and the shared work folder the jobs write to."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: ANSI casts (dirty text goes through try_* functions), AQE with skew-join
# splitting, UTC timestamps, Arrow for the few vectorised Python steps.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "ledgerwatch", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for staged, clean and result tables: the cluster's `spark.checkpoint.dir`.

    On a local session without that setting a fresh private folder is created and registered as the checkpoint
    folder, so local runs and tests work; a cluster session without it is an error, because a machine-local folder
    is not visible to other executors.
    """
    sc = spark.sparkContext
    if id(sc) in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[id(sc)]
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not (sc.master or "").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="ledgerwatch-")
    _LOCAL_ROOTS[id(sc)] = root
    sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, not yet existing folder under the work root for one run of a job."""
    import uuid

    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, kind: str) -> DataFrame:
    """Write `df` once as Parquet under the work root and read it back.

    Later steps then don't compute it again, also after an executor is lost, and read only the columns and rows they need.
    """
    path = fresh_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
