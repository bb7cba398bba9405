"""Reading the source tables.

Sources arrive as Parquet (or CSV) files named after the table in one folder.  Every business column is text as
typed at source; `as_text` gives the all-text view the ingest stage validates and stages, and `conform` restores the
few typed columns (ingest order, household size, arrival time) when a staged all-text copy is read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas


#: Spark takes text equal to its null marker for null, so the marker is one that no file holds.
NEVER_WRITTEN = "\x00"


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on the file system that Spark would read it from."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one source table; CSV as `read_csv` does."""
    path = table_path(data_dir, name, fmt)
    return read_csv(spark, path) if fmt == "csv" else spark.read.parquet(path)


def read_csv(spark: SparkSession, *paths: str) -> DataFrame:
    """CSV files with a header, every column as text: an empty field is null and a quoted empty field is empty text.

    Quoted values keep commas, doubled quotes, line breaks and outer blanks.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"').option("multiLine", True)
    return reader.option("nullValue", NEVER_WRITTEN).option("emptyValue", "").csv(list(paths))


def delivered(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """The format in which a source table lies in the folder: Parquet, else CSV, else None."""
    return next((fmt for fmt in ("parquet", "csv") if path_exists(spark, table_path(data_dir, name, fmt))), None)


def source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One source table from its Parquet file or, where only a CSV file was delivered, from that with typed columns."""
    if delivered(spark, data_dir, name) == "csv":
        return conform(read_table(spark, data_dir, name, "csv"), name)
    return read_table(spark, data_dir, name)


def as_text(df: DataFrame) -> DataFrame:
    """Every column cast to string, names and order kept."""
    return df.select([F.col(c).cast("string").alias(c) for c in df.columns])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast the typed columns of `table` back to their types (a no-op on columns that already have them)."""
    typed = schemas.TYPED_COLUMNS.get(table, {})
    cols = []
    for name, dtype in df.dtypes:
        want = typed.get(name)
        if want and dtype != want:
            cols.append(F.col(name).try_cast(want).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(cols)


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, data_dir, schemas.REGISTRY)


def identity_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, data_dir, schemas.IDENTITY)


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return source(spark, data_dir, schemas.PAYMENTS)


def registry_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each registration reached the registry."""
    return source(spark, data_dir, schemas.ARRIVALS)


def answer_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planted-case answer key; only evaluation jobs read it, never a detector."""
    return source(spark, data_dir, schemas.ANSWER_KEY)
