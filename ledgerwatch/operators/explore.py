"""Exploration reports over the sources: numeric summaries, repeat counts, value frequencies, id-set
differences and identity-number checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numeric_describe(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per (label, frame, column): count, mean, sample std, min, quartiles (linear interpolation) and max.

    One aggregation per column; exact quartiles use Spark's percentile (a value-count map, compact for money and
    small integers).
    """
    parts = []
    for label, df, col in columns:
        x = F.col(col).cast("double")
        parts.append(df.agg(
            F.lit(label).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("stddev"), F.min(x).alias("min"),
            F.percentile(x, 0.25).alias("p25"), F.percentile(x, 0.5).alias("p50"), F.percentile(x, 0.75).alias("p75"),
            F.max(x).alias("max")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "column_name", F.col("count").cast("bigint"),
        *[F.when(F.col("count") > 0, F.col(c)).cast("double").alias(c) for c in ("mean",)],
        F.when(F.col("count") > 1, F.col("stddev")).cast("double").alias("stddev"),
        *[F.when(F.col("count") > 0, F.col(c)).cast("double").alias(c) for c in ("min", "p25", "p50", "p75", "max")])


def duplicate_counts(sets: list[tuple[str, DataFrame, str, list[str]]]) -> DataFrame:
    """Per (table, column set): rows, distinct values (NULL counted as one value) and repeats."""
    parts = []
    for table, df, label, cols in sets:
        n = df.agg(F.count("*").alias("n_rows"))
        d = df.select(*cols).distinct().agg(F.count("*").alias("n_distinct"))
        parts.append(n.crossJoin(d).select(F.lit(table).alias("table_name"), F.lit(label).alias("column_set"),
                                           "n_rows", "n_distinct"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_set", F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"),
                      (F.col("n_rows") - F.col("n_distinct")).cast("bigint").alias("n_repeats"))


def value_frequencies(df: DataFrame, column: str, top: int = 10) -> DataFrame:
    """The `top` most frequent raw values (case and spaces kept, NULL excluded), ties by value in code-point order.

    Values are counted with a grouped count; only the counted values (not the rows) are ordered for the top list.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("n_rows"))
    top_rows = counts.orderBy(F.desc("n_rows"), F.asc("value")).limit(top)
    w = Window.orderBy(F.desc("n_rows"), F.asc("value"))
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "value",
                           F.col("n_rows").cast("bigint"))


def id_set_differences(registry: DataFrame, identity: DataFrame, payments: DataFrame) -> DataFrame:
    """Distinct ids in one source but not another (exact text, NULL ids excluded), via anti joins."""
    def minus(left: DataFrame, lcol: str, right: DataFrame, rcol: str, check: str) -> DataFrame:
        lft = left.select(F.col(lcol).alias("id")).where(F.col("id").isNotNull()).distinct()
        rgt = right.select(F.col(rcol).alias("id")).where(F.col("id").isNotNull())
        return lft.join(rgt, "id", "left_anti").select(F.lit(check).alias("check"), "id")

    return (
        minus(payments, "beneficiary_id", registry, "beneficiary_id", "paid_not_registered")
        .unionByName(minus(registry, "beneficiary_id", identity, "linked_beneficiary_id",
                           "registered_without_identity"))
        .unionByName(minus(registry, "cnic", identity, "national_id_no", "cnic_not_in_identity"))
    )


def cnic_mismatch_report(registry: DataFrame, identity: DataFrame) -> DataFrame:
    """Registry rows whose linked identity record has a different number; format_only when the digits agree."""
    nid = identity.where(F.col("linked_beneficiary_id").isNotNull()).select(
        F.col("linked_beneficiary_id").alias("beneficiary_id"), "national_id_no",
        F.col("full_name").alias("identity_name"))
    reg = registry.select("row_id", "beneficiary_id", "full_name", F.col("cnic").alias("registry_cnic"))
    j = reg.join(nid, "beneficiary_id", "inner").where(
        F.col("registry_cnic").isNotNull() & F.col("national_id_no").isNotNull()
        & (F.col("registry_cnic") != F.col("national_id_no")))
    same_digits = F.regexp_replace("registry_cnic", r"[^0-9]", "") == F.regexp_replace("national_id_no", r"[^0-9]", "")
    return j.select("row_id", "beneficiary_id", "full_name", "registry_cnic", "national_id_no", "identity_name",
                    same_digits.alias("format_only"))


def cnic_length_check(registry: DataFrame, identity: DataFrame) -> DataFrame:
    """Distinct non-null registry CNICs and identity numbers whose length is not 13, with their digit count."""
    def bad(df: DataFrame, col: str, source: str) -> DataFrame:
        v = df.select(F.col(col).alias("value")).where(F.col("value").isNotNull()).distinct()
        return v.where(F.length("value") != 13).select(
            F.lit(source).alias("source"), "value", F.length("value").cast("int").alias("length"),
            F.length(F.regexp_replace("value", r"[^0-9]", "")).cast("int").alias("n_digits"))

    return bad(registry, "cnic", "registry").unionByName(bad(identity, "national_id_no", "identity_records"))


# Reference SQL (DuckDB) for the exploration reports.
def _describe_sql(label: str, table: str, expr: str) -> str:
    return f"""SELECT '{label}' AS column_name, count(x) AS count, avg(x) AS mean,
      CASE WHEN count(x) > 1 THEN stddev_samp(x) END AS stddev, min(x) AS min,
      quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
      FROM (SELECT CAST({expr} AS DOUBLE) AS x FROM {table})"""


def numeric_describe_sql() -> str:
    from ledgerwatch.operators.clean import CLEAN_PAYMENTS_SQL, CLEAN_REGISTRY_SQL

    return (f"WITH cr AS ({CLEAN_REGISTRY_SQL}), cp AS ({CLEAN_PAYMENTS_SQL}) "
            + " UNION ALL ".join([_describe_sql("registry.household_size", "cr", "household_size"),
                                  _describe_sql("registry.monthly_income_clean", "cr", "monthly_income_clean"),
                                  _describe_sql("payments.amount_pkr_clean", "cp", "amount_pkr_clean")]))


def _dup_sql(table: str, label: str, cols: list[str]) -> str:
    c = ", ".join(cols)
    return (f"SELECT '{table}' AS table_name, '{label}' AS column_set, (SELECT count(*) FROM {table}) AS n_rows, "
            f"(SELECT count(*) FROM (SELECT DISTINCT {c} FROM {table})) AS n_distinct")


def duplicate_counts_sql() -> str:
    from ledgerwatch import schemas

    def content(t):
        return [c for c in schemas.SOURCE_COLUMNS[t] if c != "row_id"]

    parts = [
        _dup_sql("registry", "all", content("registry")), _dup_sql("registry", "beneficiary_id", ["beneficiary_id"]),
        _dup_sql("registry", "cnic", ["cnic"]), _dup_sql("registry", "bank_account_number", ["bank_account_number"]),
        _dup_sql("identity_records", "all", content("identity_records")),
        _dup_sql("identity_records", "national_id_no", ["national_id_no"]),
        _dup_sql("identity_records", "linked_beneficiary_id", ["linked_beneficiary_id"]),
        _dup_sql("payments", "all", content("payments")), _dup_sql("payments", "disbursement_id", ["disbursement_id"]),
    ]
    return ("SELECT table_name, column_set, n_rows, n_distinct, n_rows - n_distinct AS n_repeats FROM ("
            + " UNION ALL ".join(parts) + ")")


VALUE_FREQUENCIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, value) AS INTEGER) AS rank, value, n_rows FROM (
  SELECT branch_or_agent_code AS value, count(*) AS n_rows FROM payments WHERE branch_or_agent_code IS NOT NULL
  GROUP BY branch_or_agent_code ORDER BY n_rows DESC, value LIMIT 10)
"""

ID_SET_DIFFERENCES_SQL = """
SELECT 'paid_not_registered' AS "check", id FROM (
  SELECT DISTINCT beneficiary_id AS id FROM payments WHERE beneficiary_id IS NOT NULL
  EXCEPT SELECT beneficiary_id FROM registry WHERE beneficiary_id IS NOT NULL)
UNION ALL
SELECT 'registered_without_identity', id FROM (
  SELECT DISTINCT beneficiary_id AS id FROM registry WHERE beneficiary_id IS NOT NULL
  EXCEPT SELECT linked_beneficiary_id FROM identity_records WHERE linked_beneficiary_id IS NOT NULL)
UNION ALL
SELECT 'cnic_not_in_identity', id FROM (
  SELECT DISTINCT cnic AS id FROM registry WHERE cnic IS NOT NULL
  EXCEPT SELECT national_id_no FROM identity_records WHERE national_id_no IS NOT NULL)
"""

CNIC_MISMATCH_REPORT_SQL = """
SELECT r.row_id, r.beneficiary_id, r.full_name, r.cnic AS registry_cnic, n.national_id_no,
  n.full_name AS identity_name,
  regexp_replace(r.cnic, '[^0-9]', '', 'g') = regexp_replace(n.national_id_no, '[^0-9]', '', 'g') AS format_only
FROM registry r JOIN identity_records n ON r.beneficiary_id = n.linked_beneficiary_id
WHERE r.cnic IS NOT NULL AND n.national_id_no IS NOT NULL AND r.cnic <> n.national_id_no
"""

CNIC_LENGTH_CHECK_SQL = """
SELECT 'registry' AS source, value, CAST(length(value) AS INTEGER) AS length,
  CAST(length(regexp_replace(value, '[^0-9]', '', 'g')) AS INTEGER) AS n_digits
FROM (SELECT DISTINCT cnic AS value FROM registry WHERE cnic IS NOT NULL) WHERE length(value) <> 13
UNION ALL
SELECT 'identity_records', value, CAST(length(value) AS INTEGER),
  CAST(length(regexp_replace(value, '[^0-9]', '', 'g')) AS INTEGER)
FROM (SELECT DISTINCT national_id_no AS value FROM identity_records WHERE national_id_no IS NOT NULL)
WHERE length(value) <> 13
"""

NUMERIC_DESCRIBE_SQL = numeric_describe_sql()
DUPLICATE_COUNTS_SQL = duplicate_counts_sql()
