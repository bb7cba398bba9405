"""Cleaning jobs: flag, never drop.

Each job keeps every source row and every source column unchanged and adds cleaned columns next to them:
standard categories, parsed dates, capped money, missing-value and duplicate flags, and the list of true flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.cleaning import clean_money, flag_list, parse_date, parse_failed, standardise
from ledgerwatch.sources.tables import conform


def content_digest(columns: list[str]) -> Column:
    """SHA-256 of the values of some columns: equal for rows that are equal in all of them (NULLs compare equal), and only for those."""
    texts = [F.col(c).cast("string") for c in columns]
    sized = [F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*sized).cast("binary"), 256))


def duplicate_row_flag(df: DataFrame, key_columns: list[str], name: str = "is_duplicate_row") -> DataFrame:
    """Mark every copy of a row that repeats in all `key_columns` (NULLs compare equal).

    Rows are compared by a digest of their content, so no shuffle moves the content itself and callers pay only for the
    columns they read.  Copies are counted with a grouped count, which Spark combines map-side before the shuffle, so a content
    group holding a large share of all rows costs one pre-aggregated row per task instead of one hot partition; AQE splits a
    skewed join partition if one remains.
    """
    rows = df.withColumn("_content", content_digest(key_columns))
    repeated = rows.groupBy("_content").count().where(F.col("count") > 1).select("_content", F.lit(True).alias("_repeat"))
    return rows.join(repeated, "_content", "left").select(*df.columns, F.coalesce(F.col("_repeat"), F.lit(False)).alias(name))


def clean_registry(registry: DataFrame) -> DataFrame:
    """Clean registry rows: gender and status spellings, the two dates, monthly income (cap 100000), missing phone
    and address, exact-copy flag and the flag list."""
    src = conform(registry, schemas.REGISTRY).select(*schemas.SOURCE_COLUMNS[schemas.REGISTRY])
    content = [c for c in schemas.SOURCE_COLUMNS[schemas.REGISTRY] if c != "row_id"]
    flagged = duplicate_row_flag(src, content)
    dob = parse_date("date_of_birth")
    reg = parse_date("registration_date")
    income, income_flag = clean_money("monthly_income_pkr", schemas.INCOME_CAP)
    out = flagged.select(
        *schemas.SOURCE_COLUMNS[schemas.REGISTRY],
        standardise("gender", schemas.GENDER_MAP).alias("gender_clean"),
        standardise("status", schemas.REGISTRY_STATUS_MAP).alias("status_clean"),
        dob.alias("date_of_birth_clean"),
        parse_failed("date_of_birth", dob).alias("dob_parse_failed"),
        reg.alias("registration_date_clean"),
        parse_failed("registration_date", reg).alias("reg_date_parse_failed"),
        income.alias("monthly_income_clean"),
        income_flag.alias("income_flag"),
        F.col("phone_number").isNull().alias("phone_missing"),
        F.col("address_line").isNull().alias("address_missing"),
        "is_duplicate_row",
    )
    return out.withColumn("data_quality_flags", flag_list(schemas.REGISTRY_FLAGS))


def clean_identity_records(identity: DataFrame) -> DataFrame:
    """Clean identity records: gender spelling, date of birth and issue date, missing id status; records without a
    linked beneficiary are kept and only marked."""
    src = conform(identity, schemas.IDENTITY).select(*schemas.SOURCE_COLUMNS[schemas.IDENTITY])
    dob = parse_date("date_of_birth")
    issue = parse_date("id_issue_date")
    out = src.select(
        *schemas.SOURCE_COLUMNS[schemas.IDENTITY],
        standardise("gender", schemas.GENDER_MAP).alias("gender_clean"),
        dob.alias("date_of_birth_clean"),
        parse_failed("date_of_birth", dob).alias("dob_parse_failed"),
        issue.alias("id_issue_date_clean"),
        parse_failed("id_issue_date", issue).alias("issue_date_parse_failed"),
        F.col("id_status").isNull().alias("id_status_missing"),
        F.col("linked_beneficiary_id").isNull().alias("no_linked_beneficiary"),
    )
    return out.withColumn("data_quality_flags", flag_list(schemas.IDENTITY_FLAGS))


def registry_ids(registry: DataFrame) -> DataFrame:
    """Distinct non-null registry beneficiary ids (the lookup for existence checks)."""
    return registry.select("beneficiary_id").where(F.col("beneficiary_id").isNotNull()).distinct()


def mark_orphans(payments: DataFrame, registry: DataFrame, name: str = "orphaned_beneficiary_flag") -> DataFrame:
    """Add `name`: the payee id is NULL or equals no registry beneficiary_id (existence join on distinct ids)."""
    known = registry_ids(registry).withColumn("_known", F.lit(True))
    joined = payments.join(known, "beneficiary_id", "left")
    return joined.select(*payments.columns, F.col("_known").isNull().alias(name))


def clean_payments_core(payments: DataFrame) -> DataFrame:
    """The row-local part of payment cleaning: status spelling, payment date, amount (cap 10000), missing method
    and the flag list.  Needs no other row, so it also runs on a stream."""
    src = conform(payments, schemas.PAYMENTS).select(*schemas.SOURCE_COLUMNS[schemas.PAYMENTS])
    date = parse_date("disbursement_date")
    amount, amount_flag = clean_money("amount_pkr", schemas.AMOUNT_CAP)
    out = src.select(
        *schemas.SOURCE_COLUMNS[schemas.PAYMENTS],
        standardise("status", schemas.PAYMENT_STATUS_MAP).alias("status_clean"),
        date.alias("disbursement_date_clean"),
        parse_failed("disbursement_date", date).alias("disb_date_parse_failed"),
        amount.alias("amount_pkr_clean"),
        amount_flag.alias("amount_flag"),
        F.col("payment_method").isNull().alias("payment_method_missing"),
    )
    return out.withColumn("data_quality_flags", flag_list(schemas.PAYMENT_FLAGS))


def legacy_shared_account_flag(payments: DataFrame, name: str = "shared_bank_account_flag") -> DataFrame:
    """Legacy account flag: the non-null account appears on more than 3 payment rows (copies count)."""
    busy = (
        payments.where(F.col("bank_account_number").isNotNull())
        .groupBy("bank_account_number").count()
        .where(F.col("count") > schemas.LEGACY_SHARED_ACCOUNT_ROWS)
        .select("bank_account_number", F.lit(True).alias("_busy"))
    )
    joined = payments.join(busy, "bank_account_number", "left")
    return joined.select(*payments.columns, F.coalesce(F.col("_busy"), F.lit(False)).alias(name))


def clean_payments(payments: DataFrame, registry: DataFrame) -> DataFrame:
    """Clean the payment log (copies kept) and add the legacy shared-account flag and the orphan flag."""
    core = clean_payments_core(payments)
    return mark_orphans(legacy_shared_account_flag(core), registry)


def registry_identity_join(registry: DataFrame, identity: DataFrame) -> DataFrame:
    """Left-join each registry row to identity records linked to its beneficiary id; flag a CNIC that differs from
    the identity number (both present, exact text)."""
    nid = identity.select(
        F.col("linked_beneficiary_id").alias("_link"),
        F.col("national_id_no").alias("nid_national_id_no"),
        F.col("full_name").alias("nid_full_name"),
        F.col("date_of_birth").alias("nid_date_of_birth"),
        F.col("id_status").alias("nid_id_status"),
    ).where(F.col("_link").isNotNull())
    reg = conform(registry, schemas.REGISTRY).select("row_id", "beneficiary_id", "cnic", "full_name")
    joined = reg.join(nid, reg["beneficiary_id"] == nid["_link"], "left")
    mismatch = F.coalesce(
        F.col("cnic").isNotNull() & F.col("nid_national_id_no").isNotNull()
        & (F.col("cnic") != F.col("nid_national_id_no")),
        F.lit(False),
    )
    return joined.select(
        "row_id", "beneficiary_id", "cnic", "full_name", "nid_national_id_no", "nid_full_name", "nid_date_of_birth",
        "nid_id_status", mismatch.alias("cnic_mismatch_flag"),
    )


# Reference SQL (DuckDB) stating what the cleaning jobs return, over tables registered under their source names.
_SQL_DATE = """CASE
    WHEN regexp_full_match(trim({c}), '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime(trim({c}), '%Y-%m-%d') AS DATE)
    WHEN regexp_full_match(trim({c}), '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime(trim({c}), '%d/%m/%Y') AS DATE)
    WHEN regexp_full_match(trim({c}), '\\d{{1,2}}-\\d{{1,2}}-\\d{{4}}') THEN CAST(try_strptime(trim({c}), '%d-%m-%Y') AS DATE)
  END"""
_SQL_MONEY = """CASE WHEN regexp_full_match(regexp_replace(replace({c}, 'Rs.', ''), '[^0-9.\\-]', '', 'g'),
                             '-?(\\d+\\.?\\d*|\\.\\d+)')
       THEN CAST(regexp_replace(replace({c}, 'Rs.', ''), '[^0-9.\\-]', '', 'g') AS DOUBLE) END"""


def _sql_map(col: str, mapping: dict) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"coalesce(CASE lower(trim({col})) {cases} END, {col})"


def _sql_flags(flags: list[str]) -> str:
    items = ", ".join(f"CASE WHEN {f} THEN '{f}' END" for f in flags)
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


CLEAN_REGISTRY_SQL = f"""
WITH r AS (
  SELECT *,
    {_SQL_DATE.format(c='date_of_birth')} AS date_of_birth_clean,
    {_SQL_DATE.format(c='registration_date')} AS registration_date_clean,
    {_SQL_MONEY.format(c='monthly_income_pkr')} AS _income,
    count(*) OVER (PARTITION BY {", ".join(c for c in schemas.SOURCE_COLUMNS[schemas.REGISTRY] if c != "row_id")})
      > 1 AS is_duplicate_row
  FROM registry
), f AS (
  SELECT *,
    {_sql_map('gender', schemas.GENDER_MAP)} AS gender_clean,
    {_sql_map('status', schemas.REGISTRY_STATUS_MAP)} AS status_clean,
    date_of_birth IS NOT NULL AND date_of_birth_clean IS NULL AS dob_parse_failed,
    registration_date IS NOT NULL AND registration_date_clean IS NULL AS reg_date_parse_failed,
    CASE WHEN _income >= 0 AND _income <= {schemas.INCOME_CAP} THEN CAST(_income AS DECIMAL(12,2)) END
      AS monthly_income_clean,
    monthly_income_pkr IS NOT NULL AND NOT coalesce(_income >= 0 AND _income <= {schemas.INCOME_CAP}, false)
      AS income_flag,
    phone_number IS NULL AS phone_missing,
    address_line IS NULL AS address_missing
  FROM r
)
SELECT {", ".join(schemas.SOURCE_COLUMNS[schemas.REGISTRY])}, gender_clean, status_clean, date_of_birth_clean,
  dob_parse_failed, registration_date_clean, reg_date_parse_failed, monthly_income_clean, income_flag, phone_missing,
  address_missing, is_duplicate_row, {_sql_flags(schemas.REGISTRY_FLAGS)} AS data_quality_flags
FROM f
"""

CLEAN_IDENTITY_RECORDS_SQL = f"""
WITH r AS (
  SELECT *,
    {_SQL_DATE.format(c='date_of_birth')} AS date_of_birth_clean,
    {_SQL_DATE.format(c='id_issue_date')} AS id_issue_date_clean
  FROM identity_records
), f AS (
  SELECT *,
    {_sql_map('gender', schemas.GENDER_MAP)} AS gender_clean,
    date_of_birth IS NOT NULL AND date_of_birth_clean IS NULL AS dob_parse_failed,
    id_issue_date IS NOT NULL AND id_issue_date_clean IS NULL AS issue_date_parse_failed,
    id_status IS NULL AS id_status_missing,
    linked_beneficiary_id IS NULL AS no_linked_beneficiary
  FROM r
)
SELECT {", ".join(schemas.SOURCE_COLUMNS[schemas.IDENTITY])}, gender_clean, date_of_birth_clean, dob_parse_failed,
  id_issue_date_clean, issue_date_parse_failed, id_status_missing, no_linked_beneficiary,
  {_sql_flags(schemas.IDENTITY_FLAGS)} AS data_quality_flags
FROM f
"""

CLEAN_PAYMENTS_SQL = f"""
WITH r AS (
  SELECT *,
    {_SQL_DATE.format(c='disbursement_date')} AS disbursement_date_clean,
    {_SQL_MONEY.format(c='amount_pkr')} AS _amount,
    bank_account_number IS NOT NULL AND count(*) OVER (PARTITION BY bank_account_number)
      > {schemas.LEGACY_SHARED_ACCOUNT_ROWS} AS shared_bank_account_flag
  FROM payments
), f AS (
  SELECT *,
    {_sql_map('status', schemas.PAYMENT_STATUS_MAP)} AS status_clean,
    disbursement_date IS NOT NULL AND disbursement_date_clean IS NULL AS disb_date_parse_failed,
    CASE WHEN _amount >= 0 AND _amount <= {schemas.AMOUNT_CAP} THEN CAST(_amount AS DECIMAL(12,2)) END
      AS amount_pkr_clean,
    amount_pkr IS NOT NULL AND NOT coalesce(_amount >= 0 AND _amount <= {schemas.AMOUNT_CAP}, false) AS amount_flag,
    payment_method IS NULL AS payment_method_missing,
    beneficiary_id IS NULL OR beneficiary_id NOT IN (SELECT beneficiary_id FROM registry
                                                     WHERE beneficiary_id IS NOT NULL) AS orphaned_beneficiary_flag
  FROM r
)
SELECT {", ".join(schemas.SOURCE_COLUMNS[schemas.PAYMENTS])}, status_clean, disbursement_date_clean,
  disb_date_parse_failed, amount_pkr_clean, amount_flag, payment_method_missing,
  {_sql_flags(schemas.PAYMENT_FLAGS)} AS data_quality_flags, shared_bank_account_flag, orphaned_beneficiary_flag
FROM f
"""

REGISTRY_IDENTITY_JOIN_SQL = """
SELECT r.row_id, r.beneficiary_id, r.cnic, r.full_name, n.national_id_no AS nid_national_id_no,
  n.full_name AS nid_full_name, n.date_of_birth AS nid_date_of_birth, n.id_status AS nid_id_status,
  coalesce(r.cnic IS NOT NULL AND n.national_id_no IS NOT NULL AND r.cnic <> n.national_id_no, false)
    AS cnic_mismatch_flag
FROM registry r LEFT JOIN identity_records n ON r.beneficiary_id = n.linked_beneficiary_id
"""
