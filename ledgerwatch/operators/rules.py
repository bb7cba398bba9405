"""Rule-based fraud signals over the clean tables.

Every rule is a grouped count or an existence join; each returns one row per flagged entity with the columns
(entity_id, entity_type, signal_type, score, beneficiary_id), where entity_id is the flagged row's row_id as decimal text
and beneficiary_id the row's own, so that signals can be read without the tables they came from.
Identifiers compare as exact text and a NULL key never matches or groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas

SIGNAL_COLUMNS = ["entity_id", "entity_type", "signal_type", "score"]
RUN_COLUMNS = ["entity_id", "entity_type", "method", "signal_type", "score", "run_id"]


def _signals(rows: DataFrame, entity_type: str, signal_type: str) -> DataFrame:
    """Project flagged rows (row_id, beneficiary_id) to signal rows, one per row_id."""
    score = F.lit(schemas.RULE_SCORES[signal_type]).cast("decimal(6,4)")
    return (
        rows.groupBy(F.col("row_id").cast("string").alias("entity_id"))
        .agg(F.min("beneficiary_id").alias("beneficiary_id"))
        .select("entity_id", F.lit(entity_type).alias("entity_type"), F.lit(signal_type).alias("signal_type"),
                score.alias("score"), "beneficiary_id")
    )


def _keys_with_many(df: DataFrame, key: str, value: str) -> DataFrame:
    """Keys whose rows carry more than one distinct non-null `value`.

    Distinct (key, value) pairs are formed first (map-side partial aggregation, so a hot key is pre-combined before
    the shuffle), then counted per key; the result is one small row per suspicious key.
    """
    pairs = df.where(F.col(key).isNotNull() & F.col(value).isNotNull()).select(key, value).distinct()
    return pairs.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).select(key)


def duplicate_cnic(clean_registry: DataFrame) -> DataFrame:
    """Registry rows (not exact copies) whose CNIC is claimed by more than one distinct beneficiary id."""
    rows = clean_registry.where(~F.col("is_duplicate_row") & F.col("cnic").isNotNull())
    bad = _keys_with_many(rows, "cnic", "beneficiary_id")
    return _signals(rows.join(bad, "cnic", "left_semi"), "beneficiary", "duplicate_cnic_multiple_identities")


def shared_accounts(payments: DataFrame) -> DataFrame:
    """Non-null accounts whose payment rows carry more than one distinct non-null beneficiary id."""
    return _keys_with_many(payments, "bank_account_number", "beneficiary_id")


def shared_account(clean_payments: DataFrame) -> DataFrame:
    """Every payment row (copies included) into an account that pays more than one distinct beneficiary."""
    bad = shared_accounts(clean_payments)
    return _signals(clean_payments.join(bad, "bank_account_number", "left_semi"), "disbursement",
                    "shared_bank_account")


def orphaned_payment(clean_payments: DataFrame) -> DataFrame:
    """Payment rows whose payee is NULL or in no registry row (the clean table's orphan flag)."""
    return _signals(clean_payments.where(F.col("orphaned_beneficiary_flag")), "disbursement",
                    "orphaned_disbursement")


def cnic_mismatch(clean_registry: DataFrame, clean_identity: DataFrame) -> DataFrame:
    """Registry rows whose linked identity record carries a different number; a NULL CNIC counts as different."""
    nid = clean_identity.where(F.col("linked_beneficiary_id").isNotNull() & F.col("national_id_no").isNotNull())
    nid = nid.select(F.col("linked_beneficiary_id").alias("beneficiary_id"), "national_id_no")
    joined = clean_registry.select("row_id", "beneficiary_id", "cnic").join(nid, "beneficiary_id", "inner")
    return _signals(joined.where(~F.col("cnic").eqNullSafe(F.col("national_id_no"))), "beneficiary", "cnic_mismatch")


def first_row_per_payment(payments: DataFrame) -> DataFrame:
    """Keep the lowest-row_id row of every disbursement_id (copies collapse to their original).

    A grouped min over (row_id, row) structs combines map-side, so even a heavily copied id is reduced before the
    shuffle; no window sort over whole groups is needed.
    """
    cols = [c for c in payments.columns if c not in ("disbursement_id", "row_id")]
    first = payments.groupBy("disbursement_id").agg(F.min(F.struct("row_id", *cols)).alias("_first"))
    return first.select("disbursement_id", *[F.col(f"_first.{c}").alias(c) for c in ["row_id", *cols]]).select(
        *payments.columns)


def repeated_cycle_groups(payments: DataFrame) -> DataFrame:
    """(beneficiary_id, disbursement_cycle) pairs, both non-null, paid more than one distinct disbursement_id."""
    kept = payments.where(F.col("beneficiary_id").isNotNull() & F.col("disbursement_cycle").isNotNull())
    pairs = kept.select("beneficiary_id", "disbursement_cycle", "disbursement_id").distinct()
    return (
        pairs.groupBy("beneficiary_id", "disbursement_cycle").agg(F.count("*").alias("n_payments"))
        .where(F.col("n_payments") > 1)
    )


def duplicate_cycle_payment(clean_payments: DataFrame) -> DataFrame:
    """Kept (first-copy) payment rows of a beneficiary paid more than once in one cycle."""
    kept = first_row_per_payment(clean_payments.select("row_id", "disbursement_id", "beneficiary_id",
                                                       "disbursement_cycle"))
    groups = repeated_cycle_groups(kept).select("beneficiary_id", "disbursement_cycle")
    flagged = kept.join(groups, ["beneficiary_id", "disbursement_cycle"], "left_semi")
    return _signals(flagged, "disbursement", "duplicate_cycle_payment")


def inactive_payment(clean_payments: DataFrame, clean_registry: DataFrame) -> DataFrame:
    """Payment rows (copies included) to a beneficiary with any registry row Inactive or Suspended after cleaning."""
    inactive = (
        clean_registry.where(F.col("status_clean").isin(*schemas.INACTIVE_STATUSES) & F.col("beneficiary_id").isNotNull())
        .select("beneficiary_id").distinct()
    )
    return _signals(clean_payments.join(inactive, "beneficiary_id", "left_semi"), "disbursement",
                    "payment_to_inactive_beneficiary")


def all_rules(clean_registry: DataFrame, clean_identity: DataFrame | None, clean_payments: DataFrame) -> DataFrame:
    """Union of the six rules (the CNIC-mismatch rule needs identity data and is left out without it)."""
    parts = [
        duplicate_cnic(clean_registry),
        shared_account(clean_payments),
        orphaned_payment(clean_payments),
        duplicate_cycle_payment(clean_payments),
        inactive_payment(clean_payments, clean_registry),
    ]
    if clean_identity is not None:
        parts.insert(3, cnic_mismatch(clean_registry, clean_identity))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_run(signals: DataFrame, method: str, run_id: str) -> DataFrame:
    """Attach the detecting method and the run id."""
    return signals.select(
        "entity_id", "entity_type", F.lit(method).alias("method"), "signal_type", "score", F.lit(run_id).alias("run_id"),
        "beneficiary_id"
    )


def rule_run(clean_registry: DataFrame, clean_identity: DataFrame | None, clean_payments: DataFrame,
             run_id: str) -> DataFrame:
    """All rule signals of one run, with method 'rule_based' and the run id."""
    return with_run(all_rules(clean_registry, clean_identity, clean_payments), schemas.RULE_METHOD, run_id)


def signal_beneficiaries(signals: DataFrame, clean_registry: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """Map signal rows that don't name a beneficiary to business ids: a beneficiary entity through the registry row, a disbursement entity through
    the payment row; unmatched ids that look like a beneficiary id ('BEN-…') stand for themselves."""
    reg = clean_registry.select(F.col("row_id").cast("string").alias("_rid"), F.col("beneficiary_id").alias("_reg_id"))
    pay = clean_payments.select(F.col("row_id").cast("string").alias("_pid"), F.col("beneficiary_id").alias("_pay_id"))
    s = signals.join(reg, (signals["entity_type"] == "beneficiary") & (signals["entity_id"] == reg["_rid"]), "left")
    s = s.join(pay, (s["entity_type"] == "disbursement") & (s["entity_id"] == pay["_pid"]), "left")
    looked_up = F.when(F.col("entity_type") == "beneficiary", F.col("_reg_id")).when(
        F.col("entity_type") == "disbursement", F.col("_pay_id"))
    fallback = F.when(F.col("entity_id").startswith("BEN-"), F.col("entity_id"))
    bid = F.coalesce(looked_up, fallback)
    return with_mapped(s.select(*signals.columns, bid.alias("beneficiary_id")))


def with_mapped(signals: DataFrame) -> DataFrame:
    """Add mapped: the signal belongs to a known beneficiary id."""
    return signals.withColumn("mapped", F.col("beneficiary_id").isNotNull())


def signal_counts(signals: DataFrame) -> DataFrame:
    """Per signal type: signal rows and distinct non-null beneficiary ids of the flagged rows."""
    return signals.groupBy("signal_type").agg(
        F.count("*").alias("n_rows"), F.countDistinct("beneficiary_id").alias("n_beneficiaries"))


def payment_count_baseline(payments: DataFrame) -> DataFrame:
    """Beneficiaries with more distinct payments than the six-cycle window allows (copies count once)."""
    rows = payments.where(F.col("beneficiary_id").isNotNull() & F.col("disbursement_id").isNotNull())
    counts = rows.select("beneficiary_id", "disbursement_id").distinct().groupBy("beneficiary_id").agg(
        F.count("*").alias("n_payments"))
    return counts.where(F.col("n_payments") > schemas.MAX_CYCLES)


def signal_explorer(mapped: DataFrame, signal_types: list[str] | None = None) -> DataFrame:
    """Per selected signal type: rows, distinct beneficiaries, highest score."""
    rows = mapped if not signal_types else mapped.where(F.col("signal_type").isin(*signal_types))
    return rows.groupBy("signal_type").agg(
        F.count("*").alias("n_rows"), F.countDistinct("beneficiary_id").alias("n_beneficiaries"),
        F.max("score").cast("decimal(6,4)").alias("max_score"))


# Reference SQL (DuckDB) stating what each rule returns, built on the cleaning SQL.
def _clean_ctes() -> str:
    from ledgerwatch.operators.clean import CLEAN_IDENTITY_RECORDS_SQL, CLEAN_PAYMENTS_SQL, CLEAN_REGISTRY_SQL

    return f"cr AS ({CLEAN_REGISTRY_SQL}), ci AS ({CLEAN_IDENTITY_RECORDS_SQL}), cp AS ({CLEAN_PAYMENTS_SQL})"


def _signal_sql(rows: str, entity_type: str, signal_type: str) -> str:
    score = schemas.RULE_SCORES[signal_type]
    return (f"SELECT DISTINCT CAST(row_id AS VARCHAR) AS entity_id, '{entity_type}' AS entity_type, "
            f"'{signal_type}' AS signal_type, CAST({score} AS DECIMAL(6,4)) AS score FROM ({rows})")


_DUPLICATE_CNIC_ROWS = """SELECT row_id FROM cr WHERE NOT is_duplicate_row AND cnic IS NOT NULL AND cnic IN (
    SELECT cnic FROM cr WHERE NOT is_duplicate_row AND cnic IS NOT NULL AND beneficiary_id IS NOT NULL
    GROUP BY cnic HAVING count(DISTINCT beneficiary_id) > 1)"""
_SHARED_ACCOUNT_ROWS = """SELECT row_id FROM cp WHERE bank_account_number IN (
    SELECT bank_account_number FROM cp WHERE bank_account_number IS NOT NULL AND beneficiary_id IS NOT NULL
    GROUP BY bank_account_number HAVING count(DISTINCT beneficiary_id) > 1)"""
_ORPHAN_ROWS = "SELECT row_id FROM cp WHERE orphaned_beneficiary_flag"
_MISMATCH_ROWS = """SELECT r.row_id FROM cr r JOIN ci n ON r.beneficiary_id = n.linked_beneficiary_id
    WHERE n.national_id_no IS NOT NULL AND r.cnic IS DISTINCT FROM n.national_id_no"""
_CYCLE_ROWS = """SELECT k.row_id FROM (SELECT disbursement_id, min(row_id) AS row_id FROM cp GROUP BY disbursement_id) f
    JOIN cp k ON k.row_id = f.row_id
    WHERE (k.beneficiary_id, k.disbursement_cycle) IN (
      SELECT (x.beneficiary_id, x.disbursement_cycle) FROM cp x
      JOIN (SELECT disbursement_id, min(row_id) AS row_id FROM cp GROUP BY disbursement_id) g ON x.row_id = g.row_id
      WHERE x.beneficiary_id IS NOT NULL AND x.disbursement_cycle IS NOT NULL
      GROUP BY x.beneficiary_id, x.disbursement_cycle HAVING count(DISTINCT x.disbursement_id) > 1)"""
_INACTIVE_ROWS = """SELECT row_id FROM cp WHERE beneficiary_id IN (
    SELECT beneficiary_id FROM cr WHERE status_clean IN ('Inactive', 'Suspended') AND beneficiary_id IS NOT NULL)"""

DUPLICATE_CNIC_SIGNALS_SQL = f"WITH {_clean_ctes()} " + _signal_sql(
    _DUPLICATE_CNIC_ROWS, "beneficiary", "duplicate_cnic_multiple_identities")
SHARED_ACCOUNT_SIGNALS_SQL = f"WITH {_clean_ctes()} " + _signal_sql(
    _SHARED_ACCOUNT_ROWS, "disbursement", "shared_bank_account")
ORPHANED_PAYMENT_SIGNALS_SQL = f"WITH {_clean_ctes()} " + _signal_sql(
    _ORPHAN_ROWS, "disbursement", "orphaned_disbursement")
CNIC_MISMATCH_SIGNALS_SQL = f"WITH {_clean_ctes()} " + _signal_sql(_MISMATCH_ROWS, "beneficiary", "cnic_mismatch")
DUPLICATE_CYCLE_PAYMENT_SIGNALS_SQL = f"WITH {_clean_ctes()} " + _signal_sql(
    _CYCLE_ROWS, "disbursement", "duplicate_cycle_payment")
INACTIVE_PAYMENT_SIGNALS_SQL = f"WITH {_clean_ctes()} " + _signal_sql(
    _INACTIVE_ROWS, "disbursement", "payment_to_inactive_beneficiary")

_ALL_SIGNALS = " UNION ALL ".join([
    _signal_sql(_DUPLICATE_CNIC_ROWS, "beneficiary", "duplicate_cnic_multiple_identities"),
    _signal_sql(_SHARED_ACCOUNT_ROWS, "disbursement", "shared_bank_account"),
    _signal_sql(_ORPHAN_ROWS, "disbursement", "orphaned_disbursement"),
    _signal_sql(_MISMATCH_ROWS, "beneficiary", "cnic_mismatch"),
    _signal_sql(_CYCLE_ROWS, "disbursement", "duplicate_cycle_payment"),
    _signal_sql(_INACTIVE_ROWS, "disbursement", "payment_to_inactive_beneficiary"),
])

RULE_RUN_SQL = (f"WITH {_clean_ctes()}, s AS ({_ALL_SIGNALS}) SELECT entity_id, entity_type, 'rule_based' AS method, "
                "signal_type, score, 'run-0001' AS run_id FROM s")

_MAPPED = f"""{_clean_ctes()}, s AS ({_ALL_SIGNALS}),
m AS (
  SELECT s.entity_id, s.entity_type, s.signal_type, s.score,
    coalesce(CASE WHEN s.entity_type = 'beneficiary' THEN r.beneficiary_id
                  WHEN s.entity_type = 'disbursement' THEN p.beneficiary_id END,
             CASE WHEN s.entity_id LIKE 'BEN-%' THEN s.entity_id END) AS beneficiary_id
  FROM s
  LEFT JOIN cr r ON s.entity_type = 'beneficiary' AND s.entity_id = CAST(r.row_id AS VARCHAR)
  LEFT JOIN cp p ON s.entity_type = 'disbursement' AND s.entity_id = CAST(p.row_id AS VARCHAR)
)"""

SIGNALS_TO_BUSINESS_IDS_SQL = (f"WITH {_MAPPED} SELECT entity_id, entity_type, signal_type, beneficiary_id, "
                               "beneficiary_id IS NOT NULL AS mapped FROM m")
RULE_SIGNAL_COUNTS_SQL = (f"WITH {_MAPPED} SELECT signal_type, count(*) AS n_rows, "
                          "count(DISTINCT beneficiary_id) AS n_beneficiaries FROM m GROUP BY signal_type")
SIGNAL_EXPLORER_SQL = (f"WITH {_MAPPED} SELECT signal_type, count(*) AS n_rows, count(DISTINCT beneficiary_id) "
                       "AS n_beneficiaries, CAST(max(score) AS DECIMAL(6,4)) AS max_score FROM m GROUP BY signal_type")
PAYMENT_COUNT_BASELINE_SQL = """
SELECT beneficiary_id, count(DISTINCT disbursement_id) AS n_payments FROM payments
WHERE beneficiary_id IS NOT NULL AND disbursement_id IS NOT NULL
GROUP BY beneficiary_id HAVING count(DISTINCT disbursement_id) > 6
"""
