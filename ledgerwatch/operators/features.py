"""Per-beneficiary payment behaviour features for anomaly detection and the reference models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.ordering import exact_percentile
from ledgerwatch.operators.rules import first_row_per_payment
from ledgerwatch.session import staged

FEATURE_ROW = ["row_id", "beneficiary_id", *schemas.FEATURE_COLUMNS]


def first_registry_rows(clean_registry: DataFrame) -> DataFrame:
    """The lowest-row_id registry row per beneficiary id: (beneficiary_id, row_id, income)."""
    first = clean_registry.where(F.col("beneficiary_id").isNotNull()).groupBy("beneficiary_id").agg(
        F.min(F.struct("row_id", "monthly_income_clean")).alias("_f"))
    return first.select("beneficiary_id", F.col("_f.row_id").alias("row_id"),
                        F.col("_f.monthly_income_clean").cast("double").alias("income"))


def kept_payments(clean_payments: DataFrame) -> DataFrame:
    """Payments with a payee, first row per disbursement_id, amount set to NULL below the plausible minimum."""
    rows = clean_payments.where(F.col("beneficiary_id").isNotNull()).select(
        "row_id", "disbursement_id", "beneficiary_id", "amount_pkr_clean")
    kept = first_row_per_payment(rows)
    amount = F.col("amount_pkr_clean").cast("double")
    return kept.select("disbursement_id", "beneficiary_id", amount.alias("raw_amount"),
                       F.when(amount >= schemas.PLAUSIBLE_AMOUNT, amount).alias("amount"))


def _joined(clean_registry: DataFrame, clean_payments: DataFrame) -> DataFrame:
    per_ben = kept_payments(clean_payments).groupBy("beneficiary_id").agg(
        F.countDistinct("disbursement_id").alias("n_payments"), F.avg("amount").alias("mean_amount"))
    return first_registry_rows(clean_registry).join(per_ben, "beneficiary_id", "inner")


def payment_features(clean_registry: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """One row per paid, registered beneficiary; NULL income or mean amount is imputed with the median of the
    joined rows (exact, interpolated), then total and amount-to-income (income floored at 1000) follow."""
    joined = staged(_joined(clean_registry, clean_payments), "paid")
    income, mean = [F.coalesce(F.col(c), F.lit(exact_percentile(joined, c, 0.5)).cast("double"))
                    for c in ("income", "mean_amount")]
    out = joined.select("row_id", "beneficiary_id", F.col("n_payments").cast("bigint"), mean.alias("mean_amount"),
                   income.alias("income"))
    return out.select(
        "row_id", "beneficiary_id", "n_payments", F.col("mean_amount").cast("double"), F.col("income").cast("double"),
        (F.col("mean_amount") * F.col("n_payments")).cast("double").alias("total_amount"),
        (F.col("mean_amount") / F.greatest(F.col("income"), F.lit(float(schemas.INCOME_FLOOR)))).cast("double")
        .alias("amount_to_income"))


def feature_audit(clean_registry: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """One row of counts describing the feature build."""
    reg = clean_registry.agg(F.count("*").alias("n_registry_rows"),
                             F.countDistinct("beneficiary_id").alias("n_registry_ids"))
    paid = clean_payments.where(F.col("beneficiary_id").isNotNull())
    pay = paid.agg(F.count("*").alias("n_payment_rows"), F.countDistinct("disbursement_id").alias("n_payment_ids"))
    kept = kept_payments(clean_payments)
    suspect = kept.agg(F.count_if(F.col("raw_amount") < schemas.PLAUSIBLE_AMOUNT).alias("n_suspect_amounts"))
    joined = _joined(clean_registry, clean_payments)
    imputed = joined.agg(F.count_if(F.col("income").isNull()).alias("n_income_imputed"),
                         F.count_if(F.col("mean_amount").isNull()).alias("n_mean_imputed"),
                         F.count("*").alias("n_features"))
    reg_ids = clean_registry.select("beneficiary_id").where(F.col("beneficiary_id").isNotNull())
    unscored = paid.select("beneficiary_id").distinct().join(reg_ids, "beneficiary_id", "left_anti").agg(
        F.count("*").alias("n_unscored_paid"))
    out = reg.crossJoin(pay).crossJoin(suspect).crossJoin(imputed).crossJoin(unscored)
    cols = ["n_registry_rows", "n_registry_ids", "n_payment_rows", "n_payment_ids", "n_suspect_amounts",
            "n_income_imputed", "n_mean_imputed", "n_unscored_paid", "n_features"]
    return out.select(*[F.col(c).cast("bigint") for c in cols])


def covered_ids(shared_signals: DataFrame, clean_payments: DataFrame, match_rows: DataFrame) -> DataFrame:
    """Beneficiaries already caught: payees of shared-account payment rows and both members of flagged pairs."""
    pay = clean_payments.select(F.col("row_id").cast("string").alias("entity_id"), "beneficiary_id")
    shared = shared_signals.select("entity_id").join(pay, "entity_id").select("beneficiary_id")
    flagged = match_rows.where(F.col("is_flagged"))
    pairs = flagged.select("beneficiary_id").unionByName(flagged.select(F.col("matched_record_id").alias(
        "beneficiary_id")))
    return shared.unionByName(pairs).where(F.col("beneficiary_id").isNotNull()).distinct()


def layered_population(features: DataFrame, covered: DataFrame) -> DataFrame:
    """Feature rows of beneficiaries no other validated detector covers (anti join)."""
    return features.join(covered, "beneficiary_id", "left_anti").select(*FEATURE_ROW)


# Reference SQL (DuckDB) for the feature build and its audit.
def _feature_ctes() -> str:
    from ledgerwatch.operators.clean import CLEAN_PAYMENTS_SQL, CLEAN_REGISTRY_SQL

    return f"""cr AS ({CLEAN_REGISTRY_SQL}), cp AS ({CLEAN_PAYMENTS_SQL}),
reg AS (SELECT beneficiary_id, row_id, CAST(monthly_income_clean AS DOUBLE) AS income FROM (
  SELECT *, row_number() OVER (PARTITION BY beneficiary_id ORDER BY row_id) AS _rn FROM cr
  WHERE beneficiary_id IS NOT NULL) WHERE _rn = 1),
paid AS (SELECT * FROM cp WHERE beneficiary_id IS NOT NULL),
kept AS (SELECT disbursement_id, beneficiary_id, CAST(amount_pkr_clean AS DOUBLE) AS raw_amount,
  CASE WHEN CAST(amount_pkr_clean AS DOUBLE) >= {schemas.PLAUSIBLE_AMOUNT} THEN CAST(amount_pkr_clean AS DOUBLE) END
    AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY disbursement_id ORDER BY row_id) AS _rn FROM paid) WHERE _rn = 1),
per_ben AS (SELECT beneficiary_id, count(DISTINCT disbursement_id) AS n_payments, avg(amount) AS mean_amount
  FROM kept GROUP BY beneficiary_id),
joined AS (SELECT r.row_id, r.beneficiary_id, p.n_payments, p.mean_amount, r.income FROM reg r
  JOIN per_ben p ON r.beneficiary_id = p.beneficiary_id),
med AS (SELECT quantile_cont(income, 0.5) AS mi, quantile_cont(mean_amount, 0.5) AS mm FROM joined),
feat AS (SELECT row_id, beneficiary_id, n_payments, coalesce(mean_amount, mm) AS mean_amount,
  coalesce(income, mi) AS income FROM joined, med)"""


PAYMENT_FEATURES_SQL = f"""WITH {_feature_ctes()}
SELECT row_id, beneficiary_id, n_payments, mean_amount, income, mean_amount * n_payments AS total_amount,
  mean_amount / greatest(income, {float(schemas.INCOME_FLOOR)}) AS amount_to_income FROM feat"""

FEATURE_AUDIT_SQL = f"""WITH {_feature_ctes()}
SELECT (SELECT count(*) FROM cr) AS n_registry_rows, (SELECT count(DISTINCT beneficiary_id) FROM cr) AS n_registry_ids,
  (SELECT count(*) FROM paid) AS n_payment_rows, (SELECT count(DISTINCT disbursement_id) FROM paid) AS n_payment_ids,
  (SELECT count(*) FROM kept WHERE raw_amount < {schemas.PLAUSIBLE_AMOUNT}) AS n_suspect_amounts,
  (SELECT count(*) FROM joined WHERE income IS NULL) AS n_income_imputed,
  (SELECT count(*) FROM joined WHERE mean_amount IS NULL) AS n_mean_imputed,
  (SELECT count(*) FROM (SELECT DISTINCT beneficiary_id FROM paid
     EXCEPT SELECT beneficiary_id FROM cr WHERE beneficiary_id IS NOT NULL)) AS n_unscored_paid,
  (SELECT count(*) FROM joined) AS n_features"""
