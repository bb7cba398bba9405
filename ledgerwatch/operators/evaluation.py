"""Grading detectors against the planted answer key.

The answer key is read only here (and by the comparison and reference-model jobs), never by a detector.  Set
metrics come from a full outer join of a flagged id set with a truth id set; ranking metrics (exact ROC-AUC and
average precision, ties grouped) come from per-score counts and distributed running totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.ordering import with_rank, with_running_totals


def key_ids(answer_key: DataFrame, fraud_type: str | None, column: str) -> DataFrame:
    """Distinct trimmed, non-empty ids of one answer-key column (optionally of one fraud type), as `beneficiary_id`."""
    rows = answer_key if fraud_type is None else answer_key.where(F.col("fraud_type") == fraud_type)
    ids = rows.select(F.trim(F.col(column)).alias("beneficiary_id"))
    return ids.where(F.col("beneficiary_id").isNotNull() & (F.col("beneficiary_id") != "")).distinct()


def hub_accounts(answer_key: DataFrame) -> DataFrame:
    """Planted hub accounts (bank accounts of shared_account rows)."""
    rows = answer_key.where(F.col("fraud_type") == "shared_account").select(
        F.trim("bank_account_number").alias("bank_account_number"))
    return rows.where(F.col("bank_account_number").isNotNull() & (F.col("bank_account_number") != "")).distinct()


def hub_owners(answer_key: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry beneficiaries holding a planted hub account."""
    return registry.join(hub_accounts(answer_key), "bank_account_number", "left_semi").select(
        "beneficiary_id").where(F.col("beneficiary_id").isNotNull()).distinct()


def _ratio(num: Column, den: Column, undefined: Column | None = None) -> Column:
    fallback = F.lit(0.0) if undefined is None else undefined
    return F.when(den > 0, num / den).otherwise(fallback).cast("double")


def set_metrics(flagged: DataFrame, truth: DataFrame, key: str = "id") -> DataFrame:
    """One row: n_flagged, n_truth, tp, fp, fn, precision, recall, f1 (0.0 when undefined)."""
    f = flagged.select(F.col(key).alias("_k")).distinct().withColumn("_f", F.lit(True))
    t = truth.select(F.col(key).alias("_k")).distinct().withColumn("_t", F.lit(True))
    j = f.join(t, "_k", "full_outer")
    agg = j.agg(F.count_if(F.col("_f")).alias("n_flagged"), F.count_if(F.col("_t")).alias("n_truth"),
                F.count_if(F.col("_f") & F.col("_t")).alias("tp"))
    tp, nf, nt = F.col("tp"), F.col("n_flagged"), F.col("n_truth")
    p, r = _ratio(tp, nf), _ratio(tp, nt)
    out = agg.select(nf.cast("bigint").alias("n_flagged"), nt.cast("bigint").alias("n_truth"),
                     tp.cast("bigint").alias("tp"), (nf - tp).cast("bigint").alias("fp"),
                     (nt - tp).cast("bigint").alias("fn"), p.alias("precision"), r.alias("recall"))
    return out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))


def orphan_evaluation(clean_payments: DataFrame, orphan_signals: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Payment-row-level grade of the orphan rule: truth rows are payments to planted orphan payees."""
    planted = key_ids(answer_key, "orphan_disbursement", "beneficiary_id")
    truth = clean_payments.join(planted, "beneficiary_id", "left_semi").select(F.col("row_id").cast("string")
                                                                                 .alias("id"))
    flagged = orphan_signals.select(F.col("entity_id").alias("id"))
    return set_metrics(flagged, truth)


def shared_account_evaluation(clean_payments: DataFrame, shared_signals: DataFrame,
                              answer_key: DataFrame) -> DataFrame:
    """Beneficiary-level grade of the shared-account rule, plus false positives paid from a planted hub account."""
    pay = clean_payments.select(F.col("row_id").cast("string").alias("entity_id"), "beneficiary_id",
                                "bank_account_number")
    flagged = shared_signals.select("entity_id").join(pay, "entity_id").select("beneficiary_id").where(
        F.col("beneficiary_id").isNotNull()).distinct()
    truth = key_ids(answer_key, "shared_account", "beneficiary_id")
    metrics = set_metrics(flagged.withColumnRenamed("beneficiary_id", "id"),
                          truth.withColumnRenamed("beneficiary_id", "id"))
    fp = flagged.join(truth, "beneficiary_id", "left_anti")
    paid_from_hub = pay.join(hub_accounts(answer_key), "bank_account_number", "left_semi").select(
        "beneficiary_id").distinct()
    n_fp_hub = fp.join(paid_from_hub, "beneficiary_id", "left_semi").agg(
        F.count("*").cast("bigint").alias("n_fp_paid_from_hub"))
    return metrics.crossJoin(n_fp_hub)


def signal_overlap(shared_signals: DataFrame, cycle_signals: DataFrame) -> DataFrame:
    """Overlap of the payment rows flagged by the shared-account and duplicate-cycle rules."""
    a = shared_signals.select("entity_id").distinct().withColumn("_a", F.lit(True))
    b = cycle_signals.select("entity_id").distinct().withColumn("_b", F.lit(True))
    j = a.join(b, "entity_id", "full_outer").agg(
        F.count_if(F.col("_a")).alias("n_shared"), F.count_if(F.col("_b")).alias("n_duplicate_cycle"),
        F.count_if(F.col("_a") & F.col("_b")).alias("n_overlap"), F.count("*").alias("_union"))
    return j.select(
        F.col("n_shared").cast("bigint"), F.col("n_duplicate_cycle").cast("bigint"),
        F.col("n_overlap").cast("bigint"),
        _ratio(100.0 * F.col("n_overlap"), F.col("n_duplicate_cycle")).alias("overlap_pct_of_duplicate_cycle"),
        _ratio(F.col("n_overlap"), F.col("_union")).alias("jaccard"))


def truth_roles(answer_key: DataFrame, registry: DataFrame) -> DataFrame:
    """(pattern, role, beneficiary_id) for the four planted patterns; every core id is also involved."""
    missing = answer_key.where((F.col("fraud_type") == "multivariate_anomaly") & (
        F.col("beneficiary_id").isNull() | (F.trim("beneficiary_id") == ""))).limit(1).count()
    if missing:
        raise ValueError("a multivariate_anomaly answer-key row has no beneficiary_id")

    def rows(pattern: str, role: str, ids: DataFrame) -> DataFrame:
        return ids.select(F.lit(pattern).alias("pattern"), F.lit(role).alias("role"), "beneficiary_id")

    parts = []
    for pattern in ("orphan_disbursement", "multivariate_anomaly"):
        ids = key_ids(answer_key, pattern, "beneficiary_id")
        parts += [rows(pattern, "core", ids), rows(pattern, "involved", ids)]
    victims = key_ids(answer_key, "shared_account", "beneficiary_id")
    parts += [rows("shared_account", "core", victims), rows("shared_account", "involved", victims),
              rows("shared_account", "involved", hub_owners(answer_key, registry))]
    dup = key_ids(answer_key, "duplicate_identity", "duplicate_beneficiary_id")
    orig = key_ids(answer_key, "duplicate_identity", "original_beneficiary_id")
    parts += [rows("duplicate_identity", "core", dup), rows("duplicate_identity", "involved", dup),
              rows("duplicate_identity", "involved", orig)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def answer_key_sizes(roles: DataFrame) -> DataFrame:
    """Distinct core and involved ids per pattern."""
    return roles.groupBy("pattern").agg(
        F.countDistinct(F.when(F.col("role") == "core", F.col("beneficiary_id"))).cast("bigint").alias("n_core"),
        F.countDistinct(F.when(F.col("role") == "involved", F.col("beneficiary_id"))).cast("bigint")
        .alias("n_involved"))


def anomaly_key_sets(answer_key: DataFrame) -> dict[str, DataFrame]:
    """Id sets the anomaly detector is described against: planted anomalies, shared-account victims, duplicates."""
    dup = key_ids(answer_key, "duplicate_identity", "original_beneficiary_id").unionByName(
        key_ids(answer_key, "duplicate_identity", "duplicate_beneficiary_id")).distinct()
    return {
        "multivariate_anomaly": key_ids(answer_key, "multivariate_anomaly", "beneficiary_id"),
        "shared_account_victim": key_ids(answer_key, "shared_account", "beneficiary_id"),
        "duplicate_identity": dup,
    }


def label_sets(scored: DataFrame, sets: dict[str, DataFrame]) -> DataFrame:
    """Add one boolean column per id set (existence joins)."""
    out = scored
    for name, ids in sets.items():
        out = out.join(ids.withColumn(f"in_{name}", F.lit(True)), "beneficiary_id", "left").withColumn(
            f"in_{name}", F.coalesce(F.col(f"in_{name}"), F.lit(False)))
    return out


def anomaly_evaluation(flagged: DataFrame, answer_key: DataFrame) -> DataFrame:
    """Grade one anomaly run: flagged rows vs planted anomalies that were scoreable, the composition of the
    flagged set and the hit rate per planted type."""
    sets = anomaly_key_sets(answer_key)
    lab = label_sets(flagged, sets)
    mv = F.col("in_multivariate_anomaly")
    other = F.col("in_shared_account_victim") | F.col("in_duplicate_identity")
    agg = lab.agg(
        F.count("*").alias("n_scored"), F.count_if("is_flagged").alias("n_flagged"),
        F.count_if(mv).alias("n_planted_scoreable"), F.count_if(F.col("is_flagged") & mv).alias("tp"),
        F.count_if(F.col("is_flagged") & F.col("in_shared_account_victim")).alias("flagged_shared_victims"),
        F.count_if(F.col("in_shared_account_victim")).alias("scoreable_shared_victims"),
        F.count_if(F.col("is_flagged") & F.col("in_duplicate_identity")).alias("flagged_duplicate_ids"),
        F.count_if(F.col("in_duplicate_identity")).alias("scoreable_duplicate_ids"),
        F.count_if(F.col("is_flagged") & ~mv & ~other).alias("flagged_unlabeled"))
    tp, nf, npos = F.col("tp"), F.col("n_flagged"), F.col("n_planted_scoreable")
    p, r = _ratio(tp, nf), _ratio(tp, npos)
    out = agg.select("*", (nf - tp).alias("fp"), (npos - tp).alias("fn"), p.alias("precision"), r.alias("recall"))
    out = out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")))
    out = out.withColumn("hit_rate_anomaly", _ratio(tp, npos)).withColumn(
        "hit_rate_shared_victims", _ratio(F.col("flagged_shared_victims"), F.col("scoreable_shared_victims"))
    ).withColumn("hit_rate_duplicate_ids", _ratio(F.col("flagged_duplicate_ids"), F.col("scoreable_duplicate_ids")))
    longs = ["n_scored", "n_flagged", "n_planted_scoreable", "tp", "fp", "fn", "flagged_shared_victims",
             "scoreable_shared_victims", "flagged_duplicate_ids", "scoreable_duplicate_ids", "flagged_unlabeled"]
    return out.select(*[F.col(c).cast("bigint") for c in longs], "precision", "recall", "f1", "hit_rate_anomaly",
                      "hit_rate_shared_victims", "hit_rate_duplicate_ids")


def score_ranks(scored: DataFrame) -> DataFrame:
    """Rank of every scored row, highest anomaly score first (ties by beneficiary id)."""
    return with_rank(scored, [F.desc("anomaly_score"), F.asc("beneficiary_id")], "score_rank")


def contamination_sweep(scored: DataFrame, answer_key: DataFrame,
                        shares: list[float] | None = None) -> DataFrame:
    """For each flag share c: flag the round_half_even(n*c) top-ranked rows and grade them; one pass over the ranked
    rows computes all shares (conditional counts), then rows are unpivoted."""
    shares = shares or schemas.CONTAMINATION_SWEEP
    lab = label_sets(score_ranks(scored), anomaly_key_sets(answer_key))
    n = scored.agg(F.count("*").alias("_n"))
    j = lab.crossJoin(n)
    mv, sh, du = F.col("in_multivariate_anomaly"), F.col("in_shared_account_victim"), F.col("in_duplicate_identity")
    aggs = [F.count_if(mv).alias("n_planted")]
    for i, c in enumerate(shares):
        top = F.col("score_rank") <= F.bround(F.col("_n") * F.lit(c), 0)
        aggs += [F.count_if(top).alias(f"k{i}"), F.count_if(top & mv).alias(f"tp{i}"),
                 F.count_if(top & sh).alias(f"sh{i}"), F.count_if(top & du).alias(f"du{i}"),
                 F.count_if(top & ~mv & ~sh & ~du).alias(f"un{i}")]
    wide = j.agg(*aggs)
    entries = [F.struct(F.lit(float(c)).alias("contamination"), F.col(f"k{i}").alias("n_flagged"),
                        F.col(f"tp{i}").alias("tp"), F.col(f"sh{i}").alias("shared_victims"),
                        F.col(f"du{i}").alias("duplicate_ids"), F.col(f"un{i}").alias("unlabeled"))
               for i, c in enumerate(shares)]
    long = wide.select("n_planted", F.explode(F.array(*entries)).alias("e")).select("n_planted", "e.*")
    p, r = _ratio(F.col("tp"), F.col("n_flagged")), _ratio(F.col("tp"), F.col("n_planted"))
    out = long.select("contamination", F.col("n_flagged").cast("bigint"), F.col("tp").cast("bigint"),
                      p.alias("precision"), r.alias("recall"), F.col("shared_victims").cast("bigint"),
                      F.col("duplicate_ids").cast("bigint"), F.col("unlabeled").cast("bigint"))
    return out.withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"),
                                       F.col("precision") + F.col("recall")))


def auc_ap(scored: DataFrame, score: str, label: str) -> DataFrame:
    """Exact ROC-AUC (ties count one half) and average precision (step-wise, ties grouped) of `score` for the 0/1
    `label`: rows are counted per distinct score, running totals over the scores (highest first) give both."""
    groups = scored.groupBy(F.col(score).alias("_s")).agg(
        F.sum(F.col(label).cast("double")).alias("_pos"), F.sum(1.0 - F.col(label).cast("double")).alias("_neg"))
    cum = with_running_totals(groups, [F.desc("_s")], ["_pos", "_neg"])
    totals = groups.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"), F.count("*").alias("_g"))
    j = cum.crossJoin(totals)
    neg_lower = F.col("_N") - F.col("cum__neg")
    auc_part = F.col("_pos") * (neg_lower + 0.5 * F.col("_neg"))
    ap_part = F.when(F.col("_pos") > 0, F.col("_pos") * F.col("cum__pos") / (F.col("cum__pos") + F.col("cum__neg")))
    agg = j.agg(F.sum(auc_part).alias("_auc"), F.sum(ap_part).alias("_ap"), F.first("_P").alias("_P"),
                F.first("_N").alias("_N"))
    out = agg.select(
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_auc") / (F.col("_P") * F.col("_N"))).cast("double")
        .alias("roc_auc"),
        F.when(F.col("_P") > 0, F.col("_ap") / F.col("_P")).cast("double").alias("average_precision"),
        F.coalesce(F.col("_P"), F.lit(0.0)).cast("bigint").alias("n_positive"),
        F.coalesce(F.col("_N"), F.lit(0.0)).cast("bigint").alias("n_negative"))
    return out


def ranking_quality(scored: DataFrame, answer_key: DataFrame) -> DataFrame:
    """ROC-AUC and AP of anomaly scores for planted anomalies: whole population, and with the other planted frauds
    (shared-account victims, duplicate registrations) removed."""
    sets = anomaly_key_sets(answer_key)
    lab = label_sets(scored, sets).withColumn("_y", F.col("in_multivariate_anomaly").cast("int"))
    other = (F.col("in_shared_account_victim") | F.col("in_duplicate_identity")) & ~F.col("in_multivariate_anomaly")
    whole = auc_ap(lab, "anomaly_score", "_y").select(F.lit("whole_population").alias("population"), "*")
    clean = auc_ap(lab.where(~other), "anomaly_score", "_y").select(
        F.lit("other_planted_removed").alias("population"), "*")
    return whole.unionByName(clean)


def incremental_value(scored: DataFrame, covered: DataFrame, answer_key: DataFrame,
                      ks: list[int] | None = None) -> DataFrame:
    """On the scored rows other detectors do not cover: ROC-AUC/AP and planted anomalies among the top k."""
    ks = ks or schemas.TOP_K
    resid = scored.join(covered, "beneficiary_id", "left_anti")
    lab = label_sets(resid, {"multivariate_anomaly": anomaly_key_sets(answer_key)["multivariate_anomaly"]})
    lab = lab.withColumn("_y", F.col("in_multivariate_anomaly").cast("int"))
    quality = auc_ap(lab, "anomaly_score", "_y")
    ranked = score_ranks(lab)
    tops = ranked.agg(F.count("*").alias("n_residual"),
                      *[F.count_if((F.col("score_rank") <= k) & (F.col("_y") == 1)).alias(f"t{k}") for k in ks])
    entries = [F.struct(F.lit(k).alias("k"), F.col(f"t{k}").alias("tp")) for k in ks]
    long = tops.select("n_residual", F.explode(F.array(*entries)).alias("e")).select("n_residual", "e.*")
    out = long.crossJoin(quality)
    return out.select(
        F.col("n_residual").cast("bigint"), F.col("k").cast("int"), F.col("tp").cast("bigint"),
        (F.col("tp") / F.col("k")).cast("double").alias("precision"),
        _ratio(F.col("tp"), F.col("n_positive")).alias("recall"), "roc_auc", "average_precision", "n_positive")


def residual_baseline(population: DataFrame, answer_key: DataFrame) -> DataFrame:
    """The n_payments > 6 rule on the residual population, graded against planted anomalies inside it."""
    planted = key_ids(answer_key, "multivariate_anomaly", "beneficiary_id").withColumn("_p", F.lit(True))
    j = population.join(planted, "beneficiary_id", "left").withColumn("_p", F.coalesce("_p", F.lit(False)))
    flag = F.col("n_payments") > schemas.MAX_CYCLES
    agg = j.agg(F.count("*").alias("n_population"), F.count_if("_p").alias("n_planted"),
                F.count_if(flag).alias("n_flagged"), F.count_if(flag & F.col("_p")).alias("tp"))
    return agg.select(*[F.col(c).cast("bigint") for c in ("n_population", "n_planted", "n_flagged", "tp")],
                      _ratio(F.col("tp"), F.col("n_flagged")).alias("precision"),
                      _ratio(F.col("tp"), F.col("n_planted")).alias("recall"))


# Reference SQL (DuckDB) for the rule evaluations and the answer-key tables.
def _prf_sql(flagged: str, truth: str, key: str = "id") -> str:
    return f"""SELECT n_flagged, n_truth, tp, n_flagged - tp AS fp, n_truth - tp AS fn,
  CASE WHEN n_flagged > 0 THEN tp / n_flagged ELSE 0.0 END AS precision,
  CASE WHEN n_truth > 0 THEN tp / n_truth ELSE 0.0 END AS recall,
  CASE WHEN n_flagged > 0 AND n_truth > 0 AND tp > 0
       THEN 2 * (tp / n_flagged) * (tp / n_truth) / ((tp / n_flagged) + (tp / n_truth)) ELSE 0.0 END AS f1
FROM (SELECT (SELECT count(DISTINCT {key}) FROM ({flagged})) AS n_flagged,
             (SELECT count(DISTINCT {key}) FROM ({truth})) AS n_truth,
             (SELECT count(*) FROM (SELECT DISTINCT {key} FROM ({flagged}) INTERSECT SELECT DISTINCT {key}
                                    FROM ({truth}))) AS tp)"""


def _key_sql(fraud_type: str, column: str) -> str:
    return (f"SELECT DISTINCT trim({column}) AS beneficiary_id FROM planted_cases WHERE fraud_type = '{fraud_type}' "
            f"AND trim({column}) IS NOT NULL AND trim({column}) <> ''")


def _rule_ctes() -> str:
    from ledgerwatch.operators import rules

    shared = rules._signal_sql(rules._SHARED_ACCOUNT_ROWS, "disbursement", "shared_bank_account")
    orphan = rules._signal_sql(rules._ORPHAN_ROWS, "disbursement", "orphaned_disbursement")
    cycle = rules._signal_sql(rules._CYCLE_ROWS, "disbursement", "duplicate_cycle_payment")
    return f"{rules._clean_ctes()}, shared AS ({shared}), orphan AS ({orphan}), cycle AS ({cycle})"


def orphan_evaluation_sql() -> str:
    return (f"WITH {_rule_ctes()} " + _prf_sql("SELECT entity_id AS id FROM orphan",
                       "SELECT CAST(row_id AS VARCHAR) AS id FROM cp WHERE beneficiary_id IN ("
                       + _key_sql("orphan_disbursement", "beneficiary_id") + ")"))


def shared_account_evaluation_sql() -> str:
    flagged = ("SELECT DISTINCT p.beneficiary_id AS id FROM shared s JOIN cp p ON s.entity_id = CAST(p.row_id AS VARCHAR)"
               " WHERE p.beneficiary_id IS NOT NULL")
    truth = f"SELECT beneficiary_id AS id FROM ({_key_sql('shared_account', 'beneficiary_id')})"
    hubs = ("SELECT DISTINCT trim(bank_account_number) AS a FROM planted_cases WHERE fraud_type = 'shared_account' "
            "AND trim(bank_account_number) IS NOT NULL AND trim(bank_account_number) <> ''")
    fp_hub = (f"SELECT count(*) FROM (({flagged}) EXCEPT ({truth})) f WHERE f.id IN ("
              f"SELECT beneficiary_id FROM cp WHERE bank_account_number IN ({hubs}))")
    return (f"WITH {_rule_ctes()}, m AS ({_prf_sql(flagged, truth)}) SELECT *, ({fp_hub}) AS n_fp_paid_from_hub FROM m")


def signal_overlap_sql() -> str:
    return f"""WITH {_rule_ctes()},
a AS (SELECT DISTINCT entity_id FROM shared), b AS (SELECT DISTINCT entity_id FROM cycle),
c AS (SELECT (SELECT count(*) FROM a) AS n_shared, (SELECT count(*) FROM b) AS n_duplicate_cycle,
             (SELECT count(*) FROM (SELECT * FROM a INTERSECT SELECT * FROM b)) AS n_overlap,
             (SELECT count(*) FROM (SELECT * FROM a UNION SELECT * FROM b)) AS n_union)
SELECT n_shared, n_duplicate_cycle, n_overlap,
  CASE WHEN n_duplicate_cycle > 0 THEN 100.0 * n_overlap / n_duplicate_cycle ELSE 0.0 END
    AS overlap_pct_of_duplicate_cycle,
  CASE WHEN n_union > 0 THEN CAST(n_overlap AS DOUBLE) / n_union ELSE 0.0 END AS jaccard
FROM c"""


def truth_roles_sql() -> str:
    hubs = ("SELECT DISTINCT beneficiary_id FROM registry WHERE beneficiary_id IS NOT NULL AND bank_account_number IN ("
            "SELECT trim(bank_account_number) FROM planted_cases WHERE fraud_type = 'shared_account')")
    parts = []
    for p in ("orphan_disbursement", "multivariate_anomaly"):
        ids = _key_sql(p, "beneficiary_id")
        parts += [f"SELECT '{p}' AS pattern, 'core' AS role, beneficiary_id FROM ({ids})",
                  f"SELECT '{p}', 'involved', beneficiary_id FROM ({ids})"]
    v = _key_sql("shared_account", "beneficiary_id")
    parts += [f"SELECT 'shared_account', 'core', beneficiary_id FROM ({v})",
              f"SELECT 'shared_account', 'involved', beneficiary_id FROM ({v})",
              f"SELECT 'shared_account', 'involved', beneficiary_id FROM ({hubs})"]
    d = _key_sql("duplicate_identity", "duplicate_beneficiary_id")
    o = _key_sql("duplicate_identity", "original_beneficiary_id")
    parts += [f"SELECT 'duplicate_identity', 'core', beneficiary_id FROM ({d})",
              f"SELECT 'duplicate_identity', 'involved', beneficiary_id FROM ({d})",
              f"SELECT 'duplicate_identity', 'involved', beneficiary_id FROM ({o})"]
    return "SELECT DISTINCT * FROM (" + " UNION ALL ".join(parts) + ")"


ORPHAN_EVALUATION_SQL = orphan_evaluation_sql()
SHARED_ACCOUNT_EVALUATION_SQL = shared_account_evaluation_sql()
SIGNAL_OVERLAP_SQL = signal_overlap_sql()
TRUTH_ROLES_SQL = truth_roles_sql()
ANSWER_KEY_SIZES_SQL = f"""WITH t AS ({TRUTH_ROLES_SQL})
SELECT pattern, count(DISTINCT beneficiary_id) FILTER (WHERE role = 'core') AS n_core,
  count(DISTINCT beneficiary_id) FILTER (WHERE role = 'involved') AS n_involved FROM t GROUP BY pattern"""
