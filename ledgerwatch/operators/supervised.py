"""Supervised reference models: how far labelled models get on the behaviour features, next to the payment-count
rule and the unsupervised isolation forest.

Folds are assigned by a seeded hash rank inside each label class (distributed rank, no single-task window), models
are MLlib estimators, and every fold metric is computed from grouped per-score counts: ties are grouped, so
ROC-AUC, average precision and the expected hits of a review budget are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.ordering import with_rank, with_running_totals
from ledgerwatch.operators.evaluation import hub_owners, key_ids
from ledgerwatch.operators.ranking import planted_ids

LABELS = ["y_multivariate_anomaly", "y_any_planted"]
FORBIDDEN = {"beneficiary_id", "row_id", "fraud_type", "bank_account_number", "original_beneficiary_id",
             "duplicate_beneficiary_id", "run_id", "case_id"}


def labelled_features(feats: DataFrame, answer_key: DataFrame, registry: DataFrame) -> DataFrame:
    """Feature rows with 0/1 labels: planted anomaly, and any planted id (answer-key ids plus hub owners)."""
    anomaly = key_ids(answer_key, "multivariate_anomaly", "beneficiary_id").withColumn("_a", F.lit(1))
    anyp = planted_ids(answer_key).unionByName(hub_owners(answer_key, registry)).distinct().withColumn(
        "_p", F.lit(1))
    j = feats.join(anomaly, "beneficiary_id", "left").join(anyp, "beneficiary_id", "left")
    return j.select("row_id", "beneficiary_id", *schemas.FEATURE_COLUMNS,
                    F.coalesce("_a", F.lit(0)).cast("int").alias("y_multivariate_anomaly"),
                    F.coalesce("_p", F.lit(0)).cast("int").alias("y_any_planted"))


def check_features(columns: list[str]) -> None:
    """Refuse answer-key, identifier, label or unknown columns as model inputs."""
    bad = [c for c in columns if c in FORBIDDEN or c.startswith("y_") or c not in schemas.FEATURE_COLUMNS]
    if bad:
        raise ValueError(f"columns not allowed as features: {bad}")


def role_breakdown(answer_key: DataFrame, registry: DataFrame) -> DataFrame:
    """Each planted id counted once, under the largest planted type containing it (ties: alphabetical)."""
    dup = key_ids(answer_key, "duplicate_identity", "original_beneficiary_id").unionByName(
        key_ids(answer_key, "duplicate_identity", "duplicate_beneficiary_id"))
    shared = key_ids(answer_key, "shared_account", "beneficiary_id").unionByName(hub_owners(answer_key, registry))
    sets = {
        "shared_account": shared,
        "orphan_disbursement": key_ids(answer_key, "orphan_disbursement", "beneficiary_id"),
        "duplicate_identity": dup,
        "multivariate_anomaly": key_ids(answer_key, "multivariate_anomaly", "beneficiary_id"),
    }
    members = None
    for t, ids in sets.items():
        part = ids.distinct().select(F.lit(t).alias("fraud_type"), "beneficiary_id")
        members = part if members is None else members.unionByName(part)
    sizes = members.groupBy("fraud_type").agg(F.count("*").alias("n_type_ids"))
    m = members.join(sizes, "fraud_type")
    per_id = m.groupBy("beneficiary_id").agg(
        F.min_by("fraud_type", F.struct(-F.col("n_type_ids"), F.col("fraud_type"))).alias("_assigned"),
        F.count("*").alias("_n_types"))
    assigned = per_id.groupBy(F.col("_assigned").alias("fraud_type")).agg(F.count("*").alias("n_ids"))
    overlap = m.join(per_id, "beneficiary_id").where(F.col("_n_types") > 1).groupBy("fraud_type").agg(
        F.count("*").alias("n_overlapping"))
    spark = answer_key.sparkSession
    dim = spark.createDataFrame([(t,) for t in sets], "fraud_type string")
    out = dim.join(assigned, "fraud_type", "left").join(sizes, "fraud_type", "left").join(overlap, "fraud_type",
                                                                                          "left")
    return out.select("fraud_type", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in ("n_ids", "n_type_ids", "n_overlapping")])


def rule_operating_point(labelled: DataFrame) -> DataFrame:
    """The n_payments > 6 rule on everyone, graded per label."""
    flag = F.col("n_payments") > schemas.MAX_CYCLES
    parts = []
    for lab in LABELS:
        y = F.col(lab) == 1
        parts.append(labelled.agg(F.lit(lab).alias("label"), F.count_if(flag).alias("n_flagged"),
                                  F.count_if(flag & y).alias("tp"), F.count_if(y).alias("n_positive")))
    out = parts[0].unionByName(parts[1])
    return out.select("label", *[F.col(c).cast("bigint") for c in ("n_flagged", "tp", "n_positive")],
                      F.when(F.col("n_flagged") > 0, F.col("tp") / F.col("n_flagged")).otherwise(0.0).cast("double")
                      .alias("precision"),
                      F.when(F.col("n_positive") > 0, F.col("tp") / F.col("n_positive")).otherwise(0.0)
                      .cast("double").alias("recall"))


def group_metrics(scored: DataFrame, keys: list[str], shares: list[float] | None = None) -> DataFrame:
    """Per group of `keys` over rows (score, y): ROC-AUC, average precision and expected precision/recall when only
    the top ceil(share*n) rows can be reviewed (rows tied at the cut-off share the remaining slots).

    Rows are first counted per (group, score); running totals over the distinct scores of a group (highest first)
    give every metric, so ties are grouped exactly.
    """
    shares = shares or schemas.REVIEW_BUDGETS
    g = scored.groupBy(*keys, "score").agg(F.sum(F.col("y").cast("double")).alias("pos"),
                                           F.sum(1.0 - F.col("y").cast("double")).alias("neg"))
    running = with_running_totals(g, [F.desc("score")], ["pos", "neg"], "c", keys)
    g = running.join(scored.groupBy(*keys).agg(F.sum(F.col("y").cast("double")).alias("P"), F.sum(1.0 - F.col("y").cast("double")).alias("N")), keys)
    n = F.col("P") + F.col("N")
    above = F.col("cpos") + F.col("cneg") - F.col("pos") - F.col("neg")
    aggs = [F.first("P").alias("n_positive"), F.first("N").alias("n_negative"),
            F.sum(F.col("pos") * (F.col("N") - F.col("cneg") + 0.5 * F.col("neg"))).alias("_auc"),
            F.sum(F.when(F.col("pos") > 0, F.col("pos") * F.col("cpos") / (F.col("cpos") + F.col("cneg"))))
            .alias("_ap")]
    for i, s in enumerate(shares):
        k = F.ceil(n * F.lit(s))
        cut = (above < k) & (above + F.col("pos") + F.col("neg") >= k)
        above_pos = F.col("cpos") - F.col("pos")
        hits = above_pos + F.col("pos") * (k - above) / (F.col("pos") + F.col("neg"))
        aggs.append(F.sum(F.when(cut, hits)).alias(f"_hits_{i}"))
        aggs.append(F.first(k).alias(f"_k_{i}"))
    a = g.groupBy(*keys).agg(*aggs)
    cols = [*keys,
            F.when((F.col("n_positive") > 0) & (F.col("n_negative") > 0),
                   F.col("_auc") / (F.col("n_positive") * F.col("n_negative"))).cast("double").alias("roc_auc"),
            F.when(F.col("n_positive") > 0, F.col("_ap") / F.col("n_positive")).cast("double").alias("pr_auc")]
    for i, s in enumerate(shares):
        pct = int(round(s * 100))
        hits = F.coalesce(F.col(f"_hits_{i}"), F.lit(0.0))
        cols += [F.when(F.col(f"_k_{i}") > 0, hits / F.col(f"_k_{i}")).otherwise(0.0).cast("double")
                 .alias(f"precision_at_{pct}pct"),
                 F.when(F.col("n_positive") > 0, hits / F.col("n_positive")).otherwise(0.0).cast("double")
                 .alias(f"recall_at_{pct}pct")]
    return a.select(*cols, F.col("n_positive").cast("bigint"), (F.col("n_positive") + F.col("n_negative"))
                    .cast("bigint").alias("n_rows"))


def rule_hits_at_budget(labelled: DataFrame, label: str = "y_multivariate_anomaly",
                        shares: list[float] | None = None) -> DataFrame:
    """Expected precision and recall of the payment-count rule for each review budget share."""
    shares = shares or schemas.REVIEW_BUDGETS
    scored = labelled.select(F.lit(1).alias("_g"), (F.col("n_payments") > schemas.MAX_CYCLES).cast("double")
                             .alias("score"), F.col(label).alias("y"))
    m = group_metrics(scored, ["_g"], shares)
    n = labelled.agg(F.count("*").alias("_n"))
    rows = [F.struct(F.lit(float(s)).alias("share"), F.ceil(F.col("_n") * F.lit(s)).cast("bigint").alias("k"),
                     F.col(f"precision_at_{int(round(s * 100))}pct").alias("precision"),
                     F.col(f"recall_at_{int(round(s * 100))}pct").alias("recall")) for s in shares]
    out = m.crossJoin(n).select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.select("share", "k", (F.col("precision") * F.col("k")).cast("double").alias("expected_hits"),
                      "precision", "recall")


def label_profile(labelled: DataFrame, label: str = "y_multivariate_anomaly", cols: list[str] | None = None,
                  accuracy: int = 100000) -> DataFrame:
    """Per label class: rows and the median of each amount feature.  Medians are `percentile_approx` with a bounded
    sketch per class (rank error at most n / accuracy), so a class of billions of rows never holds all its
    distinct values in one task."""
    cols = cols or ["mean_amount", "income", "amount_to_income"]
    return labelled.groupBy(F.col(label).alias("label")).agg(
        F.count("*").alias("n_rows"),
        *[F.percentile_approx(c, 0.5, accuracy).alias(f"median_{c}") for c in cols]).orderBy("label")


def budget_ceiling(labelled: DataFrame, label: str = "y_multivariate_anomaly",
                   shares: list[float] | None = None) -> DataFrame:
    """Highest recall any ranking can reach when only the top share can be reviewed: k = ceil(n * share) reviewed
    rows against the number of positives (k / positives, at most 1; null without positives)."""
    shares = shares or schemas.REVIEW_BUDGETS
    n = labelled.agg(F.count("*").alias("n"), F.sum(F.col(label).cast("bigint")).alias("positives"))
    grid = F.explode(F.array(*[F.lit(float(s)) for s in shares])).alias("share")
    out = n.select("n", F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"), grid)
    k = F.ceil(F.col("n") * F.col("share")).cast("bigint")
    return out.select("share", k.alias("k"), "positives",
                      F.when(F.col("positives") > 0, F.least(F.lit(1.0), k / F.col("positives"))).alias("max_recall"))


def assign_folds(labelled: DataFrame, label: str, n_splits: int, n_repeats: int, seed: int) -> DataFrame:
    """(beneficiary_id, repeat, fold) for repeated stratified k-fold: inside each label class rows are ranked by a
    seeded hash per repeat and dealt round-robin to the folds."""
    reps = labelled.select("beneficiary_id", F.col(label).alias("_y"),
                           F.explode(F.sequence(F.lit(0), F.lit(n_repeats - 1))).alias("repeat"))
    reps = reps.withColumn("_h", F.xxhash64(F.lit(seed), F.col("repeat"), F.col("beneficiary_id")))
    ranked = with_rank(reps, [F.asc("repeat"), F.asc("_y"), F.asc("_h"), F.asc("beneficiary_id")], "_r")
    return ranked.select("beneficiary_id", "repeat", (F.col("_r") % n_splits).cast("int").alias("fold"))


# Reference SQL (DuckDB) for the labelled features and the rule's operating figures.
def _labelled_sql() -> str:
    from ledgerwatch.operators.features import _feature_ctes

    ids = " UNION ".join(f"SELECT trim({c}) AS beneficiary_id FROM planted_cases" for c in
                         ("beneficiary_id", "original_beneficiary_id", "duplicate_beneficiary_id"))
    hubs = ("SELECT beneficiary_id FROM registry WHERE beneficiary_id IS NOT NULL AND bank_account_number IN ("
            "SELECT trim(bank_account_number) FROM planted_cases WHERE fraud_type = 'shared_account')")
    return f"""{_feature_ctes()},
f AS (SELECT row_id, beneficiary_id, n_payments, mean_amount, income, mean_amount * n_payments AS total_amount,
  mean_amount / greatest(income, {float(schemas.INCOME_FLOOR)}) AS amount_to_income FROM feat),
anom AS (SELECT DISTINCT trim(beneficiary_id) AS beneficiary_id FROM planted_cases
  WHERE fraud_type = 'multivariate_anomaly'),
anyp AS (SELECT beneficiary_id FROM ({ids}) WHERE beneficiary_id IS NOT NULL AND beneficiary_id <> ''
  UNION SELECT beneficiary_id FROM ({hubs})),
lab AS (SELECT f.*, CAST(f.beneficiary_id IN (SELECT beneficiary_id FROM anom) AS INTEGER) AS y_multivariate_anomaly,
  CAST(f.beneficiary_id IN (SELECT beneficiary_id FROM anyp) AS INTEGER) AS y_any_planted FROM f)"""


LABELLED_FEATURES_SQL = f"WITH {_labelled_sql()} SELECT * FROM lab"

RULE_OPERATING_POINT_SQL = f"""WITH {_labelled_sql()},
c AS (
  SELECT 'y_multivariate_anomaly' AS label, count(*) FILTER (WHERE n_payments > 6) AS n_flagged,
    count(*) FILTER (WHERE n_payments > 6 AND y_multivariate_anomaly = 1) AS tp,
    count(*) FILTER (WHERE y_multivariate_anomaly = 1) AS n_positive FROM lab
  UNION ALL
  SELECT 'y_any_planted', count(*) FILTER (WHERE n_payments > 6),
    count(*) FILTER (WHERE n_payments > 6 AND y_any_planted = 1), count(*) FILTER (WHERE y_any_planted = 1) FROM lab)
SELECT label, n_flagged, tp, n_positive,
  CASE WHEN n_flagged > 0 THEN tp / n_flagged ELSE 0.0 END AS precision,
  CASE WHEN n_positive > 0 THEN tp / n_positive ELSE 0.0 END AS recall FROM c"""

RULE_HITS_AT_BUDGET_SQL = f"""WITH {_labelled_sql()},
s AS (SELECT CASE WHEN n_payments > 6 THEN 1 ELSE 0 END AS score, y_multivariate_anomaly AS y FROM lab),
g AS (SELECT count(*) AS n, sum(y) AS pos, count(*) FILTER (WHERE score = 1) AS n1,
  sum(y) FILTER (WHERE score = 1) AS p1, count(*) FILTER (WHERE score = 0) AS n0,
  sum(y) FILTER (WHERE score = 0) AS p0 FROM s),
b AS (SELECT share, CAST(ceil(n * share) AS BIGINT) AS k, g.* FROM g, (VALUES (0.01), (0.05)) t(share)),
h AS (SELECT share, k, pos, CASE WHEN k <= n1 THEN coalesce(p1, 0) * k / n1
  ELSE coalesce(p1, 0) + coalesce(p0, 0) * (k - n1) / n0 END AS expected_hits FROM b)
SELECT CAST(share AS DOUBLE) AS share, k, CAST(expected_hits AS DOUBLE) AS expected_hits,
  CASE WHEN k > 0 THEN expected_hits / k ELSE 0.0 END AS precision,
  CASE WHEN pos > 0 THEN expected_hits / pos ELSE 0.0 END AS recall FROM h"""

_SETS_SQL = """
sa AS (SELECT DISTINCT trim(beneficiary_id) AS id FROM planted_cases WHERE fraud_type = 'shared_account'
         AND trim(beneficiary_id) <> ''
       UNION SELECT beneficiary_id FROM registry WHERE beneficiary_id IS NOT NULL AND bank_account_number IN (
         SELECT trim(bank_account_number) FROM planted_cases WHERE fraud_type = 'shared_account')),
od AS (SELECT DISTINCT trim(beneficiary_id) AS id FROM planted_cases WHERE fraud_type = 'orphan_disbursement'
         AND trim(beneficiary_id) <> ''),
di AS (SELECT trim(original_beneficiary_id) AS id FROM planted_cases WHERE fraud_type = 'duplicate_identity'
         AND trim(original_beneficiary_id) <> ''
       UNION SELECT trim(duplicate_beneficiary_id) FROM planted_cases WHERE fraud_type = 'duplicate_identity'
         AND trim(duplicate_beneficiary_id) <> ''),
ma AS (SELECT DISTINCT trim(beneficiary_id) AS id FROM planted_cases WHERE fraud_type = 'multivariate_anomaly'
         AND trim(beneficiary_id) <> ''),
m AS (SELECT 'shared_account' AS t, id FROM sa WHERE id IS NOT NULL UNION ALL
      SELECT 'orphan_disbursement', id FROM od WHERE id IS NOT NULL UNION ALL
      SELECT 'duplicate_identity', id FROM di WHERE id IS NOT NULL UNION ALL
      SELECT 'multivariate_anomaly', id FROM ma WHERE id IS NOT NULL)"""

ROLE_BREAKDOWN_SQL = f"""WITH {_SETS_SQL},
sz AS (SELECT t, count(*) AS n FROM m GROUP BY t),
mm AS (SELECT m.t, m.id, sz.n FROM m JOIN sz USING (t)),
per AS (SELECT id, arg_min(t, (-n, t)) AS assigned, count(*) AS n_types FROM mm GROUP BY id),
dim AS (SELECT * FROM (VALUES ('shared_account'), ('orphan_disbursement'), ('duplicate_identity'),
  ('multivariate_anomaly')) v(fraud_type))
SELECT fraud_type,
  (SELECT count(*) FROM per WHERE assigned = fraud_type) AS n_ids,
  coalesce((SELECT n FROM sz WHERE t = fraud_type), 0) AS n_type_ids,
  (SELECT count(*) FROM mm JOIN per USING (id) WHERE mm.t = fraud_type AND per.n_types > 1) AS n_overlapping
FROM dim"""
