"""Supervised reference-model jobs: labelled features, label roles, the payment-count rule's operating point and
review-budget hits, repeated stratified cross-validation of three models against the rule, permutation importance
and the cross-validation summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.ordering import with_previous
from ledgerwatch.operators import fold_models
from ledgerwatch.operators import supervised as sup
from ledgerwatch.plans.pipeline import Pipeline, materialise

METHODS = ["gbt", "logistic", "iforest"]
MODEL_NAMES = {"gbt": "boosted_trees", "logistic": "logistic_regression"}
RULE = "rule_n_payments_gt_6"
PERM_REPEATS = 10


def _labelled(p: Pipeline) -> DataFrame:
    return materialise(sup.labelled_features(p.features, p.inp.answer_key, p.registry))


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(Pipeline(spark, data_dir))


def role_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return sup.role_breakdown(p.inp.answer_key, p.inp.registry)


def rule_operating_point(spark: SparkSession, data_dir: str) -> DataFrame:
    return sup.rule_operating_point(_labelled(Pipeline(spark, data_dir)))


def rule_hits_at_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    return sup.rule_hits_at_budget(_labelled(Pipeline(spark, data_dir)))


def label_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median amount features of planted anomalies versus everyone else: what is left to learn once the payment
    count is removed."""
    return sup.label_profile(_labelled(Pipeline(spark, data_dir)))


def budget_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest recall any model can reach at each review budget, the yardstick for the budget metrics."""
    return sup.budget_ceiling(_labelled(Pipeline(spark, data_dir)))


def _with_folds(labelled: DataFrame, target: str, n_splits: int, n_repeats: int, seed: int) -> DataFrame:
    """The labelled rows with y and, per repeat, the fold they are tested in (columns fold_0, fold_1, ...)."""
    folds = sup.assign_folds(labelled, target, n_splits, n_repeats, seed)
    wide = folds.groupBy("beneficiary_id").agg(
        *[F.max(F.when(F.col("repeat") == r, F.col("fold"))).alias(f"fold_{r}") for r in range(n_repeats)])
    return materialise(labelled.withColumn("y", F.col(target).cast("double")).join(wide, "beneficiary_id"))


def cv_predictions(p: Pipeline, target: str = "y_multivariate_anomaly", n_splits: int = 5, n_repeats: int = 5,
                   seed: int = 42) -> DataFrame:
    """Test-fold scores of every (repeat, fold, feature set, method), plus the rule, as one materialised table."""
    for cols in schemas.FEATURE_SETS.values():
        sup.check_features(cols)
    rows = _with_folds(_labelled(p), target, n_splits, n_repeats, seed)
    n = rows.count()
    models = fold_models.fit_folds(rows, n, schemas.FEATURE_SETS, METHODS, n_splits, n_repeats, seed)
    own = F.explode(F.array(*[F.struct(F.lit(r).alias("repeat"), F.col(f"fold_{r}").alias("fold"))
                              for r in range(n_repeats)])).alias("cell")
    rule = rows.select("*", own).select(
        "cell.*", F.lit("rule").alias("feature_set"), F.lit(RULE).alias("method"), "beneficiary_id", "y",
        (F.col("n_payments") > schemas.MAX_CYCLES).cast("double").alias("score"))
    return materialise(fold_models.score_folds(rows, n, models, schemas.FEATURE_SETS).unionByName(rule))


def supervised_cv(spark: SparkSession, data_dir: str, target: str = "y_multivariate_anomaly", n_splits: int = 5,
                  n_repeats: int = 5, seed: int = 42) -> DataFrame:
    """One row per (repeat, fold, feature set, method) with PR-AUC, ROC-AUC and precision/recall at 1 % and 5 %."""
    preds = cv_predictions(Pipeline(spark, data_dir), target, n_splits, n_repeats, seed)
    m = sup.group_metrics(preds, ["repeat", "fold", "feature_set", "method"])
    return m.select(F.lit(target).alias("target"), "*")


METRICS = ["pr_auc", "roc_auc", "precision_at_1pct", "recall_at_1pct", "precision_at_5pct", "recall_at_5pct"]


def summarise(folds: DataFrame) -> DataFrame:
    """Mean, sample std, min, max and count per (target, feature set, method, metric), 4 decimals, with the verdict
    of each model against the rule at 3 decimals ('above', 'below', 'equal')."""
    long = folds.unpivot(["target", "feature_set", "method", "repeat", "fold"], METRICS, "metric", "value")
    s = long.groupBy("target", "feature_set", "method", "metric").agg(
        F.bround(F.avg("value"), 4).alias("mean"), F.bround(F.stddev_samp("value"), 4).alias("std"),
        F.bround(F.min("value"), 4).alias("min"), F.bround(F.max("value"), 4).alias("max"),
        F.count("value").cast("bigint").alias("n_folds"))
    rule = s.where(F.col("method") == RULE).select("target", "metric", F.col("mean").alias("rule_mean"))
    out = s.join(rule, ["target", "metric"], "left")
    a, b = F.bround(F.col("mean"), 3), F.bround(F.col("rule_mean"), 3)
    verdict = F.when(F.col("method") == RULE, F.lit(None)).when(a > b, "above").when(a < b, "below").otherwise("equal")
    return out.select("target", "feature_set", "method", "metric", "mean", "std", "min", "max", "n_folds",
                      "rule_mean", verdict.alias("versus_rule"))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summarise(supervised_cv(spark, data_dir))


def not_above(summary: DataFrame) -> DataFrame:
    """The summary rows of models whose mean isn't above the rule's, with the mean's distance from it."""
    rows = summary.where(F.col("versus_rule").isin("below", "equal"))
    return rows.select("target", "feature_set", "method", "metric", "mean", "rule_mean", "versus_rule",
                       F.bround(F.col("mean") - F.col("rule_mean"), 4).alias("difference"))


def models_not_above_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where a trained model earns nothing over the payment-count rule, per feature set and metric."""
    return not_above(cv_summary(spark, data_dir))


def importance_by_fold(p: Pipeline, target: str, n_splits: int = 5, n_repeats: int = 5, seed: int = 42,
                       shuffles: int = PERM_REPEATS) -> DataFrame:
    """Drop in average precision of the boosted trees when one feature of the test fold is shuffled, per fold, feature set and
    feature: the mean over `shuffles` seeded permutations."""
    rows = _with_folds(_labelled(p), target, n_splits, n_repeats, seed)
    n = rows.count()
    sets = schemas.FEATURE_SETS
    models = fold_models.fit_folds(rows, n, sets, ["gbt"], n_splits, n_repeats, seed)
    fold = ["repeat", "fold", "feature_set"]
    base = sup.group_metrics(fold_models.score_folds(rows, n, models, sets), fold).select(
        *fold, F.col("pr_auc").alias("base"))
    moved = _shuffled(rows, n_repeats, shuffles, seed)
    scored = fold_models.score_folds(moved, n * n_repeats * shuffles, models, sets, keep=["feature", "shuffle"])
    used = F.create_map(*[F.lit(v) for name in sets for v in (name, ",".join(sets[name]))])[F.col("feature_set")]
    scored = scored.where(F.array_contains(F.split(used, ","), F.col("feature")))
    drops = sup.group_metrics(scored, [*fold, "feature", "shuffle"]).join(base, fold).withColumn(
        "drop", F.col("base") - F.col("pr_auc"))
    return drops.groupBy(*fold, "feature").agg(F.avg("drop").alias("drop"))


def permutation_importance(spark: SparkSession, data_dir: str, target: str = "y_multivariate_anomaly", **options) -> DataFrame:
    """Mean drop in average precision per (feature set, feature), over all folds."""
    return importance_by_fold(Pipeline(spark, data_dir), target, **options).groupBy("feature_set", "feature").agg(
        F.bround(F.avg("drop"), 4).alias("mean_ap_drop"), F.bround(F.stddev_samp("drop"), 4).alias("std"),
        F.count("*").cast("bigint").alias("n_folds"))


def findings(importance: DataFrame, folds: DataFrame) -> DataFrame:
    """Per feature set: the feature whose shuffling costs most, the next one's loss, and every 'model:metric' whose mean over
    folds, to 3 decimals, isn't above the rule's."""
    drops = importance.groupBy("feature_set", "feature").agg(F.avg("drop").alias("drop"))
    place = F.array_position(F.lit(schemas.FEATURE_COLUMNS), F.col("feature"))  # the first of equals
    ranked = drops.groupBy("feature_set").agg(F.array_sort(F.collect_list(F.struct((-F.col("drop")).alias("cost"), place.alias("place"), "feature"))).alias("f"))
    means = folds.unpivot(["feature_set", "method"], METRICS, "metric", "value").groupBy("feature_set", "method", "metric").agg(
        F.round(F.avg("value"), 3).alias("mean"))
    rule = means.where(F.col("method") == RULE).select("metric", F.col("mean").alias("rule_mean"))
    names = F.create_map(*[F.lit(x) for pair in MODEL_NAMES.items() for x in pair])
    behind = means.where(F.col("method").isin(*MODEL_NAMES)).join(rule, "metric").where("mean <= rule_mean").groupBy("feature_set").agg(
        F.array_sort(F.collect_set(F.concat_ws(":", names[F.col("method")], "metric"))).alias("not_above"))
    return ranked.join(behind, "feature_set", "left").select(
        "feature_set", F.col("f")[0]["feature"].alias("top_feature"), (-F.col("f")[0]["cost"]).alias("top_drop"),
        (-F.col("f")[1]["cost"]).alias("runner_up_drop"), F.coalesce("not_above", F.array().cast("array<string>")).alias("not_above"))


def supervised_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which feature carries the boosted trees, and where trained models fail to beat the payment-count rule, per target and
    feature set."""
    p, out = Pipeline(spark, data_dir), None
    for target in sup.LABELS:
        folds = sup.group_metrics(cv_predictions(p, target), ["repeat", "fold", "feature_set", "method"])
        rows = findings(importance_by_fold(p, target), folds).select(F.lit(target.removeprefix("y_")).alias("target"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


def _shuffled(rows: DataFrame, n_repeats: int, shuffles: int, seed: int) -> DataFrame:
    """Each test row once per (repeat, feature, shuffle), with that feature's value taken from another row of its fold:
    in a random order of the fold every row gets the value of the row before it, and the first that of the last."""
    cols = schemas.FEATURE_COLUMNS
    cells = F.explode(F.array(*[
        F.struct(F.lit(r).alias("repeat"), F.col(f"fold_{r}").alias("fold"), F.lit(c).alias("feature"),
                 F.col(c).cast("double").alias("value")) for r in range(n_repeats) for c in cols])).alias("cell")
    times = F.explode(F.sequence(F.lit(0), F.lit(shuffles - 1))).alias("shuffle")
    copies = rows.select("beneficiary_id", "y", *cols, cells).select("*", "cell.*", times).drop("cell")
    order = [F.xxhash64(F.lit(seed), "repeat", "shuffle", "feature", "beneficiary_id"), F.col("beneficiary_id")]
    moved = with_previous(copies, order, "value", ["repeat", "fold", "feature", "shuffle"])
    return moved.select(
        "beneficiary_id", "y", "feature", "shuffle",
        *[F.when(F.col("feature") == c, F.col("value")).otherwise(F.col(c)).alias(c) for c in cols],
        *[F.when(F.col("repeat") == r, F.col("fold")).alias(f"fold_{r}") for r in range(n_repeats)])
