"""Jobs over the detection pipeline: features, anomaly detection, evaluation, comparison and ranking.

Each takes a session and the folder holding the source tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.operators import compare, evaluation, features, iforest, linkage, ranking, rules
from ledgerwatch.plans.pipeline import Pipeline
from ledgerwatch.session import fresh_folder
from ledgerwatch.sources import store, tables


# ---------------------------------------------------------------- features and anomaly detection

def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return features.payment_features(p.inp.clean_registry, p.inp.clean_payments)


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return features.feature_audit(p.inp.clean_registry, p.inp.clean_payments)


def covered_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).covered


def layered_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).layered_population


def anomaly_run(spark: SparkSession, data_dir: str, layered: bool = False, contamination: float = 0.05,
                n_trees: int = 300, seed: int = 42, dry_run: bool = False, root: str | None = None,
                run_id: str | None = None) -> DataFrame:
    """Fit the isolation forest, flag the top share and (unless dry_run) append the flags as anomaly signals.

    Without a `run_id` the run gets a new one, so earlier runs in the store stay as they are.
    """
    p = Pipeline(spark, data_dir, contamination=contamination, n_trees=n_trees, seed=seed)
    run_id = run_id or (p.layered_run if layered else p.standard_run)
    signals = (p.anomaly_signals_layered if layered else p.anomaly_signals_standard).withColumn("run_id", F.lit(run_id))
    if dry_run:
        return signals.select(*rules.RUN_COLUMNS)
    root = root or fresh_folder(spark, "runs")
    store.append_results(signals, root, "fraud_signals")
    return store.read_table(spark, root, "fraud_signals").where(
        (F.col("run_id") == run_id) & (F.col("method") == schemas.ANOMALY_METHOD)).select(*rules.RUN_COLUMNS)


def anomaly_scores(spark: SparkSession, data_dir: str, layered: bool = False) -> DataFrame:
    """Every scored beneficiary with its features, anomaly score and flag (the export of an anomaly run)."""
    p = Pipeline(spark, data_dir)
    return p.scored_layered if layered else p.scored_standard


def flagged_profile(spark: SparkSession, data_dir: str, layered: bool = False) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return iforest.flagged_profile(p.scored_layered if layered else p.scored_standard)


def anomaly_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade the standard and the layered anomaly runs (one row each)."""
    p = Pipeline(spark, data_dir)
    std = evaluation.anomaly_evaluation(p.scored_standard, p.inp.answer_key)
    lay = evaluation.anomaly_evaluation(p.scored_layered, p.inp.answer_key)
    return std.select(F.lit("standard").alias("run"), "*").unionByName(lay.select(F.lit("layered").alias("run"), "*"))


def contamination_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return evaluation.contamination_sweep(p.scored_standard, p.inp.answer_key)


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return evaluation.ranking_quality(p.scored_standard, p.inp.answer_key)


def incremental_value(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return evaluation.incremental_value(p.scored_standard, p.covered, p.inp.answer_key)


def residual_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return evaluation.residual_baseline(p.layered_population, p.inp.answer_key)


# ---------------------------------------------------------------- rule evaluation

def orphan_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return evaluation.orphan_evaluation(p.payments, p.rule_signals_of("orphaned_disbursement"),
                                        p.inp.answer_key)


def shared_account_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return evaluation.shared_account_evaluation(p.payments, p.rule_signals_of("shared_bank_account"),
                                                p.inp.answer_key)


def signal_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return evaluation.signal_overlap(p.rule_signals_of("shared_bank_account"),
                                     p.rule_signals_of("duplicate_cycle_payment"))


def truth_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return evaluation.truth_roles(p.inp.answer_key, p.inp.registry)


def answer_key_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return evaluation.answer_key_sizes(evaluation.truth_roles(p.inp.answer_key, p.inp.registry))


# ---------------------------------------------------------------- comparison

def rule_detector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each rule, the linkage detector and the payment-count baseline at beneficiary level."""
    p = Pipeline(spark, data_dir)
    dets = compare.detector_table(spark, include_anomaly=False, with_methods=False)
    scores = compare.detector_scores(p.flags(False, False), dets, p.roles)
    return scores.select("detector", "target", "has_ground_truth", "n_flagged", "any_fraud_precision",
                         "overall_core_recall", "tp_core", "core_size", "precision", "recall", "f1",
                         "precision_strict")


def pair_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return linkage.pair_tie_out(p.matches, p.truth_pairs)


METHOD_LEVEL = [compare.METHOD_RULES_VALIDATED, compare.METHOD_RULES_ALL, compare.METHOD_FUZZY,
                compare.METHOD_IF_STANDARD, compare.METHOD_IF_LAYERED, compare.BASELINE, compare.METHOD_ENSEMBLE]


def coverage_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return compare.coverage_matrix(p.all_flags, p.roles, METHOD_LEVEL)


def unique_catches(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return compare.unique_catches(p.all_flags, p.roles, [compare.METHOD_RULES_VALIDATED, compare.METHOD_FUZZY,
                                                         compare.METHOD_IF_LAYERED])


def overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return compare.overlap_matrix(p.all_flags, [d for d in METHOD_LEVEL if d != compare.METHOD_ENSEMBLE])


def comparison_tables(p: Pipeline) -> dict[str, DataFrame]:
    """Every table of the cross-detector comparison."""
    return {
        "truth_roles": p.roles,
        "answer_key_sizes": evaluation.answer_key_sizes(p.roles),
        "detector_metrics": p.detector_metrics,
        "coverage_matrix": compare.coverage_matrix(p.all_flags, p.roles, METHOD_LEVEL),
        "unique_catches": compare.unique_catches(p.all_flags, p.roles, [
            compare.METHOD_RULES_VALIDATED, compare.METHOD_FUZZY, compare.METHOD_IF_LAYERED]),
        "overlap_matrix": compare.overlap_matrix(p.all_flags, [d for d in METHOD_LEVEL
                                                               if d != compare.METHOD_ENSEMBLE]),
        "pair_tie_out": linkage.pair_tie_out(p.matches, p.truth_pairs),
    }


def comparison_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the full comparison, write every table under the results folder, return the detector metrics."""
    p = Pipeline(spark, data_dir)
    root = root or fresh_folder(spark, "results")
    for name, df in comparison_tables(p).items():
        df.write.mode("overwrite").parquet(f"{root}/{name}")
    return spark.read.parquet(f"{root}/detector_metrics")


# ---------------------------------------------------------------- ranking

def signal_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the six rule signals and the linkage signal from their graded metrics."""
    metrics = rule_detector_scores(spark, data_dir)
    return ranking.signal_weights(spark, metrics, include_anomaly=False)


def signals_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).signals_long


def case_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return Pipeline(spark, data_dir).case_queue


def queue_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.queue_kpis(Pipeline(spark, data_dir).case_queue)


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return ranking.precision_at_k(p.case_queue, p.planted)


UNMEASURED_WEIGHTS = (0.005, 0.05, 0.25)


def sensitivity_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision at k of the legacy order and of queues weighted in other ways, one row per ranking.

    The other ways are each way to measure a signal's precision, with each weight for signals that can't be measured.
    """
    p = Pipeline(spark, data_dir)
    queues = [("number of families, no weights", ranking.legacy_order(p.case_queue))]
    for column in ranking.PRECISION_COLUMNS:
        for prior in UNMEASURED_WEIGHTS:
            weights = ranking.signal_weights(spark, p.detector_metrics, include_anomaly=True, prior=prior, priors={}, precision_column=column)
            queues.append((f"{column}, {prior:g} where unmeasured", ranking.case_queue(p.signals_long, p.registry_ids, weights)))
    out = None
    for label, q in queues:
        pk = ranking.precision_at_k(q, p.planted)
        row = pk.groupBy().pivot("k", schemas.QUEUE_KS).agg(F.first("precision"))
        row = row.select(F.lit(label).alias("ranking"), *[F.col(str(k)).alias(f"p_at_{k}") for k in schemas.QUEUE_KS])
        out = row if out is None else out.unionByName(row)
    return out


def planted_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return ranking.key_coverage(p.case_queue, p.planted)


def why_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.why_flagged(Pipeline(spark, data_dir).case_queue)


def queue_summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Pipeline(spark, data_dir)
    return ranking.queue_summary_counts(p.case_queue, p.detector_metrics)


# ---------------------------------------------------------------- analyst views over the queue

def queue_filter(spark: SparkSession, data_dir: str, min_validated: int = 1, min_families: int = 2,
                 family: str | None = None, method: str | None = None, only_unregistered: bool = False,
                 search: str | None = None) -> DataFrame:
    """The queue narrowed by an analyst's filters; by default the strongest leads (at least one validated family
    and evidence from two or more families), in queue order."""
    p = Pipeline(spark, data_dir)
    return ranking.filter_queue(p.case_queue, min_validated, min_families, family, method, only_unregistered, search)


def case_export(spark: SparkSession, data_dir: str, path: str | None = None, **filters) -> DataFrame:
    """Write the queue, narrowed like `queue_filter`, as one CSV file with a header into the new folder `path`, and read it back.

    Values keep commas, quotes and line breaks.  The file is written by one task in queue order, row by row.
    """
    path = path or fresh_folder(spark, "exports")
    rows = ranking.export_rows(queue_filter(spark, data_dir, **filters)).orderBy("Rank")
    rows.coalesce(1).write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    return tables.read_csv(spark, path)


def case_detail(spark: SparkSession, data_dir: str, beneficiary_id: str | None = None) -> DataFrame:
    """Every signal row behind one case (by default the case at rank 1), with its family and the case's rank."""
    p = Pipeline(spark, data_dir)
    return ranking.case_detail(p.case_queue, p.signals_long, beneficiary_id)


def detector_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbers behind a plain-language statement per graded detector: validated or heuristic, baseline or
    not, what it flagged and found, and '1 in N' flags right where precision is below one half."""
    return ranking.detector_statements(Pipeline(spark, data_dir).detector_metrics)
