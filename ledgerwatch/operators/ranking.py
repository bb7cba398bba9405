"""Evidence weights, the long signal table, the ranked case queue and the queue's reports.

A case's evidence is a noisy-OR over evidence families of the best signal weight in each family, so correlated
signals (same family) count once.  Weights of validated signals are smoothed measured precisions; the others get a
fixed low prior.  The queue is ordered by evidence, validated families, families, highest raw score and id, and
ranked with distributed running totals rather than a single-task window.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.functions.ordering import with_rank


def queue_order() -> list[Column]:
    """Evidence, validated families, families, highest raw score (all descending), then id."""
    return [F.desc("evidence_score"), F.desc("n_validated_families"), F.desc("n_families"), F.desc("max_score"),
            F.asc("beneficiary_id")]


def legacy_order_keys() -> list[Column]:
    """The older order without evidence weighting."""
    return [F.desc("n_validated_families"), F.desc("n_families"), F.desc("max_score"), F.asc("beneficiary_id")]


PRECISION_COLUMNS = ("precision_strict", "precision")


def _map(mapping: dict) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def signal_weights(spark: SparkSession, metrics: DataFrame | None, include_anomaly: bool = False,
                   prior: float = schemas.HEURISTIC_PRIOR, priors: dict | None = None,
                   precision_column: str | None = None) -> DataFrame:
    """One row per signal: validated, source ('measured' or 'prior'), precision used, n_flagged and the weight.

    A validated, graded signal with a precision p and n > 0 flagged ids weighs (round_half_even(p*n)+1)/(n+2);
    every other signal its prior.  `priors` overrides the per-signal priors ({} = one flat prior);
    `precision_column` forces one precision column for every validated signal.
    """
    priors = schemas.HEURISTIC_PRIORS if priors is None else priors
    if precision_column is not None and precision_column not in PRECISION_COLUMNS:
        raise ValueError(f"precision_column must be one of {PRECISION_COLUMNS}")
    signals = [s for s in schemas.SIGNAL_DETECTOR if include_anomaly or s != schemas.ANOMALY_SIGNAL]
    rows = []
    for s in signals:
        first = precision_column or schemas.PRECISION_COLUMN.get(s, "precision_strict")
        validated = s in schemas.VALIDATED_SIGNALS
        p = prior if validated else priors.get(s, prior)
        rows.append((s, schemas.SIGNAL_DETECTOR[s], validated, first, float(p)))
    dim = spark.createDataFrame(rows, "signal_type string, detector string, validated boolean, first string, "
                                      "prior double")
    if metrics is None:
        metrics = spark.createDataFrame([], "detector string, has_ground_truth boolean, n_flagged bigint, "
                                            "precision double, precision_strict double")
    m = metrics.select("detector", "has_ground_truth", "n_flagged", "precision", "precision_strict")
    j = dim.join(F.broadcast(m), "detector", "left")
    first_val = F.when(F.col("first") == "precision", F.col("precision")).otherwise(F.col("precision_strict"))
    other_val = F.when(F.col("first") == "precision", F.col("precision_strict")).otherwise(F.col("precision"))
    p = F.coalesce(first_val, other_val)
    n = F.col("n_flagged")
    measured = F.col("validated") & F.coalesce(F.col("has_ground_truth"), F.lit(False)) & p.isNotNull() & (
        F.coalesce(n, F.lit(0)) > 0)
    weight = F.when(measured, (F.bround(p * n, 0) + 1) / (n + 2)).otherwise(F.col("prior"))
    return j.select(
        "signal_type", "validated", F.when(measured, "measured").otherwise("prior").alias("source"),
        F.when(measured, p).cast("double").alias("precision_used"), n.cast("bigint").alias("n_flagged"),
        F.bround(weight, 6).cast("double").alias("weight"))


def signals_long(mapped_signals: DataFrame, match_rows: DataFrame) -> DataFrame:
    """One row per (beneficiary, method, signal type): family, max score and number of flag rows.

    `mapped_signals` are rule and anomaly signals already mapped to business ids; each flagged match adds one row
    for each of its two members.  A signal type without a family is an error.
    """
    sig = mapped_signals.where(F.col("beneficiary_id").isNotNull()).select(
        "beneficiary_id", "method", "signal_type", F.col("score").cast("double").alias("score"))
    f = match_rows.where(F.col("is_flagged") & (F.col("match_method") == schemas.FUZZY_SIGNAL))
    fuzzy = f.select(F.col("beneficiary_id"), F.col("confidence_score").cast("double").alias("score")).unionByName(
        f.select(F.col("matched_record_id").alias("beneficiary_id"), F.col("confidence_score").cast("double")
                 .alias("score")))
    fuzzy = fuzzy.select("beneficiary_id", F.lit(schemas.FUZZY_METHOD).alias("method"),
                         F.lit(schemas.FUZZY_SIGNAL).alias("signal_type"), "score")
    allsig = sig.unionByName(fuzzy).withColumn("family", F.try_element_at(_map(schemas.FAMILY), F.col("signal_type")))
    unknown = [r["signal_type"] for r in allsig.where(F.col("family").isNull()).select("signal_type").distinct()
               .limit(20).collect()]
    if unknown:
        raise ValueError(f"signal types without an evidence family: {sorted(unknown)}")
    return allsig.groupBy("beneficiary_id", "method", "signal_type", "family").agg(
        F.max("score").alias("score"), F.count("*").cast("bigint").alias("n_flags"))


def case_queue(long: DataFrame, registry_ids: DataFrame, weights: DataFrame,
               prior: float = schemas.HEURISTIC_PRIOR) -> DataFrame:
    """The ranked queue: one row per beneficiary with evidence score, family/method/signal lists and rank."""
    w = long.join(F.broadcast(weights.select("signal_type", F.col("weight").alias("_w"))), "signal_type", "left")
    w = w.withColumn("_w", F.least(F.greatest(F.coalesce(F.col("_w"), F.lit(prior)), F.lit(0.0)), F.lit(1.0)))
    w = w.withColumn("_validated", F.col("signal_type").isin(*schemas.VALIDATED_SIGNALS))
    best = w.groupBy("beneficiary_id", "family").agg(F.max("_w").alias("_best"))
    evidence = best.groupBy("beneficiary_id").agg((1.0 - F.product(1.0 - F.col("_best"))).alias("_evidence"))

    def listing(c: str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(c)), ", ")

    per = w.groupBy("beneficiary_id").agg(
        F.countDistinct(F.when(F.col("_validated"), F.col("family"))).cast("int").alias("n_validated_families"),
        F.countDistinct("family").cast("int").alias("n_families"),
        listing("family").alias("families"), listing("method").alias("methods"),
        listing("signal_type").alias("signal_types"), F.max("score").alias("max_score"),
        F.max("_validated").alias("has_validated_signal"), F.sum("n_flags").cast("bigint").alias("total_flags"))
    known = registry_ids.select("beneficiary_id").distinct().withColumn("_in", F.lit(True))
    q = per.join(evidence, "beneficiary_id").join(known, "beneficiary_id", "left").select(
        "*", F.bround("_evidence", 6).alias("evidence_score"),
        F.coalesce(F.col("_in"), F.lit(False)).alias("in_registry")).drop("_evidence", "_in")
    return with_rank(q, queue_order()).select(*schemas.QUEUE_COLUMNS)


def legacy_order(queue: DataFrame) -> DataFrame:
    """The queue re-ranked by validated families, families, highest score, id (no evidence weighting)."""
    return with_rank(queue.drop("rank"), legacy_order_keys()).select(*schemas.QUEUE_COLUMNS)


def queue_kpis(queue: DataFrame) -> DataFrame:
    """Queue size, cases per number of families, cases not in the registry (long form: metric, value)."""
    size = queue.agg(F.lit("queue_size").alias("metric"), F.count("*").alias("value"))
    fams = queue.groupBy("n_families").agg(F.count("*").alias("value")).select(
        F.concat(F.lit("n_families="), F.col("n_families").cast("string")).alias("metric"), "value")
    out_reg = queue.agg(F.lit("not_in_registry").alias("metric"), F.count_if(~F.col("in_registry")).alias("value"))
    return size.unionByName(fams).unionByName(out_reg).select("metric", F.col("value").cast("bigint"))


def planted_ids(answer_key: DataFrame) -> DataFrame:
    """Every beneficiary id named in the answer key (three id columns, trimmed, non-empty)."""
    cols = ["beneficiary_id", "original_beneficiary_id", "duplicate_beneficiary_id"]
    ids = None
    for c in cols:
        part = answer_key.select(F.trim(F.col(c)).alias("beneficiary_id"))
        ids = part if ids is None else ids.unionByName(part)
    return ids.where(F.col("beneficiary_id").isNotNull() & (F.col("beneficiary_id") != "")).distinct()


def precision_at_k(queue: DataFrame, planted: DataFrame, ks: list[int] | None = None) -> DataFrame:
    """Share of planted ids among the top k ranks, k capped at the queue length (NULL for an empty queue)."""
    ks = ks or schemas.QUEUE_KS
    lab = queue.join(planted.withColumn("_p", F.lit(True)), "beneficiary_id", "left").withColumn(
        "_p", F.coalesce("_p", F.lit(False)))
    aggs = [F.count("*").alias("_n")] + [F.count_if((F.col("rank") <= k) & F.col("_p")).alias(f"h{k}") for k in ks]
    wide = lab.agg(*aggs)
    entries = [F.struct(F.lit(k).alias("k"), F.col(f"h{k}").alias("n_planted")) for k in ks]
    long = wide.select("_n", F.explode(F.array(*entries)).alias("e")).select("_n", "e.*")
    top = F.least(F.col("k"), F.col("_n"))
    return long.select(F.col("k").cast("int"), F.col("n_planted").cast("bigint"),
                       F.when(top > 0, F.col("n_planted") / top).cast("double").alias("precision"))


def key_coverage(queue: DataFrame, planted: DataFrame, warn_below: float = schemas.KEY_COVERAGE_WARNING) -> DataFrame:
    """Share of planted ids present anywhere in the queue, with a warning flag below `warn_below`."""
    inq = planted.join(queue.select("beneficiary_id"), "beneficiary_id", "left_semi").agg(F.count("*").alias("_in"))
    n = planted.agg(F.count("*").alias("n_planted"))
    j = n.crossJoin(inq)
    cov = F.when(F.col("n_planted") > 0, F.col("_in") / F.col("n_planted")).cast("double")
    return j.select(F.col("n_planted").cast("bigint"), F.col("_in").cast("bigint").alias("n_in_queue"),
                    cov.alias("coverage"), F.coalesce(cov < warn_below, F.lit(False)).alias("warning"))


def why_flagged(queue: DataFrame) -> DataFrame:
    """Each case's signal list as readable phrases joined by '; ' (unknown signals passed through)."""
    phrases = _map(schemas.SIGNAL_PHRASES)
    items = F.transform(F.split(F.col("signal_types"), ","), lambda x: F.trim(x))
    text = F.array_join(F.transform(items, lambda x: F.coalesce(F.try_element_at(phrases, x), x)), "; ")
    return queue.select("rank", "beneficiary_id", "signal_types", text.alias("why_flagged"))


def relabel(col: Column, labels: dict[str, str]) -> Column:
    """Relabel a value or a ', '-separated list of values through `labels`; unknown values unchanged."""
    m = _map(labels)
    items = F.transform(F.split(col, ","), lambda x: F.trim(x))
    return F.array_join(F.transform(items, lambda x: F.coalesce(F.try_element_at(m, x), x)), ", ")


def export_rows(queue: DataFrame) -> DataFrame:
    """The queue as investigators read it: named methods and families, and the reasons in words."""
    reasons = why_flagged(queue).select("beneficiary_id", "why_flagged")
    return queue.join(reasons, "beneficiary_id").select(
        F.col("rank").alias("Rank"), F.col("beneficiary_id").alias("Beneficiary"), F.col("why_flagged").alias("Why flagged"),
        relabel(F.col("families"), schemas.LABELS).alias("Evidence"), relabel(F.col("methods"), schemas.LABELS).alias("Found by"),
        F.col("evidence_score").alias("Evidence score"), F.col("total_flags").alias("Flags"),
        F.when(F.col("in_registry"), "yes").otherwise("no").alias("Registered"))


def queue_summary_counts(queue: DataFrame, metrics: DataFrame) -> DataFrame:
    """One row: cases with >= 2 families, >= 2 validated families (and their best/worst rank), not in registry,
    and detectors that are near-perfect (precision and recall >= 0.99) on their target."""
    strong = F.col("n_validated_families") >= 2
    q = queue.agg(
        F.count_if(F.col("n_families") >= 2).alias("n_multi_family"), F.count_if(strong).alias("n_multi_validated"),
        F.count_if(~F.col("in_registry")).alias("n_not_in_registry"),
        F.min(F.when(strong, F.col("rank"))).alias("best_rank_multi_validated"),
        F.max(F.when(strong, F.col("rank"))).alias("worst_rank_multi_validated"))
    perfect = metrics.where(F.col("has_ground_truth") & (F.col("precision") >= 0.99) & (F.col("recall") >= 0.99))
    p = perfect.agg(F.count("*").alias("n_near_perfect_detectors"))
    out = q.crossJoin(p)
    return out.select(*[F.col(c).cast("bigint") for c in out.columns])


def filter_queue(queue: DataFrame, min_validated: int = 0, min_families: int = 0, family: str | None = None,
                 method: str | None = None, only_unregistered: bool = False, search: str | None = None) -> DataFrame:
    """Analyst filters over the queue (substring matches on the list columns, case-insensitive id search)."""
    q = queue.where((F.col("n_validated_families") >= min_validated) & (F.col("n_families") >= min_families))
    if family:
        q = q.where(F.col("families").contains(family))
    if method:
        q = q.where(F.col("methods").contains(method))
    if only_unregistered:
        q = q.where(~F.col("in_registry"))
    if search:
        q = q.where(F.lower(F.col("beneficiary_id")).contains(search.lower()))
    return q


def case_detail(queue: DataFrame, long: DataFrame, beneficiary_id: str | None = None) -> DataFrame:
    """Signal rows of one case: the named beneficiary, or the case at rank 1 when none is named."""
    picked = queue.where(F.col("beneficiary_id") == beneficiary_id) if beneficiary_id else queue.where(
        F.col("rank") == 1)
    case = picked.select("rank", "beneficiary_id")
    return case.join(long, "beneficiary_id").select(
        "rank", "beneficiary_id", "family", "method", "signal_type", "score", "n_flags").orderBy(
        "family", "method", "signal_type")


def detector_statements(metrics: DataFrame) -> DataFrame:
    """Per graded detector: group (validated when it has ground truth, heuristic otherwise), whether it is the
    one-line baseline, flagged count, planted cases found of those graded on, recall, precision and, for precision
    strictly between 0 and 0.5, the '1 in N flags' figure (N = 1 / precision, one decimal)."""
    precision = F.col("precision")
    one_in = F.when((precision > 0) & (precision < 0.5), F.round(F.lit(1.0) / precision, 1))
    return metrics.select(
        "detector",
        F.when(F.col("has_ground_truth"), F.lit("validated")).otherwise(F.lit("heuristic")).alias("metric_group"),
        F.lower(F.col("detector")).startswith("baseline").alias("is_baseline"),
        "n_flagged", "tp_core", "core_size", "recall", "precision", one_in.alias("one_in_n_flags"))
