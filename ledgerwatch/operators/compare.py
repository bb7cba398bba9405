"""Cross-detector comparison at beneficiary level.

Detectors are a long table `flags(detector, beneficiary_id)` plus a small dimension `detectors(detector, family,
level, target)`; method-level rollups are unions through a membership table.  Truth is the long table of
`truth_roles`.  Every score is one grouped aggregation over flags joined to per-id truth indicators, and the
dimension is left-joined so a detector that flags nothing still gets its row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas

DETECTOR_SCHEMA = "detector string, family string, level string, target string"

RULE_TARGETS = {**schemas.VALIDATED_RULES}
BASELINE = "baseline:n_payments_gt_6"
FUZZY = "fuzzy:duplicate_identity"
IF_STANDARD = "iforest:standard"
IF_LAYERED = "iforest:layered"

# Method-level rollups: name -> member detectors (rule members are filled in from the rule list).
METHOD_RULES_VALIDATED = "method:rules_validated"
METHOD_RULES_ALL = "method:rules_all"
METHOD_FUZZY = "method:fuzzy_linkage"
METHOD_IF_STANDARD = "method:iforest_standard"
METHOD_IF_LAYERED = "method:iforest_layered"
METHOD_ENSEMBLE = "method:ensemble"


def rule_detector(signal_type: str) -> str:
    return f"rule:{signal_type}"


def signal_detectors(include_anomaly: bool) -> list[tuple[str, str, str, str | None]]:
    """(detector, family, level, target) of every signal-level detector."""
    dets = [(rule_detector(s), "rule_based", "signal", RULE_TARGETS.get(s)) for s in schemas.RULE_SCORES]
    dets.append((FUZZY, "fuzzy", "signal", "duplicate_identity"))
    if include_anomaly:
        dets += [(IF_STANDARD, "isolation_forest", "signal", "multivariate_anomaly"),
                 (IF_LAYERED, "isolation_forest", "signal", "multivariate_anomaly")]
    dets.append((BASELINE, "baseline", "signal", "multivariate_anomaly"))
    return dets


def method_members(include_anomaly: bool) -> dict[str, list[str]]:
    validated = [rule_detector(s) for s in schemas.VALIDATED_RULES]
    members = {
        METHOD_RULES_VALIDATED: validated,
        METHOD_RULES_ALL: [rule_detector(s) for s in schemas.RULE_SCORES],
        METHOD_FUZZY: [FUZZY],
    }
    if include_anomaly:
        members[METHOD_IF_STANDARD] = [IF_STANDARD]
        members[METHOD_IF_LAYERED] = [IF_LAYERED]
        members[METHOD_ENSEMBLE] = validated + [FUZZY, IF_LAYERED]
    else:
        members[METHOD_ENSEMBLE] = validated + [FUZZY]
    return members


def detector_table(spark: SparkSession, include_anomaly: bool, with_methods: bool) -> DataFrame:
    rows = signal_detectors(include_anomaly)
    if with_methods:
        fam = {METHOD_RULES_VALIDATED: "rule_based", METHOD_RULES_ALL: "rule_based", METHOD_FUZZY: "fuzzy",
               METHOD_IF_STANDARD: "isolation_forest", METHOD_IF_LAYERED: "isolation_forest",
               METHOD_ENSEMBLE: "ensemble"}
        rows += [(m, fam[m], "method", None) for m in method_members(include_anomaly)]
    return spark.createDataFrame(rows, DETECTOR_SCHEMA)


def detector_flags(mapped_rule_signals: DataFrame, match_rows: DataFrame, baseline: DataFrame,
                   anomaly_flags: dict[str, DataFrame] | None = None, with_methods: bool = False) -> DataFrame:
    """Long table (detector, beneficiary_id) of distinct flagged business ids per detector (and rollup)."""
    rules = mapped_rule_signals.where(F.col("mapped")).select(
        F.concat(F.lit("rule:"), F.col("signal_type")).alias("detector"), "beneficiary_id")
    flagged = match_rows.where(F.col("is_flagged"))
    fuzzy = flagged.select(F.lit(FUZZY).alias("detector"), "beneficiary_id").unionByName(
        flagged.select(F.lit(FUZZY).alias("detector"), F.col("matched_record_id").alias("beneficiary_id")))
    parts = [rules, fuzzy, baseline.select(F.lit(BASELINE).alias("detector"), "beneficiary_id")]
    for name, ids in (anomaly_flags or {}).items():
        parts.append(ids.select(F.lit(name).alias("detector"), "beneficiary_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.where(F.col("beneficiary_id").isNotNull()).distinct()
    if with_methods:
        spark = out.sparkSession
        members = method_members(bool(anomaly_flags))
        mem = spark.createDataFrame([(m, d) for m, ds in members.items() for d in ds], "method string, detector string")
        rolled = out.join(F.broadcast(mem), "detector").select(F.col("method").alias("detector"), "beneficiary_id")
        out = out.unionByName(rolled.distinct())
    return out


def truth_indicators(roles: DataFrame) -> DataFrame:
    """One row per planted id with core/involved booleans per pattern and overall."""
    aggs = []
    for p in schemas.PATTERNS:
        aggs.append(F.max((F.col("pattern") == p) & (F.col("role") == "core")).alias(f"core_{p}"))
        aggs.append(F.max((F.col("pattern") == p) & (F.col("role") == "involved")).alias(f"inv_{p}"))
    aggs.append(F.max(F.col("role") == "core").alias("core_any"))
    aggs.append(F.max(F.col("role") == "involved").alias("inv_any"))
    return roles.groupBy("beneficiary_id").agg(*aggs)


def _target_pick(prefix: str) -> F.Column:
    expr = None
    for p in schemas.PATTERNS:
        cond = F.col("target") == p
        expr = F.when(cond, F.col(f"{prefix}_{p}")) if expr is None else expr.when(cond, F.col(f"{prefix}_{p}"))
    return F.coalesce(expr, F.lit(False))


def detector_scores(flags: DataFrame, detectors: DataFrame, roles: DataFrame) -> DataFrame:
    """Per detector: n_flagged, any-fraud precision, overall core recall, and target metrics when the target has
    core ids (tp_core, core_size, precision, recall, f1, strict precision); NULL where a ratio is undefined."""
    ind = truth_indicators(roles)
    sizes = roles.where(F.col("role") == "core").groupBy(F.col("pattern").alias("target")).agg(
        F.countDistinct("beneficiary_id").alias("core_size"))
    all_core = roles.where(F.col("role") == "core").agg(F.countDistinct("beneficiary_id").alias("_all_core"))
    j = flags.join(F.broadcast(detectors.select("detector", "target")), "detector").join(ind, "beneficiary_id", "left")
    agg = j.groupBy("detector").agg(
        F.count("*").alias("n_flagged"),
        F.count_if(F.coalesce(F.col("inv_any"), F.lit(False))).alias("_any_inv"),
        F.count_if(F.coalesce(F.col("core_any"), F.lit(False))).alias("_any_core"),
        F.count_if(_target_pick("core")).alias("tp_core"),
        F.count_if(_target_pick("inv")).alias("_tp_inv"))
    d = detectors.join(agg, "detector", "left").join(sizes, "target", "left").crossJoin(all_core)
    n = F.coalesce(F.col("n_flagged"), F.lit(0))
    graded = F.col("target").isNotNull() & (F.coalesce(F.col("core_size"), F.lit(0)) > 0)
    prec = F.when(graded & (n > 0), F.col("_tp_inv") / n)
    rec = F.when(graded, F.coalesce(F.col("tp_core"), F.lit(0)) / F.col("core_size"))
    out = d.select(
        "detector", "target", F.col("target").isNotNull().alias("has_ground_truth"), n.cast("bigint").alias("n_flagged"),
        F.when(n > 0, F.col("_any_inv") / n).cast("double").alias("any_fraud_precision"),
        F.when(F.col("_all_core") > 0, F.coalesce(F.col("_any_core"), F.lit(0)) / F.col("_all_core")).cast("double")
        .alias("overall_core_recall"),
        F.when(graded, F.coalesce(F.col("tp_core"), F.lit(0))).cast("bigint").alias("tp_core"),
        F.when(graded, F.col("core_size")).cast("bigint").alias("core_size"),
        prec.cast("double").alias("precision"), rec.cast("double").alias("recall"),
        F.when(graded, F.when(F.coalesce(prec + rec, F.lit(0.0)) > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0))
        .cast("double").alias("f1"),
        F.when(graded & (n > 0), F.coalesce(F.col("tp_core"), F.lit(0)) / n).cast("double").alias("precision_strict"),
        "family", "level")
    return out


def coverage_matrix(flags: DataFrame, roles: DataFrame, detectors: list[str]) -> DataFrame:
    """Recall on each pattern's core ids (rows) for each listed detector (columns)."""
    core = roles.where(F.col("role") == "core").select("pattern", "beneficiary_id")
    sizes = core.groupBy("pattern").agg(F.countDistinct("beneficiary_id").alias("_size"))
    hits = core.join(flags.where(F.col("detector").isin(*detectors)), "beneficiary_id").groupBy("pattern").pivot(
        "detector", detectors).agg(F.countDistinct("beneficiary_id"))
    spark = flags.sparkSession
    pats = spark.createDataFrame([(p,) for p in schemas.PATTERNS], "pattern string")
    j = pats.join(sizes, "pattern", "left").join(hits, "pattern", "left")
    return j.select("pattern", *[F.when(F.col("_size") > 0, F.coalesce(F.col(f"`{d}`"), F.lit(0)) / F.col("_size"))
                                 .cast("double").alias(d) for d in detectors])


def unique_catches(flags: DataFrame, roles: DataFrame, methods: list[str]) -> DataFrame:
    """Per method: core ids caught, core ids caught by no other listed method, all core ids."""
    core = roles.where(F.col("role") == "core").select("beneficiary_id").distinct()
    caught = flags.where(F.col("detector").isin(*methods)).join(core, "beneficiary_id", "left_semi")
    n_methods = caught.groupBy("beneficiary_id").agg(F.countDistinct("detector").alias("_m"))
    per = caught.join(n_methods, "beneficiary_id").groupBy("detector").agg(
        F.countDistinct("beneficiary_id").alias("core_caught"),
        F.countDistinct(F.when(F.col("_m") == 1, F.col("beneficiary_id"))).alias("caught_by_this_method_only"))
    spark = flags.sparkSession
    dim = spark.createDataFrame([(m,) for m in methods], "detector string")
    total = core.agg(F.count("*").alias("core_total"))
    return dim.join(per, "detector", "left").crossJoin(total).select(
        F.col("detector").alias("method"), F.coalesce("core_caught", F.lit(0)).cast("bigint").alias("core_caught"),
        F.coalesce("caught_by_this_method_only", F.lit(0)).cast("bigint").alias("caught_by_this_method_only"),
        F.col("core_total").cast("bigint"))


def overlap_matrix(flags: DataFrame, detectors: list[str]) -> DataFrame:
    """Jaccard overlap of flagged id sets for every ordered pair of the listed detectors (long form)."""
    sel = flags.where(F.col("detector").isin(*detectors))
    sizes = sel.groupBy("detector").agg(F.count("*").alias("n"))
    a = sel.select(F.col("detector").alias("detector_a"), "beneficiary_id")
    b = sel.select(F.col("detector").alias("detector_b"), "beneficiary_id")
    both = a.join(b, "beneficiary_id").groupBy("detector_a", "detector_b").agg(F.count("*").alias("n_both"))
    spark = flags.sparkSession
    grid = spark.createDataFrame([(x, y) for x in detectors for y in detectors], "detector_a string, detector_b string")
    sa = sizes.select(F.col("detector").alias("detector_a"), F.col("n").alias("n_a"))
    sb = sizes.select(F.col("detector").alias("detector_b"), F.col("n").alias("n_b"))
    j = grid.join(sa, "detector_a", "left").join(sb, "detector_b", "left").join(both, ["detector_a", "detector_b"],
                                                                                  "left")
    na, nb, nab = (F.coalesce(F.col(c), F.lit(0)) for c in ("n_a", "n_b", "n_both"))
    union = na + nb - nab
    return j.select("detector_a", "detector_b", na.cast("bigint").alias("n_a"), nb.cast("bigint").alias("n_b"),
                    nab.cast("bigint").alias("n_both"),
                    F.when(union > 0, nab / union).cast("double").alias("jaccard"))
