"""Rules, linkage blocking, anomaly scores and ranking metrics on rows built here, checked against brute force."""

from __future__ import annotations

import itertools
import random

from pyspark.sql import functions as F
from ledgerwatch.operators import evaluation, linkage, ranking, rules
from ledgerwatch.operators import supervised as sup

PAY = "row_id long, disbursement_id string, beneficiary_id string, bank_account_number string, " \
      "disbursement_cycle string"


def _ids(df):
    return sorted(r["entity_id"] for r in df.collect())


def test_shared_account_counts_distinct_non_null_payees(spark):
    rows = [(1, "D1", "B1", "A1", "c"), (2, "D2", "B2", "A1", "c"), (3, "D3", "B3", "A2", "c"),
            (4, "D4", "B3", "A2", "c"), (5, "D5", None, "A3", "c"), (6, "D6", "B4", "A3", "c"),
            (7, "D7", "B5", None, "c"), (8, "D8", "B6", None, "c")]
    df = spark.createDataFrame(rows, PAY)
    assert _ids(rules.shared_account(df)) == ["1", "2"]


def test_duplicate_cycle_collapses_copies_and_flags_kept_rows(spark):
    rows = [(1, "D1", "B1", "A", "2025-02"), (2, "D2", "B1", "A", "2025-02"), (3, "D1", "B1", "A", "2025-02"),
            (4, "D3", "B2", "A", "2025-02"), (5, "D3", "B2", "A", "2025-02"), (6, "D4", "B2", "A", "2025-03")]
    df = spark.createDataFrame(rows, PAY)
    assert _ids(rules.duplicate_cycle_payment(df)) == ["1", "2"]


def test_cnic_mismatch_treats_null_cnic_as_different(spark):
    reg = spark.createDataFrame([(1, "B1", "111"), (2, "B2", None), (3, "B3", "333"), (4, "B4", "444")],
                                "row_id long, beneficiary_id string, cnic string")
    nid = spark.createDataFrame([("111", "B1"), ("222", "B2"), ("33-3", "B3"), ("999", None)],
                                "national_id_no string, linked_beneficiary_id string")
    assert _ids(rules.cnic_mismatch(reg, nid)) == ["2", "3"]


def test_duplicate_cnic_ignores_exact_copies(spark):
    reg = spark.createDataFrame([(1, "B1", "C1", False), (2, "B2", "C1", False), (3, "B3", "C2", False),
                                 (4, "B4", "C2", True), (5, "B5", None, False)],
                                "row_id long, beneficiary_id string, cnic string, is_duplicate_row boolean")
    assert _ids(rules.duplicate_cnic(reg)) == ["1", "2"]


def test_salted_blocking_gives_the_same_pairs(spark):
    rng = random.Random(5)
    rows = [(f"B{i:03d}", rng.choice(["1990-01-01", "1991-02-02", None])) for i in range(60)]
    df = spark.createDataFrame(rows, "beneficiary_id string, dob_text string")
    plain = sorted(tuple(r) for r in linkage.block_pairs(df, ["dob_text"]).collect())
    salted = sorted(tuple(r) for r in linkage.block_pairs(df, ["dob_text"], pairs_per_task=10).collect())
    brute = sorted((a[0], b[0]) for a, b in itertools.combinations(sorted(rows), 2) if a[1] and a[1] == b[1])
    assert plain == brute and salted == brute


def _auc_ap_brute(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap, total = 0.0, len(pos)
    for s in sorted({s for s, _ in pairs}, reverse=True):
        hit = [y for t, y in pairs if t >= s]
        tp_here = sum(y for t, y in pairs if t == s)
        ap += tp_here / total * (sum(hit) / len(hit))
    return auc, ap


def test_exact_auc_and_average_precision_with_ties(spark):
    rng = random.Random(9)
    pairs = [(float(rng.randint(0, 6)), int(rng.random() < 0.3)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "anomaly_score double, y int").repartition(5)
    got = evaluation.auc_ap(df, "anomaly_score", "y").first()
    auc, ap = _auc_ap_brute(pairs)
    assert abs(got["roc_auc"] - auc) < 1e-9 and abs(got["average_precision"] - ap) < 1e-9
    g = sup.group_metrics(df.select(F.lit(1).alias("g"), F.col("anomaly_score").alias("score"), "y"), ["g"]).first()
    assert abs(g["roc_auc"] - auc) < 1e-9 and abs(g["pr_auc"] - ap) < 1e-9


def test_expected_hits_split_ties_at_the_cut(spark):
    # five rows, two tied on top: a budget of one row takes half of the tied positive
    rows = [(1.0, 1), (1.0, 0), (0.0, 1), (0.0, 0), (0.0, 0)]
    df = spark.createDataFrame(rows, "score double, y int").withColumn("g", F.lit(1))
    m = sup.group_metrics(df, ["g"], [0.2, 0.4]).first()
    assert abs(m["precision_at_20pct"] - 0.5) < 1e-12 and abs(m["recall_at_40pct"] - 0.5) < 1e-12


def test_noisy_or_over_best_weight_per_family(spark):
    long = spark.createDataFrame([
        ("B1", "rule_based", "orphaned_disbursement", "existence", 0.85, 1),
        ("B1", "rule_based", "shared_bank_account", "payment_channel", 0.7, 2),
        ("B1", "rule_based", "duplicate_cycle_payment", "payment_channel", 0.75, 1),
        ("B2", "rule_based", "cnic_mismatch", "identity", 0.95, 1),
    ], "beneficiary_id string, method string, signal_type string, family string, score double, n_flags long")
    weights = spark.createDataFrame([("orphaned_disbursement", 0.5), ("shared_bank_account", 0.5),
                                     ("duplicate_cycle_payment", 0.02)], "signal_type string, weight double")
    reg = spark.createDataFrame([("B1",)], "beneficiary_id string")
    q = {r["beneficiary_id"]: r for r in ranking.case_queue(long, reg, weights).collect()}
    assert q["B1"]["evidence_score"] == 0.75 and q["B1"]["rank"] == 1 and q["B1"]["in_registry"]
    assert q["B2"]["evidence_score"] == 0.02 and not q["B2"]["in_registry"]
    assert q["B1"]["families"] == "existence, payment_channel" and q["B1"]["total_flags"] == 4


def test_smoothed_weight_of_a_validated_signal(spark):
    metrics = spark.createDataFrame([("rule:shared_bank_account", True, 98, 0.999, 0.5),
                                     ("rule:cnic_mismatch", False, 50, None, None)],
                                    "detector string, has_ground_truth boolean, n_flagged long, precision double, "
                                    "precision_strict double")
    w = {r["signal_type"]: r for r in ranking.signal_weights(spark, metrics).collect()}
    assert w["shared_bank_account"]["weight"] == 0.5 and w["shared_bank_account"]["source"] == "measured"
    assert w["cnic_mismatch"]["weight"] == 0.01 and w["orphaned_disbursement"]["weight"] == 0.02


def test_label_profile_medians_and_budget_ceiling(spark):
    rows = [(f"B{i}", float(i), 1000.0 + i, i / 10.0, int(i % 10 == 0)) for i in range(1, 101)]
    rows.append(("B101", None, None, None, 0))  # missing features are ignored by the median
    df = spark.createDataFrame(rows, "beneficiary_id string, mean_amount double, income double, "
                                     "amount_to_income double, y_multivariate_anomaly int")
    prof = {r["label"]: r for r in sup.label_profile(df).collect()}
    assert prof[1]["n_rows"] == 10 and prof[0]["n_rows"] == 91
    # positives are 10, 20, ..., 100: the median sits between the 5th and 6th value
    assert 50.0 <= prof[1]["median_mean_amount"] <= 60.0
    negatives = sorted(i for i in range(1, 101) if i % 10)
    assert negatives[44] <= prof[0]["median_mean_amount"] <= negatives[45]

    ceil = {r["share"]: r for r in sup.budget_ceiling(df).collect()}
    assert ceil[0.01]["k"] == 2 and ceil[0.01]["max_recall"] == 0.2
    assert ceil[0.05]["k"] == 6 and ceil[0.05]["positives"] == 10 and ceil[0.05]["max_recall"] == 0.6
    none = sup.budget_ceiling(df.where("y_multivariate_anomaly = 0")).collect()
    assert all(r["max_recall"] is None for r in none)


QUEUE = "rank int, beneficiary_id string, n_validated_families int, n_families int, families string, " \
        "methods string, in_registry boolean"


def test_filter_queue_matches_plain_filters(spark):
    rows = [(1, "BEN-01", 2, 3, "account, identity, payment", "fuzzy_linkage, rule_based", True),
            (2, "BEN-02", 1, 2, "account, payment", "rule_based", False),
            (3, "ben-03", 0, 2, "identity, payment", "rule_based", True),
            (4, "BEN-04", 1, 1, "anomaly", "isolation_forest", True)]
    q = spark.createDataFrame(rows, QUEUE)

    def brute(min_v=0, min_f=0, family=None, method=None, unreg=False, search=None):
        return sorted(r[0] for r in rows if r[2] >= min_v and r[3] >= min_f and (not family or family in r[4])
                      and (not method or method in r[5]) and (not unreg or not r[6])
                      and (not search or search.lower() in r[1].lower()))

    cases = [dict(), dict(min_validated=1, min_families=2), dict(family="identity"), dict(method="isolation"),
             dict(only_unregistered=True), dict(search="BEN-0"), dict(search="03")]
    for c in cases:
        got = sorted(r["rank"] for r in ranking.filter_queue(q, **c).collect())
        want = brute(c.get("min_validated", 0), c.get("min_families", 0), c.get("family"), c.get("method"),
                     c.get("only_unregistered", False), c.get("search"))
        assert got == want, c


def test_case_detail_and_detector_statements(spark):
    q = spark.createDataFrame([(1, "B1", 1, 1, "account", "rule_based", True),
                               (2, "B2", 0, 1, "identity", "rule_based", True)], QUEUE)
    long = spark.createDataFrame(
        [("B1", "rule_based", "shared_bank_account", "account", 0.7, 3),
         ("B1", "isolation_forest", "multivariate_anomaly", "anomaly", 0.61, 1),
         ("B2", "rule_based", "cnic_mismatch", "identity", 0.95, 1)],
        "beneficiary_id string, method string, signal_type string, family string, score double, n_flags long")
    top = [(r["rank"], r["signal_type"]) for r in ranking.case_detail(q, long).collect()]
    assert top == [(1, "shared_bank_account"), (1, "multivariate_anomaly")]  # ordered by family, then method
    named = [r["signal_type"] for r in ranking.case_detail(q, long, "B2").collect()]
    assert named == ["cnic_mismatch"]

    metrics = spark.createDataFrame(
        [("rule:shared_bank_account", True, 10, 9, 9, 0.9, 1.0),
         ("baseline:n_payments_gt_6", True, 100, 4, 4, 0.04, 1.0),
         ("rule:cnic_mismatch", False, 5, None, None, None, None),
         ("fuzzy:duplicate_identity", True, 4, 0, 2, 0.0, 0.0)],
        "detector string, has_ground_truth boolean, n_flagged long, tp_core long, core_size long, precision double, "
        "recall double")
    out = {r["detector"]: r for r in ranking.detector_statements(metrics).collect()}
    assert out["rule:shared_bank_account"]["one_in_n_flags"] is None
    assert out["baseline:n_payments_gt_6"]["one_in_n_flags"] == 25.0 and out["baseline:n_payments_gt_6"]["is_baseline"]
    assert out["rule:cnic_mismatch"]["metric_group"] == "heuristic"
    assert out["fuzzy:duplicate_identity"]["one_in_n_flags"] is None
    assert not out["rule:shared_bank_account"]["is_baseline"]
