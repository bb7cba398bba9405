"""Follow-up jobs against plain Python, on small made-up payment logs."""

from __future__ import annotations

import hashlib
import hmac
import random
from collections import Counter
from datetime import datetime

import pytest
from ledgerwatch.operators import money
from ledgerwatch.plans import supervised

T0 = datetime(2025, 3, 1)


def test_audit_sample(spark):
    rows = [("large", f"B{i}") for i in range(900)] * 2 + [("small", f"B{i}") for i in range(5)] + [("none", None)]
    signals = spark.createDataFrame(rows, "signal_type string, beneficiary_id string")
    one, again, other = ([tuple(r) for r in sorted(money.audit_sample(s, 50, seed).collect())] for s, seed in ((signals, 1), (signals.repartition(7), 1), (signals, 2)))
    assert one == again != other
    assert Counter((r[0], *r[2:]) for r in one) == {("large", 900, 50 / 900): 50, ("small", 5, 1.0): 5} and len(set(one)) == 55


def test_findings_name_the_strongest_feature_and_models_behind_the_rule(spark):
    drops = [("all", "income", 0.25), ("all", "income", 0.5), ("all", "n_payments", 0.375), ("all", "total_amount", 0.1)]
    importance = spark.createDataFrame(drops, "feature_set string, feature string, drop double")
    folds = [("all", "gbt", 0.9), ("all", "logistic", 0.5004), ("all", "iforest", 0.1), ("rule", supervised.RULE, 0.5)]
    table = spark.createDataFrame([(s, m, *[v] * len(supervised.METRICS)) for s, m, v in folds], "feature_set string, method string, " + ", ".join(
        f"{m} double" for m in supervised.METRICS))
    r = supervised.findings(importance, table).first()
    assert (r.top_feature, round(r.top_drop, 9), round(r.runner_up_drop, 9)) == ("n_payments", 0.375, 0.375)
    assert r.not_above == sorted(f"logistic_regression:{m}" for m in supervised.METRICS)
