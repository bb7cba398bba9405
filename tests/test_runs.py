"""Run reports, statuses, snapshots ranked anew, and exact percentiles against a sorted list.  All rows are made up."""

from __future__ import annotations

import re
import shutil
from datetime import datetime

import numpy as np
import pytest
from ledgerwatch.functions.ordering import exact_percentile
from ledgerwatch.operators.clean import duplicate_row_flag
from ledgerwatch.plans.pipeline import STAGE_COLUMNS, Pipeline
from ledgerwatch.sources import store


@pytest.mark.parametrize("values", [
    [3.0], [1.0, 2.0], [5.0, 1.0, 5.0, 5.0], [float(i % 7) for i in range(301)], [float(i * i % 1009) for i in range(1000)]])
@pytest.mark.parametrize("accuracy", [50, 100_000])  # with and without narrowing by a sketch
def test_percentile_is_exact(spark, values, accuracy):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
    for share in (0.5, 0.95):
        assert exact_percentile(df, "x", share, accuracy) == pytest.approx(np.quantile(values, share))


def test_percentile_of_nothing(spark):
    assert exact_percentile(spark.createDataFrame([(None,)], "x double"), "x", 0.5) is None


def test_runs_of_two_methods_may_share_an_id(spark, tmp_path):
    for method in ("one", "two"):
        rows = spark.createDataFrame([("1", "beneficiary", method, "x", "0042")],
                                     "entity_id string, entity_type string, method string, signal_type string, run_id string")
        store.append_results(rows.selectExpr("*", "cast(1 as decimal(6,4)) as score"), str(tmp_path), "fraud_signals",
                             datetime(2025, 1, 1))
    assert store.read_table(spark, str(tmp_path), "fraud_signals").count() == 2


def test_weights_do_not_depend_on_the_other_detectors(spark, sf0001):
    p = Pipeline(spark, sf0001, n_trees=20)
    alone = p.weights.collect()
    assert "scored_standard" not in p.__dict__
    del p.__dict__["weights"]
    assert p.detector_metrics.count() > 0
    assert sorted(alone) == sorted(p.weights.collect())


def test_stages_write_only_the_columns_they_read(spark, sf0001):
    p = Pipeline(spark, sf0001)
    assert p.rule_signals.count() > 0
    assert "clean_payments" not in p.__dict__ and "clean_registry" not in p.__dict__
    assert p.payments.columns == STAGE_COLUMNS["clean_payments"] and p.registry.columns == STAGE_COLUMNS["clean_registry"]


def test_copies_are_found_without_moving_their_content(spark):
    rows = [(1, "ab", "c"), (2, "a", "bc"), (3, "ab", "c"), (4, None, "x"), (5, "x", None), (6, None, "x"), (7, "", "x")]
    flagged = duplicate_row_flag(spark.createDataFrame(rows, "row_id long, one string, two string"), ["one", "two"]).select("row_id", "is_duplicate_row")
    assert {r.row_id for r in flagged.collect() if r.is_duplicate_row} == {1, 3, 4, 6}
    exchanges = re.findall(r"Exchange hashpartitioning\((.*)", flagged._jdf.queryExecution().executedPlan().toString())
    assert exchanges and not any("one#" in e or "two#" in e for e in exchanges)
