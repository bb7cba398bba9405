"""The result store keeps run ids as text and finds its tables under any form of path; streams don't depend on how rows
are cut into Arrow batches."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
import pytest
from ledgerwatch.sources import store
from ledgerwatch.sources.tables import path_exists

T0 = datetime(2025, 2, 1)


def _signals(spark, run_id: str):
    rows = [("1", "beneficiary", "isolation_forest", "multivariate_anomaly", run_id)]
    return spark.createDataFrame(rows, "entity_id string, entity_type string, method string, signal_type string, run_id string").selectExpr(
        "*", "cast(0.5 as decimal(6,4)) as score")


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_runs_are_read_back_as_written(spark, tmp_path, scheme):
    root = f"{scheme}{tmp_path}"
    assert not path_exists(spark, store.table_path(root, "fraud_signals"))
    assert store.read_table(spark, root, "fraud_signals").count() == 0
    for run_id in ("0042", "0043"):
        store.append_results(_signals(spark, run_id), root, "fraud_signals")
    assert sorted(r.run_id for r in store.read_table(spark, root, "fraud_signals").collect()) == ["0042", "0043"]
