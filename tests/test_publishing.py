"""The gate before publishing, stored runs and what readers see of the queue, on made-up tables."""

from __future__ import annotations

from datetime import datetime

import pytest
from ledgerwatch.operators import ranking

START = datetime(2025, 7, 1, 16)
FLOORS = [("rule:one", "precision", 0.9), ("rule:one", "recall", 0.5)]


@pytest.fixture(scope="module")
def queue(spark):
    rows = [(1, "B1", 0.9, 1, 1, "existence", "rule_based", "orphaned_disbursement", 0.9, True, 2, False),
            (2, "B2", 0.8, 2, 3, "existence, identity", "fuzzy_linkage, rule_based", "cnic_mismatch, made up", 0.7, True, 3, True),
            (3, "B3", 0.7, 2, 3, "identity, new", "rule_based", "cnic_mismatch", 0.8, False, 1, True),
            (4, "B0", 0.6, 2, 3, "identity", "rule_based", "cnic_mismatch", 0.8, False, 1, True)]
    return spark.createDataFrame(rows, "rank int, beneficiary_id string, evidence_score double, n_validated_families int, n_families int, families string, "
                                       "methods string, signal_types string, max_score double, has_validated_signal boolean, total_flags long, in_registry boolean")


def test_order_without_weights(queue):
    assert [r.beneficiary_id for r in ranking.legacy_order(queue).orderBy("rank").collect()] == ["B0", "B3", "B2", "B1"]


def test_summary_counts(spark, queue):
    metrics = spark.createDataFrame([(True, 1.0, 0.99), (True, 0.98, 1.0), (False, 1.0, 1.0), (True, None, 1.0)],
                                    "has_ground_truth boolean, precision double, recall double")
    assert tuple(ranking.queue_summary_counts(queue, metrics).first()) == (3, 3, 1, 2, 4, 1)
    assert tuple(ranking.queue_summary_counts(queue.limit(0), metrics.limit(0)).first()) == (0, 0, 0, None, None, 0)
