"""Grades of an anomaly run against plain Python, on made-up scores and planted cases."""

from __future__ import annotations

import random

import pytest

from ledgerwatch.operators import evaluation


@pytest.fixture(scope="module")
def run(spark):
    """Made-up scores with ties, a flagged top, and planted ids of which some were never scored."""
    draw = random.Random(12)
    people = [f"B{i:03d}" for i in range(120)]
    score = {b: draw.randint(0, 30) / 30 for b in people}
    planted, victims, twins = (set(draw.sample([*people, "gone1", "gone2"], n)) for n in (12, 10, 8))
    key = [("multivariate_anomaly", b, None, None) for b in planted] + [("shared_account", b, None, None) for b in victims]
    twins = sorted(twins)
    key += [("duplicate_identity", None, a, b) for a, b in zip(twins[::2], twins[1::2])]
    answer_key = spark.createDataFrame(key, "fraud_type string, beneficiary_id string, original_beneficiary_id string, duplicate_beneficiary_id string")
    rows = [(b, s, s > 0.8, draw.randint(1, 9)) for b, s in score.items()]
    table = spark.createDataFrame(rows, "beneficiary_id string, anomaly_score double, is_flagged boolean, n_payments long").repartition(4)
    return rows, score, planted, victims, set(twins), table, answer_key


def test_composition_of_the_flagged_set(run):
    rows, score, planted, victims, twins, table, key = run
    flagged = {r[0] for r in rows if r[2]}
    r = evaluation.anomaly_evaluation(table, key).first()
    scoreable = planted & set(score)
    assert (r.n_scored, r.n_flagged, r.n_planted_scoreable, r.tp) == (120, len(flagged), len(scoreable), len(flagged & planted))
    assert (r.flagged_shared_victims, r.flagged_duplicate_ids) == (len(flagged & victims), len(flagged & twins))
    assert r.flagged_unlabeled == len(flagged - planted - victims - twins)
    assert r.precision == len(flagged & planted) / len(flagged) and r.recall == len(flagged & planted) / len(scoreable)


def test_sweep_flags_the_top_of_the_order(run):
    _, score, planted, victims, _, table, key = run
    order = sorted(score, key=lambda b: (-score[b], b))
    for r in evaluation.contamination_sweep(table, key, [0.01, 0.1, 0.5]).collect():
        top = set(order[:round(120 * r.contamination)])
        assert (r.n_flagged, r.tp, r.shared_victims) == (len(top), len(top & planted), len(top & victims))


def test_value_on_what_others_miss(run):
    rows, score, planted, victims, _, table, key = run
    covered = table.sparkSession.createDataFrame([(b,) for b in victims], "beneficiary_id string")
    left = sorted(set(score) - victims, key=lambda b: (-score[b], b))
    found = [b for b in left if b in planted]
    wins = sum((score[a] > score[b]) + 0.5 * (score[a] == score[b]) for a in found for b in left if b not in planted)
    for r in evaluation.incremental_value(table, covered, key, [5, 20]).collect():
        hits = len(set(left[:r.k]) & planted)
        assert (r.n_residual, r.tp, r.precision, r.recall) == (len(left), hits, hits / r.k, hits / len(found))
        assert r.roc_auc == pytest.approx(wins / len(found) / (len(left) - len(found)))
    often = {b for b, _, _, n in rows if n > 6}
    r = evaluation.residual_baseline(table, key).first()
    assert tuple(r)[:4] == (120, len(planted & set(score)), len(often), len(often & planted))
