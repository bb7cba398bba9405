"""Measures of duplicate search against plain Python, on made-up pair scores and planted pairs."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from ledgerwatch.operators import linkage

PAIRS = "beneficiary_id_a string, beneficiary_id_b string"
THRESHOLDS = [0.5, 0.7, 0.85, 0.9, 0.99]


@pytest.fixture(scope="module")
def scores(spark):
    """Scores of 150 pairs with many ties, which blocking pass found them, and planted pairs of which two are no candidates."""
    draw = random.Random(8)
    chosen = draw.sample(list(combinations([f"B{i:02d}" for i in range(30)], 2)), 150)
    planted = {*chosen[:20], ("B00", "X1"), ("B01", "X2")}
    rows = {p: (draw.randint(16, 19) / 20 if p in planted else draw.randint(6, 18) / 20, draw.random() < 0.6) for p in chosen}
    scored = spark.createDataFrame([(*p, *v) for p, v in rows.items()], f"{PAIRS}, combined_score double, from_dob boolean").repartition(3)
    return rows, planted, scored, spark.createDataFrame(sorted(planted), PAIRS)


def test_threshold_sweep(scores):
    rows, planted, scored, truth = scores
    sweep = linkage.threshold_sweep(scored, truth, THRESHOLDS)
    f1 = {}
    for r in sweep.collect():
        flagged = {p for p, (s, _) in rows.items() if s >= r.threshold}
        tp = len(flagged & planted)
        assert (r.n_flagged, r.tp, r.fp, r.fn) == (len(flagged), tp, len(flagged) - tp, len(planted) - tp)
        assert r.recall == tp / len(planted) and r.precision == (tp / len(flagged) if flagged else 0.0)
        f1[r.threshold] = 2 * tp / (len(flagged) + len(planted))
        assert r.f1 == pytest.approx(f1[r.threshold])
    assert list(f1) == THRESHOLDS and linkage.best_threshold(sweep) == max(f1, key=f1.get)
    one = linkage.metrics_at(scored, truth, 0.85).collect()
    assert one == sweep.where("threshold = 0.85").drop("is_best").collect()


def test_the_lowest_of_equally_good_thresholds_is_best(spark):
    scored = spark.createDataFrame([("A", "B", 0.95)], f"{PAIRS}, combined_score double")
    truth = spark.createDataFrame([("A", "B")], PAIRS)
    assert linkage.best_threshold(linkage.threshold_sweep(scored, truth, [0.9, 0.6, 0.8])) == 0.6
    nothing = linkage.threshold_sweep(scored.limit(0), truth.limit(0), [0.9, 0.6]).collect()
    assert [tuple(r) for r in nothing] == [(0.6, 0, 0, 0, 0, 0.0, 0.0, 0.0, True), (0.9, 0, 0, 0, 0, 0.0, 0.0, 0.0, False)]


def test_score_separation(scores):
    rows, planted, scored, truth = scores
    for r in linkage.score_separation(scored, truth).collect():
        own = [s for p, (s, _) in rows.items() if (p in planted) == r.is_true]
        assert (r.n_pairs, r.n_truth_found, r.min_score, r.max_score) == (len(own), 20, min(own), max(own))
        assert (r.median_score, r.p90_score) == pytest.approx((np.quantile(own, 0.5), np.quantile(own, 0.9)))


def test_blocking_quality(spark, scores):
    rows, planted, scored, truth = scores
    identities = spark.createDataFrame([(f"B{i:02d}",) for i in range(30)], "beneficiary_id string")
    by_date = {p for p, (_, dob) in rows.items() if dob}
    got = {r["mode"]: tuple(r)[1:] for r in linkage.blocking_quality(identities, scored.where("from_dob"), scored, truth).collect()}
    assert got == {mode: (len(found), len(found & planted), len(planted), pytest.approx(1 - len(found) / 435))
                   for mode, found in (("dob", by_date), ("multi", set(rows)))}


def test_flagged_matches_count_once_in_either_order(spark, scores):
    _, planted, _, truth = scores
    (a, b), (c, d) = sorted(planted)[:2]
    rows = [(a, b, True), (b, a, True), (d, c, True), ("B98", "B99", True), ("B97", "B99", False)]
    found = spark.createDataFrame(rows, "beneficiary_id string, matched_record_id string, is_flagged boolean")
    assert tuple(linkage.pair_tie_out(found, truth).first()) == (3, len(planted), 2, 2 / 3, 2 / len(planted))
    assert tuple(linkage.pair_tie_out(found.limit(0), truth.limit(0)).first()) == (0, 0, 0, None, None)


def test_people_of_ordinary_blocks_are_shuffled_once(spark, capsys):
    people = spark.range(60).selectExpr("cast(id as string) beneficiary_id", "cast(id % 20 as string) dob_text", "id as name_text")
    known = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pairs = linkage.block_pairs(people, ["dob_text"], ["name_text"])
        assert len(pairs.collect()) == 60
        pairs.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", known)
    assert capsys.readouterr().out.split("Initial Plan")[0].count("+- Exchange hashpartitioning") == 1


def test_large_and_ordinary_blocks_give_each_pair_once(spark):
    days = ["a"] * 30 + ["b"] * 3 + ["c"] + [None] * 2
    people = spark.createDataFrame([(f"{i:02}", day) for i, day in enumerate(days)], "beneficiary_id string, dob_text string")
    found = [tuple(r) for r in linkage.block_pairs(people, ["dob_text"], pairs_per_task=50).collect()]
    wanted = [(f"{i:02}", f"{j:02}") for j in range(36) for i in range(j) if days[i] and days[i] == days[j]]
    assert sorted(found) == sorted(wanted)
