"""Linked groups, blocking grids and recall under typos against plain Python, on made-up registries."""

from __future__ import annotations

from datetime import date
from itertools import combinations

import numpy as np
import pytest

from ledgerwatch.operators import groups, linkage


def test_groups_follow_chains_and_hubs(spark):
    """A chain of 300 people, a hub of 400, pairs in random order, single people and rows that link nobody."""
    rng = np.random.default_rng(2)
    chain = [f"C{i:03d}" for i in rng.permutation(300)]
    rows = [(a, f"chain {i}") for i, pair in enumerate(zip(chain, chain[1:])) for a in pair]
    rows += [(f"H{i}", "hub") for i in range(400)] + [("H7", "bridge"), ("Z1", "bridge"), ("Z1", "z"), ("é", "z")]
    rows += [(f"P{i // 2}{'ab'[i % 2]}", f"pair {i // 2}") for i in range(60)] + [("P3a", "pair 3")] * 3
    rows += [("alone", "own"), ("alone", "own"), ("nobody", None), (None, "hub"), (None, "pair 1")]
    table = spark.createDataFrame([rows[i] for i in rng.permutation(len(rows))], "beneficiary_id string, hub string").repartition(5)
    hubs: dict = {}
    for who, hub in rows:
        if who and hub:
            hubs.setdefault(hub, set()).add(who)
    groups_left = [set(m) for m in hubs.values()]
    merged: list[set] = []
    while groups_left:
        group = groups_left.pop()
        while touching := [g for g in groups_left if g & group]:
            groups_left = [g for g in groups_left if not g & group]
            group = group.union(*touching)
        merged.append(group)
    want = {(who, min(g), len(g)) for g in merged if len(g) > 1 for who in g}
    got = groups.linked_groups(table).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert groups.linked_groups(table.limit(0)).count() == 0


def test_shared_values(spark):
    registry = spark.createDataFrame([("A", "acc1", "1"), ("B", None, "1"), ("C", "acc2", None)], "beneficiary_id string, bank_account_number string, cnic string")
    payments = spark.createDataFrame([("D", "acc2"), (None, "acc1"), ("E", "1")], "beneficiary_id string, bank_account_number string")
    matches = spark.createDataFrame([("D", "F", True), ("A", "E", False)], "beneficiary_id string, matched_record_id string, is_flagged boolean")
    got = {tuple(r) for r in groups.linked_groups(groups.shared_values(registry, payments, matches)).collect()}
    assert got == {("A", "A", 2), ("B", "A", 2), ("C", "C", 3), ("D", "C", 3), ("F", "C", 3)}


@pytest.mark.parametrize("pairs_per_task", [1, 7, 10_000])
def test_every_pair_of_a_block_comes_once(spark, pairs_per_task):
    people = [(f"B{i:02d}", "x" if i < 25 else str(i % 4)) for i in range(40)] + [("N", None)]
    table = spark.createDataFrame(people, "beneficiary_id string, k string")
    got = [tuple(r) for r in linkage.block_pairs(table, ["k"], pairs_per_task=pairs_per_task).collect()]
    want = [(a, b) for (a, k), (b, m) in combinations(people, 2) if k is not None and k == m]
    assert sorted(got) == want


def test_recall_with_typos_equals_blocking_every_typo(spark):
    people = [("A", "1985-03-12", "ak", "town"), ("B", "1985-03-12", "ak", "town"), ("C", "1985-03-21", "ak", "town"), ("D", "2000-02-29", None, "town"),
              ("E", "2001-02-28", "ak", "city"), ("F", None, "ak", "town")]
    schema = "beneficiary_id string, dob_text string, block_name_key string, block_city string"
    dated = "*", "substring(dob_text, 1, 4) as block_year", "substring(dob_text, 6, 5) as block_month_day"
    pairs = [("A", "B"), ("A", "C"), ("B", "D"), ("C", "E"), ("A", "F"), ("A", "gone"), ("gone", "A"), ("A", "A"), (None, "B"), ("A ", "B")]
    key = spark.createDataFrame([("duplicate_identity", *p) for p in pairs] + [("other", "A", "B")],
                                "fraud_type string, original_beneficiary_id string, duplicate_beneficiary_id string")
    own, numbered, taken = {p[0]: p for p in people}, [], []
    for pair in pairs[:7]:
        text = own.get(pair[1], (None, None))[1] or ""
        typos = {text[:i] + d + text[i + 1:] for i, c in enumerate(text) if c != "-" for d in "0123456789" if d != c}
        valid = 0
        for typo in typos:
            try:
                date.fromisoformat(typo)
            except ValueError:
                continue
            valid += 1
            if pair[0] in own:  # each typo with its pair alone, told apart by the ids and the town
                n = len(numbered)
                for who, born in ((pair[0], own[pair[0]][1]), (pair[1], typo)):
                    numbered.append((f"{n:06d} {who}", born, own[who][2], own[who][3] and f"{own[who][3]} {n}"))
        taken.append(valid)
    table = spark.createDataFrame(numbered, schema).selectExpr(*dated)
    found = {"dob": linkage.candidate_pairs_dob(table), "multi": linkage.candidate_pairs_multi(table)}
    got = {r["mode"]: r for r in linkage.typo_recall(spark.createDataFrame(people, schema), key).collect()}
    for mode, candidates in found.items():
        hits = [r.beneficiary_id_a[7:] + r.beneficiary_id_b[7:] for r in candidates.collect() if r.beneficiary_id_a[:6] == r.beneficiary_id_b[:6]]
        per_pair = [sum(sorted(h) == sorted(a + b) for h in hits) for a, b in pairs[:7]]
        assert (got[mode].n_truth, got[mode].n_typos, got[mode].n_found) == (7, sum(taken), sum(per_pair)), mode
        assert got[mode].recall == pytest.approx(sum(h / t if t else 0 for h, t in zip(per_pair, taken)) / 7)
    none = linkage.typo_recall(spark.createDataFrame(people, schema), key.limit(0)).collect()
    assert {(r["mode"], r.n_truth, r.recall) for r in none} == {("dob", 0, None), ("multi", 0, None)}


def test_pairs_are_made_and_scored_without_moving_them(spark, capsys):
    """Only identities are shuffled: nothing regroups or joins the pairs, which are many more."""
    rows = [(f"B{i:03d}", f"19{50 + i % 3}-0{1 + i % 4}-1{i % 2}", "ab", "town", f"name {i % 7}", f"road {i % 5}") for i in range(120)]
    people = spark.createDataFrame(rows, "beneficiary_id string, dob_text string, block_name_key string, block_city string, full_name string, address_line string")
    people = people.selectExpr("*", "substring(dob_text, 1, 4) as block_year", "substring(dob_text, 6, 5) as block_month_day")
    pairs = linkage.candidate_pairs_multi(people)
    assert pairs.count() == pairs.select(*linkage.PAIR).distinct().count() > 120
    scored = linkage.scored_candidates(people)
    assert scored.count() == pairs.count()
    for made in (pairs, scored):
        made.explain()
        above = capsys.readouterr().out.split("Join")[0]
        assert "Union" in above and "Exchange" not in above and "Aggregate" not in above
    alike = {tuple(r) for r in scored.where("combined_score >= 0.5").collect()}
    assert {tuple(r) for r in linkage.scored_candidates(people, least=0.5).collect()} == alike
