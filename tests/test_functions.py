"""Column expressions and helpers on small rows built here, including odd rows."""

from __future__ import annotations

import random
import re
from datetime import date

import numpy as np
from pyspark.sql import functions as F
from ledgerwatch.functions.cleaning import clean_money, flag_list, parse_date
from ledgerwatch.functions.ordering import with_previous, with_rank, with_running_totals
from ledgerwatch.functions.similarity import (
    indel_ratio, indel_ratios, indel_similarity, lcs_length, letters, most_similar, within_one_typo,
)


def test_parse_date_formats_and_failures(spark):
    vals = ["2023-01-15", "15/01/2023", "5-1-2023", " 2023-01-15 ", "garbage", "31/02/2025", "1985-13-45",
            "00/00/0000", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    out = [r[0] for r in df.select(parse_date("v")).collect()]
    assert out == [date(2023, 1, 15), date(2023, 1, 15), date(2023, 1, 5), date(2023, 1, 15), None, None, None,
                   None, None, None]


def test_clean_money_flags_invalid_but_not_missing(spark):
    vals = ["Rs. 1,500", "-5", "200000", "abc", None, "1e5", "13,750", "1.2.3", ""]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    amount, flag = clean_money("v", 100000)
    rows = [(None if a is None else float(a), f) for a, f in df.select(amount, flag).collect()]
    assert rows == [(1500.0, False), (None, True), (None, True), (None, True), (None, False), (15.0, False),
                    (13750.0, False), (None, True), (None, True)]


def test_flag_list_in_declared_order(spark):
    df = spark.createDataFrame([(True, False, True), (False, False, False)], "a boolean, b boolean, c boolean")
    out = [r[0] for r in df.select(flag_list(["c", "b", "a"])).collect()]
    assert out == [["c", "a"], []]


def _lcs_dp(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, d in enumerate(b):
            cur.append(prev[j] + 1 if ch == d else max(prev[j + 1], cur[j]))
        prev = cur
    return prev[-1]


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(7)
    for _ in range(2000):
        a = "".join(rng.choice("abcde ") for _ in range(rng.randint(0, 70)))
        b = "".join(rng.choice("abcde ") for _ in range(rng.randint(0, 70)))
        assert lcs_length(a, b) == _lcs_dp(a, b)
    assert indel_ratio("", "") == 1.0
    assert indel_ratio("abc", "") == 0.0


def _osa(a: str, b: str) -> int:
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) + 1):
        d[i][0] = i
    for j in range(len(b) + 1):
        d[0][j] = j
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            cost = 0 if a[i - 1] == b[j - 1] else 1
            d[i][j] = min(d[i - 1][j] + 1, d[i][j - 1] + 1, d[i - 1][j - 1] + cost)
            if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
                d[i][j] = min(d[i][j], d[i - 2][j - 2] + 1)
    return d[-1][-1]


def test_one_typo_filter_matches_optimal_string_alignment(spark):
    rng = random.Random(3)
    pairs = [("1990-05-06", "1990-05-06"), ("1990-05-06", "1990-50-06"), ("1990-05-06", "1990-06-05"),
             ("1990-05-06", "1990-05-07"), ("1990-05-06", None), ("1990-05-06", "1990-5-06")]
    for _ in range(400):
        a = "".join(rng.choice("0129-") for _ in range(6))
        b = list(a)
        for _ in range(rng.randint(0, 2)):
            i = rng.randrange(len(b))
            if rng.random() < 0.5 and i + 1 < len(b):
                b[i], b[i + 1] = b[i + 1], b[i]
            else:
                b[i] = rng.choice("0129-")
        pairs.append((a, "".join(b)))
    df = spark.createDataFrame(pairs, "a string, b string")
    got = [r[0] for r in df.select(within_one_typo(F.col("a"), F.col("b"))).collect()]
    want = [a is not None and b is not None and len(a) == len(b) and _osa(a, b) <= 1 for a, b in pairs]
    assert got == want


def test_indel_similarity_udf(spark):
    df = spark.createDataFrame([("abc", "abd"), ("", ""), ("x", "")], "a string, b string")
    assert [r[0] for r in df.select(indel_similarity("a", "b")).collect()] == [2 * 2 / 6, 1.0, 0.0]


def test_distributed_rank_and_running_totals_match_sorting(spark):
    rng = random.Random(11)
    rows = [(i, rng.randint(0, 20), float(rng.randint(0, 5))) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, k long, v double").repartition(7)
    ranked = with_rank(df, [F.desc("k"), F.asc("id")]).collect()
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r["rank"], r["id"]) for r in ranked) == [(i + 1, r[0]) for i, r in enumerate(order)]
    cum = with_running_totals(df, [F.asc("id")], ["v"]).collect()
    total, want = 0.0, {}
    for r in sorted(rows):
        total += r[2]
        want[r[0]] = total
    assert all(abs(r["cum_v"] - want[r["id"]]) < 1e-9 for r in cum)


def test_order_within_groups_over_many_ranges(spark):
    """Running totals and previous values equal plain loops, with one group that holds most rows."""
    draw = random.Random(3)
    rows = [("large" if i % 10 else f"small{i % 3}", draw.random(), None if i % 17 == 0 else float(i % 5), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, k double, v double, id long").repartition(7)
    order = [F.desc("k"), F.asc("id")]
    totals = {r.id: r.cum_v for r in with_running_totals(df, order, ["v"], keys=["g"]).collect()}
    moved = {r.id: r.v for r in with_previous(df, order, "v", ["g"]).collect()}
    for group in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == group), key=lambda r: (-r[1], r[3]))
        total = 0.0
        for before, row in zip([own[-1], *own], own):
            total += row[2] or 0.0
            assert totals[row[3]] == total and moved[row[3]] == before[2]
    assert len(totals) == len(moved) == len(rows)


def test_bound_of_similarity_loses_no_pair(spark):
    draw = random.Random(4)
    texts = ["", "a", "aab", "abab 12", "é x"] + ["".join(draw.choices("aabcdez 19", k=draw.randint(0, 14))) for _ in range(60)]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("m", letters("t"))
    pairs = df.toDF("a", "ma").crossJoin(df.toDF("b", "mb")).select("a", "b", most_similar("a", "b", "ma", "mb").alias("most")).collect()
    assert all(indel_ratio(r.a, r.b) <= r.most + 1e-12 for r in pairs)
    assert sum(r.most < 0.5 for r in pairs) > 100


def test_letters_are_bits_and_need_no_long_method(spark):
    texts = ["", "a", "aa", "zz9 b", "99", "é\U0001f600a", "A-a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", letters("t").alias("m"))
    marks = "abcdefghijklmnopqrstuvwxyz0123456789"
    for r in df.collect():
        assert r.m == sum((c in r.t) << i | (i < 26 and r.t.count(c) > 1) << 36 + i for i, c in enumerate(marks))
    code = getattr(getattr(spark._jvm.org.apache.spark.sql.execution.debug, "package$"), "MODULE$").codegenString(
        df._jdf.queryExecution().executedPlan())
    # the JVM never compiles methods of more than 8000 bytes
    assert all(int(size) < 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", code))


def test_many_pairs_are_compared_at_once_as_one_by_one():
    draw = random.Random(5)
    texts = np.array(["".join(draw.choices("abcé 1\0", k=draw.choice([0, 1, 7, 8, 9, 63, 64, 65, 130]))) for _ in range(5000)], dtype=object)
    a, b = texts[:2500], texts[2500:]
    assert indel_ratios(a, b).tolist() == [indel_ratio(x, y) for x, y in zip(a, b)]
    assert len(indel_ratios(a[:0], b[:0])) == 0
