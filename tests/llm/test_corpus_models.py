"""Filter interactions, vector codes and the language model against plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from itertools import permutations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.llm import filter_audit, hidden_markov, vector_codes

FILLER = " ".join(f"word{i}" for i in range(210))
#: Made-up documents that fail no filter, one, several or all; with repeated texts, a null text and null languages.
DOCUMENTS = [
    (1, FILLER, "en"), (2, FILLER + " x", "en"), (3, FILLER, "de"), (4, None, "en"), (5, "", None), (6, "a b", "en"), (7, "A B $", "en"),
    (8, "same " * 400, "en"), (9, "SAME " * 400, "de"), (10, FILLER + " 5$", None), (11, "a b", "de"), (12, "\x1c\x85 A\x0bB", "en"),
    (13, FILLER.upper(), ""), (14, "same " * 400, "en"), (15, "é " * 300 + "|", "en"),
]
LABELS = [(1, 1, 0), (2, 0, 1), (6, 1, None), (7, None, 1), (8, 1, 1), (8, 0, 0), (11, 1, 0), (99, 1, 1), (None, 1, 1)]


def audited(documents) -> dict:
    failing, seen = {}, set()
    for i, text, lang in sorted(documents):
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
                 bool(re.search("[#$%&*|]", text)), text in seen]
        seen.add(text)
        failing[i] = (lang or "", {f for f, bad in zip("ABCDE", fails) if bad})
    good, toxic = {i for i, q, _ in LABELS if q == 1}, {i for i, _, t in LABELS if t == 1}
    out = {}
    for part in {p for p, _ in failing.values()}:
        removals = Counter()
        for order in permutations("ABCDE"):
            left = {i for i, (p, _) in failing.items() if p == part}
            for step, f in enumerate(order, 1):
                bad = {i for i, (p, fails) in failing.items() if p == part and f in fails}
                removed = bad & left
                left -= removed
                removals[f] += len(removed)
                out[part, "".join(order), step] = [len(left), len(removed), len(bad) - len(removed), sum(failing[i][1] == {f} for i in bad),
                                                   len(removed & good), len(removed & toxic)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removals[order[step - 1]])
    return out


def test_filter_interactions(spark):
    docs = spark.createDataFrame([(*d, 1) for d in DOCUMENTS], "doc_id long, text string, lang string, fails int").repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.audit(docs, labels).collect()}
    assert got == audited(DOCUMENTS)
    again = docs.union(docs.where("doc_id < 9")).union(docs.limit(1).withColumn("doc_id", F.lit(None)))
    assert {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.audit(again, labels).collect()} == got
    assert filter_audit.audit(docs.limit(0), labels).count() == 0


def test_sorted_lists():
    rng = np.random.default_rng(5)
    for _ in range(200):
        a, b = (np.unique(rng.integers(0, 30, rng.integers(0, 20))) for _ in range(2))
        assert filter_audit.without(a, b).tolist() == np.setdiff1d(a, b).tolist()
        assert filter_audit.union(a, b).tolist() == np.union1d(a, b).tolist()


def codes(rows: list[tuple]) -> tuple[dict, str]:
    """Codes by plain loops over whole numbers."""
    kept = {i: [math.floor(4096 * x) for x in v] for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = len(next(iter(kept.values()))) // 8
    parts = {i: [tuple(v[p * width:(p + 1) * width]) for p in range(8)] for i, v in kept.items()}
    books = [[parts[i][p] for i in sorted(parts)[:16]] for p in range(8)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(6):
        for p, book in enumerate(books):
            own = [[] for _ in book]
            for v in parts.values():
                own[nearest(v[p], book)[1]].append(v[p])
            books[p] = [tuple(sum(c) // len(o) for c in zip(*o)) if o else e for o, e in zip(own, book)]
    found = {i: [nearest(v[p], books[p]) for p in range(8)] for i, v in parts.items()}
    text = ",".join(str(c) for book in books for e in book for c in e)
    return {i: ("".join(f"{k:02x}" for _, k in f), sum(d for d, _ in f)) for i, f in found.items()}, hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(("n", "spread"), [(300, 0.2), (300, 0.0005), (7, 3.0)])
def test_vector_codes(spark, n, spread):
    """Wide vectors, ones so close that many distances tie, and fewer than a codebook has entries."""
    rng = np.random.default_rng(n)
    rows = [(int(i), [float(np.float32(x)) for x in rng.normal(0, spread, 24)], None if i % 5 == 0 else int(i % 3)) for i in rng.permutation(n)]
    rows[3] = (rows[3][0], rows[2][1], 1)
    odd = [(-1, None, 1), (-2, [None] + [0.0] * 23, 1), (-3, [math.nan] * 24, None), (-4, [math.inf] * 24, 2)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, code string").repartition(3)
    want, digest = codes(rows + odd)
    coded, codebooks = vector_codes.encode(table)
    got = vector_codes.with_label_errors(coded).collect()
    assert {r.vec_id: (r.code, r.error) for r in got} == want and vector_codes.digest(codebooks) == digest
    totals = Counter()
    for i, _, label in rows:
        totals[label] += want[i][1]
    assert all(r.label_error == totals[r.label] for r in got)


def test_vectors_without_a_code(spark):
    """Another length, too large a component and no vector at all keep the rest working."""
    rows = [(1, [0.5] * 16, 1), (2, [0.25] * 8, 1), (3, [0.5] * 15, 1), (4, [1e30] * 16, 1), (5, [], 1), (None, [0.5] * 16, 1), (1, [0.5] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = vector_codes.with_label_errors(vector_codes.encode(table)[0])
    assert Counter((r.vec_id, r.code, r.error, r.label_error) for r in got.collect()) == Counter(
        [(1, "00" * 8, 0, 0)] * 2 + [(None, "00" * 8, 0, 0)] + [(i, None, None, 0) for i in (2, 3, 4, 5)])
    assert vector_codes.encode(table.limit(0))[0].count() == 0


def test_forward_recursion_is_the_sum_over_all_state_paths():
    rng = np.random.default_rng(3)
    start, follow, emit = rng.dirichlet(np.ones(3)), rng.dirichlet(np.ones(3), 3), rng.dirichlet(np.ones(5), 3).T
    model = hidden_markov.Model(start, follow, emit, start)
    texts = [[0], [1, 2, 3, 4], [4, 4, 0], [2, 1, 0, 3, 3, 0]]

    def paths(text):
        return {path: start[path[0]] * math.prod(follow[a, b] for a, b in zip(path, path[1:])) * math.prod(emit[w, s] for w, s in zip(text, path))
                for path in product(range(3), repeat=len(text))}

    flat, offsets = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    assert model.log10(flat, offsets) == pytest.approx([math.log10(sum(paths(t).values())) for t in texts])
    first, pairs, symbols = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for text in texts:
        of = paths(text)
        for path, p in of.items():
            p /= sum(of.values())
            first[path[0]] += p
            for a, b in zip(path, path[1:]):
                pairs[a, b] += p
            for w, s in zip(text, path):
                symbols[w, s] += p
    for got, want in zip(model.expected(flat, offsets), (first, pairs, symbols)):
        assert got == pytest.approx(want, abs=1e-5)


@pytest.mark.parametrize("listed", [1 << 18, 12])
def test_text_likelihoods(spark, monkeypatch, listed):
    """Sums over words equal plain Python's, whether a word's count travels with the tasks or is joined; states that tell two
    made-up languages apart predict unseen texts better than word frequencies."""
    monkeypatch.setattr(hidden_markov, "LISTED", listed)
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{k}" for k in rng.integers(0, 20, 80)), i % 7 != 2) for i in range(140)]
    rows += [(200, None, True), (201, "", False), (202, "Never seen  A1\na1 \x85", False), (202, "never never", None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, learn boolean, score string").repartition(3)
    got = hidden_markov.scored(table, F.col("learn")).collect()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [[*re.findall("[^\x20\x09-\x0D]+", (t or "").translate(lower)), None] for _, t, _ in rows]
    seen = Counter(w for ws, r in zip(words, rows) if r[2] for w in ws)
    total = seen.total() + len(seen) + 1
    want = Counter((r[0], bool(r[2]), len(ws), sum(w in seen for w in ws), round(sum(math.log10((seen[w] + 1) / total) for w in ws), 6))
                   for r, ws in zip(rows, words))
    assert Counter((r.doc_id, r.learnt, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == want
    assert {r.train_tokens for r in got} == {seen.total()} and all(r.score < 0 for r in got)
    if listed > 1000:
        assert all(r.score > r.base_score + 10 for r in got if r.doc_id < 200 and not r.learnt)
    assert hidden_markov.scored(table.limit(0), F.col("learn")).count() == 0
    assert all(abs(r.score) < 1e-9 for r in hidden_markov.scored(table, F.lit(False)).collect())
