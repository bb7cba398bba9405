"""Operators on texts and pages against plain restatements of what they compute, on small made-up rows."""

from __future__ import annotations

import math
import re
import time
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from ledgerwatch.llm import decontaminate, fingerprints, license_scan, main_text, packing
from ledgerwatch.llm.tokens import PieceEncoder, tokenizer_path


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_of_texts_with_odd_white_space(name):
    """Many short texts in one batch, with white space of every kind at their ends."""
    rng = np.random.default_rng(4)
    parts = ["the", "end", "a1", "é", "(x)", "it's", ",", "...", "$", "日本", "\x85", "\xa0", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "　", "<|endoftext|>"]
    texts = ["the end\n", "the end\n\n", *["".join(rng.choice(parts, rng.integers(1, 9))) for _ in range(4000)]]
    library = Tokenizer.from_file(tokenizer_path(name))
    ids, ends = PieceEncoder(tokenizer_path(name)).encode(pa.array(texts))
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == want


def test_pieces_hold_the_librarys_ids(spark):
    texts = {1: "the end\n", 2: "the end\n\n", 3: None, 4: "word and word, " * 60, 5: "x"}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for i, own in packing.cut_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=64).toPandas().groupby("doc_id"):
        own = own.sort_values("piece")
        ids = np.array([*library.encode(texts[i] or "", add_special_tokens=False).ids, 0], "<u4")
        assert own.start.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() == len(ids)
        assert [zlib.crc32(x) for x in own.ids] == [zlib.crc32(ids[a:a + n].tobytes()) for a, n in zip(own.start, own.length)]


def test_fingerprints_are_sums_of_hashes(spark):
    def hashed(*values) -> int:
        seed = 42
        for v in values:
            seed = xxhash.xxh64(v.encode() if isinstance(v, str) else v.to_bytes(4, "little"), seed=seed).intdigest()
        return seed

    def vector(text: str) -> list[int]:
        out = [0] * fingerprints.PARTS
        for paragraph in text.split("\n"):
            words = paragraph.split(" ")
            for k in range(fingerprints.WIDTH):
                out[k] += hashed(paragraph, k) & 0xFFFFFFFF
            for pair in zip(words, [*words[1:], None]):
                h = hashed(*[w for w in pair if w is not None])
                for bit in range(64):
                    out[fingerprints.WIDTH + bit] += h >> bit & 1
                out[-1] += 1
        return [n % (1 << 32) for n in out]

    texts = ["", "one", "a b c\na b\n\nx", "é  double\nend ", "same " * 500]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: list(r.vector) for r in fingerprints.fingerprints(table, "doc_id").collect()}
    assert got == {i: vector(t) for i, t in enumerate(texts)}


def test_fingerprints_of_a_very_long_text(spark):
    table = spark.createDataFrame([(1, 2_200_000), (2, 3)], "doc_id long, n int").selectExpr("doc_id", "repeat('ab ', n) AS text")
    rows = {r.doc_id: r for r in fingerprints.edit_likeness(table).collect()}
    assert rows[1].n_chars == 6_600_000 and rows[1].near_edited > 0.9


def test_content_marginals_are_sums_over_all_labellings():
    counts = {(f, k): float(1 + (3 * i + k) % 7) for i, f in enumerate(["tag div", "tag p", "chars 0", "chars 3", "name x", "links 0"]) for k in range(3)}
    counts |= {(f"parent {a}", b): float(1 + (a * 2 + b) % 4) for a in range(3) for b in range(3)}
    model = main_text.ContentModel(counts)
    nodes, _ = main_text.blocks("<div class=x><p>some text here</p><div><p>more</div></div><div>last of it</div>")
    weight = np.zeros(3), np.zeros((len(nodes), 3))
    for kinds in product(range(3), repeat=len(nodes) - 1):
        kinds = (main_text.CONTAINER, *kinds)
        p = 1.0
        for i, node in enumerate(nodes[1:], 1):
            p *= model.child[kinds[node.parent]][kinds[i]]
            p *= math.exp(sum(model.evidence[f][kinds[i]] for f in main_text.features(node) if f in model.evidence))
        for i, kind in enumerate(kinds):
            weight[1][i, kind] += p
    want = weight[1][:, main_text.CONTENT] / weight[1].sum(axis=1)
    assert model.marginals(nodes) == pytest.approx(want.tolist())


def test_broken_markup_is_read_in_linear_time():
    began = time.perf_counter()
    for page in ("<a " * 200_000, "<a href='x" * 100_000, "<! " * 200_000, "<script>" + "</script " * 100_000, "<div>" * 60_000 + "</p>" * 60_000):
        assert main_text.blocks(page)[1] == []
    assert time.perf_counter() - began < 20
    assert [t for _, t in main_text.blocks("<p title=don't>One<p a = \"x>y\">Two")[1]] == ["One", "Two"]


def test_phrases_stand_where_their_words_do(spark):
    rng = np.random.default_rng(8)
    words = ["cc", "by", "general", "public", "license", "all", "rights", "reserved"]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(40)] + ["CC-by, General  PUBLIC license", "cc\xa0by", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in license_scan.scan(table, license_scan.PHRASES).collect():
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (texts[r.doc_id] or "").lower())
        want = sorted((i, label) for label, phrase in license_scan.PHRASES.items() for i in range(len(own))
                      if own[i:i + len(phrase.split())] == phrase.split())
        assert r.n_words == len(own) and sorted((m.start, m.label) for m in r.matches) == want


def test_whole_licences_match_with_their_own_names():
    for label, template in license_scan.LICENCES.items():
        text = re.sub(r"\{\d+\}", "the people of acme", re.sub(r"[\[\]]", "", template))
        match = license_scan.Automaton(template).match
        assert match(text.encode().split(), 0) == len(text.split()), label
        assert match(text.replace("damages", "harm").encode().split(), 0) == 0


def fewest_edits(item: str, text: str) -> int:
    """Of any part of `text`, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    return min(row)


@pytest.mark.parametrize("pairs", [1 << 20, 50])
def test_benchmark_matches_equal_the_full_table(spark, monkeypatch, pairs):
    """Items with a common opening, short ones and ones with edits around the budget; also in small stretches."""
    monkeypatch.setattr(decontaminate, "PAIRS", pairs)
    rng = np.random.default_rng(6)
    word = lambda: "".join(rng.choice(list("abcdeé"), rng.integers(2, 7)))
    opening = " ".join(word() for _ in range(9))
    items = [" ".join([opening, *(word() for _ in range(rng.integers(3, 12)))]) for _ in range(25)]
    items += [" ".join(word() for _ in range(14)) for _ in range(5)] + ["abc", "ab cd ea", "bad cab dab"]
    texts = []
    for n in range(60):
        own = list(items[rng.integers(len(items))])
        for _ in range(rng.integers(0, 9)):
            at = rng.integers(len(own))
            own[at:at + rng.integers(0, 2)] = rng.choice(list("abcde"), rng.integers(0, 2))
        texts.append(" ".join([*(word() for _ in range(rng.integers(0, 9))), "".join(own), *(word() for _ in range(rng.integers(0, 9)))]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    want = Counter()
    for t, text in enumerate(texts):
        data = re.sub(" +", " ", text).encode().decode("latin-1")
        for i, item in enumerate(items):
            own = item.encode().decode("latin-1")
            if len(own) < decontaminate.SHORT:
                if f" {own} " in f" {data} ":
                    want[t, i, 0] += 1
            elif (edits := fewest_edits(own, data)) <= (len(own) - 8) // 16:
                want[t, i, edits] += 1
    got = Counter((r.doc_id, r.item_id, r.edits) for r in decontaminate.benchmark_matches(docs, benchmark).collect())
    assert got == want and len(want) > 40


def test_common_wording_takes_little_time():
    """An opening that 200 items share, repeated through a text."""
    rng = np.random.default_rng(7)
    word = lambda: "".join(rng.choice(list("abcdefghij"), 6))
    opening = " ".join(word() for _ in range(15))
    passages = decontaminate.Passages([f"{opening} {word()} {word()}" for _ in range(200)])
    text = " ".join(f"{opening} {word()} {word()} {word()}" for _ in range(570))
    began = time.perf_counter()
    passages.find(*decontaminate.plain(pa.array([text])), passages.seen())
    assert len(text) > 70_000 and time.perf_counter() - began < 30
