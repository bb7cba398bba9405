"""Operators on document texts against the tokenizers library and plain Python, on small made-up rows."""

from __future__ import annotations

import collections
import itertools
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerwatch.llm import decontaminate, fingerprints, license_scan, merges, minhash, packing, quality, rans
from ledgerwatch.llm.tokens import PieceEncoder, tokenizer_path
from ledgerwatch.session import fresh_folder

# Made-up texts: empty, blank, odd white space, accents, marks, special strings, one very long word and one long text.
ODD = [
    None, "", " ", "\n\n  \t", "one", "Two words", "a  b   c 　 d  e", "it's we'll I'VE 's", "Éa éa ÉÀ, çe! naïve…,, x",
    "<|endoftext|> tail<|startoftext|>", "num 123 4,5.6 $$$ *** a|b", "日本語 テキスト。 混ぜ mix", "é combining", "ΑΣ ΣΑΣ İi",
    "x" * 3000, "aaaa aaaaa " * 40, "word, " * 9000, "tab\tand\r\nline\x0bfeed\x0c.", "trailing ", "trailing \n", "🙂🙂 ok 🙂",
]
SCHEMA = "doc_id long, text string, lang string, length long, score string, offset int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts with a row without an id, a repeated row, and extra columns whose names clash with results."""
    rows = [(i * 3, t, None, None, "own", 1) for i, t in enumerate(ODD)] + [(None, "no id", None, 1, None, None)] + [(3, "", "en", 1, "", 2)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_counts_are_the_librarys(name):
    path = tokenizer_path(name)
    library = Tokenizer.from_file(path)
    want = [e.ids for e in library.encode_batch([t or "" for t in ODD], add_special_tokens=False)]
    for _ in range(2):  # the second time from known pieces
        ids, ends = PieceEncoder(path).encode(pa.array(ODD))
        assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == want
    assert merges.MergeCounter(path).count(pa.array(ODD)).tolist() == [len(w) for w in want]


def test_token_files_round_trip(spark, docs, empty):
    path = fresh_folder(spark, "test-tokens")
    rans.write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    got = sorted(rans.read_token_files(spark, path).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    rows = sorted(docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    want = [(r.doc_id, library.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in rows]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    assert [r.start for r in got] == np.cumsum([0] + [len(ids) for _, ids in want])[:-1].tolist()
    path = fresh_folder(spark, "test-tokens")
    rans.write_token_files(empty, path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    assert rans.read_token_files(spark, path).count() == 0


def test_blocks_decode_from_checkpoints_and_detect_damage():
    draw = np.random.default_rng(1)
    ids = np.minimum(draw.geometric(0.01, 300_000), 60_000).astype(np.uint32)
    block = next(rans.token_blocks(iter([([7], ids, np.array([0, len(ids)]))]), 0))
    tables = rans.slots(np.frombuffer(zlib.decompress(block["table"]), "<u4"))
    assert len(block["words"]) > 2
    assert np.array_equal(rans.block_ids(block, tables), ids)
    for a, b in ((0, 1), (70_000, 70_100), (299_990, 300_000), (5, 5)):
        assert np.array_equal(rans.block_ids(block, tables, a, b), ids[a:b])
    with pytest.raises(rans.DamagedBlock):
        rans.block_ids({**block, "payload": block["payload"][:-4] + b"\0\1\2\3"}, tables)


def test_packing_places_every_piece_once(spark, docs, empty):
    cut = packing.cut_documents(docs, tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=64)
    pieces = packing.pack(cut, 64).toPandas()
    library = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    want = sum(len(library.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect())
    assert pieces.length.sum() == want and pieces.length.between(1, 64).all()
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist() and own.length.sum() <= 64
    assert pieces.sequence_id.nunique() <= -(-want // 64) + 1
    assert packing.pack(packing.cut_documents(empty, tokenizer_path("byte_bpe_50k.json"), 0, 64), 64).count() == 0


def test_sums_of_lengths_follow_what_is_left():
    count = np.zeros(61, np.int64)
    count[[3, 7, 20, 21, 50]] = [1, 2, 1, 5, 1]
    lengths = packing.Lengths(count)
    for taken in ([], [20], [7, 3], [21, 21]):
        if taken:
            lengths.take(taken)
        left = np.flatnonzero(lengths.count).tolist()
        for n, sums in enumerate((lengths.singles, lengths.pairs, lengths.triples), 1):
            want = collections.Counter(sum(c) for c in itertools.product(left, repeat=n))
            assert sums.tolist() == [want[i] for i in range(61)]


def test_plan_fills_gaps_with_two_and_three_pieces():
    count = np.zeros(101, np.int64)
    count[[70, 20, 10, 55, 45, 15]] = [3, 3, 6, 2, 2, 2]
    plan = packing.plan(count)
    assert all(sum(p) == 100 for p, _ in plan[:-1])
    used = collections.Counter()
    for pattern, times in plan:
        for n in pattern:
            used[n] += times
    assert used == {n: int(count[n]) for n in np.flatnonzero(count)}


def components(texts: dict[int, str | None], width: int, percent: int) -> dict[int, int]:
    """Brute force: all pairs, all shingles."""
    sets, root = {}, {i: i for i in texts}
    for i, t in texts.items():
        words = "".join(c.lower() if c < "\x80" else c for c in t or "").replace("\t", " ").replace("\n", " ").split(" ")
        words = [w for w in words if w]
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    for a in sorted(texts):
        for b in texts:
            if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    return root


@pytest.mark.parametrize("block", [None, 3])
def test_near_duplicates_match_brute_force(spark, monkeypatch, block):
    if block:  # every bucket and family larger than this is compared in several blocks
        monkeypatch.setattr(minhash, "BUCKET_BLOCK", block)
        monkeypatch.setattr(minhash, "FAMILY_BLOCK", block)
    draw = np.random.default_rng(5)
    base = [[f"w{draw.integers(400)}" for _ in range(120)] for _ in range(3)]
    texts: dict[int, str | None] = {1000: None, 1001: "", 1002: " \n", 1003: "two words", 1004: "TWO  words", 1005: "alone"}
    for i in range(60):
        words = list(base[i % 3])
        for at in draw.integers(0, 120, draw.integers(0, 8)):
            words[at] = f"x{draw.integers(1000)}"
        texts[i] = " ".join(words)
    rows = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, component_id int")
    got = minhash.near_duplicates(rows, 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == components(texts, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_of_odd_and_empty_tables(spark, docs, empty):
    got = minhash.near_duplicates(docs).collect()
    assert len(got) == docs.count() and [r.component_id for r in got if r.doc_id is None] == [None]
    assert minhash.near_duplicates(empty).count() == 0


def test_quality_model_tells_held_out_texts(spark, docs, empty):
    draw = np.random.default_rng(2)
    words = [f"w{i}" for i in range(300)]
    text = lambda good: " ".join(w + ("" if good else "!!") for w in draw.choice(words, 30))
    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(quality.labelled_texts(table, table))
    got = quality.score(table, model).where(quality.held_out("doc_id")).collect()
    assert len(got) > 50 and all((r.score >= 0.5) == bool(r.quality) for r in got)
    odd = quality.score(docs, model)
    assert sorted(odd.columns) == sorted(docs.columns) and all(0 <= r.score <= 1 for r in odd.collect())
    none = quality.fit(empty.select("doc_id", "text", F.lit(1).alias("label")))
    assert {r.score for r in quality.score(docs, none).collect()} == {0.5}


def test_benchmark_passages_are_found_with_few_edits(spark, docs, empty):
    item = "the quick brown fox jumps over the lazy dog while seventeen grey herons watch the quiet river bend"
    near = item.replace("lazy", "lasy").replace("seventeen grey", "seventeen  GREY,")
    far = " ".join(reversed(item.split()))
    filler = " ".join(f"filler{i}" for i in range(3000))
    rows = [(1, f"{filler} {item.upper()}! {filler}"), (2, near), (3, far), (4, filler), (5, None), (6, item[:50])]
    benchmark = spark.createDataFrame([(9, item, 1), (8, None, 1), (7, "short", 1)], "item_id int, text string, doc_id int")
    got = decontaminate.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert sorted(map(tuple, got)) == [(1, 9, 0), (2, 9, 1)]
    assert decontaminate.benchmark_matches(docs, benchmark).count() == 0
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == decontaminate.benchmark_matches(empty, benchmark).count() == 0


def test_license_templates(spark, docs, empty):
    match = license_scan.Automaton("licensed under [the [new]] acme license {2} only").match
    for text, n in (("licensed under acme license only", 5), ("licensed under the new acme license v 2 only x", 9),
                    ("licensed under new acme license only", 0), ("licensed under acme license a b c only", 0)):
        assert match(text.encode().split(), 0) == n
    with pytest.raises(ValueError):
        license_scan.Automaton("{2} start")
    rows = spark.createDataFrame([(1, "© All rights, reserved. x CC-BY CC BY"), (2, "Released under the MIT License.")], "doc_id long, text string")
    got = {r.doc_id: [(m.label, m.start, m.length) for m in r.matches] for r in license_scan.scan(rows).collect()}
    assert got == {1: [("reserved", 1, 3), ("cc-by", 5, 2), ("cc-by", 7, 2)], 2: [("mit-notice", 1, 4)]}
    assert license_scan.scan(docs).count() == docs.count() and license_scan.scan(empty).count() == 0


def test_fingerprints_add_up_and_ignore_order(spark, docs, empty):
    rows = [(1, "first line here\nsecond one"), (2, "second one\nfirst line here"), (3, "first line here"), (4, "second one"),
            (5, "second one\nsecond one\nfirst line here")]
    prints = {r.doc_id: r.vector for r in fingerprints.fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id").collect()}
    assert prints[1] == prints[2] != prints[5]
    pair = spark.createDataFrame([(prints[3], prints[4], prints[1])], "a array<long>, b array<long>, c array<long>")
    whole, rest = pair.select(fingerprints.combined(F.col("a"), F.col("b")), fingerprints.combined(F.col("c"), F.col("b"), -1)).first()
    assert whole == prints[1] and rest == prints[3]
    got = {r.doc_id: r for r in fingerprints.edit_likeness(docs).collect()}
    assert len(got) == len(ODD) and got[0].n_chars == 0 and got[0].near_edited == 1.0
    assert got[48].near_edited > 0.5 > got[48].near_next
    assert fingerprints.edit_likeness(empty).count() == 0
