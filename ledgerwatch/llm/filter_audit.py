"""How text filters overlap: what each removes at each place of every order in which they can be applied.

Each filter has a sorted list of the documents that fail it, per part of the corpus and per range of ids.  What a filter
removes after others is its own list without the union of theirs, so the lists' unions and differences, one for each set of
earlier filters, answer every order at once.  Two sorted lists are joined by searching the places of one's ids in the other.
Only the sizes leave a task, and sizes of different id ranges add up.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import slices, staged, with_group

#: The filters: too few words, too few distinct words, too many capitals, programming marks, repeated texts.
FILTERS = "ABCDE"
LEAST_WORDS = 200
CAPITALS = bytes(range(65, 91))
MARKS = re.compile(rb"[#$%&*|]")
SIZES = ["documents", "earlier", "failing", "removed", "good_lost", "toxic_lost", "unique_fails"]


def failed(text: str) -> int:
    """The filters A to D that a text fails, as bits; words are separated by ASCII white space."""
    data = text.encode()
    words = data.split()
    short = len(words) < LEAST_WORDS
    repetitive = 100 * len(set(words)) < 50 * len(words)
    loud = 100 * (len(data) - len(data.translate(None, CAPITALS))) > 3 * len(text)
    return short | repetitive << 1 | loud << 2 | (MARKS.search(data) is not None) << 3


def failures(docs: DataFrame) -> DataFrame:
    """doc_id, part (the language) and fails (a bit for each filter) of every document.

    A null text counts as empty and a null language as an empty string.  A document fails the last filter if one with a smaller
    id has the same text, in any part.  Documents are told apart by their ids: rows that repeat an id within a part fail what any
    of them fails, and rows without an id are left out.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch["text"].to_pylist()]
            digests = [hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(map(failed, texts), pa.int32()), pa.array(digests)],
                                             ["doc_id", "part", "fails", "digest"])

    rows = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    kind = dict(docs.dtypes)["doc_id"]
    found = staged(rows.mapInArrow(read, f"doc_id {kind}, part string, fails int, digest binary"), "failures")
    known = with_group(found, "digest", "doc_id", "first", F.min("doc_id"))
    repeated = F.when(F.col("doc_id") > F.col("first"), 1 << FILTERS.index("E")).otherwise(0)
    return known.withColumn("fails", F.col("fails").bitwiseOR(repeated)).repartition("doc_id").groupBy("doc_id", "part").agg(
        F.bit_or("fails").alias("fails"))


def without(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids of one sorted list that aren't in the other."""
    if not len(ids) or not len(others):
        return ids
    return ids[others[np.minimum(np.searchsorted(others, ids), len(others) - 1)] != ids]


def union(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The ids of two sorted lists as one sorted list."""
    few, many = sorted((ids, others), key=len)
    new = without(few, many)
    return np.insert(many, np.searchsorted(many, new), new)


def interactions(ids: np.ndarray, fails: np.ndarray, good: np.ndarray, toxic: np.ndarray, n: int = len(FILTERS)) -> np.ndarray:
    """SIZES for each (set of earlier filters, filter), given documents in ascending order of their ids; zero where the
    filter is in the set."""
    lists = [ids[fails >> k & 1 > 0] for k in range(n)]
    marked = [ids[good], ids[toxic]]
    unions = [ids[:0]]
    for before in range(1, 1 << n):
        last = before.bit_length() - 1
        unions.append(union(unions[before ^ 1 << last], lists[last]))
    out = np.zeros((1 << n, n, len(SIZES)), np.int64)
    for k, own in enumerate(lists):
        alone = len(without(own, unions[(1 << n) - 1 ^ 1 << k]))
        for before in range(1 << n):
            if not before >> k & 1:
                removed = without(own, unions[before])
                lost = [len(removed) - len(without(removed, m)) for m in marked]
                out[before, k] = len(ids), len(unions[before]), len(own), len(removed), *lost, alone
    return out


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: what is kept after it, and what the step's filter removes there.

    `redundant` documents fail the filter but went earlier, `unique_fails` fail no other one, `good_lost` and `toxic_lost` are
    removed here with label quality or toxic 1 (in any label row of their id), and `shapley` sums the filter's removals over all
    orders.  `failures` says how odd rows count.  Without documents the result is empty.
    """
    marks = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("good"), F.bool_or(F.col("toxic") == 1).alias("toxic"))
    rows = failures(docs).join(marks, "doc_id", "left").select(
        "part", "doc_id", "fails", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    before, which = np.divmod(np.arange(len(FILTERS) << len(FILTERS)), len(FILTERS))
    real = before >> which & 1 == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["part"].to_pylist()
            edges = [0, *[i for i in range(1, len(names)) if names[i] != names[i - 1]], len(names)]
            for a, b in zip(edges, edges[1:]):
                if b > a:
                    found = interactions(*[c.to_numpy(zero_copy_only=False) for c in batch.slice(a, b - a).columns[1:]])
                    sizes = found.reshape(-1, len(SIZES))[real].T
                    yield pa.RecordBatch.from_arrays([pa.array([names[a]] * int(real.sum())), pa.array(before[real]), pa.array(which[real]), *map(pa.array, sizes)],
                                                     ["part", "before", "filter", *SIZES])

    counted = rows.sortWithinPartitions("part", "doc_id").mapInArrow(
        count, f"part string, before long, filter long, {', '.join(f'{c} long' for c in SIZES)}")
    sums = counted.groupBy("part", "before", "filter").agg(*[F.sum(c).alias(c) for c in SIZES])
    steps = [("".join(order), i + 1, sum(1 << FILTERS.index(f) for f in order[:i]), FILTERS.index(order[i]))
             for order in permutations(FILTERS) for i in range(len(FILTERS))]
    orders = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, before long, filter long")
    return sums.join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("earlier") - F.col("removed")).alias("kept"), "removed",
        (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))
