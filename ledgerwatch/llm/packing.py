"""Best-fit packing by exact-complement hashing: documents cut to pieces, pieces placed in sequences of fixed length.

Only the number of pieces of each length decides how sequences are filled, so the plan is made from that histogram,
which has at most `capacity` rows.  The longest length left opens a sequence.  Its gap is looked up among the lengths,
sums of two and sums of three lengths that are still available; a combination that fills the gap exactly is used as
often as its lengths last.  Where none does, the longest length that fits goes in, and the rest of the gap is looked up
again.  Pieces then find their place by their rank among the pieces of their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import slices, staged
from ledgerwatch.llm.tokens import ENCODED_BYTES, encoder


def _shifted(sums: np.ndarray, by: int) -> np.ndarray:
    return np.append(np.zeros(min(by, len(sums)), np.int64), sums[:max(len(sums) - by, 0)])


class Lengths:
    """Available pieces by length, with an index of all sums of one, two and three of their lengths.

    The index holds in how many ways each sum comes about, so a length that is used up can be taken out again.
    """

    def __init__(self, count: np.ndarray):
        self.count, self.capacity = count.copy(), len(count) - 1
        self.singles, self.pairs, self.triples = np.zeros((3, len(count)), np.int64)
        for length in np.flatnonzero(count).tolist():
            self._index(length, 1)

    def _index(self, length: int, change: int) -> None:
        """Add the sums with a new length (change 1), or take out those with a length of which nothing is left (-1)."""
        nothing = np.zeros(len(self.count), np.int64)
        nothing[0] = 1
        self.triples += change * (3 * _shifted(self.pairs, length) + _shifted(nothing, 3 * length)) + 3 * _shifted(self.singles, 2 * length)
        self.pairs += 2 * change * _shifted(self.singles, length) + _shifted(nothing, 2 * length)
        self.singles += change * _shifted(nothing, length)

    def take(self, lengths: list[int]) -> int:
        """Use the combination as often as it lasts."""
        own, times = np.unique(lengths, return_counts=True)
        n = int((self.count[own] // times).min())
        self.count[own] -= n * times
        for length in own[self.count[own] == 0].tolist():
            self._index(length, -1)
        return n

    def one_or_two(self, gap: int, left: np.ndarray) -> list[int] | None:
        if left[gap] > 0:
            return [gap]
        if self.pairs[gap]:
            small = np.arange(1, gap // 2 + 1)
            fits = (left[small] > 0) & (left[gap - small] > (small == gap - small))
            if fits.any():
                a = int(small[np.argmax(fits)])
                return [gap - a, a]
        return None

    def complement(self, gap: int, left: np.ndarray) -> list[int] | None:
        """One, two or three available lengths that sum to `gap`; long ones first, as short ones fit elsewhere."""
        found = self.one_or_two(gap, left)
        if found or not self.triples[gap]:
            return found
        third = np.flatnonzero((left[1:gap] > 0) & (self.pairs[gap - 1:0:-1] > 0))[::-1] + 1
        for c in third.tolist():
            left[c] -= 1
            found = self.one_or_two(gap - c, left) if gap - c > 1 else None
            left[c] += 1
            if found and len(found) == 2:
                return [c, *found]
        return None


def plan(count: np.ndarray) -> list[tuple[list[int], int]]:
    """(lengths of the pieces in a sequence, number of such sequences); count[n] pieces have length n."""
    lengths, out = Lengths(count), []
    top = lengths.capacity
    while True:
        while top and not lengths.count[top]:
            top -= 1
        if not top:
            return out
        pattern, left = [top], lengths.count.copy()
        left[top] -= 1
        gap = lengths.capacity - top
        while gap:
            exact = lengths.complement(gap, left)
            fits = np.flatnonzero(left[1:gap + 1] > 0)
            if exact or not len(fits):
                pattern += exact or []
                break
            longest = int(fits[-1]) + 1
            left[longest] -= 1
            pattern.append(longest)
            gap -= longest
        out.append((pattern, lengths.take(pattern)))


def places(count: np.ndarray) -> dict[str, np.ndarray]:
    """The plan as runs: pieces of `length` from rank `rank` on go to sequences from `sequence` on, at `offset`."""
    used, rows, sequence = np.zeros(len(count), np.int64), [], 0
    for pattern, times in plan(count):
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return dict(zip(("length", "rank", "sequence", "offset"), table.T))


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces whose `length` lies between 1 and `capacity`.

    All other columns are kept.  Pieces of one length take ranks in the order in which tasks read them.
    """

    def number(batches):
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch["length"].to_numpy()
            order = np.argsort(length, kind="stable")
            first = np.searchsorted(length[order], length[order])
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - first + seen[length[order]]
            seen += np.bincount(length, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), part, np.int32)), pa.array(nth)],
                [*batch.schema.names, "_part", "_nth"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema]
    rows = staged(pieces.mapInArrow(number, ", ".join([*fields, "_part int", "_nth long"])), "pieces")
    parts = rows.groupBy("_part", "length").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = staged(parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))), "lengths")
    count = np.zeros(capacity + 1, np.int64)
    for length, n in parts.groupBy("length").agg(F.sum("_n")).collect():  # at most `capacity` rows
        count[length] = n
    runs = places(count)
    wide = np.int64(1) << 48
    starts = runs["length"] * wide + runs["rank"]
    names = pieces.columns

    def place(batches):
        for batch in batches:
            rank = batch["_before"].to_numpy() + batch["_nth"].to_numpy()
            at = np.searchsorted(starts, batch["length"].to_numpy() * wide + rank, side="right") - 1
            sequence = runs["sequence"][at] + rank - runs["rank"][at]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in names), pa.array(sequence), pa.array(runs["offset"][at])],
                [*names, "sequence_id", "offset"])

    ranked = rows.join(parts.drop("_n"), ["_part", "length"])
    return ranked.mapInArrow(place, ", ".join([*fields, "sequence_id long", "offset long"]))


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian unsigned 32-bit) of the token pieces of whole texts.

    `end_id` ends each document.  Documents of up to `capacity` ids are one piece; longer ones are cut so that all
    pieces but the first are full.  A null text counts as empty; other columns are ignored; every row is cut by itself,
    also if its id is null or repeated.
    """

    def cut(batches):
        kept = encoder(tokenizer)
        for batch in slices(batches, "text", ENCODED_BYTES):
            ids, ends = kept.encode(batch["text"])
            ids = np.insert(ids, ends[1:], end_id)
            ends = ends + np.arange(len(ends))
            size = np.diff(ends)
            n = -(-size // capacity)
            doc = np.repeat(np.arange(len(size)), n)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)
            first = size - (n - 1) * capacity
            start = np.where(piece > 0, first[doc] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, first[doc])
            raw, at = ids.astype("<u4").tobytes(), ends[:-1][doc] + start
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"].take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                pa.array([raw[4 * a:4 * b] for a, b in zip(at.tolist(), (at + length).tolist())], pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")
