"""Near-duplicate documents by b-bit MinHash: packed low bits of minima, band candidates, exact confirmation.

1. Every text gets the minima of many hashes of its word shingles.  Whole minima make the band keys; of each minimum
   only the low bits are kept, packed into a signature.  Texts with equal shingle sets form one class at once.
2. Class representatives that share a band key are compared by the bits their signatures share.  The estimate is
   corrected for bits that agree by chance, and a pair passes if it lies within the estimate's error of the threshold.
3. Passing pairs tie documents into families.  Within each family the full shingle sets are compared exactly.

Buckets and families larger than a block are cut into blocks, and each pair of blocks is compared in a task of its own;
from each comparison only the links that join something new are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import ascii_lower, flat_utf8, part_of, slices, sorted_groups, staged, with_group
from ledgerwatch.llm.components import components
from ledgerwatch.llm.words import mix, text_shingles

LOW_BITS = 2
MOST_HASHES = 256
#: A linked pair shares no band with at most this probability.
MISSED = 1e-4
#: Standard errors of the estimate that a pair may lie under the threshold and still be compared exactly.
ERRORS = 4.0
BUCKET_BLOCK = 4096
FAMILY_BLOCK = 128


def band_plan(threshold: float) -> tuple[int, int]:
    """(bands, rows): the longest bands for which MOST_HASHES hashes still keep the chance of a miss under MISSED."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(MISSED) / math.log(1 - threshold ** rows)) if threshold < 1 else 1
        if bands * rows <= MOST_HASHES:
            return bands, rows
    return MOST_HASHES, 1


def multipliers(n: int) -> np.ndarray:
    return (mix(np.arange(1, n + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def minima(shingles: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """The n minima of each text with shingles, one row per text."""
    base = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(ends) - 1, n), np.uint32)
    for k, m in enumerate(multipliers(n)):
        np.minimum.reduceat(base * m, ends[:-1], out=out[:, k])
    return out


def signatures(low: np.ndarray) -> np.ndarray:
    """Low bits of minima packed into 64-bit words, LOW_BITS beside each other."""
    bits = (low * np.uint32(0x9E3779B1)) >> np.uint32(32 - LOW_BITS)
    per_word = 64 // LOW_BITS
    full = np.zeros((len(low), -(-low.shape[1] // per_word) * per_word), np.uint64)
    full[:, :low.shape[1]] = bits
    shifts = (np.arange(per_word, dtype=np.uint64) * np.uint64(LOW_BITS))
    return np.bitwise_or.reduce(full.reshape(len(low), -1, per_word) << shifts, axis=2)


def estimate(one: np.ndarray, many: np.ndarray, n: int) -> np.ndarray:
    """Jaccard similarity estimated from signatures: the share of equal bit groups, less those equal by chance."""
    differ = one ^ many
    for shift in range(1, LOW_BITS):
        differ = differ | ((one ^ many) >> np.uint64(shift))
    lowest = np.uint64(sum(1 << k for k in range(0, 64, LOW_BITS)))
    equal = 1 - np.bitwise_count(differ & lowest).sum(axis=1) / n
    chance = 2.0 ** -LOW_BITS
    return (equal - chance) / (1 - chance)


def least_estimate(threshold: float, n: int) -> float:
    chance = 2.0 ** -LOW_BITS
    equal = threshold + (1 - threshold) * chance
    return threshold - ERRORS * math.sqrt(equal * (1 - equal) / n) / (1 - chance)


def spanning_links(linked_to, n: int) -> Iterator[tuple[int, int]]:
    """Links that join what `linked_to(i, others)` ties together among n items; items already reached aren't asked
    for again."""
    left = np.arange(n)
    queue: list[int] = []
    while len(left) or queue:
        if not queue:
            queue, left = [int(left[0])], left[1:]
        at = queue.pop()
        if len(left):
            hit = linked_to(at, left)
            for other in left[hit].tolist():
                yield at, other
                queue.append(other)
            left = left[~hit]


def sketches(docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """doc_id, n_shingles, set_hash, signature and band keys of every row."""
    bands, rows = band_plan(threshold)
    n = bands * rows

    def sketch(batches):
        for batch in slices(batches, "text"):
            data, offsets = flat_utf8(batch["text"])
            h, ends = text_shingles(ascii_lower(data), offsets, width)
            size = np.diff(ends)
            has = size > 0
            low = minima(h, np.append(ends[:-1][has], len(h)), n) if has.any() else np.empty((0, n), np.uint32)
            key = np.zeros((len(low), bands), np.uint64)
            for r in range(rows):
                key = mix(key + low[:, r * bands:(r + 1) * bands] + np.uint64(r))
            key = mix(key + np.arange(bands, dtype=np.uint64)).astype(np.int64)
            sums = [np.add.reduceat(mix(h + np.uint64(k)), ends[:-1][has]) if has.any() else np.empty(0, np.uint64)
                    for k in (1, 2)]
            whole = np.stack([*sums, size[has].astype(np.uint64)], axis=1)
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(size, pa.int64()), _spread(whole, has), _spread(signatures(low), has),
                _lists(key, has)], ["doc_id", "n_shingles", "set_hash", "signature", "band"])

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, set_hash binary, signature binary, band array<long>"
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def _spread(rows: np.ndarray, has: np.ndarray) -> pa.Array:
    """Rows of words as binary values, null where a text has no shingles."""
    it = iter([r.tobytes() for r in rows])
    return pa.array([next(it) if x else None for x in has.tolist()], pa.binary())


def _lists(keys: np.ndarray, has: np.ndarray) -> pa.Array:
    ends = np.append(0, np.cumsum(np.where(has, keys.shape[1], 0))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))


def in_cells(rows: DataFrame, key: str, count: str, block: int) -> DataFrame:
    """Give each row the cells it is compared in: one per key, or, for a key with more than `block` rows, one for each
    pair of blocks that its own block belongs to."""
    blocks = F.greatest(F.ceil(F.col(count) / block), F.lit(1)).cast("long")
    own = part_of(F.col("doc_id"), F.col("_blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    cells = rows.withColumn("_blocks", blocks).withColumn("_own", own).withColumn("_other", other)
    cell = F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return cells.withColumn("cell", cell).drop("_blocks", "_own", "_other", key, count)


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")


def band_links(representatives: DataFrame, threshold: float) -> DataFrame:
    """Links (a, b) between documents that share a band and whose signatures are similar enough."""
    bands, per_band = band_plan(threshold)
    n, least = bands * per_band, least_estimate(threshold, bands * per_band)
    rows = representatives.select("doc_id", "signature", F.explode("band").alias("key"))
    large = staged(rows.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > BUCKET_BLOCK), "buckets")
    rows = rows.join(large, "key", "left").withColumn("size", F.coalesce("size", F.lit(1)))

    def compare(batches):
        for group in sorted_groups(batches, "cell"):
            ids = group["doc_id"].to_numpy()
            sign = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint64).reshape(len(ids), -1)
            links = list(spanning_links(lambda i, left: estimate(sign[i], sign[left], n) >= least, len(ids)))
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    kind = dict(representatives.dtypes)["doc_id"]
    return _by_cell(in_cells(rows, "key", "size", BUCKET_BLOCK)).mapInArrow(compare, f"a {kind}, b {kind}").distinct()


def exact_links(docs: DataFrame, families: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) within families whose full shingle sets overlap by `percent` of their union or more."""
    kind = dict(docs.dtypes)["doc_id"]

    def sets(batches):
        for batch in slices(batches, "text"):
            data, offsets = flat_utf8(batch["text"])
            h, ends = text_shingles(ascii_lower(data), offsets, width)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["family"], pa.array([h[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())],
                ["doc_id", "family", "shingles"])

    def compare(batches):
        for group in sorted_groups(batches, "cell"):
            ids = group["doc_id"].to_numpy()
            each = [np.frombuffer(x, np.uint64) for x in group["shingles"].to_pylist()]
            size = np.array([len(x) for x in each])
            shared = overlaps(each)
            links = list(spanning_links(
                lambda i, left: 100 * shared[i, left] >= percent * (size[i] + size[left] - shared[i, left]), len(ids)))
            if links:
                a, b = np.array(links).T
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(ids[b])], ["a", "b"])

    sized = with_group(families, "family", "doc_id", "size", F.count(F.lit(1)), F.sum)
    members = docs.select("doc_id", "text").join(sized, "doc_id")
    counted = members.select("doc_id", "text", F.struct("family", "size").alias("family"))
    rows = counted.mapInArrow(sets, f"doc_id {kind}, family struct<family: {kind}, size: long>, shingles binary")
    rows = rows.select("doc_id", "shingles", "family.family", "family.size")
    return _by_cell(in_cells(rows, "family", "size", FAMILY_BLOCK)).mapInArrow(compare, f"a {kind}, b {kind}")


def overlaps(sets: list[np.ndarray], columns: int = 1 << 14) -> np.ndarray:
    """Sizes of all pairwise intersections, from products of membership matrices over `columns` values at a time."""
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, value, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = seen[value] > 1  # the others are in no intersection
    renumbered = np.cumsum(seen > 1) - 1
    value, owner = renumbered[value[common]], owner[common]
    order = np.argsort(value, kind="stable")
    value, owner = value[order], owner[order]
    out = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(value[-1]) + 1 if len(value) else 0, columns):
        a, b = np.searchsorted(value, [start, start + columns])
        has = np.zeros((len(sets), columns), np.float32)
        has[owner[a:b], value[a:b] - start] = 1
        out += (has @ has.T).astype(np.int64)
    return out


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id reached over links), kept (it is the document's own id).

    Two documents are linked if the sets of their `width`-word shingles (white-space separated words, A-Z lowered;
    shorter texts count as one shingle) overlap by `percent` of their union or more.  Null, empty and blank texts have
    no shingles and no links.  Rows that repeat an id each follow their own text.  A row without an id
    has no component and is kept.  Other columns are ignored.
    """
    threshold = percent / 100
    rows = staged(sketches(docs, width, threshold), "sketches")
    known = rows.where(F.col("set_hash").isNotNull() & F.col("doc_id").isNotNull())
    least = known.groupBy("set_hash").agg(F.min(F.struct("doc_id", "signature", "band")).alias("least"))
    close = band_links(staged(least.select("least.*"), "representatives"), threshold)
    families = components(close).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    found = components(exact_links(docs, staged(families, "families"), width, percent))
    marked = rows.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("set_hash")).alias("set_hash"))
    classes = staged(with_group(marked, "set_hash", "doc_id", "first", F.min("doc_id")).drop("set_hash"), "classes")
    reached = classes.join(staged(found, "components"), F.coalesce("first", "doc_id") == F.col("node"), "left")
    component = F.coalesce("component", "first", "doc_id")
    return reached.select("doc_id", "n_shingles", component.alias("component_id"),
                          component.eqNullSafe(F.col("doc_id")).alias("kept"))
