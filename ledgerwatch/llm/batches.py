"""Arrow batches of texts: bounded slices, flat UTF-8 buffers, and tables staged in the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.session import fresh_folder

#: Numpy steps over a slice hold about a hundred times its size.
SLICE_BYTES = 1 << 20


def staged(df: DataFrame, kind: str) -> DataFrame:
    """Write `df` once as Parquet under the shared work folder and read it back.

    Steps that read a costly table more than once use this: the files outlive lost executors, cut the lineage, and
    keep column pruning and filter pushdown.
    """
    spark: SparkSession = df.sparkSession
    path = fresh_folder(spark, kind)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def flat_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and the n + 1 offsets between them; null counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of one slice take about `most` bytes (a longer text stands alone).

    After each batch Arrow gives freed memory back to the system, which idle Python workers would hold on to.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)
        del batch
        pa.default_memory_pool().release_unused()


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """A-Z lowered in UTF-8 bytes; every other byte as it is."""
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def part_of(key: Column, n: int | Column) -> Column:
    """A spread of rows over `n` parts that depends on `key` only, so retries give the same parts."""
    return F.pmod(F.xxhash64(key, F.lit("part")), F.lit(n) if isinstance(n, int) else n)


def with_group(df: DataFrame, group: str, spread: str, name: str, value: Column, merge=F.min,
               parts: int = 128) -> DataFrame:
    """Add an aggregate of each row's `group` to its rows, also where one group holds much of the table.

    `value` aggregates the rows of a group that fall into one part, `merge` aggregates the parts.  The result goes back
    to the rows by (group, part), so that the rows of a large group are spread over `parts` keys by the column
    `spread`.  Rows whose group is null get null.
    """
    rows = df.withColumn("_part", part_of(F.col(spread), parts))
    partly = rows.where(F.col(group).isNotNull()).groupBy(group, "_part").agg(value.alias("_value"))
    whole = partly.groupBy(group).agg(merge("_value").alias(name), F.collect_list("_part").alias("_parts"))
    back = whole.select(F.col(group).alias("_group"), name, F.explode("_parts").alias("_to"))
    joined = rows.join(back, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_to")), "left")
    return joined.drop("_part", "_group", "_to")


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Groups of two or more rows with equal `key` (a long) from batches in key order."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        edges = np.append(np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys))
        first = 0
        if held:
            if keys[0] == last:
                held.append(batch.slice(0, int(edges[1])))
                first = 1
            if first == 0 or len(edges) > 2:
                yield from _group(held)
                held = []
            elif len(edges) == 2:
                continue
        for a, b in zip(edges[first:-2].tolist(), edges[first + 1:-1].tolist()):
            if b - a > 1:
                yield pa.Table.from_batches([batch.slice(a, b - a)])
        held, last = [batch.slice(int(edges[-2]))], keys[-1]
    yield from _group(held)


def _group(held: list[pa.RecordBatch]) -> Iterator[pa.Table]:
    if sum(b.num_rows for b in held) > 1:
        yield pa.Table.from_batches(held)
