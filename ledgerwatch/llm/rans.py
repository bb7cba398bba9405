"""Token-id files: ids coded by static range asymmetric numeral systems (rANS), in blocks that decode on their own.

The files are a Parquet dataset, one row per block, so Spark's writers commit it and any reader can split it.  A block
holds whole documents.  Its ids are dealt over LANES interleaved coders that share one frequency table, which numpy
steps together.  Every CHECKPOINT steps the lanes' states and the place in the payload are kept, so decoding can start
there; payload and ids each have a CRC-32.  All blocks of one segment (SEGMENT ids of a shard) share a table; Parquet
keeps the repeated table once.

Coder: states lie in [2^31, 2^63), frequencies sum to 2^SCALE, and 32-bit words go out when a state would overflow.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import slices
from ledgerwatch.llm.tokens import ENCODED_BYTES, encoder

SCALE = 20
LANES = 1024
CHECKPOINT = 64
BLOCK = 1 << 18
SEGMENT = 1 << 22

BLOCK_SCHEMA = (
    "shard int, first_token long, doc_ids array<{id}>, n_tokens array<long>, table binary, states binary, "
    "words array<long>, payload binary, payload_crc32 long, ids_crc32 long")


class DamagedBlock(ValueError):
    """A block whose payload or ids don't match their checksum."""


def frequencies(ids: np.ndarray) -> np.ndarray:
    """Frequencies by id that sum to 2^SCALE, at least 1 for each id that occurs."""
    count = np.bincount(ids).astype(np.uint64)
    seen = count > 0
    spare = (1 << SCALE) - int(seen.sum())
    if spare < 0:
        raise ValueError(f"more than {1 << SCALE} different ids")
    share = np.where(seen, 1 + count * np.uint64(spare) // np.uint64(len(ids)), 0)
    share[np.argmax(count)] += (1 << SCALE) - int(share.sum())
    return share.astype(np.uint32)


def encode(ids: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(states, words read, payload): a row of lane states and a place in the payload per checkpoint, in step order."""
    below = (np.cumsum(share) - share).astype(np.uint64)
    share = share.astype(np.uint64)
    x = np.full(LANES, 1 << 31, np.uint64)
    out, states, written, total = [], [], [], 0
    steps = -(-len(ids) // LANES)
    for step in range(steps - 1, -1, -1):
        own = ids[step * LANES:(step + 1) * LANES]
        f, lane = share[own], x[:len(own)]
        full = lane >= f << np.uint64(63 - SCALE)
        out.append(lane[full].astype(np.uint32))
        total += len(out[-1])
        lane[full] >>= np.uint64(32)
        q = lane // f
        lane[:] = (q << np.uint64(SCALE)) + (lane - q * f) + below[own]
        if step % CHECKPOINT == 0:
            states.append(x.copy())
            written.append(total)
    payload = np.concatenate(out[::-1]) if out else np.empty(0, np.uint32)
    return np.array(states[::-1], np.uint64).reshape(-1, LANES), total - np.array(written[::-1], np.int64), payload


def slots(share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decoding tables: the id of each slot, and by id its frequency and first slot."""
    below = (np.cumsum(share) - share).astype(np.uint64)
    return np.repeat(np.arange(len(share), dtype=np.uint32), share), share.astype(np.uint64), below


def decode(tables: tuple, states: np.ndarray, words: np.ndarray, payload: np.ndarray, first: int,
           stop: int) -> np.ndarray:
    """Ids `first` to `stop` of a block, starting at the checkpoint before them."""
    of_slot, share, below = tables
    if stop <= first:
        return np.empty(0, np.uint32)
    start = first // LANES // CHECKPOINT
    x, at = states[start].copy(), int(words[start])
    begin = start * CHECKPOINT * LANES
    out = np.empty(stop - begin, np.uint32)
    for a in range(begin, stop, LANES):
        lane = x[:min(LANES, stop - a)]
        slot = lane & np.uint64((1 << SCALE) - 1)
        own = of_slot[slot]
        out[a - begin:a - begin + len(lane)] = own
        lane[:] = share[own] * (lane >> np.uint64(SCALE)) + slot - below[own]
        low = np.flatnonzero(lane < np.uint64(1 << 31))
        lane[low] = (lane[low] << np.uint64(32)) | payload[at:at + len(low)]
        at += len(low)
    return out[first - begin:]


def token_blocks(rows: Iterator[tuple[list, np.ndarray, np.ndarray]], shard: int) -> Iterator[dict]:
    """Blocks of a shard from (document ids, token ids, ends) in order.  A block ends with the document that fills it,
    and a segment with the rows that fill it."""
    held, size, first = [], 0, 0
    for row in rows:
        held.append(row)
        size += len(row[1])
        if size >= SEGMENT:
            yield from _segment(held, shard, first)
            held, first, size = [], first + size, 0
    if held:
        yield from _segment(held, shard, first)


def _segment(held: list, shard: int, first: int) -> Iterator[dict]:
    names = [i for row in held for i in row[0]]
    ids = np.concatenate([row[1] for row in held])
    counts = np.concatenate([np.diff(row[2]) for row in held])
    ends = np.append(0, np.cumsum(counts))
    share = frequencies(ids) if len(ids) else np.zeros(1, np.uint32)
    table = zlib.compress(share.astype("<u4").tobytes(), 6)
    a = 0
    while a < len(names):
        b = min(int(np.searchsorted(ends, ends[a] + BLOCK)), len(names))
        b = max(b, a + 1)
        own = ids[ends[a]:ends[b]]
        states, words, payload = encode(own, share)
        payload = payload.astype("<u4").tobytes()
        yield {"shard": shard, "first_token": first + int(ends[a]), "doc_ids": names[a:b],
               "n_tokens": counts[a:b].tolist(), "table": table, "states": states.astype("<u8").tobytes(),
               "words": words.tolist(), "payload": payload, "payload_crc32": zlib.crc32(payload),
               "ids_crc32": zlib.crc32(own.astype("<u4").tobytes())}
        a = b


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode the whole texts of `docs` (doc_id, text; null text: empty), `end_id` after each, in doc_id order.

    Rows without an id come first; rows that repeat an id stand side by side, by their text.  Other columns are
    ignored.  An empty table gives a dataset without blocks.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def write(batches):
        kept = encoder(tokenizer)

        def rows():
            for batch in slices(batches, "text", ENCODED_BYTES):
                ids, ends = kept.encode(batch["text"])
                yield batch["doc_id"].to_pylist(), np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))

        for block in token_blocks(rows(), TaskContext.get().partitionId()):
            yield pa.RecordBatch.from_pylist([block], schema)

    schema = pa.schema([
        ("shard", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(_arrow_type(docs, "doc_id"))),
        ("n_tokens", pa.list_(pa.int64())), ("table", pa.binary()), ("states", pa.binary()), ("words", pa.list_(pa.int64())),
        ("payload", pa.binary()), ("payload_crc32", pa.int64()), ("ids_crc32", pa.int64())])
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, BLOCK_SCHEMA.format(id=kind)).write.parquet(path)


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(df.schema[column].dataType)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian unsigned 32-bit) per document.

    Blocks decode in parallel.  A block that doesn't match its checksums fails the read with DamagedBlock.
    """
    blocks = spark.read.parquet(path)
    shards = blocks.select("shard", F.explode("n_tokens").alias("n")).groupBy("shard").agg(F.sum("n").alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file that was written
    shards = shards.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    name = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    placed = blocks.join(F.broadcast(shards), "shard")

    def read(batches):
        last, tables = None, None
        for batch in batches:
            for b in batch.to_pylist():
                if b["table"] != last:
                    last = b["table"]
                    tables = slots(np.frombuffer(zlib.decompress(last), "<u4"))
                ids = block_ids(b, tables)
                ends = np.append(0, np.cumsum(b["n_tokens"]))
                raw = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(b["doc_ids"], batch.schema.field("doc_ids").type.value_type),
                    pa.array(ends[:-1] + b["base"] + b["first_token"]), pa.array(b["n_tokens"], pa.int64()),
                    pa.array([raw[4 * i:4 * j] for i, j in zip(ends, ends[1:])], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return placed.mapInArrow(read, f"doc_id {name}, start long, n_tokens long, ids binary")


def block_ids(block: dict, tables: tuple, first: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids `first` to `stop` of a block row; a whole block is held against both checksums, a part against one."""
    if zlib.crc32(block["payload"]) != block["payload_crc32"]:
        raise DamagedBlock(f"payload of the block at {block['first_token']} of shard {block['shard']}")
    total = sum(block["n_tokens"])
    states = np.frombuffer(block["states"], "<u8").reshape(-1, LANES)
    ids = decode(tables, states, np.array(block["words"], np.int64), np.frombuffer(block["payload"], "<u4"), first,
                 total if stop is None else min(stop, total))
    if first == 0 and stop is None and zlib.crc32(ids.astype("<u4").tobytes()) != block["ids_crc32"]:
        raise DamagedBlock(f"ids of the block at {block['first_token']} of shard {block['shard']}")
    return ids
