"""WARC records in ZIP packages: a writer, and a reader that never extracts a package.

A package holds two stored (uncompressed) members: `archive/data.warc.gz`, one gzip member per WARC record, and
`indexes/index.jsonl`, where each record lies in it.  The reader takes a package's central directory from its end, ZIP64
fields included, locates the members, reads the index, and then fetches the records by byte ranges, in parallel.

Packages lie on any file system that Arrow opens by URI.  A task writes a package under a name of its own and reports it
only when it's complete, so packages of lost or repeated tasks are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import slices, staged, with_group

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
#: Records next to each other are fetched together, up to about so many bytes.
RANGE_BYTES = 4 << 20

# ZIP structures (little-endian): signature and fixed part of each.
END, END64, LOCATOR64, ENTRY, LOCAL = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
WHOLE16, WHOLE32 = 0xFFFF, 0xFFFFFFFF


class DamagedArchive(ValueError):
    """A package or record that isn't what its directory, index or digest says."""


def file_at(uri: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system and path of a URI; a path without a scheme is local."""
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def members(read, size: int) -> dict[str, tuple[int, int]]:
    """Name → (offset, length) of the stored members of a ZIP package of `size` bytes; `read(offset, length)` gives bytes."""
    start = max(0, size - (1 << 16) - 22 - 20)
    tail = read(start, size - start)
    at = tail.rfind(END)
    if at < 0:
        raise DamagedArchive("no end of central directory")
    count, length, offset = struct.unpack("<HII", tail[at + 10:at + 20])
    if count == WHOLE16 or length == WHOLE32 or offset == WHOLE32:
        if at < 20 or tail[at - 20:at - 16] != LOCATOR64:
            raise DamagedArchive("no ZIP64 locator")
        end64 = read(struct.unpack("<Q", tail[at - 12:at - 4])[0], 56)
        if end64[:4] != END64:
            raise DamagedArchive("no ZIP64 end of central directory")
        count, length, offset = struct.unpack("<QQQ", end64[32:56])
    directory, found, at = read(offset, length), {}, 0
    for _ in range(count):
        if directory[at:at + 4] != ENTRY:
            raise DamagedArchive("broken central directory")
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, full, name, extra, comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        place, = struct.unpack("<I", directory[at + 42:at + 46])
        more = directory[at + 46 + name:at + 46 + name + extra]
        full, packed, place = wide_fields(more, [full, packed, place])
        if method == 0:
            head = read(place, 30)
            if head[:4] != LOCAL:
                raise DamagedArchive("broken local header")
            found[directory[at + 46:at + 46 + name].decode()] = (place + 30 + sum(struct.unpack("<HH", head[26:30])), packed)
        at += 46 + name + extra + comment
    return found


def wide_fields(extra: bytes, values: list[int]) -> list[int]:
    """Full size, packed size and offset of a member, each from the ZIP64 extra field if it doesn't fit 32 bits."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack("<HH", extra[at:at + 4])
        if kind == 1:
            wide = iter(struct.unpack(f"<{length // 8}Q", extra[at + 4:at + 4 + length // 8 * 8]))
            return [next(wide) if v == WHOLE32 else v for v in values]
        at += 4 + length
    return values


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """A WARC record: a response with its payload, or a revisit with the response's HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> dict:
    """The fields of one WARC record; a response's payload is held against its digest."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(next(x for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")).split(b":")[1])
    own, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and (digest(payload) != own or len(payload) != size):
        raise DamagedArchive(f"payload of {fields['WARC-Record-ID']}")
    named = {k: fields.get(k, "")[len("<urn:page:"):-1] or None for k in ("WARC-Record-ID", "WARC-Refers-To")}
    return {"page_id": named["WARC-Record-ID"], "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": named["WARC-Refers-To"], "payload_bytes": size, "payload_digest": own,
            "payload": None if revisit else payload}


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html; null html: empty) and return the packages: uri, size, records.

    Of records with equal payloads of `least_bytes` or more, that with the smallest page_id is the response, and the others
    revisit it.  Rows that repeat the smallest id are all responses; a row without an id revisits one that has an id, or is
    a response.  Other columns are ignored, and an empty table gives no packages.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"))
    key = F.when(F.octet_length("html") >= least_bytes, F.sha1(F.col("html").cast("binary")))
    rows = with_group(rows.withColumn("_same", key).withColumn("_spread", F.xxhash64("page_id", "url")),
                      "_same", "_spread", "_first", F.min("page_id"))
    rows = rows.select("page_id", "url", "html", F.when(~F.col("_first").eqNullSafe(F.col("page_id")), F.col("_first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]):
        target, out, package, data, index, at = "", None, None, None, [], 0
        for batch in slices(batches, "html"):
            if out is None:
                target = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
                store, path = file_at(target)
                store.create_dir(path.rpartition("/")[0], recursive=True)
                out = store.open_output_stream(path)
                package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
                data = package.open(DATA, "w", force_zip64=True)
            for page in batch.to_pylist():
                raw = gzip.compress(record(page["page_id"], page["url"], page["html"].encode(), page["refers_to"], date), 4, mtime=0)
                data.write(raw)
                index.append(json.dumps({"id": page["page_id"], "offset": at, "length": len(raw)}))
                at += len(raw)
        if out is not None:
            data.close()
            package.writestr(INDEX, "\n".join(index))
            package.close()
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pylist([{"uri": target, "size": size, "records": len(index)}])

    return staged(rows.mapInArrow(write, "uri string, size long, records long"), "archives")


def read_archives(archives: DataFrame, page_id: str = "long", payloads: bool = True) -> DataFrame:
    """Every record of the packages (uri, size): page_id, url, record_type, refers_to, payload_bytes, payload_digest and,
    if `payloads`, payload (null for revisits).  Ids are given the type `page_id`.

    payload_bytes and payload_digest are those of the full payload, also for revisits.
    """

    def locate(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = file_at(row["uri"])
                with store.open_input_file(path) as file:
                    found = members(lambda a, n: file.read_at(n, a), row["size"])
                    place, _ = found[DATA]
                    start, length = found[INDEX]
                    lines = file.read_at(length, start).decode().split("\n")
                entries = [json.loads(line) for line in lines if line]
                ranges: list[dict] = []
                for e in entries:
                    if not ranges or ranges[-1]["length"] >= RANGE_BYTES:
                        ranges.append({"uri": row["uri"], "offset": place + e["offset"], "length": 0, "sizes": []})
                    ranges[-1]["length"] += e["length"]
                    ranges[-1]["sizes"].append(e["length"])
                if ranges:
                    yield pa.RecordBatch.from_pylist(ranges)

    def fetch(batches):
        kind = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()),
                          ("payload_bytes", pa.int64()), ("payload_digest", pa.string())] + [("payload", pa.binary())] * payloads)
        for batch in batches:
            for row in batch.to_pylist():
                store, path = file_at(row["uri"])
                with store.open_input_file(path) as file:
                    raw, at, out = file.read_at(row["length"], row["offset"]), 0, []
                for size in row["sizes"]:
                    out.append(parse(gzip.decompress(raw[at:at + size])))
                    at += size
                yield pa.RecordBatch.from_pylist(out, kind)

    ranges = archives.select("uri", "size").mapInArrow(locate, "uri string, offset long, length long, sizes array<long>")
    columns = "page_id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string"
    read = ranges.repartition(F.col("uri"), F.col("offset")).mapInArrow(fetch, columns + ", payload binary" * payloads)
    return read.withColumn("page_id", F.col("page_id").cast(page_id)).withColumn("refers_to", F.col("refers_to").cast(page_id))
