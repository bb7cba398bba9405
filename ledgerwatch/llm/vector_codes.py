"""Compression of embedding vectors to short codes, with candidates remembered per grid cell.

A vector's components become whole numbers, and the vector is cut into PARTS equal parts.  Each part position has a codebook
of ENTRIES parts, and a vector's code names the nearest entry of each part.  Codebooks start as the first vectors and are
refined by alternating assignment and averaging.

Most entries can't be nearest anywhere near a given part.  So each part is looked up by the cell of a coarse grid it lies in:
an entry is no candidate of a cell if another one, that nearest to the middle of the cell's box, is closer everywhere in the
box.  Candidates are worked out once per cell and kept, and only they are measured exactly.  All arithmetic is
in whole numbers, so the codes don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import staged, with_group
from ledgerwatch.llm.words import STEP, mix

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
#: Side of a grid cell, in scaled units.
CELL = 768
#: Cells that a task remembers per part position.
MOST_CELLS = 1 << 16
#: Larger scaled components could overflow a squared distance.
LARGEST = 1 << 28


def whole_numbers(vectors: pa.Array) -> tuple[np.ndarray, list[bytes | None]]:
    """Which vectors are whole (not null, all components there and finite), and those as 32-bit integers floor(SCALE * x).

    A vector that has no code, as its length isn't a multiple of PARTS or a component is too large, gives None.
    """
    size = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = vectors.flatten().cast(pa.float64())
    values = pc.fill_null(flat, float("nan")).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size)
    finite = np.append(0, np.cumsum(np.isfinite(values)))
    keep = vectors.is_valid().to_numpy(zero_copy_only=False) & (finite[ends] - finite[ends - size] == size)
    scaled = np.floor(np.nan_to_num(values, nan=0.0, posinf=0.0, neginf=0.0) * SCALE)
    large = np.append(0, np.cumsum(np.abs(scaled) > LARGEST))
    coded = (size > 0) & (size % PARTS == 0) & (large[ends] == large[ends - size])
    ints = np.clip(scaled, -LARGEST, LARGEST).astype("<i4")
    return keep, [ints[b - n:b].tobytes() if c else None for b, n, c in zip(ends[keep], size[keep], coded[keep])]


class Cells:
    """Nearest entries of one codebook, looked up by grid cell."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.cells = np.empty((0, self.entries.shape[1]), np.int64)
        self.masks = np.empty((0, len(self.entries)), bool)

    def candidates(self, cells: np.ndarray) -> np.ndarray:
        """For every cell and entry, whether it can be nearest to some point of the cell's box."""
        low, high = cells * CELL, cells * CELL + CELL - 1
        middle = ((low + high)[:, None] - 2 * self.entries) ** 2
        rival = self.entries[middle.sum(axis=2).argmin(axis=1)]
        # how much farther an entry is than the rival changes evenly along each axis, so it is least at one of the ends
        ahead = [(x[:, None] - self.entries) ** 2 - ((x - rival) ** 2)[:, None] for x in (low, high)]
        return np.minimum(*ahead).sum(axis=2) <= 0

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the lower one of equals, and its squared distance."""
        cells = parts // CELL
        key = np.zeros(len(parts), np.uint64)
        for column in cells.T:
            key = mix(key * STEP + column.astype(np.uint64))
        distinct, first, which = np.unique(key, return_index=True, return_inverse=True)
        at = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        known = self.keys[at] == distinct if len(self.keys) else np.zeros(len(distinct), bool)
        if not known.all():
            if len(self.keys) > MOST_CELLS:
                self._forget()
                known[:] = False
            new = first[~known]
            keys = np.append(self.keys, distinct[~known])
            order = np.argsort(keys)
            self.keys = keys[order]
            self.cells = np.concatenate([self.cells, cells[new]])[order]
            self.masks = np.concatenate([self.masks, self.candidates(cells[new])])[order]
            at = np.searchsorted(self.keys, distinct)
        at = at[which]
        mask = self.masks[at]
        mask[(self.cells[at] != cells).any(axis=1)] = True  # another cell with the same key
        best, code = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
        for k, entry in enumerate(self.entries):
            rows = np.flatnonzero(mask[:, k])
            distance = ((parts[rows] - entry) ** 2).sum(axis=1)
            closer = distance < best[rows]
            best[rows[closer]], code[rows[closer]] = distance[closer], k
        return code, best


def _parts(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a vector of PARTS * width integers, and these vectors cut into parts."""
    usable = pc.fill_null(pc.equal(pc.binary_length(column), 4 * PARTS * width), False)
    rows = np.flatnonzero(usable.to_numpy(zero_copy_only=False))
    data = b"".join(column.take(pa.array(rows)).to_pylist())
    return rows, np.frombuffer(data, "<i4").astype(np.int64).reshape(len(rows), PARTS, width)


def refined(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks whose entries are the floored averages of the parts nearest to them; unused entries stay."""
    width = codebooks.shape[2]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Cells(entries) for entries in codebooks]
        total = np.zeros((PARTS, ENTRIES, width + 1), np.int64)  # sums, and last the number of parts
        for batch in batches:
            _, parts = _parts(batch["ints"], width)
            for p, book in enumerate(books):
                code, _ = book.nearest(parts[:, p])
                for k in np.unique(code):
                    own = parts[code == k, p]
                    total[p, k, :width] += own.sum(axis=0)
                    total[p, k, width] += len(own)
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "total"])

    sums = vectors.select("ints").mapInArrow(add, "place long, total long").groupBy("place").agg(F.sum("total")).toArrow()
    total = np.zeros(PARTS * ENTRIES * (width + 1), np.int64)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    total = total.reshape(PARTS, ENTRIES, width + 1)[:, :codebooks.shape[1]]
    count = total[:, :, width:]
    return np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), codebooks)


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all entries' components in decimal, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, code and error of every whole vector of vec_id, embedding and label, and the codebooks.

    Vectors that are null or hold a null or non-finite component are left out.  Codebooks start as the vectors with the
    smallest ids, fewer than ENTRIES where there are fewer.  `code` has two hexadecimal digits per part, and `error` is the
    sum of squared distances to the entries.  A vector whose length differs from the first one's or isn't a multiple of PARTS,
    or with a component beyond 65536, keeps its row with a null code and error.  Repeated ids are coded row by row, a null id
    too, though it starts no entry.
    """

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, ints = whole_numbers(batch["embedding"])
            rows = batch.filter(pa.array(keep))
            yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["label"], pa.array(ints, pa.binary())], ["vec_id", "label", "ints"])

    kinds = dict(vectors.dtypes)
    own = f"vec_id {kinds['vec_id']}, label {kinds['label']}"
    whole = staged(vectors.select("vec_id", "label", "embedding").mapInArrow(scale, f"{own}, ints binary"), "vectors")
    usable = whole.where("ints IS NOT NULL AND vec_id IS NOT NULL").orderBy("vec_id", "ints")
    first = usable.select(F.length("ints").alias("size")).first()
    width = first.size // (4 * PARTS) if first else 1
    begin = usable.where(F.length("ints") == 4 * PARTS * width).select("ints").limit(ENTRIES).toArrow()["ints"].combine_chunks()
    codebooks = np.ascontiguousarray(_parts(begin, width)[1].transpose(1, 0, 2))
    for _ in range(ROUNDS if len(begin) else 0):
        codebooks = refined(whole, codebooks)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Cells(entries) for entries in codebooks]
        for batch in batches:
            rows, parts = _parts(batch["ints"], width)
            codes, errors = np.full(batch.num_rows, None, object), np.full(batch.num_rows, None, object)
            if len(rows):
                found = [book.nearest(parts[:, p]) for p, book in enumerate(books)]
                digits = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
                codes[rows] = [row.tobytes().hex() for row in digits]
                errors[rows] = sum(error for _, error in found)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], pa.array(codes, pa.string()), pa.array(errors, pa.int64())],
                                             ["vec_id", "label", "code", "error"])

    return whole.mapInArrow(name, f"{own}, code string, error long"), codebooks


def with_label_errors(coded: DataFrame) -> DataFrame:
    """Add label_error: the sum of `error` over all rows with the same label, those without a label together."""
    key = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    return with_group(coded.withColumn("_label", key), "_label", "vec_id", "label_error", F.sum("error"), F.sum).drop("_label")
