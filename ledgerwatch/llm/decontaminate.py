"""Benchmark decontamination by the q-gram lemma: find benchmark passages in documents, also with small edits.

Texts are compared as lowered words with one space between them.  An item of m characters may differ by a budget of k
edits, one per 2 Q characters.  An edit destroys at most Q of the character q-grams that a passage shares with the item, and
the others lie on diagonals at most k apart.  So hits are counted per item in overlapping diagonal bands, and bands that reach
the bound are verified by banded alignment.

Wording that many items share, such as a common opening, would give a hit for every one of them.  So an item is looked for by
its rarer q-grams, as long as enough of them remain, and its bound counts only these.  Items of fewer than SHORT characters
have to stand in a text exactly, as whole words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import ascii_lower, flat_utf8, slices
from ledgerwatch.llm.words import BYTES, MIX, STEP, VISIBLE, mix, run_hashes, runs

Q = 8
SHORT = 48
#: A q-gram that stands in more places of the benchmark is common.
COMMON = 16
#: Pairs of a hit and an item, or of an item and a passage, that are held at once.
PAIRS = 1 << 20
#: Benchmark text that one pass over the documents looks for; a larger benchmark takes several passes.
BLOCK_CHARS = 4 << 20
FILTER_BITS = 24
IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in BYTES])


def plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes, Latin-1 letters lowered, with every stretch of other characters turned into one space, and the texts' offsets."""
    data, offsets = flat_utf8(texts)
    if not len(data):
        return data, offsets
    word = IS_WORD[data]
    keep = word | np.append(True, word[:-1])
    low = ascii_lower(data)
    accented = np.append(False, (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97))
    out = np.where(word, low + 32 * accented, 32)[keep].astype(np.uint8)
    return out, np.append(0, np.cumsum(keep))[offsets]


def grams(data: np.ndarray) -> np.ndarray:
    """The Q = 8 bytes from each position on, as one number."""
    padded = np.append(data, np.zeros(2 * Q, np.uint8))
    out = np.empty(len(padded) - Q, np.uint64)
    for shift in range(Q):
        part = padded[shift:]
        part = part[:len(part) // Q * Q].view("<u8")
        out[shift::Q] = part[:len(out[shift::Q])]
    return out[:len(data)]


def slot(gram: np.ndarray) -> np.ndarray:
    return (gram * MIX) >> np.uint64(64 - FILTER_BITS)


class Passages:
    """The q-grams of a block of benchmark items, with where they stand, and the short items' words."""

    def __init__(self, texts: list[str | None]):
        data, offsets = plain(pa.array(texts, pa.string()))
        self.items = [data[a:b].tobytes().strip() for a, b in zip(offsets, offsets[1:])]
        size = np.array([len(x) for x in self.items], np.int64)
        self.edits = np.maximum((size - Q) // (2 * Q), 0)
        use = np.flatnonzero(size >= SHORT)
        long = [np.frombuffer(self.items[i], np.uint8) for i in use]
        n = size[use] - Q + 1
        gram = np.concatenate([np.empty(0, np.uint64), *[grams(x)[:k] for x, k in zip(long, n)]])
        item = np.repeat(use, n)
        at = np.arange(len(gram)) - np.repeat(np.cumsum(n) - n, n)
        _, which, places = np.unique(gram, return_inverse=True, return_counts=True)
        places = places[which] if len(gram) else places
        # an item keeps its rarer q-grams, and at least half of those that its edits may leave
        order = np.lexsort((places, item))
        rank = np.empty(len(gram), np.int64)
        rank[order] = np.arange(len(gram)) - np.repeat(np.cumsum(n) - n, n)
        lost = Q * self.edits[item]
        kept = (places <= COMMON) | (rank < lost + (np.repeat(n, n) - lost + 1) // 2)
        self.bound = np.bincount(item[kept], minlength=len(size)) - Q * self.edits
        order = np.flatnonzero(kept)[np.argsort(gram[kept], kind="stable")]
        self.gram, self.item, self.at = gram[order], item[order], at[order]
        # a passage covers so many windows of the shortest item's length, one of which has its share of the hits
        self.window = int(size[use].min(initial=1 << 30))
        self.dense = int(min((-(-self.bound[i] // -(-(size[i] + self.edits[i]) // self.window)) for i in use), default=1))
        self.reach = int(size.max(initial=0) * 1.1) + 1
        self.short: dict[int, dict[int, list[int]]] = {}
        for i in np.flatnonzero((size > 0) & (size < SHORT)):
            words = _words(np.frombuffer(self.items[i], np.uint8))[2]
            self.short.setdefault(len(words), {}).setdefault(int(_phrases(words, len(words))[0]), []).append(int(i))

    def seen(self) -> np.ndarray:
        table = np.zeros(1 << FILTER_BITS, bool)
        table[slot(self.gram)] = True
        return table

    def find(self, data: np.ndarray, offsets: np.ndarray, seen: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(text, item, edits, start) of every item found in a text, at its best place there."""
        best: dict[tuple[int, int], tuple[int, int]] = {}
        if len(data) and self.short:
            self._find_short(data, offsets, best)
        if len(data) and len(self.gram):
            gram = grams(data)
            hit = np.flatnonzero(seen[slot(gram)])
            first = np.searchsorted(self.gram, gram[hit])
            real = self.gram[np.minimum(first, len(self.gram) - 1)] == gram[hit]
            hit, first = hit[real], first[real]
            # keep hits that lie in some window with enough hits: windows that start or end at a dense one's hit
            many = np.searchsorted(hit, hit + self.window) - np.arange(len(hit)) >= self.dense
            cover = np.zeros(len(hit) + 1, np.int64)
            np.add.at(cover, np.flatnonzero(many), 1)
            np.add.at(cover, np.searchsorted(hit, hit[many] + self.window), -1)
            core = hit[np.cumsum(cover[:-1]) > 0]
            if len(core):
                # a passage reaches beyond its dense window by its own length at most
                after = np.searchsorted(core, hit)
                gap = np.minimum(np.where(after < len(core), core[np.minimum(after, len(core) - 1)] - hit, self.reach + 1),
                                 np.where(after > 0, hit - core[np.maximum(after - 1, 0)], self.reach + 1))
                near = gap <= self.reach
                self._find_long(data, offsets, hit[near], first[near], gram, best)
        return [(t, i, *found) for (t, i), found in best.items()]

    def _find_short(self, data: np.ndarray, offsets: np.ndarray, best: dict) -> None:
        starts, _, words = _words(data, offsets)
        text = np.searchsorted(offsets, starts, side="right") - 1
        for n, items in self.short.items():
            if n <= len(words):
                phrase = _phrases(words, n)
                known = np.sort(np.fromiter(items, np.uint64, len(items)))
                place = np.minimum(np.searchsorted(known, phrase), len(known) - 1)
                for k in np.flatnonzero((known[place] == phrase) & (text[:len(phrase)] == text[n - 1:])).tolist():
                    for i in items[int(phrase[k])]:
                        best.setdefault((int(text[k]), i), (0, int(starts[k] - offsets[text[k]])))

    def _find_long(self, data, offsets, hit, first, gram, best: dict) -> None:
        """Go through the hits in stretches that give about PAIRS pairs with items; stretches overlap by a passage."""
        places = np.searchsorted(self.gram, gram[hit], side="right") - first
        total, begin = np.cumsum(places), 0
        while begin < len(hit):
            so_far = total[begin - 1] if begin else 0
            end = max(int(np.searchsorted(total, so_far + PAIRS)), begin + 1)
            end = min(int(np.searchsorted(hit, hit[min(end, len(hit) - 1)] + self.reach)), len(hit)) if end < len(hit) else end
            self._bands(data, offsets, hit[begin:end], first[begin:end], places[begin:end], best)
            if end == len(hit):
                break
            begin = max(int(np.searchsorted(hit, hit[end - 1] - self.reach)), begin + 1)

    def _bands(self, data, offsets, hit, first, places, best: dict) -> None:
        entry = np.repeat(first, places) + np.arange(int(places.sum())) - np.repeat(np.cumsum(places) - places, places)
        at, item = np.repeat(hit, places), self.item[entry]
        text = np.searchsorted(offsets, at, side="right") - 1
        diagonal = at - self.at[entry] + len(data)  # positive
        band = diagonal // np.maximum(self.edits[item], 1)
        # bands overlap: each hit counts in its own band and in the one below, so any k diagonals share a band
        key = np.stack([np.tile(item, 2), np.tile(text, 2), np.append(band, band - 1)])
        order = np.lexsort(key[::-1])
        key = key[:, order]
        edge = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0)))
        count = np.diff(np.append(edge, key.shape[1]))
        item, text, band = key[:, edge[count >= self.bound[key[0][edge]]]]
        cuts = np.flatnonzero(np.append(True, item[1:] != item[:-1])) if len(item) else np.empty(0, np.int64)
        for a, b in zip(cuts, np.append(cuts[1:], len(item))):
            i = int(item[a])
            own, k = np.frombuffer(self.items[i], np.uint8), int(self.edits[i])
            start = band[a:b] * max(k, 1) - len(data) - k
            size = len(own) + 4 * k + 2
            for c in range(0, b - a, max(PAIRS // size, 1)):
                part = slice(c, min(c + max(PAIRS // size, 1), b - a))
                low, high = offsets[text[a:b][part]], offsets[text[a:b][part] + 1]
                place = start[part, None] + np.arange(size)
                inside = (place >= low[:, None]) & (place < high[:, None])
                edits = align(own, np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0), k)
                for r in np.flatnonzero(edits <= k).tolist():
                    found = int(edits[r]), int(max(start[part][r] - low[r], 0))
                    t = int(text[a:b][part][r])
                    best[t, i] = min(best.get((t, i), found), found)


def _words(data: np.ndarray, offsets: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word."""
    starts, ends = runs(data, np.array([0, len(data)]) if offsets is None else offsets, VISIBLE)
    return starts, ends, run_hashes(data, starts, ends)


def _phrases(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every `n` words in a row."""
    out = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        out = mix(out * STEP + words[k:len(words) - n + 1 + k])
    return out


def align(item: np.ndarray, stretches: np.ndarray, most: int) -> np.ndarray:
    """Fewest edits that turn `item` into some part of each row of `stretches`, or more than `most`.

    Rows are little longer than the item, and that slack is the band.  Zeros stand for nothing and match no character.
    """
    n, length = stretches.shape
    width = max(length - len(item), 0) + 2 * most + 1
    padded = np.zeros((n, length + 2 * most + width), np.uint8)
    padded[:, most:most + length] = stretches
    step = np.arange(width, dtype=np.int16)
    out, rows = np.full(n, most + 1), np.arange(n)
    row = np.zeros((n, width), np.int16)  # row[d]: the item's first r characters against a part that ends at r + d - most
    for r, character in enumerate(item):
        change = row + (padded[:, r:r + width] != character)
        row[:, :-1] = row[:, 1:] + 1
        row[:, -1] = most + 1
        row = np.minimum.accumulate(np.minimum(row, change) - step, axis=1) + step
        if r % 16 == 15:
            near = row.min(axis=1) <= most
            if not near.all():
                row, padded, rows = row[near], padded[near], rows[near]
            if not len(rows):
                return out
    out[rows] = np.minimum(row.min(axis=1), most + 1)
    return out


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id and edits of every benchmark item found in a document's whole text, at its best place there.

    Case, punctuation and white space don't matter.  Null or empty texts match nothing, nor do items without a letter or
    digit.  Repeated rows, on either side, each give their own matches; other columns are ignored.
    """
    items = benchmark.select("item_id", "text").where(F.col("text").isNotNull())
    chars = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = chars // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        part = _matches(docs, benchmark, rows)
        found = part if found is None else found.union(part)
    return found


def _matches(docs: DataFrame, benchmark: DataFrame, rows: pa.Table) -> DataFrame:
    passages, ids = Passages(rows["text"].to_pylist()), rows["item_id"].combine_chunks()

    def search(batches):
        seen = passages.seen()
        for batch in slices(batches, "text"):
            found = passages.find(*plain(batch["text"]), seen)
            if found:
                text, item, edits, _ = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(text)), ids.take(pa.array(item)), pa.array(edits, pa.int32())],
                    ["doc_id", "item_id", "edits"])

    kinds = dict(docs.dtypes)["doc_id"], dict(benchmark.dtypes)["item_id"]
    return docs.select("doc_id", "text").mapInArrow(search, "doc_id {}, item_id {}, edits int".format(*kinds))
