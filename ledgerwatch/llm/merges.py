"""Token counts by rank-synchronous merging: all pre-tokens of a batch lie in one ragged array, and in every round each
of them has all occurrences of its lowest-rank pair merged at once.  The symbols that survive are its tokens.

Reads a tokenizers file with byte-pair merges over byte-level symbols.  Gives the library's counts, its special tokens
included where their strings stand in a text.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from ledgerwatch.llm.batches import flat_utf8, slices
from ledgerwatch.llm.tokens import CACHE_PIECES, ENCODED_BYTES, distinct_pieces, known_places

#: The split pattern of byte-level pre-tokenizers that have none of their own.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_RANK = np.int64(1) << 40


def byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if printable, else the next one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def lowered(text: str) -> str:
    """Lower case character by character, without regard to neighbours."""
    return text.lower() if text.isascii() else "".join([c.lower() for c in text])


class MergeCounter:
    """Counts the tokens of texts with the vocabulary and merges of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, steps = spec["model"], spec["pre_tokenizer"]
        steps = steps.get("pretokenizers", [steps])
        own = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        self.split = regex.compile(own[0] if own else BYTE_LEVEL)
        normal = spec["normalizer"] or {"normalizers": []}
        self.normal = normal.get("normalizers", [normal])
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner = np.array([vocab[c] for c in byte_symbols()], np.int64)
        self.last = np.array([vocab[c + suffix] for c in byte_symbols()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.width = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]
        self.known, self.counts = pa.array([], pa.large_string()), np.empty(0, np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.order[at], NO_RANK)

    def merge(self, words: list[bytes]) -> np.ndarray:
        """Number of symbols of each (non-empty) word once no pair is left to merge."""
        size = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(size)
        data = np.frombuffer(b"".join(words), np.uint8)
        symbol = self.inner[data]
        symbol[ends - 1] = self.last[data[ends - 1]]
        word = np.repeat(np.arange(len(words)), size)
        rank = np.append(self.ranks(symbol[:-1], symbol[1:]), NO_RANK) if len(symbol) else symbol
        rank[ends - 1] = NO_RANK
        survivors = np.ones(len(words), np.int64)
        while len(symbol):
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, first)
            length = np.diff(np.append(first, len(word)))
            done = lowest == NO_RANK
            if done.any():
                survivors[word[first[done]]] = length[done]
                going = np.repeat(~done, length)
                symbol, word, rank = symbol[going], word[going], rank[going]
                lowest, length = lowest[~done], length[~done]
                if not len(symbol):
                    break
            hit = np.flatnonzero(rank == np.repeat(lowest, length))
            run = np.append(True, hit[1:] != hit[:-1] + 1)  # of a chain such as aaa, every second pair merges
            start = np.maximum.accumulate(np.where(run, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - start) % 2 == 0]
            symbol[hit] = self.merged[rank[hit]]
            keep = np.ones(len(symbol), bool)
            keep[hit + 1] = False
            at = np.cumsum(keep)[hit] - 1
            symbol, word, rank = symbol[keep], word[keep], rank[keep]
            for i in (at, at[at > 0] - 1):  # the pairs that a merged symbol is now part of
                right = np.minimum(i + 1, len(symbol) - 1)
                same = (word[i] == word[right]) & (right > i)
                rank[i] = np.where(same, self.ranks(symbol[i], symbol[right]), NO_RANK)
        return survivors

    def normalize(self, text: str) -> str:
        for step in self.normal:
            if step["type"] == "NFC":
                text = text if text.isascii() else unicodedata.normalize("NFC", text)
            elif step["type"] == "Replace":
                text = regex.sub(step["pattern"]["Regex"], step["content"], text)
            elif step["type"] == "Lowercase":
                text = lowered(text)
            else:
                raise ValueError(f"normalizer {step['type']} isn't supported")
        return text

    def count_pieces(self, pieces: list[str]) -> np.ndarray:
        total, words, owner = np.zeros(len(pieces), np.int64), [], []
        for i, piece in enumerate(pieces):
            parts = [piece]
            if self.special and "<" in piece:
                parts = self.special.split(piece)
                total[i] = len(parts) - 1
            for part in parts:
                found = self.split.findall(self.normalize(part))
                words += found
                owner += [i] * len(found)
        distinct = {w: k for k, w in enumerate(dict.fromkeys(words))}
        if distinct:
            count = self.merge([w.encode() for w in distinct])
            which = np.fromiter((distinct[w] for w in words), np.int64, len(words))
            total += np.bincount(owner, count[which], minlength=len(pieces)).astype(np.int64)
        return total

    def count(self, texts: pa.Array) -> np.ndarray:
        data, offsets = flat_utf8(texts)
        pieces, starts = distinct_pieces(data, offsets)
        if not len(starts):
            return np.zeros(len(texts), np.int64)
        if len(self.known) > CACHE_PIECES:
            self.known, self.counts = self.known[:0], self.counts[:0]
        at = known_places(pieces.dictionary, self.known)
        new = pieces.dictionary.filter(pa.array(at >= len(self.known)))
        if len(new):
            self.counts = np.append(self.counts, self.count_pieces(new.to_pylist()))
            self.known = pa.concat_arrays([self.known, new])
        total = np.append(0, np.cumsum(self.counts[at[pieces.indices.to_numpy()]]))
        return np.diff(total[np.searchsorted(starts, offsets)])


@lru_cache(maxsize=2)
def counter(path: str) -> MergeCounter:
    """The counter of a tokenizer file, kept for later tasks of the same worker process."""
    return MergeCounter(path)


def token_counts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every whole text; a null text counts as empty, other columns are ignored."""

    def count(batches):
        kept = counter(tokenizer)
        for batch in slices(batches, "text", ENCODED_BYTES):
            size = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], size, pa.array(kept.count(batch["text"]))], ["doc_id", "n_bytes", "n_tokens"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
