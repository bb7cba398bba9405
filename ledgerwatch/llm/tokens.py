"""Token ids of whole texts with a tokenizer file of the tokenizers library, encoding each distinct piece once.

The split patterns of the supported tokenizers start a new token at white space after a visible character and at a
punctuation mark after a letter, and never look back.  So a text may be cut there and its pieces encoded on their own:
the ids are those of the whole text.  Pieces repeat a lot, which makes this several times faster than encoding texts.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerwatch.llm.batches import flat_utf8

CACHE_PIECES = 500_000
#: The library's results take far more memory than the ids, so new pieces are encoded in lots of this size.
PIECES_AT_ONCE = 20_000
#: Texts are encoded in larger slices than other steps need, as each slice is looked up among all known pieces.
ENCODED_BYTES = 4 << 20
BYTES = np.arange(256)
IS_SPACE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))
IS_ALNUM = np.array([chr(b).isalnum() and b < 128 for b in BYTES])
IS_MARK = np.isin(BYTES, list(b".,;:!?*$%&#"))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The tokenizer file `name` in `folder`, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text's start, at ASCII white space after a visible character, and at a mark after
    a letter or digit.

    A character outside ASCII counts as visible only if it can't be white space, and as a letter only if it is one of
    Latin-1, so that a run of white space or of marks is never cut.
    """
    n = len(data)
    if not n:
        return np.empty(0, np.int64)
    cut = np.zeros(n + 1, bool)
    at = np.flatnonzero(IS_SPACE[data] | IS_MARK[data])
    at = at[at > 0]
    mark, last, lead = IS_MARK[data[at]], data[at - 1], data[np.maximum(at - 2, 0)]
    latin = (last >= 128) & (lead == 0xC3) & (last != 0x97) & (last != 0xB7)
    third = data[np.maximum(at - 3, 0)]
    blank = (last >= 128) & (((lead == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((third >= 0xE1) & (third <= 0xE3)))
    cut[at[np.where(mark, IS_ALNUM[last] | latin, (last > 32) & ~blank)]] = True
    cut[offsets] = True
    return np.flatnonzero(cut[:n])


def distinct_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of all texts, dictionary-encoded, and where they start."""
    starts = piece_starts(data, offsets)
    cuts = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(np.ascontiguousarray(data)))
    return pieces.dictionary_encode(), starts


def known_places(pieces: pa.Array, known: pa.Array) -> np.ndarray:
    """Where distinct pieces stand in `known`; new ones get the places after it, in their order."""
    at = pc.index_in(pieces, value_set=known)
    new = at.is_null().to_numpy(zero_copy_only=False)
    return np.where(new, len(known) + np.cumsum(new) - 1, at.fill_null(0).to_numpy())


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, kept for later tasks of the same worker process."""
    return PieceEncoder(path)


class PieceEncoder:
    """Encodes Arrow texts piecewise; `encode` gives the ids of all texts and the offsets between texts.

    The ids of pieces seen lately are kept, up to CACHE_PIECES of them.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.flat, self.sizes = np.empty(0, np.uint32), np.empty(0, np.int64)

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces.  Those that start with white space and end with a letter or digit are encoded as running text
        and told apart by the tokens' offsets, which saves the library's cost per call."""
        joins = [p[0] in " \n\t\r\v\f" and p[-1].isalnum() for p in pieces]
        running = [i for i, j in enumerate(joins) if j]
        alone = [i for i, j in enumerate(joins) if not j]
        ids: list = [None] * len(pieces)
        for i, e in zip(alone, self.tokenizer.encode_batch_fast([pieces[i] for i in alone], add_special_tokens=False)):
            ids[i] = e.ids
        groups = [running[k:k + 500] for k in range(0, len(running), 500)]
        texts = ["".join([pieces[i] for i in g]) for g in groups]
        for g, e in zip(groups, self.tokenizer.encode_batch(texts, add_special_tokens=False)):
            ends = np.cumsum([len(pieces[i]) for i in g])
            own = np.searchsorted(np.fromiter((a for a, _ in e.offsets), np.int64, len(e)), ends)
            all_ids = e.ids
            for i, a, b in zip(g, [0, *own.tolist()], own.tolist()):
                ids[i] = all_ids[a:b]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(ids), np.uint32, int(sizes.sum())))
        self.sizes = np.append(self.sizes, sizes)
        self.known = pa.concat_arrays([self.known, pa.array(pieces, pa.large_string())])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flat_utf8(texts)
        pieces, starts = distinct_pieces(data, offsets)
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
        if len(self.known) > CACHE_PIECES:
            self._forget()
        at = known_places(pieces.dictionary, self.known)
        new = at >= len(self.known)
        if new.any():
            fresh = pieces.dictionary.filter(pa.array(new))
            for k in range(0, len(fresh), PIECES_AT_ONCE):
                self._learn(fresh.slice(k, PIECES_AT_ONCE).to_pylist())
        ids, ends = gather(self.flat, np.cumsum(self.sizes) - self.sizes, self.sizes, at[pieces.indices.to_numpy()])
        return ids, np.append(0, ends)[np.searchsorted(starts, offsets)]


def gather(flat: np.ndarray, start: np.ndarray, size: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs `which` of `flat` one after the other, and where each ends."""
    n = size[which]
    ends = np.cumsum(n)
    at = np.arange(int(ends[-1]) if len(ends) else 0, dtype=np.int64)
    at += np.repeat(start[which] - (ends - n), n)
    return flat[at], ends
