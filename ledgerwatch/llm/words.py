"""Words of whole Arrow batches as numpy arrays: where they are, to which text they belong, and their 64-bit hashes."""

from __future__ import annotations

import numpy as np

# Odd multipliers of the word hash and of its final mixing.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = np.uint64(0xD6E8FEB86659FD93)

BYTES = np.arange(256)
SPACE = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))
#: Byte classes: 0 separates, any other value is a kind of run.
VISIBLE = np.where(SPACE, 0, 1).astype(np.uint8)
WORD_OR_MARK = np.where(SPACE, 0, np.where([b >= 128 or chr(b).isalnum() for b in BYTES], 1, 2)).astype(np.uint8)

_POWERS = np.ones(256, np.uint64)
np.multiply.accumulate(np.full(255, STEP, np.uint64), out=_POWERS[1:])


def mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX
    return h ^ (h >> np.uint64(32))


def runs(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each maximal run of bytes of one kind; runs don't cross texts."""
    kind = kinds[data]
    new = np.empty(len(data) + 1, bool)
    new[0] = new[-1] = True
    np.not_equal(kind[1:], kind[:-1], out=new[1:-1])
    new[offsets] = True
    edges = np.flatnonzero(new)
    keep = kind[edges[:-1]] > 0
    return edges[:-1][keep], edges[1:][keep]


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run's bytes; runs must be in ascending order and not overlap."""
    if not len(starts):
        return np.empty(0, np.uint64)
    size = ends - starts
    at = np.arange(int(size.sum()), dtype=np.int64)
    within = at - np.repeat(np.cumsum(size) - size, size)
    values = data[np.repeat(starts, size) + within].astype(np.uint64) + np.uint64(1)
    turn, within = within >> 8, within & 255
    values *= _POWERS[within]
    if turn.any():  # runs of over 256 bytes
        values = np.where(turn > 0, mix(values + turn.astype(np.uint64)), values)
    return mix(np.add.reduceat(values, np.cumsum(size) - size) + size.astype(np.uint64))


def shingles(words: np.ndarray, owner: np.ndarray, n_texts: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of `width` consecutive words per text, and the n_texts + 1 offsets between texts.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.  Hashes of a text are
    in ascending order.
    """
    count = np.bincount(owner, minlength=n_texts)
    first = np.cumsum(count) - count
    made = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    of = np.repeat(np.arange(n_texts), made)
    at = np.repeat(first - (np.cumsum(made) - made), made) + np.arange(int(made.sum()))
    length = np.minimum(count, width)[of]
    h = length.astype(np.uint64)
    for k in range(width):
        use = k < length
        h = np.where(use, mix(h * STEP + words[np.minimum(at + k, max(len(words) - 1, 0))]), h) if len(h) else h
    order = np.lexsort((h, of))
    h, of = h[order], of[order]
    if len(h):
        new = np.append(True, (h[1:] != h[:-1]) | (of[1:] != of[:-1]))
        h, of = h[new], of[new]
    return h, np.searchsorted(of, np.arange(n_texts + 1))


def text_shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """`shingles` of white-space separated words of lowered UTF-8 texts."""
    starts, ends = runs(data, offsets, VISIBLE) if len(data) else (np.empty(0, np.int64),) * 2
    owner = np.searchsorted(offsets, starts, side="right") - 1
    return shingles(run_hashes(data, starts, ends), owner, len(offsets) - 1, width)
