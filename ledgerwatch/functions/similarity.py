"""Text keys and similarities for duplicate-registration linkage.

Token handling (split on white space, stop-word removal, token sort) and the one-typo date test are built-in
array/string expressions.  The character-level similarity 2*LCS/(len_a+len_b) has no built-in form; it runs as a
vectorised (Arrow-batched) pandas UDF with a bit-parallel LCS, over many pairs at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EDGE_PUNCT = r"^[,.]+|[,.]+$"


def tokens(col: Column) -> Column:
    """White-space separated tokens, empty ones dropped."""
    return F.filter(F.split(col, r"\s+"), lambda t: t != "")


def drop_stopwords(toks: Column, stopwords: list[str]) -> Column:
    """Tokens whose form stripped of leading/trailing ',' and '.' is not a stop-word."""
    stop = F.array(*[F.lit(w) for w in stopwords])
    return F.filter(toks, lambda t: ~F.array_contains(stop, F.regexp_replace(t, _EDGE_PUNCT, "")))


def name_initials(full_name: Column, stopwords: list[str]) -> Column:
    """Blocking key: first letters of the lower-cased name tokens that are not stop-words, after removing every
    character outside a-z from each token; NULL when nothing is left."""
    kept = drop_stopwords(tokens(F.lower(full_name)), stopwords)
    letters = F.filter(F.transform(kept, lambda t: F.regexp_replace(t, "[^a-z]", "")), lambda t: t != "")
    key = F.array_join(F.transform(letters, lambda t: F.substring(t, 1, 1)), "")
    return F.when(key != "", key)


def prepare_text(col: Column, stopwords: list[str]) -> Column:
    """Scoring text: lower-case tokens without stop-words joined by one space; the original text when nothing is
    left; a NULL value reads as 'none'."""
    raw = F.coalesce(col, F.lit("none"))
    kept = drop_stopwords(tokens(F.lower(raw)), stopwords)
    return F.when(F.size(kept) > 0, F.array_join(kept, " ")).otherwise(raw)


def token_sort(col: Column) -> Column:
    """Tokens sorted by code point and joined with one space."""
    return F.array_join(F.array_sort(tokens(col)), " ")


def within_one_typo(a: Column, b: Column) -> Column:
    """Both present, equal length and optimal-string-alignment distance at most 1: equal, one substitution, or
    one swap of adjacent characters."""
    same_len = a.isNotNull() & b.isNotNull() & (F.length(a) == F.length(b))
    edits = F.levenshtein(a, b, 2)  # a swap counts as two
    swap = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: (F.length(a) >= 2)
        & (F.substring(a, F.lit(1), i - 1) == F.substring(b, F.lit(1), i - 1))
        & (F.substring(a, i, F.lit(1)) == F.substring(b, i + 1, F.lit(1)))
        & (F.substring(a, i + 1, F.lit(1)) == F.substring(b, i, F.lit(1)))
        & (F.substring(a, i + 2, F.lit(1 << 20)) == F.substring(b, i + 2, F.lit(1 << 20))),
    )
    return same_len & F.when(edits == 2, swap).otherwise(edits >= 0)


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of two strings (bit-parallel, O(len(a)*len(b)/wordsize))."""
    if not a or not b:
        return 0
    if len(a) < len(b):
        a, b = b, a
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - v.bit_count()


def indel_ratio(a: str, b: str) -> float:
    """2*LCS/(len_a+len_b); 1.0 when both are empty."""
    total = len(a) + len(b)
    if total == 0:
        return 1.0
    return 2.0 * lcs_length(a, b) / total


#: Pairs compared together, and the longest text that is compared so.
PAIRS_PER_STEP, LONGEST = 2_000, 64


def _codes(texts: np.ndarray, sizes: np.ndarray, rest: int) -> np.ndarray:
    """The characters of each text as a row of numbers, filled up with `rest`."""
    width = max(8, -(-int(sizes.max()) // 8) * 8)
    codes = texts.astype(f"U{width}").view(np.uint32).reshape(len(texts), width)
    return np.where(np.arange(width) < sizes[:, None], codes, np.uint32(rest))


def _common(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """`lcs_length` of every pair of texts with at most `LONGEST` characters: a bit for each character of `a`."""
    a, b = _codes(a, size_a, 0xFFFFFFFE), _codes(b, size_b, 0xFFFFFFFF)
    left = np.full(len(a), ~np.uint64(0))
    bits = np.zeros((len(a), 8), np.uint8)
    for at in range(int(size_b.max())):
        bits[:, :a.shape[1] // 8] = np.packbits(a == b[:, at:at + 1], axis=1, bitorder="little")
        same = left & bits.view("<u8")[:, 0]
        left = (left + same) | (left - same)
    return np.bitwise_count(~left & ((np.uint64(1) << size_a.astype(np.uint64)) - np.uint64(1))).astype(np.int64)


def indel_ratios(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """`indel_ratio` of every pair of two arrays of texts."""
    size_a, size_b = (np.fromiter(map(len, texts), np.int64, len(texts)) for texts in (a, b))
    common = np.zeros(len(a), np.int64)
    short = (size_a <= LONGEST) & (size_b <= LONGEST)
    where = np.flatnonzero(short)
    for at in (where[i:i + PAIRS_PER_STEP] for i in range(0, len(where), PAIRS_PER_STEP)):
        common[at] = _common(a[at], b[at], size_a[at], size_b[at])
    for i in np.flatnonzero(~short):
        common[i] = lcs_length(a[i], b[i])
    total = size_a + size_b
    return np.where(total > 0, 2.0 * common / np.maximum(total, 1), 1.0)


#: What `letters` looks for: each has a bit, and a to z another one for a second time.
_MARKS = "abcdefghijklmnopqrstuvwxyz0123456789"


@F.pandas_udf(T.LongType())
def _letter_bits(texts: pd.Series) -> pd.Series:
    known = ["" if t is None else t for t in texts]
    place = np.full(128, len(_MARKS))
    place[[ord(c) for c in _MARKS]] = np.arange(len(_MARKS))
    codes = np.frombuffer("".join(known).encode("utf-32-le", "surrogatepass"), "<u4")
    row = np.repeat(np.arange(len(known)), [len(t) for t in known])
    width = len(_MARKS) + 1
    counts = np.bincount(row * width + place[np.where(codes < 128, codes, 0)], minlength=len(known) * width).reshape(-1, width)
    bit = np.int64(1) << np.arange(62, dtype=np.int64)
    return pd.Series((counts[:, :36] > 0) @ bit[:36] + (counts[:, :26] > 1) @ bit[36:])


def letters(text: str) -> Column:
    """Which letters and digits a text column holds, and which letters more than once, as the bits of a long.

    All marks are counted at once, a batch of texts at a time.  Spelt out as SQL they make a method too long for the JVM to compile.
    """
    return _letter_bits(F.col(text))


def most_similar(a: str, b: str, letters_a: str, letters_b: str) -> Column:
    """An upper bound of `indel_ratio`: letters that only one text holds are in no common subsequence."""
    size = F.length(a) + F.length(b)
    common = F.least(*[F.length(t) - F.bit_count(F.col(own).bitwiseAND(F.bitwise_not(other)))
                       for t, own, other in ((a, letters_a, letters_b), (b, letters_b, letters_a))])
    return F.when(size > 0, 2 * common / size).otherwise(1.0)


@F.pandas_udf(T.DoubleType())
def indel_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """Vectorised entry point of `indel_ratio` over two string columns (Arrow batches)."""
    return pd.Series(indel_ratios(a.to_numpy(object), b.to_numpy(object)))
