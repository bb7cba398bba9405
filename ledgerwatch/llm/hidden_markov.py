"""A hidden Markov language model: texts scored by exact sequence likelihood.

A text is its lowered words and one end.  Hidden states follow each other by a transition matrix, and each state has its own
distribution over symbols: the SYMBOLS most frequent words, and one symbol for all other words, which then follow their
smoothed frequencies.  So the probabilities of all texts add up to one, with unseen words as one word.

Training counts every word of every training text on Spark.  Then each Baum-Welch round goes over all training texts: tasks run
the forward and backward recursions over windows of WINDOW tokens and add up expected counts, Spark sums them by symbol, and the
next round's model is made from the sums.  Counts are summed in fixed point, so the order of tasks doesn't matter.

Frequent words (LISTED at most) travel with the tasks.  The counts of all others are joined to the texts by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import ascii_lower, flat_utf8, slices, staged
from ledgerwatch.llm.words import VISIBLE, run_hashes, runs

STATES, ROUNDS, WINDOW = 8, 6, 64
SYMBOLS, LISTED = 1 << 15, 1 << 18
#: Windows that one numpy step takes together.
TOGETHER = 2048
#: Expected counts that every state gets for free, spread over the symbols by their overall frequency.
PRIOR = 200.0
FIXED_POINT = 4096
#: The end of a text, among the hashes of words.
END = np.uint64(1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' lowered words, each text followed by END, and the offsets between texts; null counts as empty."""
    data, offsets = flat_utf8(texts)
    data = ascii_lower(data)
    starts, ends = runs(data, offsets, VISIBLE) if len(data) else (np.empty(0, np.int64),) * 2
    last = np.searchsorted(starts, offsets[1:])
    return np.insert(run_hashes(data, starts, ends), last, END), np.append(0, last + np.arange(1, len(last) + 1))


def word_counts(texts: DataFrame) -> DataFrame:
    """word (a 64-bit hash) and n of every distinct token of `text`."""

    def together(words: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        word, which = np.unique(np.concatenate(words), return_inverse=True)
        return word, np.bincount(which, np.concatenate(counts), len(word)).astype(np.int64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, held = [], [], 0
        for batch in slices(batches, "text"):
            word, n = np.unique(tokens(batch["text"])[0], return_counts=True)
            words.append(word)
            counts.append(n)
            held += len(word)
            if held > 1 << 21:
                word, n = together(words, counts)
                words, counts, held = [word], [n], len(word)
                if held > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])
                    words, counts, held = [], [], 0
        if words:
            word, n = together(words, counts)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with their counts and symbols, and totals over all words.  `rest` is the symbol of words without one."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray
    n_tokens: int
    n_words: int

    @property
    def rest(self) -> int:
        return int((self.symbols >= 0).sum())

    @property
    def weights(self) -> np.ndarray:
        """Smoothed count of each symbol: one more than a word's count, and one for unseen words in `rest`."""
        own = np.zeros(self.rest + 1)
        own[self.symbols[self.symbols >= 0]] = self.counts[self.symbols >= 0] + 1
        own[-1] = self.n_tokens + self.n_words + 1 - own.sum()
        return own


def vocabulary(counts: DataFrame) -> Vocabulary:
    """Totals of a table of word counts, and its frequent words: all above the least count that leaves at most LISTED."""
    step = F.floor(8 * F.log2("n"))
    steps = counts.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).orderBy(F.desc("step")).collect()
    total = np.cumsum([r.words for r in steps])
    taken = [r.step for r, t in zip(steps, total) if t <= LISTED]
    top = counts.where(step >= taken[-1]).toArrow() if taken else pa.table({"word": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
    word, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.lexsort((word, -n))
    symbol = np.full(len(word), -1, np.int64)
    symbol[order[:SYMBOLS]] = np.arange(min(SYMBOLS, len(word)))
    order = np.argsort(word)
    return Vocabulary(word[order], n[order], symbol[order], sum(r.n for r in steps), int(total[-1]) if steps else 0)


def encoded(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """Each text as symbols, with sums over its frequent words, and its other words as a list for a join.

    Columns: those of `docs` but text; n_tokens, n_listed; log_listed and log_rest, sums of log10(count + 1) over the listed
    words, and over those of them without a symbol; n_rest; symbols (16-bit numbers); others and times, distinct words that
    aren't listed and how often each stands in the text.
    """
    own = [c for c in docs.columns if c != "text"]
    logs = np.log10(known.counts + 1.0)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            word, offsets = tokens(batch["text"])
            n, of = np.diff(offsets), np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            listed, at = np.zeros(len(word), bool), np.zeros(len(word), np.int64)
            if len(known.words):
                at = np.minimum(np.searchsorted(known.words, word), len(known.words) - 1)
                listed = known.words[at] == word
            symbol = np.where(listed, known.symbols[at], -1) if len(known.words) else np.full(len(word), -1)
            log = np.where(listed, logs[at], 0.0) if len(known.words) else np.zeros(len(word))
            rest = symbol < 0
            symbols = np.where(rest, known.rest, symbol).astype("<u2")
            pair = np.stack([of[~listed].astype(np.uint64), word[~listed]])
            order = np.lexsort(pair[::-1])
            pair = pair[:, order]
            new = np.flatnonzero(np.append(True, (pair[:, 1:] != pair[:, :-1]).any(axis=0))) if pair.shape[1] else np.empty(0, np.int64)
            edges = pa.array(np.searchsorted(pair[0][new], np.arange(batch.num_rows + 1)), pa.int32())
            times = np.diff(np.append(new, pair.shape[1]))
            sums = [np.bincount(of, w, batch.num_rows) for w in (listed, log, log * rest, rest)]
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in own], pa.array(n), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]),
                 pa.array(sums[3].astype(np.int64)), pa.array([symbols[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()),
                 pa.ListArray.from_arrays(edges, pa.array(pair[1][new].view(np.int64))), pa.ListArray.from_arrays(edges, pa.array(times))],
                names=[*own, "n_tokens", "n_listed", "log_listed", "log_rest", "n_rest", "symbols", "others", "times"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(own).schema]
    return docs.select(*own, "text").mapInArrow(encode, ", ".join([
        *fields, "n_tokens long, n_listed long, log_listed double, log_rest double, n_rest long, symbols binary, others array<long>, times array<long>"]))


@dataclass
class Model:
    """Probabilities of the first state, of the state after each state, and of each symbol (row) in each state (column)."""

    start: np.ndarray
    follow: np.ndarray
    emit: np.ndarray
    #: States overall: where windows within a text begin.
    share: np.ndarray

    @staticmethod
    def initial(weights: np.ndarray, states: int = STATES, seed: int = 11) -> Model:
        """States that keep to themselves, with the symbols' frequencies shifted at random."""
        emit = weights[:, None] * np.exp(np.random.default_rng(seed).normal(size=(len(weights), states)))
        follow = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        even = np.full(states, 1 / states)
        return Model(even, follow, emit / emit.sum(axis=0), even)

    @staticmethod
    def counted(start: np.ndarray, follow: np.ndarray, emit: np.ndarray, weights: np.ndarray) -> Model:
        """The model that expected counts speak for; every state leans a little to the overall frequencies."""
        share = emit.sum(axis=0) + 1
        emit = emit + PRIOR * (weights / weights.sum())[:, None]
        follow = follow + 1 / len(start)
        return Model((start + 1) / (start + 1).sum(), follow / follow.sum(axis=1, keepdims=True), emit / emit.sum(axis=0), share / share.sum())

    def log10(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """log10 of each sequence's probability, by the forward recursion, scaled at every step; all sequences side by side."""
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        first, size = offsets[:-1][order], size[order]
        total = np.zeros(len(size))
        running = np.searchsorted(-size, -np.arange(1, int(size.max(initial=0)) + 1), side="right")
        state = np.tile(self.start, (len(size), 1))
        for step, n in enumerate(running.tolist()):
            state = (state[:n] @ self.follow if step else state[:n]) * self.emit[symbols[first[:n] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(size))
        out[order] = total
        return out

    def expected(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, of state pairs and of (symbol, state) over windows of the sequences."""
        pieces = -(-np.diff(offsets) // WINDOW)
        begin = np.repeat(offsets[:-1] - (np.cumsum(pieces) - pieces) * WINDOW, pieces) + np.arange(int(pieces.sum())) * WINDOW
        end = np.minimum(begin + WINDOW, np.repeat(offsets[1:], pieces))
        opens = np.isin(begin, offsets[:-1])
        states = len(self.start)
        start, follow, emit = np.zeros(states), np.zeros((states, states)), np.zeros((len(self.emit) + 1, states))
        table = np.append(self.emit, np.ones((1, states)), axis=0).astype(np.float32)  # last: beyond a window's end
        move = self.follow.astype(np.float32)
        for k in range(0, len(begin), TOGETHER):
            at = begin[k:k + TOGETHER] + np.arange(WINDOW)[:, None]
            inside = at < end[k:k + TOGETHER]
            symbol = np.where(inside, symbols[np.minimum(at, len(symbols) - 1)], len(self.emit))
            seen = table[symbol]
            forward, scale = np.empty_like(seen), np.empty((*symbol.shape, 1), np.float32)
            state = np.where(opens[k:k + TOGETHER, None], self.start, self.share).astype(np.float32)
            for t in range(WINDOW):
                state = (state @ move if t else state) * seen[t]
                scale[t] = state.sum(axis=1, keepdims=True)
                state = forward[t] = state / scale[t]
            after = np.ones_like(state)
            for t in range(WINDOW - 1, 0, -1):
                ahead = seen[t] * after / scale[t]
                forward[t] *= after
                follow += forward[t - 1].T @ (ahead * inside[t][:, None])
                after = ahead @ move.T
            forward[0] *= after
            start += forward[0][opens[k:k + TOGETHER]].sum(axis=0)
            flat = symbol.ravel()
            for s in range(states):
                emit[:, s] += np.bincount(flat, forward[:, :, s].ravel(), len(emit))
        return start, follow * self.follow, emit[:-1]


def joined(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts of a batch, and the offsets between texts."""
    data = batch["symbols"].to_pylist()
    return np.frombuffer(b"".join(data), "<u2").astype(np.int64), np.append(0, np.cumsum([len(d) // 2 for d in data], dtype=np.int64))


def improved(model: Model, texts: DataFrame, weights: np.ndarray) -> Model:
    """One Baum-Welch round over all texts' `symbols`."""
    states = len(model.start)
    names = [f"s{s}" for s in range(states)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 + states + len(model.emit), states))  # first states, state pairs, symbols
        for batch in slices(batches, "symbols"):
            total += np.concatenate([np.atleast_2d(x) for x in model.expected(*joined(batch))])
        total = np.rint(total * FIXED_POINT).astype(np.int64)
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *map(pa.array, np.ascontiguousarray(total[rows].T))], ["place", *names])

    found = texts.select("symbols").mapInArrow(expect, "place long, " + ", ".join(f"{c} long" for c in names))
    sums = found.groupBy("place").agg(*[F.sum(c) for c in names]).toArrow()  # a row per symbol at most
    total = np.zeros((1 + states + len(model.emit), states))
    total[sums[0].to_numpy()] = np.stack([c.to_numpy() for c in sums.columns[1:]], axis=1) / FIXED_POINT
    return Model.counted(total[0], total[1:1 + states], total[1 + states:], weights)


def scored(docs: DataFrame, learn: Column, rounds: int = ROUNDS) -> DataFrame:
    """doc_id, learnt and the log10 probability of every text under the model that the rows with `learn` teach.

    Further columns: n_tokens, n_known (tokens that training texts have), train_tokens, base_score (by smoothed word frequencies alone) and
    score (by the hidden Markov model).  A null text counts as empty, and an empty text is one end.  Every row is a text of its
    own, also where ids repeat; other columns are ignored.  Without training texts all scores are 0.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learnt"))
    counts = staged(word_counts(docs.where("learnt")), "words")
    known = vocabulary(counts)
    texts = staged(encoded(docs.withColumn("row", F.monotonically_increasing_id()), known), "symbols")
    weights = known.weights
    model = Model.initial(weights)
    for _ in range(rounds if known.n_tokens else 0):
        model = improved(model, texts.where("learnt"), weights)
    own = ["doc_id", "learnt"]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "symbols", 4 << 20):
            found = pa.array(model.log10(*joined(batch)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], names=[*batch.schema.names[:-1], "forward"])

    sums = ["n_tokens", "n_listed", "log_listed", "log_rest", "n_rest"]
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in texts.select(*own, "row", *sums).schema]
    forward = texts.select(*own, "row", *sums, "symbols").mapInArrow(follow, ", ".join([*fields, "forward double"]))
    others = texts.select("row", F.explode(F.arrays_zip("others", "times")).alias("o")).select(
        "row", F.col("o.others").alias("word"), F.col("o.times").alias("times"))
    looked_up = others.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(1.0))).alias("log_others"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("n_others"))
    rare = F.coalesce("log_others", F.lit(0.0))
    return forward.join(looked_up, "row", "left").select(
        *own, "n_tokens", (F.col("n_listed") + F.coalesce("n_others", F.lit(0))).alias("n_known"),
        F.lit(known.n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_listed") + rare - F.col("n_tokens") * float(np.log10(known.n_tokens + known.n_words + 1))).alias("base_score"),
        (F.col("forward") + F.col("log_rest") + rare - F.col("n_rest") * float(np.log10(weights[-1]))).alias("score"))
