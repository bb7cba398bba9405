"""Quality classifier: n-gram indicators scaled by Naive Bayes log-count ratios, under a linear hinge-loss model.

Features are hashed indicators of single words or marks and of neighbouring pairs; a word that repeats the one before it
counts as a sign of its own.  Log-count ratios and the linear model, which is fitted by dual coordinate descent, come from about
MOST_TEXTS labelled texts at most.  They are chosen by a hash of their ids before any text is read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.batches import ascii_lower, flat_utf8, part_of, slices, staged
from ledgerwatch.llm.words import STEP, WORD_OR_MARK, mix, run_hashes, runs

#: Bits of a feature's number: weights and counts have 2^FEATURE_BITS entries.
FEATURE_BITS = 18
MOST_TEXTS = 8000
SMOOTHING = 1.0
COST = 1.0
PASSES = 15
#: Steepness of the logistic curve that turns margins into scores.
STEEPNESS = 4.0
REPEATED = np.uint64(1)


def indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) of every distinct n-gram of each text, in text order."""
    data, offsets = flat_utf8(texts)
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    data = ascii_lower(data)
    starts, ends = runs(data, offsets, WORD_OR_MARK)
    owner = np.searchsorted(offsets, starts, side="right") - 1
    h = run_hashes(data, starts, ends)
    near = owner[1:] == owner[:-1]
    again = np.append(False, near & (h[1:] == h[:-1])) if len(h) else np.empty(0, bool)
    h = np.where(again, REPEATED, h)
    pair = mix(h[:-1] * STEP + h[1:])[near]
    feature = np.append(mix(h), pair) >> np.uint64(64 - FEATURE_BITS)
    key = np.append(owner, owner[:-1][near]).astype(np.int64) << FEATURE_BITS | feature.astype(np.int64)
    key = np.unique(key)
    return key >> FEATURE_BITS, key & ((1 << FEATURE_BITS) - 1)


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """log of each feature's smoothed share among texts labelled 1 over its share among texts labelled 0."""

    def count(batches):
        total = np.zeros((2, 1 << FEATURE_BITS), np.int64)
        for batch in slices(batches, "text"):
            text, feature = indicators(batch["text"])
            label = batch["label"].to_numpy()[text]
            for k in (0, 1):
                total[k] += np.bincount(feature[label == k], minlength=1 << FEATURE_BITS)
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[:, seen])], ["feature", "n0", "n1"])

    rows = labelled.mapInArrow(count, "feature long, n0 long, n1 long").groupBy("feature").agg(F.sum("n0"), F.sum("n1"))
    table = rows.toArrow()  # at most 2^FEATURE_BITS rows
    count = np.full((2, 1 << FEATURE_BITS), SMOOTHING)
    count[:, table[0].to_numpy()] += np.stack([table[1].to_numpy(), table[2].to_numpy()])
    share = count / count.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def descend(rows: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model, by dual coordinate descent over unit rows (features, values)."""
    sign = np.where(label > 0, 1.0, -1.0)
    n1 = max(int((sign > 0).sum()), 1)
    cost = np.where(sign > 0, COST * len(sign) / (2 * n1), COST * len(sign) / (2 * max(len(sign) - n1, 1)))
    w, bias, dual = np.zeros(1 << FEATURE_BITS), 0.0, np.zeros(len(sign))
    order = np.random.default_rng(seed)
    for _ in range(PASSES):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            slope = sign[i] * (x @ w[at] + bias) - 1
            new = min(max(dual[i] - slope / 2, 0.0), cost[i])  # a unit row and its bias term have squared norm 2
            if new != dual[i]:
                step = (new - dual[i]) * sign[i]
                w[at] += step * x
                bias += step
                dual[i] = new
    return w, bias


def fit(labelled: DataFrame, most: int = MOST_TEXTS) -> tuple[np.ndarray, np.ndarray, float]:
    """(log-count ratios, weights, bias) from rows of doc_id, text and label (0 or 1).

    Without rows of both labels every weight is 0 and the bias is that of the only label, so all texts score alike.
    """
    labelled = staged(labelled.select("doc_id", "text", F.col("label").cast("int")).where(F.col("label").isin(0, 1)), "labelled")
    n, positive = labelled.agg(F.count(F.lit(1)), F.sum("label")).first()
    zero = np.zeros(1 << FEATURE_BITS)
    if not n or positive in (0, n):
        return zero, zero, float(bool(n) and (1 if positive else -1))
    ratio = log_count_ratios(labelled)
    share = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 30)) < int(min(1.0, most / n) * (1 << 30))

    def learn(batches):
        rows, label = [], []
        for batch in slices(batches, "text"):
            text, feature = indicators(batch["text"])
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1))
            for a, b in zip(ends, ends[1:]):
                x = ratio[feature[a:b]]
                rows.append((feature[a:b].astype(np.int32), (x / max(np.linalg.norm(x), 1e-12)).astype(np.float32)))
            label.append(batch["label"].to_numpy())
        if rows:
            w, bias = descend(rows, np.concatenate(label))
            yield pa.RecordBatch.from_arrays([pa.array([w.tobytes()]), pa.array([bias])], ["weights", "bias"])

    # one task fits the model, on `most` texts or so at any size of the table
    chosen = labelled.where(share).repartition(1).sortWithinPartitions("doc_id", "text")
    found = chosen.mapInArrow(learn, "weights binary, bias double").first()
    return (ratio, np.frombuffer(found.weights), found.bias) if found else (zero, zero, 0.0)


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """Add score (0 to 1, higher: label 1 is likelier) to `docs`; only `text` decides, and a null text counts as empty.

    A text without words or marks gets the score of the bias alone.  An own column named score is replaced.
    """
    ratio, weights, bias = model
    value, square = (ratio * weights).astype(np.float32), (ratio ** 2).astype(np.float32)
    names = [c for c in docs.columns if c.lower() != "score"]

    def rate(batches):
        for batch in slices(batches, "text"):
            text, feature = indicators(batch["text"])
            total, norm = (np.bincount(text, v[feature], minlength=batch.num_rows) for v in (value, square))
            margin = total / np.sqrt(np.maximum(norm, 1e-12)) + bias
            result = 1 / (1 + np.exp(-STEEPNESS * margin))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(result)], [*names, "score"])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(names).schema]
    return docs.select(names).mapInArrow(rate, ", ".join([*fields, "score double"]))


def held_out(doc_id: Column | str) -> Column:
    """One third of all documents, by their id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int = MOST_TEXTS) -> DataFrame:
    """doc_id, text and label of about `most` documents at most whose quality labels may be learnt from.

    Only the chosen ids travel to the documents, so no text is shuffled.
    """
    known = labels.where(~held_out("doc_id") & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").alias("label"))
    chosen = known.where(part_of(F.col("doc_id"), 1 << 30) < int(min(1.0, most / max(known.count(), 1)) * (1 << 30)))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
