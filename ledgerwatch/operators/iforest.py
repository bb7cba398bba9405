"""Isolation forest (Liu, Ting and Zhou, 2008) on Spark.

Fitting: every tree sees a subsample of psi = min(256, n) rows.  Rows are assigned to trees by a hash of
(seed, tree, beneficiary_id), so the sample is deterministic and independent of partitioning; only accepted
(row, tree) pairs are exploded (about 2*psi per tree, whatever n is), each tree keeps its psi smallest hashes, and one
`applyInPandas` group grows several trees together.  The model's size is set by the parameters and not by the data, so it is
collected once and broadcast.

Trees are arrays in heap order: the children of slot i are 2i+1 and 2i+2, `feature` is -1 at a leaf, and `value` holds
the threshold of an inner node (rows at or above it go right) or the output of a leaf.

Scoring: `mapInPandas` walks all trees for a whole Arrow batch at once (vectorised numpy), giving the published
score s(x) = 2^(-E[h(x)]/c(psi)); higher means more isolated.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwatch import schemas
from ledgerwatch.functions.ordering import exact_percentile

EULER = 0.5772156649015329
#: Trees that one task call grows; their samples hold about 2 * psi rows each.
TREES_PER_GROUP = 16
#: Rows that walk through all trees together.
ROWS_PER_STEP = 2_000


def average_path(n: float) -> float:
    """c(n): average path length of an unsuccessful search in a binary search tree of n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + EULER) - 2.0 * (n - 1) / n


def tree_slots(psi: int) -> int:
    """Slots of a tree over psi rows, which is as deep as a balanced one would be."""
    return 2 ** (math.ceil(math.log2(max(psi, 2))) + 1) - 1


def grow(x: np.ndarray, tree: np.ndarray, n_trees: int, psi: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """`feature` and `value` of `n_trees` isolation trees, each over its own rows of `x` (at most psi, named by `tree`).

    All trees grow together, one level at a time.
    """
    slots = tree_slots(psi)
    depth = int(math.log2(slots + 1)) - 1
    feature = np.full(n_trees * slots, -1, dtype=np.int8)
    value = np.tile(np.floor(np.log2(np.arange(slots) + 1)), n_trees).astype(np.float32)  # an empty leaf's path is its depth
    path = np.array([average_path(i) for i in range(psi + 1)])
    slot = np.zeros(len(x), dtype=np.int64)
    for level in range(depth + 1):
        if not len(x):
            break
        node, where, size = np.unique(tree * slots + slot, return_inverse=True, return_counts=True)
        order, starts = np.argsort(where, kind="stable"), np.cumsum(size) - size
        low, high = np.minimum.reduceat(x[order], starts), np.maximum.reduceat(x[order], starts)
        split = (high > low).any(axis=1) & (level < depth)
        chosen = np.argmax(rng.random(low.shape) * (high > low), axis=1)
        each = np.arange(len(node))
        cut = rng.uniform(low[each, chosen], high[each, chosen])
        feature[node] = np.where(split, chosen, -1)
        value[node] = np.where(split, cut, level + path[size])
        go = split[where]
        right = x[np.arange(len(x)), chosen[where]] >= value[node][where]
        x, tree, slot = x[go], tree[go], (2 * slot + 1 + right)[go]
    return feature.reshape(n_trees, slots), value.reshape(n_trees, slots)


def leaves(feature: np.ndarray, value: np.ndarray, x: np.ndarray) -> np.ndarray:
    """The leaf output of every (row, tree)."""
    tree, row = np.arange(len(feature)), np.arange(len(x))[:, None]
    at = np.zeros((len(x), len(feature)), dtype=np.int64)
    for _ in range(int(math.log2(feature.shape[1] + 1)) - 1):
        f = feature[tree, at]
        step = 2 * at + 1 + (x[row, f] >= value[tree, at])
        at = np.where(f < 0, at, step)
    return value[tree, at]


def isolation(model: dict, x: np.ndarray) -> np.ndarray:
    """The score of every row of x: 2^(-mean path length / c(psi))."""
    parts = [leaves(model["feature"], model["value"], x[i:i + ROWS_PER_STEP]).mean(axis=1, dtype="float64")
             for i in range(0, len(x), ROWS_PER_STEP)]
    return np.power(2.0, -np.concatenate([np.empty(0), *parts]) / model["scale"])


def sample_for_trees(features: DataFrame, n_trees: int, psi: int, seed: int, n_rows: int) -> DataFrame:
    """(tree_id, _u, row) for rows accepted into each tree's candidate sample by hash (about 2*psi per tree)."""
    rate = min(1.0, 2.0 * psi / max(n_rows, 1) + 16.0 / max(n_rows, 1))
    scale = float(1 << 53)

    def u(t):
        return F.xxhash64(F.lit(seed), t, F.col("beneficiary_id")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(scale)

    trees = F.filter(F.sequence(F.lit(0), F.lit(n_trees - 1)), lambda t: u(t) < F.lit(rate))
    exploded = features.withColumn("tree_id", F.explode(trees))
    return exploded.withColumn("_u", u(F.col("tree_id")))


def fit(features: DataFrame, feature_cols: list[str] | None = None, n_trees: int = 300, max_samples: int = 256,
        seed: int = 42) -> dict:
    """Fit the forest; returns the model (tree arrays and c(psi)), small by construction."""
    cols = feature_cols or schemas.FEATURE_COLUMNS
    n = features.count()
    psi = min(max_samples, n)

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = pdf.sort_values(["tree_id", "_u", "beneficiary_id"]).groupby("tree_id").head(psi)
        ids, tree = np.unique(rows["tree_id"], return_inverse=True)
        grown = grow(rows[cols].to_numpy("float64"), tree, len(ids), psi, np.random.default_rng([seed, int(ids[0])]))
        return pd.DataFrame({"tree_id": ids, "feature": [t.tobytes() for t in grown[0]], "value": [t.tobytes() for t in grown[1]]})

    sample = sample_for_trees(features.select("beneficiary_id", *cols), n_trees, psi, seed, n)
    trees = sample.groupBy(F.floor(F.col("tree_id") / TREES_PER_GROUP)).applyInPandas(build, "tree_id int, feature binary, value binary")
    table = trees.toPandas().sort_values("tree_id")
    feature, value = [np.frombuffer(b"".join(table[c]), kind).reshape(-1, tree_slots(psi)) for c, kind in (("feature", np.int8), ("value", np.float32))]
    return {"feature": feature, "value": value, "scale": average_path(psi) or 1.0, "columns": cols}


def score(features: DataFrame, model: dict) -> DataFrame:
    """Add anomaly_score = 2^(-E[h]/c(psi)) to every feature row (vectorised per Arrow batch)."""
    shared = features.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for pdf in batches:
            yield pdf.assign(anomaly_score=isolation(shared.value, pdf[shared.value["columns"]].to_numpy("float64")))

    return features.mapInPandas(run, T.StructType([*features.schema.fields, T.StructField("anomaly_score", T.DoubleType())]))


def flag_top(scored: DataFrame, contamination: float) -> DataFrame:
    """Flag rows scoring strictly above the (1 - contamination) quantile of scores (exact, interpolated)."""
    cut = exact_percentile(scored, "anomaly_score", 1.0 - contamination)
    return scored.withColumn("is_flagged", F.col("anomaly_score") > F.lit(cut).cast("double"))


def to_signals(flagged: DataFrame, run_id: str) -> DataFrame:
    """Flagged rows as anomaly signals on the beneficiary's registry row."""
    rows = flagged.where(F.col("is_flagged"))
    return rows.select(
        F.col("row_id").cast("string").alias("entity_id"), F.lit("beneficiary").alias("entity_type"),
        F.lit(schemas.ANOMALY_METHOD).alias("method"), F.lit(schemas.ANOMALY_SIGNAL).alias("signal_type"),
        F.round("anomaly_score", 4).cast("decimal(6,4)").alias("score"), F.lit(run_id).alias("run_id"),
        "beneficiary_id")


def flagged_profile(flagged: DataFrame, feature_cols: list[str] | None = None) -> DataFrame:
    """Mean of each feature (2 decimals) for flagged versus unflagged rows."""
    cols = feature_cols or schemas.FEATURE_COLUMNS
    return flagged.groupBy("is_flagged").agg(
        F.count("*").alias("n_beneficiaries"), *[F.round(F.avg(c), 2).alias(c) for c in cols])
