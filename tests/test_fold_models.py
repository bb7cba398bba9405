"""Cross-validation models against planted signals and a plain walk through the trees.  All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwatch.operators import iforest
from ledgerwatch.plans import supervised


def made_up_rows(n: int = 600):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] + 0.1 * rng.normal(size=n) > 1.2).astype(float)
    return x, y


def auc(score, y):
    pairs = score[y == 1][:, None] - score[y == 0][None, :]
    return float((pairs > 0).mean() + 0.5 * (pairs == 0).mean())


def test_tree_walk_follows_thresholds():
    feature = np.array([[0, -1, 1, -1, -1, -1, -1]])
    value = np.array([[1.0, 10.0, 5.0, 0.0, 0.0, 20.0, 30.0]])
    x = np.array([[0.9, 9.0], [1.0, 4.9], [1.0, 5.0]])
    assert iforest.leaves(feature, value, x).ravel().tolist() == [10.0, 20.0, 30.0]


def folded(spark, n: int = 200):
    x, y = made_up_rows(n)
    rows = [(f"B{i:04d}", float(y[i]), *map(float, x[i]), i % 2, i // 2 % 2) for i in range(n)]
    return spark.createDataFrame(rows, "beneficiary_id string, y double, a double, b double, c double, "
                                       "fold_0 int, fold_1 int")


def test_shuffled_feature_keeps_its_values_within_the_fold_and_leaves_the_others(spark):
    names = supervised.schemas.FEATURE_COLUMNS
    rows = folded(spark, 40).select("beneficiary_id", "y", "fold_0", *[
        (F.substring("beneficiary_id", 2, 4).cast("double") + i * 1000).alias(c) for i, c in enumerate(names)])
    got = supervised._shuffled(rows, 1, 2, 5).toPandas()
    assert len(got) == 40 * len(names) * 2
    before = rows.toPandas().set_index("beneficiary_id")
    for (feature, _, fold), part in got.groupby(["feature", "shuffle", "fold_0"]):
        own = before.loc[part["beneficiary_id"]]
        assert sorted(part[feature]) == sorted(own[feature]) and (part[feature].values != own[feature].values).all()
        for other in set(names) - {feature}:
            assert (part[other].values == own[other].values).all()
