"""Who the anomaly detector looks at, whom it flags and how its scores rank planted cases, on made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from ledgerwatch.operators import features, iforest


def test_trees_isolate_by_depth():
    """200 trees over the same four made-up rows, of which one lies far off."""
    x = np.array([[0.0], [1.0], [2.0], [1000.0]])
    model = {"scale": iforest.average_path(4)}
    model["feature"], model["value"] = iforest.grow(np.tile(x, (200, 1)), np.repeat(np.arange(200), 4), 200, 4, np.random.default_rng(1))
    score = iforest.isolation(model, np.array([[0.0], [1.0], [2.0], [1000.0], [5000.0]]))
    assert score[3] == score[4] == pytest.approx(2 ** (-1 / model["scale"]), rel=0.01) and score[3] > score[:3].max()
    assert iforest.isolation(model, x[:0]).shape == (0,)
