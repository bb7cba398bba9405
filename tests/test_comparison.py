"""Comparison tables, evidence weights, the queue and its measures against plain Python, on small made-up flags."""

from __future__ import annotations

import random
from itertools import product

import pytest
from ledgerwatch.functions.cleaning import text_flag_list

DETECTORS = ["one", "two", "none"]


def test_flag_lists_written_as_text_are_read_back(spark):
    rows = spark.createDataFrame([("[a, b]",), ("['a', 'b c']",), ("",), ("[]",), (None,), ("x",)], "t string")
    assert [r[0] for r in rows.select(text_flag_list("t")).collect()] == [["a", "b"], ["a", "b c"], [], [], [], ["x"]]
