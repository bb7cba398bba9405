"""Shared inputs of the jobs over one data folder: raw sources and their cleaned forms, built lazily.

One `Inputs` object is used per job run, so a clean table that several steps read is one DataFrame (one plan);
Spark reuses identical exchanges inside a query.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.operators import clean
from ledgerwatch.sources import tables


class Inputs:
    """With `as_of`, payments and registrations that arrived at that moment or later are left out."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of: datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.as_of = as_of

    def _arrived(self, df: DataFrame) -> DataFrame:
        return df if self.as_of is None else df.where(F.col("ingested_at") < F.lit(self.as_of).cast("timestamp"))

    @cached_property
    def registry(self) -> DataFrame:
        rows = tables.registry(self.spark, self.data_dir)
        if self.as_of is None:
            return rows
        arrived = self._arrived(tables.registry_arrivals(self.spark, self.data_dir))
        return rows.join(arrived.select("beneficiary_id").distinct(), "beneficiary_id", "left_semi").select(rows.columns)

    @cached_property
    def identity(self) -> DataFrame:
        return tables.identity_records(self.spark, self.data_dir)

    @cached_property
    def payments(self) -> DataFrame:
        return self._arrived(tables.payments(self.spark, self.data_dir))

    @cached_property
    def answer_key(self) -> DataFrame:
        return tables.answer_key(self.spark, self.data_dir)

    @cached_property
    def clean_registry(self) -> DataFrame:
        return clean.clean_registry(self.registry)

    @cached_property
    def clean_identity(self) -> DataFrame:
        return clean.clean_identity_records(self.identity)

    @cached_property
    def clean_payments(self) -> DataFrame:
        return clean.clean_payments(self.payments, self.registry)
