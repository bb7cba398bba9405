"""Jobs for people who follow up on flagged payments: sums, agents, diverted accounts, review samples, backtests and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwatch.operators import money, release, rules
from ledgerwatch.plans.jobs import DEFAULT_RUN
from ledgerwatch.plans.pipeline import Pipeline


def flagged_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much money each rule flags, in any flagged payment, and in all."""
    p = Pipeline(spark, data_dir)
    return money.flagged_money(p.clean_payments, p.rule_signals)


def agent_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches and agents by their share of flagged payments."""
    p = Pipeline(spark, data_dir)
    return money.agent_review(p.clean_payments, p.clean_registry)


def diverted_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that took money meant for others."""
    p = Pipeline(spark, data_dir)
    return money.diverted_money(p.clean_payments, p.inp.registry)


def audit_sample(spark: SparkSession, data_dir: str, n: int = 100, seed: int = 1) -> DataFrame:
    """Flagged beneficiaries drawn for human review, per rule."""
    inp = Pipeline(spark, data_dir).inp
    return money.audit_sample(rules.rule_run(inp.clean_registry, inp.clean_identity, inp.clean_payments, DEFAULT_RUN), n, seed)


def backtest_daily_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What daily detection would have caught, when, and how much money had gone out by then."""
    p = Pipeline(spark, data_dir)
    return money.backtest_daily_runs(p.clean_payments, p.clean_registry)


def shareable_payments(spark: SparkSession, data_dir: str, secret: str, least: int = 10) -> DataFrame:
    """The payment log without personal data, for outside auditors."""
    p = Pipeline(spark, data_dir)
    return release.shareable_payments(p.clean_payments, p.clean_registry, secret, least)
