"""Where flagged money went: sums per rule, agents, diverted accounts, review samples and what earlier detection would have saved.

A payment is one disbursement_id with the values of its row of lowest row_id.  Only successful payments moved money.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.operators import clean, rules

PAYMENT_COLUMNS = ["row_id", "disbursement_id", "beneficiary_id", "bank_account_number", "branch_or_agent_code", "disbursement_cycle",
                   "ingested_at", "status_clean", "amount_pkr_clean"]
MOVED = "status_clean = 'Success'"


def _amount(column: Column) -> Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(22,2)")


def payments_once(clean_payments: DataFrame) -> DataFrame:
    """One row per payment."""
    return rules.first_row_per_payment(clean_payments.select(*PAYMENT_COLUMNS))


def flagged_payments(clean_payments: DataFrame, signals: DataFrame) -> DataFrame:
    """Distinct (signal_type, disbursement_id): payments with a flagged row, or to the beneficiary of a flagged registry row."""
    rows = clean_payments.select(F.col("row_id").cast("string").alias("entity_id"), "disbursement_id", "beneficiary_id")
    own = signals.where("entity_type = 'disbursement'").select("entity_id", "signal_type").join(rows, "entity_id")
    people = signals.where("entity_type = 'beneficiary'").select("beneficiary_id", "signal_type").distinct()
    payee = payments_once(clean_payments).select("disbursement_id", "beneficiary_id").join(people, "beneficiary_id")
    return own.select("signal_type", "disbursement_id").unionByName(payee.select("signal_type", "disbursement_id")).distinct()


def flagged_money(clean_payments: DataFrame, signals: DataFrame) -> DataFrame:
    """Payments, payees and money per rule signal, under any of them ('any_signal') and in all ('all_payments')."""
    paid = payments_once(clean_payments).where(MOVED).select("disbursement_id", "beneficiary_id", "amount_pkr_clean")
    flagged = flagged_payments(clean_payments, signals)
    under_any = flagged.select(F.lit("any_signal").alias("signal_type"), "disbursement_id").distinct()
    kept = ["signal_type", "beneficiary_id", "amount_pkr_clean"]
    rows = flagged.unionByName(under_any).join(paid, "disbursement_id").select(*kept).unionByName(
        paid.select(F.lit("all_payments").alias("signal_type"), *kept[1:]))
    sums = rows.groupBy("signal_type").agg(
        F.count("*").alias("n"), F.countDistinct("beneficiary_id").alias("people"), _amount(F.col("amount_pkr_clean")).alias("amount"),
        F.count_if(F.col("amount_pkr_clean").isNull()).alias("unknown"))
    types = paid.sparkSession.createDataFrame([(t,) for t in (*schemas.RULE_SCORES, "any_signal", "all_payments")], "signal_type string")
    none = F.lit(0).cast("bigint")
    return types.join(sums, "signal_type", "left").select(
        "signal_type", F.coalesce("n", none).alias("n_payments"), F.coalesce("people", none).alias("n_beneficiaries"),
        F.coalesce("amount", F.lit(0).cast("decimal(22,2)")).alias("amount_pkr"), F.coalesce("unknown", none).alias("n_without_amount"))


def payment_signals(clean_payments: DataFrame, clean_registry: DataFrame) -> DataFrame:
    """Signals of the four rules that judge payments."""
    return rules.orphaned_payment(clean_payments).unionByName(rules.shared_account(clean_payments)).unionByName(
        rules.duplicate_cycle_payment(clean_payments)).unionByName(rules.inactive_payment(clean_payments, clean_registry))


def agent_review(clean_payments: DataFrame, clean_registry: DataFrame) -> DataFrame:
    """Per branch or agent: payments, payees, flagged payments, and their share against that of the whole programme (lift)."""
    flagged = flagged_payments(clean_payments, payment_signals(clean_payments, clean_registry)).select("disbursement_id").distinct()
    paid = payments_once(clean_payments).join(flagged.withColumn("flagged", F.lit(1)), "disbursement_id", "left")
    agents = paid.groupBy("branch_or_agent_code").agg(
        F.count("*").alias("n_payments"), F.countDistinct("beneficiary_id").alias("n_beneficiaries"), F.count("flagged").alias("n_flagged"))
    total = agents.agg(F.sum("n_payments").alias("_all"), F.sum("n_flagged").alias("_flagged"))
    share = F.col("n_flagged") / F.col("n_payments")
    return agents.crossJoin(F.broadcast(total)).select(
        "branch_or_agent_code", "n_payments", "n_beneficiaries", "n_flagged", share.alias("flagged_share"),
        F.when(F.col("_flagged") > 0, share * F.col("_all") / F.col("_flagged")).alias("lift"))


def diverted_money(clean_payments: DataFrame, registry: DataFrame) -> DataFrame:
    """Accounts that took payments for people who aren't their holders, with the holders, the payees and the sums.

    Accounts are held by the people registered with them.  A payment into an account that nobody holds counts if its payee
    holds another one.
    """
    holds = registry.where(F.col("bank_account_number").isNotNull() & F.col("beneficiary_id").isNotNull()).select(
        "bank_account_number", "beneficiary_id").distinct()
    paid = payments_once(clean_payments).where(MOVED).where(F.col("bank_account_number").isNotNull())
    others = paid.join(holds, ["bank_account_number", "beneficiary_id"], "left_anti")
    held = holds.select("bank_account_number").distinct().withColumn("_held", F.lit(True))
    elsewhere = holds.select("beneficiary_id").distinct().withColumn("_elsewhere", F.lit(True))
    diverted = others.join(held, "bank_account_number", "left").join(elsewhere, "beneficiary_id", "left").where(
        F.col("_held").isNotNull() | F.col("_elsewhere").isNotNull())
    sums = diverted.groupBy("bank_account_number").agg(
        F.countDistinct("beneficiary_id").alias("n_payees"), F.count("*").alias("n_payments"), _amount(F.col("amount_pkr_clean")).alias("amount_pkr"),
        F.min("disbursement_cycle").alias("first_cycle"), F.max("disbursement_cycle").alias("last_cycle"))
    holders = holds.join(sums.select("bank_account_number"), "bank_account_number", "left_semi").groupBy("bank_account_number").agg(
        F.array_sort(F.collect_set("beneficiary_id")).alias("holders"))
    return sums.join(holders, "bank_account_number", "left").select(
        "bank_account_number", F.coalesce("holders", F.array().cast("array<string>")).alias("holders"), "n_payees", "n_payments", "amount_pkr",
        "first_cycle", "last_cycle")


def audit_sample(signals: DataFrame, n: int = 100, seed: int = 1, parts: int = 64) -> DataFrame:
    """`n` flagged beneficiaries per signal type for human review, each with the chance it had to be drawn.

    Beneficiaries are drawn by a hash of seed, type and id, so everyone has the same chance, and the same seed draws the same
    people.  Each of `parts` shares of a population keeps its first `n`, of which the first `n` are taken.
    """
    people = signals.where(F.col("beneficiary_id").isNotNull()).select("signal_type", "beneficiary_id").distinct()
    drawn = people.withColumn("_draw", F.xxhash64(F.lit(seed), "signal_type", "beneficiary_id")).withColumn("_part", F.pmod(F.xxhash64("_draw"), F.lit(parts)))
    for keys in (["signal_type", "_part"], ["signal_type"]):
        first = Window.partitionBy(*keys).orderBy("_draw", "beneficiary_id")
        drawn = drawn.withColumn("_nth", F.row_number().over(first)).where(F.col("_nth") <= n)
    sizes = people.groupBy("signal_type").agg(F.count("*").alias("population_size"))
    return drawn.join(sizes, "signal_type").select(
        "signal_type", "beneficiary_id", "population_size", (F.least(F.lit(n), "population_size") / F.col("population_size")).alias("inclusion_probability"))


def next_run(moment: Column, hour: int = 16) -> Column:
    """The first daily run that sees what arrived at `moment`, at its hour (UTC) of that day or the next."""
    today = F.date_trunc("day", moment) + F.make_interval(hours=F.lit(hour))
    return F.when(moment <= today, today).otherwise(today + F.make_interval(days=F.lit(1)))


def _second(rows: DataFrame, keys: list[str], member: str) -> DataFrame:
    """Per group of `keys`, when its second distinct `member` came (rows have one row per member, with `since`)."""
    first = rows.groupBy(*keys).agg(F.min_by(member, F.struct("since", member)).alias("_first"))
    return rows.join(first, keys).where(F.col(member) != F.col("_first")).groupBy(*keys).agg(F.min("since").alias("second"))


def backtest_daily_runs(clean_payments: DataFrame, clean_registry: DataFrame) -> DataFrame:
    """When daily runs would first have caught each beneficiary under each payment rule, and the money paid before and after.

    A rule is met from the moment at which its last needed payment arrived, so no run is repeated: a second payee makes an
    account shared, a second payment in a cycle makes both repeated, and the registry is known throughout.
    """
    paid = payments_once(clean_payments)
    known = paid.where(F.col("beneficiary_id").isNotNull())
    at = F.min("ingested_at").alias("met")
    payees = known.where(F.col("bank_account_number").isNotNull()).groupBy("bank_account_number", "beneficiary_id").agg(F.min("ingested_at").alias("since"))
    shared = payees.join(_second(payees, ["bank_account_number"], "beneficiary_id"), "bank_account_number")
    in_cycle = known.where(F.col("disbursement_cycle").isNotNull()).withColumn("since", F.col("ingested_at"))
    inactive = clean_registry.where(F.col("status_clean").isin(*schemas.INACTIVE_STATUSES)).select("beneficiary_id")
    met = {
        "orphaned_disbursement": known.join(clean.registry_ids(clean_registry), "beneficiary_id", "left_anti").groupBy("beneficiary_id").agg(at),
        "shared_bank_account": shared.groupBy("beneficiary_id").agg(F.min(F.greatest("since", "second")).alias("met")),
        "duplicate_cycle_payment": _second(in_cycle, ["beneficiary_id", "disbursement_cycle"], "disbursement_id").groupBy(
            "beneficiary_id").agg(F.min("second").alias("met")),
        "payment_to_inactive_beneficiary": known.join(inactive, "beneficiary_id", "left_semi").groupBy("beneficiary_id").agg(at),
    }
    caught = None
    for signal_type, rows in met.items():
        part = rows.select("beneficiary_id", F.lit(signal_type).alias("signal_type"), next_run(F.col("met")).alias("run"))
        caught = part if caught is None else caught.unionByName(part)
    seen = F.col("ingested_at") <= F.col("run")
    amount = F.when(F.expr(MOVED), F.col("amount_pkr_clean"))
    return caught.join(known, "beneficiary_id").groupBy("signal_type", "beneficiary_id", "run").agg(
        F.min("ingested_at").alias("first"), _amount(F.when(seen, amount)).alias("amount_before"), _amount(F.when(~seen, amount)).alias("amount_after")).select(
        "signal_type", "beneficiary_id", F.to_date("run").alias("caught_on"), F.datediff("run", next_run(F.col("first"))).alias("days_open"),
        "amount_before", "amount_after")
