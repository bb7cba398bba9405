"""Runnable jobs: each takes a session and the folder holding the source tables and returns a DataFrame.

These compose the operators into the programme's pipeline steps (ingest, clean, load, rules, linkage, features,
anomaly detection, evaluation, ranking, gate, publish).  Steps that write (staging, clean copies, the store,
snapshots) write under the shared work root (`spark.checkpoint.dir`) unless a root is passed.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.operators import clean, explore, groups, linkage, matching, rules
from ledgerwatch.plans.context import Inputs
from ledgerwatch.session import fresh_folder, staged
from ledgerwatch.sources import ingest, store, tables

DEFAULT_RUN = "run-0001"
log = logging.getLogger(__name__)


# ---------------------------------------------------------------- ingest, clean, load

def ingest_sources(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN, root: str | None = None) -> DataFrame:
    """Read the three sources as text, validate and profile them and stage them under `run_id`."""
    return ingest.ingest_sources(spark, data_dir, run_id, root or fresh_folder(spark, "runs"))


def source_profile(spark: SparkSession, data_dir: str, table: str = schemas.REGISTRY) -> DataFrame:
    """Null profile of one raw source."""
    return ingest.source_profile(tables.as_text(tables.source(spark, data_dir, table)))


def column_drift(spark: SparkSession, data_dir: str, table: str = schemas.REGISTRY,
                 expected: list[str] | None = None) -> DataFrame:
    """Columns of a source missing from its expected list (core plus optional), and the reverse."""
    exp = expected or schemas.CORE_COLUMNS[table] + schemas.OPTIONAL_COLUMNS[table]
    return ingest.column_drift(tables.source(spark, data_dir, table), exp)


def clean_registry(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN, root: str | None = None) -> DataFrame:
    """Clean the registry and write it for the run and as latest."""
    out = Inputs(spark, data_dir).clean_registry
    return store.write_clean(out, root or fresh_folder(spark, "runs"), "beneficiaries", run_id)


def clean_identity_records(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                           root: str | None = None) -> DataFrame:
    """Clean the identity database and write it for the run and as latest."""
    out = Inputs(spark, data_dir).clean_identity
    return store.write_clean(out, root or fresh_folder(spark, "runs"), "national_id_records", run_id)


def clean_payments(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN, root: str | None = None) -> DataFrame:
    """Clean the payment log and write it for the run and as latest."""
    out = Inputs(spark, data_dir).clean_payments
    return store.write_clean(out, root or fresh_folder(spark, "runs"), "disbursements", run_id)


def registry_identity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows with their linked identity records and a CNIC mismatch flag."""
    inp = Inputs(spark, data_dir)
    return clean.registry_identity_join(inp.registry, inp.identity)


def transform_run(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN, skipped: tuple[str, ...] = (),
                  root: str | None = None) -> DataFrame:
    """Clean every staged source of the run (staging it first if needed), tolerating skipped spokes.

    With identity data, the registry joined to its identity records (and their mismatch flag) is written too.
    """
    root = root or fresh_folder(spark, "runs")
    copies = {s: ingest.read_staged(spark, root, s, run_id) for s in ingest.SOURCES}
    if copies[schemas.REGISTRY] is None:
        ingest.ingest_sources(spark, data_dir, run_id, root)
        copies = {s: ingest.read_staged(spark, root, s, run_id) for s in ingest.SOURCES}
    rows = []
    reg = copies[schemas.REGISTRY]
    if reg is None:
        rows = [(s, "failed" if s == schemas.REGISTRY else "skipped", 0, 0) for s in ingest.SOURCES]
        run_status = "failed"
    else:
        run_status = "success"
        jobs = {
            schemas.REGISTRY: ("beneficiaries", lambda: clean.clean_registry(reg)),
            schemas.IDENTITY: ("national_id_records", lambda: clean.clean_identity_records(copies[schemas.IDENTITY])),
            schemas.PAYMENTS: ("disbursements", lambda: clean.clean_payments(copies[schemas.PAYMENTS], reg)),
        }
        for source in ingest.SOURCES:
            table, build = jobs[source]
            if source in skipped or copies[source] is None:
                rows.append((source, "skipped", 0, 0))
                run_status = "PARTIAL"
                continue
            written = store.write_clean(build(), root, table, run_id)
            c = written.agg(F.count("*").alias("n"), F.count_if(F.size("data_quality_flags") > 0).alias("f")).first()
            rows.append((source, "cleaned", int(c["n"]), int(c["f"])))
            if source == schemas.IDENTITY:
                store.write_clean(clean.registry_identity_join(reg, copies[source]), root, "registry_identity", run_id)
    out = [(run_id, s, st, run_status, n, f) for (s, st, n, f) in rows]
    return spark.createDataFrame(out, "run_id string, source string, status string, run_status string, "
                                      "n_rows bigint, n_flagged bigint")


LOAD_COLUMNS = {
    "beneficiaries": schemas.SOURCE_COLUMNS[schemas.REGISTRY] + [
        "gender_clean", "status_clean", "date_of_birth_clean", "dob_parse_failed", "registration_date_clean",
        "reg_date_parse_failed", "monthly_income_clean", "income_flag", "phone_missing", "address_missing",
        "is_duplicate_row", "data_quality_flags"],
    "national_id_records": schemas.SOURCE_COLUMNS[schemas.IDENTITY] + [
        "gender_clean", "date_of_birth_clean", "dob_parse_failed", "id_issue_date_clean", "issue_date_parse_failed",
        "id_status_missing", "no_linked_beneficiary", "data_quality_flags"],
    "disbursements": schemas.SOURCE_COLUMNS[schemas.PAYMENTS] + [
        "status_clean", "disbursement_date_clean", "disb_date_parse_failed", "amount_pkr_clean", "amount_flag",
        "payment_method_missing", "data_quality_flags", "shared_bank_account_flag", "orphaned_beneficiary_flag"],
}


def load_store(spark: SparkSession, inp: Inputs, root: str) -> list[tuple[str, int, str]]:
    """Overwrite the five store tables: the three clean tables with explicit column lists and the two result tables
    emptied (their row ids change with a reload).  Returns (table, rows, status)."""
    out = []
    frames = {"beneficiaries": inp.clean_registry, "national_id_records": inp.clean_identity,
              "disbursements": inp.clean_payments}
    for table, df in frames.items():
        try:
            stored = store.overwrite_table(df, root, table, LOAD_COLUMNS[table])
            out.append((table, stored.count(), "LOADED"))
        except Exception:
            log.exception("loading %s failed", table)
            out.append((table, 0, "FAILED" if table == "beneficiaries" else "PARTIAL"))
            if table == "beneficiaries":
                return out
    for table in store.RESULT_TABLES:
        store.empty_result_table(spark, root, table)
        out.append((table, store.read_table(spark, root, table).count(), "LOADED"))
    return out


def load_clean_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the clean tables into the store idempotently and report rows per store table."""
    rows = load_store(spark, Inputs(spark, data_dir), root or fresh_folder(spark, "runs"))
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, status string")


# ---------------------------------------------------------------- rules

def _rule_signals(inp: Inputs, run_id: str = DEFAULT_RUN) -> DataFrame:
    return rules.rule_run(inp.clean_registry, inp.clean_identity, inp.clean_payments, run_id)


def duplicate_cnic_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.duplicate_cnic(Inputs(spark, data_dir).clean_registry).select(*rules.SIGNAL_COLUMNS)


def shared_account_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.shared_account(Inputs(spark, data_dir).clean_payments).select(*rules.SIGNAL_COLUMNS)


def orphaned_payment_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.orphaned_payment(Inputs(spark, data_dir).clean_payments).select(*rules.SIGNAL_COLUMNS)


def cnic_mismatch_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return rules.cnic_mismatch(inp.clean_registry, inp.clean_identity).select(*rules.SIGNAL_COLUMNS)


def duplicate_cycle_payment_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.duplicate_cycle_payment(Inputs(spark, data_dir).clean_payments).select(*rules.SIGNAL_COLUMNS)


def inactive_payment_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return rules.inactive_payment(inp.clean_payments, inp.clean_registry).select(*rules.SIGNAL_COLUMNS)


def rule_run(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN, dry_run: bool = False,
             root: str | None = None, as_of: datetime | None = None) -> DataFrame:
    """Run the six rules; unless dry_run, append the signals with a creation time to the signal table and their number
    per type to the run reports.  With `as_of`, the run sees only what had arrived before that moment."""
    signals = _rule_signals(Inputs(spark, data_dir, as_of), run_id)
    if dry_run:
        return signals.select(*rules.RUN_COLUMNS)
    root = root or fresh_folder(spark, "runs")
    store.append_results(signals, root, "fraud_signals")
    stored = store.read_table(spark, root, "fraud_signals").where(
        (F.col("run_id") == run_id) & (F.col("method") == schemas.RULE_METHOD)).select(*rules.RUN_COLUMNS)
    counts = stored.groupBy("method", "run_id", F.col("signal_type").alias("metric")).agg(
        F.count("*").cast("double").alias("value"))
    store.append_results(counts, root, "run_reports")
    return stored


def rule_signal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return rules.signal_counts(_rule_signals(inp))


def signals_to_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    mapped = rules.signal_beneficiaries(_rule_signals(inp).drop("beneficiary_id"), inp.clean_registry, inp.clean_payments)
    return mapped.select("entity_id", "entity_type", "signal_type", "beneficiary_id", "mapped")


def signal_explorer(spark: SparkSession, data_dir: str, signal_types: list[str] | None = None) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return rules.signal_explorer(_rule_signals(inp), signal_types)


def payment_count_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.payment_count_baseline(Inputs(spark, data_dir).payments)


def run_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per clean table, mean of each data-quality flag, distinct flagged beneficiaries per rule signal."""
    inp = Inputs(spark, data_dir)
    frames = [("beneficiaries", inp.clean_registry), ("national_id_records", inp.clean_identity),
              ("disbursements", inp.clean_payments)]
    parts = []
    for table, df in frames:
        flags = [f for f, t in df.dtypes if t == "boolean"]
        aggs = [F.count("*").cast("double").alias("rows")]
        aggs += [F.bround(F.avg(F.coalesce(F.col(f), F.lit(False)).cast("int")), 4).cast("double").alias(f)
                 for f in flags]
        wide = df.agg(*aggs)
        entries = [F.struct(F.lit("rows").alias("kind"), F.lit(table).alias("name"), F.col("rows").alias("value"))]
        entries += [F.struct(F.lit("flag_rate").alias("kind"), F.lit(f"{table}.{f}").alias("name"),
                             F.col(f).alias("value")) for f in flags]
        parts.append(wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*"))
    sig = _rule_signals(inp).groupBy("method", "signal_type").agg(F.countDistinct("beneficiary_id").cast("double").alias("value"))
    parts.append(sig.select(F.lit("signal").alias("kind"), F.concat_ws(".", "method", "signal_type").alias("name"),
                            "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- exploration

def numeric_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return explore.numeric_describe([
        ("registry.household_size", inp.clean_registry, "household_size"),
        ("registry.monthly_income_clean", inp.clean_registry, "monthly_income_clean"),
        ("payments.amount_pkr_clean", inp.clean_payments, "amount_pkr_clean"),
    ])


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    def content(t: str) -> list[str]:
        return [c for c in schemas.SOURCE_COLUMNS[t] if c != "row_id"]

    return explore.duplicate_counts([
        ("registry", inp.registry, "all", content(schemas.REGISTRY)),
        ("registry", inp.registry, "beneficiary_id", ["beneficiary_id"]),
        ("registry", inp.registry, "cnic", ["cnic"]),
        ("registry", inp.registry, "bank_account_number", ["bank_account_number"]),
        ("identity_records", inp.identity, "all", content(schemas.IDENTITY)),
        ("identity_records", inp.identity, "national_id_no", ["national_id_no"]),
        ("identity_records", inp.identity, "linked_beneficiary_id", ["linked_beneficiary_id"]),
        ("payments", inp.payments, "all", content(schemas.PAYMENTS)),
        ("payments", inp.payments, "disbursement_id", ["disbursement_id"]),
    ])


def value_frequencies(spark: SparkSession, data_dir: str, table: str = schemas.PAYMENTS,
                      column: str = "branch_or_agent_code") -> DataFrame:
    return explore.value_frequencies(tables.source(spark, data_dir, table), column)


def id_set_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return explore.id_set_differences(inp.registry, inp.identity, inp.payments)


def cnic_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return explore.cnic_mismatch_report(inp.registry, inp.identity)


def cnic_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return explore.cnic_length_check(inp.registry, inp.identity)


# ---------------------------------------------------------------- linkage

def _identities(inp: Inputs) -> DataFrame:
    return linkage.linkage_identities(inp.clean_registry)


def _scored(inp: Inputs, mode: str = "multi", least: float = 0.0) -> DataFrame:
    return linkage.scored_candidates(_identities(inp), mode, least)


def linkage_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return _identities(Inputs(spark, data_dir))


def candidate_pairs_dob(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.candidate_pairs_dob(_identities(Inputs(spark, data_dir)))


def candidate_pairs_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.candidate_pairs_multi(staged(_identities(Inputs(spark, data_dir)), "identities"))


def pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scored(Inputs(spark, data_dir)).select(*linkage.PAIR, "name_score", "address_score", "combined_score")


def truth_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return linkage.truth_pairs(Inputs(spark, data_dir).answer_key)


def pair_metrics_at_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.80) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return linkage.metrics_at(_scored(inp), linkage.truth_pairs(inp.answer_key), threshold)


def linkage_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return linkage.threshold_sweep(_scored(inp), linkage.truth_pairs(inp.answer_key))


def score_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return linkage.score_separation(_scored(inp), linkage.truth_pairs(inp.answer_key))


def extra_pass_value(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    scored = staged(_scored(inp), "pairs")
    truth = linkage.truth_pairs(inp.answer_key)
    t = linkage.best_threshold(linkage.threshold_sweep(scored, truth))
    return linkage.extra_pass_value(scored, truth, t)


def blocking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    truth = linkage.truth_pairs(inp.answer_key)
    ids = staged(linkage.with_planted(_identities(inp), truth), "identities")
    return linkage.blocking_quality(ids, linkage.candidate_pairs_dob(ids, ["planted"]), linkage.candidate_pairs_multi(ids, ["planted"]), truth)


def linkage_blocking_recall_with_typos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of planted duplicates that each blocking mode still finds when the duplicate's date of birth has a typo."""
    inp = Inputs(spark, data_dir)
    return linkage.typo_recall(_identities(inp), inp.answer_key)


def strong_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pairs of registrations that are alike enough to be stored."""
    pairs = _scored(Inputs(spark, data_dir), least=schemas.MIN_STORED_SCORE)
    return staged(pairs.select(*linkage.PAIR, "combined_score"), "pairs")


def duplicates_without_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """People registered twice, each pair with its probability, learnt from the registry alone."""
    return matching.duplicates(Inputs(spark, data_dir).clean_registry)


def linked_beneficiaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone who is linked to others, directly or through a chain, by accounts, identity numbers or duplicate registrations."""
    inp = Inputs(spark, data_dir)
    found, _ = linkage_matches(inp)
    return groups.linked_groups(groups.shared_values(inp.registry, inp.payments, found))


def linkage_matches(inp: Inputs, mode: str = "multi", run_id: str = DEFAULT_RUN) -> tuple[DataFrame, DataFrame]:
    """Scored pairs of the chosen blocking mode as stored matches at the tuned threshold, and that threshold with its
    metrics as report rows."""
    scored = staged(_scored(inp, mode, schemas.MIN_STORED_SCORE), "pairs")
    best = linkage.threshold_sweep(scored, linkage.truth_pairs(inp.answer_key)).where("is_best").drop("is_best").first()
    report = inp.spark.createDataFrame([(schemas.FUZZY_SIGNAL, k, float(v), run_id) for k, v in best.asDict().items()],
                                       "method string, metric string, value double, run_id string")
    return linkage.matches(scored, best["threshold"], run_id), report


def linkage_run(spark: SparkSession, data_dir: str, blocking: str = "multi", run_id: str = DEFAULT_RUN,
                dry_run: bool = False, root: str | None = None) -> DataFrame:
    """Find duplicate registrations end to end; unless dry_run, append the matches to the match table and the tuned
    threshold with its metrics to the run reports."""
    out, report = linkage_matches(Inputs(spark, data_dir), blocking, run_id)
    if dry_run:
        return out
    root = root or fresh_folder(spark, "runs")
    store.append_results(out, root, "record_linkage_matches")
    store.append_results(report, root, "run_reports")
    return store.read_table(spark, root, "record_linkage_matches").where(F.col("run_id") == run_id).drop("created_at")
