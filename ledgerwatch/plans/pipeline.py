"""The detection pipeline as a chain of materialised stages over one data folder.

Stages that several later steps read (rule signals, matches, features, anomaly scores, detector flags) are
written to the shared folder once and read back.  So a lost executor reads them again instead of starting from the raw
sources, no stage is computed for each consumer, and consumers read only the columns they need.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas
from ledgerwatch.operators import clean, compare, evaluation, features, iforest, linkage, ranking, rules
from ledgerwatch.plans.context import Inputs
from ledgerwatch.session import staged


#: What the stages read of the clean tables.
STAGE_COLUMNS = {
    "clean_registry": ["row_id", "beneficiary_id", "cnic", "full_name", "address_line", "city", "bank_account_number", "status_clean",
                       "date_of_birth_clean", "monthly_income_clean", "is_duplicate_row"],
    "clean_identity": ["linked_beneficiary_id", "national_id_no"],
    "clean_payments": ["row_id", "disbursement_id", "beneficiary_id", "bank_account_number", "disbursement_cycle", "amount_pkr_clean",
                       "orphaned_beneficiary_flag"],
}


def materialise(df: DataFrame) -> DataFrame:
    return staged(df, "stages")


class Pipeline:
    def __init__(self, spark: SparkSession, data_dir: str, contamination: float = 0.05, n_trees: int = 300,
                 max_samples: int = 256, seed: int = 42, blocking: str = "multi"):
        self.spark = spark
        self.inp = Inputs(spark, data_dir)
        self.contamination = contamination
        self.n_trees = n_trees
        self.max_samples = max_samples
        self.seed = seed
        self.blocking = blocking
        # every run of the pipeline stores its results under ids of its own
        stamp = uuid.uuid4().hex[:12]
        self.rule_run, self.linkage_run = f"rules-{stamp}", f"linkage-{stamp}"
        self.standard_run, self.layered_run = f"anomaly-standard-{stamp}", f"anomaly-layered-{stamp}"

    # ---------------------------------------------------------------- clean tables and rules
    @cached_property
    def clean_registry(self) -> DataFrame:
        return materialise(self.inp.clean_registry)

    @cached_property
    def clean_identity(self) -> DataFrame:
        return materialise(self.inp.clean_identity)

    @cached_property
    def clean_payments(self) -> DataFrame:
        return materialise(self.inp.clean_payments)

    def part_of(self, table: str, columns: list[str]) -> DataFrame | None:
        """Some columns of a clean table: from the whole one where it has been made, else only these are cleaned."""
        whole = self.__dict__[table] if table in self.__dict__ else getattr(self.inp, table)
        return None if whole is None else whole.select(*columns)

    def _for_stages(self, table: str) -> DataFrame | None:
        part = self.part_of(table, STAGE_COLUMNS[table])
        return part if table in self.__dict__ else materialise(part)

    @cached_property
    def registry(self) -> DataFrame:
        return self._for_stages("clean_registry")

    @cached_property
    def identity(self) -> DataFrame | None:
        return self._for_stages("clean_identity")

    @cached_property
    def payments(self) -> DataFrame:
        return self._for_stages("clean_payments")

    @cached_property
    def rule_signals(self) -> DataFrame:
        return materialise(rules.rule_run(self.registry, self.identity, self.payments, self.rule_run))

    @cached_property
    def mapped_rule_signals(self) -> DataFrame:
        return rules.with_mapped(self.rule_signals)

    def rule_signals_of(self, signal_type: str) -> DataFrame:
        return self.rule_signals.where(F.col("signal_type") == signal_type)

    @cached_property
    def baseline(self) -> DataFrame:
        return rules.payment_count_baseline(self.payments)

    # ---------------------------------------------------------------- linkage
    @cached_property
    def truth_pairs(self) -> DataFrame:
        return materialise(linkage.truth_pairs(self.inp.answer_key))

    @cached_property
    def identities(self) -> DataFrame:
        return linkage.linkage_identities(self.registry)

    @cached_property
    def scored_pairs(self) -> DataFrame:
        return materialise(linkage.scored_candidates(self.identities, self.blocking, schemas.MIN_STORED_SCORE))

    @cached_property
    def sweep(self) -> DataFrame:
        return materialise(linkage.threshold_sweep(self.scored_pairs, self.truth_pairs))

    @cached_property
    def threshold(self) -> float:
        return linkage.best_threshold(self.sweep)

    @cached_property
    def matches(self) -> DataFrame:
        return materialise(linkage.matches(self.scored_pairs, self.threshold, self.linkage_run))

    # ---------------------------------------------------------------- features and anomaly detection
    @cached_property
    def features(self) -> DataFrame:
        return materialise(features.payment_features(self.registry, self.payments))

    @cached_property
    def covered(self) -> DataFrame:
        shared = self.rule_signals_of("shared_bank_account")
        return materialise(features.covered_ids(shared, self.payments, self.matches))

    @cached_property
    def layered_population(self) -> DataFrame:
        return materialise(features.layered_population(self.features, self.covered))

    def _scored(self, population: DataFrame) -> DataFrame:
        model = iforest.fit(population, schemas.FEATURE_COLUMNS, self.n_trees, self.max_samples, self.seed)
        # Scores are materialised once: the cut-off percentile and the flags both read them, and scoring is the
        # one vectorised Python pass over every row.
        scored = materialise(iforest.score(population, model))
        return materialise(iforest.flag_top(scored, self.contamination))

    @cached_property
    def scored_standard(self) -> DataFrame:
        return self._scored(self.features)

    @cached_property
    def scored_layered(self) -> DataFrame:
        return self._scored(self.layered_population)

    @cached_property
    def anomaly_signals_standard(self) -> DataFrame:
        return iforest.to_signals(self.scored_standard, self.standard_run)

    @cached_property
    def anomaly_signals_layered(self) -> DataFrame:
        return iforest.to_signals(self.scored_layered, self.layered_run)

    def anomaly_flag_ids(self, scored: DataFrame) -> DataFrame:
        return scored.where(F.col("is_flagged")).select("beneficiary_id")

    # ---------------------------------------------------------------- comparison
    @cached_property
    def roles(self) -> DataFrame:
        return materialise(evaluation.truth_roles(self.inp.answer_key, self.registry))

    def flags(self, include_anomaly: bool, with_methods: bool) -> DataFrame:
        anomaly = None
        if include_anomaly:
            anomaly = {compare.IF_STANDARD: self.anomaly_flag_ids(self.scored_standard),
                       compare.IF_LAYERED: self.anomaly_flag_ids(self.scored_layered)}
        return compare.detector_flags(self.mapped_rule_signals, self.matches, self.baseline, anomaly, with_methods)

    @cached_property
    def all_flags(self) -> DataFrame:
        return materialise(self.flags(True, True))

    @cached_property
    def detector_metrics(self) -> DataFrame:
        dets = compare.detector_table(self.spark, True, True)
        return materialise(compare.detector_scores(self.all_flags, dets, self.roles))

    # ---------------------------------------------------------------- ranking
    @cached_property
    def weights(self) -> DataFrame:
        """Signal weights from the metrics of the detectors behind them, so the standard forest isn't fitted for it."""
        if "detector_metrics" in self.__dict__:
            return ranking.signal_weights(self.spark, self.detector_metrics, include_anomaly=True)
        flags = compare.detector_flags(self.mapped_rule_signals, self.matches, self.baseline,
                                       {compare.IF_LAYERED: self.anomaly_flag_ids(self.scored_layered)})
        scores = compare.detector_scores(flags, compare.detector_table(self.spark, True, False), self.roles)
        return ranking.signal_weights(self.spark, materialise(scores), include_anomaly=True)

    @cached_property
    def mapped_anomaly_signals(self) -> DataFrame:
        return rules.with_mapped(self.anomaly_signals_layered)

    @cached_property
    def signals_long(self) -> DataFrame:
        mapped = self.mapped_rule_signals.where(F.col("mapped")).select(
            "beneficiary_id", "method", "signal_type", "score").unionByName(
            self.mapped_anomaly_signals.where(F.col("mapped")).select("beneficiary_id", "method", "signal_type",
                                                                       "score"))
        return materialise(ranking.signals_long(mapped, self.matches))

    @cached_property
    def registry_ids(self) -> DataFrame:
        return clean.registry_ids(self.registry)

    @cached_property
    def case_queue(self) -> DataFrame:
        return materialise(ranking.case_queue(self.signals_long, self.registry_ids, self.weights)).orderBy("rank")

    @cached_property
    def planted(self) -> DataFrame:
        return ranking.planted_ids(self.inp.answer_key)
