"""Source tables delivered as CSV, and the list of models that don't beat the rule."""

from __future__ import annotations

from ledgerwatch.plans import supervised
from ledgerwatch.plans.context import Inputs
from ledgerwatch.sources import tables


def test_jobs_read_csv_where_no_parquet_was_delivered(spark, sf0001, tmp_path):
    given = tables.read_table(spark, sf0001, "payments")
    given.write.option("header", True).option("escape", '"').csv(str(tmp_path / "payments.csv"))
    read = Inputs(spark, str(tmp_path)).payments
    assert read.dtypes == given.dtypes
    assert read.exceptAll(given).isEmpty() and given.exceptAll(read).isEmpty()


def test_quoted_text_in_csv(spark, tmp_path):
    (tmp_path / "registry.csv").write_text('row_id,address_line\n1,"House 3, ""Old"" Lane"\n')
    row = Inputs(spark, str(tmp_path)).registry.first()
    assert (row.row_id, row.address_line) == (1, 'House 3, "Old" Lane')


def test_models_not_above_the_rule(spark):
    made = [("y", "all", method, 0, fold, *[value] * len(supervised.METRICS))
            for method, value in (("rule", 0.5), ("better", 0.7), ("same", 0.5), ("worse", 0.2)) for fold in (0, 1)]
    folds = spark.createDataFrame(made, ["target", "feature_set", "method", "repeat", "fold", *supervised.METRICS])
    folds = folds.replace("rule", supervised.RULE, "method")
    found = supervised.not_above(supervised.summarise(folds)).where("metric = 'pr_auc'").collect()
    assert {(r.method, r.versus_rule, r.difference) for r in found} == {("same", "equal", 0.0), ("worse", "below", -0.3)}
