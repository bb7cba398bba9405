"""Versions, deliveries, past moments and stored runs, on small made-up tables."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from ledgerwatch.plans import jobs
from ledgerwatch.sources import deliveries, store, tables


#: Made-up delivery rows with text that CSV could lose: commas, quotes, line breaks, blanks, null and empty text.
HEADER = "row_id,disbursement_id,beneficiary_id,amount_pkr,branch_or_agent_code,ingested_at,status\n"
MARCH = HEADER + '1,D1,B1,"8,500",,2025-03-01 10:00:00,success\n2,D2,,100,"",2025-03-02 10:00:00," a ""b"",\r\nc "\n'
APRIL = HEADER + "3,D3,B9,pending,AGT,2025-04-01 10:00:00,\n"


@pytest.mark.parametrize("order", [["2025-03", "2025-04"], ["2025-04", "2025-03", "2025-04"]])
def test_deliveries_replace_only_their_own_rows(spark, tmp_path, order):
    registry = spark.createDataFrame([("B1",)], "beneficiary_id string")
    for month, text in (("2025-03", MARCH), ("2025-04", APRIL)):
        (tmp_path / f"{month}.csv").write_bytes(text.encode())
    (tmp_path / "wrong.csv").write_text(HEADER + "7,D7,B7,1,,,\n8,D8,B8,1,,,\n")
    deliveries.load_delivery(spark, f"{tmp_path}/store", order[0], f"{tmp_path}/wrong.csv")
    for month in order:
        deliveries.load_delivery(spark, f"{tmp_path}/store", month, f"{tmp_path}/{month}.csv")
    got = {r.row_id: r for r in deliveries.read_payments(spark, f"{tmp_path}/store", registry).collect()}
    assert {k: (r.delivery, r.branch_or_agent_code, r.orphaned_beneficiary_flag) for k, r in got.items()} == {
        1: ("2025-03", None, False), 2: ("2025-03", "", True), 3: ("2025-04", "AGT", True)}
    assert got[1].ingested_at == datetime(2025, 3, 1, 10) and float(got[1].amount_pkr_clean) == 8500
    text = tables.read_csv(spark, f"{tmp_path}/2025-03.csv").where("row_id = 2").first()
    assert text.status == ' a "b",\r\nc ' and text.beneficiary_id is None
    (tmp_path / "short.csv").write_text("row_id\n1\n")
    with pytest.raises(ValueError, match="lacks"):
        deliveries.load_delivery(spark, f"{tmp_path}/store", "2025-05", f"{tmp_path}/short.csv")


def test_runs_of_a_past_moment(spark, sf0001):
    moment = datetime(2025, 5, 1, tzinfo=timezone.utc)
    before = jobs.rule_run(spark, sf0001, as_of=moment, dry_run=True)
    payments = tables.payments(spark, sf0001)
    early = {str(r.row_id) for r in payments.where("ingested_at < '2025-05-01'").select("row_id").collect()}
    got = {r.entity_id for r in before.where("entity_type = 'disbursement'").collect()}
    assert got and got <= early and len(early) < payments.count()
