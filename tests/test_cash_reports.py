"""Cash statements, restatements and deliveries, against hand-computed cash and step-by-step replays."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from buyoutcf.operators import reports
from buyoutcf.operators.pipeline import cash_flow_panel, flagged_panel
from buyoutcf.plans import redelivery
from buyoutcf.sources import load_table
from tests.builders import month_row, panel_rows, pipe_rows

# The sale month of a trade from the builders: price, accrued interest of 44 days and the month's collections.
SALE_INVESTOR = -102_000 - 427.78 + 800
SALE_SERVICER = 102_000 - 100_000 + 20
# Its month of redelivery with the records below: par, 30 days of interest and collections; service fee and shortfall less interest.
REDELIVERED_INVESTOR = (98_000 + 306.25 + 800) + (10_000 + 31.25 + 800)
REDELIVERED_SERVICER = (20 + 1_500 - 306.25) + (20 + 89_500 - 31.25)


def _cases(spark):
    """Trade 1 is pending. Trade 2 is redelivered in month 1 by two records. Both have restated and repeated rows."""
    zeroed = {"remit_sales_proceeds": 7.0}  # zeroed in all months but the last
    panel = panel_rows(spark, [
        month_row(1, 11, 0, 202101), month_row(1, 11, 0, 202101), month_row(1, 11, 0, 202101, **zeroed), month_row(1, 11, 1, 202102),
        month_row(2, 12, 0, 202101), month_row(2, 12, 0, 202101),
        month_row(2, 12, 1, 202102), month_row(2, 12, 1, 202102, ia_total_SSEPrincipal=600.0), month_row(2, 12, 2, 202103),
    ])
    record = {"Loan_Number": "12", "Buy_Price": 100.0, "Shared_Econ": 50.0, "settled_price": 100.0, "Loan_Type": "FHA MOD",
              "settled_date": dt.date(2021, 2, 10), "Ready_Date": dt.datetime(2021, 2, 3)}
    return panel, pipe_rows(spark, [{**record, "Face_Amount": 98.0}, {**record, "Face_Amount": 10.0}])


def test_restated_rows_all_count_and_repeats_once(spark):
    panel, records = _cases(spark)
    cash = cash_flow_panel(panel, records, None)[0]
    assert cash.groupBy("PrimeKey_pbo", "trade_period").count().sort("PrimeKey_pbo", "trade_period").collect() == [(1, 0, 2), (1, 1, 1), (2, 0, 1), (2, 1, 4)]
    npv = {r.path_final: r for r in reports.npv_by_investor(cash, panel, 0.0).collect()}
    assert npv["PENDING"].n_trades == 1 and npv["PENDING"].npv == pytest.approx(2 * SALE_INVESTOR + 800)
    assert npv["Mod"].npv == pytest.approx(SALE_INVESTOR + 2 * REDELIVERED_INVESTOR + 200)
    pnl = {r.path_final: r for r in reports.servicer_pnl_by_sale_month(cash, panel).collect()}
    assert (pnl["PENDING"].sale_month, pnl["PENDING"].servicer_cash) == (202101, pytest.approx(2 * SALE_SERVICER + 20))
    assert pnl["Mod"].servicer_cash == pytest.approx(SALE_SERVICER + 2 * REDELIVERED_SERVICER)


def test_servicer_total_of_a_sale_month_and_a_redelivery(spark):
    panel, records = _cases(spark)
    cash = cash_flow_panel(panel.filter("PrimeKey_pbo = 2"), records, None)[0]
    got = {r[0]: r[1] for r in cash.groupBy("trade_period").agg(F.sum("total_cashflows_servicer")).collect()}
    # interest is received and paid on; the repurchase at price is paid and received
    assert got[0] == pytest.approx(SALE_SERVICER) and got[1] == pytest.approx(2 * REDELIVERED_SERVICER)


def _replayed(panel, deliveries, records):
    """Deliveries applied one after the other, each time with the whole panel valued anew."""
    key, out = ["PrimeKey_pbo", "MEPeriod_pbo"], {}
    for (day,) in deliveries.select("DeliveredOn").distinct().sort("DeliveredOn").collect():
        new = deliveries.filter(F.col("DeliveredOn") == day).drop("DeliveredOn").distinct()
        versions = []
        for rows in (panel, new):
            by_month: dict = {}
            for r in rows.collect():
                by_month.setdefault((r.PrimeKey_pbo, r.MEPeriod_pbo), set()).add(tuple(r))
            versions.append(by_month)
        stored, delivered = versions
        kinds = ["new" if m not in stored else "same" if stored[m] == delivered[m] else "restated" for m in delivered]
        panel = panel.join(new.select(*key).distinct(), key, "left_anti").select(*new.columns).unionAll(new)
        cash = cash_flow_panel(panel, records, None)[0].agg(F.sum("total_cashflows_investor"), F.sum(reports.servicer_cash())).first()
        out[day] = (kinds.count("new"), kinds.count("restated"), kinds.count("same"), *cash)
    return out


def test_changing_the_sql_file_changes_the_report(spark, sf0001, scratch):
    path = f"{scratch}/report.sql"
    for status in ("Settled", "Open"):
        with open(path, "w") as f:
            f.write(f"-- records of one status\nSELECT count(*) AS n\nFROM pipe_set\nWHERE Pool_Status = '{status}';\n")
        expected = load_table(spark, sf0001, "pipe_set").filter(F.col("Pool_Status") == status).count()
        assert redelivery.sql_file_report(spark, sf0001, path).collect() == [(expected,)]


def test_rows_of_a_long_trade_are_spread(spark):
    """The months of one trade meet their redelivery records and state in many tasks."""
    panel = panel_rows(spark, [month_row(1, 11, m, 200001 + 100 * (m // 12) + m % 12) for m in range(200)])
    records = pipe_rows(spark, [{"Loan_Number": "12"}])
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        sizes = [r[1] for r in flagged_panel(panel, records).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == 200 and max(sizes) < 60


def test_wide_rows_are_shuffled_once(spark, monkeypatch, capsys):
    """Also where neither redelivery records nor states are few enough to be broadcast."""
    panel, records = _cases(spark)
    monkeypatch.setattr("buyoutcf.operators.panel.RECORD_BROADCAST_ROWS", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        cash_flow_panel(panel, records, None)[0].explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    shuffled = re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out)
    assert len(shuffled) > 3 and sum(int(columns) > 30 for columns in shuffled) == 1
