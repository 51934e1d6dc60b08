"""Cash totals do not depend on how often a market date is quoted."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from buyoutcf.operators.pipeline import cash_flow_panel
from buyoutcf.operators.reports import weighted_average_life
from buyoutcf.sinks.exports import reload_results
from buyoutcf.sources import load_table


def test_date_quoted_twice_counts_cash_once(spark, odd):
    panel, pipe, market = (load_table(spark, odd, t) for t in ("trade_panel", "pipe_set", "hist_market"))
    twice = market.unionAll(market.withColumn("UST_10Y", F.col("UST_10Y") + 0.01))
    sums = []
    for quotes in (None, market, twice):
        rows, _ = cash_flow_panel(panel, pipe, quotes)
        sums.append(rows.agg(F.count("*"), F.sum("total_cashflows_investor"), F.sum("total_cashflows_servicer")).first())
    assert sums[0][0] == sums[1][0] == sums[2][0]
    assert sums[1][1:] == pytest.approx(sums[0][1:]) and sums[2][1:] == pytest.approx(sums[0][1:])


def test_weighted_average_life_counts_repeated_rows(spark):
    rows = [("A", "PIF", 1, 100.0, 400.0), ("A", "PIF", 1, 100.0, 400.0), ("A", "PIF", 1, 200.0, 2000.0), ("A", "PIF", 0, 900.0, 0.0), ("B", "FC", 1, 0.0, 0.0)]
    names = "Investor_pbosale string, path_final string, terminal_path_flag int, CurrentPrincipalBalanceAmt double, terminal_path_x_current_upb_x_trade_period double"
    got = {r[0]: r[2] for r in weighted_average_life(spark.createDataFrame(rows, names)).collect()}
    assert got == {"A": pytest.approx(2800 / 400), "B": None}


def test_reload_drops_every_index_column(spark, scratch):
    spark.createDataFrame([(1, 2, 3, None)], "Index int, `Unnamed: 1` int, keep int, gap double").write.parquet(f"{scratch}/t")
    assert reload_results(spark, f"{scratch}/t").collect() == [(3, 0.0)]
