"""Cut, classification and flags on hand-made trades, plus laws on the test tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from buyoutcf.operators import trades
from buyoutcf.operators.pipeline import cash_flow_panel, flagged_panel, joined_panel
from buyoutcf.sources import load_table
from tests.builders import month_row, panel_rows, pipe_rows

D = dt.date
TRADE_A, LOAN_A = 1000000001_2101, 1000000001
TRADE_B, LOAN_B = 1000000002_2101, 1000000002


def _cases(spark):
    months = [202101, 202102, 202103, 202104, 202105]
    rows = [month_row(TRADE_A, LOAN_A, i, m, redelivery_elig_flag=1 if i == 1 else 0) for i, m in enumerate(months)]
    rows.append(month_row(TRADE_A, LOAN_A, None, 202106))  # null period: kept, never terminal
    rows += [month_row(TRADE_B, LOAN_B, i, m) for i, m in enumerate(months[:3])]
    rows[-1]["path_liq"] = "FC"
    panel = panel_rows(spark, rows)
    pipe = pipe_rows(spark, [
        # redelivered at period 2, twice in the same month (multiplies that month)
        {"Loan_Number": f" {LOAN_A}", "Face_Amount": 95.0, "Buy_Price": 101.0, "Shared_Econ": 25.0,
         "Ready_Date": dt.datetime(2021, 3, 20), "Loan_Type": "FHA30CURE", "settled_date": D(2021, 3, 22),
         "settled_price": 102.0, "Other": "TO", "Issue_Date_Balance": 96.0},
        {"Loan_Number": str(LOAN_A), "Face_Amount": 95.0, "Buy_Price": 101.0, "Shared_Econ": 25.0,
         "Ready_Date": dt.datetime(2021, 3, 20), "Loan_Type": "FHA30", "settled_date": D(2021, 3, 25),
         "settled_price": 102.0, "Other": None, "Issue_Date_Balance": 96.0},
        # another desk: ignored
        {"Loan_Number": str(LOAN_B), "Management": "OTHER", "Face_Amount": 1.0, "Buy_Price": 101.0,
         "Shared_Econ": 0.0, "settled_date": D(2021, 2, 1), "Loan_Type": "VA30MOD"},
    ])
    return panel, pipe


def test_cut_and_classify(spark):
    panel, pipe = _cases(spark)
    assert joined_panel(panel, pipe).count() == 10  # 9 panel rows, one month doubled
    flagged = flagged_panel(panel, pipe)
    got = sorted(
        (r.PrimeKey_pbo, r.trade_period if r.trade_period is not None else -1, r.path_final, r.terminal_path_flag)
        for r in flagged.collect()
    )
    assert got == [
        (TRADE_A, -1, "Cure", 0),
        (TRADE_A, 0, "Cure", 0),
        (TRADE_A, 1, "Cure", 0),
        (TRADE_A, 2, "Cure", 1),
        (TRADE_A, 2, "Cure", 1),
        (TRADE_B, 0, "FC", 0),
        (TRADE_B, 1, "FC", 0),
        (TRADE_B, 2, "FC", 1),
    ]


def test_null_period_never_matches_nor_terminates(spark):
    panel, pipe = _cases(spark)
    flagged = flagged_panel(panel, pipe)
    nulls = flagged.filter(F.col("trade_period").isNull()).collect()
    assert len(nulls) == 1 and nulls[0].terminal_path_flag == 0


def test_liquidation_with_unreadable_next_balance(spark):
    # Terminal month of an FC trade with a listed sub-status but text 'n/a' as next balance:
    # no claim is due (the balance cannot be shown gone), yet after the zero fill the month
    # counts as liquidated for the investor total, which drops that month's P&I.
    rows = [month_row(TRADE_B, LOAN_B, 0, 202101), month_row(TRADE_B, LOAN_B, 1, 202102, path_liq="FC",
            LoanSubStatusId="LFC", CurrentPrincipalBalanceAmt_next="n/a", remit_expected_claims_upb=5000.0,
            remit_upb_preliquidation=90000.0, remit_days_split_interest=30.0, remit_days_default_dt=90.0)]
    panel = panel_rows(spark, rows)
    hist = spark.createDataFrame([], load_schema("hist_market"))
    out, _ = cash_flow_panel(panel, pipe_rows(spark, []), hist)
    last = out.filter(F.col("trade_period") == 1).first()
    assert last.remit_total_due_investor == 0.0
    assert last.liquidation_flag == 0
    expected = (last.orig_settle_fs_investor_interest + last.orig_settle_fs_investor_principal
                + last.investor_redelivery_premium_dlr + last.repurchase_interest - last.redelivery_fee
                + last.investor_repurch_par_dlr + last.remit_total_due_investor)
    assert abs(last.total_cashflows_investor - expected) < 1e-9


def load_schema(name):
    from buyoutcf.sources.tables import table_schema

    return table_schema(name)


def _keyed(rows):
    return sorted((r.PrimeKey_pbo, -1 if r.trade_period is None else r.trade_period) for r in rows)


def test_cut_is_idempotent_and_order_free(spark, sf001):
    panel = load_table(spark, sf001, "trade_panel")
    pipe = load_table(spark, sf001, "pipe_set")
    joined = joined_panel(panel, pipe)
    once = trades.trim(trades.with_trade_states(joined, trades.trade_states(joined)))
    base = once.drop(*trades.STATE_COLUMNS)
    twice = trades.trim(trades.with_trade_states(base, trades.trade_states(base)))
    assert _keyed(once.collect()) == _keyed(twice.collect())
    shuffled = joined_panel(panel.orderBy(F.rand(7)), pipe.orderBy(F.rand(3)))
    again = trades.trim(trades.with_trade_states(shuffled, trades.trade_states(shuffled)))
    assert _keyed(again.collect()) == _keyed(once.collect())


def test_flag_zero_rows_are_the_trimmed_panel(spark, sf001):
    from buyoutcf.plans.trades import trim_after_redelivery, trim_flag

    flagged = trim_flag(spark, sf001).filter(F.col("trade_period_to_filter_out") == 0)
    assert _keyed(flagged.collect()) == _keyed(trim_after_redelivery(spark, sf001).collect())


def test_terminal_and_path_laws(spark, sf001):
    flagged = flagged_panel(load_table(spark, sf001, "trade_panel"), load_table(spark, sf001, "pipe_set"))
    per_trade = flagged.groupBy("PrimeKey_pbo").agg(
        F.max("terminal_path_flag").alias("t"),
        F.count_distinct("path_final").alias("paths"),
        F.count("trade_period").alias("periods"),
    )
    assert per_trade.filter((F.col("periods") > 0) & (F.col("t") != 1)).count() == 0
    assert per_trade.filter(F.col("paths") != 1).count() == 0
