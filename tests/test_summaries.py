"""Headline and approximate reports against plain sums over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from buyoutcf.operators.reports import approx_balance_quantiles, approx_distinct_loans_by_investor_month
from buyoutcf.plans import cashflows
from buyoutcf.sources import load_table


def test_cashflow_summary_adds_up_the_totals(spark, sf0001):
    sums = defaultdict(lambda: [0, set(), 0.0, 0.0])
    for r in cashflows.cash_totals(spark, sf0001).select("path_final", "Investor_pbosale", "PrimeKey_pbo", "total_cashflows_investor", "total_cashflows_servicer").collect():
        group = sums[r[0], r[1]]
        group[0] += 1
        group[1].add(r[2])
        group[2] += r[3]
        group[3] += r[4]
    got = {(r[0], r[1]): tuple(r)[2:] for r in cashflows.cashflow_summary(spark, sf0001).collect()}
    assert got == {key: pytest.approx((n, len(trades), investor, servicer)) for key, (n, trades, investor, servicer) in sums.items()}


def test_approximate_reports_are_close(spark, sf001):
    panel = load_table(spark, sf001, "trade_panel")
    loans, balances = defaultdict(set), defaultdict(list)
    for r in panel.select("Investor_pbosale", "MEPeriod_pbo", "LoanId", "CurrentPrincipalBalanceAmt").collect():
        loans[r[0], r[1]].add(r[2])
        if r[3] is not None:
            balances[r[0]].append(r[3])
    got = {(r[0], r[1]): r[2] for r in approx_distinct_loans_by_investor_month(panel).collect()}
    assert set(got) == set(loans) and all(abs(got[k] - len(v)) <= 1 + 0.05 * len(v) for k, v in loans.items())
    for investor, median, high in approx_balance_quantiles(panel).collect():
        ordered = sorted(balances[investor])
        for share, value in ((0.5, median), (0.9, high)):
            rank = sum(b < value for b in ordered) / len(ordered)
            assert rank <= share + 0.01 and sum(b <= value for b in ordered) / len(ordered) >= share - 0.01
