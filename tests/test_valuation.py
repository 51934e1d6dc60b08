"""Present value and rate of return per trade, against hand sums and brute force."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from buyoutcf.operators import valuation
from buyoutcf.operators.pipeline import cash_flow_panel
from buyoutcf.sources import load_table

D = dt.date
COLS = ("PrimeKey_pbo bigint, wire_date_final string, PBOSale_SaleDate date, Investor_pbosale string, "
        "path_final string, total_cashflows_investor double, total_cashflows_servicer double")


def _flows(spark):
    rows = [
        # trade 1: pay 100 at sale, get 110 a year later (365 days): 10% a year
        (1, "2021-01-01", D(2021, 1, 1), "TO", "PIF", -100.0, 5.0),
        (1, "2022-01-01", D(2021, 1, 1), "TO", "PIF", 60.0, 0.0),
        (1, "2022-01-01", D(2021, 1, 1), "TO", "PIF", 50.0, 0.0),  # same date: summed
        (1, None, D(2021, 1, 1), "TO", "PIF", 7.0, 1.0),  # no wire date: reported apart
        # trade 2: only inflows, no rate of return
        (2, "2021-06-30", D(2021, 6, 1), "MM", "FC", 10.0, -3.0),
        (2, "2021-07-31", D(2021, 6, 1), "MM", "FC", 10.0, 4.0),
    ]
    return spark.createDataFrame(rows, COLS)


def test_npv_by_hand(spark):
    got = {r.PrimeKey_pbo: r for r in valuation.trade_npv(_flows(spark), 0.10).collect()}
    assert got[1].investor_npv == pytest.approx(0.0, abs=1e-9)
    assert got[1].investor_undiscounted == pytest.approx(10.0)
    assert got[1].investor_undated == 7.0 and got[1].servicer_undated == 1.0
    assert got[1].n_flow_dates == 2
    years = [29 / 365, 60 / 365]
    assert got[2].investor_npv == pytest.approx(sum(10.0 / 1.1 ** t for t in years))
    assert got[2].servicer_npv == pytest.approx(-3.0 / 1.1 ** years[0] + 4.0 / 1.1 ** years[1])


def test_irr_by_hand(spark):
    got = {r.PrimeKey_pbo: r for r in valuation.trade_irr(_flows(spark)).collect()}
    assert got[1].investor_irr == pytest.approx(0.10, abs=1e-12)
    assert got[1].investor_sign_changes == 1
    assert got[1].servicer_irr is None  # one flow of 5, nothing to balance it
    assert got[2].investor_irr is None and got[2].investor_sign_changes == 0
    assert got[2].servicer_sign_changes == 1
    t1, t2 = 29 / 365, 60 / 365
    r = got[2].servicer_irr
    assert -3.0 / (1 + r) ** t1 + 4.0 / (1 + r) ** t2 == pytest.approx(0.0, abs=1e-9)


def test_irr_of_several_rates_and_of_no_cash(spark):
    rows = [
        # made-up flows that balance at 10% and at 50%: -1 + 2.6 / (1+r) - 1.65 / (1+r)^2
        (1, "2021-01-01", D(2021, 1, 1), "TO", "PIF", -100.0, 0.0),
        (1, "2022-01-01", D(2021, 1, 1), "TO", "PIF", 260.0, 0.0),
        (1, "2023-01-01", D(2021, 1, 1), "TO", "PIF", -165.0, 0.0),
    ]
    got = valuation.trade_irr(spark.createDataFrame(rows, COLS)).first()
    assert got.investor_irr == pytest.approx(0.10, abs=1e-9)
    assert got.investor_sign_changes == 2
    assert got.servicer_irr is None


def _dated(rows):
    """Per trade: earliest sale date and its (wire date, investor cash) pairs."""
    out = {}
    for r in rows:
        entry = out.setdefault(r.PrimeKey_pbo, {"sale": r.PBOSale_SaleDate, "flows": []})
        entry["sale"] = min(entry["sale"], r.PBOSale_SaleDate)
        if r.wire_date_final is not None:
            entry["flows"].append((dt.date.fromisoformat(r.wire_date_final), r.total_cashflows_investor))
    return out


def _pv(entry, rate, absolute=False):
    """Plain-Python present value of one trade's flows."""
    total = 0.0
    for day, cf in entry["flows"]:
        t = (day - entry["sale"]).days / 365
        total += (abs(cf) if absolute else cf) / (1 + rate) ** t
    return total


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_npv_and_irr_on_tables(spark, request, which):
    folder = request.getfixturevalue(which)
    cash, _ = cash_flow_panel(load_table(spark, folder, "trade_panel"), load_table(spark, folder, "pipe_set"), None)
    cash = cash.cache()
    rows = cash.select(
        "PrimeKey_pbo", "wire_date_final", "PBOSale_SaleDate", "total_cashflows_investor"
    ).collect()
    trades = _dated(rows)
    npv = {r.PrimeKey_pbo: r.investor_npv for r in valuation.trade_npv(cash, 0.07).collect()}
    assert set(npv) == set(trades)
    for key, entry in trades.items():
        assert npv[key] == pytest.approx(_pv(entry, 0.07), rel=1e-9, abs=1e-6)
    found = 0
    for r in valuation.trade_irr(cash).collect():
        if r.investor_irr is not None:
            found += 1
            assert math.isfinite(r.investor_irr) and r.investor_irr > -1
            gross = _pv(trades[r.PrimeKey_pbo], r.investor_irr, absolute=True)
            assert abs(r.investor_npv_at_irr) <= 1e-9 * gross
            assert abs(_pv(trades[r.PrimeKey_pbo], r.investor_irr)) <= 1e-8 * gross
    assert found > 0
    cash.unpersist()
