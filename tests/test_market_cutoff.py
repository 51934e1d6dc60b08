"""The cutoff of month-end prices counts whole months and reaches the scan."""

from __future__ import annotations

import datetime as dt

import pytest

from buyoutcf.operators.market import coupon_of_rate, month_end_prices, quotes_after
from buyoutcf.sources import load_table


@pytest.mark.parametrize("cutoff, first", [("2019-12-31", dt.date(2020, 1, 1)), ("2020-02-28", dt.date(2020, 2, 1)), ("2020-02-29", dt.date(2020, 3, 1))])
def test_months_ending_after_the_cutoff(spark, cutoff, first):
    days = spark.createDataFrame([(dt.date(2019, 12, 1) + dt.timedelta(days=i),) for i in range(120)], "Date date")
    assert min(r[0] for r in quotes_after(days, cutoff).collect()) == first


def test_cutoff_reaches_the_scan(spark, sf0001, capsys):
    month_end_prices(load_table(spark, sf0001, "hist_market")).explain("formatted")
    assert "GreaterThanOrEqual(Date,2020-01-01)" in capsys.readouterr().out


def test_coupon_of_a_rate(spark):
    rows = spark.createDataFrame([(0.0199,), (0.02,), (0.0349999,), (0.034999999,), (0.08,), (None,)], "rate double")
    assert [r[0] for r in rows.select(coupon_of_rate(rows["rate"])).collect()] == [None, 2.0, 3.5, 3.5, 7.0, None]
