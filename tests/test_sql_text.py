"""Packaged SQL files give the same rows as the DataFrame jobs."""

from __future__ import annotations

import pytest

from buyoutcf.operators.market import month_end_prices
from buyoutcf.sources import load_table
from buyoutcf.sources.population import sale_population
from buyoutcf.sources.sql_text import run_sql_file
from tests.compare import diff_rows


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_month_end_sql_file(spark, request, which):
    folder = request.getfixturevalue(which)
    for cutoff in ("2019-12-31", "2021-06-30"):
        got = run_sql_file(spark, folder, "month_end_prices", {"cutoff": cutoff})
        expected = month_end_prices(load_table(spark, folder, "hist_market"), cutoff)
        assert got.columns == expected.columns
        assert diff_rows(got.collect(), expected.collect()) is None


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_loan_population_sql_file(spark, request, which):
    folder = request.getfixturevalue(which)
    got = run_sql_file(spark, folder, "loan_population")
    expected = sale_population(load_table(spark, folder, "pbo_sale"))
    assert diff_rows(got.collect(), expected.collect()) is None
