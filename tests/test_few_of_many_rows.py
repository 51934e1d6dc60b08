"""Few of many wide rows are picked without shuffling the others."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from buyoutcf.operators import broadcast, quality, reports
from buyoutcf.plans.exports import SPLIT_COLUMNS
from buyoutcf.sinks.exports import spread_for_folders
from buyoutcf.sinks.panel_store import MONTH
from tests.builders import month_row, panel_rows


@pytest.fixture()
def no_small_tables(spark):
    """As with large tables, nothing is broadcast unless the code says so."""
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _panel(spark):
    rows = [month_row(t, t, m, 202101 + m) for t in range(1, 5) for m in range(3)]
    return panel_rows(spark, [*rows, rows[0], month_row(2, 2, 1, 202102, dq_months=7), month_row(3, 3, None, 202105), month_row(3, 3, None, 202106)])


def _wide_exchanges(df, capsys) -> int:
    capsys.readouterr()
    df.explain("formatted")
    return sum(int(n) > 30 for n in re.findall(r"\) Exchange\nInput \[(\d+)\]", capsys.readouterr().out))


@pytest.mark.parametrize("marks", [64, broadcast.KEY_MARKS])
def test_rows_are_split_by_key(spark, monkeypatch, marks):
    monkeypatch.setattr(broadcast, "KEY_MARKS", marks)  # with 64 marks, other keys share one by chance
    df = spark.range(2000).select(F.when(F.col("id") % 100 > 0, F.col("id") % 100).alias("a"), (F.col("id") % 7).alias("b"), "id")
    keys = df.filter("(a is null or a < 3) and b = 1").select("a", "b")
    wanted = {(r.a, r.b) for r in keys.collect()}
    found, others = ([tuple(r) for r in part.collect()] for part in broadcast.split_by_keys(df, keys, ["a", "b"]))
    assert sorted(r[2] for r in found + others) == list(range(2000))
    assert wanted <= {r[:2] for r in found} and not {r[:2] for r in found} & {r[:2] for r in others}


def test_repeated_months_are_found_in_place(spark, no_small_tables, capsys):
    panel = _panel(spark)
    repeats = quality.panel_key_duplicates(panel)
    assert _wide_exchanges(repeats, capsys) == 1  # the repeated rows
    assert sorted(repeats.collect()) == [(1, 0, 2, 1), (2, 1, 2, 2), (3, None, 2, 2)]


def test_balances_shuffle_only_repeated_rows(spark, no_small_tables, capsys):
    balances = reports.investor_balance_by_month(_panel(spark))
    assert _wide_exchanges(balances, capsys) == 1
    got = {r.MEPeriod_pbo: (r.n_trades, r.balance) for r in balances.collect()}
    assert got == {202101: (4, 396_000.0), 202102: (4, 495_000.0), 202103: (4, 396_000.0), 202105: (1, 99_000.0), 202106: (1, 99_000.0)}


@pytest.mark.parametrize("folders", [(MONTH,), SPLIT_COLUMNS[:1] + ("trade_period",)])
def test_rows_are_shuffled_once_to_their_folders(spark, no_small_tables, capsys, folders):
    """Of a stored panel, and of an export split by two columns, one with nulls."""
    panel = _panel(spark)
    spread = spread_for_folders(panel, folders)
    assert _wide_exchanges(spread, capsys) == 1
    assert sorted(map(str, spread.collect())) == sorted(map(str, panel.collect()))
