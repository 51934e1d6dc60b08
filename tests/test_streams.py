"""Streaming jobs: the same result as the batch jobs, across restarts and arrival orders.

The tests cut each input table into several Parquet files that arrive in
a scrambled order, process part of them, stop, add the rest and restart
from the same checkpoint.
"""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from buyoutcf.operators.market import month_end_prices
from buyoutcf.operators.pipeline import flagged_panel, joined_panel
from buyoutcf.operators.redelivery import redelivery_pl
from buyoutcf.operators.trades import trade_states
from buyoutcf.sinks.keyed_store import keep_latest_per_folder, read_keyed, replace_by_key
from buyoutcf.sinks.versions import read_folders
from buyoutcf.sources import load_table
from buyoutcf.streaming import jobs
from buyoutcf.streaming.sources import stream_table
from tests.compare import diff_rows


def _drop_chunks(df, n_chunks, order, inbox, staging, tag):
    """Write ``df`` cut by ``order`` (a column) into files, moved into ``inbox`` one by one."""
    chunk = F.pmod(F.xxhash64(order), F.lit(n_chunks))
    names = []
    for i in range(n_chunks):
        out = os.path.join(staging, f"{tag}-{i}")
        df.filter(chunk == i).coalesce(1).write.parquet(out)
        for j, part in enumerate(sorted(glob.glob(os.path.join(out, "part-*.parquet")))):
            names.append((part, os.path.join(inbox, f"{tag}-{i}-{j}.parquet")))
    return names


def _arrive(moves):
    for src, dst in moves:
        os.rename(src, dst)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def _dirs(scratch):
    inbox, staging = os.path.join(scratch, "inbox"), os.path.join(scratch, "staging")
    os.makedirs(inbox)
    return inbox, staging, os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")


def test_trade_outcomes_restart_and_order(spark, odd, scratch):
    panel = load_table(spark, odd, "trade_panel")
    pipe = load_table(spark, odd, "pipe_set")
    inbox, staging, table, ckpt = _dirs(scratch)
    # rows of one trade spread over several files, later months often first
    moves = _drop_chunks(panel, 5, F.struct("PrimeKey_pbo", "trade_period", "LoanSubStatusId"), inbox, staging, "p")
    moves.reverse()
    _arrive(moves[:2])
    _run(jobs.start_trade_outcomes(stream_table(spark, inbox, "trade_panel", 1), pipe, table, ckpt))
    _arrive(moves[2:])
    _run(jobs.start_trade_outcomes(stream_table(spark, inbox, "trade_panel", 1), pipe, table, ckpt))
    got = jobs.read_trade_outcomes(spark, table)
    expected = trade_states(joined_panel(panel, pipe)).select("PrimeKey_pbo", "path_final")
    assert got.count() == expected.count()
    assert diff_rows(got.collect(), expected.collect()) is None


def test_trade_outcomes_whole_table(spark, sf001, scratch):
    panel = load_table(spark, sf001, "trade_panel")
    pipe = load_table(spark, sf001, "pipe_set")
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "c")
    _run(jobs.start_trade_outcomes(stream_table(spark, f"{sf001}/trade_panel.parquet", "trade_panel"), pipe, table, ckpt))
    expected = flagged_panel(panel, pipe).select("PrimeKey_pbo", "path_final").distinct()
    assert diff_rows(jobs.read_trade_outcomes(spark, table).collect(), expected.collect()) is None


def test_redelivery_pl_restart_keeps_every_row_once(spark, odd, scratch):
    pipe = load_table(spark, odd, "pipe_set")
    inbox, staging, table, ckpt = _dirs(scratch)
    moves = _drop_chunks(pipe, 4, F.struct(*pipe.columns), inbox, staging, "r")
    _arrive(moves[:1])
    _run(jobs.start_redelivery_pl(stream_table(spark, inbox, "pipe_set", 1), table, ckpt))
    _run(jobs.start_redelivery_pl(stream_table(spark, inbox, "pipe_set", 1), table, ckpt))  # nothing new
    _arrive(moves[1:])
    _run(jobs.start_redelivery_pl(stream_table(spark, inbox, "pipe_set", 1), table, ckpt))
    got = jobs.read_redelivery_pl(spark, table).collect()
    assert diff_rows(got, redelivery_pl(pipe).collect()) is None


def test_month_end_prices_later_quotes_replace(spark, sf001, scratch):
    market = load_table(spark, sf001, "hist_market")
    inbox, staging, table, ckpt = _dirs(scratch)
    # split by day of month: each month spread over several files, late days first
    moves = _drop_chunks(market, 4, F.dayofmonth("Date"), inbox, staging, "m")
    moves.reverse()
    _arrive(moves[:2])
    _run(jobs.start_month_end_prices(stream_table(spark, inbox, "hist_market", 1), table, ckpt))
    _arrive(moves[2:])
    _run(jobs.start_month_end_prices(stream_table(spark, inbox, "hist_market", 1), table, ckpt))
    got = jobs.read_month_end_prices(spark, table).collect()
    assert diff_rows(got, month_end_prices(market).collect()) is None


def test_month_end_ties_and_replayed_batch(spark, scratch):
    path = os.path.join(scratch, "m")
    rows = spark.createDataFrame(
        [("202401", 1, 10.0), ("202401", 3, 11.0), ("202402", 2, 12.0)], "m string, d int, v double"
    )
    keep_latest_per_folder(spark, rows, 0, path, "m", "d")
    same_day = spark.createDataFrame([("202401", 3, 13.0), ("202402", 1, 14.0)], "m string, d int, v double")
    keep_latest_per_folder(spark, same_day, 1, path, "m", "d")
    keep_latest_per_folder(spark, same_day, 1, path, "m", "d")  # the same batch handed over again
    stored = read_folders(spark, path, spark.createDataFrame([], "d int, v double, m string").schema)
    got = sorted(tuple(r) for r in stored.select("m", "d", "v").collect())
    assert got == [("202401", 3, 11.0), ("202401", 3, 13.0), ("202402", 2, 12.0)]


def test_replace_by_key_replayed_batch(spark, scratch):
    path = os.path.join(scratch, "k")
    schema = "k bigint, v string"
    replace_by_key(spark, spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema), path, "k", 4)
    update = spark.createDataFrame([(2, "B"), (4, "d")], schema)
    replace_by_key(spark, update, path, "k", 4)
    replace_by_key(spark, update, path, "k", 4)
    got = sorted(tuple(r) for r in read_keyed(spark, path, update.schema).collect())
    assert got == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]
