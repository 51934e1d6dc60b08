"""Jobs leave the counts, lists and folders that their descriptions name."""

from __future__ import annotations

import os

from buyoutcf.plans import cashflows, population, streams, trades
from buyoutcf.sinks.exports import dated_folder, export_base
from buyoutcf.sources import load_table

DAY = "2024-02-13"


def _written(spark, name):
    return spark.read.parquet(dated_folder(export_base(spark), name, DAY))


def test_fill_and_dedup_reports_its_counts(spark, odd):
    rows = cashflows.fill_and_dedup(spark, odd, DAY)
    counts = _written(spark, "trimmed_panel_counts").first()
    assert counts.rows_before == trades.trim_after_redelivery(spark, odd).count()
    assert counts.rows_after == rows.count() == rows.distinct().count()
    assert counts.rows_removed == counts.rows_before - counts.rows_after > 0


def test_watch_list_reports_unreadable_values(spark, odd):
    loans = population.loan_population_from_tracker(spark, odd, DAY)
    counts = _written(spark, "watch_list_counts").first()
    assert counts["values"] == load_table(spark, odd, "tracker_loans").count()
    assert 0 < counts.dropped <= counts["values"] - loans.count()


def test_counterparty_rows_have_their_own_folder(spark, odd):
    rows = population.investor_subset(spark, odd, DAY)
    assert _written(spark, "panel_counterparties").count() == rows.count() > 0


def test_keys_without_periods(spark, odd):
    counts = trades.periods_per_key(spark, odd, DAY)
    assert _written(spark, "keys_without_periods").isEmpty()
    panel = load_table(spark, odd, "trade_panel")
    some = counts.orderBy("PrimeKey").limit(2)
    left = {r[0] for r in trades.keys_without_periods(panel, counts.join(some, "PrimeKey", "left_anti")).collect()}
    assert left == {r[0] for r in some.collect()}


def test_stream_job_resumes_in_its_store(spark, odd, scratch):
    store = os.path.join(scratch, "store")
    first = sorted(map(str, streams.redelivery_pl_stream(spark, odd, store).collect()))
    assert sorted(map(str, streams.redelivery_pl_stream(spark, odd, store).collect())) == first  # nothing twice
    assert len(os.listdir(os.path.join(store, "checkpoint", "commits"))) <= 4
