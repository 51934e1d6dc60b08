"""Dated exports: folder layout, reruns, counts read back, and reloading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from buyoutcf.operators.pipeline import flagged_panel
from buyoutcf.sinks.exports import dated_folder, export_dated, folder_row_counts, reload_results, spread_for_folders, wide_row_settings
from buyoutcf.sources import load_table


def test_partitioned_export_counts_add_up(spark, sf001, scratch):
    trimmed = flagged_panel(load_table(spark, sf001, "trade_panel"), load_table(spark, sf001, "pipe_set"))
    cols = ("Investor_pbosale", "path_final")
    path = export_dated(trimmed, scratch, "split", "2024-02-13", partition_by=cols)
    assert path == dated_folder(scratch, "split", "2024-02-13")
    counts = folder_row_counts(spark, path, cols)
    expected = trimmed.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_rows"))
    assert sorted(counts.collect()) == sorted(expected.collect())
    assert sum(r.n_rows for r in counts.collect()) == trimmed.count()


def test_rerun_replaces_the_same_date_only(spark, scratch):
    first = spark.createDataFrame([("TO", "PIF", 1), ("MM", "FC", 2), ("MM", "FC", 2)], "inv string, path string, x int")
    second = spark.createDataFrame([("01", "Cure", 3)], "inv string, path string, x int")
    export_dated(first, scratch, "t", "2024-01-01", partition_by=("inv", "path"))
    other = export_dated(first, scratch, "t", "2024-01-02", partition_by=("inv", "path"))
    path = export_dated(second, scratch, "t", "2024-01-01", partition_by=("inv", "path"))
    got = folder_row_counts(spark, path, ("inv", "path")).collect()
    assert [(r.inv, r.path, r.n_rows) for r in got] == [("01", "Cure", 1)]  # text kept, old folders gone
    kept = folder_row_counts(spark, other, ("inv", "path")).collect()
    assert sorted((r.inv, r.path, r.n_rows) for r in kept) == [("MM", "FC", 2), ("TO", "PIF", 1)]


def test_reload_drops_index_columns_and_zero_fills(spark, scratch):
    df = spark.createDataFrame(
        [(0, 1, None, "a", None), (1, 2, 2.5, None, 7)],
        "`Unnamed: 0` int, id int, amount double, note string, n int",
    )
    path = export_dated(df, scratch, "r", "2024-03-01")
    back = reload_results(spark, path)
    assert back.columns == ["id", "amount", "note", "n"]
    assert sorted(tuple(r) for r in back.collect()) == [(1, 0.0, "a", 0), (2, 2.5, None, 7)]


def test_reload_csv_with_schema(spark, scratch):
    df = spark.createDataFrame([(0, 5, None), (1, 6, 1.5)], "index int, id int, amount double")
    df.write.option("header", "true").csv(f"{scratch}/csv")
    back = reload_results(spark, f"{scratch}/csv", schema=df.schema, fmt="csv")
    assert sorted(tuple(r) for r in back.collect()) == [(5, 0.0), (6, 1.5)]


def test_cash_flow_csv_round_trip(spark, odd, scratch):
    from buyoutcf.operators.pipeline import cash_flow_panel

    cash, _ = cash_flow_panel(
        load_table(spark, odd, "trade_panel"), load_table(spark, odd, "pipe_set"), load_table(spark, odd, "hist_market")
    )
    path = export_dated(cash, scratch, "cashflows", "2024-02-13", fmt="csv")
    back = reload_results(spark, path, schema=cash.schema, fmt="csv")
    assert back.columns == cash.columns
    assert sorted(map(str, back.collect())) == sorted(map(str, cash.collect()))


def test_watch_list_from_csv(spark, odd, scratch):
    from buyoutcf.sources.population import read_watch_list_csv, tracker_population

    tracker = load_table(spark, odd, "tracker_loans")
    tracker.write.option("header", "true").csv(f"{scratch}/watch")
    from_csv, _ = tracker_population(read_watch_list_csv(spark, f"{scratch}/watch"))
    from_table, _ = tracker_population(tracker)
    assert sorted(from_csv.collect()) == sorted(from_table.collect())


def test_files_follow_folder_size(spark):
    # a third of all rows share one folder value, some have none
    df = spark.range(30000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).when(F.col("id") % 50 > 0, (F.col("id") % 50).cast("string")).alias("folder"),
        F.col("id"),
    )
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        tagged = spread_for_folders(df, ("folder",), rows_per_file=1000).withColumn("task", F.spark_partition_id())
        rows = tagged.groupBy("folder").agg(F.count_distinct("task").alias("tasks"), F.count(F.lit(1)).alias("n")).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    got = {r.folder: (r.tasks, r.n) for r in rows}
    assert sum(n for _, n in got.values()) == 30000 and len(got) == 51
    tasks, n = got.pop("HOT")
    assert n == 10000 and tasks >= 6
    assert all(tasks == 1 for tasks, _ in got.values())


def test_failed_rerun_keeps_the_earlier_output(spark, scratch):
    path = export_dated(spark.range(3), scratch, "t", "2024-01-01")
    broken = spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        export_dated(broken, scratch, "t", "2024-01-01")
    assert spark.read.parquet(path).count() == 3


def test_cash_flows_are_derived_in_few_copies_of_the_row(spark, sf001, scratch, monkeypatch):
    from buyoutcf.plans.cashflows import trade_cashflows
    from buyoutcf.sinks import exports

    def wide_steps():
        plan, n = trade_cashflows(spark, sf001)._jdf.queryExecution().optimizedPlan(), 0
        while plan.nodeName() != "Join":
            n += plan.nodeName() == "Project"
            plan = plan.children().apply(0)
        return n

    before = {key: spark.conf.get(key, None) for key in exports.WIDE_ROW_SETTINGS}
    with wide_row_settings(spark):
        assert wide_steps() <= 3
    assert {key: spark.conf.get(key, None) for key in before} == before
    # the export itself is written with these settings
    seen, real = [], exports.wide_row_settings
    monkeypatch.setattr(exports, "wide_row_settings", lambda session: seen.append(session) or real(session))
    export_dated(spark.range(3), scratch, "t", "2024-01-01")
    assert len(seen) == 1
