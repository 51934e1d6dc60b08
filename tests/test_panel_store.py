"""Merging deliveries into a month-split stored panel, on hand-made rows."""

from __future__ import annotations

import os

import pytest

from buyoutcf.sinks.panel_store import read_stored, store_panel, upsert_months
from buyoutcf.sinks import versions
from buyoutcf.sinks.versions import replaced_folders

SCHEMA = "PrimeKey_pbo bigint, trade_period bigint, MEPeriod_pbo bigint, bal double"


def test_upsert_replaces_restated_and_adds_new(spark, scratch):
    path = os.path.join(scratch, "panel")
    stored = spark.createDataFrame([
        (1, 0, 202101, 100.0), (1, 1, 202102, 90.0), (1, 1, 202102, 90.0),  # a repeated row
        (2, 0, 202101, 50.0), (3, 0, 202101, 7.0), (4, 0, 202012, 5.0),
    ], SCHEMA)
    store_panel(stored, path)
    delivered = spark.createDataFrame([
        (1, 1, 202102, 89.0),  # restates both copies of trade 1, month 1
        (2, 0, 202101, 49.0), (2, 0, 202101, 49.0),  # restated, delivered twice: both kept
        (1, 2, 202103, 80.0),  # a new month
        (3, None, 202101, 8.0),  # a restated row without period replaces the old one
    ], SCHEMA)
    report = upsert_months(spark, path, delivered)
    assert report.months_rewritten == (202101, 202102, 202103)
    assert report.rows_delivered == 5 and report.rows_replaced == 4
    assert _rows(spark, path) == sorted([
        (1, 0, 202101, 100.0), (1, 1, 202102, 89.0), (2, 0, 202101, 49.0), (2, 0, 202101, 49.0),
        (3, None, 202101, 8.0), (1, 2, 202103, 80.0), (4, 0, 202012, 5.0),
    ], key=str)
    assert sorted(f.split("=")[-1] for f in replaced_folders(spark, path)) == ["202101", "202102"]


def _rows(spark, path):
    return sorted((tuple(r) for r in read_stored(spark, path, spark.createDataFrame([], SCHEMA)).collect()), key=str)


def test_merge_cut_off_before_its_end_changes_nothing(spark, scratch):
    path = os.path.join(scratch, "panel")
    store_panel(spark.createDataFrame([(9, 3, 202104, 1.0), (9, 4, 202105, 2.0)], SCHEMA), path)
    before = _rows(spark, path)
    delivered = spark.createDataFrame([(9, 4, 202105, 1.5)], SCHEMA)
    upsert_months(spark, path, delivered)
    # as if the writer had stopped after its files and before the list that ends a write
    os.rename(os.path.join(path, "_version=2", versions.CURRENT), os.path.join(scratch, "list"))
    assert _rows(spark, path) == before
    upsert_months(spark, path, delivered)
    assert _rows(spark, path) == [(9, 3, 202104, 1.0), (9, 4, 202105, 1.5)]


def test_second_panel_at_one_place_is_refused(spark, scratch):
    panel = spark.createDataFrame([(9, 3, 202104, 1.0)], SCHEMA)
    store_panel(panel, os.path.join(scratch, "panel"))
    with pytest.raises(FileExistsError):
        store_panel(panel, os.path.join(scratch, "panel"))


def test_reading_takes_one_list_however_many_versions(spark, scratch, monkeypatch):
    path = os.path.join(scratch, "panel")
    store_panel(spark.createDataFrame([(9, 3, 202104, 1.0), (9, 4, 202105, 2.0)], SCHEMA), path)
    for i in range(12):
        upsert_months(spark, path, spark.createDataFrame([(9, 4, 202105, float(i))], SCHEMA))
    listed, children = [], versions._children
    monkeypatch.setattr(versions, "_children", lambda spark, at: listed.append(at) or children(spark, at))
    assert _rows(spark, path) == [(9, 3, 202104, 1.0), (9, 4, 202105, 11.0)]
    assert listed == [path]
    assert len(replaced_folders(spark, path)) == 12


def test_tasks_read_little_while_a_panel_is_stored(spark, scratch, monkeypatch):
    key, seen, spread = "spark.sql.files.maxPartitionBytes", [], versions.spread_for_folders
    monkeypatch.setattr(versions, "spread_for_folders", lambda *args: seen.append(int(spark.conf.get(key))) or spread(*args))
    before = spark.conf.get(key)
    store_panel(spark.createDataFrame([(9, 3, 202104, 1.0)], SCHEMA), os.path.join(scratch, "panel"))
    assert len(seen) == 1 and seen[0] <= versions.SCAN_BYTES
    assert spark.conf.get(key) == before
