"""Jobs that write results to dated folders and read them back.

Exports go under ``<work folder>/exports``, where the work folder is the
session's shared checkpoint folder (``spark.checkpoint.dir``), so every
executor of a cluster sees the same files. Each job returns a DataFrame
read back from what it wrote, which proves the folder is complete.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from buyoutcf.operators.pipeline import flagged_panel
from buyoutcf.plans.cashflows import trade_cashflows
from buyoutcf.sinks.exports import (
    counterparty_rows,
    export_base,
    export_dated,
    folder_row_counts,
    reload_results,
    stored_once,
)
from buyoutcf.sources import load_table

# Folders the partitioned export splits the trimmed panel into.
SPLIT_COLUMNS = ("Investor_pbosale", "path_final")


def cashflow_export(spark: SparkSession, folder: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Write the full cash-flow panel to ``cashflows_<YYYYMMDD>``; return the written rows."""
    path = export_dated(trade_cashflows(spark, folder), export_base(spark), "cashflows", run_date)
    return spark.read.parquet(path)


def investor_subset_export(spark: SparkSession, folder: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Write the cash-flow rows of the counterparties TO and MM to their own dated folder."""
    rows = counterparty_rows(trade_cashflows(spark, folder))
    path = export_dated(rows, export_base(spark), "cashflows_counterparties", run_date)
    return spark.read.parquet(path)


def result_reload(spark: SparkSession, folder: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Export the cash-flow panel, then read it back ready for follow-up work.

    Leftover index columns are dropped and numeric nulls become zero.
    """
    path = export_dated(trade_cashflows(spark, folder), export_base(spark), "cashflows", run_date)
    return reload_results(spark, path)


def partitioned_export(spark: SparkSession, folder: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Write the trimmed panel split into folders by investor and final path.

    Returns one row per folder written with its row count, counted from
    the files on disk; the counts add up to the trimmed panel's rows.
    """
    trimmed = stored_once(flagged_panel(load_table(spark, folder, "trade_panel"), load_table(spark, folder, "pipe_set")))
    path = export_dated(trimmed, export_base(spark), "trimmed_panel_by_path", run_date, partition_by=SPLIT_COLUMNS)
    return folder_row_counts(spark, path, SPLIT_COLUMNS)
