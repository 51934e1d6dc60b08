"""Streaming jobs run over the input tables until everything present is processed.

Each job streams its table from the input folder, stops once all present
files are processed (``availableNow``) and returns the table it keeps. Table
and checkpoint live in the folder ``store``: called again with the same one, a
job resumes where it stopped and takes only files it has not seen. Without it
each call starts anew in a folder of its own under the session's work folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from buyoutcf.operators.market import DEFAULT_CUTOFF
from buyoutcf.session import work_dir
from buyoutcf.sources import load_table
from buyoutcf.sources.tables import table_path
from buyoutcf.streaming import jobs
from buyoutcf.streaming.sources import stream_table


def _run_folder(spark: SparkSession, name: str, store: str | None) -> tuple[str, str]:
    base = store or f"{work_dir(spark)}/streams/{name}_{uuid.uuid4().hex}"
    return f"{base}/table", f"{base}/checkpoint"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def trade_outcomes_stream(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Final path per trade, kept current as panel months stream in."""
    table, checkpoint = _run_folder(spark, "trade_outcomes", store)
    panel = stream_table(spark, table_path(folder, "trade_panel"), "trade_panel")
    _finish(jobs.start_trade_outcomes(panel, load_table(spark, folder, "pipe_set"), table, checkpoint))
    return jobs.read_trade_outcomes(spark, table)


def redelivery_pl_stream(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Redelivery P&L appended as redelivery records stream in."""
    table, checkpoint = _run_folder(spark, "redelivery_pl", store)
    records = stream_table(spark, table_path(folder, "pipe_set"), "pipe_set")
    _finish(jobs.start_redelivery_pl(records, table, checkpoint))
    return jobs.read_redelivery_pl(spark, table)


def market_month_end_incremental(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF, store: str | None = None) -> DataFrame:
    """Month-end prices maintained as daily quotes stream in."""
    table, checkpoint = _run_folder(spark, "month_end_prices", store)
    quotes = stream_table(spark, table_path(folder, "hist_market"), "hist_market")
    _finish(jobs.start_month_end_prices(quotes, table, checkpoint, cutoff))
    return jobs.read_month_end_prices(spark, table)
