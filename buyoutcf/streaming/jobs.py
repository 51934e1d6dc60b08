"""The three streaming jobs: trade outcomes, redelivery P&L and month-end prices.

Each ``start_*`` function returns a started ``StreamingQuery``; ``trigger``
is passed through (for example ``{"availableNow": True}`` to process what
has arrived and stop, or ``{"processingTime": "5 minutes"}``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType

from buyoutcf.operators.market import COUPONS, DEFAULT_CUTOFF, MONTH_END_COLUMNS, quotes_after
from buyoutcf.operators.panel import join_redelivery
from buyoutcf.operators.redelivery import REDELIVERY_PL_COLUMNS, redelivery_pl
from buyoutcf.operators.trades import TRADE, states_from_parts, trade_parts
from buyoutcf.functions.parsing import yyyymm_text
from buyoutcf.sinks.keyed_store import keep_latest_per_folder, read_keyed, replace_by_key
from buyoutcf.sinks.versions import read_folders

# Folders of the trade-outcome table (a hash of the trade key picks one).
OUTCOME_BUCKETS = 64

OUTCOME_SCHEMA = StructType([
    StructField(TRADE, LongType()),
    StructField("path_final", StringType()),
    StructField("first_redelivery_period", LongType()),
    StructField("has_redelivery", BooleanType()),
])


def _start(df_writer, trigger: dict | None) -> StreamingQuery:
    return df_writer.trigger(**(trigger or {"availableNow": True})).start()


# ---------------------------------------------------------------- trade outcomes

def start_trade_outcomes(
    panel_stream: DataFrame,
    pipe_set: DataFrame,
    table_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    buckets: int = OUTCOME_BUCKETS,
) -> StreamingQuery:
    """Keep each trade's final path current in the table at ``table_path``.

    Panel months arrive as a stream; the redelivery records are a static
    table joined to each micro-batch. The per-trade aggregates of the batch
    classification (``trade_parts``) merge the same in any arrival order;
    they live in the stream's state store (checkpointed), and each batch's
    updated trades replace their rows in the outcome table, which is split
    into ``buckets`` folders by a hash of the trade key: a batch rewrites
    only the folders of its trades, so more folders mean smaller rewrites
    when batches touch few trades. Keep ``buckets`` fixed for a table.
    """
    joined = join_redelivery(panel_stream, redelivery_pl(pipe_set, keep_keys=True))
    updates = states_from_parts(trade_parts(joined)).select(*OUTCOME_SCHEMA.fieldNames())
    spark = panel_stream.sparkSession

    def merge(batch: DataFrame, _batch_id: int) -> None:
        replace_by_key(spark, batch, table_path, TRADE, buckets)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, trigger)


def read_trade_outcomes(spark: SparkSession, table_path: str) -> DataFrame:
    """Current final path per trade."""
    return read_keyed(spark, table_path, OUTCOME_SCHEMA).select(TRADE, "path_final")


# ---------------------------------------------------------------- redelivery P&L

PL_SCHEMA = StructType([
    StructField(c, DateType() if c in ("repurchase_date_calc", "settled_date") else (
        StringType() if c in ("Loan_Number", "YearMonth", "Pool_Num", "Management", "Pool_Status",
                              "Type_Dimension", "Loan_Type", "EBO_Investor", "Path_Reperf") else DoubleType()))
    for c in REDELIVERY_PL_COLUMNS
])

def start_redelivery_pl(
    pipe_stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None,
) -> StreamingQuery:
    """Append the P&L of each arriving settled EBO record to a Parquet table.

    Row by row, no state. The file sink records committed files in its own
    log, so a restarted query neither loses nor repeats rows.
    """
    writer = (
        redelivery_pl(pipe_stream).writeStream.format("parquet").outputMode("append")
        .option("path", table_path).option("checkpointLocation", checkpoint)
    )
    return _start(writer, trigger)


def read_redelivery_pl(spark: SparkSession, table_path: str) -> DataFrame:
    """Every P&L row appended so far (only files of committed batches)."""
    return spark.read.schema(PL_SCHEMA).parquet(table_path).select(*REDELIVERY_PL_COLUMNS)


# ---------------------------------------------------------------- month-end prices

MONTH_FOLDER = "meperiod_qrm_market"
MONTH_END_SCHEMA = StructType(
    [StructField(c, DateType()) for c in MONTH_END_COLUMNS[:3]]
    + [StructField(c, DoubleType()) for c in MONTH_END_COLUMNS[3:-1]]
    + [StructField(MONTH_FOLDER, StringType())]
)


def quote_rows(hist_market: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Daily quotes in month-end column form, months ending after ``cutoff``."""
    month_end = F.last_day("Date")
    return quotes_after(hist_market, cutoff).select(
        month_end.alias("qrm_month_end"),
        F.col("Date").alias("qrm_last_business_day"),
        F.col("Prev_Date").alias("qrm_prev_date"),
        *[F.col(f"GN30_{c}_Price").alias(f"qrm_GN30_{c}_px_eom") for c in COUPONS],
        F.col("UST_10Y").alias("qrm_UST_10Y_px_eom"),
        F.col("PMMS30").alias("qrm_PMMS_px_eom"),
        yyyymm_text(month_end).alias(MONTH_FOLDER),
    )


def start_month_end_prices(
    market_stream: DataFrame, table_path: str, checkpoint: str,
    cutoff: str = DEFAULT_CUTOFF, trigger: dict | None = None,
) -> StreamingQuery:
    """Maintain month-end prices as daily quotes arrive.

    Each batch's quotes are merged month by month: a month keeps the rows
    of its latest quoted date, so a later quote of the month replaces the
    month's row and a second row of the same date is added beside it.
    """
    quotes = quote_rows(market_stream, cutoff)
    spark = market_stream.sparkSession

    def merge(batch: DataFrame, batch_id: int) -> None:
        keep_latest_per_folder(spark, batch, batch_id, table_path, MONTH_FOLDER, "qrm_last_business_day")

    writer = quotes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return _start(writer, trigger)


def read_month_end_prices(spark: SparkSession, table_path: str) -> DataFrame:
    """Current month-end prices, sorted by month end (empty before any batch)."""
    stored = read_folders(spark, table_path, MONTH_END_SCHEMA)
    if stored is None:
        return spark.createDataFrame([], MONTH_END_SCHEMA)
    return stored.select(*MONTH_END_COLUMNS).orderBy("qrm_month_end")
