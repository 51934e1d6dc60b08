"""Jobs on the joined panel: redelivery join, the cut, and trade classification."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.operators import trades
from buyoutcf.operators.pipeline import flagged_panel, joined_panel, panel_with_states
from buyoutcf.plans.sql_common import JOINED_CTE, TRIMMED_CTE
from buyoutcf.sinks.exports import export_base, export_dated
from buyoutcf.sources import load_table


def _joined(spark: SparkSession, folder: str) -> DataFrame:
    return joined_panel(load_table(spark, folder, "trade_panel"), load_table(spark, folder, "pipe_set"))


def _flagged(spark: SparkSession, folder: str) -> DataFrame:
    return flagged_panel(load_table(spark, folder, "trade_panel"), load_table(spark, folder, "pipe_set"))


def panel_join_redelivery(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade month with the settled EBO redelivery records of its loan and month."""
    return _joined(spark, folder).select(
        "PrimeKey_pbo", "trade_period", "LoanId", "MEPeriod_pbo",
        "EBO_Investor_x", "Loan_Number", "Management", "EBO_Investor_y",
    )


PANEL_JOIN_REDELIVERY_SQL = f"""
WITH {JOINED_CTE}
SELECT PrimeKey_pbo, trade_period, LoanId, MEPeriod_pbo, EBO_Investor_x, Loan_Number, Management, EBO_Investor_y
FROM joined
"""


def trim_after_redelivery(spark: SparkSession, folder: str) -> DataFrame:
    """Months up to each trade's first redelivery (later months dropped)."""
    return _flagged(spark, folder).select("PrimeKey_pbo", "trade_period", "MEPeriod_pbo", "Management")


TRIM_AFTER_REDELIVERY_SQL = f"""
WITH {TRIMMED_CTE}
SELECT PrimeKey_pbo, trade_period, MEPeriod_pbo, Management FROM trimmed
"""


def trim_flag(spark: SparkSession, folder: str) -> DataFrame:
    """All joined months, flagging those after the trade's first redelivery."""
    with_state = panel_with_states(load_table(spark, folder, "trade_panel"), load_table(spark, folder, "pipe_set"))
    return with_state.select(
        "PrimeKey_pbo", "trade_period", "MEPeriod_pbo",
        trades.trim_flag().alias("trade_period_to_filter_out"),
    )


TRIM_FLAG_SQL = f"""
WITH {JOINED_CTE},
firsts AS (
    SELECT PrimeKey_pbo, min(CASE WHEN matched THEN trade_period END) AS first_period
    FROM joined GROUP BY PrimeKey_pbo
)
SELECT j.PrimeKey_pbo, j.trade_period, j.MEPeriod_pbo,
       CASE WHEN coalesce(j.trade_period > f.first_period, false) THEN 1 ELSE 0 END AS trade_period_to_filter_out
FROM joined j JOIN firsts f USING (PrimeKey_pbo)
"""


def trim_strict_unredelivered_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Trades with no matched redelivery record."""
    return trades.unredelivered_trades(_joined(spark, folder))


TRIM_STRICT_UNREDELIVERED_KEYS_SQL = f"""
WITH {JOINED_CTE}
SELECT PrimeKey_pbo FROM joined GROUP BY PrimeKey_pbo HAVING NOT bool_or(matched)
"""


def first_redelivery_period(spark: SparkSession, folder: str) -> DataFrame:
    """First redelivery period and month per redelivered trade."""
    return trades.first_redelivery_periods(_joined(spark, folder))


FIRST_REDELIVERY_PERIOD_SQL = f"""
WITH {JOINED_CTE},
firsts AS (
    SELECT PrimeKey_pbo, min(trade_period) AS first_redelivery_period
    FROM joined WHERE matched AND trade_period IS NOT NULL GROUP BY PrimeKey_pbo
)
SELECT f.PrimeKey_pbo, f.first_redelivery_period, min(j.MEPeriod_pbo) AS first_redelivery_month
FROM firsts f JOIN joined j
  ON j.PrimeKey_pbo = f.PrimeKey_pbo AND j.trade_period = f.first_redelivery_period AND j.matched
GROUP BY f.PrimeKey_pbo, f.first_redelivery_period
"""


def final_path(spark: SparkSession, folder: str) -> DataFrame:
    """How each trade ended: Cure, Mod, PIF, FC, SSDIL or PENDING."""
    return trades.trade_states(_joined(spark, folder)).select("PrimeKey_pbo", "path_final")


FINAL_PATH_SQL = f"""
WITH {TRIMMED_CTE}
SELECT PrimeKey_pbo, path_final FROM paths
"""


def terminal_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Last retained month of each trade."""
    return _flagged(spark, folder).select("PrimeKey_pbo", "trade_period", "terminal_path_flag")


TERMINAL_FLAG_SQL = f"""
WITH {TRIMMED_CTE}
SELECT PrimeKey_pbo, trade_period, terminal_path_flag FROM trimmed
"""


def pending_redeliverable_flag(spark: SparkSession, folder: str) -> DataFrame:
    """First redelivery-eligible month of pending trades."""
    return _flagged(spark, folder).select(
        "PrimeKey_pbo", "trade_period", "trade_period_min_pending_redeliverable_flag"
    )


PENDING_REDELIVERABLE_FLAG_SQL = f"""
WITH {TRIMMED_CTE}
SELECT PrimeKey_pbo, trade_period, trade_period_min_pending_redeliverable_flag FROM trimmed
"""


def final_path_detailed(spark: SparkSession, folder: str) -> DataFrame:
    """Pending trades split into redeliverable and other."""
    states = trades.trade_states(_joined(spark, folder))
    detailed = (
        F.when(F.col("path_final") != trades.PENDING, F.col("path_final"))
        .when(F.col("pending_eligible_period").isNotNull(), F.lit(trades.PENDING_REDELIVERABLE))
        .otherwise(F.lit(trades.PENDING_OTHER))
    )
    return states.select("PrimeKey_pbo", "path_final", detailed.alias("path_final_detailed"))


FINAL_PATH_DETAILED_SQL = f"""
WITH {TRIMMED_CTE}
SELECT PrimeKey_pbo, path_final,
       CASE WHEN path_final <> 'PENDING' THEN path_final
            WHEN min_elig_period IS NOT NULL THEN 'PENDING_REDELIVERABLE'
            ELSE 'PENDING_OTHER' END AS path_final_detailed
FROM paths
"""


def periods_per_key(spark: SparkSession, folder: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Retained months per trade (second-source key).

    The counts are written to the dated export ``periods_per_key``, and keys of the
    panel that kept no month, normally none, to ``keys_without_periods``.
    """
    counts = (
        _flagged(spark, folder)
        .filter(F.col("PrimeKey").isNotNull())
        .groupBy("PrimeKey")
        .agg(F.count(F.lit(1)).alias("n_periods"))
    )
    path = export_dated(counts, export_base(spark), "periods_per_key", run_date)
    counts = spark.read.schema(counts.schema).parquet(path)
    missing = keys_without_periods(load_table(spark, folder, "trade_panel"), counts)
    export_dated(missing, export_base(spark), "keys_without_periods", run_date)
    return counts


def keys_without_periods(panel: DataFrame, counts: DataFrame) -> DataFrame:
    """Keys of the panel that have no count; a completeness check that should come back empty."""
    return panel.select("PrimeKey").filter(F.col("PrimeKey").isNotNull()).distinct().join(counts, "PrimeKey", "left_anti")


PERIODS_PER_KEY_SQL = f"""
WITH {TRIMMED_CTE}
SELECT PrimeKey, count(*) AS n_periods FROM trimmed WHERE PrimeKey IS NOT NULL GROUP BY PrimeKey
"""
