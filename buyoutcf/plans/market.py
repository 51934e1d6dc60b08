"""Jobs on daily market quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyoutcf.operators import market
from buyoutcf.operators.panel import join_market
from buyoutcf.sources import load_table


def market_month_end_prices(spark: SparkSession, folder: str, cutoff: str = market.DEFAULT_CUTOFF) -> DataFrame:
    """Quotes of the last business day of each month ending after ``cutoff``."""
    return market.month_end_prices(load_table(spark, folder, "hist_market"), cutoff)


_PRICES = ", ".join(f"GN30_{coupon}_Price AS qrm_GN30_{coupon}_px_eom" for coupon in market.COUPONS)
_MONTH_END_SELECT = f"""
SELECT last_day(Date) AS qrm_month_end, Date AS qrm_last_business_day, Prev_Date AS qrm_prev_date,
       {_PRICES}, UST_10Y AS qrm_UST_10Y_px_eom, PMMS30 AS qrm_PMMS_px_eom,
       strftime(Date, '%Y%m') AS meperiod_qrm_market
FROM hist_market
WHERE last_day(Date) > DATE '2019-12-31'
QUALIFY rank() OVER (PARTITION BY last_day(Date) ORDER BY Date DESC) = 1
"""

MARKET_MONTH_END_PRICES_SQL = _MONTH_END_SELECT + "ORDER BY qrm_month_end\n"


def panel_join_market(spark: SparkSession, folder: str) -> DataFrame:
    """Each trade month with the month-end market quotes of its period."""
    panel = load_table(spark, folder, "trade_panel").select("PrimeKey_pbo", "trade_period", "MEPeriod_pbo")
    month_end = market.month_end_prices(load_table(spark, folder, "hist_market"), sort=False)
    return join_market(panel, month_end).select(
        "PrimeKey_pbo", "trade_period", "MEPeriod_pbo", *market.MONTH_END_COLUMNS
    )


PANEL_JOIN_MARKET_SQL = f"""
WITH m AS ({_MONTH_END_SELECT})
SELECT p.PrimeKey_pbo, p.trade_period, p.MEPeriod_pbo, m.*
FROM trade_panel p LEFT JOIN m ON p.MEPeriod_pbo = CAST(m.meperiod_qrm_market AS BIGINT)
"""


def market_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Panel months that find no month-end quote."""
    return market.market_gaps(
        load_table(spark, folder, "trade_panel"), load_table(spark, folder, "hist_market")
    )


MARKET_GAPS_SQL = """
WITH quoted AS (
    SELECT DISTINCT CAST(year(Date) * 100 + month(Date) AS BIGINT) AS m
    FROM hist_market WHERE last_day(Date) > DATE '2019-12-31'
)
SELECT MEPeriod_pbo, count(*) AS n_rows FROM trade_panel
WHERE MEPeriod_pbo NOT IN (SELECT m FROM quoted)
GROUP BY MEPeriod_pbo
"""
