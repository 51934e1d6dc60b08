"""Month-end market prices from daily quotes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyoutcf.functions.parsing import yyyymm_text

# Coupons quoted in the daily market history: 2.0% to 7.0% by 0.5%.
COUPONS = (20, 25, 30, 35, 40, 45, 50, 55, 60, 65, 70)

DEFAULT_CUTOFF = "2019-12-31"

MONTH_END_COLUMNS = (
    ["qrm_month_end", "qrm_last_business_day", "qrm_prev_date"]
    + [f"qrm_GN30_{c}_px_eom" for c in COUPONS]
    + ["qrm_UST_10Y_px_eom", "qrm_PMMS_px_eom", "meperiod_qrm_market"]
)


def quotes_after(hist_market: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Quotes of months that end after ``cutoff``, by a comparison of dates that reaches the scan."""
    first = (dt.date.fromisoformat(cutoff) + dt.timedelta(days=1)).replace(day=1)
    return hist_market.filter(F.col("Date") >= F.lit(first))


def month_end_prices(hist_market: DataFrame, cutoff: str = DEFAULT_CUTOFF, sort: bool = True) -> DataFrame:
    """Quotes of the last business day of each calendar month.

    The last business day is the latest quoted date of the month; a date
    quoted twice yields two rows. Only months ending strictly after
    ``cutoff`` are kept; others are not read. Each window
    partition is one calendar month, bounded by the days in a month.
    """
    by_month = Window.partitionBy(F.last_day("Date"))
    last_quotes = quotes_after(hist_market, cutoff).withColumn("_last_day", F.max("Date").over(by_month)).filter(
        F.col("Date") == F.col("_last_day")
    )
    out = last_quotes.select(
        F.last_day("Date").alias("qrm_month_end"),
        F.col("Date").alias("qrm_last_business_day"),
        F.col("Prev_Date").alias("qrm_prev_date"),
        *[F.col(f"GN30_{c}_Price").alias(f"qrm_GN30_{c}_px_eom") for c in COUPONS],
        F.col("UST_10Y").alias("qrm_UST_10Y_px_eom"),
        F.col("PMMS30").alias("qrm_PMMS_px_eom"),
        yyyymm_text(F.last_day("Date")).alias("meperiod_qrm_market"),
    )
    return out.orderBy("qrm_month_end") if sort else out


def one_quote_per_month(month_end: DataFrame) -> DataFrame:
    """Month-end quotes with a date quoted twice reduced to its higher quote (by the first price that differs)."""
    quotes = [c for c in month_end.columns if c != "meperiod_qrm_market"]
    best = month_end.groupBy("meperiod_qrm_market").agg(F.max(F.struct(*quotes)).alias("_quote"))
    return best.select(*[F.col("_quote")[c].alias(c) for c in quotes], "meperiod_qrm_market")


def prices_by_coupon(month_end: DataFrame) -> DataFrame:
    """One row per month (``month``, yyyymm) and coupon (percent) with its price.

    A date quoted twice gives the mean of its prices.
    """
    prices = F.explode(F.array(*[F.struct(F.lit(c / 10).alias("coupon"), F.col(f"qrm_GN30_{c}_px_eom").alias("price")) for c in COUPONS]))
    quotes = month_end.select(F.col("meperiod_qrm_market").cast("bigint").alias("month"), prices.alias("_q"))
    return quotes.groupBy("month", "_q.coupon").agg(F.avg("_q.price").alias("market_price"))


def coupon_of_rate(rate: Column) -> Column:
    """The highest quoted coupon (percent) not above a pass-through rate (a fraction), null below the lowest."""
    percent = F.round(rate * 100, 3)
    return F.array_max(F.filter(F.array(*[F.lit(c / 10) for c in COUPONS]), lambda coupon: coupon <= percent))


def market_gaps(panel: DataFrame, hist_market: DataFrame, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Panel months without a month-end quote, with their panel row counts."""
    quoted = (
        quotes_after(hist_market, cutoff)
        .select((F.year("Date") * 100 + F.month("Date")).cast("bigint").alias("MEPeriod_pbo"))
        .distinct()
    )
    counts = panel.groupBy("MEPeriod_pbo").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(quoted, "MEPeriod_pbo", "left_anti")
