"""Present value and internal rate of return of each trade's dated cash flows.

Time is measured in years of 365 days from the trade's sale date to the
date the month's cash moves (``wire_date_final``); rates are annual,
compounded once a year. Months without a wire date cannot be discounted:
they are left out of both measures and their cash is reported apart.

Plan shape: flows are first summed per (trade, wire date) with map-side
partial aggregation, so a trade repeated in many rows is reduced before
the shuffle and each trade carries at most one flow per distinct date
(a few hundred months at most). The reduced rows are then gathered per
trade into one short array. The present value is a SQL higher-order
function over that array; the root search for the rate of return (a
fixed bisection) runs vectorized over whole Arrow batches of trades.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

TRADE = "PrimeKey_pbo"
DAYS_PER_YEAR = 365.0

# Bisection is on x = ln(1 + rate) in [X_LOW, X_HIGH], i.e. annual rates
# from about -99.995% to about 2.2 million percent; every step halves the
# bracket, so BISECTION_STEPS steps leave it as narrow as a double can tell.
X_LOW, X_HIGH = -10.0, 10.0
BISECTION_STEPS = 80
# Points of that range at which the present value is looked at for a change of
# sign; they lie closest around a rate of zero.
SEARCH_POINTS = X_HIGH * np.sinh(np.linspace(-5, 5, 121)) / math.sinh(5)

# Cash-flow columns valued from each side of the trade.
SIDES = {"investor": "total_cashflows_investor", "servicer": "total_cashflows_servicer"}


def trade_flows(cash_flows: DataFrame) -> DataFrame:
    """One row per trade with its dated flows as short arrays.

    Columns: trade key, sale date (earliest), investor, final path,
    ``n_flow_dates``, and per side an array of (years, cf) structs in date
    order plus ``<side>_undated``, the cash of months with no wire date.
    """
    wire = F.to_date(F.col("wire_date_final"), "yyyy-MM-dd")
    per_date = cash_flows.groupBy(TRADE, wire.alias("wire_date")).agg(
        F.min("PBOSale_SaleDate").alias("sale_date"),
        F.max("Investor_pbosale").alias("Investor_pbosale"),
        F.max("path_final").alias("path_final"),
        *[F.sum(col).alias(side) for side, col in SIDES.items()],
    )
    dated = F.col("wire_date").isNotNull()
    point = F.struct("wire_date", *SIDES)
    per_trade = per_date.groupBy(TRADE).agg(
        F.min("sale_date").alias("sale_date"),
        F.max("Investor_pbosale").alias("Investor_pbosale"),
        F.max("path_final").alias("path_final"),
        F.count_if(dated).alias("n_flow_dates"),
        F.array_sort(F.collect_list(F.when(dated, point))).alias("_points"),
        *[F.coalesce(F.sum(F.when(~dated, F.col(side))), F.lit(0.0)).alias(f"{side}_undated") for side in SIDES],
    )
    return per_trade.withColumns(
        {f"{side}_flows": F.transform("_points", _year_fraction(side)) for side in SIDES}
    ).drop("_points")


def _year_fraction(side: str):
    """Element function: a (wire_date, sides...) point to its (years, cf) struct."""

    def to_years(point: Column) -> Column:
        years = F.datediff(point["wire_date"], F.col("sale_date")) / F.lit(DAYS_PER_YEAR)
        return F.struct(years.alias("years"), point[side].alias("cf"))

    return to_years


def trade_npv(cash_flows: DataFrame, annual_rate: float = 0.05) -> DataFrame:
    """Net present value per trade at ``annual_rate`` for investor and servicer.

    Columns: trade key, investor, final path, sale date, number of dated
    flows, and per side the present value, the undiscounted sum and the
    cash of months with no wire date (in neither of the two).
    """
    if annual_rate <= -1.0:
        raise ValueError("annual_rate must be above -100%")
    flows = trade_flows(cash_flows)
    x = F.lit(math.log1p(annual_rate))
    cols = {}
    for side in SIDES:
        arr = F.col(f"{side}_flows")
        cols[f"{side}_npv"] = _npv_at(arr, x)
        cols[f"{side}_undiscounted"] = F.aggregate(arr, F.lit(0.0), lambda acc, f: acc + f["cf"])
    out = flows.withColumns(cols).withColumn("annual_rate", F.lit(float(annual_rate)))
    return out.select(
        TRADE, "Investor_pbosale", "path_final", "sale_date", "n_flow_dates", "annual_rate",
        *[f"{side}_{m}" for side in SIDES for m in ("npv", "undiscounted", "undated")],
    )


def _npv_at(flows: Column, x: Column) -> Column:
    """Sum of cf * exp(-x * years) over an array of (years, cf) structs."""
    return F.aggregate(flows, F.lit(0.0), lambda acc, f: acc + f["cf"] * F.exp(-x * f["years"]))


def _sign_changes(flows: Column) -> Column:
    """Times the sign flips along the date-ordered non-zero flows."""
    signs = F.filter(F.transform(flows, lambda f: F.signum(f["cf"])), lambda s: s != 0)
    steps = F.sequence(F.lit(1), F.size(signs) - 1)
    return F.when(F.size(signs) < 2, F.lit(0)).otherwise(
        F.size(F.filter(steps, lambda i: F.element_at(signs, i) != F.element_at(signs, i + 1)))
    )


# Trades solved together in one matrix; bounds the padded matrix to
# IRR_CHUNK_ROWS x (most dates of a trade in the chunk) doubles.
IRR_CHUNK_ROWS = 2048


def _bisect_rates(years: np.ndarray, cfs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Annual rates solving sum cf * exp(-x * years) == 0, one per row, by bisection on x.

    ``years`` and ``cfs`` are (rows, width) matrices padded with zeros. Of
    several rates the one nearest to zero is taken, measured on x. NaN where the
    present value changes its sign nowhere in the range or all flows are zero.
    """

    def npv(x):
        return (cfs * np.exp(-x[:, None] * years)).sum(axis=1)

    n = len(years)
    lo, hi, f_lo = np.full(n, np.nan), np.full(n, np.nan), np.zeros(n)
    far = np.full(n, np.inf)
    at, f_at = SEARCH_POINTS[0], npv(np.full(n, SEARCH_POINTS[0]))
    for x in SEARCH_POINTS[1:]:
        f_x = npv(np.full(n, x))
        nearer = (np.sign(f_at) * np.sign(f_x) <= 0) & (abs(at + x) < far)
        lo[nearer], hi[nearer], f_lo[nearer], far[nearer] = at, x, f_at[nearer], abs(at + x)
        at, f_at = x, f_x
    has_root = np.isfinite(far) & (lengths > 0) & (cfs != 0).any(axis=1)
    lo, hi = np.where(has_root, lo, 0.0), np.where(has_root, hi, 0.0)
    for _ in range(BISECTION_STEPS):
        mid = (lo + hi) / 2
        f_mid = npv(mid)
        same = np.sign(f_mid) == np.sign(f_lo)
        lo, hi, f_lo = np.where(same, mid, lo), np.where(same, hi, mid), np.where(same, f_mid, f_lo)
    return np.where(has_root, np.expm1((lo + hi) / 2), np.nan)


@F.pandas_udf(DoubleType())
def _irr_batch(years: pd.Series, cfs: pd.Series) -> pd.Series:
    """Rates of a batch of trades: each row one trade's arrays of year fractions and flows."""
    out = np.full(len(years), np.nan)
    for start in range(0, len(years), IRR_CHUNK_ROWS):
        t_rows = years.iloc[start:start + IRR_CHUNK_ROWS].to_numpy()
        c_rows = cfs.iloc[start:start + IRR_CHUNK_ROWS].to_numpy()
        lengths = np.fromiter((len(a) for a in t_rows), dtype=np.int64, count=len(t_rows))
        width = max(int(lengths.max()), 1)
        t_mat, c_mat = np.zeros((len(t_rows), width)), np.zeros((len(t_rows), width))
        if lengths.sum():
            row = np.repeat(np.arange(len(t_rows)), lengths)
            col = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            t_mat[row, col] = np.concatenate(t_rows)
            c_mat[row, col] = np.concatenate(c_rows)
        out[start:start + len(t_rows)] = _bisect_rates(t_mat, c_mat, lengths)
    return pd.Series(out).where(~np.isnan(out), None)


def irr_from_flows(flows: Column) -> Column:
    """Annual rate r with sum cf / (1 + r) ** years == 0, by bisection.

    Null when no rate in the search range does so (e.g. all flows of one
    sign) or all flows are zero. Of several such rates, the one nearest to zero.

    The search runs in an Arrow-batched pandas UDF that solves a whole
    batch of trades at once as numpy matrices. Written as nested SQL
    higher-order functions (which Spark interprets, no code generation)
    the same bisection took about ten times longer.
    """
    return _irr_batch(flows.getField("years"), flows.getField("cf"))


def trade_irr(cash_flows: DataFrame) -> DataFrame:
    """Internal rate of return per trade for investor and servicer.

    Columns: trade key, investor, final path, sale date, number of dated
    flows, and per side the rate, the number of sign changes of its flows
    (one for a plain buy-then-collect trade), the present value at the
    found rate as a check (near zero) and the cash of undated months.
    """
    flows = trade_flows(cash_flows)
    cols = {}
    for side in SIDES:
        arr = F.col(f"{side}_flows")
        cols[f"{side}_irr"] = irr_from_flows(arr)
        cols[f"{side}_sign_changes"] = _sign_changes(arr)
    out = flows.withColumns(cols)
    checks = {
        f"{side}_npv_at_irr": F.when(
            F.col(f"{side}_irr").isNotNull(), _npv_at(F.col(f"{side}_flows"), F.log1p(F.col(f"{side}_irr")))
        )
        for side in SIDES
    }
    return out.withColumns(checks).select(
        TRADE, "Investor_pbosale", "path_final", "sale_date", "n_flow_dates",
        *[f"{side}_{m}" for side in SIDES for m in ("irr", "sign_changes", "npv_at_irr", "undated")],
    )
