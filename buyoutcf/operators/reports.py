"""Portfolio reports over trades, outcomes and cash flows.

All of them aggregate with map-side partial aggregation, so a hot group
(one investor holding a large share of rows) is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buyoutcf.functions.parsing import yyyymm
from buyoutcf.operators.broadcast import split_by_keys
from buyoutcf.operators.panel import is_redelivered
from buyoutcf.operators.trades import PENDING, SETTLED_PATHS, states_from_parts, trade_parts

TRADE = "PrimeKey_pbo"


def outcome_counts_by_investor(joined: DataFrame) -> DataFrame:
    """Trades and their original balance per investor and final path.

    joined: the panel with its redelivery records. A trade's investor is the
    smallest investor code among its rows, its balance the largest original sale
    balance; both come from the pass that finds its final path.
    """
    parts = trade_parts(
        joined, F.min("Investor_pbosale").alias("Investor_pbosale"), F.max("PBOSale_SaleUPB_Orig").alias("_balance")
    )
    return (
        states_from_parts(parts, "Investor_pbosale", "_balance")
        .groupBy("Investor_pbosale", "path_final")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.coalesce(F.sum("_balance"), F.lit(0.0)).alias("orig_upb"),
        )
    )


def redelivery_rate_by_cohort(joined: DataFrame) -> DataFrame:
    """Share of trades redelivered, by month of sale."""
    per_trade = joined.groupBy(TRADE).agg(
        yyyymm(F.min("PBOSale_SaleDate")).alias("cohort"),
        F.bool_or(F.coalesce(is_redelivered(), F.lit(False))).alias("_redelivered"),
    )
    return (
        per_trade.groupBy("cohort")
        .agg(
            F.count(F.lit(1)).alias("n_trades"),
            F.count_if(F.col("_redelivered")).alias("n_redelivered"),
        )
        .withColumn("redelivery_rate", F.col("n_redelivered") / F.col("n_trades"))
    )


def cohort_outcome_curve(joined: DataFrame) -> DataFrame:
    """Share of each sale month's trades that have ended in each outcome, by months since sale.

    joined: the panel with its redelivery records. Every cohort has every outcome at
    every age up to the panel's last month. The pass that classifies trades also
    counts them per cohort, outcome and last month; all that follows works on that
    small table.
    """
    def months(yyyymm_: Column) -> Column:
        return F.floor(yyyymm_ / 100) * 12 + yyyymm_ % 100

    parts = trade_parts(joined, yyyymm(F.min("PBOSale_SaleDate")).alias("sale_month"), F.max("MEPeriod_pbo").alias("_last"))
    ended = F.when(F.col("path_final") != PENDING, F.greatest("terminal_period", F.lit(0)))
    counts = states_from_parts(parts, "sale_month", "_last").groupBy(
        "sale_month", "path_final", F.when(F.col("terminal_period").isNotNull(), ended).alias("months_since_sale")
    ).agg(F.count(F.lit(1)).alias("_ended"), F.max("_last").alias("_last"))
    cohorts = counts.groupBy("sale_month").agg(F.sum("_ended").alias("n_trades"), F.max("_last").alias("_last"))
    age = months(F.max("_last").over(Window.partitionBy())) - months(F.col("sale_month"))
    grid = (
        cohorts.select("sale_month", "n_trades", age.alias("_age")).filter("_age >= 0")
        .select("sale_month", "n_trades", F.explode(F.sequence(F.lit(0).cast("bigint"), "_age")).alias("months_since_sale"))
        .withColumn("path_final", F.explode(F.array(*map(F.lit, SETTLED_PATHS))))
    )
    cell = ["sale_month", "months_since_sale", "path_final"]
    by_then = Window.partitionBy("sale_month", "path_final").orderBy("months_since_sale")
    n_ended = F.coalesce(F.sum("_ended").over(by_then), F.lit(0))
    return (
        grid.join(counts.drop("_last"), cell, "left")
        .select(*cell, "n_trades", n_ended.alias("n_ended"))
        .withColumn("share_ended", F.col("n_ended") / F.col("n_trades"))
    )


def time_to_redelivery(first_periods: DataFrame) -> DataFrame:
    """Distribution of months from sale to first redelivery.

    The share's denominator is a window over the aggregated table, which
    has one row per distinct month count and so stays small.
    """
    counts = first_periods.groupBy(F.col("first_redelivery_period").alias("months_to_redelivery")).agg(
        F.count(F.lit(1)).alias("n_trades")
    )
    total = F.sum("n_trades").over(Window.partitionBy())
    return counts.withColumn("share", F.col("n_trades") / total)


def weighted_average_life(terminal: DataFrame) -> DataFrame:
    """Balance-weighted average terminal month per investor and final path.

    terminal: the trimmed panel with its terminal-month columns, repeated rows
    included. Null where no balance is left in any terminal month.
    """
    balance = F.sum(F.col("terminal_path_flag") * F.col("CurrentPrincipalBalanceAmt"))
    months = F.sum("terminal_path_x_current_upb_x_trade_period")
    return terminal.groupBy("Investor_pbosale", "path_final").agg(
        F.when(balance != 0, months / balance).alias("wal_months")
    )


def npv_by_investor(cash_flows: DataFrame, panel: DataFrame, rate: float = 0.05) -> DataFrame:
    """Present value of investor cash per investor and final path.

    Cash is discounted from the day it moves to the trade's first sale date in
    the panel, in years of 365 days. Cash of months without such a day is summed
    apart.
    """
    if rate <= -1.0:
        raise ValueError("rate must be above -100%")
    sales = panel.groupBy(TRADE).agg(F.min("PBOSale_SaleDate").alias("_sold"))
    flows = cash_flows.select(TRADE, "Investor_pbosale", "path_final", "wire_date_final", "total_cashflows_investor").join(sales, TRADE)
    years = F.date_diff(F.to_date("wire_date_final", "yyyy-MM-dd"), F.col("_sold")) / 365.0
    cash = F.col("total_cashflows_investor")
    return flows.groupBy("Investor_pbosale", "path_final").agg(
        F.count_distinct(TRADE).alias("n_trades"),
        F.coalesce(F.sum(cash / F.pow(F.lit(1.0 + rate), years)), F.lit(0.0)).alias("npv"),
        F.coalesce(F.sum(F.when(years.isNull(), cash)), F.lit(0.0)).alias("undated_cash"),
    )


SERVICER_PNL_TERMS = (
    "orig_settle_fs_servicer_principal", "servicer_fs_principal_paidto_gnma", "ia_total_SSEServiceFee", "redelivery_fee",
    "servicer_redelivery_premium_dlr", "servicer_debrate_savings", "servicer_prin_from_shortfall",
)


def servicer_cash() -> Column:
    """What the servicer earns in a month.

    Settlement interest and the repurchase at price are received and paid on, so
    they are left out.
    """
    return sum((F.col(term) for term in SERVICER_PNL_TERMS), -F.col("repurchase_interest"))


def servicer_pnl_by_sale_month(cash_flows: DataFrame, panel: DataFrame) -> DataFrame:
    """What the servicer earns per sale month and final path."""
    first = F.min("PBOSale_SaleDate")
    sales = panel.groupBy(TRADE).agg((F.year(first) * 100 + F.month(first)).cast("bigint").alias("sale_month"))
    flows = cash_flows.select(TRADE, "path_final", servicer_cash().alias("_cash")).join(sales, TRADE)
    return flows.groupBy("sale_month", "path_final").agg(
        F.count_distinct(TRADE).alias("n_trades"), F.sum("_cash").alias("servicer_cash"),
    )


def investor_balance_by_month(panel: DataFrame) -> DataFrame:
    """Outstanding balance and active trades per investor and month (exact repeats once).

    Most trade months have one row, of which the four columns used here go straight
    into the sums; whole rows are compared only where a trade month has several.
    """
    key = [TRADE, "MEPeriod_pbo"]
    used = ["Investor_pbosale", *key, "CurrentPrincipalBalanceAmt"]
    repeated = panel.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select(*key)
    several, single = split_by_keys(panel, repeated, key)
    return (
        single.select(*used).unionAll(several.dropDuplicates().select(*used))
        .groupBy("Investor_pbosale", "MEPeriod_pbo")
        .agg(
            F.count_distinct(TRADE).alias("n_trades"),
            F.sum("CurrentPrincipalBalanceAmt").alias("balance"),
        )
    )


def approx_distinct_loans_by_investor_month(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct loans per investor and month.

    Sketches merge map-side, so the cost does not depend on group size.
    """
    return panel.groupBy("Investor_pbosale", "MEPeriod_pbo").agg(
        F.approx_count_distinct("LoanId", rsd).alias("n_loans_approx")
    )


def approx_balance_quantiles(panel: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of current balance per investor.

    Rank error is at most n / ``accuracy``; quantile sketches merge map-side.
    """
    q = F.percentile_approx("CurrentPrincipalBalanceAmt", [0.5, 0.9], accuracy)
    return (
        panel.filter(F.col("CurrentPrincipalBalanceAmt").isNotNull())
        .groupBy("Investor_pbosale")
        .agg(q.alias("_q"))
        .select("Investor_pbosale", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def settlement_summary_by_investor(funded: DataFrame) -> DataFrame:
    """Settlement principal and accrued interest paid per investor and sale month."""
    return funded.groupBy(
        "Investor_pbosale", yyyymm(F.col("PBOSale_SaleDate")).alias("sale_month")
    ).agg(
        F.count_distinct(TRADE).alias("n_trades"),
        (-F.sum("orig_settle_fs_investor_principal")).alias("principal"),
        (-F.sum("orig_settle_fs_investor_interest")).alias("interest"),
    )


def redelivery_fee_summary(joined_with_fees: DataFrame) -> DataFrame:
    """Fees owed per redelivery investor and fee level (matched months only)."""
    return (
        joined_with_fees.filter(is_redelivered())
        .groupBy(F.col("EBO_Investor_y").alias("Other"), "redelivery_fee")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("total_fee", F.col("n_rows") * F.col("redelivery_fee"))
    )


def liquidation_remittance_report(derived: DataFrame) -> DataFrame:
    """Claim tie-out, one row per liquidated terminal month."""
    return derived.filter(F.col("liquidation_flag") == 1).select(
        "PrimeKey_pbo", "trade_period", "LoanId", "LoanSubStatusId",
        "remit_expected_claims_upb", "remit_expected_claims_interest",
        "remit_interest_paid_prior_periods", "remit_sales_proceeds", "remit_total_due_investor",
    )
