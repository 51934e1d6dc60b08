"""Portfolio reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyoutcf.operators import cashflows as cf
from buyoutcf.operators import reports, trades
from buyoutcf.operators.pipeline import flagged_panel, joined_panel
from buyoutcf.plans.cashflows import _REMIT_CTE, _FEE_SQL, cash_totals
from buyoutcf.plans.sql_common import JOINED_CTE, SETTLE_DAYS_SQL, TRIMMED_CTE
from buyoutcf.sources import load_table


def _panel(spark, folder):
    return load_table(spark, folder, "trade_panel")


def _joined(spark, folder):
    return joined_panel(_panel(spark, folder), load_table(spark, folder, "pipe_set"))


def outcome_counts_by_investor(spark: SparkSession, folder: str) -> DataFrame:
    """Number and original balance of trades per investor and final path."""
    return reports.outcome_counts_by_investor(_joined(spark, folder))


OUTCOME_COUNTS_BY_INVESTOR_SQL = f"""
WITH {TRIMMED_CTE},
per_trade AS (
    SELECT PrimeKey_pbo, min(Investor_pbosale) AS Investor_pbosale, max(PBOSale_SaleUPB_Orig) AS bal
    FROM trade_panel GROUP BY PrimeKey_pbo
)
SELECT t.Investor_pbosale, p.path_final, count(*) AS n_trades, coalesce(sum(t.bal), 0e0) AS orig_upb
FROM per_trade t JOIN paths p USING (PrimeKey_pbo)
GROUP BY t.Investor_pbosale, p.path_final
"""


def redelivery_rate_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Share of trades redelivered per month of sale."""
    return reports.redelivery_rate_by_cohort(_joined(spark, folder))


REDELIVERY_RATE_BY_COHORT_SQL = f"""
WITH {JOINED_CTE},
per_trade AS (
    SELECT PrimeKey_pbo, CAST(year(min(PBOSale_SaleDate)) * 100 + month(min(PBOSale_SaleDate)) AS BIGINT) AS cohort,
           bool_or(matched) AS r
    FROM joined GROUP BY PrimeKey_pbo
)
SELECT cohort, count(*) AS n_trades, count_if(r) AS n_redelivered, count_if(r) / count(*) AS redelivery_rate
FROM per_trade GROUP BY cohort
"""


def time_to_redelivery(spark: SparkSession, folder: str) -> DataFrame:
    """Distribution of months from sale to first redelivery."""
    return reports.time_to_redelivery(trades.first_redelivery_periods(_joined(spark, folder)))


TIME_TO_REDELIVERY_SQL = f"""
WITH {JOINED_CTE},
f AS (SELECT PrimeKey_pbo, min(trade_period) AS m FROM joined WHERE matched AND trade_period IS NOT NULL GROUP BY 1),
c AS (SELECT m AS months_to_redelivery, count(*) AS n_trades FROM f GROUP BY m)
SELECT months_to_redelivery, n_trades, n_trades / sum(n_trades) OVER () AS share FROM c
"""


def weighted_average_life(spark: SparkSession, folder: str) -> DataFrame:
    """Balance-weighted average terminal month per investor and final path."""
    return reports.weighted_average_life(cf.cash_flow_columns(flagged_panel(_panel(spark, folder), load_table(spark, folder, "pipe_set"))))


def trade_npv_by_investor(spark: SparkSession, folder: str, rate: float = 0.05) -> DataFrame:
    """Present value of investor cash per investor and final path, for counterparty reporting."""
    return reports.npv_by_investor(cash_totals(spark, folder), _panel(spark, folder), rate)


def servicer_pnl_by_sale_month(spark: SparkSession, folder: str) -> DataFrame:
    """Servicer earnings per sale month and final path, to follow buyout cohorts over time."""
    return reports.servicer_pnl_by_sale_month(cash_totals(spark, folder), _panel(spark, folder))


def investor_balance_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding balance and active trades per investor and month."""
    return reports.investor_balance_by_month(_panel(spark, folder))


INVESTOR_BALANCE_BY_MONTH_SQL = """
SELECT Investor_pbosale, MEPeriod_pbo, count(DISTINCT PrimeKey_pbo) AS n_trades,
       sum(CurrentPrincipalBalanceAmt) AS balance
FROM (SELECT DISTINCT * FROM trade_panel) GROUP BY Investor_pbosale, MEPeriod_pbo
"""


def approx_distinct_loans_by_investor_month(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct loans per investor and month."""
    return reports.approx_distinct_loans_by_investor_month(_panel(spark, folder))


def approx_balance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile balance per investor."""
    return reports.approx_balance_quantiles(_panel(spark, folder))


def settlement_summary_by_investor(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement principal and interest per investor and sale month."""
    return reports.settlement_summary_by_investor(cf.settlement_flows(_panel(spark, folder)))


SETTLEMENT_SUMMARY_BY_INVESTOR_SQL = f"""
WITH a AS (
    SELECT *, round_even({SETTLE_DAYS_SQL} * PBOSale_SaleUPB * PBOSale_SalePassThru / 360, 2) AS A,
           round_even(PBOSale_Price * PBOSale_SaleUPB, 2) AS P
    FROM trade_panel
)
SELECT Investor_pbosale, CAST(year(PBOSale_SaleDate) * 100 + month(PBOSale_SaleDate) AS BIGINT) AS sale_month,
       count(DISTINCT PrimeKey_pbo) AS n_trades, sum(P) AS principal, sum(A) AS interest
FROM a GROUP BY ALL
"""


def redelivery_fee_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivery fees per redelivery investor and fee level."""
    return reports.redelivery_fee_summary(cf.redelivery_flows(_joined(spark, folder)))


REDELIVERY_FEE_SUMMARY_SQL = f"""
WITH {JOINED_CTE}, f AS (SELECT EBO_Investor_y AS Other, {_FEE_SQL} AS redelivery_fee FROM joined WHERE matched)
SELECT Other, redelivery_fee, count(*) AS n_rows, count(*) * redelivery_fee AS total_fee
FROM f GROUP BY Other, redelivery_fee
"""


def liquidation_remittance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Claim principal, claim interest, prior interest and amount due per liquidated terminal month."""
    derived = cf.cash_flow_columns(flagged_panel(_panel(spark, folder), load_table(spark, folder, "pipe_set")))
    return reports.liquidation_remittance_report(derived)


LIQUIDATION_REMITTANCE_REPORT_SQL = f"""
WITH {_REMIT_CTE}
SELECT PrimeKey_pbo, trade_period, LoanId, LoanSubStatusId, claims_upb_z AS remit_expected_claims_upb,
       claims_interest_z AS remit_expected_claims_interest, tf * c AS remit_interest_paid_prior_periods,
       tf * remit_sales_proceeds AS remit_sales_proceeds, claims_upb_z + claims_interest_z AS remit_total_due_investor
FROM r WHERE liq
"""
