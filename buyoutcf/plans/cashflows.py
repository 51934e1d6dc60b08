"""Jobs deriving cash-flow columns, from single families up to the full panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from buyoutcf.functions.parsing import lenient_double
from buyoutcf.operators import cashflows as cf
from buyoutcf.operators.dedup import drop_exact_duplicates
from buyoutcf.operators.market import DEFAULT_CUTOFF
from buyoutcf.operators.panel import PANEL_INVESTOR
from buyoutcf.operators.pipeline import ROW_KEYS, cash_flow_panel, flagged_panel, joined_panel
from buyoutcf.plans.sql_common import (
    JOINED_CTE,
    REPURCHASE_DAYS_SQL,
    SETTLE_DAYS_SQL,
    TRIMMED_CTE,
    lenient_date_sql,
    lenient_double_sql,
)
from buyoutcf.sinks.exports import export_base, export_counts, export_dated
from buyoutcf.sources import load_table
from buyoutcf.sources.tables import table_schema

KEYS = ["PrimeKey_pbo", "trade_period"]


def _panel(spark, folder):
    return load_table(spark, folder, "trade_panel")


def _joined(spark, folder):
    return joined_panel(_panel(spark, folder), load_table(spark, folder, "pipe_set"))


def _flagged(spark, folder):
    return flagged_panel(_panel(spark, folder), load_table(spark, folder, "pipe_set"))


# ---------------------------------------------------------------- settlement

def days360(spark: SparkSession, folder: str) -> DataFrame:
    """30/360 days from interest-paid-to date to sale date, every trade month."""
    return cf.settlement_flows(_panel(spark, folder)).select(*KEYS, "DAYS360_DAYS")


DAYS360_SQL = f"SELECT PrimeKey_pbo, trade_period, {SETTLE_DAYS_SQL} AS DAYS360_DAYS FROM trade_panel"


def accrued_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Interest accrued to the sale date on the sold balance."""
    return cf.settlement_flows(_panel(spark, folder)).select(*KEYS, "ACCRUED_INTEREST")


_ACCRUED_SQL = f"round_even({SETTLE_DAYS_SQL} * PBOSale_SaleUPB * PBOSale_SalePassThru / 360, 2)"

ACCRUED_INTEREST_SQL = f"SELECT PrimeKey_pbo, trade_period, {_ACCRUED_SQL} AS ACCRUED_INTEREST FROM trade_panel"


def funding_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Settlement funding legs of investor and servicer."""
    return cf.settlement_flows(_panel(spark, folder)).select(
        *KEYS,
        "orig_settle_fs_investor_principal", "orig_settle_fs_investor_interest",
        "orig_settle_fs_servicer_principal", "orig_settle_fs_servicer_interest",
        "servicer_fs_principal_paidto_gnma", "servicer_fs_interest_paidto_gnma",
        "servicer_principal_paidto_investor", "servicer_netinterest_paidto_investor",
    )


FUNDING_SCHEDULE_SQL = f"""
WITH a AS (
    SELECT *, {_ACCRUED_SQL} AS A, round_even(PBOSale_Price * PBOSale_SaleUPB, 2) AS P FROM trade_panel
)
SELECT PrimeKey_pbo, trade_period,
       -P AS orig_settle_fs_investor_principal, -A AS orig_settle_fs_investor_interest,
       P AS orig_settle_fs_servicer_principal, A AS orig_settle_fs_servicer_interest,
       -PBOSale_SaleUPB AS servicer_fs_principal_paidto_gnma, -A AS servicer_fs_interest_paidto_gnma,
       -ia_total_SSEPrincipal AS servicer_principal_paidto_investor,
       -ia_total_SSENetinterest AS servicer_netinterest_paidto_investor
FROM a
"""


def pt_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Pass-through savings after principal and net interest paid to the investor."""
    return cf.pt_savings(_panel(spark, folder)).select(*KEYS, "servicer_pt_savings_orig", "servicer_pt_savings")


PT_SAVINGS_SQL = """
SELECT PrimeKey_pbo, trade_period, round_even(servicer_pt_savings_orig, 2) AS servicer_pt_savings_orig,
       round_even(servicer_pt_savings_orig, 2) - ia_total_SSEPrincipal - ia_total_SSENetinterest AS servicer_pt_savings
FROM trade_panel
"""


def numeric_coercion(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's balance read from text; unreadable text becomes null."""
    return _panel(spark, folder).select(
        *KEYS, lenient_double(F.col("CurrentPrincipalBalanceAmt_next")).alias("balance_next")
    )


NUMERIC_COERCION_SQL = f"""
SELECT PrimeKey_pbo, trade_period, {lenient_double_sql('CurrentPrincipalBalanceAmt_next')} AS balance_next
FROM trade_panel
"""


def remit_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The four remittance dates read from mixed-format text."""
    from buyoutcf.functions.parsing import lenient_date

    return _panel(spark, folder).select(
        *KEYS, *[lenient_date(F.col(c)).alias(c) for c in cf.REMIT_DATE_COLUMNS]
    )


REMIT_DATE_PARSE_SQL = (
    "SELECT PrimeKey_pbo, trade_period, "
    + ", ".join(f"{lenient_date_sql(c)} AS {c}" for c in cf.REMIT_DATE_COLUMNS)
    + " FROM trade_panel"
)


# ---------------------------------------------------------------- redelivery

def redelivery_fee(spark: SparkSession, folder: str) -> DataFrame:
    """Fee per joined trade month."""
    return cf.redelivery_flows(_joined(spark, folder)).select(*KEYS, "redelivery_fee")


_FEE_SQL = """CASE WHEN Buy_Price > 100 AND coalesce(EBO_Investor_y = 'Goldman', false) THEN 150e0
     WHEN Buy_Price > 0 AND Buy_Price < 100 AND NOT coalesce(EBO_Investor_y = 'Goldman', false) THEN 300e0
     WHEN Buy_Price > 100 AND Shared_Econ > 0 THEN 300e0
     ELSE 0e0 END"""

REDELIVERY_FEE_SQL = f"""
WITH {JOINED_CTE}
SELECT PrimeKey_pbo, trade_period, {_FEE_SQL} AS redelivery_fee FROM joined
"""

_PAR_SQL = "CASE WHEN Face_Amount > 0 THEN Face_Amount * 1000 ELSE 0e0 END"


def repurchase_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Par and price legs of a repurchase."""
    return cf.redelivery_flows(_joined(spark, folder)).select(
        *KEYS, "investor_repurch_par_dlr", "servicer_repurchase_par_amount",
        "servicer_repurchase_px_x_repurch_amount", "servicer_redelivery_px_x_repurch_upb",
    )


REPURCHASE_AMOUNTS_SQL = f"""
WITH {JOINED_CTE}, j AS (SELECT *, {_PAR_SQL} AS par FROM joined)
SELECT PrimeKey_pbo, trade_period, par AS investor_repurch_par_dlr, -par AS servicer_repurchase_par_amount,
       -par * Buy_Price / 100 AS servicer_repurchase_px_x_repurch_amount,
       par * Buy_Price / 100 AS servicer_redelivery_px_x_repurch_upb
FROM j
"""


def repurchase_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Interest owed from the interest-paid-to date to the repurchase date."""
    return cf.redelivery_flows(_joined(spark, folder)).select(
        *KEYS, "repurchase_interest_days", "repurchase_interest",
        "servicer_repurchase_interest_paidto_investor",
    )


REPURCHASE_INTEREST_SQL = f"""
WITH {JOINED_CTE},
j AS (SELECT *, CASE WHEN Management = 'EBO' THEN {REPURCHASE_DAYS_SQL} ELSE 0 END AS d FROM joined),
k AS (SELECT *, round_even(d * Face_Amount * 1000 * (CurrentInterestRate - 0.0025e0) / 360, 2) AS ri FROM j)
SELECT PrimeKey_pbo, trade_period, d AS repurchase_interest_days, ri AS repurchase_interest,
       -ri AS servicer_repurchase_interest_paidto_investor
FROM k
"""


# ---------------------------------------------------------------- trimmed panel

def _derived(spark, folder):
    return cf.cash_flow_columns(_flagged(spark, folder))


def wire_date_final(spark: SparkSession, folder: str) -> DataFrame:
    """Date each retained month's cash moves, as text."""
    return cf.wire_date_final(_flagged(spark, folder)).select(*KEYS, "wire_date_final")


WIRE_DATE_FINAL_SQL = f"""
WITH {TRIMMED_CTE}
SELECT PrimeKey_pbo, trade_period,
       strftime(CASE WHEN trade_period = 0 THEN PBOSale_SaleDate
                     WHEN path_final IN ('Cure', 'Mod') AND terminal_path_flag = 1 THEN repurchase_date_calc
                     ELSE wire_date_remit END, '%Y-%m-%d') AS wire_date_final
FROM trimmed
"""


def terminal_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Balances, collections, delinquency and rate at the terminal month."""
    return _derived(spark, folder).select(
        *KEYS,
        "terminal_path_orig_trade_upb", "terminal_path_x_current_upb",
        "terminal_path_flag_x_cum_prin_ia", "terminal_path_flag_x_cum_interest_ia",
        "terminal_path_flag_x_cum_net_interest_ia", "terminal_path_flag_x_cum_sfee_ia",
        "terminal_path_flag_x_dq_months", "terminal_path_flag_x_dq_months_x_term_upb",
        "terminal_path_flag_x_mbs_pt_rate", "terminal_path_flag_x_mbs_pt_rate_x_term_upb",
        "terminal_prin_collected_plus_redelivered_amount",
    )


_TERMINAL_CTE = f"""{TRIMMED_CTE},
t AS (
    SELECT *, terminal_path_flag AS tf, {_PAR_SQL} AS par,
           terminal_path_flag * PBOSale_SaleUPB_Orig AS terminal_path_orig_trade_upb,
           terminal_path_flag * CurrentPrincipalBalanceAmt AS terminal_path_x_current_upb,
           terminal_path_flag * cumulative_principal_collected_ia AS terminal_path_flag_x_cum_prin_ia
    FROM trimmed
)"""

TERMINAL_METRICS_SQL = f"""
WITH {_TERMINAL_CTE}
SELECT PrimeKey_pbo, trade_period, terminal_path_orig_trade_upb, terminal_path_x_current_upb,
       terminal_path_flag_x_cum_prin_ia,
       tf * cumulative_interest_collected_ia AS terminal_path_flag_x_cum_interest_ia,
       tf * cumulative_netinterest_collected_ia AS terminal_path_flag_x_cum_net_interest_ia,
       tf * cumulative_sfee_collected_ia AS terminal_path_flag_x_cum_sfee_ia,
       tf * dq_months AS terminal_path_flag_x_dq_months,
       terminal_path_x_current_upb * (tf * dq_months) AS terminal_path_flag_x_dq_months_x_term_upb,
       tf * mbs_pt_rate AS terminal_path_flag_x_mbs_pt_rate,
       terminal_path_x_current_upb * (tf * mbs_pt_rate) AS terminal_path_flag_x_mbs_pt_rate_x_term_upb,
       terminal_path_flag_x_cum_prin_ia + par AS terminal_prin_collected_plus_redelivered_amount
FROM t
"""


def pending_terminal_status(spark: SparkSession, folder: str) -> DataFrame:
    """Clean-pay count and status at the terminal month of pending trades."""
    return cf.pending_terminal_status(_flagged(spark, folder)).select(
        *KEYS, "terminal_pending_cleanpay", "terminal_pending_loanstatus"
    )


PENDING_TERMINAL_STATUS_SQL = f"""
WITH {TRIMMED_CTE}
SELECT PrimeKey_pbo, trade_period,
       CASE WHEN terminal_path_flag = 1 AND path_final = 'PENDING' THEN clean_current_payments ELSE 0 END
           AS terminal_pending_cleanpay,
       CASE WHEN terminal_path_flag = 1 AND path_final = 'PENDING' THEN LoanStatusId ELSE '0' END
           AS terminal_pending_loanstatus
FROM trimmed
"""


def terminal_detailed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Detailed terminal flag and weighted-average-life numerators."""
    return _derived(spark, folder).select(
        *KEYS, "terminal_path_flag_detailed", "terminal_path_flag_detailed_x_tradeupb",
        "terminal_path_flag_detailed_x_upb", "terminal_path_x_current_upb_x_trade_period",
        "terminal_path_flag_detailed_x_upb_x_trade_period",
    )


TERMINAL_DETAILED_METRICS_SQL = f"""
WITH {TRIMMED_CTE},
d AS (
    SELECT *, CASE WHEN path_final_detailed = 'PENDING_REDELIVERABLE'
                   THEN trade_period_min_pending_redeliverable_flag ELSE terminal_path_flag END AS fd
    FROM trimmed
)
SELECT PrimeKey_pbo, trade_period, fd AS terminal_path_flag_detailed,
       fd * PBOSale_SaleUPB_Orig AS terminal_path_flag_detailed_x_tradeupb,
       fd * CurrentPrincipalBalanceAmt AS terminal_path_flag_detailed_x_upb,
       terminal_path_flag * CurrentPrincipalBalanceAmt * trade_period AS terminal_path_x_current_upb_x_trade_period,
       fd * CurrentPrincipalBalanceAmt * trade_period AS terminal_path_flag_detailed_x_upb_x_trade_period
FROM d
"""

_REMIT_CTE = f"""{TRIMMED_CTE},
r0 AS (
    SELECT *, terminal_path_flag AS tf,
           coalesce(remit_days_split_interest, 0) AS s, coalesce(remit_days_default_dt, 0) AS f,
           coalesce(FHA_DebentureRt, 0) AS deb, coalesce(ia_cumulative_total_interest_fc, 0) AS c,
           CASE WHEN LoanType = 'FHA' THEN coalesce(FHA_DebentureRt, 0) / 100
                ELSE CurrentInterestRate - 0.0025e0 END AS rate
    FROM trimmed
),
r AS (
    SELECT *,
           tf * (remit_upb_preliquidation * rate * s / 365 + remit_expected_claims_upb * rate * f / 365 - c)
               AS claims_interest_z,
           tf * remit_expected_claims_upb AS claims_upb_z,
           coalesce(LoanSubStatusId IN ('LSS', 'LDL', '3F', 'FS', 'LFC', 'LU', 'LUS', 'LRS') AND tf = 1
                    AND {lenient_double_sql('CurrentPrincipalBalanceAmt_next')} < 1, false) AS liq
    FROM r0
)"""


def claims_interest(spark: SparkSession, folder: str) -> DataFrame:
    """Expected claim interest at liquidation and the remittance inputs, terminal months only."""
    return _derived(spark, folder).select(
        *KEYS, "remit_expected_claims_interest", "remit_expected_claims_upb", "remit_upb_preliquidation",
        "remit_sales_proceeds", "remit_days_split_interest", "remit_days_default_dt",
        "remit_interest_paid_prior_periods",
    )


CLAIMS_INTEREST_SQL = f"""
WITH {_REMIT_CTE}
SELECT PrimeKey_pbo, trade_period, claims_interest_z AS remit_expected_claims_interest,
       claims_upb_z AS remit_expected_claims_upb, tf * remit_upb_preliquidation AS remit_upb_preliquidation,
       tf * remit_sales_proceeds AS remit_sales_proceeds, tf * s AS remit_days_split_interest,
       tf * f AS remit_days_default_dt, tf * c AS remit_interest_paid_prior_periods
FROM r
"""


def remit_total_due(spark: SparkSession, folder: str) -> DataFrame:
    """Claim principal plus claim interest due when a liquidated loan's balance is gone."""
    return _derived(spark, folder).select(*KEYS, "remit_total_due_investor", "liquidation_flag")


REMIT_TOTAL_DUE_SQL = f"""
WITH {_REMIT_CTE}
SELECT PrimeKey_pbo, trade_period,
       CASE WHEN liq THEN claims_upb_z + claims_interest_z ELSE 0e0 END AS remit_total_due_investor,
       CASE WHEN liq THEN 1 ELSE 0 END AS liquidation_flag
FROM r
"""


def principal_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    """Collected principal plus redelivered par less the original trade balance."""
    return _derived(spark, folder).select(
        *KEYS, "terminal_total_prin_minus_origtradeupb", "servicer_prin_from_shortfall"
    )


PRINCIPAL_SHORTFALL_SQL = f"""
WITH {_TERMINAL_CTE},
s AS (
    SELECT *, (terminal_path_flag_x_cum_prin_ia + par) - terminal_path_orig_trade_upb AS short FROM t
)
SELECT PrimeKey_pbo, trade_period,
       CASE WHEN path_final IN ('Cure', 'Mod', 'PIF', 'FC', 'SSDIL') AND tf = 1 THEN short ELSE 0e0 END
           AS terminal_total_prin_minus_origtradeupb,
       CASE WHEN coalesce(path_final IN ('Cure', 'Mod') AND tf = 1 AND short < 0, false) THEN -short ELSE 0e0 END
           AS servicer_prin_from_shortfall
FROM s
"""


def debenture_savings(spark: SparkSession, folder: str) -> DataFrame:
    """Savings from pass-through over debenture rate on FHA FC/SSDIL trades."""
    return _derived(spark, folder).select(*KEYS, "servicer_debrate_savings")


DEBENTURE_SAVINGS_SQL = f"""
WITH {_REMIT_CTE}
SELECT PrimeKey_pbo, trade_period,
       CASE WHEN coalesce(path_final IN ('FC', 'SSDIL') AND tf = 1 AND LoanType = 'FHA', false)
            THEN (mbs_pt_rate - deb / 100) * ((s + f - 60) / 365) * (remit_upb_preliquidation + remit_expected_claims_upb)
            ELSE 0e0 END AS servicer_debrate_savings
FROM r
"""


# ---------------------------------------------------------------- fill, dedup, totals

PANEL_COLUMNS = [f.name for f in table_schema("trade_panel").fields]
_NUMERIC_PANEL_COLUMNS = {
    f.name for f in table_schema("trade_panel").fields if isinstance(f.dataType, NumericType)
}


def fill_and_dedup(spark: SparkSession, folder: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Trimmed panel (panel columns), numeric gaps filled with 0, exact repeats removed.

    The rows are written to the dated export ``trimmed_panel``, and the number of
    rows before, after and removed to ``trimmed_panel_counts``.
    """
    trimmed = _flagged(spark, folder).withColumnRenamed(PANEL_INVESTOR, "EBO_Investor").select(*PANEL_COLUMNS)
    deduped, counts = drop_exact_duplicates(cf.fill_numeric(trimmed, non_null=tuple(ROW_KEYS)))
    path = export_dated(deduped, export_base(spark), "trimmed_panel", run_date)
    export_counts(spark, counts.get(), "trimmed_panel_counts", run_date)
    return spark.read.schema(deduped.schema).parquet(path)


FILL_AND_DEDUP_SQL = (
    f"WITH {TRIMMED_CTE}\nSELECT DISTINCT "
    + ", ".join(
        (f"coalesce({c}, 0) AS {c}" if c in _NUMERIC_PANEL_COLUMNS else c)
        if c != "EBO_Investor"
        else "EBO_Investor_x AS EBO_Investor"
        for c in PANEL_COLUMNS
    )
    + "\nFROM trimmed"
)


def trade_cashflows(spark: SparkSession, folder: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The full cash-flow panel with investor and servicer totals."""
    out, _counts = cash_flow_panel(
        _panel(spark, folder), load_table(spark, folder, "pipe_set"),
        load_table(spark, folder, "hist_market"), cutoff,
    )
    return out


def cash_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The cash-flow panel without market quotes, which no total needs."""
    out, _counts = cash_flow_panel(_panel(spark, folder), load_table(spark, folder, "pipe_set"), None)
    return out


TRADE_KEYS = ["PrimeKey_pbo", "LoanId", "trade_period", "MEPeriod_pbo", "Investor_pbosale", "path_final", "wire_date_final"]

INVESTOR_TERMS = [
    "orig_settle_fs_investor_interest", "orig_settle_fs_investor_principal",
    "investor_redelivery_premium_dlr", "repurchase_interest", "ia_total_SSEPrincipal",
    "ia_total_SSENetinterest", "redelivery_fee", "investor_repurch_par_dlr",
    "remit_total_due_investor", "liquidation_flag",
]

SERVICER_TERMS = [
    "orig_settle_fs_servicer_principal", "orig_settle_fs_servicer_interest",
    "servicer_fs_principal_paidto_gnma", "servicer_fs_interest_paidto_gnma",
    "ia_total_SSEServiceFee", "redelivery_fee", "servicer_repurchase_px_x_repurch_amount",
    "servicer_repurchase_interest_paidto_investor", "servicer_redelivery_px_x_repurch_upb",
    "servicer_redelivery_premium_dlr", "servicer_debrate_savings", "servicer_prin_from_shortfall",
]


def total_cashflows_investor(spark: SparkSession, folder: str) -> DataFrame:
    """Net investor cash flow per retained trade month, with its terms."""
    return cash_totals(spark, folder).select(*TRADE_KEYS, *INVESTOR_TERMS, "total_cashflows_investor")


def total_cashflows_servicer(spark: SparkSession, folder: str) -> DataFrame:
    """Net servicer cash flow per retained trade month, with its terms."""
    return cash_totals(spark, folder).select(*TRADE_KEYS, *SERVICER_TERMS, "total_cashflows_servicer")


def cashflow_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Investor and servicer totals per final path and investor (the headline report)."""
    return summarize_cash_flows(cash_totals(spark, folder))


def summarize_cash_flows(cash_flows: DataFrame) -> DataFrame:
    """Sum the two totals per (path_final, Investor_pbosale); partial sums run map-side."""
    return cash_flows.groupBy("path_final", "Investor_pbosale").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("PrimeKey_pbo").alias("n_trades"),
        F.sum("total_cashflows_investor").alias("total_cashflows_investor"),
        F.sum("total_cashflows_servicer").alias("total_cashflows_servicer"),
    )
