"""Cash-flow columns of each trade month.

Each function adds one family of columns with ``withColumns``; the order in
``cash_flow_columns`` matters where a later family reads an earlier one.
Nulls propagate through arithmetic unless a rule says otherwise; the whole
row is filled with zeros only right before the totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from buyoutcf.functions.daycount import days360
from buyoutcf.functions.parsing import lenient_date, lenient_double
from buyoutcf.functions.rounding import round_cents
from buyoutcf.operators.trades import CURE, FC, MOD, PENDING, PENDING_REDELIVERABLE, SETTLED_PATHS, SSDIL

# Investor paid a reduced fee when it is this counterparty.
REDUCED_FEE_INVESTOR = "Goldman"
# Servicing strip taken off the note rate for interest passed to investors.
SERVICING_STRIP = 0.0025
# Loan sub-status codes of a completed liquidation (exact text).
LIQUIDATION_SUBSTATUS = ("LSS", "LDL", "3F", "FS", "LFC", "LU", "LUS", "LRS")
REMIT_DATE_COLUMNS = (
    "remit_default_dt",
    "remit_MinTransactiondate",
    "remit_MaxTransactiondate",
    "remit_eom_TransactionDate",
)

c = F.col


def _z(col: Column) -> Column:
    return F.coalesce(col, F.lit(0.0))


def settlement_flows(df: DataFrame) -> DataFrame:
    """Accrued interest and the settlement funding legs.

    A = cents(days360(int-paid-to, sale) * sale UPB * pass-through / 360),
    P = cents(price * sale UPB). The investor pays P and A, the servicer
    receives them, pays the sale UPB and A to the agency, and passes
    principal and net interest collected on to the investor.
    """
    days = days360(c("PBOSale_IntPaidToDate"), c("PBOSale_SaleDate"))
    df = df.withColumn("DAYS360_DAYS", days)
    accrued = round_cents(
        c("DAYS360_DAYS") * c("PBOSale_SaleUPB") * c("PBOSale_SalePassThru") / F.lit(360.0)
    )
    df = df.withColumn("ACCRUED_INTEREST", accrued)
    principal = round_cents(c("PBOSale_Price") * c("PBOSale_SaleUPB"))
    interest = round_cents(c("ACCRUED_INTEREST"))
    return df.withColumns(
        {
            "orig_settle_fs_investor_principal": -principal,
            "orig_settle_fs_investor_interest": -interest,
            "orig_settle_fs_servicer_principal": principal,
            "orig_settle_fs_servicer_interest": interest,
            "servicer_fs_principal_paidto_gnma": -c("PBOSale_SaleUPB"),
            "servicer_fs_interest_paidto_gnma": -interest,
            "servicer_principal_paidto_investor": -c("ia_total_SSEPrincipal"),
            "servicer_netinterest_paidto_investor": -c("ia_total_SSENetinterest"),
        }
    )


def redelivery_fee(buy_price: Column, shared_econ: Column, record_investor: Column) -> Column:
    """Fee per redelivered month; first rule wins, null tests are false."""
    reduced = F.coalesce(record_investor == REDUCED_FEE_INVESTOR, F.lit(False))
    return (
        F.when((buy_price > 100) & reduced, F.lit(150.0))
        .when((buy_price > 0) & (buy_price < 100) & ~reduced, F.lit(300.0))
        .when((buy_price > 100) & (shared_econ > 0), F.lit(300.0))
        .otherwise(F.lit(0.0))
    )


def repurchase_par(face_amount: Column) -> Column:
    """Par repurchased in dollars (face is in thousands); 0 when not positive."""
    return F.when(face_amount > 0, face_amount * 1000).otherwise(F.lit(0.0))


def redelivery_flows(df: DataFrame) -> DataFrame:
    """Fee, par and price legs and repurchase interest of redelivered months."""
    par = repurchase_par(c("Face_Amount"))
    df = df.withColumns(
        {
            "redelivery_fee": redelivery_fee(c("Buy_Price"), c("Shared_Econ"), c("EBO_Investor_y")),
            "investor_repurch_par_dlr": par,
        }
    )
    px_amount = -c("investor_repurch_par_dlr") * c("Buy_Price") / 100
    days = F.when(
        c("Management") == "EBO", days360(c("InterestPaidToDt"), c("repurchase_date_calc"))
    ).otherwise(F.lit(0))
    df = df.withColumns(
        {
            "servicer_repurchase_par_amount": -c("investor_repurch_par_dlr"),
            "servicer_repurchase_px_x_repurch_amount": px_amount,
            "repurchase_interest_days": days,
        }
    )
    interest = round_cents(
        c("repurchase_interest_days") * c("Face_Amount") * 1000
        * (c("CurrentInterestRate") - F.lit(SERVICING_STRIP)) / F.lit(360.0)
    )
    df = df.withColumn("repurchase_interest", interest)
    return df.withColumns(
        {
            "servicer_repurchase_interest_paidto_investor": -c("repurchase_interest"),
            "servicer_redelivery_px_x_repurch_upb": -c("servicer_repurchase_px_x_repurch_amount"),
        }
    )


def pt_savings(df: DataFrame) -> DataFrame:
    """Pass-through savings net of principal and net interest paid on."""
    df = df.withColumn("servicer_pt_savings_orig", round_cents(c("servicer_pt_savings_orig")))
    return df.withColumn(
        "servicer_pt_savings",
        c("servicer_pt_savings_orig") - c("ia_total_SSEPrincipal") - c("ia_total_SSENetinterest"),
    )


def terminal_metrics(df: DataFrame) -> DataFrame:
    """Values captured at the terminal month (zero on other months)."""
    tf = c("terminal_path_flag")
    df = df.withColumns(
        {
            "terminal_path_orig_trade_upb": tf * c("PBOSale_SaleUPB_Orig"),
            "terminal_path_x_current_upb": tf * c("CurrentPrincipalBalanceAmt"),
            "terminal_path_flag_x_cum_prin_ia": tf * c("cumulative_principal_collected_ia"),
            "terminal_path_flag_x_cum_interest_ia": tf * c("cumulative_interest_collected_ia"),
            "terminal_path_flag_x_cum_net_interest_ia": tf * c("cumulative_netinterest_collected_ia"),
            "terminal_path_flag_x_cum_sfee_ia": tf * c("cumulative_sfee_collected_ia"),
            "terminal_path_flag_x_dq_months": tf * c("dq_months"),
            "terminal_path_flag_x_mbs_pt_rate": tf * c("mbs_pt_rate"),
        }
    )
    return df.withColumns(
        {
            "terminal_path_flag_x_dq_months_x_term_upb": c("terminal_path_x_current_upb")
            * c("terminal_path_flag_x_dq_months"),
            "terminal_path_flag_x_mbs_pt_rate_x_term_upb": c("terminal_path_x_current_upb")
            * c("terminal_path_flag_x_mbs_pt_rate"),
            "terminal_prin_collected_plus_redelivered_amount": c("terminal_path_flag_x_cum_prin_ia")
            + c("investor_repurch_par_dlr"),
        }
    )


def pending_terminal_status(df: DataFrame) -> DataFrame:
    """Clean-pay count and loan status at the terminal month of pending trades."""
    cond = (c("terminal_path_flag") == 1) & (c("path_final") == PENDING)
    return df.withColumns(
        {
            "terminal_pending_cleanpay": F.when(cond, c("clean_current_payments")).otherwise(F.lit(0)),
            "terminal_pending_loanstatus": F.when(cond, c("LoanStatusId").cast("string")).otherwise(
                F.lit("0")
            ),
        }
    )


def wire_date_final(df: DataFrame) -> DataFrame:
    """Date the month's cash moves, as 'yyyy-MM-dd' text."""
    wire = (
        F.when(c("trade_period") == 0, c("PBOSale_SaleDate"))
        .when(
            c("path_final").isin(CURE, MOD) & (c("terminal_path_flag") == 1),
            c("repurchase_date_calc"),
        )
        .otherwise(c("wire_date_remit"))
    )
    return df.withColumn("wire_date_final", F.date_format(wire, "yyyy-MM-dd"))


def detailed_terminal(df: DataFrame) -> DataFrame:
    """Terminal flag counting pending-redeliverable trades at their first eligible month."""
    flag = F.when(
        c("path_final_detailed") == PENDING_REDELIVERABLE,
        c("trade_period_min_pending_redeliverable_flag"),
    ).otherwise(c("terminal_path_flag"))
    df = df.withColumn("terminal_path_flag_detailed", flag)
    return df.withColumns(
        {
            "terminal_path_flag_detailed_x_tradeupb": c("terminal_path_flag_detailed")
            * c("PBOSale_SaleUPB_Orig"),
            "terminal_path_flag_detailed_x_upb": c("terminal_path_flag_detailed")
            * c("CurrentPrincipalBalanceAmt"),
            "terminal_path_x_current_upb_x_trade_period": c("terminal_path_x_current_upb")
            * c("trade_period"),
            "terminal_path_flag_detailed_x_upb_x_trade_period": c("terminal_path_flag_detailed")
            * c("CurrentPrincipalBalanceAmt")
            * c("trade_period"),
        }
    )


def claim_rate(loan_type: Column, debenture_rate: Column, note_rate: Column) -> Column:
    """Claim interest rate: debenture rate for FHA, else note rate less servicing."""
    return F.when(loan_type == "FHA", _z(debenture_rate) / 100).otherwise(
        note_rate - F.lit(SERVICING_STRIP)
    )


def liquidation_condition(balance_next: Column) -> Column:
    """Terminal month of a liquidated loan whose balance is gone."""
    return F.coalesce(
        c("LoanSubStatusId").isin(*LIQUIDATION_SUBSTATUS)
        & (c("terminal_path_flag") == 1)
        & (balance_next < 1),
        F.lit(False),
    )


def remittance(df: DataFrame) -> DataFrame:
    """Claim interest and amount due at liquidation.

    The claim interest is computed from the un-zeroed inputs; then it and
    the remittance inputs are kept only on the terminal month.
    """
    df = df.withColumns(
        {"balance_next": lenient_double(c("CurrentPrincipalBalanceAmt_next"))}
        | {name: lenient_date(c(name)) for name in REMIT_DATE_COLUMNS}
    )
    rate = claim_rate(c("LoanType"), c("FHA_DebentureRt"), c("CurrentInterestRate"))
    split_days = _z(c("remit_days_split_interest"))
    default_days = _z(c("remit_days_default_dt"))
    prior_interest = _z(c("ia_cumulative_total_interest_fc"))
    claim_interest = (
        c("remit_upb_preliquidation") * rate * split_days / 365
        + c("remit_expected_claims_upb") * rate * default_days / 365
        - prior_interest
    )
    tf = c("terminal_path_flag")
    df = df.withColumns(
        {
            "remit_expected_claims_interest": claim_interest * tf,
            "remit_expected_claims_upb": c("remit_expected_claims_upb") * tf,
            "remit_upb_preliquidation": c("remit_upb_preliquidation") * tf,
            "remit_sales_proceeds": c("remit_sales_proceeds") * tf,
            "remit_days_split_interest": split_days * tf,
            "remit_days_default_dt": default_days * tf,
            "remit_interest_paid_prior_periods": prior_interest * tf,
        }
    )
    liquidated = liquidation_condition(c("balance_next"))
    return df.withColumns(
        {
            "remit_total_due_investor": F.when(
                liquidated, c("remit_expected_claims_upb") + c("remit_expected_claims_interest")
            ).otherwise(F.lit(0.0)),
            "liquidation_flag": F.when(liquidated, F.lit(1)).otherwise(F.lit(0)),
        }
    )


def principal_shortfall(df: DataFrame) -> DataFrame:
    """Collected principal plus redelivered par against the trade's original UPB."""
    terminal = c("terminal_path_flag") == 1
    diff = c("terminal_prin_collected_plus_redelivered_amount") - c("terminal_path_orig_trade_upb")
    df = df.withColumn(
        "terminal_total_prin_minus_origtradeupb",
        F.when(c("path_final").isin(*SETTLED_PATHS) & terminal, diff).otherwise(F.lit(0.0)),
    )
    short = c("terminal_total_prin_minus_origtradeupb")
    return df.withColumn(
        "servicer_prin_from_shortfall",
        F.when(
            F.coalesce(c("path_final").isin(CURE, MOD) & terminal & (short < 0), F.lit(False)),
            -short,
        ).otherwise(F.lit(0.0)),
    )


def debenture_savings(df: DataFrame) -> DataFrame:
    """Pass-through over debenture rate on FHA loans that ended in FC or SSDIL.

    Reads the terminal-zeroed remittance inputs, so run after ``remittance``.
    """
    cond = c("path_final").isin(FC, SSDIL) & (c("terminal_path_flag") == 1) & (c("LoanType") == "FHA")
    savings = (
        (c("mbs_pt_rate") - _z(c("FHA_DebentureRt")) / 100)
        * ((c("remit_days_split_interest") + c("remit_days_default_dt") - 60) / 365)
        * (c("remit_upb_preliquidation") + c("remit_expected_claims_upb"))
    )
    return df.withColumn(
        "servicer_debrate_savings", F.when(F.coalesce(cond, F.lit(False)), savings).otherwise(F.lit(0.0))
    )


def fill_numeric(df: DataFrame, non_null: tuple[str, ...] = ()) -> DataFrame:
    """Nulls (and NaN) in numeric columns become 0; dates and text keep nulls.

    Columns named in ``non_null`` are known to hold no nulls (for example a
    key an inner join ran on) and are left untouched, so a partitioning on
    them survives the fill.
    """
    numeric = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name not in non_null
    ]
    return df.na.fill(0, subset=numeric)


def totals(df: DataFrame) -> DataFrame:
    """Net cash flow per month to the investor and to the servicer.

    Runs on the zero-filled panel. On the terminal month of a completed
    liquidation the investor is paid the claim instead of that month's
    principal and net interest, which are taken back out of its total.
    """
    investor = (
        c("orig_settle_fs_investor_interest")
        + c("orig_settle_fs_investor_principal")
        + c("investor_redelivery_premium_dlr")
        + c("repurchase_interest")
        + c("ia_total_SSEPrincipal")
        + c("ia_total_SSENetinterest")
        - c("redelivery_fee")
        + c("investor_repurch_par_dlr")
        + c("remit_total_due_investor")
    )
    investor = F.when(
        liquidation_condition(c("balance_next")),
        investor - c("ia_total_SSEPrincipal") - c("ia_total_SSENetinterest"),
    ).otherwise(investor)
    servicer = (
        c("orig_settle_fs_servicer_principal")
        + c("orig_settle_fs_servicer_interest")
        + c("servicer_fs_principal_paidto_gnma")
        + c("servicer_fs_interest_paidto_gnma")
        + c("ia_total_SSEServiceFee")
        + c("redelivery_fee")
        + c("servicer_repurchase_px_x_repurch_amount")
        + c("servicer_repurchase_interest_paidto_investor")
        + c("servicer_redelivery_px_x_repurch_upb")
        + c("servicer_redelivery_premium_dlr")
        + c("servicer_debrate_savings")
        + c("servicer_prin_from_shortfall")
    )
    return df.withColumns(
        {"total_cashflows_investor": investor, "total_cashflows_servicer": servicer}
    )


def cash_flow_columns(trimmed: DataFrame) -> DataFrame:
    """All per-month cash-flow families on the trimmed, flagged panel (before fill)."""
    df = settlement_flows(trimmed)
    df = redelivery_flows(df)
    df = pt_savings(df)
    df = terminal_metrics(df)
    df = pending_terminal_status(df)
    df = wire_date_final(df)
    df = detailed_terminal(df)
    df = remittance(df)
    df = principal_shortfall(df)
    return debenture_savings(df)
