"""Redelivery (repurchase) records and their profit and loss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyoutcf.functions.parsing import loan_number, yyyymm, yyyymm_text
from buyoutcf.functions.rounding import round_half_up

# Redelivery records that count: settled closed-loan pools of the EBO desk.
EBO_DESK = "EBO"
SETTLED = "Settled"
CLOSED_LOAN = "CL"

REDELIVERY_PL_COLUMNS = [
    "Loan_Number", "Face_Amount", "Issue_Date_Balance", "YearMonth", "Buy_Price",
    "Shared_Econ", "repurchase_date_calc", "investor_redelivery_premium_pct",
    "investor_redelivery_premium_dlr", "servicer_redelivery_premium_pct",
    "servicer_redelivery_premium_dlr", "Pool_Num", "Management", "Pool_Status",
    "Type_Dimension", "Loan_Type", "settled_date", "settled_price", "EBO_Investor",
    "Path_Reperf",
]

# Internal join keys carried next to the P&L columns.
LOAN_KEY = "_rd_loan"
MONTH_KEY = "_rd_month"


def settled_ebo_records(pipe_set: DataFrame) -> DataFrame:
    """Records of settled EBO closed-loan pools (exact, case-sensitive).

    Plain equality predicates, so the scan pushes them into Parquet.
    """
    return pipe_set.filter(
        (F.col("Management") == EBO_DESK)
        & (F.col("Pool_Status") == SETTLED)
        & (F.col("Type_Dimension") == CLOSED_LOAN)
    )


def reperforming_path(loan_type: Column) -> Column:
    """'Mod' or 'Cure' from the product suffix, else 'N/A'.

    Case-insensitive; trailing blanks are ignored.
    """
    t = F.upper(F.rtrim(loan_type))
    return (
        F.when(t.endswith("MOD"), F.lit("Mod"))
        .when(t.endswith("CVD") | t.endswith("CURE"), F.lit("Cure"))
        .otherwise(F.lit("N/A"))
    )


def redelivery_pl(pipe_set: DataFrame, keep_keys: bool = False) -> DataFrame:
    """Investor and servicer redelivery premiums per settled EBO record.

    Premiums depend on buy price ``bp`` and shared economics ``se`` (both in
    percent); the first true branch wins and null comparisons are false.
    ``keep_keys`` adds the integer loan number and settled month used to
    attach records to the panel.
    """
    bp, se = F.col("Buy_Price"), F.col("Shared_Econ")
    face, issue_bal, sp = F.col("Face_Amount"), F.col("Issue_Date_Balance"), F.col("settled_price")
    d = round_half_up(bp - F.lit(100.0), 3)
    d_settled = round_half_up(sp - F.lit(100.0), 3)
    at_par_no_share = (se == 0) & (bp >= 100)
    premium_shared = ((se > 0) & (bp > 100)) | (bp < 100)
    half_share = (se == 50) & (bp > 100)
    small_share = (se < 50) & (bp > 100)
    share_ratio = F.try_divide(F.lit(100.0) - se, se)
    zero = F.lit(0.0)

    investor_pct = (
        F.when(at_par_no_share, F.lit(1.0)).when(premium_shared, d / 100).otherwise(zero)
    )
    investor_dlr = (
        F.when(at_par_no_share, face * 1000).when(premium_shared, d * face * 10).otherwise(zero)
    )
    servicer_pct = (
        F.when(at_par_no_share, d_settled / 100)
        .when(half_share, d / 100)
        .when(small_share, d / 100 * share_ratio)
        .otherwise(zero)
    )
    servicer_dlr = (
        F.when(at_par_no_share, d_settled / 100 * (issue_bal * 1000))
        .when(half_share, d / 100 * (face * 1000))
        .when(small_share, (d / 100 * share_ratio) * (face * 1000))
        .otherwise(zero)
    )
    cols = [
        F.col("Loan_Number"),
        face.alias("Face_Amount"),
        issue_bal.alias("Issue_Date_Balance"),
        yyyymm_text(F.col("settled_date")).alias("YearMonth"),
        bp.alias("Buy_Price"),
        se.alias("Shared_Econ"),
        F.date_sub(F.to_date("Ready_Date"), 2).alias("repurchase_date_calc"),
        investor_pct.alias("investor_redelivery_premium_pct"),
        investor_dlr.alias("investor_redelivery_premium_dlr"),
        servicer_pct.alias("servicer_redelivery_premium_pct"),
        servicer_dlr.alias("servicer_redelivery_premium_dlr"),
        F.col("Pool_Num"),
        F.col("Management"),
        F.col("Pool_Status"),
        F.col("Type_Dimension"),
        F.col("Loan_Type"),
        F.col("settled_date"),
        sp.alias("settled_price"),
        F.col("Other").alias("EBO_Investor"),
        reperforming_path(F.col("Loan_Type")).alias("Path_Reperf"),
    ]
    if keep_keys:
        cols += [
            loan_number(F.col("Loan_Number")).alias(LOAN_KEY),
            yyyymm(F.col("settled_date")).alias(MONTH_KEY),
        ]
    return settled_ebo_records(pipe_set).select(*cols)


def duplicate_redelivery_months(pipe_set: DataFrame) -> DataFrame:
    """Loans with more than one settled EBO record in the same month."""
    keyed = settled_ebo_records(pipe_set).select(
        loan_number(F.col("Loan_Number")).alias("LoanId"),
        yyyymm(F.col("settled_date")).alias("YearMonth"),
    )
    return (
        keyed.filter(F.col("LoanId").isNotNull() & F.col("YearMonth").isNotNull())
        .groupBy("LoanId", "YearMonth")
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def distinct_shared_econ(pipe_set: DataFrame) -> DataFrame:
    """Shared-economics percentages among settled EBO records."""
    return settled_ebo_records(pipe_set).select("Shared_Econ").distinct()


def premium_by_investor_month(redelivery: DataFrame) -> DataFrame:
    """Investor and servicer premiums per redelivery investor and month."""
    return redelivery.groupBy("EBO_Investor", "YearMonth").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("investor_redelivery_premium_dlr").alias("investor_premium_dlr"),
        F.sum("servicer_redelivery_premium_dlr").alias("servicer_premium_dlr"),
    )
