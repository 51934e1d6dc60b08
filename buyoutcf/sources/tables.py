"""Input tables with explicit schemas.

Each table is a Parquet file ``<folder>/<name>.parquet``. Reading with an
explicit schema keeps types stable across feeds (no inference) and lets the
scan prune to the columns a plan actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRADE_PANEL_DDL = """
PrimeKey_pbo BIGINT, LoanId BIGINT, MEPeriod_pbo BIGINT, trade_period BIGINT, PrimeKey BIGINT,
Investor_pbosale STRING, EBO_Investor STRING, LoanType STRING, LoanStatusId STRING,
LoanSubStatusId STRING, path_pif STRING, path_liq STRING, redelivery_elig_flag INT,
PBOSale_SaleDate DATE, PBOSale_IntPaidToDate DATE, PBOSale_SaleUPB DOUBLE,
PBOSale_SaleUPB_Orig DOUBLE, PBOSale_Price DOUBLE, PBOSale_SalePassThru DOUBLE,
CurrentInterestRate DOUBLE, mbs_pt_rate DOUBLE, FHA_DebentureRt DOUBLE,
CurrentPrincipalBalanceAmt DOUBLE, CurrentPrincipalBalanceAmt_next STRING,
InterestPaidToDt DATE, wire_date_remit DATE, ia_total_SSEPrincipal DOUBLE,
ia_total_SSENetinterest DOUBLE, ia_total_SSEServiceFee DOUBLE,
cumulative_principal_collected_ia DOUBLE, cumulative_interest_collected_ia DOUBLE,
cumulative_netinterest_collected_ia DOUBLE, cumulative_sfee_collected_ia DOUBLE,
ia_cumulative_total_interest_fc DOUBLE, dq_months INT, clean_current_payments INT,
servicer_pt_savings_orig DOUBLE, remit_upb_preliquidation DOUBLE,
remit_expected_claims_upb DOUBLE, remit_sales_proceeds DOUBLE,
remit_days_split_interest DOUBLE, remit_days_default_dt DOUBLE, remit_default_dt STRING,
remit_MinTransactiondate STRING, remit_MaxTransactiondate STRING,
remit_eom_TransactionDate STRING
"""

PIPE_SET_DDL = """
Loan_Number STRING, Face_Amount DOUBLE, Issue_Date_Balance DOUBLE, Buy_Price DOUBLE,
Shared_Econ DOUBLE, Ready_Date TIMESTAMP_NTZ, Pool_Num STRING, Management STRING,
Pool_Status STRING, Type_Dimension STRING, Loan_Type STRING, settled_date DATE,
settled_price DOUBLE, Other STRING
"""

HIST_MARKET_DDL = """
Date DATE, Prev_Date DATE, GN30_20_Price DOUBLE, GN30_25_Price DOUBLE, GN30_30_Price DOUBLE,
GN30_35_Price DOUBLE, GN30_40_Price DOUBLE, GN30_45_Price DOUBLE, GN30_50_Price DOUBLE,
GN30_55_Price DOUBLE, GN30_60_Price DOUBLE, GN30_65_Price DOUBLE, GN30_70_Price DOUBLE,
UST_10Y DOUBLE, PMMS30 DOUBLE
"""

PBO_SALE_DDL = "LoanID BIGINT, SaleDate DATE, Investor STRING, SaleUPB DOUBLE, SaleMonth BIGINT"

TRACKER_LOANS_DDL = "LoanId STRING, AddedOn STRING, TrackerStatus STRING, Comment STRING"

# Monthly deliveries that follow the panel: the day of delivery, then a panel row.
PANEL_DELIVERIES_DDL = "DeliveredOn DATE, " + TRADE_PANEL_DDL

_DDL = {
    "trade_panel": TRADE_PANEL_DDL,
    "pipe_set": PIPE_SET_DDL,
    "hist_market": HIST_MARKET_DDL,
    "pbo_sale": PBO_SALE_DDL,
    "tracker_loans": TRACKER_LOANS_DDL,
    "panel_deliveries": PANEL_DELIVERIES_DDL,
}

ALL_TABLES = tuple(_DDL)
# The tables that every folder of inputs holds.
TABLE_NAMES = ("trade_panel", "pipe_set", "hist_market", "pbo_sale", "tracker_loans")


_TYPES: dict[str, DataType] = {
    "BIGINT": LongType(),
    "INT": IntegerType(),
    "DOUBLE": DoubleType(),
    "STRING": StringType(),
    "DATE": DateType(),
    "TIMESTAMP_NTZ": TimestampNTZType(),
}


def table_schema(name: str) -> StructType:
    """Explicit schema of an input table (all columns nullable)."""
    fields = []
    for item in _DDL[name].split(","):
        col, type_name = item.split()
        fields.append(StructField(col, _TYPES[type_name], True))
    return StructType(fields)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table from ``folder`` with its explicit schema."""
    return spark.read.schema(table_schema(name)).parquet(table_path(folder, name))


def load_tables(spark: SparkSession, folder: str, names=TABLE_NAMES) -> dict[str, DataFrame]:
    return {name: load_table(spark, folder, name) for name in names}
