"""Hand-made input rows for tests; every value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from buyoutcf.sources.tables import table_schema

D = dt.date


def panel_rows(spark, rows: list[dict]):
    """A trade_panel frame: each dict sets some columns, the rest are null."""
    schema = table_schema("trade_panel")
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def pipe_rows(spark, rows: list[dict]):
    schema = table_schema("pipe_set")
    names = [f.name for f in schema.fields]
    defaults = {"Management": "EBO", "Pool_Status": "Settled", "Type_Dimension": "CL"}
    return spark.createDataFrame([tuple(r.get(n, defaults.get(n)) for n in names) for r in rows], schema)


def month_row(trade: int, loan: int, period, month: int, **kw) -> dict:
    row = {
        "PrimeKey_pbo": trade, "LoanId": loan, "MEPeriod_pbo": month, "trade_period": period,
        "PrimeKey": trade, "Investor_pbosale": "TO", "LoanType": "FHA", "LoanStatusId": "1",
        "LoanSubStatusId": "A", "path_pif": "N/A", "path_liq": "N/A", "redelivery_elig_flag": 0,
        "PBOSale_SaleDate": D(2021, 1, 15), "PBOSale_IntPaidToDate": D(2020, 12, 1),
        "PBOSale_SaleUPB": 100000.0 if period == 0 else 0.0, "PBOSale_SaleUPB_Orig": 100000.0,
        "PBOSale_Price": 1.02, "PBOSale_SalePassThru": 0.035, "CurrentInterestRate": 0.04,
        "mbs_pt_rate": 0.035, "FHA_DebentureRt": 3.0, "CurrentPrincipalBalanceAmt": 99000.0,
        "CurrentPrincipalBalanceAmt_next": "98000", "InterestPaidToDt": D(2021, 1, 1),
        "wire_date_remit": D(2021, 2, 25), "ia_total_SSEPrincipal": 500.0, "ia_total_SSENetinterest": 300.0,
        "ia_total_SSEServiceFee": 20.0, "cumulative_principal_collected_ia": 500.0,
        "cumulative_interest_collected_ia": 350.0, "cumulative_netinterest_collected_ia": 300.0,
        "cumulative_sfee_collected_ia": 20.0, "ia_cumulative_total_interest_fc": 300.0, "dq_months": 2,
        "clean_current_payments": 1, "servicer_pt_savings_orig": 812.345,
    }
    row.update(kw)
    return row
