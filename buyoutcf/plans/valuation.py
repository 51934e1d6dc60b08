"""Per-trade valuation jobs: present value and internal rate of return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyoutcf.operators import valuation
from buyoutcf.operators.pipeline import cash_flow_panel
from buyoutcf.sources import load_table

# Annual discount rate used when the caller names none.
DEFAULT_DISCOUNT_RATE = 0.05


def _cash_flows(spark: SparkSession, folder: str) -> DataFrame:
    out, _counts = cash_flow_panel(
        load_table(spark, folder, "trade_panel"), load_table(spark, folder, "pipe_set"), None,
    )
    return out


def trade_npv(spark: SparkSession, folder: str, annual_rate: float = DEFAULT_DISCOUNT_RATE) -> DataFrame:
    """Net present value of each trade's investor and servicer cash flows."""
    return valuation.trade_npv(_cash_flows(spark, folder), annual_rate)


def trade_irr(spark: SparkSession, folder: str) -> DataFrame:
    """Internal rate of return of each trade's investor and servicer cash flows."""
    return valuation.trade_irr(_cash_flows(spark, folder))
