"""Attaching redelivery records and market prices to the trade panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buyoutcf.operators.broadcast import bounded_broadcast
from buyoutcf.operators.redelivery import LOAN_KEY, MONTH_KEY, REDELIVERY_PL_COLUMNS

# The panel and the redelivery records both carry an investor column; the
# joined panel keeps them apart: _x is the panel's, _y the record's.
PANEL_INVESTOR = "EBO_Investor_x"
RECORD_INVESTOR = "EBO_Investor_y"

# Settled EBO records broadcast to the panel join up to this many rows
# (about 20 narrow columns each, a few hundred MB at most); beyond it the
# join shuffles both sides on (loan, month).
RECORD_BROADCAST_ROWS = 1_000_000

# Record columns carried into the joined panel (join keys are not repeated).
RECORD_COLUMNS = [c for c in REDELIVERY_PL_COLUMNS if c != "EBO_Investor"]


def join_redelivery(panel: DataFrame, records: DataFrame) -> DataFrame:
    """Left-join each trade month to the redelivery records of its loan and month.

    ``records`` is the output of ``redelivery_pl(..., keep_keys=True)``. A
    month with two records appears twice; a month without any appears once
    with null record columns.
    """
    return join_record_side(panel, record_side(records))


def record_side(records: DataFrame) -> DataFrame:
    """Redelivery records ready to be joined to panel rows, any number of times.

    They are much fewer than panel rows: up to ``RECORD_BROADCAST_ROWS`` (counted
    here, once) they are broadcast. More are joined by shuffling both sides on
    loan and month, adaptive execution splitting skewed keys.
    """
    return bounded_broadcast(records.withColumnRenamed("EBO_Investor", RECORD_INVESTOR), RECORD_BROADCAST_ROWS)


def join_record_side(panel: DataFrame, side: DataFrame) -> DataFrame:
    """``join_redelivery`` with the outcome of ``record_side``."""
    left = panel.withColumnRenamed("EBO_Investor", PANEL_INVESTOR)
    joined = left.join(side, (left["LoanId"] == side[LOAN_KEY]) & (left["MEPeriod_pbo"] == side[MONTH_KEY]), "left")
    return joined.drop(LOAN_KEY, MONTH_KEY)


def is_redelivered():
    """True on joined rows that matched a settled EBO record."""
    return F.col("Management").isNotNull()


def join_market(panel: DataFrame, month_end: DataFrame) -> DataFrame:
    """Left-join month-end market prices on the month period.

    The month-end table has one row per calendar month (two for a date
    quoted twice), so it is broadcast after a row-count check and the panel
    is never shuffled for this join.
    """
    right = bounded_broadcast(
        month_end.withColumn("_mkt_period", F.col("meperiod_qrm_market").try_cast("bigint"))
    )
    joined = panel.join(right, panel["MEPeriod_pbo"] == right["_mkt_period"], "left")
    return joined.drop("_mkt_period")


def population_semi_join(panel: DataFrame, population: DataFrame) -> DataFrame:
    """Panel rows whose loan is in ``population`` (a ``LoanId`` column).

    A left-semi join never multiplies panel rows, however often a loan is
    listed. The population is reduced to distinct keys first (map-side), and
    adaptive execution broadcasts it when small.
    """
    keys = population.select(F.col("LoanId").alias("_pop_loan")).filter(
        F.col("_pop_loan").isNotNull()
    ).distinct()
    return panel.join(keys, panel["LoanId"] == keys["_pop_loan"], "left_semi")


def loans_not_in_population(panel: DataFrame, population: DataFrame) -> DataFrame:
    """Panel loans missing from ``population``, with their panel row counts."""
    keys = population.select(F.col("LoanId").alias("_pop_loan")).filter(
        F.col("_pop_loan").isNotNull()
    ).distinct()
    counts = panel.groupBy("LoanId").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.join(keys, counts["LoanId"] == keys["_pop_loan"], "left_anti")


def loan_subset(panel: DataFrame, loans) -> DataFrame:
    """Panel rows of the given loans.

    ``loans`` is a list of integers or a DataFrame with a ``LoanId`` column.
    A short list becomes an ``IN`` filter pushed into the scan; a DataFrame
    (or a long list) becomes a semi join.
    """
    if isinstance(loans, DataFrame):
        return population_semi_join(panel, loans)
    ids = sorted({int(x) for x in loans})
    if not ids:
        return panel.filter(F.lit(False))
    if len(ids) <= 1000:
        return panel.filter(F.col("LoanId").isin(ids))
    spark = panel.sparkSession
    return population_semi_join(panel, spark.createDataFrame([(i,) for i in ids], "LoanId bigint"))
