"""Jobs that choose which loans and rows to study."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.operators import panel as panel_ops
from buyoutcf.sinks.exports import counterparty_rows, export_base, export_counts, export_dated
from buyoutcf.sources import load_table
from buyoutcf.sources.population import sale_population, tracker_population
from buyoutcf.sources.sql_text import run_sql_file


def loan_population(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans of the sale table."""
    return sale_population(load_table(spark, folder, "pbo_sale"))


LOAN_POPULATION_SQL = "SELECT DISTINCT LoanID AS LoanId FROM pbo_sale WHERE LoanID IS NOT NULL"


def loan_population_from_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct loans of the sale table, found by the packaged SQL file."""
    return run_sql_file(spark, folder, "loan_population")


def loan_population_from_tracker(spark: SparkSession, folder: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Distinct integer loan numbers of the hand-kept watch list.

    They are written to the dated export ``watch_list_loans``, and the number of
    values read and of unreadable ones dropped to ``watch_list_counts``.
    """
    population, report = tracker_population(load_table(spark, folder, "tracker_loans"))
    path = export_dated(population, export_base(spark), "watch_list_loans", run_date)
    export_counts(spark, report.get(), "watch_list_counts", run_date)
    return spark.read.schema(population.schema).parquet(path)


LOAN_POPULATION_FROM_TRACKER_SQL = """
SELECT DISTINCT CAST(regexp_replace(trim(LoanId), '\\.0$', '') AS BIGINT) AS LoanId
FROM tracker_loans WHERE regexp_matches(trim(LoanId), '^[0-9]+(\\.0)?$')
"""


def population_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Panel rows whose loan is in the sale-table population."""
    return panel_ops.population_semi_join(
        load_table(spark, folder, "trade_panel"), load_table(spark, folder, "pbo_sale").select(
            F.col("LoanID").alias("LoanId")
        )
    )


POPULATION_SEMI_JOIN_SQL = """
SELECT * FROM trade_panel WHERE LoanId IN (SELECT LoanID FROM pbo_sale WHERE LoanID IS NOT NULL)
"""


def loans_not_in_population(spark: SparkSession, folder: str) -> DataFrame:
    """Panel loans missing from the sale table."""
    return panel_ops.loans_not_in_population(
        load_table(spark, folder, "trade_panel"),
        load_table(spark, folder, "pbo_sale").select(F.col("LoanID").alias("LoanId")),
    )


LOANS_NOT_IN_POPULATION_SQL = """
SELECT LoanId, count(*) AS n_rows FROM trade_panel
WHERE LoanId NOT IN (SELECT LoanID FROM pbo_sale WHERE LoanID IS NOT NULL)
GROUP BY LoanId
"""


def investor_subset(spark: SparkSession, folder: str, run_date: dt.date | str | None = None) -> DataFrame:
    """Panel rows of the counterparties TO and MM, written to the dated export ``panel_counterparties``."""
    rows = counterparty_rows(load_table(spark, folder, "trade_panel"))
    path = export_dated(rows, export_base(spark), "panel_counterparties", run_date)
    return spark.read.schema(rows.schema).parquet(path)


INVESTOR_SUBSET_SQL = "SELECT * FROM trade_panel WHERE Investor_pbosale IN ('TO', 'MM')"


def loan_subset(spark: SparkSession, folder: str, loans=None) -> DataFrame:
    """Panel rows of a list of loans; by default the loans on the watch list."""
    panel = load_table(spark, folder, "trade_panel")
    if loans is None:
        loans, _report = tracker_population(load_table(spark, folder, "tracker_loans"))
    return panel_ops.loan_subset(panel, loans)


LOAN_SUBSET_SQL = f"""
SELECT * FROM trade_panel WHERE LoanId IN ({LOAN_POPULATION_FROM_TRACKER_SQL})
"""


def distinct_investors(spark: SparkSession, folder: str) -> DataFrame:
    """Investor codes present in the panel."""
    return load_table(spark, folder, "trade_panel").select("Investor_pbosale").distinct()


DISTINCT_INVESTORS_SQL = "SELECT DISTINCT Investor_pbosale FROM trade_panel"
