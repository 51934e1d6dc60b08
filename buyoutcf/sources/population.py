"""Loan populations: the sale table and the hand-kept watch list."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from buyoutcf.functions.parsing import loan_number_lenient
from buyoutcf.sources.tables import table_schema

log = logging.getLogger(__name__)


def read_watch_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept watch list from CSV files with a header row.

    Read as text with the watch list's explicit schema (nothing inferred),
    so loan numbers keep whatever form they were typed in; ``tracker_population``
    then reads them leniently.
    """
    return (
        spark.read.schema(table_schema("tracker_loans"))
        .options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
        .csv(path)
    )


def sale_population(pbo_sale: DataFrame) -> DataFrame:
    """Distinct loans of the sale table (column ``LoanId``)."""
    return (
        pbo_sale.select(F.col("LoanID").alias("LoanId"))
        .filter(F.col("LoanId").isNotNull())
        .distinct()
    )


@dataclass
class ParseReport:
    """Counts of watch-list values read and dropped, filled by the first action."""

    observation: Observation

    def get(self) -> dict[str, int]:
        values = {k: int(v) for k, v in self.observation.get.items()}
        log.info("watch list: %(values)d values, %(dropped)d unparsable dropped", values)
        return values


def tracker_population(tracker_loans: DataFrame) -> tuple[DataFrame, ParseReport]:
    """Distinct integer loan numbers of the watch list.

    Each value is trimmed; digits, optionally followed by '.0', give the
    loan number; anything else (empty, letters such as 'TBD', null) is
    dropped and counted. Status and comments play no part.
    """
    obs = Observation()
    parsed = tracker_loans.select(loan_number_lenient(F.col("LoanId")).alias("LoanId")).observe(
        obs,
        F.count(F.lit(1)).alias("values"),
        F.count_if(F.col("LoanId").isNull()).alias("dropped"),
    )
    return parsed.filter(F.col("LoanId").isNotNull()).distinct(), ParseReport(obs)
