"""Jobs on redelivery records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyoutcf.operators import redelivery
from buyoutcf.plans.sql_common import RECORDS_CTE
from buyoutcf.sources import load_table
from buyoutcf.sources.sql_text import run_sql_file, run_sql_path


def redelivery_pl(spark: SparkSession, folder: str) -> DataFrame:
    """Investor and servicer premiums per settled EBO redelivery record."""
    return redelivery.redelivery_pl(load_table(spark, folder, "pipe_set"))


REDELIVERY_PL_SQL = f"""
WITH {RECORDS_CTE}
SELECT * EXCLUDE (rd_loan, rd_month) FROM records
"""


def distinct_shared_econ(spark: SparkSession, folder: str) -> DataFrame:
    """Shared-economics percentages among settled EBO records."""
    return redelivery.distinct_shared_econ(load_table(spark, folder, "pipe_set"))


DISTINCT_SHARED_ECON_SQL = """
SELECT DISTINCT Shared_Econ FROM pipe_set
WHERE Management = 'EBO' AND Pool_Status = 'Settled' AND Type_Dimension = 'CL'
"""


def duplicate_redelivery_months(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with two or more settled EBO records in one month."""
    return redelivery.duplicate_redelivery_months(load_table(spark, folder, "pipe_set"))


DUPLICATE_REDELIVERY_MONTHS_SQL = f"""
WITH {RECORDS_CTE}
SELECT rd_loan AS LoanId, rd_month AS YearMonth, count(*) AS n_records
FROM records WHERE rd_loan IS NOT NULL AND rd_month IS NOT NULL
GROUP BY rd_loan, rd_month HAVING count(*) > 1
"""


def redelivery_premium_by_investor_month(spark: SparkSession, folder: str) -> DataFrame:
    """Premiums summed per redelivery investor and month."""
    return redelivery.premium_by_investor_month(
        redelivery.redelivery_pl(load_table(spark, folder, "pipe_set"))
    )


REDELIVERY_PREMIUM_BY_INVESTOR_MONTH_SQL = f"""
WITH {RECORDS_CTE}
SELECT EBO_Investor, YearMonth, count(*) AS n_records,
       sum(investor_redelivery_premium_dlr) AS investor_premium_dlr,
       sum(servicer_redelivery_premium_dlr) AS servicer_premium_dlr
FROM records GROUP BY EBO_Investor, YearMonth
"""


def sql_file_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Result of the SELECT statement in the text file at ``path``, over the tables of ``folder``.

    Without a path it is the packaged ``redelivery_book``: records, loans and face
    amount by desk and status.
    """
    return run_sql_file(spark, folder, "redelivery_book") if path is None else run_sql_path(spark, folder, path)


REDELIVERY_BOOK_SQL = """
SELECT Management, Pool_Status, Type_Dimension, count(*) AS n_records, count(DISTINCT trim(Loan_Number, E' \\t\\n\\r')) AS n_loans,
       sum(Face_Amount * 1000) AS face_dlr
FROM pipe_set GROUP BY ALL
"""
