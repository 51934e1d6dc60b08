"""Load checks and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buyoutcf.operators import quality
from buyoutcf.operators.dedup import dedup_counts as count_duplicates
from buyoutcf.sources import TABLE_NAMES, load_table, load_tables


def substatus_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Sub-status codes containing digits, dashes, blanks or other non-letters."""
    return quality.substatus_anomalies(load_table(spark, folder, "trade_panel"))


SUBSTATUS_ANOMALIES_SQL = """
SELECT LoanSubStatusId, count(*) AS n_rows FROM trade_panel
WHERE regexp_matches(LoanSubStatusId, '[^A-Za-z]') GROUP BY LoanSubStatusId
"""


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values in every panel column."""
    return quality.null_profile(load_table(spark, folder, "trade_panel"))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts of each input table."""
    return quality.table_profile({name: spark.read.parquet(f"{folder}/{name}.parquet") for name in TABLE_NAMES})


TABLE_PROFILE_SQL = """
SELECT 'trade_panel' AS table_name, count(*) AS n_rows, 46 AS n_columns FROM trade_panel
UNION ALL SELECT 'pipe_set', count(*), 14 FROM pipe_set
UNION ALL SELECT 'hist_market', count(*), 15 FROM hist_market
UNION ALL SELECT 'pbo_sale', count(*), 5 FROM pbo_sale
UNION ALL SELECT 'tracker_loans', count(*), 4 FROM tracker_loans
"""


def panel_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Trade months occurring more than once, split into repeats and restatements."""
    return quality.panel_key_duplicates(load_table(spark, folder, "trade_panel"))


PANEL_KEY_DUPLICATES_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM trade_panel GROUP BY ALL)
SELECT PrimeKey_pbo, trade_period, sum(n)::BIGINT AS n_rows, count(*) AS n_versions
FROM v GROUP BY PrimeKey_pbo, trade_period HAVING sum(n) > 1
"""


def dedup_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated rows held by the panel."""
    return count_duplicates(load_table(spark, folder, "trade_panel"))


DEDUP_COUNTS_SQL = """
SELECT count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_panel)) AS rows_after,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trade_panel)) AS rows_removed
FROM trade_panel
"""


def _null_count_sql(name: str, is_double: bool) -> str:
    missing = f"{name} IS NULL OR isnan({name})" if is_double else f"{name} IS NULL"
    return (
        f"SELECT '{name}' AS column_name, count_if({missing})::BIGINT AS null_count, "
        f"count_if({missing}) > 0 AS has_nulls FROM trade_panel"
    )


def _null_profile_sql() -> str:
    from pyspark.sql.types import DoubleType

    from buyoutcf.sources.tables import table_schema

    return "\nUNION ALL ".join(
        _null_count_sql(f.name, isinstance(f.dataType, DoubleType)) for f in table_schema("trade_panel").fields
    )


NULL_PROFILE_SQL = _null_profile_sql()
