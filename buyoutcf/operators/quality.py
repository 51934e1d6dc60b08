"""Load and data-quality checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from buyoutcf.operators.broadcast import split_by_keys

# Anything other than an ASCII letter marks a malformed sub-status code.
NON_LETTER = "[^A-Za-z]"


def substatus_anomalies(panel: DataFrame) -> DataFrame:
    """Sub-status codes with a character other than A-Z or a-z, with row counts."""
    return (
        panel.filter(F.col("LoanSubStatusId").rlike(NON_LETTER))
        .groupBy("LoanSubStatusId")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Missing values per column (NaN counts as missing), in one pass over the data."""
    counts = []
    for field in df.schema.fields:
        col = F.col(field.name)
        missing = col.isNull()
        if isinstance(field.dataType, (DoubleType, FloatType)):
            missing = missing | F.isnan(col)
        counts.append(F.count_if(missing).alias(field.name))
    wide = df.agg(*counts)
    long = wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "null_count")
    return long.select(
        "column_name",
        F.col("null_count").cast("bigint").alias("null_count"),
        (F.col("null_count") > 0).alias("has_nulls"),
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts of each named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows").cast("bigint").alias("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def panel_key_duplicates(panel: DataFrame) -> DataFrame:
    """Trade months present more than once: row count and distinct versions.

    Keys alone are counted first; whole rows are compared, and shuffled, only for keys
    that occur more than once and few others. Exact repeats are collapsed map-side, so a
    trade month repeated many times costs one row per version in the last aggregation.
    """
    key = ["PrimeKey_pbo", "trade_period"]
    repeated = panel.groupBy(*key).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select(*key)
    rows, _ = split_by_keys(panel, repeated, key)
    versions = rows.groupBy(*panel.columns).agg(F.count(F.lit(1)).alias("_n"))
    counts = versions.groupBy(*key).agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).cast("bigint").alias("n_versions"))
    return counts.filter("n_rows > 1")
