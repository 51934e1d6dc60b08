"""Exact-duplicate removal with before/after counts."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass
class DedupCounts:
    """Row counts observed while the deduplicated frame is computed.

    Filled by the first action on the returned frame; ``get`` blocks until
    then. Observing costs no extra job.
    """

    before: Observation
    after: Observation

    def get(self) -> dict[str, int]:
        rows_before = int(self.before.get["rows"])
        rows_after = int(self.after.get["rows"])
        counts = {
            "rows_before": rows_before,
            "rows_after": rows_after,
            "rows_removed": rows_before - rows_after,
        }
        log.info("dedup: %(rows_before)d rows before, %(rows_after)d after, %(rows_removed)d removed", counts)
        return counts


def drop_exact_duplicates(df: DataFrame) -> tuple[DataFrame, DedupCounts]:
    """Collapse rows equal in every column (nulls equal), reporting counts.

    Rows are hashed on all columns with map-side partial aggregation, so a
    row repeated many times is reduced before the shuffle.
    """
    before, after = Observation(), Observation()
    observed = df.observe(before, F.count(F.lit(1)).alias("rows"))
    out = observed.dropDuplicates().observe(after, F.count(F.lit(1)).alias("rows"))
    return out, DedupCounts(before, after)


def dedup_counts(df: DataFrame) -> DataFrame:
    """One row: rows before, distinct rows after, and rows removed."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.sum("_n").cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    ).select(
        F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"),
        "rows_after",
        (F.coalesce("rows_before", F.lit(0)) - F.col("rows_after")).cast("bigint").alias("rows_removed"),
    )
