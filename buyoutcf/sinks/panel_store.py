"""A stored panel kept as Parquet folders by month, and merging deliveries into it.

The panel lives in one folder split by ``MEPeriod_pbo``. A delivery holds
new trade months and restatements of months already stored. Merging
rewrites only the month folders a delivery touches: stored rows of a
touched month survive unless the delivery restates their trade month,
and every delivered row is added. Untouched months are never read or
written, so the cost follows the delivery, not the stored history.

A merge writes new versions of the touched month folders beside the old
ones (see ``versions``), so a lost executor only reruns its tasks and a
merge that fails at any point leaves the stored panel as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buyoutcf.operators.broadcast import bounded_broadcast
from buyoutcf.sinks.versions import read_folders, write_folders

MONTH = "MEPeriod_pbo"
# A trade month: a restatement replaces every stored row of the same trade and
# month, whatever its other columns say.
TRADE_MONTH = ("PrimeKey_pbo", MONTH)


@dataclass(frozen=True)
class UpsertReport:
    """What a merge did: months rewritten and rows before and after in them."""

    months_rewritten: tuple[int, ...]
    rows_replaced: int
    rows_delivered: int


def store_panel(panel: DataFrame, path: str) -> str:
    """Write ``panel`` as a new stored panel at ``path``, split by month. The folder must not hold one yet."""
    if read_folders(panel.sparkSession, path, panel.schema) is not None:
        raise FileExistsError(f"{path} holds a stored panel; merge into it or name another folder")
    write_folders(panel, path, MONTH)
    return path


def read_stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """The stored panel with the columns and types of ``like`` (no inference)."""
    stored = read_folders(spark, path, like.schema)
    return spark.createDataFrame([], like.schema) if stored is None else stored


def upsert_months(
    spark: SparkSession,
    path: str,
    delivered: DataFrame,
    keys: tuple[str, ...] = TRADE_MONTH,
) -> UpsertReport:
    """Merge ``delivered`` into the stored panel at ``path``.

    A stored row is replaced when the delivery holds a row with the same
    ``keys`` (all of them equal and non-null; a delivered row with a null
    key only adds). Repeats inside the delivery are kept as delivered.
    ``keys`` must include the month, so every rewritten month receives
    delivered rows and no month folder is ever left stale or emptied.

    The months to rewrite are the delivered months: calendar months, a
    short list. Delivered keys go to the join as a broadcast only when
    few; otherwise both sides are shuffled on them.
    """
    if MONTH not in keys:
        raise ValueError(f"keys must include {MONTH}")
    stored = read_stored(spark, path, delivered)
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    hit_keys_side = bounded_broadcast(delivered.select(*keys).where(not_null).distinct())
    months = sorted(r[0] for r in delivered.select(MONTH).distinct().collect())
    touched = stored.filter(F.col(MONTH).isin(months))
    kept = touched.join(hit_keys_side, list(keys), "left_anti")
    rows_before = touched.count()
    rows_delivered = delivered.count()
    merged = kept.unionByName(delivered)
    write_folders(merged, path, MONTH)
    rewritten = read_stored(spark, path, delivered).filter(F.col(MONTH).isin(months)).count()
    return UpsertReport(tuple(months), rows_before - (rewritten - rows_delivered), rows_delivered)
