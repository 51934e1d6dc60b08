"""Broadcast only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Marks of a key filter. They are broadcast in 64-bit words, a million at most,
# however many keys there are.
KEY_MARKS = 1 << 26

# A broadcast side is copied to every executor; beyond this many rows the
# plain (shuffled) join is used instead.
DEFAULT_BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Counting runs a (cheap) job on the small side; a side larger than the
    limit is returned unchanged so the optimizer plans a shuffled join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def split_by_keys(df: DataFrame, keys: DataFrame, on: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose key may be among ``keys``, and all its other rows. Nulls are equal.

    For picking few of many wide rows without shuffling them. Each key sets one of
    ``KEY_MARKS`` marks by its hash, and the marks are broadcast. The first part holds
    every row of ``keys`` and some of other keys, all rows of a key or none, so what
    follows must do without those; the second part holds no row of ``keys``.
    """
    mark = F.pmod(F.xxhash64(*on), F.lit(KEY_MARKS))
    marks = keys.select(mark.alias("_mark")).groupBy(F.shiftright("_mark", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_mark % 64 as int))")).alias("_marks")
    )
    own = F.pmod(F.xxhash64(*[df[c] for c in on]), F.lit(KEY_MARKS))
    marked = (F.shiftright(own, 6) == marks["_word"]) & (F.getbit(marks["_marks"], (own % 64).cast("int")) == 1)
    few = F.broadcast(marks)
    return df.join(few, marked, "left_semi"), df.join(few, marked, "left_anti")
