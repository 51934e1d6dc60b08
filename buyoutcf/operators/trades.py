"""Per-trade state: cut at the first redelivery and classify the outcome.

A trade is a ``PrimeKey_pbo``. Everything the model needs per trade (first
redelivery period, final path, terminal period, first pending-eligible
period) is computed from a narrow projection of the joined panel in one
aggregation per trade whose partial aggregates combine map-side, so even
a trade holding a large share of all rows shrinks to one row per map
task before the shuffle (see ``trade_parts``).

The states reach the wide rows through the distinct months of each trade
(see ``pipeline.panel_with_states``), so the rows of a trade are spread
over many tasks and never gathered in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from buyoutcf.operators.panel import is_redelivered

TRADE = "PrimeKey_pbo"
PERIOD = "trade_period"

# Final paths, in order of precedence.
CURE, MOD, PIF, FC, SSDIL, PENDING = "Cure", "Mod", "PIF", "FC", "SSDIL", "PENDING"
SETTLED_PATHS = (CURE, MOD, PIF, FC, SSDIL)
PENDING_REDELIVERABLE = "PENDING_REDELIVERABLE"
PENDING_OTHER = "PENDING_OTHER"

STATE_COLUMNS = [
    "first_redelivery_period",
    "has_redelivery",
    "path_final",
    "terminal_period",
    "pending_eligible_period",
]


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _row_flags() -> dict[str, Column]:
    """Facts of one joined row the classification needs (never null)."""
    return {
        "m": _flag(is_redelivered()),
        "cure": _flag(F.col("Path_Reperf") == CURE),
        "mod": _flag(F.col("Path_Reperf") == MOD),
        "pif": _flag(F.col("path_pif") == "PIF"),
        "fc": _flag(F.col("path_liq") == "FC"),
        "ssdil": _flag(F.col("path_liq") == "SSDIL"),
        "elig": _flag(F.col("redelivery_elig_flag") == 1),
    }


def first_redelivery(period: Column, matched: Column) -> Column:
    """Smallest period among matched rows (null when none)."""
    return F.min(F.when(matched, period))


def kept_after_cut(period: Column, first: Column) -> Column:
    """Rows up to and including the first redelivery; null periods are kept."""
    return ~F.coalesce(period > first, F.lit(False))


def trade_parts(joined: DataFrame, *more: Column) -> DataFrame:
    """Per trade, min / max aggregates from which its whole state follows.

    The cut point (first redelivered period) depends on all of a trade's
    rows, so rather than cutting first and then classifying, each fact
    keeps the smallest period it occurs in (``_p_<fact>``) and whether it
    occurs in a row without a period (``_n_<fact>``, such rows are always
    kept). These aggregates are merged the same in any row order, so one
    aggregation per trade suffices: it combines map-side, shuffles about
    one row per trade and map task, and also runs as a streaming state.
    ``more`` adds aggregates over all of a trade's rows to the same pass.
    """
    period = F.col(PERIOD)
    aggs = [first_redelivery(period, _row_flags()["m"]).alias("first_redelivery_period"),
            F.max(period).alias("_max_period")]
    for name, hit in _row_flags().items():
        aggs.append(F.min(F.when(hit, period)).alias(f"_p_{name}"))
        aggs.append(F.max(hit & period.isNull()).alias(f"_n_{name}"))
    return joined.groupBy(TRADE).agg(*aggs, *more)


def states_from_parts(parts: DataFrame, *keep: str) -> DataFrame:
    """One row per trade with its cut point and classification.

    Columns: ``first_redelivery_period`` (null when never redelivered),
    ``has_redelivery``, ``path_final`` (Cure, Mod, PIF, FC, SSDIL or PENDING,
    first rule wins over the retained months), ``terminal_period`` (largest
    retained period) and ``pending_eligible_period`` (smallest retained
    period flagged eligible for redelivery).

    A fact holds in the retained months when it occurs without a period or
    at a period not after the cut. The largest retained period is the cut
    itself (its matched row is retained), or the largest period when the
    trade was never redelivered. ``keep`` names further columns of ``parts``.
    """
    first = F.col("first_redelivery_period")

    def retained_min(name: str) -> Column:
        least = F.col(f"_p_{name}")
        return F.when(first.isNull() | (least <= first), least)

    def holds(name: str) -> Column:
        return F.col(f"_n_{name}") | retained_min(name).isNotNull()

    path = (
        F.when(holds("cure"), F.lit(CURE))
        .when(holds("mod"), F.lit(MOD))
        .when(holds("pif"), F.lit(PIF))
        .when(holds("fc"), F.lit(FC))
        .when(holds("ssdil"), F.lit(SSDIL))
        .otherwise(F.lit(PENDING))
    )
    return parts.select(
        TRADE,
        "first_redelivery_period",
        holds("m").alias("has_redelivery"),
        path.alias("path_final"),
        F.coalesce(first, F.col("_max_period")).alias("terminal_period"),
        retained_min("elig").alias("pending_eligible_period"),
        *keep,
    )


def trade_states(joined: DataFrame) -> DataFrame:
    """One row per trade with its cut point and classification (see ``states_from_parts``)."""
    return states_from_parts(trade_parts(joined))


def with_trade_states(joined: DataFrame, states: DataFrame) -> DataFrame:
    """Attach the per-trade state columns to every joined row. Pass narrow rows: a trade's rows meet in one task."""
    return joined.join(states, TRADE, "inner")


def trim(joined_with_states: DataFrame) -> DataFrame:
    """Drop the months after each trade's first redelivery."""
    return joined_with_states.filter(
        kept_after_cut(F.col(PERIOD), F.col("first_redelivery_period"))
    )


def trim_flag() -> Column:
    """1 on months after the trade's first redelivery, else 0."""
    return F.when(
        F.coalesce(F.col(PERIOD) > F.col("first_redelivery_period"), F.lit(False)), F.lit(1)
    ).otherwise(F.lit(0))


def add_path_flags(trimmed: DataFrame) -> DataFrame:
    """Terminal, pending-redeliverable and detailed-path columns per row."""
    period = F.col(PERIOD)
    path = F.col("path_final")
    terminal = F.when(period == F.col("terminal_period"), F.lit(1)).otherwise(F.lit(0))
    pending_first = F.when(
        (path == PENDING) & (period == F.col("pending_eligible_period")), F.lit(1)
    ).otherwise(F.lit(0))
    detailed = (
        F.when(path != PENDING, path)
        .when(F.col("pending_eligible_period").isNotNull(), F.lit(PENDING_REDELIVERABLE))
        .otherwise(F.lit(PENDING_OTHER))
    )
    return trimmed.withColumns(
        {
            "terminal_path_flag": terminal,
            "trade_period_min_pending_redeliverable_flag": pending_first,
            "path_final_detailed": detailed,
        }
    )


def first_redelivery_periods(joined: DataFrame) -> DataFrame:
    """First redelivery period and month of each redelivered trade."""
    matched = joined.filter(is_redelivered() & F.col(PERIOD).isNotNull())
    first = matched.groupBy(TRADE).agg(
        F.min(F.struct(F.col(PERIOD), F.col("MEPeriod_pbo"))).alias("_first")
    )
    return first.select(
        TRADE,
        F.col("_first").getField(PERIOD).alias("first_redelivery_period"),
        F.col("_first").getField("MEPeriod_pbo").alias("first_redelivery_month"),
    )


def unredelivered_trades(joined: DataFrame) -> DataFrame:
    """Trades none of whose rows matched a redelivery record."""
    return (
        joined.groupBy(TRADE)
        .agg(F.bool_or(_flag(is_redelivered())).alias("_any"))
        .filter(~F.col("_any"))
        .select(TRADE)
    )
