"""The end-to-end cash-flow build.

Plan shape (checked with ``explain``): wide panel rows are shuffled once, on
trade, loan and month, to receive their redelivery records and the state of
their trade. What they receive is built from narrow columns: the state by one
aggregation per trade that combines map-side, the records joined to the distinct
trade months. As the month is part of the key, the rows of a very long trade
are spread over many tasks. The month-end market table is broadcast after a size
check. Deduplication groups on all columns, these keys among them, so it needs
no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from buyoutcf.operators import cashflows, trades
from buyoutcf.operators.dedup import DedupCounts, drop_exact_duplicates
from buyoutcf.operators.market import DEFAULT_CUTOFF, month_end_prices, one_quote_per_month
from buyoutcf.operators.panel import PANEL_INVESTOR, join_market, join_record_side, join_redelivery, record_side
from buyoutcf.operators.redelivery import redelivery_pl

INTERNAL_STATE = ["first_redelivery_period", "has_redelivery", "terminal_period", "pending_eligible_period"]
# A trade month. None of these is null in a panel.
ROW_KEYS = [trades.TRADE, "LoanId", "MEPeriod_pbo"]
# Panel columns that the cash-flow families overwrite; the deduplication compares
# them as delivered, so that restated rows stay apart.
OVERWRITTEN = (
    "servicer_pt_savings_orig", "remit_expected_claims_upb", "remit_upb_preliquidation", "remit_sales_proceeds",
    "remit_days_split_interest", "remit_days_default_dt", *cashflows.REMIT_DATE_COLUMNS,
)
AS_DELIVERED = "_as_delivered"


def joined_panel(panel: DataFrame, pipe_set: DataFrame) -> DataFrame:
    """Panel rows left-joined to settled EBO redelivery records of the same loan and month."""
    return join_redelivery(panel, redelivery_pl(pipe_set, keep_keys=True))


def panel_with_states(panel: DataFrame, pipe_set: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Panel rows with their redelivery records and the state of their trade.

    A trade's state follows from all its months; ``rows`` names the panel rows to
    return where only some are wanted, such as those of repeated months.
    """
    records = record_side(redelivery_pl(pipe_set, keep_keys=True))
    states = trades.trade_states(join_record_side(panel, records))
    rows = panel if rows is None else rows
    months = join_record_side(rows.select(*ROW_KEYS).distinct(), records)
    return rows.withColumnRenamed("EBO_Investor", PANEL_INVESTOR).join(trades.with_trade_states(months, states), ROW_KEYS)


def flagged_panel(panel: DataFrame, pipe_set: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """Trimmed panel with path_final, terminal and pending flags (``rows`` as in ``panel_with_states``)."""
    return trades.add_path_flags(trades.trim(panel_with_states(panel, pipe_set, rows)))


def _as_delivered(df: DataFrame) -> Column:
    """The panel columns that get overwritten, numeric gaps as 0."""
    numeric = {f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)}
    return F.struct(*[F.coalesce(F.nanvl(c, F.lit(0.0)), F.lit(0.0)).alias(c) if c in numeric else F.col(c) for c in OVERWRITTEN])


def cash_flow_rows(
    panel: DataFrame, pipe_set: DataFrame, hist_market: DataFrame | None, cutoff: str = DEFAULT_CUTOFF, rows: DataFrame | None = None,
) -> DataFrame:
    """``cash_flow_panel`` before exact repeats are dropped and totals are added."""
    flagged = flagged_panel(panel, pipe_set, rows).drop(*INTERNAL_STATE)
    flagged = flagged.withColumn(AS_DELIVERED, _as_delivered(flagged))
    if hist_market is None:
        with_market = flagged
    else:
        with_market = join_market(flagged, one_quote_per_month(month_end_prices(hist_market, cutoff, sort=False)))
    return cashflows.fill_numeric(cashflows.cash_flow_columns(with_market), non_null=tuple(ROW_KEYS))


def cash_flow_panel(
    panel: DataFrame,
    pipe_set: DataFrame,
    hist_market: DataFrame | None,
    cutoff: str = DEFAULT_CUTOFF,
    rows: DataFrame | None = None,
    keep_delivered: bool = False,
) -> tuple[DataFrame, DedupCounts]:
    """Full cash-flow panel: one row per retained trade month, with totals.

    Steps: join redelivery records, cut each trade at its first
    redelivery, classify it, attach month-end market prices, derive every
    cash-flow family, fill numeric gaps with zero, drop exact repeats, and
    add the investor and servicer totals. No cash-flow term uses the
    market quotes; with ``hist_market=None`` they are left out. A month quoted
    twice gives each trade month one quote, so no cash counts twice. Rows that
    differ in any panel column as delivered all count; ``keep_delivered`` keeps
    the columns that got overwritten, in ``AS_DELIVERED``. ``rows`` as in
    ``panel_with_states``.
    """
    filled = cash_flow_rows(panel, pipe_set, hist_market, cutoff, rows)
    deduped, counts = drop_exact_duplicates(filled)
    return cashflows.totals(deduped if keep_delivered else deduped.drop(AS_DELIVERED)), counts
