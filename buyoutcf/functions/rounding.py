"""The two rounding rules of the cash-flow model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_cents(x: Column) -> Column:
    """Round a money amount to cents, halves to even, on the scaled double.

    ``rint(x * 100) / 100`` is how array libraries round floats to two
    places, so the cash flows agree to the cent with desk spreadsheets built
    that way (0.575 gives 0.57, where decimal rounding would give 0.58).
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def round_half_up(x: Column, scale: int) -> Column:
    """Round halves away from zero, as the redelivery P&L SQL does."""
    return F.round(x, scale)
