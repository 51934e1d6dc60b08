"""Spark jobs for early-buyout (EBO) mortgage trade cash flows.

A trade panel (one row per trade and month), redelivery records and daily
market quotes are joined into one panel, each trade is cut at its first
redelivery, its outcome is classified, and settlement, repurchase,
remittance and savings cash flows are derived with totals for investor and
servicer. Everything runs as DataFrame plans: native column expressions,
aggregations and joins, with no row-at-a-time Python.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
