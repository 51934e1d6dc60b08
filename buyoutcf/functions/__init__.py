"""Column expressions shared by the jobs: day count, rounding, lenient parsing."""

from buyoutcf.functions.daycount import days360
from buyoutcf.functions.parsing import (
    lenient_date,
    lenient_double,
    loan_number,
    yyyymm,
    yyyymm_text,
)
from buyoutcf.functions.rounding import round_cents, round_half_up

__all__ = [
    "days360",
    "lenient_date",
    "lenient_double",
    "loan_number",
    "round_cents",
    "round_half_up",
    "yyyymm",
    "yyyymm_text",
]
