"""US 30/360 day count as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days360(start: Column, end: Column) -> Column:
    """Days between two dates on the US 30/360 basis.

    The start day becomes 30 when it is the 31st or the last day of February.
    An end day of 31 becomes 30 when the adjusted start day is 30; otherwise
    it moves to the 1st of the next month, which counts the same as day 31.
    An end date on the last day of February is left alone. The result may be
    negative and is null when either date is null.
    """
    d1 = F.dayofmonth(start)
    d2 = F.dayofmonth(end)
    start_is_feb_end = (F.month(start) == 2) & (d1 == F.dayofmonth(F.last_day(start)))
    d1_adj = F.when((d1 == 31) | start_is_feb_end, F.lit(30)).otherwise(d1)
    d2_adj = F.when((d2 == 31) & (d1_adj == 30), F.lit(30)).otherwise(d2)
    return (
        (F.year(end) - F.year(start)) * 360
        + (F.month(end) - F.month(start)) * 30
        + (d2_adj - d1_adj)
    ).cast("int")


def days360_sql(start: str, end: str) -> str:
    """The same rule as SQL text, for checks against another engine."""
    d1 = f"day({start})"
    d2 = f"day({end})"
    d1_adj = (
        f"(case when {d1} = 31 or (month({start}) = 2 and {d1} = day(last_day({start}))) "
        f"then 30 else {d1} end)"
    )
    d2_adj = f"(case when {d2} = 31 and {d1_adj} = 30 then 30 else {d2} end)"
    return (
        f"cast((year({end}) - year({start})) * 360 + (month({end}) - month({start})) * 30 "
        f"+ ({d2_adj} - {d1_adj}) as integer)"
    )
