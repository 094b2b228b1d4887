"""Calendar features derived from a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, last_day, weekday, weekofyear


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return day of month, weekday (Monday = 0), ISO week and 0/1 month start and end flags."""
    day = dayofmonth(date)
    return {
        "day": day,
        "weekday": weekday(date),
        "week": weekofyear(date),
        "is_month_start": (day == 1).cast("int"),
        "is_month_end": (date == last_day(date)).cast("int"),
    }
