"""Calendar columns derived from a zone-less booking time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Night runs from 22:00 up to, but not including, 06:00.
NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 6


def is_weekend(ts: Column) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.weekday(ts).isin(5, 6).cast("int")


def is_night(hour: Column) -> Column:
    """1 from 22:00 to 05:59, else 0."""
    return ((hour >= NIGHT_START_HOUR) | (hour < NIGHT_END_HOUR)).cast("int")


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Hour, Monday-based weekday, English day name, month and the two flags."""
    hour = F.hour(ts)
    return {
        "hour": hour,
        "day_of_week": F.weekday(ts),
        "day_name": F.date_format(ts, "EEEE"),
        "month": F.month(ts),
        "is_weekend": is_weekend(ts),
        "is_night": is_night(hour),
    }
