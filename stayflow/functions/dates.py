"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    hour,
    minute,
    month,
    to_date,
    trunc,
    unix_date,
    year,
)


def month_start(col: Column | str) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(to_date(col), "month")


def month_index(col: Column | str) -> Column:
    """Return the number of months since year 0, for computing calendar month differences."""
    return year(col) * 12 + month(col) - 1


def epoch_minutes(col: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to whole minutes since the Unix epoch."""
    hours = unix_date(to_date(col)).cast("bigint") * 24 + hour(col)
    return hours * 60 + minute(col)


def nights() -> Column:
    """Return a booking's length of stay in nights."""
    return datediff("check_out", "check_in")


def lead_days() -> Column:
    """Return the days from booking creation to check-in; negative if created after check-in."""
    return datediff("check_in", to_date("created_at"))
