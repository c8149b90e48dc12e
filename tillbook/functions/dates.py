"""Date expressions that are independent of the session time zone.

`date_format`, `date_trunc` and `unix_timestamp` are deliberately avoided: they convert to time-zone-aware timestamps,
which shifts wall-clock times that do not exist in the session time zone, such as those in a DST gap.
"""

from __future__ import annotations

from datetime import date, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(day: str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.expr(f"year({day}) * 10000 + month({day}) * 100 + day({day})")


def month_key(timestamp: str) -> Column:
    """Convert a timestamp to a yyyyMM integer key."""
    return F.expr(f"year({timestamp}) * 100 + month({timestamp})")


def date_from_key(key: str) -> Column:
    """Convert a yyyyMMdd integer key to a date. This is the inverse of `date_key`."""
    return F.expr(
        f"make_date(int({key} div 10000), int({key} div 100 % 100), {key} % 100)"
    )


def key_of(day: date) -> int:
    """Convert a Python date to a yyyyMMdd integer key, matching `date_key`."""
    return day.year * 10000 + day.month * 100 + day.day


def period_start(timestamp: str, period: str) -> Column:
    """Truncate a timestamp to the first day of its `week` (Monday), `month`, `quarter` or `year`."""
    return F.trunc(F.to_date(timestamp), period)


def hour_start(timestamp: str) -> Column:
    """Truncate a timestamp to the hour."""
    return F.expr(
        f"make_timestamp_ntz(year({timestamp}), month({timestamp}), day({timestamp}), hour({timestamp}), 0, 0)"
    )


def time_slot(timestamp: str, minutes: int) -> Column:
    """Return the timestamp's bucket index, using fixed buckets of `minutes` minutes counted from the epoch."""
    epoch_minutes = f"unix_date(to_date({timestamp})) * 1440L + hour({timestamp}) * 60 + minute({timestamp})"
    return F.expr(f"floor(({epoch_minutes}) / {minutes})")


def within_days(timestamp: str, first_day: date, last_day: date) -> Column:
    """Check whether a timestamp is in an inclusive date range. Using timestamp bounds avoids a per-row cast."""
    return F.expr(
        f"{timestamp} >= TIMESTAMP_NTZ '{first_day}' AND {timestamp} <= TIMESTAMP_NTZ '{last_day} {time.max}'"
    )


def days_between(first_day: date, last_day: date) -> list[date]:
    """Return all dates from `first_day` to `last_day`, inclusive."""
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
