"""Date and time column functions: parsing, calendar fields, epochs.

Calendar fields are text made by ``date_format`` with Spark's datetime
patterns; the weekday number is ``dayofweek`` (1 is Sunday). Every value
is computed in the session zone, which :func:`orderlake.session.configure`
pins to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The three forms event times arrive in, all UTC:
# 2024-03-05T10:15:00.123456+00:00, 2024-03-05T10:15:00Z, 2024-03-05 10:15:00.
EVENT_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\+00:00"
    r"|[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
    r"|[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})$"
)
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Output name and datetime pattern of each text calendar field.
CALENDAR_PATTERNS = (
    ("year", "yyyy"),
    ("month_number", "MM"),
    ("month_name", "MMMM"),
    ("day", "d"),
    ("weekday_short", "E"),
    ("weekday_long", "EEEE"),
    # 'F' is the aligned day of week in the month: ((day - 1) mod 7) + 1.
    ("aligned_day_of_week", "F"),
)
QUARTER_PATTERNS = (
    ("quarter", "q"),
    ("quarter_2", "qq"),
    ("quarter_short", "QQQ"),
    ("quarter_long", "QQQQ"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """The UTC instant of event-time text in one of the three accepted forms, else null."""
    text = _col(c)
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def parse_date(c: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """The date that text denotes under ``pattern``; empty or impossible dates give null."""
    text = _col(c)
    parsed = F.try_to_date(text, pattern)
    if pattern == "yyyy-MM-dd":
        return F.when(text.rlike(ISO_DATE_PATTERN), parsed)
    return parsed


def calendar_fields(date: Column | str) -> list[Column]:
    """Year, month number and name, day, weekday names, aligned weekday and weekday number."""
    d = _col(date)
    fields = [F.date_format(d, pattern).alias(name) for name, pattern in CALENDAR_PATTERNS]
    fields.append(F.dayofweek(d).alias("day_of_week"))
    return fields


def quarter_fields(date: Column | str) -> list[Column]:
    """Quarter as ``1``, ``01``, ``Q1`` and ``1st quarter``."""
    d = _col(date)
    return [F.date_format(d, pattern).alias(name) for name, pattern in QUARTER_PATTERNS]


def from_epoch(c: Column | str) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(_col(c))


def with_load_stamp(df: DataFrame, name: str = "created_date", at: int | Column | None = None) -> DataFrame:
    """Stamp rows with a load time in epoch seconds: ``at`` if given, else the query's start time.

    ``current_timestamp`` is folded to one value per query, so every row of
    one load carries the same stamp.
    """
    if at is None:
        stamp = F.unix_timestamp(F.current_timestamp())
    elif isinstance(at, Column):
        stamp = at.cast("bigint")
    else:
        stamp = F.lit(int(at)).cast("bigint")
    return df.withColumn(name, stamp)


def month_start(c: Column | str) -> Column:
    """First day of the UTC month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional minutes from ``earlier`` to ``later``."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return micros / F.lit(60_000_000.0)
