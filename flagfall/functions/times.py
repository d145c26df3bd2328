"""Date and time helpers for wall-clock timestamps.

Meters record local time without a time zone, so all timestamps are `timestamp_ntz`. Spark's `date_trunc`,
`date_format`, `unix_timestamp` and `timestampdiff` first convert such values to the session time zone, which shifts
times that fall in a daylight saving gap. The expressions here are independent of the session time zone.
"""

import calendar
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from flagfall.functions.columns import ColumnOrName, as_column, quoted

HOUR = 3600
DAY = 24 * HOUR

# A parseable timestamp starts with a date and a time. Zero-padding is optional, and year 0 is rejected.
TIME_PATTERN = (
    "^(?!0000)[0-9]{4}-[0-9][0-9]?-[0-9][0-9]?[ T][0-9][0-9]?:[0-9][0-9]?:[0-9][0-9]?"
)

# English names in the order of Spark's `dayofweek` and `month`.
DAY_NAMES = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_EPOCH = date(1970, 1, 1)


def parse_time(column: str) -> Column:
    """Parse the timestamp at the start of a string column, returning null if there is none.

    Anything after the seconds is ignored, including fractional seconds and UTC offsets. Nearly all values use
    `yyyy-MM-dd HH:mm:ss`; a fast path detects these with a few byte comparisons and casts them without the regex.
    """
    text = quoted(column)
    is_standard_format = (
        f"octet_length({text}) = 19 AND {text} >= '1' "
        f"AND substr(binary({text}), 5, 1) = binary('-') AND substr(binary({text}), 17, 1) = binary(':')"
    )
    return F.expr(
        f"coalesce(if({is_standard_format}, try_cast({text} AS timestamp_ntz), NULL), "
        f"try_cast(regexp_substr({text}, '{TIME_PATTERN}') AS timestamp_ntz))"
    )


def start_of_day(day: date) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()}'")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole wall-clock seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def wall_seconds(ts: ColumnOrName) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01, ignoring daylight saving."""
    return seconds_between(start_of_day(_EPOCH), ts)


def from_wall_seconds(seconds: ColumnOrName) -> Column:
    """Convert the result of `wall_seconds` back to a timestamp."""
    return start_of_day(_EPOCH) + F.expr("INTERVAL 1 SECOND") * as_column(seconds)


def hours(count: int) -> Column:
    return F.expr(f"INTERVAL {count:d} HOURS")


def hour_start(ts: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return from_wall_seconds(F.floor(wall_seconds(ts) / HOUR) * HOUR)


def month_start(ts: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return F.trunc(as_column(ts).cast("date"), "month")


def within_days(ts: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Check whether a timestamp is in an inclusive date range, in a form that supports Parquet predicate pushdown."""
    ts = as_column(ts)
    return (ts >= start_of_day(start_date)) & (
        ts < start_of_day(end_date + timedelta(days=1))
    )


def within_month(ts: ColumnOrName, year: int, month: int) -> Column:
    return within_days(ts, *month_bounds(year, month))


def month_bounds(year: int, month: int) -> tuple[date, date]:
    """Return the first and last day of a month."""
    return date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def text_matches_months(column: str, year: int, months: Iterable[int]) -> Column:
    """Check whether a timestamp string starts with `year` and one of `months`.

    Matches every string that `parse_time` would parse to a timestamp in those months.
    """
    prefixes = sorted(
        {
            f"{year:04d}-{digits}-"
            for month in months
            for digits in (f"{month:d}", f"{month:02d}")
        }
    )
    return F.expr(
        " OR ".join(f"startswith({quoted(column)}, '{prefix}')" for prefix in prefixes)
    )


def day_name(day_of_week: ColumnOrName) -> Column:
    """Return the English name for a weekday number, where 1 is Sunday."""
    return _lookup_name(DAY_NAMES, day_of_week)


def month_name(month: ColumnOrName) -> Column:
    """Return the English name for a month number, where 1 is January."""
    return _lookup_name(MONTH_NAMES, month)


def _lookup_name(names: tuple[str, ...], position: ColumnOrName) -> Column:
    return F.get(F.lit(list(names)), as_column(position) - 1)
