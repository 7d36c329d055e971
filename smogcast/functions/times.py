"""Column helpers for station-local wall-clock timestamps.

Wall-clock times are `timestamp_ntz`. Spark's `date_format` and `date_trunc` convert them through
the session time zone, which shifts values inside a DST gap, so neither is used here.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    convert_timezone,
    dayofmonth,
    expr,
    format_string,
    hour,
    lit,
    month,
    raise_error,
    rpad,
    substring,
    timestamp_add,
    translate,
    unix_date,
    unix_micros,
    weekday,
    when,
)

# A date and a time separated by T or a space, with minute, second or microsecond precision.
TIMESTAMP_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)? *\z"


def _epoch() -> Column:
    return expr("timestamp_ntz '1970-01-01 00:00:00'")


def parse_wall_time(text: Column, strict: bool = False) -> Column:
    """Parse any timestamp format used in the logs. Other input is null, or raises if `strict`."""
    parsed = when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if strict:
        return coalesce(parsed, raise_error(format_string("Unreadable time: %s", text)))
    return parsed


def iso_text(ts: Column, fraction_digits: int = 6) -> Column:
    """Format `ts` as `YYYY-MM-DDTHH:MM:SS.f` with a fixed number of fractional digits."""
    text = ts.cast("string")
    seconds = translate(substring(text, 1, 19), " ", "T")
    return concat(seconds, lit("."), rpad(substring(text, 21, 6), fraction_digits, "0"))


def to_local_time(instant: Column, zone: Column) -> Column:
    """Convert `instant` to wall-clock time in the IANA time zone `zone`."""
    utc = timestamp_add("MICROSECOND", unix_micros(instant), _epoch())
    return convert_timezone(lit("UTC"), zone, utc)


def epoch_hour(ts: Column) -> Column:
    """Return the whole wall-clock hours from 1970-01-01 to `ts`, treating every day as 24 hours."""
    return unix_date(ts.cast("date")).cast("bigint") * 24 + hour(ts)


def hour_start(ts: Column) -> Column:
    """Truncate `ts` to the hour."""
    return timestamp_add("HOUR", epoch_hour(ts), _epoch())


def calendar_columns(ts: Column) -> list[Column]:
    """Return hour, day-of-month, month and day-of-week (Monday = 0) columns."""
    return [
        hour(ts).alias("hour"),
        dayofmonth(ts).alias("day"),
        month(ts).alias("month"),
        weekday(ts).alias("day_of_week"),
    ]
