"""Date expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_from_unix_date,
    floor,
    last_day,
    lit,
    unix_seconds,
    when,
    year,
)

from valuerank.functions.columns import column

_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SECONDS_PER_DAY = 86_400


def parse_day(text: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is invalid."""
    text = column(text).cast("string")
    return when(text.rlike(_ISO_DAY), text.try_cast("date"))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def epoch_month(date: Column | str) -> Column:
    """Return the number of months since January 1970, so consecutive months are consecutive integers."""
    return (year(date) - 1970) * 12 + F.month(date) - 1


def month_end(month: Column | str) -> Column:
    """Return the last day of the month for an ``epoch_month`` value."""
    return last_day(add_months(date_from_unix_date(lit(0)), column(month)))
