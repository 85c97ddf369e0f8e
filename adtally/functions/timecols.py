"""UTC period buckets and labels for epoch-second columns.

Every function here is plain integer and date arithmetic, so results do not
depend on the session time zone: ``from_unixtime`` and ``date_format`` follow
the session zone and, even on ``TIMESTAMP_NTZ``, shift by an hour inside a
daylight-saving gap. Buckets follow the floor rule ``t - pmod(t, size)``,
which also holds for negative and far-off times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 86400

# Formats of the labels the reports write: hour start, hour end, day, and
# the hour as it appears in batch and stats file names.
HOUR_START_SUFFIX = ":00:00"
HOUR_END_SUFFIX = ":59:59"
FILE_HOUR_SUFFIX = "-00-00"
DAY_START_SUFFIX = "T00:00:00"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(seconds: Column | str, size: int) -> Column:
    """Start of the ``size``-second bucket holding ``seconds``; NULL stays NULL."""
    s = _col(seconds).cast("bigint")
    return s - F.pmod(s, F.lit(size).cast("bigint"))


def hour_start(seconds: Column | str) -> Column:
    return bucket_start(seconds, HOUR)


def day_start(seconds: Column | str) -> Column:
    return bucket_start(seconds, DAY)


# The calendar repeats every 400 years, which have this many days.
CYCLE_DAYS = 146_097


def utc_date_label(seconds: Column | str) -> Column:
    """``yyyy-MM-dd`` of the UTC day holding the epoch second.

    Any number of seconds has a label: years beyond 9999 have more digits,
    those before year 0 a minus sign. So a feed that sends milliseconds keeps
    its rows and their periods apart.
    """
    s = _col(seconds).cast("bigint")
    days = F.floor((s - F.pmod(s, F.lit(DAY).cast("bigint"))) / F.lit(DAY))
    within = F.pmod(days, F.lit(CYCLE_DAYS).cast("bigint"))
    date = F.date_add(F.lit("1970-01-01").cast("date"), within.cast("int"))
    year = F.year(date) + 400 * ((days - within) / F.lit(CYCLE_DAYS)).cast("bigint")
    digits = F.abs(year).cast("string")
    padded = F.when(F.length(digits) < 4, F.lpad(digits, 4, "0")).otherwise(digits)
    return F.concat(F.when(year < 0, "-").otherwise(""), padded, F.substring(date.cast("string"), 5, 6))


def _hour_of_day(seconds: Column | str) -> Column:
    s = _col(seconds).cast("bigint")
    return F.lpad((F.pmod(s, F.lit(DAY).cast("bigint")) / F.lit(HOUR)).try_cast("int").cast("string"), 2, "0")


def utc_hour_prefix(seconds: Column | str, sep: str = "T") -> Column:
    """``yyyy-MM-ddTHH`` of the UTC hour holding the epoch second."""
    return F.concat(utc_date_label(seconds), F.lit(sep), _hour_of_day(seconds))


def hour_start_label(seconds: Column | str) -> Column:
    """``yyyy-MM-ddTHH:00:00`` of the UTC hour holding the epoch second."""
    return F.concat(utc_hour_prefix(seconds), F.lit(HOUR_START_SUFFIX))


def hour_end_label(seconds: Column | str) -> Column:
    """``yyyy-MM-ddTHH:59:59``: the inclusive end of the hour."""
    return F.concat(utc_hour_prefix(seconds), F.lit(HOUR_END_SUFFIX))


def file_hour_label(seconds: Column | str) -> Column:
    """``yyyy-MM-ddTHH-00-00``: the hour as written in report names and messages."""
    return F.concat(utc_hour_prefix(seconds), F.lit(FILE_HOUR_SUFFIX))


def day_start_label(seconds: Column | str) -> Column:
    """``yyyy-MM-ddT00:00:00``: the day as written in daily audit records."""
    return F.concat(utc_date_label(seconds), F.lit(DAY_START_SUFFIX))


def ntz_epoch_seconds(ts: Column | str) -> Column:
    """Epoch seconds of a ``TIMESTAMP_NTZ`` read as UTC wall time, zone-independent."""
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * DAY
        + F.hour(t).cast("bigint") * HOUR
        + F.minute(t).cast("bigint") * 60
        + F.second(t).cast("bigint")
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a ``TIMESTAMP`` (instant), rounded down."""
    return F.unix_seconds(_col(ts))
