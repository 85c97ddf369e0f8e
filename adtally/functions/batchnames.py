"""Hourly batch file names and delivery folders.

Collector feeds drop one CSV per hour named ``yyyy-MM-dd_HH-00-00_sample_data.csv``.
A name is a valid batch only when it matches that form exactly (case-sensitive),
carries a real calendar date, and an hour from 00 to 23.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adtally.functions.timecols import DAY, HOUR, utc_date_label, utc_hour_prefix

BATCH_NAME_SUFFIX = "_sample_data.csv"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_segment(path: Column | str) -> Column:
    """The file name: text after the last '/' (the whole path when it has none)."""
    return F.substring_index(_col(path), "/", -1)


def folder_of(path: Column | str) -> Column:
    """The path up to, not including, its last '/'; empty when there is none."""
    p = _col(path)
    cut = F.length(p) - F.length(F.substring_index(p, "/", -1)) - 1
    return F.when(cut > 0, F.substring(p, F.lit(1), cut)).otherwise(F.lit(""))


# Exact hourly batch name: date, hour, fixed minutes and seconds, fixed suffix.
BATCH_NAME_PATTERN = r"^\d{4}-\d{2}-\d{2}_\d{2}-00-00_sample_data\.csv\z"

# The same for real calendar days and hours 00-23 only, so that one pattern test
# per row says all: days that every year has, then 29 February of leap years.
_REAL_DAY = (
    r"(?!0000)(?:\d{4}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
    r"|(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)-02-29)"
)
REAL_BATCH_NAME = "^" + _REAL_DAY + r"_(?:[01]\d|2[0-3])-00-00_sample_data\.csv\z"


def _name_parts(file_name: Column | str) -> tuple[Column, Column, Column, Column, Column]:
    """Year, month, day and hour of a batch name, and whether they make a
    valid batch name: one pattern test fixes the shape, the parts sit at
    fixed positions, and the calendar check is arithmetic."""
    name = _col(file_name)
    y, m, d, hh = [F.substring(name, pos, size).try_cast("int") for pos, size in ((1, 4), (6, 2), (9, 2), (12, 2))]
    shaped = F.coalesce(name.rlike(BATCH_NAME_PATTERN), F.lit(False))
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    month_days = (
        F.when(m == 2, F.when(leap, 29).otherwise(28)).when(m.isin(4, 6, 9, 11), 30).otherwise(31)
    )
    real = shaped & (y >= 1) & m.between(1, 12) & d.between(1, month_days) & (hh <= 23)
    return y, m, d, hh, real


def is_batch_name(file_name: Column | str) -> Column:
    """True for a valid hourly batch name, False otherwise (never NULL)."""
    return F.coalesce(_col(file_name).rlike(REAL_BATCH_NAME), F.lit(False))


def batch_hour(file_name: Column | str) -> Column:
    """Epoch second of the hour a valid batch name carries, else NULL."""
    y, m, d, hh, real = _name_parts(file_name)
    # Every part is checked, so building the time cannot fail; the try form
    # keeps it safe even when Spark evaluates shared parts ahead of the check.
    day = F.to_date(F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)))
    return F.when(real, F.unix_date(day).cast("bigint") * DAY + hh.cast("bigint") * HOUR)


def batch_name_for_hour(seconds: Column | str) -> Column:
    """``yyyy-MM-dd_HH-00-00_sample_data.csv`` for the UTC hour holding ``seconds``."""
    return F.concat(utc_hour_prefix(seconds, sep="_"), F.lit("-00-00"), F.lit(BATCH_NAME_SUFFIX))


def batch_day_label(file_name: Column | str) -> Column:
    """``yyyy-MM-dd`` of a valid batch name, else NULL."""
    return utc_date_label(batch_hour(file_name))
