"""Date and time expressions for free-text dates and local wall-clock times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local time of the conference is UTC minus four hours, without daylight saving.
LOCAL_OFFSET_HOURS = 4


def grad_year(s: Column) -> Column:
    """Year written in a graduation text: yyyy-MM-dd, MM-dd-yy (as 20yy), MM/dd/yyyy or yyyy."""
    iso = F.regexp_extract(s, r"^(\d{4})-\d{2}-\d{2}\z", 1)
    short = F.regexp_extract(s, r"^\d{2}-\d{2}-(\d{2})\z", 1)
    us = F.regexp_extract(s, r"^\d{2}/\d{2}/(\d{4})\z", 1)
    bare = F.regexp_extract(s, r"^(\d{4})\z", 1)
    return (F.when(iso != "", iso.cast("int"))
            .when(short != "", short.cast("int") + 2000)
            .when(us != "", us.cast("int"))
            .when(bare != "", bare.cast("int")))


def _parses(s: Column, pattern: str, fmt: str) -> Column:
    return s.rlike(pattern) & F.try_to_timestamp(s, F.lit(fmt)).isNotNull()


def is_short_date(s: Column) -> Column:
    """yyyy-MM-dd or MM-dd-yy."""
    return F.coalesce(_parses(s, r"^\d{4}-\d{2}-\d{2}\z", "yyyy-MM-dd")
                      | _parses(s, r"^\d{2}-\d{2}-\d{2}\z", "MM-dd-yy"), F.lit(False))


def is_date(s: Column) -> Column:
    """yyyy-MM-dd, MM-dd-yy, MM/dd/yyyy or an ISO timestamp (date, 'T' or blank, time, zone)."""
    iso_ts = (s.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:[0-5]\d(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?\z")
              & F.try_to_timestamp(F.regexp_replace(F.substring(s, 1, 16), "T", " "),
                                   F.lit("yyyy-MM-dd HH:mm")).isNotNull())
    return F.coalesce(is_short_date(s) | _parses(s, r"^\d{2}/\d{2}/\d{4}\z", "MM/dd/yyyy") | iso_ts,
                      F.lit(False))


def short_date(s: Column) -> Column:
    """Parse yyyy-MM-dd or MM-dd-yy into a date."""
    return F.coalesce(F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(s, "yyyy-MM-dd")),
                      F.when(s.rlike(r"^\d{2}-\d{2}-\d{2}\z"), F.try_to_date(s, "MM-dd-yy")))


def is_slot_time(s: Column) -> Column:
    """'yyyy-MM-dd HH:mm' with optional ':ss'."""
    return F.coalesce(_parses(s, r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z", "yyyy-MM-dd HH:mm")
                      | _parses(s, r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", "yyyy-MM-dd HH:mm:ss"),
                      F.lit(False))


def slot_time(s: Column) -> Column:
    """Parse a slot start as local wall-clock time (timestamp_ntz)."""
    return F.coalesce(
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z"),
               F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm"))),
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
               F.try_to_timestamp(s, F.lit("yyyy-MM-dd HH:mm:ss")))).cast("timestamp_ntz")


def plus_minutes(ts: Column, minutes: Column) -> Column:
    """Wall-clock time plus a whole number of minutes (NULL minutes give NULL)."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), minutes.cast("int"))


def plus_micros(ts: Column, micros: Column) -> Column:
    """Wall-clock time plus a number of microseconds."""
    seconds = (micros / F.lit(1000000)).cast("decimal(18,6)")
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def local_from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds (UTC) as local wall-clock time."""
    utc = F.timestamp_millis(ms.cast("bigint")).cast("timestamp_ntz")
    return utc - F.make_dt_interval(F.lit(0), F.lit(LOCAL_OFFSET_HOURS))


def local_timestamp(value: str) -> Column:
    """A literal local wall-clock time."""
    return F.lit(value).cast("timestamp_ntz")
