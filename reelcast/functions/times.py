"""Parsing of broadcast-log dates, clock times and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset of the broadcast logs' wall clock from UTC, in seconds (UTC+05:30).
LOG_UTC_OFFSET_S = 19800
# Clock times before this hour belong to the day after the logged date.
ROLLOVER_HOUR = 3


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def parse_log_date(c: Column | str) -> Column:
    """A log date written as yyyy-MM-dd or dd/MM/yyyy; null when neither parses."""
    x = F.trim(_c(c))
    return F.coalesce(F.try_to_date(x, "yyyy-MM-dd"),
                      F.try_to_date(x, "dd/MM/yyyy"))


def parse_clock_seconds(c: Column | str) -> Column:
    """Seconds after midnight of a 24-hour H:mm:ss or 12-hour h:mm:ss AM/PM clock; null if neither."""
    x = F.upper(F.trim(_c(c)))
    base = F.lit("1970-01-01 ")
    t24 = F.try_to_timestamp(F.concat(base, x), F.lit("yyyy-MM-dd H:mm:ss"))
    t12 = F.try_to_timestamp(F.concat(base, x), F.lit("yyyy-MM-dd h:mm:ss a"))
    return F.unix_timestamp(F.coalesce(t24, t12))


def local_epoch(date_col: Column | str, time_col: Column | str) -> Column:
    """UTC epoch seconds of a local log date and clock time; early-morning times roll to the next day."""
    day = parse_log_date(date_col)
    secs = parse_clock_seconds(time_col)
    rolled = F.when(secs < ROLLOVER_HOUR * 3600, secs + 86400).otherwise(secs)
    return (F.unix_date(day).cast("bigint") * 86400 + rolled - LOG_UTC_OFFSET_S).cast("bigint")


def duration_seconds(c: Column | str) -> Column:
    """A duration given as whole seconds or HH:mm:ss; null when neither."""
    x = F.trim(_c(c))
    parts = F.split(x, ":")
    return (F.when(x.rlike(r"^[0-9]+$"), x.cast("bigint"))
            .when(x.rlike(r"^[0-9]+:[0-9]{1,2}:[0-9]{1,2}$"),
                  parts.getItem(0).cast("bigint") * 3600 + parts.getItem(1).cast("bigint") * 60
                  + parts.getItem(2).cast("bigint")))


def local_date(epoch_s: Column) -> Column:
    """Date at the log's UTC offset of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor((epoch_s + LOG_UTC_OFFSET_S) / 86400).cast("int"))


def local_date_of_ts(ts: Column) -> Column:
    return local_date(F.unix_seconds(ts))
