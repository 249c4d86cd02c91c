"""Arithmetic on UTC timestamps stored as ``TIMESTAMP_NTZ``.

Spark's ``date_trunc``, ``unix_timestamp`` and ``timestampdiff`` convert these values through the
session time zone, which gives wrong results around daylight saving transitions. These expressions
are independent of the session time zone.
"""

from __future__ import annotations

import zoneinfo
from datetime import date, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    convert_timezone,
    expr,
    floor,
    lit,
    split,
    to_date,
    unix_micros,
    when,
    window,
)

from playtally.functions.dates import UNIX_EPOCH

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)


def day_start(day: date | Column) -> Column:
    """Return the timestamp of midnight at the start of ``day``."""
    return lit(day).cast("timestamp_ntz")


def tumbling_window_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window of length ``duration`` that contains ``timestamp``.

    This uses ``F.window``, so any transformation that includes it drops rows with null timestamps.
    """
    return window(
        timestamp, f"{duration // timedelta(microseconds=1)} microseconds"
    ).start


def hour_number(timestamp: Column) -> Column:
    """Return a sequential hour index: the whole hours from 0001-01-01 to ``timestamp``."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint")
    return floor(seconds / HOUR.total_seconds())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def to_utc_wall_time(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to a ``TIMESTAMP_NTZ`` in UTC."""
    return day_start(UNIX_EPOCH) + lit(timedelta(microseconds=1)) * unix_micros(
        timestamp
    )


def zone_or_utc(spark: SparkSession, time_zone: Column) -> Column:
    """Return ``time_zone`` if it is an IANA zone supported by the JVM, otherwise ``UTC``.

    Without this check, Spark fails on unknown names and accepts offsets and ambiguous abbreviations.
    """
    java = spark.sparkContext._jvm.java
    jvm_zones = java.util.TimeZone.getAvailableIDs()
    valid_zones = " ".join(
        sorted(zoneinfo.available_timezones().intersection(jvm_zones))
    )
    return when(
        array_contains(split(lit(valid_zones), " "), time_zone), time_zone
    ).otherwise("UTC")


def local_date(timestamp: Column, time_zone: Column) -> Column:
    """Convert a UTC timestamp to the local date in ``time_zone``."""
    return to_date(convert_timezone(lit("UTC"), time_zone, timestamp))
