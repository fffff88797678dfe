"""Timestamp arithmetic that is independent of the session time zone.

``instant`` denotes a ``TIMESTAMP`` and ``ntz`` a ``TIMESTAMP_NTZ`` (wall-clock time). This module
avoids ``date_trunc`` and casts between the two types, as both depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
_SECONDS_PER_DAY = 86_400


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def minutes(count: int | Column) -> Column:
    """Return an interval of ``count`` minutes to add to an NTZ timestamp."""
    return F.expr("INTERVAL 1 MINUTE") * count


def micros_to_ntz(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to an NTZ timestamp."""
    return F.timestamp_add("MICROSECOND", micros, _epoch_ntz())


def ntz_to_seconds(ntz: Column) -> Column:
    """Convert ``ntz`` to exact decimal seconds since 1970-01-01 00:00."""
    return (ntz - _epoch_ntz()).cast("decimal(19, 6)")


def ntz_to_micros(ntz: Column) -> Column:
    """Convert ``ntz`` to microseconds since 1970-01-01 00:00."""
    return F.unix_micros(ntz_to_utc_instant(ntz))


def reverse_time_key(ntz: Column) -> Column:
    """Return a sort key that is larger for earlier timestamps."""
    return _epoch_ntz() - ntz


def to_local_micros(instant: Column, zone: str) -> Column:
    """Convert ``instant`` to local time in ``zone``, as microseconds since 1970-01-01 00:00."""
    return F.unix_micros(F.from_utc_timestamp(instant, zone))


def to_local_ntz(instant: Column, zone: str) -> Column:
    """Convert ``instant`` to local time in ``zone``, as an NTZ timestamp."""
    return micros_to_ntz(to_local_micros(instant, zone))


def ntz_to_utc_instant(ntz: Column) -> Column:
    """Convert ``ntz`` to an instant, interpreting it as UTC."""
    return F.timestamp_seconds(ntz_to_seconds(ntz))


def local_date(instant: Column, zone: str) -> Column:
    """Return the local date of ``instant`` in ``zone``."""
    seconds = F.unix_seconds(F.from_utc_timestamp(instant, zone))
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def local_midnight(day: Column, zone: str) -> Column:
    """Return the instant at which ``day`` begins in ``zone``."""
    seconds = F.unix_date(day).cast("long") * _SECONDS_PER_DAY
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), zone)


def add_elapsed_minutes(instant: Column, minute_count: int) -> Column:
    """Add elapsed minutes to ``instant``, regardless of DST transitions."""
    return F.timestamp_micros(F.unix_micros(instant) + minute_count * MICROS_PER_MINUTE)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Return the elapsed minutes between the instants ``start`` and ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_MINUTE)


def floor_instant(instant: Column, minute_count: int = 1) -> Column:
    """Floor ``instant`` to the start of its UTC-aligned window of ``minute_count`` minutes."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(
        micros - F.pmod(micros, F.lit(minute_count * MICROS_PER_MINUTE))
    )


def minute_of_day(ntz: Column, step: int = 1) -> Column:
    """Return whole minutes since midnight, rounded down to a multiple of ``step``."""
    minute = F.hour(ntz) * 60 + F.minute(ntz)
    return minute if step == 1 else F.floor(minute / step).cast("int") * step


def ntz_at_minute(day: Column, minute: int | Column) -> Column:
    """Return the NTZ timestamp ``minute`` minutes after the start of ``day``."""
    return day.cast("timestamp_ntz") + minutes(minute)


def floor_ntz(ntz: Column, minute_count: int = 1) -> Column:
    """Floor ``ntz`` to the start of its midnight-aligned window of ``minute_count`` minutes."""
    return ntz_at_minute(ntz.cast("date"), minute_of_day(ntz, minute_count))


def week_start(day: Column) -> Column:
    """Return the Monday of the week containing ``day``."""
    return F.date_sub(day, F.weekday(day))
