"""Time expressions over zone-less timestamps.

Differences use ``timestamp_diff`` on ``timestamp_ntz`` values, which does not depend
on the session time zone; packed agent dates and times are decoded with the
``try_`` constructors so an invalid or zero date gives null instead of failing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def diff_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", col_(start), col_(end))


def diff_ms(start: Column | str, end: Column | str) -> Column:
    """Whole milliseconds from ``start`` to ``end`` (floor of the exact difference)."""
    return F.floor(diff_micros(start, end) / F.lit(1000)).cast("bigint")


def diff_seconds(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", col_(start), col_(end))


def diff_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes elapsed from ``start`` to ``end`` (full minutes, truncated)."""
    return F.timestamp_diff("MINUTE", col_(start), col_(end))


def add_seconds(ts: Column | str, seconds: Column | str) -> Column:
    """``ts`` plus a whole number of seconds, kept zone-less."""
    return F.timestamp_add("SECOND", col_(seconds), col_(ts))


def ntz(literal: str) -> Column:
    """A zone-less timestamp literal such as ``'2024-03-29 00:00:00'``."""
    return F.lit(literal).cast("timestamp_ntz")


def packed_start(run_date: Column | str, run_time: Column | str) -> Column:
    """Start time from an agent's packed ``yyyymmdd`` date and ``hhmmss`` time.

    A zero or otherwise invalid date or time gives null.
    """
    d, t = col_(run_date), col_(run_time)
    return F.try_make_timestamp_ntz(
        (d / 10000).cast("int"),
        ((d / 100).cast("int") % 100),
        (d % 100),
        (t / 10000).cast("int"),
        ((t / 100).cast("int") % 100),
        (t % 100).cast("decimal(16,6)"),
    )


def packed_duration_seconds(run_duration: Column | str) -> Column:
    """Seconds in an agent's packed ``hhmmss`` duration; hours may pass 24."""
    d = col_(run_duration).cast("bigint")
    return (F.floor(d / 10000) * 3600 + (F.floor(d / 100) % 100) * 60 + d % 100).cast("bigint")


def duration_label(seconds: Column | str) -> Column:
    """``d.HH:MM:SS`` label for a number of seconds, e.g. 91845 gives ``1.01:30:45``."""
    s = col_(seconds)
    return F.format_string(
        "%d.%02d:%02d:%02d",
        F.floor(s / 86400),
        F.floor(s / 3600) % 24,
        F.floor(s / 60) % 60,
        s % 60,
    )


def elapsed_label(ms: Column | str, day_digits: Column | int = 2) -> Column:
    """``dd hh:mm:ss.mss`` label for a number of milliseconds, days zero-padded to ``day_digits``.

    93784005 ms gives ``01 02:03:04.005``. A negative value is read as seconds (an idle
    time counted from the last batch), shown with ``.000``.
    """
    v = col_(ms).cast("bigint")
    total_ms = F.when(v < 0, -v * 1000).otherwise(v)
    s = F.floor(total_ms / 1000)
    days = F.floor(s / 86400).cast("string")
    width = day_digits if isinstance(day_digits, Column) else F.lit(day_digits)
    return F.concat(
        F.lpad(days, F.greatest(width, F.length(days)), "0"),
        F.format_string(" %02d:%02d:%02d.%03d", F.floor(s / 3600) % 24, F.floor(s / 60) % 60, s % 60,
                        total_ms % 1000),
    )
