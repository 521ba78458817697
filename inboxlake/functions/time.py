"""Time expressions that do not depend on the session time zone.

All event times are ``timestamp_ntz`` wall-clock readings in UTC. Formatting
with ``date_format`` or converting through ``timestamp`` would route them
through the session zone, so this module works on the NTZ values directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to the UTC wall clock as ``timestamp_ntz``.

    Built as the epoch plus a day-time interval, which never consults a zone.
    """
    days = F.floor(_col(ms) / F.lit(86_400_000))
    rest = ((_col(ms) - days * F.lit(86_400_000)) / F.lit(1000)).cast("decimal(18,3)")
    return F.expr(_EPOCH) + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), rest)


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a UTC ``timestamp_ntz``, as a double.

    Computed from the date and clock fields, so daylight-saving rules of the
    session time zone cannot shift it.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("double")
    clock = F.hour(t) * 3600 + F.minute(t) * 60
    return days * F.lit(86400.0) + clock.cast("double") + F.extract(F.lit("SECOND"), t).cast("double")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds, for ``timestamp_ntz`` values, zone-free."""
    return epoch_seconds(end) - epoch_seconds(start)


def api_time_text(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00``, the bound format of the marketing API."""
    s = _col(ts).cast("string")
    return F.concat(F.substring(s, 1, 10), F.lit("T"), F.substring(s, 12, 8), F.lit("+00:00"))


def compact_time_text(ts: Column | str) -> Column:
    """``yyyyMMddTHHmmss``, the form used in landing file names."""
    s = _col(ts).cast("string")
    return F.concat(
        F.translate(F.substring(s, 1, 10), "-", ""),
        F.lit("T"),
        F.translate(F.substring(s, 12, 8), ":", ""),
    )


def compact_text_from_api_text(text: Column | str) -> Column:
    """``2024-05-01T00:00:00+00:00`` to ``20240501T000000``."""
    t = _col(text)
    return F.concat(
        F.translate(F.substring(t, 1, 10), "-", ""),
        F.lit("T"),
        F.translate(F.substring(t, 12, 8), ":", ""),
    )


def window_id(start: Column | str, end: Column | str) -> Column:
    """``<start>-<end>`` with both bounds in compact form."""
    return F.concat(compact_time_text(start), F.lit("-"), compact_time_text(end))


def month_start(ts: Column | str) -> Column:
    """First day of the clock month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "MM")


def explode_month_diffs(month_diffs: Sequence[int] = (1, 2)) -> Column:
    """One row per month offset, as column ``month_diff``."""
    return F.explode(F.array(*[F.lit(int(d)) for d in month_diffs])).alias("month_diff")


def window_bounds(as_of: Column | str, month_diff: Column | str) -> tuple[Column, Column]:
    """Start and end (``timestamp_ntz``) of the calendar-month window ``month_diff`` back.

    The window starts on the first of the month ``month_diff`` months before
    ``as_of``'s month and ends one second before the next month starts, so
    February 2024 ends 2024-02-29 23:59:59.
    """
    first_of_month = F.trunc(F.to_date(_col(as_of)), "MM")
    start_date = F.add_months(first_of_month, -_col(month_diff))
    next_date = F.add_months(first_of_month, 1 - _col(month_diff))
    start = start_date.cast("timestamp_ntz")
    end = next_date.cast("timestamp_ntz") - F.expr("INTERVAL '1' SECOND")
    return start, end
