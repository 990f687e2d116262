"""Date and time expressions."""

from __future__ import annotations

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _text(value) -> str:
    if isinstance(value, datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, date):
        return value.isoformat()
    # Year-month-day, or month/day/year as office spreadsheets write dates; a time may follow.
    text = re.sub(r"^(\d{1,2})/(\d{1,2})/(\d{4})", r"\3-\1-\2", str(value).strip())
    text = re.sub(r"^(\d{4})-(\d{1,2})-(\d{1,2})(?!\d)", lambda m: f"{m[1]}-{m[2]:0>2}-{m[3]:0>2}", text)
    return datetime.fromisoformat(text).isoformat(sep=" ")  # refuses text that is more or less than a date and a time


def ntz(value) -> Column:
    """A parameter (datetime, date, or ISO or month/day/year text) as a zone-less timestamp literal.

    Built from text so that neither the machine's nor the session's time zone
    shifts it.
    """
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(_text(value)).cast("timestamp_ntz")


def day(value) -> Column:
    """A parameter (date, datetime, or ISO or month/day/year text) as a date literal; a datetime keeps its calendar day."""
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(_text(value)[:10]).cast("date")


def month_start(c) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_start(c) -> Column:
    """The Monday on or before a timestamp's date."""
    return F.date_trunc("week", _col(c)).cast("date")


def start_of(c, seconds: int) -> Column:
    """A zone-less timestamp cut to whole steps of ``seconds`` since 1970, in any session time zone."""
    past = F.pmod(epoch_micros(c), F.lit(seconds * 1_000_000))
    return F.timestamp_add("MICROSECOND", -past, _col(c)).cast("timestamp_ntz")


def epoch_micros(c) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), _col(c))


def micros_between(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (zone-less timestamps), independent of the session time zone."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def whole_units_between(start, end, unit: str) -> Column:
    """Whole seconds, minutes, hours or days from ``start`` to ``end``, truncated toward zero."""
    seconds = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit]
    # A double holds these microsecond counts exactly; the cast truncates toward zero.
    return (micros_between(start, end) / F.lit(seconds * 1_000_000)).cast("bigint")
