"""Time expressions that give the same answer in every session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the range
# a timestamp can hold.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799

_MICROS_PER_DAY = 86_400_000_000
_SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to a timestamp; NULL when NULL or outside years 1 to 9999.

    ``timestamp_seconds`` interprets the number as an instant, so no local-time
    text is involved and two distinct epochs never merge at a DST change.
    """
    s = _col(seconds)
    return F.when(s.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), F.timestamp_seconds(s))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant as a TIMESTAMP_NTZ holding its UTC wall-clock time.

    Taking date and time fields of the result (``year``, ``hour`` ...) uses no
    time zone; for text use :func:`format_utc`.
    """
    t = _col(ts)
    micros_of_day = F.pmod(F.unix_micros(t), F.lit(_MICROS_PER_DAY))
    midnight = utc_date(t).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros_of_day, midnight)


_FIELDS = re.compile(r"yyyy|MM|dd|HH|mm|ss")


def format_utc(ts: Column | str, pattern: str) -> Column:
    """Text of the instant's UTC date and time by ``pattern``, in every session time zone.

    ``pattern`` holds the fields ``yyyy``, ``MM``, ``dd``, ``HH``, ``mm`` and
    ``ss``; everything else is literal. The fields are taken from the UTC date
    and the second of the UTC day by arithmetic, because ``date_format`` passes
    through the session zone and shifts times that fall in a daylight-saving gap
    there.
    """
    t = _col(ts)
    day = utc_date(t)
    second_of_day = F.pmod(F.unix_seconds(t), F.lit(_SECONDS_PER_DAY))

    def pad(value: Column, width: int) -> Column:
        return F.lpad(value.cast("string"), width, "0")

    fields = {
        "yyyy": pad(F.year(day), 4),
        "MM": pad(F.month(day), 2),
        "dd": pad(F.dayofmonth(day), 2),
        "HH": pad(F.floor(second_of_day / 3600), 2),
        "mm": pad(F.floor(F.pmod(second_of_day, F.lit(3600)) / 60), 2),
        "ss": pad(F.pmod(second_of_day, F.lit(60)), 2),
    }
    parts: list[Column] = []
    at = 0
    for m in _FIELDS.finditer(pattern):
        if m.start() > at:
            parts.append(F.lit(pattern[at : m.start()]))
        parts.append(fields[m.group(0)])
        at = m.end()
    if at < len(pattern):
        parts.append(F.lit(pattern[at:]))
    return F.when(t.isNotNull(), F.concat(*parts))


def iso_utc(ts: Column | str, offset: str = "") -> Column:
    """ISO-8601 text of an instant in UTC: ``YYYY-MM-DDTHH:MM:SS``.

    A non-zero fraction is written as ``.ffffff``; ``offset`` (for example
    ``"+00:00"``) is appended when given.
    """
    t = _col(ts)
    fraction = F.pmod(F.unix_micros(t), F.lit(1_000_000))
    text = F.concat(
        format_utc(t, "yyyy-MM-ddTHH:mm:ss"),
        F.when(fraction != 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))).otherwise(
            F.lit("")
        ),
        F.lit(offset),
    )
    return F.when(t.isNotNull(), text)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, truncated toward zero.

    The microsecond difference is divided as a decimal, so the result is exact
    over the whole timestamp range.
    """
    diff = (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("decimal(20,0)")
    return (diff / F.lit(1_000_000)).cast("long")
