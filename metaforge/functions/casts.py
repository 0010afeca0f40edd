"""Lenient casts for hand-typed or scraped text fields.

ANSI mode is on in Spark 4, so every cast here is a ``try_`` form guarded by a
pattern: ``try_cast`` alone would accept ``+2`` and raise on nothing, and a cast to
``TIMESTAMP_NTZ`` would silently drop a zone offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metaforge.functions.text import _col, strip_space

DIGITS = r"^[0-9]+$"
# The same between white space, which a cast to a number ignores.
SPACED_DIGITS = r"\A[ \t\n\x0b\f\r\x1c-\x1f]*[0-9]+[ \t\n\x0b\f\r\x1c-\x1f]*\z"
# ISO date-time with optional fraction and zone suffix; the zone is ignored.
ISO_DATETIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
# Day-first calendar date d/m/yyyy with one or two digit day and month.
DAY_FIRST = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def digits_int(c: Column | str, default: int | None = None) -> Column:
    """Integer when the trimmed text is ASCII digits only, else ``default`` (null)."""
    t = strip_space(_col(c))
    out = F.when(t.rlike(DIGITS), t.try_cast("int"))
    return F.coalesce(out, F.lit(default)) if default is not None else out


def count_or_one(c: Column | str) -> Column:
    """Card count: digits alone give their integer, null or '' give 1, anything else null."""
    c = _col(c)
    return F.when(F.coalesce(c, F.lit("")) == "", F.lit(1)).when(c.rlike(r"\A[0-9]+\z"), c.try_cast("int"))


def iso_timestamp(c: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` from the ``yyyy-MM-ddTHH:mm:ss`` part of an ISO date-time,
    fraction and zone ignored; null for anything else (day-first, '', null)."""
    c = _col(c)
    stamp = F.concat(
        F.regexp_extract(c, ISO_DATETIME, 1), F.lit(" "), F.regexp_extract(c, ISO_DATETIME, 2)
    )
    return F.when(c.rlike(ISO_DATETIME), stamp.try_cast("timestamp_ntz"))


def day_first_date(c: Column | str) -> Column:
    """``DATE`` from a real calendar date written d/m/yyyy; null for impossible dates."""
    c = strip_space(_col(c))
    return F.when(
        c.rlike(DAY_FIRST),
        F.try_make_timestamp_ntz(
            F.regexp_extract(c, DAY_FIRST, 3).cast("int"),
            F.regexp_extract(c, DAY_FIRST, 2).cast("int"),
            F.regexp_extract(c, DAY_FIRST, 1).cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        ).cast("date"),
    )


def integer_text(c: Column | str) -> Column:
    """Integer from text that is an optionally signed integer written in ASCII digits."""
    c = _col(c)
    return F.when(c.rlike(SPACED_DIGITS), c.try_cast("int"))


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date, as ``DATE``."""
    return F.trunc(_col(ts).cast("date"), "month")
