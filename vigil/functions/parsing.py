"""Parsing of raw text fields: event times, numbers and labels.

All parsing is expressed with built-in column functions, so it runs inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# US form: M/d/yyyy, optionally followed by H:mm or H:mm:ss.
US_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: (\d{1,2}):(\d{2})(?::(\d{2}))?)?$"
# ISO form: yyyy-M-d, optionally followed by H:mm:ss after a space or T.
ISO_DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?:[ T](\d{1,2}):(\d{2}):(\d{2}))?$"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


# Text layouts tried for each accepted shape, most specific first.
US_DATE_FORMATS = ["M/d/yyyy H:mm:ss", "M/d/yyyy H:mm", "M/d/yyyy"]
ISO_DATE_FORMATS = ["yyyy-M-d H:mm:ss", "yyyy-M-d'T'H:mm:ss", "yyyy-M-d"]


def _first_parse(text: Column, formats: list[str]) -> Column:
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(f)) for f in formats])


def parse_event_time(text: Column) -> Column:
    """Parse an event time written as M/d/yyyy[ H:mm[:ss]] or yyyy-M-d[( |T)H:mm:ss].

    Month, day and hour may have one or two digits.  Impossible dates, other
    shapes (padded text too), empty text and null give null.  A strict shape check comes
    first, then the built-in parser; the result is a zone-free timestamp
    holding the written wall-clock time.  The conversion goes through the
    session time zone, which the jobs pin to UTC (see ``vigil.session``),
    where every wall-clock time exists.
    """
    parsed = (F.when(text.rlike(US_DATE_PATTERN), _first_parse(text, US_DATE_FORMATS))
               .when(text.rlike(ISO_DATE_PATTERN), _first_parse(text, ISO_DATE_FORMATS)))
    return parsed.cast("timestamp_ntz")


def strip_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_decimal(text: Column) -> Column:
    """Read text as a decimal number after trimming white space.

    Empty text, null tokens such as ``NA``, ``null``, ``NaN`` or ``n/a``, and
    any other text that is not a plain decimal give null.
    """
    s = strip_space(text)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def truncate_to_int(value: Column) -> Column:
    """Truncate a double toward zero to an int; out-of-range values give null."""
    return value.try_cast("int")


def nan_to_null(value: Column) -> Column:
    """Turn NaN into null so that missing values behave as SQL nulls."""
    return F.when(~F.isnan(value), value)


def is_failed_activity(activity: Column) -> Column:
    """1 when the activity reads ``failed`` in any case, else 0 (null counts as not failed)."""
    return F.coalesce((F.lower(activity) == "failed").cast("int"), F.lit(0))


def day_start(ts: Column) -> Column:
    """Midnight of a zone-free timestamp's calendar day, still zone-free."""
    return F.to_date(ts).cast("timestamp_ntz")
