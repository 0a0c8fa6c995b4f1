"""ISO 8601 timestamps in feed text, parsed with built-in expressions only.

Accepted forms: a date ``YYYY-MM-DD`` or ``YYYYMMDD``; optionally any single
separator character and a time ``HH``, ``HH:MM``, ``HH:MM:SS``, ``HHMM`` or
``HHMMSS``, with a fraction of any length after '.' or ',' (cut, not rounded,
to microseconds); optionally an offset ``Z``, ``±HH``, ``±HHMM`` or ``±HH:MM``.
A naive text is read as UTC and a date alone is midnight.  Everything else
(time only, week dates, ``dd.mm.yyyy``, surrounding blanks or line breaks,
invalid dates) gives null.

The text is matched once: the pattern leaves out what no clock shows, and one
``regexp_replace`` rewrites a matching text into numbers joined by ``|``, from
which the instant is summed up.  Reading each capture group with its own
``regexp_extract`` would run the pattern once per group and per use.  The
expressions are kept short on purpose: the JVM compiles a generated method
only up to 8000 bytes and runs a longer one many times slower.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups: 1-3 dashed date, 4-6 compact date, 7 hour, 8-9 colon minute/second,
# 10-11 compact minute/second, 12 fraction digits, 13-15 sign, hours and minutes
# of the offset.  \z is the very end of the text (a trailing line break does not match).
_HOUR, _SIXTY = r"([01]\d|2[0-3])", r"([0-5]\d)"
ISO_INSTANT = (
    r"^(?!0000)(?:(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2}))"
    rf"(?:[\s\S]{_HOUR}(?::{_SIXTY}(?::{_SIXTY})?|{_SIXTY}{_SIXTY}?)?"
    r"(?:[.,](\d+))?"
    rf"(?:Z|([+-]){_HOUR}(?::?{_SIXTY})?)?)?\z"
)

# The date, hour, minute, second, microsecond (with more digits behind) and the signed hours and
# minutes of the offset.  A group that took no part in the match is replaced by nothing, so the
# zeros beside the groups stand for what is absent.
_FIELDS = "$1$4-$2$5-$3$6|0$7|0$8$10|0$9$11|$12000000|$130$14|$130$15"


def iso_fields(c: Column) -> Column:
    """The seven text fields of an accepted ISO 8601 text, or null."""
    return F.when(c.rlike(ISO_INSTANT), F.split(F.regexp_replace(c, ISO_INSTANT, _FIELDS), r"\|"))


def instant_from_fields(fields: Column) -> Column:
    """The instant the fields of :func:`iso_fields` denote, or null when there is no such date.

    ``fields`` should be a column reference: each field is read on its own.
    """
    def number(i: int) -> Column:
        return fields.getItem(i).cast("long")

    days = F.unix_date(fields.getItem(0).try_cast("date"))
    minutes = (days * 24 + number(1) - number(5)) * 60 + number(2) - number(6)
    micros = F.substring(fields.getItem(4), 1, 6).cast("long")
    return F.timestamp_micros((minutes * 60 + number(3)) * 1_000_000 + micros)


def parse_iso_instant(c: Column) -> Column:
    """The instant an ISO 8601 text denotes, or null when the text is not an accepted form.

    For many rows prefer :func:`with_instants`, which matches each text once.
    """
    return instant_from_fields(iso_fields(c))


def with_instants(df: DataFrame, texts: dict[str, Column], keep: list[str | Column]) -> DataFrame:
    """``keep`` plus one parsed instant per entry of ``texts`` (output name to text column).

    The fields are computed in their own projection; the optimizer keeps it
    apart because its output is read more than once, so the pattern runs once
    per text.
    """
    staged = df.select(*keep, *[iso_fields(c).alias(f"_iso_{name}") for name, c in texts.items()])
    names = [c for c in staged.columns if not c.startswith("_iso_")]
    return staged.select(*names, *[instant_from_fields(F.col(f"_iso_{name}")).alias(name)
                                   for name in texts])


def fallback_instant(now: dt.datetime, year: int = 2025) -> dt.datetime:
    """The batch clock with its year replaced; 29 February becomes 28 February."""
    try:
        return now.replace(year=year)
    except ValueError:
        return now.replace(year=year, day=28)
