"""Code columns: truncation of feed codes and blank padding of fixed-width codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_CODE = "UNK"


def truncate_code(c: Column, length: int = 3) -> Column:
    """First ``length`` characters; null or empty gives 'UNK'.  No trim, no case change."""
    return F.coalesce(F.nullif(F.substring(c, 1, length), F.lit("")), F.lit(UNKNOWN_CODE))


def fixed_width_key(c: Column) -> Column:
    """Comparison form of a CHAR(n) value: trailing blanks do not count, case and leading blanks do."""
    return F.rtrim(c)


def pad_fixed(c: Column, width: int) -> Column:
    """Blank-padded CHAR(width) form; null when the value is null or longer than ``width``.

    ``rpad`` also cuts, so the length is checked on the trimmed value first and
    an over-long code is left to the length rule rather than shortened.
    """
    trimmed = F.rtrim(c)
    return F.when(F.char_length(trimmed) <= width, F.rpad(trimmed, width, " "))
