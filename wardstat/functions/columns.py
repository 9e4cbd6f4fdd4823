"""Column expressions used across the pipeline.

All are built-in Spark expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

import sys
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstat.config import HORIZON_DAYS, NULL_TOKEN, WHITESPACE_RUN

MICROS_PER_DAY = 86_400_000_000.0


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fractional_days(start: str | Column, end: str | Column) -> Column:
    """Signed days from ``start`` to ``end`` at microsecond precision.

    Unlike ``datediff`` it keeps the time of day, so 30 days and one second
    is more than 30 days. Naive timestamps are subtracted as they stand, so
    clock changes of the session's time zone do not matter. Null when either
    side is null.
    """
    gap = _c(end) - _c(start)
    seconds = (F.extract(F.lit("DAY"), gap) * 86_400 + F.extract(F.lit("HOUR"), gap) * 3_600
               + F.extract(F.lit("MINUTE"), gap) * 60 + F.extract(F.lit("SECOND"), gap))
    return (seconds * 1_000_000).cast("double") / F.lit(MICROS_PER_DAY)


def recurrence_label(gap_days: str | Column, horizon: float = HORIZON_DAYS) -> Column:
    """1 when ``0 <= gap <= horizon`` (both bounds inclusive), else 0; a null
    or negative gap gives 0."""
    gap = _c(gap_days)
    return F.when(gap.between(0, horizon), F.lit(1)).otherwise(F.lit(0)).cast("int")


def equality_flag(col: str | Column, value: object) -> Column:
    """1 when the column equals ``value`` exactly, else 0 (null included)."""
    return _c(col).eqNullSafe(F.lit(value)).cast("int")


@cache
def python_whitespace() -> str:
    """Every character Python's ``str.isspace`` accepts: the set ``str.strip``
    removes (Unicode White_Space plus U+001C..U+001F)."""
    return "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())


def strip_whitespace(text: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Python ``str.strip``).

    A character-set trim looks only at the two ends of the text; an edge
    regex would be retried at every whitespace position inside it.
    """
    return F.btrim(_c(text), F.lit(python_whitespace()))


def coerce_key(col: str | Column) -> Column:
    """Parse a text key as a whole number.

    Surrounding whitespace is ignored; a decimal with zero fraction such as
    ``'100.0'`` gives 100; fractions, junk, empty text and null give null.
    """
    whole = F.regexp_extract(strip_whitespace(col), r"^([+-]?[0-9]+)(?:\.0*)?$", 1)
    return whole.try_cast("bigint")


def to_text(col: str | Column, lower: bool = False) -> Column:
    """Cast to text; null becomes the token ``'nan'``; optionally lower-cased."""
    text = F.coalesce(_c(col).cast("string"), F.lit(NULL_TOKEN))
    return F.lower(text) if lower else text


def normalise_whitespace(text: str | Column) -> Column:
    """Collapse each run of Unicode whitespace (NBSP, CR, LF, tab and
    U+001C..U+001F included) to one space and trim both ends."""
    return F.trim(F.regexp_replace(_c(text), WHITESPACE_RUN, " "))


def count_items(text: str | Column) -> Column:
    """Number of space-separated items: spaces + 1, or 0 for null or ''."""
    t = _c(text)
    spaces = F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit("")))
    return F.when(F.length(t) > 0, spaces + 1).otherwise(F.lit(0)).cast("int")


def contains_flag(col: str | Column, pattern: str) -> Column:
    """1 when the text contains ``pattern`` ignoring case, else 0 (null gives 0)."""
    return F.coalesce(_c(col).rlike("(?iu)" + pattern).cast("int"), F.lit(0))


def interaction(a: str | Column, b: str | Column) -> Column:
    """Product of two features, as a double."""
    return (_c(a) * _c(b)).cast("double")
