"""Note-text expressions: risk lexicon score, section extraction, templates
and tokens. All run as built-in regex expressions, not Python."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardstat.config import (
    MISSING_TEXT,
    RISK_LEXICON,
    SECTION_KEEP_CHARS,
    SECTION_MIN_CHARS,
    SECTION_PATTERN,
    SECTION_TAIL_CHARS,
    TOKEN_PATTERN,
)
from wardstat.functions.columns import _c, strip_whitespace, to_text

# Java's UNIX_LINES flag: '.' matches every character except line feed.
_DOT_ALL_BUT_LF = "(?d)"


def pattern_flag(text: str | Column, pattern: str) -> Column:
    """1 when the pattern occurs anywhere in the text, else 0. A pattern of plain
    characters is searched as such, which is several times faster."""
    plain = not set(pattern) & set(r"\^$.|?*+()[]{}")
    found = _c(text).contains(pattern) if plain else _c(text).rlike(_DOT_ALL_BUT_LF + pattern)
    return F.coalesce(found.cast("int"), F.lit(0))


def lexicon_score(text: str | Column, patterns: Sequence[str] = RISK_LEXICON) -> Column:
    """How many distinct patterns occur in the lower-cased text (repeats of
    one pattern count once). Null text is scored as the token 'nan'.

    The lower-cased text is bound once, as the element of a one-element
    array, so all patterns search the same copy even where the score sits in
    a conditional branch that common-subexpression elimination does not
    reach (there it would be lower-cased once per pattern).
    """
    def score(lowered: Column) -> Column:
        total = F.lit(0)
        for p in patterns:
            total = total + pattern_flag(lowered, p)
        return total

    return F.transform(F.array(to_text(text, lower=True)), score)[0].cast("int")


def extract_section(text: str | Column, pattern: str = SECTION_PATTERN,
                    min_chars: int = SECTION_MIN_CHARS, tail_chars: int = SECTION_TAIL_CHARS) -> Column:
    """The section a note model reads, from the lower-cased text.

    The capture of the first header match, stripped, when it is longer than
    ``min_chars`` before stripping; otherwise the last ``tail_chars``
    characters, unstripped. Text and capture are bound once, as in
    :func:`lexicon_score`, so that each text is searched once.
    """
    def section(s: Column) -> Column:
        return F.transform(F.array(F.regexp_extract(s, pattern, 1)), lambda capture: F.when(
            F.length(capture) > min_chars, strip_whitespace(capture)).otherwise(F.right(s, F.lit(tail_chars))))[0]

    return F.transform(F.array(to_text(text, lower=True)), section)[0]


def tag_and_truncate(score: str | Column, section: str | Column, keep_chars: int = SECTION_KEEP_CHARS) -> Column:
    """``'[RISK_SCORE: {score}] '`` followed by the first ``keep_chars`` of the section."""
    return F.concat(
        F.lit("[RISK_SCORE: "), _c(score).cast("string"), F.lit("] "),
        F.substring(_c(section), 1, keep_chars),
    )


def hybrid_text(note: str | Column, diagnoses: str | Column, procedures: str | Column) -> Column:
    """Note, diagnosis codes and procedure codes in one text.

    A note that is exactly the placeholder becomes ''; a null note too. The
    code lists keep their placeholder.
    """
    n = _c(note)
    note_part = F.when(n.isNull() | (n == F.lit(MISSING_TEXT)), F.lit("")).otherwise(n)
    return F.concat(
        note_part, F.lit(" \n DIAGNOSES: "), F.coalesce(_c(diagnoses), F.lit("")),
        F.lit(" \n PROCEDURES: "), F.coalesce(_c(procedures), F.lit("")),
    )


def tokens(text: str | Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Lower-cased tokens: runs of two or more letters, digits or underscores."""
    return F.regexp_extract_all(F.lower(F.coalesce(_c(text), F.lit(""))), F.lit(pattern), 0)
