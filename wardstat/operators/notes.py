"""Clinical notes: numeric keys, discharge summaries, the latest cleaned
summary per stay, and note-level text scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.config import DISCHARGE_CATEGORY, RISK_LEXICON
from wardstat.functions.columns import coerce_key, normalise_whitespace
from wardstat.functions.text import extract_section, lexicon_score, pattern_flag
from wardstat.operators.cohort import latest_value


def note_keys(notes: DataFrame) -> DataFrame:
    """Each distinct admission-key text with its parsed numeric key."""
    raw = notes.select(F.col("hadm_id").alias("raw_hadm_id")).where(F.col("raw_hadm_id").isNotNull()).distinct()
    return raw.select("raw_hadm_id", coerce_key("raw_hadm_id").alias("hadm_id"))


def discharge_notes(notes: DataFrame, category: str = DISCHARGE_CATEGORY) -> DataFrame:
    """Discharge summaries (exact category) with a numeric key and a parsed time."""
    return notes.where(F.col("category") == category).select(
        "row_id",
        coerce_key("hadm_id").alias("hadm_id"),
        F.col("charttime").try_cast("timestamp_ntz").alias("charttime"),
        "text",
    )


def latest_note(notes: DataFrame, category: str = DISCHARGE_CATEGORY) -> DataFrame:
    """One whitespace-normalised discharge summary per stay: the latest by
    chart time (undated counts as latest, then the greatest row id).

    The key is parsed before grouping, so '5' and '5.0' are one stay.
    """
    cands = discharge_notes(notes, category).where(F.col("hadm_id").isNotNull() & F.col("text").isNotNull())
    latest = cands.groupBy("hadm_id").agg(latest_value("text", "charttime", tiebreak="row_id").alias("_text"))
    return latest.select("hadm_id", normalise_whitespace("_text").alias("clinical_text"))


def note_risk_scores(notes: DataFrame, patterns: Sequence[str] = RISK_LEXICON) -> DataFrame:
    """Distinct risk patterns found in each note with text."""
    return notes.where(F.col("text").isNotNull()).select("row_id", lexicon_score("text", patterns).alias("risk_score"))


def lexicon_pattern_counts(notes: DataFrame, patterns: Sequence[str] = RISK_LEXICON,
                           category: str = DISCHARGE_CATEGORY) -> DataFrame:
    """Per pattern, the number of discharge summaries mentioning it.

    One pass: a 0/1 flag per pattern, summed, then unpivoted to 20 rows.
    """
    docs = notes.where((F.col("category") == category) & F.col("text").isNotNull())
    lowered = F.lower(F.col("text"))
    sums = docs.agg(*[F.sum(pattern_flag(lowered, p)).cast("bigint").alias(f"p{i}") for i, p in enumerate(patterns)])
    stack = ", ".join(f"'{p}', coalesce(p{i}, 0L)" for i, p in enumerate(patterns))
    return sums.selectExpr(f"stack({len(patterns)}, {stack}) as (pattern, notes)")


def note_sections(notes: DataFrame, category: str = DISCHARGE_CATEGORY) -> DataFrame:
    """The assessment or plan section of each discharge summary with text."""
    docs = discharge_notes(notes, category).where(F.col("text").isNotNull())
    return docs.select("row_id", extract_section("text").alias("section"))
