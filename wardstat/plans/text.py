"""Text jobs: code lists, note keys, discharge summaries, risk scores and
the note-model input text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.config import MISSING_TEXT
from wardstat.functions.text import extract_section, hybrid_text, lexicon_score, tag_and_truncate
from wardstat.operators import lists, notes
from wardstat.plans.cohort import cohort_frame
from wardstat.plans.common import sources

TEXT_COLUMNS = ("med_list_text", "diagnosis_list_text", "procedure_list_text", "clinical_text")


def medication_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lower-cased drug names per stay."""
    return lists.medication_lists(sources(spark, base_dir).prescriptions)


def diagnosis_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosis codes per stay in billing order."""
    return lists.diagnosis_lists(sources(spark, base_dir).diagnoses_icd)


def procedure_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Procedure codes per stay in billing order."""
    return lists.procedure_lists(sources(spark, base_dir).procedures_icd)


def note_admission_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct note key texts with their numeric keys."""
    return notes.note_keys(sources(spark, base_dir).noteevents)


def discharge_notes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discharge summaries with numeric key and parsed time."""
    return notes.discharge_notes(sources(spark, base_dir).noteevents)


def latest_discharge_note(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest cleaned discharge summary per stay."""
    return notes.latest_note(sources(spark, base_dir).noteevents)


def note_risk_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct risk patterns per note."""
    return notes.note_risk_scores(sources(spark, base_dir).noteevents)


def lexicon_pattern_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discharge summaries mentioning each risk pattern."""
    return notes.lexicon_pattern_counts(sources(spark, base_dir).noteevents)


def note_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assessment or plan section of each discharge summary."""
    return notes.note_sections(sources(spark, base_dir).noteevents)


def text_blocks(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The four per-stay text results, by output column."""
    src = sources(spark, base_dir)
    return {
        "med_list_text": lists.medication_lists(src.prescriptions),
        "diagnosis_list_text": lists.diagnosis_lists(src.diagnoses_icd),
        "procedure_list_text": lists.procedure_lists(src.procedures_icd),
        "clinical_text": notes.latest_note(src.noteevents),
    }


def fill_texts(frame: DataFrame, blocks: dict[str, DataFrame], default: str = MISSING_TEXT) -> DataFrame:
    """Left-join each text block on hadm_id; a missing text becomes ``default``."""
    out = frame
    for col, block in blocks.items():
        out = out.join(block, "hadm_id", "left").withColumn(col, F.coalesce(F.col(col), F.lit(default)))
    return out


def filled_text_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cohort stay with its four text features (placeholder when absent)."""
    keys = cohort_frame(spark, base_dir).select("hadm_id")
    return fill_texts(keys, text_blocks(spark, base_dir)).select("hadm_id", *TEXT_COLUMNS)


def _hybrid(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = cohort_frame(spark, base_dir).select("hadm_id")
    blocks = text_blocks(spark, base_dir)
    del blocks["med_list_text"]
    filled = fill_texts(keys, blocks)
    return filled.select("hadm_id", hybrid_text("clinical_text", "diagnosis_list_text", "procedure_list_text").alias("hybrid_text"))


def hybrid_note_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Note, diagnoses and procedures in one text per cohort stay."""
    return _hybrid(spark, base_dir)


def tagged_frame(hybrid: DataFrame, keep: bool = False) -> DataFrame:
    """Risk score and tagged section text from the combined text, row-wise;
    ``keep`` carries the other columns of ``hybrid`` along."""
    others = [c for c in hybrid.columns if c not in ("hadm_id", "hybrid_text")] if keep else []
    scored = hybrid.select("hadm_id", *others, lexicon_score("hybrid_text").alias("risk_score"),
                           extract_section("hybrid_text").alias("_section"))
    return scored.select("hadm_id", *others, "risk_score", tag_and_truncate("risk_score", "_section").alias("tagged_text"))


def tagged_note_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Risk-tagged, truncated section text per cohort stay."""
    return tagged_frame(_hybrid(spark, base_dir))
