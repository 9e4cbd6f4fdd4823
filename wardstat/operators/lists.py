"""Bags of codes: one text per stay from prescriptions, diagnoses and
procedures.

Each list is a grouped aggregate that combines map-side; only the final
text of a stay is assembled in one task, which is the size of the output
row itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.functions.columns import to_text


def distinct_text_list(rows: DataFrame, value: str, name: str, key: str = "hadm_id") -> DataFrame:
    """Distinct lower-cased values per stay, sorted by code point and joined
    with one space; a null value becomes 'nan'. Whole values are compared, so
    inner and trailing spaces are kept."""
    texts = rows.where(F.col(key).isNotNull()).select(key, to_text(value, lower=True).alias("_t"))
    return texts.groupBy(key).agg(F.array_join(F.array_sort(F.collect_set("_t")), " ").alias(name))


def ordered_text_list(rows: DataFrame, value: str, order: str, name: str, key: str = "hadm_id") -> DataFrame:
    """Values per stay in ascending ``order`` joined with one space, repeats,
    case and inner spaces kept; a null value becomes 'nan'."""
    texts = rows.where(F.col(key).isNotNull()).select(
        key, F.struct(F.col(order).alias("o"), to_text(value).alias("t")).alias("_p"))
    ordered = F.transform(F.array_sort(F.collect_list("_p")), lambda p: p.getField("t"))
    return texts.groupBy(key).agg(F.array_join(ordered, " ").alias(name))


def medication_lists(prescriptions: DataFrame) -> DataFrame:
    """Distinct drug names per stay."""
    return distinct_text_list(prescriptions, "drug", "med_list_text")


def diagnosis_lists(diagnoses: DataFrame) -> DataFrame:
    """Diagnosis codes per stay in billing order."""
    return ordered_text_list(diagnoses, "icd_code", "seq_num", "diagnosis_list_text")


def procedure_lists(procedures: DataFrame) -> DataFrame:
    """Procedure codes per stay in billing order."""
    return ordered_text_list(procedures, "icd_code", "seq_num", "procedure_list_text")
