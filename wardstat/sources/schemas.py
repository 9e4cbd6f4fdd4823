"""Declared schemas of the nine raw hospital extracts.

Reading with a declared schema keeps types stable across files and shards
(codes stay text, keys stay bigint, times stay naive timestamps).
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, T, DT = StringType(), LongType(), IntegerType(), DoubleType(), TimestampNTZType(), DateType()

PATIENTS = _schema(
    ("subject_id", L), ("gender", S), ("anchor_age", I), ("anchor_year", I),
    ("anchor_year_group", S), ("dod", DT),
)

ADMISSIONS = _schema(
    ("subject_id", L), ("hadm_id", L), ("admittime", T), ("dischtime", T), ("deathtime", T),
    ("admission_type", S), ("admission_location", S), ("discharge_location", S),
    ("insurance", S), ("language", S), ("marital_status", S), ("race", S),
    ("edregtime", T), ("edouttime", T), ("hospital_expire_flag", I),
)

SERVICES = _schema(
    ("subject_id", L), ("hadm_id", L), ("transfertime", T), ("prev_service", S), ("curr_service", S),
)

CHARTEVENTS = _schema(
    ("subject_id", L), ("hadm_id", L), ("stay_id", L), ("charttime", T), ("storetime", T),
    ("itemid", L), ("value", S), ("valuenum", D), ("valueuom", S), ("warning", I),
)

LABEVENTS = _schema(
    ("labevent_id", L), ("subject_id", L), ("hadm_id", L), ("specimen_id", L), ("itemid", L),
    ("charttime", T), ("storetime", T), ("value", S), ("valuenum", D), ("valueuom", S),
    ("ref_range_lower", D), ("ref_range_upper", D), ("flag", S), ("priority", S), ("comments", S),
)

PRESCRIPTIONS = _schema(
    ("subject_id", L), ("hadm_id", L), ("pharmacy_id", L), ("starttime", T), ("stoptime", T),
    ("drug_type", S), ("drug", S), ("prod_strength", S), ("dose_val_rx", S),
    ("dose_unit_rx", S), ("route", S),
)

DIAGNOSES_ICD = _schema(
    ("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd_code", S), ("icd_version", I),
)

PROCEDURES_ICD = _schema(
    ("subject_id", L), ("hadm_id", L), ("seq_num", I), ("chartdate", DT), ("icd_code", S),
    ("icd_version", I),
)

# Notes keep their export layout: the admission key and times are text.
NOTEEVENTS = _schema(
    ("row_id", L), ("subject_id", L), ("hadm_id", S), ("chartdate", S), ("charttime", S),
    ("storetime", S), ("category", S), ("description", S), ("iserror", S), ("text", S),
)

SCHEMAS: dict[str, StructType] = {
    "patients": PATIENTS,
    "admissions": ADMISSIONS,
    "services": SERVICES,
    "chartevents": CHARTEVENTS,
    "labevents": LABEVENTS,
    "prescriptions": PRESCRIPTIONS,
    "diagnoses_icd": DIAGNOSES_ICD,
    "procedures_icd": PROCEDURES_ICD,
    "noteevents": NOTEEVENTS,
}

# Sources the cohort cannot be built without; the others may be absent.
REQUIRED = ("admissions", "patients")
