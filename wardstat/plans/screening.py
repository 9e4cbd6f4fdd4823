"""Screening jobs: which measured items are linked with readmission, and which
features have drifted between the calendar periods of the patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.config import CONTEXT_COLUMNS, LAB_CONCEPTS, LABEL, SERIES_STATS, VITAL_CONCEPTS
from wardstat.operators import evaluation as ev
from wardstat.operators import measurements as meas
from wardstat.plans.cohort import cohort_frame
from wardstat.plans.common import output_path, sources
from wardstat.plans.features import MEASUREMENT_COLUMNS, context_frame, feature_blocks
from wardstat.plans.training import ordered_split
from wardstat.session import checkpoint_dir
from wardstat.sources.sinks import write_table

MEASURED = {"chartevents": VITAL_CONCEPTS, "labevents": LAB_CONCEPTS}


def _long(columns, name: str, value: str):
    """One row per column, with its name and its value to six decimals."""
    return F.inline(F.array(*(F.struct(F.lit(c).alias(name), F.round(F.col(c).cast("double"), 6).alias(value))
                              for c in columns)))


def write_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the concept dictionary ``(source, itemid, concept)`` of every
    item that was charted or measured. Items of the vital and laboratory concepts
    have their names, every other item is a concept of its own."""
    src, path = sources(spark, base_dir), output_path(spark, base_dir, "concept_dictionary")
    parts = [meas.concept_dictionary(src[name], concepts).select(F.lit(name).alias("source"), "itemid", "concept")
             for name, concepts in MEASURED.items()]
    write_table(parts[0].unionByName(parts[1]), path)
    return spark.read.parquet(path)


def measurement_screening(spark: SparkSession, base_dir: str) -> DataFrame:
    """Link of every charted and laboratory concept with readmission, to decide
    which items to add to the features.

    For each concept and statistic: the training stays that have it, how many of
    them were readmitted, the ROC area of the statistic alone, and how many standard
    errors that is from chance. Hold-out stays are not looked at.
    """
    src, dictionary = sources(spark, base_dir), write_dictionary(spark, base_dir)
    cohort = cohort_frame(spark, base_dir).select("hadm_id", "subject_id", "admittime", LABEL)
    split = ordered_split(cohort).where(F.col("split") == "train")
    train = cohort.join(split, "hadm_id").select("hadm_id", LABEL)
    stats = [meas.dictionary_stats(src[name], dictionary.where(F.col("source") == name))
             .select("hadm_id", F.lit(name).alias("source"), "concept", *SERIES_STATS) for name in MEASURED]
    values = stats[0].unionByName(stats[1]).join(train, "hadm_id").select(
        "source", "concept", LABEL, _long(SERIES_STATS, "statistic", "value"))
    key = ["source", "concept", "statistic"]
    found = ev.roc_auc_by_group(values, key, LABEL, "value")
    every = dictionary.select("source", "concept").distinct().select(
        "source", "concept", F.explode(F.array(*map(F.lit, SERIES_STATS))).alias("statistic"))
    return every.join(found, key, "left").select(
        *key, F.coalesce("n", F.lit(0)).cast("bigint").alias("admissions"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("readmitted"), "roc_auc", "z")


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every numeric model feature compared between the patients of the earliest
    calendar period and those of each later one.

    Admission dates are shifted for privacy, so the period is the patient's
    ``anchor_year_group``. Measurements are compared as measured, before any filling.
    Patients without a period are left out.
    """
    patients = sources(spark, base_dir).patients.select("subject_id", F.col("anchor_year_group").alias("period"))
    blocks = feature_blocks(spark, base_dir)
    rows = context_frame(spark, base_dir, keep=("subject_id",)).join(patients.where("period is not null"), "subject_id")
    for name in ("vitals", "labs"):
        rows = rows.join(blocks[name], "hadm_id", "left")
    checkpoint_dir(spark)
    rows = rows.select("period", *CONTEXT_COLUMNS, *MEASUREMENT_COLUMNS).checkpoint()
    # One text per span of calendar years.
    periods = sorted(r.period for r in rows.select("period").distinct().collect()) or [""]
    values = rows.select("period", _long((*CONTEXT_COLUMNS, *MEASUREMENT_COLUMNS), "feature", "value"))
    found = ev.distribution_distances(values, "feature", "period", "value", periods)
    return found.where(F.col("period") != periods[0]).select(
        "feature", "period", "n_base", F.col("n_group").alias("n_period"), "missing_base",
        F.col("missing_group").alias("missing_period"), "distance")
