"""Cohort jobs over a folder of extracts: labelled stays, their parts and
summaries. Each takes ``(spark, base_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.columns import equality_flag, fractional_days
from wardstat.operators import cohort as ops
from wardstat.plans.common import output_path, sources
from wardstat.sources.sinks import write_table

COHORT_COLUMNS = (
    "subject_id", "hadm_id", "admittime", "dischtime", "deathtime", "anchor_age", "gender",
    "curr_service", "next_admittime", "days_to_next", "readmitted_30d", "prior_visits_count",
    "los_days", "gender_M",
)


def cohort_frame(spark: SparkSession, base_dir: str, extra_columns=()) -> DataFrame:
    """The labelled cohort as a lazy plan (not written)."""
    src = sources(spark, base_dir)
    return ops.build_cohort(src.admissions, src.patients, src.services, extra_columns=extra_columns)


def build_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the labelled cohort, write it (replacing earlier output) and
    return the written table."""
    path = output_path(spark, base_dir, "cohort")
    write_table(cohort_frame(spark, base_dir).select(*COHORT_COLUMNS), path)
    return spark.read.parquet(path)


def readmission_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every admission, deaths included, with next admission, gap and label."""
    adm = sources(spark, base_dir).admissions.select(*ops.ADMISSION_CORE)
    return ops.readmission_labels(adm).select(
        "hadm_id", "subject_id", "next_admittime", "days_to_next", "readmitted_30d")


def surviving_admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Admissions that did not end in death, all columns unchanged."""
    return ops.surviving(sources(spark, base_dir).admissions)


def prior_visit_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earlier surviving stays of the same patient, per surviving stay."""
    surv = ops.surviving(sources(spark, base_dir).admissions.select(*ops.ADMISSION_CORE))
    return ops.prior_episodes(surv).select("hadm_id", "subject_id", "prior_visits_count")


def admission_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, gender and a male flag on admissions with a known patient."""
    src = sources(spark, base_dir)
    joined = ops.join_demographics(src.admissions.select("hadm_id", "subject_id"), src.patients)
    return joined.select("hadm_id", "subject_id", "anchor_age", "gender",
                         equality_flag("gender", "M").alias("gender_M"))


def latest_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stay's last known service from the transfer log."""
    return ops.latest_service(sources(spark, base_dir).services)


def admission_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every admission's latest service, or UNKNOWN."""
    src = sources(spark, base_dir)
    return ops.admission_service(src.admissions.select("hadm_id"), ops.latest_service(src.services))


def length_of_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stay length in fractional days for every admission."""
    adm = sources(spark, base_dir).admissions
    return adm.select("hadm_id", fractional_days("admittime", "dischtime").alias("los_days"))


def cohort_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of loaded, removed, kept and readmitted stays."""
    src = sources(spark, base_dir)
    return ops.cohort_summary(src.admissions, src.patients)


def readmission_rate_by_service(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-day readmission rate per last service of the stay."""
    return ops.rate_by(cohort_frame(spark, base_dir), "curr_service").select(
        "curr_service", "admissions", "readmitted", F.col("rate").cast("double"))


def readmission_rate_by_age_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readmission rate per decade of anchor age (band 60 holds ages 60-69),
    to see whether risk and model calibration shift with age."""
    band = (F.floor(F.col("anchor_age") / 10) * 10).cast("int").alias("age_band")
    return ops.rate_by(cohort_frame(spark, base_dir), band).select(
        "age_band", "admissions", "readmitted", F.col("rate").cast("double"))
