"""Measurement jobs: vital-sign and laboratory series statistics, concept
averages, wide features and filter yields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.config import DISCHARGE_CATEGORY, LAB_CONCEPTS, VITAL_CONCEPTS
from wardstat.operators import measurements as ops
from wardstat.operators.daily import daily_features, stay_days
from wardstat.plans.common import sources


def _stats(spark: SparkSession, base_dir: str, table: str, concepts) -> DataFrame:
    return ops.series_stats(sources(spark, base_dir)[table], concepts)


def chart_item_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (stay, vital item): mean, last and trend."""
    return _stats(spark, base_dir, "chartevents", VITAL_CONCEPTS)


def lab_item_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (stay, lab item): mean, last and trend."""
    return _stats(spark, base_dir, "labevents", LAB_CONCEPTS)


def vital_concept_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (stay, vital concept): item statistics averaged."""
    return ops.concept_stats(chart_item_stats(spark, base_dir), VITAL_CONCEPTS)


def lab_concept_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per (stay, lab concept): item statistics averaged."""
    return ops.concept_stats(lab_item_stats(spark, base_dir), LAB_CONCEPTS)


def vital_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eighteen wide vital columns per stay."""
    wide = ops.pivot_stats(chart_item_stats(spark, base_dir), VITAL_CONCEPTS)
    return wide.select("hadm_id", *ops.wide_columns(VITAL_CONCEPTS))


def lab_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty-four wide lab columns per stay."""
    wide = ops.pivot_stats(lab_item_stats(spark, base_dir), LAB_CONCEPTS)
    return wide.select("hadm_id", *ops.wide_columns(LAB_CONCEPTS))


def vital_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vital-sign readings named by concept."""
    return ops.readings(sources(spark, base_dir).chartevents, VITAL_CONCEPTS)


def filter_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows read and kept by the extraction filters, per raw source."""
    src = sources(spark, base_dir)
    return ops.filter_yield({
        "chartevents": (src.chartevents, F.col("itemid").isin(ops.flat_ids(VITAL_CONCEPTS))),
        "labevents": (src.labevents, F.col("itemid").isin(ops.flat_ids(LAB_CONCEPTS))),
        "noteevents": (src.noteevents, F.col("category") == DISCHARGE_CATEGORY),
    })


def daily_stay_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vital and lab features of every stay as they were known at the end of each of
    its days, so that risk can be scored before discharge. Stays without a length
    have no row; a day without readings so far has nulls."""
    src, key = sources(spark, base_dir), ["hadm_id", "day"]
    vitals = daily_features(src.chartevents, src.admissions, VITAL_CONCEPTS)
    labs = daily_features(src.labevents, src.admissions, LAB_CONCEPTS)
    days = stay_days(src.admissions).join(vitals, key, "left").join(labs, key, "left")
    return days.select(*key, "as_of", *ops.wide_columns(VITAL_CONCEPTS), *ops.wide_columns(LAB_CONCEPTS))
