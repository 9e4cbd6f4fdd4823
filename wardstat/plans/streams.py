"""Streaming jobs: vital and lab features kept up to date while readings
arrive, with the final table written once the available input is consumed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.config import LAB_CONCEPTS, VITAL_CONCEPTS
from wardstat.plans.common import output_path
from wardstat.sources.schemas import CHARTEVENTS, LABEVENTS
from wardstat.streaming.measurement_stream import run_to_completion


def vital_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vital features from chartevents read as a stream."""
    folder = output_path(spark, base_dir, "vital_stream")
    return run_to_completion(spark, base_dir, "chartevents*.parquet", CHARTEVENTS, VITAL_CONCEPTS, folder)


def lab_stats_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lab features from labevents read as a stream."""
    folder = output_path(spark, base_dir, "lab_stream")
    return run_to_completion(spark, base_dir, "labevents*.parquet", LABEVENTS, LAB_CONCEPTS, folder)
