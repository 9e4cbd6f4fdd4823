"""The streamed features equal the batch features whatever the batch
boundaries, and a restarted stream neither loses nor double-counts rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from frames import assert_same_rows
from wardstat.config import VITAL_CONCEPTS
from wardstat.operators.measurements import measurement_features, wide_columns
from wardstat.sources.schemas import CHARTEVENTS
from wardstat.streaming.measurement_stream import run_to_completion


def test_stream_matches_batch_and_resumes(spark, data_dir):
    events = spark.read.schema(CHARTEVENTS).parquet(os.path.join(data_dir, "sf0.001", "chartevents.parquet"))
    parts = events.withColumn("_part", F.abs(F.xxhash64("charttime", "itemid", "valuenum")) % 4)
    source = tempfile.mkdtemp(prefix="wardstat-stream-src-")
    folder = tempfile.mkdtemp(prefix="wardstat-stream-")

    def land(part: int) -> None:
        chunk = parts.where(F.col("_part") == part).drop("_part").coalesce(1)
        chunk.write.mode("overwrite").parquet(os.path.join(source, f"tmp{part}"))
        written = [f for f in os.listdir(os.path.join(source, f"tmp{part}")) if f.endswith(".parquet")][0]
        os.replace(os.path.join(source, f"tmp{part}", written), os.path.join(source, f"chartevents-{part}.parquet"))

    def batch(upto: int):
        subset = parts.where(F.col("_part") < upto).drop("_part")
        return measurement_features(subset, VITAL_CONCEPTS).select("hadm_id", *wide_columns(VITAL_CONCEPTS))

    for p in range(3):
        land(p)
    first = run_to_completion(spark, source, "chartevents-*.parquet", CHARTEVENTS, VITAL_CONCEPTS, folder,
                              max_files_per_trigger=1)
    assert_same_rows(first, batch(3).toPandas())

    land(3)
    second = run_to_completion(spark, source, "chartevents-*.parquet", CHARTEVENTS, VITAL_CONCEPTS, folder)
    assert_same_rows(second, batch(4).toPandas())


def test_stream_reads_a_table_stored_as_a_folder(spark, data_dir):
    events = spark.read.schema(CHARTEVENTS).parquet(os.path.join(data_dir, "sf0.001", "chartevents.parquet"))
    source, folder = tempfile.mkdtemp(prefix="wardstat-stream-src-"), tempfile.mkdtemp(prefix="wardstat-stream-")
    events.repartition(3).write.parquet(os.path.join(source, "chartevents.parquet"))
    streamed = run_to_completion(spark, source, "chartevents*.parquet", CHARTEVENTS, VITAL_CONCEPTS, folder)
    batch = measurement_features(events, VITAL_CONCEPTS).select("hadm_id", *wide_columns(VITAL_CONCEPTS))
    assert_same_rows(streamed, batch.toPandas())
