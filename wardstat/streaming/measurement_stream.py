"""Measurement features maintained over an append-only stream of readings.

Structured Streaming keeps one state row per (stay, item): reading count,
value sum, and the latest and earliest reading as ordered structs. These are
mergeable, so the result does not depend on batch boundaries or arrival
order, and a late-stored reading still moves ``last`` and ``trend`` when its
chart time is later. There is no watermark: a reading may arrive any time
after its stay, so state is kept for every (stay, item) seen.

Each micro-batch writes its updated state rows to ``changes/batch_id=N``,
overwriting that one folder, so a batch replayed after a failure replaces
its own output. The checkpoint holds the offsets and the state, so a
restarted query resumes without losing or double-counting rows. The wide
feature table is then materialised from the latest state row per key.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardstat.operators.measurements import filter_items, pivot_stats, wide_columns

KEY, ITEM = "hadm_id", "itemid"


def _ordered(value: str, time: str):
    v = F.col(value)
    return F.when(v.isNotNull(), F.struct(F.col(time).isNull().alias("u"), F.col(time).alias("t"), v.alias("v")))


def item_state(readings: DataFrame, concepts: Mapping[str, Sequence[int]], value: str = "valuenum",
               time: str = "charttime") -> DataFrame:
    """Mergeable per-(stay, item) state of a stream or table of readings."""
    rows = filter_items(readings, concepts).withColumn(value, F.nanvl(F.col(value), F.lit(None).cast("double")))
    rows = rows.where(F.col(KEY).isNotNull() & F.col(value).isNotNull())
    ordered = _ordered(value, time)
    return rows.groupBy(KEY, ITEM).agg(
        F.count(value).alias("n"),
        F.sum(value).alias("total"),
        F.max(ordered).alias("last_reading"),
        F.min(ordered).alias("first_reading"),
    )


def start_stream(spark: SparkSession, source_dir: str, file_glob: str, schema: StructType,
                 concepts: Mapping[str, Sequence[int]], folder: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True):
    """Start the stateful query over Parquet data arriving in ``source_dir``:
    files whose names match ``file_glob``, or folders of part files.

    Returns the running ``StreamingQuery``; with ``available_now`` it stops
    by itself once every file present at start has been consumed.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    state = item_state(reader.parquet(f"{source_dir}/{file_glob}"), concepts)
    changes = os.path.join(folder, "changes")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(changes, f"batch_id={batch_id}"))

    writer = (state.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", os.path.join(folder, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_item_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per (stay, item): mean, last and trend from the newest state row."""
    changes = spark.read.parquet(os.path.join(folder, "changes"))
    cols = ["n", "total", "last_reading", "first_reading"]
    latest = changes.groupBy(KEY, ITEM).agg(F.max_by(F.struct(*cols), "batch_id").alias("s"))
    last = F.col("s.last_reading.v")
    return latest.select(
        KEY, ITEM, (F.col("s.total") / F.col("s.n")).alias("mean"), last.alias("last"),
        (last - F.col("s.first_reading.v")).alias("trend"),
    )


def materialise(spark: SparkSession, folder: str, concepts: Mapping[str, Sequence[int]]) -> DataFrame:
    """Write the wide feature table from the stream's state and return it."""
    wide = pivot_stats(latest_item_stats(spark, folder), concepts).select(KEY, *wide_columns(concepts))
    path = os.path.join(folder, "features")
    wide.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_to_completion(spark: SparkSession, source_dir: str, file_glob: str, schema: StructType,
                      concepts: Mapping[str, Sequence[int]], folder: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every file now present (resuming from the checkpoint), then
    materialise and return the feature table."""
    query = start_stream(spark, source_dir, file_glob, schema, concepts, folder, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return materialise(spark, folder, concepts)
