"""Whether event rows belong to a known stay, its patient and its time."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def link_stays(events: DataFrame, admissions: DataFrame, key: Column, time: Column | None = None) -> DataFrame:
    """One row per event with the stay's key, the whole row as a struct
    (``record``), the ``reason`` why it has no place (``unknown_stay`` or
    ``other_patient``, else null) and whether its time lies ``outside`` the
    stay. Comparisons with nulls never count against a row."""
    stays = admissions.select(F.col("hadm_id").alias("stay"), F.col("subject_id").alias("patient"), "admittime",
                              "dischtime")
    at = F.lit(None).cast("timestamp_ntz") if time is None else time
    rows = events.select(key.alias("hadm_id"), F.col("subject_id"), at.alias("at"),
                         F.struct(*events.columns).alias("record"))
    reason = F.when(F.col("hadm_id").isNotNull() & F.col("stay").isNull(), "unknown_stay").when(
        F.col("subject_id") != F.col("patient"), "other_patient")
    outside = (F.col("at") < F.col("admittime")) | (F.col("at") > F.col("dischtime"))
    return rows.join(stays, F.col("hadm_id") == F.col("stay"), "left").select(
        "hadm_id", "record", reason.alias("reason"), F.coalesce(outside, F.lit(False)).alias("outside"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def unlinked_rows(linked: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of unknown stays and other patients of all sources, each as JSON."""
    record = F.to_json("record").alias("record")
    return _union([rows.where("reason is not null").select(F.lit(name).alias("source"), "reason", "hadm_id", record)
                   for name, rows in linked.items()])


def link_counts(linked: Mapping[str, DataFrame], timed: Collection[str]) -> DataFrame:
    """One row of counts per source, even for an empty one; ``outside_stay`` is
    null for sources that are not in ``timed``."""
    return _union([rows.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("hadm_id").isNull()).alias("no_stay"),
        F.count_if(F.col("reason") == "unknown_stay").alias("unknown_stay"),
        F.count_if(F.col("reason") == "other_patient").alias("other_patient"),
        (F.count_if("outside") if name in timed else F.lit(None).cast("bigint")).alias("outside_stay"),
    ).select(F.lit(name).alias("table_name"), "*") for name, rows in linked.items()])
