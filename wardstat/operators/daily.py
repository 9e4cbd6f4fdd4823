"""Measurement features as they were known on each day of a stay.

Each reading enters on the first day on which it was known. Readings are reduced to
one row per stay, item and such day; running totals over these rows then give the
statistics of every day, so no reading is copied to the days that follow.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardstat.functions.columns import fractional_days
from wardstat.operators.measurements import filter_items, pivot_stats


def _with_days(stays: DataFrame) -> DataFrame:
    """Stays of at least one begun day, with their number of begun days."""
    days = F.ceil(fractional_days("admittime", "dischtime")).cast("int")
    return stays.select("hadm_id", "admittime", "dischtime", days.alias("days")).where("days > 0")


def stay_days(stays: DataFrame) -> DataFrame:
    """``(hadm_id, day, as_of)``: every begun day of each stay, from 1, and the moment
    at which it ends (24 hours after the last, or the discharge)."""
    days = _with_days(stays).withColumn("day", F.explode(F.expr("sequence(1, days)")))
    end = F.col("admittime") + F.make_dt_interval(days=F.col("day"))
    return days.select("hadm_id", "day", F.least(end, F.col("dischtime")).alias("as_of"))


def daily_features(events: DataFrame, stays: DataFrame, concepts: Mapping[str, Sequence[int]]) -> DataFrame:
    """One wide row per stay and day with ``{concept}_{stat}`` columns, from the
    readings known at the end of that day; days before the first one have no row.

    A reading is known from ``storetime`` on, or from ``charttime`` where that is
    null. With neither, or stored after the discharge, it never counts.
    """
    known = F.coalesce("storetime", "charttime")
    value = F.nanvl("valuenum", F.lit(None).cast("double"))
    rows = filter_items(events, concepts).select("hadm_id", "itemid", value.alias("v"), "charttime", known.alias("known"))
    rows = rows.where("v is not null and known is not null").join(_with_days(stays), "hadm_id").where("known <= dischtime")
    day = F.greatest(F.lit(1), F.ceil(fractional_days("admittime", "known")).cast("int"))
    dated = F.struct(F.col("charttime").isNull().alias("undated"), "charttime", "v")
    entered = rows.groupBy("hadm_id", "itemid", "days", day.alias("day")).agg(
        F.sum("v").alias("total"), F.count("v").alias("n"), F.max(dated).alias("last"), F.min(dated).alias("first"))
    series = Window.partitionBy("hadm_id", "itemid").orderBy("day")
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    last, first = F.max("last").over(so_far)["v"], F.min("first").over(so_far)["v"]
    until = F.coalesce(F.lead("day").over(series) - 1, F.col("days"))
    stats = entered.select("hadm_id", "itemid", "day", until.alias("until"), last.alias("last"), (last - first).alias("trend"),
                           (F.sum("total").over(so_far) / F.sum("n").over(so_far)).alias("mean"))
    return pivot_stats(stats.withColumn("day", F.explode(F.sequence("day", "until"))), concepts, ["hadm_id", "day"])
