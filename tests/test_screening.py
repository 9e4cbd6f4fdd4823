"""Concepts read from a table give the same statistics as a literal map, at any size."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wardstat.config import LAB_CONCEPTS, SERIES_STATS
from wardstat.operators import evaluation as ev
from wardstat.operators import measurements as meas
from wardstat.plans.common import sources


@pytest.mark.parametrize("broadcast", [True, False])
def test_large_dictionary_equals_literal_map(spark, data_dir, tmp_path, broadcast):
    events = sources(spark, os.path.join(data_dir, "sf0.001")).labevents
    named = [(i, c) for c, ids in LAB_CONCEPTS.items() for i in ids]
    others = spark.range(1_000_000, 1_100_000).select(F.col("id").alias("itemid"), F.concat(F.lit("item_"), "id").alias("concept"))
    others.unionByName(spark.createDataFrame(named, "itemid bigint, concept string")).write.parquet(str(tmp_path / "items"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, before if broadcast else "-1")
        found = meas.dictionary_stats(events, spark.read.parquet(str(tmp_path / "items")))
        rounded = lambda df: sorted(map(tuple, df.select("hadm_id", "concept", *(F.round(s, 6) for s in SERIES_STATS)).collect()))
        expected = meas.concept_stats(meas.series_stats(events, LAB_CONCEPTS), LAB_CONCEPTS)
        assert rounded(found) == rounded(expected) != []
    finally:
        spark.conf.set(setting, before)


def test_distance_and_areas_of_small_groups(spark):
    rows = [("f", "a", 1.0), ("f", "a", 2.0), ("f", "b", 2.0), ("f", "b", 3.0), ("f", "c", None), ("g", "a", None), ("g", "b", 5.0)]
    values = spark.createDataFrame(rows, "feature string, period string, value double")
    found = {(r.feature, r.period): r for r in ev.distribution_distances(values, "feature", "period", "value", ["a", "b", "c"]).collect()}
    assert found["f", "b"].distance == 0.5 and found["f", "a"].distance == 0
    assert found["f", "c"].distance is None and found["f", "c"].missing_group == 1
    assert found["g", "b"].distance is None and found["g", "b"].n_group == 1

    scored = spark.createDataFrame([("x", 1, 2.0), ("x", 0, 1.0), ("x", 0, 2.0), ("x", 1, None), ("y", 1, 1.0)],
                                   "g string, label int, s double")
    area = {r.g: r for r in ev.roc_auc_by_group(scored, ["g"], "label", "s").collect()}
    assert (area["x"].n, area["x"].positives, area["x"].roc_auc) == (3, 1, 0.75)
    assert area["x"].z == pytest.approx(0.25 / (4 / 24) ** 0.5)
    assert area["y"].roc_auc is None and area["y"].z is None
