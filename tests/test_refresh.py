"""A cohort updated with late stays equals one built from everything."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wardstat.plans.cohort import COHORT_COLUMNS, cohort_frame
from wardstat.plans.common import sources
from wardstat.plans.refresh import CohortStore, cohort_changes


def rows(df):
    return sorted(map(str, df.select(*COHORT_COLUMNS).collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_late_stays(spark, data_dir, tmp_path, folder):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    src, late = sources(spark, base), F.col("hadm_id") % 10 == 7
    store = CohortStore(spark, str(tmp_path / "cohort"))
    before = store.create(src.admissions.filter(~late), src.patients, src.services.filter(~late))
    delivery = (src.admissions.filter(late), src.patients, src.services.filter(late))
    after = store.take_in(*delivery)
    whole = cohort_frame(spark, base)
    assert rows(after) == rows(whole) != rows(before)

    changes = cohort_changes(before, after)
    assert changes.count() == after.count()
    touched = src.admissions.filter(late).select("subject_id")
    assert changes.filter("change <> 'same'").join(after, "hadm_id").join(touched, "subject_id", "left_anti").count() == 0
    assert changes.filter("(change = 'new') <> (hadm_id % 10 = 7)").count() == 0

    again = store.take_in(*delivery)
    assert store.version() == 3 and rows(again) == rows(after)
    assert cohort_changes(after, again).filter("change <> 'same'").count() == 0
    assert store.read("services").count() == src.services.count()


def test_corrected_stay_and_stopped_update(spark, data_dir, tmp_path):
    src = sources(spark, os.path.join(data_dir, "sf0.001"))
    store = CohortStore(spark, str(tmp_path / "cohort"))
    before = store.create(src.admissions, src.patients, src.services)
    stay, other = before.orderBy("hadm_id").first(), before.orderBy(F.desc("subject_id")).first().subject_id
    moved = src.admissions.filter(F.col("hadm_id") == stay.hadm_id).withColumn("subject_id", F.lit(other).cast("bigint"))
    # An update that was stopped before its cohort was complete does not count.
    src.services.write.parquet(str(tmp_path / "cohort" / "v=2" / "services"))
    assert store.version() == 1
    after = store.take_in(moved, src.patients, src.services.limit(0))
    assert store.version() == 2 and after.count() == before.count()
    assert after.filter(F.col("hadm_id") == stay.hadm_id).first().subject_id == other
