"""The report of an extraction agrees with the jobs that count each part alone."""

from __future__ import annotations

import os

import pytest

from wardstat.plans import cohort, features, measurements


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_agrees_with_single_counts(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    rows = features.extraction_run_report(spark, base).collect()
    found = {(r.stage, r.name): r.rows for r in rows}
    assert len(found) == len(rows) == 4 + 3 + 3 + 7 + 49 + 1

    summary = cohort.cohort_summary(spark, base).first()
    expected = {("cohort", n): summary[n] for n in ("loaded", "removed_death", "kept", "readmitted")}
    for r in measurements.filter_yield(spark, base).collect():
        expected["read", r.source], expected["filtered", r.source] = r.rows_read, r.rows_kept
    expected.update({("matched", r.block): r.matched for r in features.feature_join_coverage(spark, base).collect()})
    nulls = {r.column_name: r.nulls for r in features.feature_null_profile(spark, base).collect()}
    expected.update({key: nulls[key[1]] for key in found if key[0] == "missing"})
    expected["written", "feature_table"] = summary["kept"]
    assert found == expected
