"""Hold-out reports against brute force: score-decile calibration and the
ROC area of several scores of the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from wardstat.operators import evaluation


def pairwise_auc(scores: list[float], labels: list[int]) -> float | None:
    """Share of (positive, negative) pairs ranked right; ties count half."""
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y != 1]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def made_up_rows(n: int = 37):
    """Made-up scored stays: coarse scores so that many tie, labels from a
    fixed generator, and one column that is constant."""
    rng = np.random.default_rng(11)
    score = np.round(rng.uniform(size=n), 1)
    other = np.round(rng.uniform(size=n), 2)
    label = (rng.uniform(size=n) < 0.2 + 0.6 * score).astype(int)
    return [(int(1000 - i), int(label[i]), float(score[i]), float(other[i]), 0.5) for i in range(n)]


def test_calibration_bins_match_brute_force(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "hadm_id bigint, readmitted_30d int, probability double, other double, flat double")
    got = {r.bin: r for r in evaluation.calibration_bins(df, "readmitted_30d", "probability", "hadm_id", 10).collect()}

    ordered = sorted(rows, key=lambda r: (r[2], r[0]))
    n = len(ordered)
    expected: dict[int, list] = {}
    for pos, r in enumerate(ordered, start=1):
        expected.setdefault(math.ceil(10 * pos / n), []).append(r)
    assert sorted(got) == sorted(expected) == list(range(1, 11))
    for b, members in expected.items():
        probs = [m[2] for m in members]
        assert got[b].admissions == len(members)
        assert got[b].mean_probability == pytest.approx(sum(probs) / len(probs))
        assert got[b].observed_rate == pytest.approx(sum(m[1] for m in members) / len(members))
        assert (got[b].min_probability, got[b].max_probability) == (min(probs), max(probs))
    assert sum(r.admissions for r in got.values()) == n


def test_calibration_with_fewer_rows_than_bins(spark):
    df = spark.createDataFrame([(1, 0, 0.2), (2, 1, 0.9), (3, 1, 0.2)], "hadm_id bigint, readmitted_30d int, probability double")
    got = {r.bin: (r.admissions, r.observed_rate) for r in evaluation.calibration_bins(df).collect()}
    # Ties are ordered by key: 0.2 (key 1) -> bin 4, 0.2 (key 3) -> bin 7, 0.9 -> bin 10.
    assert got == {4: (1, 0.0), 7: (1, 1.0), 10: (1, 1.0)}


def test_roc_area_of_several_scores_matches_pairs(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "hadm_id bigint, readmitted_30d int, probability double, other double, flat double")
    names = {"main": "probability", "other": "other", "flat": "flat"}
    got = {r.model: r.auc for r in evaluation.roc_auc_by_score(df, names, "readmitted_30d", "model").collect()}
    labels = [r[1] for r in rows]
    assert got["main"] == pytest.approx(pairwise_auc([r[2] for r in rows], labels))
    assert got["other"] == pytest.approx(pairwise_auc([r[3] for r in rows], labels))
    assert got["flat"] == pytest.approx(0.5)


def test_roc_area_without_negatives_is_null(spark):
    df = spark.createDataFrame([(1, 1, 0.3), (2, 1, 0.7)], "hadm_id bigint, readmitted_30d int, probability double")
    got = evaluation.roc_auc_by_score(df, {"only": "probability"}).collect()
    assert [(r.model, r.auc) for r in got] == [("only", None)]
