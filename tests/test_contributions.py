"""Contributions explain exactly the probability that the model gives."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wardstat.config import CONTEXT_COLUMNS
from wardstat.plans import training


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_contributions_add_up_to_the_log_odds(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    rows = training.risk_factor_contributions(spark, base).cache()
    key = ["hadm_id", "model", "kind", "feature"]
    assert rows.select(key).distinct().count() == rows.count()
    sums = rows.groupBy("hadm_id", "model").agg(
        F.sum("contribution").alias("s"), F.count_if(F.col("kind") == "context").alias("context"))
    for model, opinion, job, tfidf in (
            ("drug", "op_pharm", training.drug_model_opinions, training.medication_tfidf),
            ("history", "op_hist", training.history_model_opinions, training.diagnosis_tfidf)):
        p = job(spark, base)
        both = p.join(sums.where(F.col("model") == model), "hadm_id")
        assert both.count() == p.count() > 0
        odds = F.log(F.col(opinion) / (1 - F.col(opinion)))
        assert both.where((F.abs(odds - F.col("s")) > 1e-6) | (F.col("context") != len(CONTEXT_COLUMNS))).count() == 0
        terms = rows.where((F.col("model") == model) & (F.col("kind") == "term"))
        weights = tfidf(spark, base)
        same = terms.join(weights, [terms.hadm_id == weights.hadm_id, terms.feature == weights.term])
        assert same.where(F.abs(F.col("weight") - F.col("value")) < 1e-9).count() == terms.count() == weights.count()


def test_both_models_share_their_rows(spark, data_dir, tmp_path, monkeypatch):
    for name in ("admissions", "patients", "services", "prescriptions", "diagnoses_icd", "procedures_icd"):
        os.symlink(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), tmp_path / f"{name}.parquet")
    extracted, extract = [], training.labelled_rows
    monkeypatch.setattr(training, "labelled_rows", lambda *a: extracted.append(a) or extract(*a))
    training.risk_factor_contributions(spark, str(tmp_path))
    assert len(extracted) == 1
