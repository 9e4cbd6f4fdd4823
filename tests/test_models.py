"""Model properties: exact logistic optimum, quality on a planted signal,
save, reload and resume."""

from __future__ import annotations

import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wardstat.config import CONTEXT_COLUMNS
from wardstat.operators import evaluation as ev
from wardstat.operators import boosting
from wardstat.operators.boosting import BoostingFit
from wardstat.operators.models import OPINIONS, fit_penalised_logistic, fit_stacker
from wardstat.operators.transformers import HashedText
from wardstat.plans import training
from wardstat.plans.training import ReadmissionEnsemble, data_digest


def newton_logistic(x: np.ndarray, y: np.ndarray, c: np.ndarray, penalised: np.ndarray) -> np.ndarray:
    """Minimise 0.5 * sum(penalised * w^2) + sum c_i * logloss_i by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        grad = penalised * w + x.T @ (c * (p - y))
        hess = np.diag(penalised) + (x * (c * p * (1 - p))[:, None]).T @ x
        w -= np.linalg.solve(hess, grad)
    return w


@pytest.mark.parametrize("penalise_intercept", [True, False])
def test_logistic_optimum_is_exact(spark, penalise_intercept):
    rng = np.random.default_rng(7)
    n, d = 400, 5
    x = rng.normal(size=(n, d))
    y = (x[:, 0] - 0.5 * x[:, 1] + rng.normal(size=n) > 0.8).astype(float)
    c = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    design = np.hstack([x, np.ones((n, 1))])
    rows = [(Vectors.dense(design[i] if penalise_intercept else x[i]), float(y[i]), float(c[i])) for i in range(n)]
    schema = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType()),
                         StructField("w", DoubleType())])
    df = spark.createDataFrame(rows, schema)
    model = fit_penalised_logistic(df, "features", "label", "w", penalise_intercept, max_iter=1000)
    got = np.append(model.coefficients.toArray(), [] if penalise_intercept else [model.intercept])
    penalised = np.ones(d + 1) if penalise_intercept else np.append(np.ones(d), 0.0)
    expected = newton_logistic(design, y, c, penalised)
    assert np.allclose(got, expected, atol=1e-5), (got, expected)


def test_logistic_fit_of_many_rows_takes_few_steps(spark):
    noise = lambda salt: F.abs(F.xxhash64("id", F.lit(salt))) % 1000 / 1000.0
    rare = [(noise(f"s{i}") < 0.002 * (i + 1)).cast("double").alias(f"s{i}") for i in range(12)]
    rows = spark.range(0, 20_000, 1, 1).select(
        (noise("y") < 0.1 + 0.3 * noise("a")).cast("double").alias("label"), F.lit(1.0).alias("w"),
        *rare, noise("a").alias("a"), F.lit(1.0).alias("one"))
    rows = VectorAssembler(inputCols=rows.columns[2:], outputCol="features").transform(rows).cache()
    assert fit_penalised_logistic(rows, "features", "label", "w", True, 1000).summary.totalIterations <= 25


def test_boosted_trees_equal_those_of_spark(spark):
    value = lambda salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(20)) / 10.0
    rows = spark.range(0, 3000, 1, 3).select("id", *[value(c).alias(c) for c in "abcd"])
    rows = rows.withColumn("label", (F.col("a") * F.col("b") + value("noise") > 2.2).cast("int"))
    rows = VectorAssembler(inputCols=list("abcd"), outputCol="features").transform(rows).cache()
    params = {"stepSize": 0.1, "maxDepth": 4, "minInstancesPerNode": 5, "seed": 1}
    spark.sparkContext.setJobGroup("trees", "")
    with BoostingFit(rows, "features", "label", params) as fit:
        fit.grow()
        tracker = spark.sparkContext.statusTracker()
        before = set(tracker.getJobIdsForGroup("trees"))
        for _ in range(5):
            fit.grow()
        jobs = [tracker.getJobInfo(j) for j in set(tracker.getJobIdsForGroup("trees")) - before]
        model = fit.model()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    # One job of one stage for each level.
    assert len(jobs) <= 5 * 4 and all(len(j.stageIds) == 1 for j in jobs)
    expected = GBTClassifier(labelCol="label", maxIter=6, **params).fit(rows)
    p = lambda m, name: m.transform(rows).select("id", vector_to_array("probability")[1].alias(name))
    assert p(model, "p").join(p(expected, "q"), "id").filter("abs(p - q) < 1e-9").count() == 3000


def test_trees_of_one_task_equal_those_of_many(spark, monkeypatch):
    value = lambda salt: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(50)) / 10.0
    rows = spark.range(0, 2000, 1, 3).select("id", *[value(c).alias(c) for c in "ab"])
    rows = rows.withColumn("label", (F.col("a") + value("noise") > 5).cast("int")).withColumn("held", F.col("id") % 5 == 0)
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(rows).cache()
    params, found = {"maxDepth": 3, "subsamplingRate": 0.7, "seed": 1}, []
    tracker = spark.sparkContext.statusTracker()
    for most in (2000, 1999):
        monkeypatch.setattr(boosting, "ONE_TASK_ROWS", most)
        with BoostingFit(rows, "features", "label", params, "held") as fit:
            spark.sparkContext.setJobGroup(f"at most {most}", "")
            losses = fit.grow(4) + fit.grow(2)
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
            found.append((losses, np.concatenate([t.value for t in fit.trees]), len(tracker.getJobIdsForGroup(f"at most {most}"))))
    (one, one_values, one_jobs), (many, many_values, many_jobs) = found
    assert len(one) == 6 and one[-1] < one[0]
    assert np.allclose(one, many, atol=1e-12) and np.allclose(one_values, many_values, atol=1e-12)
    # All trees of a call are one job where one task has all rows.
    assert one_jobs == 2 < many_jobs


def test_stacker_fits_all_rounds(spark):
    """Opinions that say nothing about the label improve no round, and still none is left out."""
    noise = lambda salt: F.abs(F.xxhash64("hadm_id", F.lit(salt))) % 1000 / 1000.0
    stacked = spark.range(400).withColumnRenamed("id", "hadm_id").select(
        "hadm_id", (noise("label") < 0.3).cast("int").alias("readmitted_30d"),
        *[noise(c).alias(c) for c in (*OPINIONS, *CONTEXT_COLUMNS)])
    assert fit_stacker(stacked, params={"maxIter": 12}).stages[-1].getNumTrees == 12


def planted_rows(spark, n: int = 2000):
    """Made-up stays for the test: four hashed bits, each set in about a
    tenth of rows, raise creatinine, add warfarin, add a heart-failure code
    or add a hospice note; the label is their OR."""
    base = spark.range(n).select(F.col("id").alias("hadm_id"))
    bit = lambda salt: (F.abs(F.xxhash64("hadm_id", F.lit(salt))) % 10 == 0)
    rows = base.select(
        "hadm_id", (F.col("hadm_id") % 500).alias("subject_id"),
        bit("creat").alias("b1"), bit("drug").alias("b2"), bit("code").alias("b3"), bit("note").alias("b4"),
        (F.abs(F.xxhash64("hadm_id", F.lit("noise"))) % 1000 / 1000.0).alias("u"))
    rows = rows.select(
        "hadm_id", "subject_id",
        F.timestamp_seconds(F.col("hadm_id") * 3600).cast("timestamp_ntz").alias("admittime"),
        (F.col("b1") | F.col("b2") | F.col("b3") | F.col("b4")).cast("int").alias("readmitted_30d"),
        F.when(F.col("b1"), 3.0 + F.col("u")).otherwise(1.0 + F.col("u")).alias("creat_last"),
        F.col("u").alias("hr_mean"),
        F.concat(F.lit("heparin insulin"), F.when(F.col("b2"), F.lit(" warfarin")).otherwise(F.lit(""))).alias("med_list_text"),
        F.concat(F.lit("I10 E119"), F.when(F.col("b3"), F.lit(" I509")).otherwise(F.lit(""))).alias("diagnosis_list_text"),
        F.concat(F.lit("[RISK_SCORE: 0] stable at discharge"),
                 F.when(F.col("b4"), F.lit(" refer to hospice")).otherwise(F.lit(""))).alias("tagged_text"),
        F.col("b4").cast("int").alias("risk_score"),
        *[(F.col("u") * (i + 1)).alias(c) for i, c in enumerate(CONTEXT_COLUMNS)],
    )
    rows = rows.withColumn("split", F.when(F.col("hadm_id") >= n * 0.8, "test").otherwise("train"))
    return HashedText(inputCol="tagged_text", outputCol="embedding").transform(rows).cache()


def test_ensemble_learns_planted_signal_and_resumes(spark):
    rows = planted_rows(spark)
    folder = tempfile.mkdtemp(prefix="wardstat-ensemble-")
    quick = {"maxIter": 10}
    ens = ReadmissionEnsemble(spark, folder, ["creat_last", "hr_mean"], "diagnosis_list_text",
                              lab_params=quick, stacker_params=quick).fit(rows)
    assert set(ens.status.values()) == {"fitted"}
    test = rows.where(F.col("split") == "test")
    opinions = ens.opinions(test).cache()
    # Each base model sees one of four OR-ed signals: about 29% of positives
    # carry it, so its best ROC area is near 0.5 + 0.29 / 2 = 0.64.
    for op in ("op_lab", "op_note", "op_pharm", "op_hist"):
        assert opinions.where((F.col(op) < 0) | (F.col(op) > 1)).count() == 0
        assert ev.roc_auc(opinions, "readmitted_30d", op).first().auc > 0.55, op
    scored = ens.score(test).cache()
    auc = ev.roc_auc(scored, "readmitted_30d", "probability").first().auc
    assert auc > 0.8
    assert scored.where((F.col("probability") > ens.threshold) != (F.col("prediction") == 1)).count() == 0

    again = ReadmissionEnsemble(spark, folder, ["creat_last", "hr_mean"], "diagnosis_list_text",
                                lab_params=quick, stacker_params=quick).fit(rows)
    assert set(again.status.values()) == {"loaded"}
    assert again.threshold == ens.threshold
    same = again.score(test).select("hadm_id", F.col("probability").alias("p2")).join(scored, "hadm_id")
    assert same.where(F.abs(F.col("p2") - F.col("probability")) > 1e-12).count() == 0

    # One model alone finds what the whole ensemble saved.
    alone = ReadmissionEnsemble(spark, folder, ["creat_last", "hr_mean"], "diagnosis_list_text")
    alone.fit_only("pharm", rows.drop("embedding", "tagged_text"))
    assert alone.status == {"pharm": "loaded"}

    # New stays have neither a label nor a split, and scoring needs no training rows.
    loaded = ReadmissionEnsemble(spark, folder, ["creat_last", "hr_mean"], "diagnosis_list_text").load()
    fresh = loaded.score(test.drop("readmitted_30d", "split")).select("hadm_id", F.col("probability").alias("p2"))
    assert fresh.join(scored, "hadm_id").where(F.abs(F.col("p2") - F.col("probability")) <= 1e-12).count() == scored.count()

    # One changed lab value is enough to fit again.
    changed = rows.withColumn("creat_last", F.when(F.col("hadm_id") == 5, 9.0).otherwise(F.col("creat_last")))
    train = F.col("split") == "train"
    assert data_digest(changed.where(train)) != data_digest(rows.where(train)) == data_digest(rows.where(train))

    shutil.rmtree(os.path.join(folder, "pharm"))
    resumed = ReadmissionEnsemble(spark, folder, ["creat_last", "hr_mean"], "diagnosis_list_text",
                                  lab_params=quick, stacker_params=quick).fit(rows)
    assert resumed.status["pharm"] == "fitted"
    assert [resumed.status[k] for k in ("lab", "note", "hist", "stacker")] == ["loaded"] * 4
    shutil.rmtree(folder)


def test_hashed_texts(spark):
    texts = ["fall risk", "Fall  RISK!", "risk fall", "", None]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    got = {r.id: r.e.toArray() for r in HashedText(inputCol="t", outputCol="e").transform(df).collect()}
    assert np.array_equal(got[0], got[1]) and not np.array_equal(got[0], got[2])
    assert np.isclose(np.linalg.norm(got[0]), 1) and not got[3].any() and not got[4].any()


def test_one_model_reads_only_its_tables(spark, data_dir, tmp_path):
    tables = ("admissions", "patients", "services", "prescriptions", "diagnoses_icd", "procedures_icd")
    for name in tables:
        os.symlink(os.path.join(data_dir, "sf0.001", f"{name}.parquet"), tmp_path / f"{name}.parquet")
    coefficients = training.drug_model_coefficients(spark, str(tmp_path)).collect()
    assert coefficients[-1].feature == "intercept"
    folder = training.ensemble_folder(spark, str(tmp_path))
    assert sorted(os.listdir(folder)) == ["pharm", "pharm.manifest"]


def test_training_partitions_follow_row_count(spark):
    from wardstat.plans.training import sized_for_fits
    rows = spark.range(1000).repartition(8)
    assert sized_for_fits(rows, 1000, rows_per_task=200_000).rdd.getNumPartitions() == 1
    assert sized_for_fits(rows, 1000, rows_per_task=300).rdd.getNumPartitions() == 4
    # Never more partitions than the rows already have: no shuffle is added.
    assert sized_for_fits(rows, 1000, rows_per_task=10).rdd.getNumPartitions() == 8
    assert sized_for_fits(rows, 1000, rows_per_task=300).count() == 1000


def test_a_task_of_a_fit_holds_a_bounded_number_of_rows(spark):
    rows = spark.range(0, 400_000, 1, 16)
    assert training.sized_for_fits(rows, 400_000).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).max() <= 50_000
