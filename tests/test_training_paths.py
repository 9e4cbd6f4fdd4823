"""Other ways to train and score: open stays, a feature file, patient folds."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Observation
from pyspark.sql import functions as F

from wardstat.config import LABEL
from wardstat.operators.cohort import episode_order
from wardstat.operators.models import FEATURES, boosting_rounds, fit_boosted
from wardstat.operators.transformers import MedianImputer, MedianImputerModel
from wardstat.plans import training
from wardstat.plans.feature_file import read_feature_file, train_from_feature_file
from wardstat.plans.features import build_feature_table, feature_table_export, unfilled_features
from wardstat.plans.training import ReadmissionEnsemble
from wardstat.session import ship_package
from wardstat.sources.sinks import export_csv

QUICK = {"lab_params": {"maxIter": 3}, "stacker_params": {"maxIter": 3}}


@pytest.fixture(scope="module")
def base(data_dir):
    return os.path.join(data_dir, "sf0.001")


def as_text(df):
    return sorted(map(str, df.collect()))


def test_imputer_fills_with_what_it_learned(spark, tmp_path):
    learned = spark.createDataFrame([(1, 1, None), (2, 4, None), (3, None, None), (4, 6, None)], "hadm_id int, a int, b double")
    MedianImputer(inputCols=["a", "b"]).fit(learned).write().save(f"{tmp_path}/m")
    model = MedianImputerModel.load(f"{tmp_path}/m")
    new = spark.createDataFrame([(9, None, None), (8, 100, 2.0)], learned.schema)
    assert sorted(map(tuple, model.transform(new).collect())) == [(8, 100.0, 2.0), (9, 4.0, None)]


def test_export_reads_back_as_the_table(spark, base):
    back = feature_table_export(spark, base)
    table = build_feature_table(spark, base)
    assert back.schema == table.schema
    assert as_text(back) == as_text(table)
    assert table.filter("discharge_location is null").count() > 0


def test_boosting_rounds_follow_the_validation_loss(spark):
    noise = lambda salt: F.abs(F.xxhash64("hadm_id", F.lit(salt))) % 1000 / 1000.0
    rows = spark.range(600).select(F.col("id").alias("hadm_id"), noise("a").alias("a"), noise("b").alias("b"))
    rows = VectorAssembler(inputCols=["a", "b"], outputCol=FEATURES).transform(rows).cache()
    params = {"maxIter": 24, "stepSize": 0.3, "maxDepth": 3, "seed": 1}
    clear = rows.withColumn(LABEL, (F.col("a") > 0.5).cast("int"))
    random = rows.withColumn(LABEL, (noise("label") > 0.5).cast("int"))
    split = lambda df: (df.filter("hadm_id % 4 > 0"), df.filter("hadm_id % 4 = 0"))
    assert boosting_rounds(*split(clear), LABEL, params, patience=4) == 24
    assert boosting_rounds(*split(random), LABEL, params, patience=4) < 12
    assert boosting_rounds(clear, clear.limit(0), LABEL, params) == 24
    assert fit_boosted(clear, LABEL, {**params, "maxIter": 6}).getNumTrees == 6


def test_open_stays_are_scored_without_fitting(spark, base):
    rows, labs, hist, imputer = training.model_inputs(spark, base)
    folder = training.ensemble_folder(spark, base)
    spark.range(3).observe(Observation(), F.count(F.lit(1))).count()
    ens = ReadmissionEnsemble(spark, folder, labs, hist, **QUICK).fit(rows)
    assert 1 <= ens._read("lab")[1]["trees"] <= 3
    ens.keep_inputs(imputer)
    scored = training.score_open_admissions(spark, base)
    features = unfilled_features(spark, base).cache()
    assert scored.count() == features.filter("next_admittime is null").count() > 0
    known = ens.score(rows).select("hadm_id", F.col("probability").alias("p"), F.col("prediction").alias("y"))
    both = scored.join(known, "hadm_id")
    assert both.count() == scored.count()
    assert both.filter("abs(p - probability) > 1e-12 or y <> prediction").count() == 0
    # One stay alone, with another label, has the same score.
    one = scored.orderBy("hadm_id").first()
    alone = features.filter(F.col("hadm_id") == one.hadm_id).withColumn(LABEL, F.lit(1))
    assert training.score_features(*ReadmissionEnsemble.saved(spark, folder), alone).first() == one
    assert ReadmissionEnsemble.saved(spark, f"{folder}-missing") is None


def test_training_from_a_feature_file(spark, base, tmp_path):
    table = build_feature_table(spark, base)
    label = F.when(F.col("hadm_id") % 10 != 0, F.col(LABEL).cast("string")).otherwise("")
    notes = F.concat("clinical_text", F.lit(' said "a, b"\r\n\n"'))
    file = table.withColumn(LABEL, label).withColumn("clinical_text", notes)
    results = []
    for name in ("procedure_list_text", "proc_list_text"):
        path = f"{tmp_path}/{name}"
        export_csv(file.withColumnRenamed("procedure_list_text", name), path, order_by=episode_order())
        results.append(train_from_feature_file(spark, path, f"{tmp_path}/ensemble-{name}", **QUICK).first())
    assert results[0] == results[1]
    n, missing = table.count(), table.filter("hadm_id % 10 = 0").count()
    assert (results[0].rows_read, results[0].rows_unlabelled) == (n, missing) and missing > 0
    assert results[0].n_test == -(-(n - missing) // 5) and results[0].n_train + results[0].n_test == n - missing
    read = read_feature_file(spark, f"{tmp_path}/proc_list_text")
    assert as_text(read.select("hadm_id", "clinical_text", "los_days")) == as_text(file.select("hadm_id", "clinical_text", "los_days"))
    assert training.lab_feature_columns(read) == training.lab_feature_columns(table)


def test_package_is_added_once_by_concurrent_fits():
    added = []

    class Context:
        applicationId = "concurrent fits"

        def addPyFile(self, path):
            added.append(path)
            time.sleep(0.2)

    session = SimpleNamespace(sparkContext=Context())
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda _: ship_package(session), range(4)))
    assert len(added) == 1
