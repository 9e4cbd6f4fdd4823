"""Evaluation jobs on a model-free score: the note risk score of each
cohort stay's latest discharge summary as a readmission predictor, and the
correlation of simple per-stay signals with the label."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.config import LAB_CONCEPTS
from wardstat.functions.columns import count_items
from wardstat.functions.text import lexicon_score
from wardstat.operators import evaluation as ev
from wardstat.operators import lists, notes
from wardstat.operators import measurements as meas
from wardstat.operators.cohort import rate_by
from wardstat.plans.cohort import cohort_frame
from wardstat.plans.common import sources
from wardstat.plans.text import fill_texts


def scored_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort stays with their label and risk score (0 without a note)."""
    cohort = cohort_frame(spark, base_dir).select("hadm_id", "readmitted_30d")
    note = notes.latest_note(sources(spark, base_dir).noteevents)
    joined = cohort.join(note, "hadm_id", "left")
    score = F.when(F.col("clinical_text").isNull(), F.lit(0)).otherwise(lexicon_score("clinical_text"))
    return joined.select("hadm_id", "readmitted_30d", score.cast("int").alias("score"))


def risk_score_pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision, recall and F1 of the risk score at every distinct score."""
    return ev.pr_curve(scored_cohort(spark, base_dir))


def risk_score_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-F1 threshold above the precision floor."""
    return ev.choose_threshold(risk_score_pr_curve(spark, base_dir)).select("threshold", "precision", "recall", "f1")


def _predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = scored_cohort(spark, base_dir)
    t = ev.choose_threshold(ev.pr_curve(scored)).first()["threshold"]
    return scored.withColumn("prediction", ev.apply_threshold("score", t))


def risk_score_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thresholded risk score per cohort stay (score > threshold)."""
    return _predictions(spark, base_dir).select("hadm_id", "score", "prediction")


def risk_score_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC area of the risk score."""
    return ev.roc_auc(scored_cohort(spark, base_dir))


def risk_score_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recall, precision and F1 of the thresholded risk score."""
    return ev.binary_metrics(_predictions(spark, base_dir))


def readmission_rate_by_risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readmission rate per risk score value."""
    return rate_by(scored_cohort(spark, base_dir), "score").select(
        "score", "admissions", "readmitted", F.col("rate").cast("double"))


def signal_label_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation with the label of the risk score, drug count,
    last creatinine and prior visit count."""
    src = sources(spark, base_dir)
    cohort = cohort_frame(spark, base_dir)
    scored = scored_cohort(spark, base_dir).select("hadm_id", "score")
    meds = fill_texts(cohort.select("hadm_id"), {"med_list_text": lists.medication_lists(src.prescriptions)})
    labs = meas.pivot_stats(meas.series_stats(src.labevents, LAB_CONCEPTS), LAB_CONCEPTS).select("hadm_id", "creat_last")
    base = (cohort.select("hadm_id", "readmitted_30d", "prior_visits_count")
            .join(scored, "hadm_id", "left")
            .join(meds.select("hadm_id", F.col("med_list_text")), "hadm_id", "left")
            .join(labs, "hadm_id", "left"))
    base = base.select("readmitted_30d", F.col("score").alias("risk_score"), count_items("med_list_text").alias("n_meds"),
                       "creat_last", "prior_visits_count")
    return ev.correlations(base, ["risk_score", "n_meds", "creat_last", "prior_visits_count"])
