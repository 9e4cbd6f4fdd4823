"""Study reports: episodes of care, the bedside risk score, the comparison of
readmitted stays with the others, and the audit of links between extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.functions.columns import coerce_key, count_items
from wardstat.operators import cohort as ops
from wardstat.operators import links, lists, profile
from wardstat.operators import measurements as meas
from wardstat.plans.cohort import cohort_frame
from wardstat.plans.common import output_path, sources
from wardstat.plans.text import fill_texts
from wardstat.sources.sinks import write_table

RISK_SCORE_LABS = {"haemoglobin": (51222,), "sodium": (50983,)}


def care_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous episodes of care, with the return within 30 days of each."""
    return ops.care_episodes(sources(spark, base_dir).admissions)


def hospital_risk_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The seven-item bedside readmission score of every cohort stay, against
    which a learned model has to prove itself."""
    src = sources(spark, base_dir)
    stays = ops.build_cohort(ops.stays_in_past_year(src.admissions), src.patients, src.services,
                             extra_columns=("admission_type", "admissions_past_year"))
    labs = meas.pivot_stats(meas.series_stats(src.labevents, RISK_SCORE_LABS), RISK_SCORE_LABS)
    treated = src.procedures_icd.select("hadm_id").distinct().withColumn("treated", F.lit(True))
    rows = (stays.join(labs.select("hadm_id", "haemoglobin_last", "sodium_last"), "hadm_id", "left")
            .join(treated, "hadm_id", "left"))
    points = lambda condition, n: F.when(condition, n).otherwise(0)
    earlier = F.col("admissions_past_year")
    score = (
        points(F.col("haemoglobin_last") < 12, 1) + points(F.col("sodium_last") < 135, 1)
        + points(F.upper("curr_service") == "OMED", 2) + points(F.col("treated"), 1)
        + points(F.upper("admission_type").rlike("EMER|URGENT"), 1) + points(F.col("los_days") >= 5, 2)
        + F.when(earlier > 5, 5).when(earlier >= 2, 2).otherwise(0))
    risk = F.when(F.col("score") >= 7, "high").when(F.col("score") >= 5, "intermediate").otherwise("low")
    return rows.select("hadm_id", "admissions_past_year", score.cast("int").alias("score")).withColumn("risk", risk)


def cohort_characteristics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Characteristics of readmitted stays beside those of the others, with
    standardised mean differences: the opening table of a study report."""
    src = sources(spark, base_dir)
    stays = fill_texts(cohort_frame(spark, base_dir, ("admission_type", "insurance", "race")), {
        "med_list_text": lists.medication_lists(src.prescriptions),
        "diagnosis_list_text": lists.diagnosis_lists(src.diagnoses_icd)})
    stays = stays.withColumns({"n_meds": count_items("med_list_text"), "n_diagnoses": count_items("diagnosis_list_text")})
    table = profile.compare_groups(
        stays, "readmitted_30d", ("anchor_age", "prior_visits_count", "los_days", "n_meds", "n_diagnoses"),
        ("gender", "admission_type", "insurance", "race", "curr_service"))
    return table.withColumnsRenamed({"n_1": "n_readmitted", "n_0": "n_other", "mean_1": "mean_readmitted",
                                     "mean_0": "mean_other"})


def extract_link_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event table, how many rows fail to match a known stay, its patient or
    its time. The rows of unknown stays and other patients are written to the
    output table ``unlinked_rows``, with their source and the reason."""
    src = sources(spark, base_dir)
    note_time = F.col("charttime").try_cast("timestamp_ntz")
    events = {
        "services": (src.services, F.col("hadm_id"), F.col("transfertime")),
        "chartevents": (src.chartevents, F.col("hadm_id"), F.col("charttime")),
        "labevents": (src.labevents, F.col("hadm_id"), F.col("charttime")),
        "prescriptions": (src.prescriptions, F.col("hadm_id"), F.col("starttime")),
        "diagnoses_icd": (src.diagnoses_icd, F.col("hadm_id"), None),
        "procedures_icd": (src.procedures_icd, F.col("hadm_id"), None),
        "noteevents": (src.noteevents, coerce_key("hadm_id"), note_time),
    }
    linked = {name: links.link_stays(rows, src.admissions, key, time) for name, (rows, key, time) in events.items()}
    write_table(links.unlinked_rows(linked), output_path(spark, base_dir, "unlinked_rows"))
    timed = {name for name, (_, _, time) in events.items() if time is not None}
    return links.link_counts(linked, timed)
