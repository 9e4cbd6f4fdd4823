"""Cohort operators: demographics, latest service, episode order, labels.

Episode order is by (subject_id, admittime nulls last, hadm_id). The next
admission and the visit count use one window per patient.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from wardstat.config import HORIZON_DAYS, UNKNOWN_SERVICE
from wardstat.functions.columns import equality_flag, fractional_days, recurrence_label

ADMISSION_CORE: tuple[str, ...] = ("subject_id", "hadm_id", "admittime", "dischtime", "deathtime")


def episode_order(subject: str = "subject_id", start: str = "admittime", key: str = "hadm_id") -> list[Column]:
    """Patient, then admission time with undated stays last, then stay id."""
    return [F.col(subject).asc(), F.col(start).asc_nulls_last(), F.col(key).asc()]


def latest_value(value: str | Column, time: str | Column, tiebreak: str | Column | None = None) -> Column:
    """Aggregate: the non-null ``value`` of the row with the latest ``time``.

    A null time counts as later than any time; remaining ties go to the
    greatest ``tiebreak`` (the value itself by default). Rows whose value is
    null never win.
    """
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(time) if isinstance(time, str) else time
    tb = v if tiebreak is None else (F.col(tiebreak) if isinstance(tiebreak, str) else tiebreak)
    ordered = F.when(v.isNotNull(), F.struct(t.isNull().alias("u"), t.alias("t"), tb.alias("b"), v.alias("v")))
    return F.max(ordered).getField("v")


def earliest_value(value: str | Column, time: str | Column) -> Column:
    """Aggregate: the non-null ``value`` of the row with the earliest time (a
    null time counts as latest); remaining ties go to the smallest value."""
    v = F.col(value) if isinstance(value, str) else value
    t = F.col(time) if isinstance(time, str) else time
    ordered = F.when(v.isNotNull(), F.struct(t.isNull().alias("u"), t.alias("t"), v.alias("v")))
    return F.min(ordered).getField("v")


def join_demographics(admissions: DataFrame, patients: DataFrame,
                      columns: Sequence[str] = ("anchor_age", "gender")) -> DataFrame:
    """Inner join on subject_id: admissions of unknown patients drop out."""
    return admissions.join(patients.select("subject_id", *columns), "subject_id", "inner")


def latest_service(services: DataFrame, key: str = "hadm_id", time: str = "transfertime",
                   value: str = "curr_service") -> DataFrame:
    """Last known service per stay from the transfer log (one row per stay
    with any non-null service)."""
    return (
        services.where(F.col(key).isNotNull() & F.col(value).isNotNull())
        .groupBy(key)
        .agg(latest_value(value, time).alias(value))
    )


def admission_service(admissions: DataFrame, latest: DataFrame, key: str = "hadm_id",
                      value: str = "curr_service", default: str = UNKNOWN_SERVICE) -> DataFrame:
    """Left-join the latest service; stays without one get ``default``."""
    return admissions.join(latest, key, "left").withColumn(value, F.coalesce(F.col(value), F.lit(default)))


def _patient_order(subject: str, start: str, key: str) -> WindowSpec:
    """One person's stays in episode order: few rows, and a window spills."""
    return Window.partitionBy(subject).orderBy(*episode_order(subject, start, key)[1:])


def next_episode(admissions: DataFrame, subject: str = "subject_id", start: str = "admittime",
                 key: str = "hadm_id") -> DataFrame:
    """Add ``next_admittime``: start of the patient's following stay in
    episode order, whatever that stay's outcome. A stay without a patient has
    none."""
    following = F.lead(start).over(_patient_order(subject, start, key))
    return admissions.withColumn("next_admittime", F.when(F.col(subject).isNotNull(), following))


def prior_episodes(admissions: DataFrame, subject: str = "subject_id", start: str = "admittime",
                   key: str = "hadm_id", name: str = "prior_visits_count") -> DataFrame:
    """Add the zero-based position of each stay among its patient's stays in
    this table, in episode order; 0 for a stay without a patient."""
    earlier = F.row_number().over(_patient_order(subject, start, key)) - 1
    return admissions.withColumn(name, F.when(F.col(subject).isNotNull(), earlier).otherwise(0).cast("bigint"))


def readmission_labels(admissions: DataFrame, horizon: float = HORIZON_DAYS) -> DataFrame:
    """Add ``next_admittime``, the signed gap ``days_to_next`` from discharge
    to the next admission, and the 0/1 ``readmitted_30d`` label."""
    return next_episode(admissions).withColumns({
        "days_to_next": fractional_days("dischtime", "next_admittime"),
    }).withColumn("readmitted_30d", recurrence_label("days_to_next", horizon))


def stays_in_past_year(admissions: DataFrame, name: str = "admissions_past_year") -> DataFrame:
    """Add the number of the patient's other stays that began before this one,
    at most 365 days of 24 hours earlier; 0 without a patient or a time."""
    earlier = F.expr("""count(admittime) over (partition by subject_id order by admittime range between
        interval '365 00:00:00.000000' day to second preceding and interval '0 00:00:00.000001' day to second preceding)""")
    known = F.col("subject_id").isNotNull() & F.col("admittime").isNotNull()
    return admissions.withColumn(name, F.when(known, earlier).otherwise(0).cast("bigint"))


def care_episodes(admissions: DataFrame, horizon: float = HORIZON_DAYS) -> DataFrame:
    """Stays of a patient that share any moment, directly or through others,
    joined into one episode each, with the gap to the patient's next episode.

    A stay without a discharge, or discharged before it began, ends when it
    begins. Stays without a patient or a time are episodes of their own.
    """
    patient = ["subject_id", "_stay"]
    in_order = Window.partitionBy(*patient).orderBy(F.col("admittime").asc_nulls_last(), "hadm_id")
    stays = admissions.select("subject_id", "hadm_id", "admittime",
                              F.when(F.col("subject_id").isNull(), F.col("hadm_id")).alias("_stay"),
                              F.when(F.col("admittime").isNotNull(), F.greatest("admittime", "dischtime")).alias("_end"))
    reach = F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stays = stays.withColumn("_joins", F.coalesce(F.col("admittime") <= reach, F.lit(False)).cast("int"))
    stays = stays.withColumn("_episode", F.sum(1 - F.col("_joins")).over(in_order))
    episodes = stays.groupBy(*patient, "_episode").agg(
        F.min(F.struct("admittime", "hadm_id"))["hadm_id"].alias("first_hadm_id"),
        F.min("admittime").alias("episode_start"), F.max("_end").alias("episode_end"),
        F.count(F.lit(1)).alias("stays"))
    following = F.lead("episode_start").over(Window.partitionBy(*patient).orderBy("_episode"))
    return episodes.withColumn("days_to_next", fractional_days("episode_end", following)).select(
        "subject_id", "first_hadm_id", "episode_start", "episode_end", "stays", "days_to_next",
        recurrence_label("days_to_next", horizon).alias("returned_30d"))


def surviving(admissions: DataFrame) -> DataFrame:
    """Stays that did not end in death (null deathtime)."""
    return admissions.where(F.col("deathtime").isNull())


def length_of_stay(admissions: DataFrame) -> DataFrame:
    """Add ``los_days``, admission to discharge in fractional days."""
    return admissions.withColumn("los_days", fractional_days("admittime", "dischtime"))


def build_cohort(admissions: DataFrame, patients: DataFrame, services: DataFrame,
                 extra_columns: Sequence[str] | None = None, horizon: float = HORIZON_DAYS) -> DataFrame:
    """One labelled row per surviving admission.

    Joins demographics, takes the latest service (or UNKNOWN), labels each
    stay by the gap to the next one (deaths included), drops deaths, then
    numbers the patient's remaining stays and adds stay length and a gender
    flag. ``extra_columns`` are admission columns passed through after the
    five core ones; ``None`` passes all of them.
    """
    if extra_columns is None:
        extra_columns = [c for c in admissions.columns if c not in ADMISSION_CORE]
    loaded = join_demographics(admissions.select(*ADMISSION_CORE, *extra_columns), patients)
    labelled = readmission_labels(admission_service(loaded, latest_service(services)), horizon)
    kept = prior_episodes(surviving(labelled))
    kept = length_of_stay(kept).withColumn("gender_M", equality_flag("gender", "M"))
    return kept.select(
        *ADMISSION_CORE, *extra_columns, "anchor_age", "gender", "curr_service", "next_admittime",
        "days_to_next", "readmitted_30d", "prior_visits_count", "los_days", "gender_M",
    )


def cohort_summary(admissions: DataFrame, patients: DataFrame, horizon: float = HORIZON_DAYS) -> DataFrame:
    """One row: stays loaded (with a known patient), removed for death, kept,
    and kept stays readmitted within the horizon, with their percentage."""
    loaded = readmission_labels(join_demographics(admissions.select(*ADMISSION_CORE), patients, ()), horizon)
    died = F.col("deathtime").isNotNull()
    row = loaded.agg(
        F.count(F.lit(1)).alias("loaded"),
        F.count_if(died).alias("removed_death"),
        F.count_if(~died).alias("kept"),
        F.count_if(~died & (F.col("readmitted_30d") == 1)).alias("readmitted"),
    )
    return row.withColumn("readmitted_pct", F.try_divide(F.col("readmitted") * 100.0, F.col("kept")))


def rate_by(cohort: DataFrame, group: str | Column, label: str = "readmitted_30d") -> DataFrame:
    """Stays, readmissions and readmission rate per group value."""
    return cohort.groupBy(group).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.col(label) == 1).alias("readmitted"),
    ).withColumn("rate", F.col("readmitted") / F.col("admissions"))
