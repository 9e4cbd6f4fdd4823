"""A saved cohort that takes in late deliveries.

The store keeps what was delivered beside the cohort. A delivery touches the
patients whose stays it brings or changes; only their stays are labelled again, and
the other rows of the cohort are copied as they are. Every update is a version of its
own: readers see the last one that was written to its end, so a stopped update leaves
the cohort as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.cohort import build_cohort
from wardstat.plans.cohort import COHORT_COLUMNS
from wardstat.plans.common import numbered_folders
from wardstat.sources.sinks import write_table

_DONE = "_SUCCESS"


class CohortStore:
    """Versions of the cohort, and of the admissions and services behind it, in
    ``folder``, which all executors must reach."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def version(self) -> int:
        """Number of the last complete version; 0 without one."""
        # The cohort is written last, so its mark stands for the whole version.
        return max(numbered_folders(self.spark, self.folder, "v=", f"cohort/{_DONE}"), default=0)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """``cohort``, ``admissions`` or ``services`` of a version, by default the last."""
        return self.spark.read.parquet(f"{self.folder}/v={version or self.version()}/{table}")

    def _write(self, version: int, **tables: DataFrame) -> None:
        for name, rows in tables.items():
            write_table(rows, f"{self.folder}/v={version}/{name}")

    def create(self, admissions: DataFrame, patients: DataFrame, services: DataFrame) -> DataFrame:
        """Save a first delivery and its cohort as a new version, whatever was
        there before."""
        cohort = build_cohort(admissions, patients, services, extra_columns=()).select(*COHORT_COLUMNS)
        version = self.version() + 1
        self._write(version, admissions=admissions, services=services, cohort=cohort)
        return self.read("cohort", version)

    def take_in(self, admissions: DataFrame, patients: DataFrame, services: DataFrame) -> DataFrame:
        """Update the cohort with late or corrected stays and return it.

        A delivered stay replaces the saved one with its ``hadm_id``; the services
        delivered for a stay replace all that were saved for it. ``patients`` is the
        whole table. The result equals a cohort built from everything delivered so far,
        and the same delivery once more changes nothing.
        """
        now = self.version()
        saved, log, cohort = (self.read(t, now) for t in ("admissions", "services", "cohort"))
        late = admissions.select(*saved.columns).dropDuplicates(["hadm_id"])
        stays = late.select("hadm_id").unionByName(services.select("hadm_id")).distinct()
        # A corrected stay may have belonged to somebody else before.
        touched = saved.join(stays, "hadm_id", "left_semi").select("subject_id").unionByName(
            late.select("subject_id")).distinct()
        all_stays = saved.join(late, "hadm_id", "left_anti").unionByName(late)
        full_log = log.join(services.select("hadm_id").distinct(), "hadm_id", "left_anti").unionByName(
            services.select(*log.columns))
        version = now + 1
        self._write(version, admissions=all_stays, services=full_log)
        theirs = self.read("admissions", version).join(touched, "subject_id", "left_semi")
        their_log = self.read("services", version).join(theirs.select("hadm_id"), "hadm_id", "left_semi")
        again = build_cohort(theirs, patients, their_log, extra_columns=()).select(*COHORT_COLUMNS)
        # Rows of touched patients go, and so does a stay that went to another patient.
        kept = cohort.join(touched, "subject_id", "left_anti")
        self._write(version, cohort=kept.unionByName(again))
        return self.read("cohort", version)


def cohort_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What an update did to each row of the cohort ``after`` it: ``new``,
    ``changed`` in any column, or ``same``, with the label before and now."""
    values = lambda df: F.struct(*(df[c] for c in COHORT_COLUMNS))
    old = before.select("hadm_id", F.col("readmitted_30d").alias("readmitted_before"), values(before).alias("old"))
    change = F.when(F.col("old").isNull(), "new").when(F.col("old").eqNullSafe(F.col("now")), "same").otherwise("changed")
    return after.select("hadm_id", "readmitted_30d", values(after).alias("now")).join(old, "hadm_id", "left").select(
        "hadm_id", change.alias("change"), "readmitted_before", "readmitted_30d")
