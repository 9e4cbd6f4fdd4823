"""Feature-table jobs: the labelled per-stay table from all nine sources,
its profiles (coverage, missing values, medians), context features and the
CSV export.

Plan shape: every block is aggregated to one row per stay before it is
joined, so the joins are one-to-one on hadm_id and AQE can broadcast the
small ones from measured sizes. The joined table is written once, and the
medians and the imputed output both read what they need of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardstat.config import (
    CONTEXT_COLUMNS,
    LAB_CONCEPTS,
    MISSING_TEXT,
    NOT_IMPUTED,
    VITAL_CONCEPTS,
)
from wardstat.functions.columns import contains_flag, count_items, interaction
from wardstat.operators import lists, notes, profile
from wardstat.operators import measurements as meas
from wardstat.operators.cohort import episode_order, latest_service
from wardstat.operators.transformers import MedianImputer, MedianImputerModel
from wardstat.plans.cohort import COHORT_COLUMNS, cohort_frame, cohort_summary
from wardstat.plans.common import output_path, sources
from wardstat.plans.measurements import filter_yield
from wardstat.plans.text import TEXT_COLUMNS, fill_texts
from wardstat.session import checkpoint_dir
from wardstat.sources.sinks import export_csv, read_export, write_table
from wardstat.sources.tables import cast_by_name

VITAL_COLUMNS = tuple(meas.wide_columns(VITAL_CONCEPTS))
LAB_COLUMNS = tuple(meas.wide_columns(LAB_CONCEPTS))
MEASUREMENT_COLUMNS = VITAL_COLUMNS + LAB_COLUMNS


def feature_blocks(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Per-stay results of the side tables, in join order."""
    src = sources(spark, base_dir)
    return {
        "medications": lists.medication_lists(src.prescriptions),
        "diagnoses": lists.diagnosis_lists(src.diagnoses_icd),
        "procedures": lists.procedure_lists(src.procedures_icd),
        "notes": notes.latest_note(src.noteevents),
        "vitals": meas.pivot_stats(meas.series_stats(src.chartevents, VITAL_CONCEPTS), VITAL_CONCEPTS)
        .select("hadm_id", *VITAL_COLUMNS),
        "labs": meas.pivot_stats(meas.series_stats(src.labevents, LAB_CONCEPTS), LAB_CONCEPTS)
        .select("hadm_id", *LAB_COLUMNS),
    }


def join_blocks(cohort: DataFrame, blocks: dict[str, DataFrame]) -> DataFrame:
    """Left-join each per-stay block on hadm_id, in order."""
    out = cohort
    for block in blocks.values():
        out = out.join(block, "hadm_id", "left")
    return out


def feature_base(spark: SparkSession, base_dir: str, extra_columns=()) -> DataFrame:
    """Cohort joined with all blocks, before any filling."""
    return join_blocks(cohort_frame(spark, base_dir, extra_columns), feature_blocks(spark, base_dir))


def unfilled_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature column of every cohort stay before medians fill the numeric
    ones; missing texts have the placeholder. All admission columns pass through."""
    return _feature_order(feature_base(spark, base_dir, None))


def _feature_order(base: DataFrame) -> DataFrame:
    """The joined blocks with missing texts filled, in the order of the feature table."""
    filled = base.withColumns({c: F.coalesce(F.col(c), F.lit(MISSING_TEXT)) for c in TEXT_COLUMNS})
    ordered = [c for c in base.columns if c not in TEXT_COLUMNS + MEASUREMENT_COLUMNS]
    return filled.select("subject_id", *[c for c in ordered if c != "subject_id"], *TEXT_COLUMNS, *MEASUREMENT_COLUMNS)


def fit_imputer(features: DataFrame) -> MedianImputerModel:
    """Medians of all numeric feature columns but identifiers, label, flag and
    visit count."""
    return MedianImputer(inputCols=profile.numeric_columns(features, NOT_IMPUTED)).fit(features)


def build_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract the labelled feature table, write it as Parquet (replacing earlier
    output) and return the written table. The joined columns are written first, so
    that the passes for the medians read only the numeric ones; the medians are
    saved beside the table (see :func:`feature_imputer`)."""
    return _write_features(spark, base_dir, unfilled_features(spark, base_dir))


def _write_features(spark: SparkSession, base_dir: str, unfilled: DataFrame) -> DataFrame:
    joined, path = output_path(spark, base_dir, "features_joined"), output_path(spark, base_dir, "features")
    write_table(unfilled, joined)
    features = spark.read.parquet(joined)
    imputer = fit_imputer(features)
    imputer.write().overwrite().save(output_path(spark, base_dir, "features_medians"))
    write_table(imputer.transform(features), path)
    return spark.read.parquet(path)


def extraction_run_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the feature table and report what that run read, kept, matched, filled
    and wrote, as rows ``(stage, name, rows)``; the report is written as a table too.

    Matches and missing values are observed while the joined rows are written. Spark
    counts each finished write task once, so they stay right when an executor is lost.
    A count inside the scans would include repeated tasks; rows read and kept
    therefore come from the one column that each filter tests.
    """
    blocks = {"services": latest_service(sources(spark, base_dir).services).select("hadm_id"),
              **feature_blocks(spark, base_dir)}
    names = {"medications": "prescriptions"}
    marks = {names.get(b, b): f"_in_{b}" for b in blocks}
    cohort = cohort_frame(spark, base_dir, None)
    base = join_blocks(cohort, {b: rows.withColumn(f"_in_{b}", F.lit(1)) for b, rows in blocks.items()})
    fillable = [*TEXT_COLUMNS, *profile.numeric_columns(feature_base(spark, base_dir), NOT_IMPUTED)]
    seen = Observation("joined features")
    observed = base.observe(
        seen, *(F.count(mark).alias(f"matched {name}") for name, mark in marks.items()),
        *(F.count_if(F.col(c).isNull()).alias(f"missing {c}") for c in fillable))
    table = _write_features(spark, base_dir, _feature_order(observed.drop(*marks.values())))
    counts = [(*name.split(" "), n) for name, n in seen.get.items()]
    counts.append(("written", "feature_table", table.count()))

    summary = cohort_summary(spark, base_dir).selectExpr(
        "'cohort' as stage", "stack(4, 'loaded', loaded, 'removed_death', removed_death, 'kept', kept, "
        "'readmitted', readmitted) as (name, rows)")
    scanned = filter_yield(spark, base_dir).selectExpr(
        "stack(2, 'read', source, rows_read, 'filtered', source, rows_kept) as (stage, name, rows)")
    report = spark.createDataFrame(counts, "stage string, name string, rows bigint").unionByName(summary).unionByName(scanned)
    path = output_path(spark, base_dir, "extraction_report")
    write_table(report.coalesce(1), path)
    return spark.read.parquet(path)


def feature_imputer(spark: SparkSession, base_dir: str) -> MedianImputerModel:
    """The medians that filled the feature table of ``base_dir`` when it was
    last built."""
    return MedianImputerModel.load(output_path(spark, base_dir, "features_medians"))


def feature_table_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the feature table as a headed, quoted CSV export ordered by
    patient and admission time, then read it back by header name."""
    table = build_feature_table(spark, base_dir)
    path = output_path(spark, base_dir, "features_csv")
    export_csv(table, path, order_by=episode_order())
    return cast_by_name(read_export(spark, path), table.schema, null_tokens=())


def feature_join_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort stays covered by each feature block."""
    blocks = feature_blocks(spark, base_dir)
    named = {
        "services": latest_service(sources(spark, base_dir).services),
        "prescriptions": blocks["medications"],
        "diagnoses": blocks["diagnoses"],
        "procedures": blocks["procedures"],
        "notes": blocks["notes"],
        "vitals": blocks["vitals"],
        "labs": blocks["labs"],
    }
    return profile.join_coverage(cohort_frame(spark, base_dir).select("hadm_id"), named)


def feature_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per feature column before any filling."""
    base = feature_base(spark, base_dir)
    return profile.null_profile(base, [c for c in base.columns if c != "hadm_id"])


def feature_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median of every imputed numeric feature column. These columns are
    checkpointed first, so the two median passes read them rather than joining
    all blocks again; the texts are never read."""
    checkpoint_dir(spark)
    base = feature_base(spark, base_dir)
    numeric = profile.numeric_columns(base, NOT_IMPUTED)
    return profile.exact_medians(base.select("hadm_id", *numeric).checkpoint(eager=True), numeric)


def approx_feature_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch-based medians within a 1e-4 relative rank error."""
    base = feature_base(spark, base_dir)
    return profile.approx_medians(base, profile.numeric_columns(base, NOT_IMPUTED))


def imputed_lab_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lab features of every cohort stay with nulls replaced by cohort medians."""
    keys = cohort_frame(spark, base_dir).select("hadm_id")
    joined = keys.join(feature_blocks(spark, base_dir)["labs"], "hadm_id", "left")
    checkpoint_dir(spark)
    joined = joined.checkpoint(eager=True)
    medians = profile.medians_map(profile.exact_medians(joined, LAB_COLUMNS))
    return profile.impute(joined, medians).select("hadm_id", *LAB_COLUMNS)


def context_columns(frame: DataFrame, los_median: float | None, keep=()) -> DataFrame:
    """The nine context features from a table holding the cohort columns and
    the three filled code-list texts, plus the columns in ``keep``."""
    return frame.select(
        "hadm_id",
        F.col("anchor_age").cast("double").alias("anchor_age"),
        "gender_M",
        "prior_visits_count",
        F.coalesce(F.col("los_days"), F.lit(los_median).cast("double")).alias("los_days"),
        count_items("med_list_text").alias("n_meds"),
        count_items("diagnosis_list_text").alias("n_diagnoses"),
        count_items("procedure_list_text").alias("n_procs"),
        contains_flag("curr_service", "surg").alias("is_surgery"),
        interaction("anchor_age", count_items("med_list_text")).alias("age_x_meds"),
        *keep,
    )


def context_frame(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    """Context features of every cohort stay, plus the cohort or text columns in ``keep``."""
    cohort = cohort_frame(spark, base_dir).select(*COHORT_COLUMNS)
    checkpoint_dir(spark)
    cohort = cohort.checkpoint(eager=True)
    blocks = feature_blocks(spark, base_dir)
    texts = {"med_list_text": blocks["medications"], "diagnosis_list_text": blocks["diagnoses"],
             "procedure_list_text": blocks["procedures"]}
    filled = fill_texts(cohort, texts)
    los = profile.medians_map(profile.exact_medians(cohort, ["los_days"]))["los_days"]
    return context_columns(filled, los, keep)


def context_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nine context features per cohort stay."""
    return context_frame(spark, base_dir).select("hadm_id", *CONTEXT_COLUMNS)
