"""Training from an exported feature file alone, without the nine extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType, TimestampNTZType

from wardstat.config import LABEL, MISSING_TEXT
from wardstat.plans.text import TEXT_COLUMNS
from wardstat.plans.training import (
    ReadmissionEnsemble, history_column, holdout_quality, lab_feature_columns, model_rows, ordered_split)
from wardstat.session import checkpoint_dir
from wardstat.sources.schemas import ADMISSIONS, PATIENTS
from wardstat.sources.sinks import read_export
from wardstat.sources.tables import cast_by_name

#: Names under which exports carry the procedure text; the first present one is read.
PROCEDURE_COLUMNS = ("procedure_list_text", "proc_list_text")
_TYPES = {
    **{f.name: f.dataType for f in (*PATIENTS.fields, *ADMISSIONS.fields)},
    **dict.fromkeys([*TEXT_COLUMNS, "full_history_text", "curr_service"], StringType()),
    LABEL: IntegerType(), "next_admittime": TimestampNTZType(),
}


def read_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """An exported feature table with typed columns. A column that is not known by
    name is numeric if all its values are numbers. Missing texts get the placeholder."""
    raw = read_export(spark, path)
    procedures = next((c for c in PROCEDURE_COLUMNS if c in raw.columns), None)
    if procedures is None:
        raise ValueError(f"{path} has none of the columns {', '.join(PROCEDURE_COLUMNS)}")
    raw = raw.withColumnRenamed(procedures, PROCEDURE_COLUMNS[0])
    unknown = [c for c in raw.columns if c not in _TYPES]
    value = lambda c: F.nullif(F.col(f"`{c}`"), F.lit(""))
    other = raw.agg(F.count(F.lit(1)), *(F.count_if(value(c).isNotNull() & value(c).try_cast("double").isNull())
                                         for c in unknown)).first()
    types = {**_TYPES, **{c: StringType() if words else DoubleType() for c, words in zip(unknown, other[1:], strict=True)}}
    table = cast_by_name(raw, StructType([StructField(c, types[c]) for c in raw.columns]), null_tokens=())
    texts = [c for c in (*TEXT_COLUMNS, "full_history_text") if c in table.columns]
    return table.withColumns({c: F.coalesce(F.col(c), F.lit(MISSING_TEXT)) for c in texts})


def train_from_feature_file(spark: SparkSession, path: str, folder: str, **ensemble: dict) -> DataFrame:
    """Train an ensemble on the labelled rows of a feature file, save it in
    ``folder`` and measure it on the hold-out rows.

    Rows without a label are dropped before anything is fitted. Returns one row:
    ``rows_read, rows_unlabelled, n_train, n_test`` and the hold-out ``roc_auc, recall,
    precision, f1``. Further arguments go to :class:`ReadmissionEnsemble`.
    """
    table = read_feature_file(spark, path)
    labs, hist = lab_feature_columns(table), history_column(table)
    checkpoint_dir(spark)
    read = model_rows(table, labs, hist).checkpoint(eager=True)
    known = read.filter(F.col(LABEL).isNotNull())
    rows = known.join(ordered_split(known), "hadm_id").checkpoint(eager=True)
    n = {r["split"]: r["count"] for r in rows.groupBy("split").count().collect()}
    ens = ReadmissionEnsemble(spark, folder, labs, hist, **ensemble).fit(rows)
    read_rows, quality = read.count(), holdout_quality(ens, rows)
    return spark.createDataFrame(
        [(read_rows, read_rows - sum(n.values()), n.get("train", 0), n.get("test", 0),
          *(quality[c] for c in ("roc_auc", "recall", "precision", "f1")))],
        "rows_read bigint, rows_unlabelled bigint, n_train bigint, n_test bigint, "
        "roc_auc double, recall double, precision double, f1 double")
