"""Readers for the raw extracts: Parquet or headed CSV, typed by name,
with optional sources that may be absent."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wardstat.sources.schemas import REQUIRED, SCHEMAS

# Text that pandas' CSV reader treats as a missing value by default.
CSV_NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _is_missing_path(error: AnalysisException) -> bool:
    condition = error.getCondition() if hasattr(error, "getCondition") else error.getErrorClass()
    return condition == "PATH_NOT_FOUND"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """A typed table with no rows, standing in for an absent source."""
    return spark.createDataFrame([], schema)


def read_parquet(spark: SparkSession, paths: str | Sequence[str], schema: StructType) -> DataFrame:
    """Read one or more Parquet paths with a declared schema (several paths
    are one table delivered in shards)."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.schema(schema).parquet(*paths)


def cast_by_name(raw: DataFrame, schema: StructType, null_tokens: Iterable[str] = CSV_NULL_TOKENS) -> DataFrame:
    """Turn an all-text table into the declared types, matching columns by
    header name, never by position. Null tokens become null; text that does
    not parse becomes null."""
    tokens = list(null_tokens)
    present = set(raw.columns)
    out = []
    for field in schema.fields:
        if field.name not in present:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{field.name}`")
        if tokens:
            c = F.when(~c.isin(tokens), c)
        if not isinstance(field.dataType, StringType):
            c = c.try_cast(field.dataType)
        out.append(c.alias(field.name))
    return raw.select(*out)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType,
    multiline: bool = False,
    null_tokens: Iterable[str] = CSV_NULL_TOKENS,
) -> DataFrame:
    """Read headed CSV as text, then cast by name.

    ``multiline`` lets quoted fields span lines (note exports); such files
    cannot be split across tasks, so convert them to Parquet once.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multiline)
        .option("escape", '"')
        .option("inferSchema", False)
        .csv(paths)
    )
    return cast_by_name(raw, schema, null_tokens)


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_source(
    spark: SparkSession,
    base_dir: str,
    name: str,
    fmt: str = "parquet",
    optional: bool | None = None,
) -> DataFrame:
    """Read a named extract from ``base_dir`` with its declared schema.

    An optional source whose path does not exist reads as an empty typed
    table, so downstream joins keep their shape. Other errors propagate.
    """
    schema = SCHEMAS[name]
    if optional is None:
        optional = name not in REQUIRED
    path = table_path(base_dir, name, fmt)
    try:
        if fmt == "parquet":
            return read_parquet(spark, path, schema)
        if fmt == "csv":
            return read_csv(spark, path, schema, multiline=(name == "noteevents"))
        raise ValueError(f"unsupported format {fmt!r}")
    except AnalysisException as error:
        if optional and _is_missing_path(error):
            return empty_table(spark, schema)
        raise


def union_shards(tables: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of shards of one table, matching columns by name."""
    if not tables:
        raise ValueError("no shards to union")
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t, allowMissingColumns=True)
    return out


class Sources:
    """Lazy access to the nine extracts under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str, fmt: str = "parquet"):
        self.spark = spark
        self.base_dir = base_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.base_dir, name, self.fmt)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self[name]
        raise AttributeError(name)
