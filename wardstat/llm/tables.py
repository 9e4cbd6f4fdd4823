"""Reading input tables and writing intermediate ones for the text jobs."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardstat.session import shared_dir, ship_package

BATCH_BYTES_CONF, DEFAULT_BATCH_BYTES, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "67108864b", "8m"

_WRITTEN: list[tuple[SparkSession, str]] = []
_RELEASED: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("tables to release", default=None)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (one file or a folder of part files)."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def prepare_workers(spark: SparkSession) -> None:
    """Let Python workers import this package, and give them whole texts in
    small batches: a worker keeps the memory of the largest batch it has seen.
    A batch size that the session sets itself stays."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONF, DEFAULT_BATCH_BYTES) == DEFAULT_BATCH_BYTES:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def written(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps then neither recompute it nor depend on the executors that
    made it. The files go when the application ends, or with :func:`result_of`.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/wardstat-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _WRITTEN.append((spark, path))
    if (released := _RELEASED.get()) is not None:
        released.append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


def result_of(step: Callable[[], DataFrame]) -> DataFrame:
    """The written result of ``step``, without the tables that it wrote on its way."""
    token = _RELEASED.set([])
    try:
        df = step()
        passed = list(_RELEASED.get())
        result = written(df)
    finally:
        _RELEASED.reset(token)
    _remove(passed)
    return result


def _remove(tables: list[tuple[SparkSession, str]]) -> None:
    for spark, path in tables:
        context = spark.sparkContext
        if context._jsc is None:
            continue
        target = context._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(context._jsc.hadoopConfiguration()).delete(target, True)


@atexit.register
def _remove_written() -> None:
    _remove(_WRITTEN)
