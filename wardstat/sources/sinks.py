"""Writers: typed tables in Parquet and a headed, quoted CSV export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a typed table as Parquet, replacing earlier output."""
    df.write.mode(mode).parquet(path)


#: How the export writes a null; :func:`read_export` reads it back.
NULL_MARK = "\\N"


def export_csv(
    df: DataFrame,
    path: str,
    order_by: Sequence[str | Column] = (),
    single_file: bool = False,
) -> None:
    """Write a headed CSV export, every field quoted, replacing earlier output.
    Nulls are written as ``NULL_MARK``, so an empty text stays an empty text.

    With ``order_by`` the export is globally sorted: Spark range-partitions
    the rows, so the part files read in name order give the sorted table.
    ``single_file`` funnels the rows through one task and is meant for small
    exports only.
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quoteAll", True)
        .option("nullValue", NULL_MARK)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("escape", '"')
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """A CSV export as texts, with the nulls, empty texts, line breaks and quotes
    that were written."""
    return spark.read.csv(path, header=True, multiLine=True, escape='"', nullValue=NULL_MARK, emptyValue="")
