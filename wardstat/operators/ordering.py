"""Global order without a single-partition window.

A window with no ``partitionBy`` sends every row to one task. Instead the
rows are range-partitioned on the sort key (Spark samples the boundaries and
splits even a hot leading key, as long as the key ends in a unique column),
sorted within each range, numbered or summed locally, and shifted by the
totals of the earlier ranges. Only one row per range reaches the driver side
of the plan, so the broadcast of offsets is bounded by the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardstat.session import checkpoint_dir

_PART, _ROW, _OFFSET, _FIRST = "_range_part", "_range_row", "_range_offset", "_range_first"


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order: Sequence[str | Column], partitions: int | None) -> DataFrame:
    """Range-partition and sort, tag each row with its range and local index,
    and pin the result with a reliable checkpoint so that every later pass
    sees the same ranges even after an executor is lost."""
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(_partitions(df, partitions), *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn(_PART, F.spark_partition_id()).withColumn(_ROW, F.monotonically_increasing_id())
    return tagged.checkpoint(eager=True)


def _range_offsets(tagged: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Per-range totals turned into the exclusive prefix sums of the earlier
    ranges. One row per range."""
    sizes = tagged.groupBy(_PART).agg(F.min(_ROW).alias(_FIRST), *[v.alias(k) for k, v in totals.items()])
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(
        _PART, _FIRST,
        *[F.coalesce(F.sum(k).over(earlier), F.lit(0)).alias(f"{_OFFSET}_{k}") for k in totals],
    )


def with_position(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position in the global ``order``.

    ``order`` must be a total order (end it with a unique column) for the
    positions to be deterministic.
    """
    tagged = _ranged(df, order, partitions)
    offsets = _range_offsets(tagged, {"n": F.count(F.lit(1))})
    local = F.col(_ROW) - F.col(_FIRST)
    return (
        tagged.join(F.broadcast(offsets), _PART)
        .withColumn(name, (F.col(f"{_OFFSET}_n") + local + 1).cast("bigint"))
        .drop(_PART, _ROW, _FIRST, f"{_OFFSET}_n")
    )


def with_running_sums(
    df: DataFrame,
    order: Sequence[str | Column],
    sums: dict[str, str | Column],
    partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running sums in the global ``order``.

    ``sums`` maps an output name to the column summed. Each range takes its
    running sums locally and adds the totals of all earlier ranges.
    """
    src = {k: (F.col(v) if isinstance(v, str) else v) for k, v in sums.items()}
    tagged = _ranged(df.withColumns({f"_v_{k}": c for k, c in src.items()}), order, partitions)
    offsets = _range_offsets(tagged, {k: F.sum(f"_v_{k}") for k in src})
    local = Window.partitionBy(_PART).orderBy(_ROW).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), _PART)
    out = out.withColumns({k: F.sum(f"_v_{k}").over(local) + F.col(f"{_OFFSET}_{k}") for k in src})
    return out.drop(_PART, _ROW, _FIRST, *[f"_v_{k}" for k in src], *[f"{_OFFSET}_{k}" for k in src])
