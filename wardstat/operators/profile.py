"""Profiles of a feature table: missing values, block coverage, medians,
and median imputation.

Exact medians are found by rank selection: a quantile sketch per column
bounds a narrow band of values around the middle, and only the distinct
values inside that band are ranked (range-partitioned running sums), so no
full sort of the values and no single task holding a column's values. Any
column whose band misses the middle falls back to ranking all its values.
Approximate medians use one mergeable quantile sketch per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from wardstat.operators.ordering import with_position, with_running_sums
from wardstat.session import checkpoint_dir

# Accuracy of the sketch that bounds the median band: the band holds about
# 4 / MEDIAN_SKETCH_ACCURACY of a column's values.
MEDIAN_SKETCH_ACCURACY = 10_000


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Numeric columns of ``df`` in schema order, minus ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in skip]


def _unpivot_row(row: DataFrame, names: Sequence[str], name_col: str, value_col: str, prefix: str) -> DataFrame:
    stack = ", ".join(f"'{c}', `{prefix}{i}`" for i, c in enumerate(names))
    return row.selectExpr(f"stack({len(names)}, {stack}) as ({name_col}, {value_col})")


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing values per column and the row total: one pass, one row per column."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(columns)],
    )
    stack = ", ".join(f"'{c}', `_n{i}`" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {stack}) as (column_name, nulls)", "_rows as rows").select(
        "column_name", F.col("nulls").cast("bigint"), F.col("rows").cast("bigint"))


def join_coverage(keys: DataFrame, blocks: Mapping[str, DataFrame], key: str = "hadm_id") -> DataFrame:
    """Per block: distinct keys it holds, keys that match ``keys``, and the
    size of ``keys``. A key match counts even if the block's values are null; an
    empty block has zeros."""
    tagged = None
    for name, block in blocks.items():
        part = block.select(key).where(F.col(key).isNotNull()).distinct().withColumn("block", F.lit(name))
        tagged = part if tagged is None else tagged.unionByName(part)
    base = keys.select(key).distinct().withColumn("_in", F.lit(1))
    counted = tagged.join(base, key, "left").groupBy("block").agg(
        F.count(F.lit(1)).alias("block_keys"), F.count("_in").alias("matched"))
    names = keys.sparkSession.createDataFrame([(name,) for name in blocks], "block string")
    per_block = names.join(counted, "block", "left").fillna(0, ["block_keys", "matched"])
    size = keys.agg(F.count(F.lit(1)).alias("cohort")).withColumn("_k", F.lit(1))
    out = per_block.withColumn("_k", F.lit(1)).join(size, "_k").drop("_k")
    return out.select("block", "block_keys", "matched", "cohort")


def _long_values(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    stack = ", ".join(f"'{c}', cast(`{c}` as double)" for c in columns)
    long = df.selectExpr(f"`{key}` as _key", f"stack({len(columns)}, {stack}) as (column_name, value)")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _middle_ranks(n: str) -> tuple:
    """The one or two 1-based ranks whose values average to the median."""
    return F.floor((F.col(n) + 1) / 2), F.floor(F.col(n) / 2) + 1


def ranked_medians(df: DataFrame, columns: Sequence[str], key: str = "hadm_id") -> DataFrame:
    """Exact medians by ranking every value in one range-partitioned global
    order on (column, value, key); ``key`` breaks ties so that a value
    repeated in a third of the rows still spreads over many ranges."""
    long = _long_values(df, columns, key)
    ranked = with_position(long, [F.col("column_name"), F.col("value"), F.col("_key")], name="_pos")
    bounds = ranked.groupBy("column_name").agg(F.min("_pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    rank = F.col("_pos") - F.col("_start") + 1
    lo, hi = _middle_ranks("_n")
    middle = ranked.join(F.broadcast(bounds), "column_name").where((rank == lo) | (rank == hi))
    return middle.groupBy("column_name").agg(F.avg("value").alias("median"))


def exact_medians(df: DataFrame, columns: Sequence[str], key: str = "hadm_id",
                  accuracy: int = MEDIAN_SKETCH_ACCURACY) -> DataFrame:
    """Exact median of each column's non-null values (mean of the two middle
    values for an even count); null for a column without values.

    The first pass is one wide aggregate: each column's count and two sketch
    quantiles ``lo`` and ``hi`` just below and above the middle. The second
    counts the values under ``lo``, and the third keeps the distinct values in
    ``[lo, hi]`` with their counts (repeats collapse map-side, so a value held
    by a third of the rows is one row). Running counts over that band give each
    of its values its exact ranks. One row per column reaches the driver; a
    column whose band does not cover both middle ranks is ranked in full.
    """
    spark = df.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    values = {c: F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")) for c in columns}
    d = 2.0 / accuracy
    band_ends = [max(0.0, 0.5 - d), min(1.0, 0.5 + d)]
    found_ends = df.agg(*(F.struct(F.count(v), F.percentile_approx(v, band_ends, accuracy)).alias(f"c{i}")
                          for i, v in enumerate(values.values()))).first()
    ends = {c: (n, *q) for c, (n, q) in zip(columns, found_ends, strict=True) if n}
    if not ends:
        return names.withColumn("median", F.lit(None).cast("double"))
    under = df.agg(*(F.count_if(values[c] < lo).alias(f"c{i}") for i, (c, (_, lo, _)) in enumerate(ends.items()))).first()
    stats_rows = [(c, *ends[c], below) for c, below in zip(ends, under, strict=True)]
    stats = F.broadcast(spark.createDataFrame(
        stats_rows, "column_name string, _n bigint, _lo double, _hi double, _below bigint"))
    in_band = F.array(*(F.when(values[c].between(lo, hi), F.struct(F.lit(c).alias("column_name"), values[c].alias("value")))
                        for c, (_, lo, hi) in ends.items()))
    keyed = df.select(F.inline(F.array_compact(in_band))).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("_c"))
    # Small and read several times: pinned, so that the source is not read again.
    checkpoint_dir(spark)
    keyed = keyed.checkpoint(eager=True)
    band = with_running_sums(keyed, [F.col("column_name"), F.col("value")],
                             {"_cum": "_c"})
    starts = band.groupBy("column_name").agg(F.min(F.col("_cum") - F.col("_c")).alias("_s"),
                                             F.sum("_c").alias("_band"))
    ranked = band.join(F.broadcast(starts), "column_name").join(stats, "column_name")
    last = F.col("_below") + F.col("_cum") - F.col("_s")
    first = last - F.col("_c") + 1
    r1, r2 = _middle_ranks("_n")
    hit = ((first <= r1) & (last >= r1)) | ((first <= r2) & (last >= r2))
    found = ranked.where(hit).groupBy("column_name").agg(F.avg("value").alias("median"))

    # Columns whose band does not hold both middle ranks (a sketch outside its bound).
    covered = starts.join(stats, "column_name").where((F.col("_below") < r1) & (F.col("_below") + F.col("_band") >= r2))
    good = {r["column_name"] for r in covered.select("column_name").collect()}
    missed = [c for c in ends if c not in good]
    if missed:
        found = found.where(F.col("column_name").isin(sorted(good))).unionByName(ranked_medians(df, missed, key))
    return names.join(found, "column_name", "left")


def approx_medians(df: DataFrame, columns: Sequence[str], relative_error: float = 1e-4) -> DataFrame:
    """A value of each column whose rank is within ``relative_error * n`` of
    the middle rank, from one mergeable quantile sketch per column."""
    accuracy = int(round(1.0 / relative_error))
    row = df.agg(*[
        F.percentile_approx(F.nanvl(F.col(f"`{c}`").cast("double"), F.lit(None).cast("double")), 0.5, accuracy).alias(f"_m{i}")
        for i, c in enumerate(columns)
    ])
    return _unpivot_row(row, columns, "column_name", "median", "_m").select(
        "column_name", F.col("median").cast("double"))


def medians_map(medians: DataFrame) -> dict[str, float | None]:
    """Medians as a dict: one number per column, a bounded result."""
    return {r["column_name"]: r["median"] for r in medians.collect()}


def impute(df: DataFrame, medians: Mapping[str, float | None]) -> DataFrame:
    """Replace nulls by each column's median (as double); a column without a
    median stays null."""
    return df.withColumns({
        c: F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(m).cast("double"))
        for c, m in medians.items()
    })


def compare_groups(rows: DataFrame, group: str, numeric: Sequence[str], texts: Sequence[str],
                   missing: str = "(missing)") -> DataFrame:
    """Two groups of rows (``group`` is 1 or 0) compared on their columns.

    A numeric column gives one row with level ''; each value of a text column
    is a level, measured as 1 for rows that have it and 0 for the others.
    Returns ``characteristic, level``, per group the number of values and their
    mean, and ``smd``: the difference of the means over the root of the mean
    population variance, null where that is 0 or a group is empty.
    """
    entry = lambda name, text, level, value: F.struct(
        F.lit(name).alias("characteristic"), F.lit(text).alias("text"), level.alias("level"),
        value.cast("double").alias("value"))
    entries = F.explode(F.array(
        *(entry(c, False, F.lit(""), F.col(c)) for c in numeric),
        *(entry(c, True, F.coalesce(c, F.lit(missing)), F.lit(1)) for c in texts)))
    value = lambda g: F.when(F.col(group) == g, F.col("value"))
    stats = rows.select(group, entries.alias("entry")).select(group, "entry.*").groupBy(
        "characteristic", "text", "level").agg(*(
            f(value(g)).alias(f"{name}_{g}") for g in (1, 0)
            for name, f in (("n", F.count), ("mean", F.avg), ("var", F.var_pop))))
    # Every row has one level of each text column, so the levels add up to the group.
    levels = Window.partitionBy("characteristic")
    for g in (1, 0):
        size = F.sum(f"n_{g}").over(levels)
        share = F.try_divide(F.col(f"n_{g}"), size)
        stats = stats.withColumns({
            f"mean_{g}": F.when(F.col("text"), share).otherwise(F.col(f"mean_{g}")),
            f"var_{g}": F.when(F.col("text"), share * (1 - share)).otherwise(F.col(f"var_{g}")),
            f"n_{g}": F.when(F.col("text"), size).otherwise(F.col(f"n_{g}"))})
    spread = F.sqrt((F.col("var_1") + F.col("var_0")) / 2)
    return stats.select("characteristic", "level", "n_1", "n_0", "mean_1", "mean_0",
                        F.try_divide(F.col("mean_1") - F.col("mean_0"), spread).alias("smd"))
