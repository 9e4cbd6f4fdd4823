"""Irregular time-series features: per-item statistics of each stay's
readings, averaged into named concepts and pivoted to one wide row.

Plan shape: the item filter reaches the scan; per-(stay, item) statistics
aggregate map-side first, so one very long stay is reduced in every task
before the shuffle; the concept pivot is a second, tiny aggregate.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.config import SERIES_STATS
from wardstat.operators.cohort import earliest_value, latest_value


def flat_ids(concepts: Mapping[str, Sequence[int]]) -> list[int]:
    """All item ids of a concept dictionary, in dictionary order."""
    return [i for ids in concepts.values() for i in ids]


def concept_of(itemid: str | Column, concepts: Mapping[str, Sequence[int]]) -> Column:
    """Concept name of an item id (null for other ids), from a literal map."""
    pairs = []
    for name, ids in concepts.items():
        for i in ids:
            pairs += [F.lit(int(i)).cast("bigint"), F.lit(name)]
    item = F.col(itemid) if isinstance(itemid, str) else itemid
    return F.try_element_at(F.create_map(*pairs), item)


def filter_items(events: DataFrame, concepts: Mapping[str, Sequence[int]], itemid: str = "itemid") -> DataFrame:
    """Rows whose item id is one of the dictionary's ids."""
    return events.where(F.col(itemid).isin(flat_ids(concepts)))


def map_concepts(events: DataFrame, concepts: Mapping[str, Sequence[int]], itemid: str = "itemid",
                 name: str = "concept") -> DataFrame:
    """Add the concept name of each row's item id."""
    return events.withColumn(name, concept_of(itemid, concepts))


def _numeric(v: str) -> Column:
    """The reading, with NaN treated as missing."""
    return F.nanvl(F.col(v), F.lit(None).cast("double"))


def series_stats(events: DataFrame, concepts: Mapping[str, Sequence[int]], key: str = "hadm_id",
                 itemid: str = "itemid", value: str = "valuenum", time: str = "charttime") -> DataFrame:
    """Mean, last value and last-minus-first trend of each (stay, item) series.

    Only dictionary items, with a stay key and a value, count. Last and first
    follow ``time`` with undated readings latest; ties go to the greater value
    for last and the smaller for first. One reading gives trend 0.
    """
    return _statistics(filter_items(events, concepts, itemid), [key, itemid], value, time)


def _statistics(events: DataFrame, keys: Sequence[str], value: str, time: str) -> DataFrame:
    """The statistics of :func:`series_stats` for each group of ``keys``, the
    first of which is the stay."""
    rows = events.select(*keys, _numeric(value).alias("_v"), time)
    rows = rows.where(F.col(keys[0]).isNotNull() & F.col("_v").isNotNull())
    stats = rows.groupBy(*keys).agg(
        F.avg("_v").alias("mean"),
        latest_value("_v", time).alias("last"),
        earliest_value("_v", time).alias("_first"),
    )
    return stats.select(*keys, "mean", "last", (F.col("last") - F.col("_first")).alias("trend"))


def concept_dictionary(events: DataFrame, concepts: Mapping[str, Sequence[int]], itemid: str = "itemid") -> DataFrame:
    """``(itemid, concept)`` for every item in ``events``: the concept that names
    it in ``concepts``, else ``item_`` and the item id."""
    items = events.select(itemid).where(F.col(itemid).isNotNull()).distinct()
    return items.select(itemid, F.coalesce(concept_of(itemid, concepts), F.concat(F.lit("item_"), itemid)).alias("concept"))


def dictionary_stats(events: DataFrame, dictionary: DataFrame, key: str = "hadm_id", itemid: str = "itemid",
                     value: str = "valuenum", time: str = "charttime") -> DataFrame:
    """:func:`concept_stats` with the concepts in a table ``(itemid, concept)``,
    one row per item, instead of a literal map.

    The readings are joined as they are scanned, so items outside the dictionary
    never reach the shuffle. Read the dictionary from a written table: Spark then
    knows its size, broadcasts a small one and joins a large one by shuffling.
    """
    named = events.select(key, itemid, value, time).join(dictionary.select(itemid, "concept"), itemid)
    stats = _statistics(named, [key, itemid, "concept"], value, time)
    return stats.groupBy(key, "concept").agg(*[F.avg(s).alias(s) for s in SERIES_STATS])


def concept_stats(item_stats: DataFrame, concepts: Mapping[str, Sequence[int]], key: str = "hadm_id",
                  itemid: str = "itemid") -> DataFrame:
    """Unweighted average of each statistic over a concept's items present
    for the stay (no unit conversion)."""
    named = map_concepts(item_stats, concepts, itemid)
    return named.groupBy(key, "concept").agg(*[F.avg(s).alias(s) for s in SERIES_STATS])


def wide_columns(concepts: Mapping[str, Sequence[int]], stats: Sequence[str] = SERIES_STATS) -> list[str]:
    """Wide column names, by statistic, then concept name."""
    return [f"{c}_{s}" for s in stats for c in sorted(concepts)]


def pivot_stats(item_stats: DataFrame, concepts: Mapping[str, Sequence[int]], key: str | list[str] = "hadm_id",
                itemid: str = "itemid") -> DataFrame:
    """One wide row per stay with ``{concept}_{stat}`` columns.

    Concept averaging and the pivot are one conditional aggregate over the
    item statistics. Every column is present even if its concept never occurs.
    """
    named = map_concepts(item_stats, concepts, itemid)
    aggs = [
        F.avg(F.when(F.col("concept") == c, F.col(s))).alias(f"{c}_{s}")
        for s in SERIES_STATS for c in sorted(concepts)
    ]
    return named.groupBy(key).agg(*aggs)


def measurement_features(events: DataFrame, concepts: Mapping[str, Sequence[int]], key: str = "hadm_id") -> DataFrame:
    """Filter, per-item statistics, concept average and pivot in one plan."""
    return pivot_stats(series_stats(events, concepts, key), concepts, key)


def readings(events: DataFrame, concepts: Mapping[str, Sequence[int]]) -> DataFrame:
    """Dictionary readings with their concept name, repeats kept."""
    return map_concepts(filter_items(events, concepts), concepts).select(
        "hadm_id", "itemid", "concept", "charttime", "valuenum")


def filter_yield(sources: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Rows read and rows kept per source; ``sources`` maps a source name to
    its table and keep predicate."""
    parts = [
        table.agg(F.count(F.lit(1)).alias("rows_read"), F.count_if(pred).alias("rows_kept"))
        .select(F.lit(name).alias("source"), "rows_read", "rows_kept")
        for name, (table, pred) in sources.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
