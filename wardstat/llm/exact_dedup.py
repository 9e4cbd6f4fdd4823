"""Exact duplicates by sorting the corpus on its content.

Splitters taken from a sample cut the order of all normalised texts into
ranges of similar size, one task sorts each range (spilling to disk), and equal
texts come to lie next to each other, where they are compared in full. The
identifier is the last part of the order, so a text with very many copies is
itself cut over several ranges; the pieces of such a text are joined at the cuts.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.tables import read_table, written

SAMPLES_PER_RANGE = 24
HEAD_CHARS = 24


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _position(text: Column, row_id: Column) -> Column:
    """A short stand-in for (text, identifier) in the order of all rows."""
    return F.struct(
        F.hex(F.encode(F.substring(text, 1, HEAD_CHARS), "UTF-8")).alias("head"),
        F.xxhash64(text).alias("digest"),
        row_id.isNull().alias("no_id"),
        F.xxhash64(row_id).alias("id_digest"),
    )


def _range_of(position: Column, splitters: list, schema: str) -> Column:
    """How many splitters lie at or before ``position``, found in two steps:
    the group of splitters first, then the place inside the group."""
    if not splitters:
        return F.lit(0)
    step = max(1, int(len(splitters) ** 0.5))
    groups = [splitters[i:i + step] for i in range(0, len(splitters), step)]
    table = F.from_json(F.lit(json.dumps(groups)), F.lit(f"array<array<{schema}>>"))
    firsts = F.from_json(F.lit(json.dumps([g[0] for g in groups])), F.lit(f"array<{schema}>"))
    group = F.size(F.filter(firsts, lambda s: s <= position))
    inside = F.size(F.filter(F.get(table, group - 1), lambda s: s <= position))
    return F.when(group == 0, 0).otherwise((group - 1) * step + inside)


def _splitters(docs: DataFrame, text_col: str, id_col: str, ranges: int) -> list[dict]:
    """At most ``ranges - 1`` positions that cut a sample into equal parts."""
    rows = docs.count()
    wanted = SAMPLES_PER_RANGE * ranges
    sample = docs.select(text_col, id_col)
    if rows > 2 * wanted:
        sample = sample.sample(fraction=wanted / rows, seed=7)
    keys = sample.select(_position(normalised(F.col(text_col)), F.col(id_col)).alias("p")).sort("p").collect()
    picks = [keys[i * len(keys) // ranges].p.asDict() for i in range(1, ranges)] if keys else []
    return [p for i, p in enumerate(picks) if i == 0 or p != picks[i - 1]]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row, telling which copy of its text stays.

    Texts are equal when they agree after each run of ASCII white space became
    one space; a null text equals an empty one. Of equal texts the row with the
    smallest identifier stays; a null identifier counts as larger than any
    other, and of rows that agree in both text and identifier one stays. Other
    columns are ignored; an empty table gives an empty result.

    Returns ``<id_col>, keep_id, group_size, kept, text_sha256``.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = _splitters(docs, text_col, id_col, ranges)
    schema = "struct<head:string,digest:bigint,no_id:boolean,id_digest:bigint>"
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("body"))
    placed = (
        rows.withColumn("p", _position(F.col("body"), F.col("id")))
        .select("id", "body", F.col("p.head").alias("head"), F.col("p.digest").alias("digest"),
                _range_of(F.col("p"), splitters, schema).cast("int").alias("part"))
        .repartitionById(ranges, F.col("part"))
    )
    # In each range: sort, and start a new run wherever a text differs from its neighbour.
    in_order = Window.partitionBy("part").orderBy("head", "digest", "body", F.col("id").asc_nulls_last())
    differs = ~F.col("body").eqNullSafe(F.lag("body").over(in_order))
    runs = (
        placed.withColumn("starts", differs.cast("long"))
        .withColumn("run", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .select("part", "run", "id", "starts", "head", "digest", F.sha2("body", 256).alias("text_sha256"))
    )
    place = F.struct("head", "digest")
    in_part, in_run = Window.partitionBy("part"), Window.partitionBy("part", "run")
    pieces = written(
        runs.withColumn("first", F.min(place).over(in_part)).withColumn("last", F.max(place).over(in_part))
        .withColumn("at_cut", (place == F.col("first")) | (place == F.col("last")))
        .withColumn("piece_id", F.min("id").over(in_run))
        .withColumn("piece_size", F.count(F.lit(1)).over(in_run))
        .select("part", "run", "id", "starts", "at_cut", "piece_id", "piece_size", "text_sha256")
    )
    # Only texts at a cut can go on in the next range: a few for each range, whatever their copies.
    joined = (
        pieces.filter("at_cut and starts = 1")
        .groupBy("text_sha256")
        .agg(F.min("piece_id").alias("whole_id"), F.sum("piece_size").alias("whole_size"),
             F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
    )
    out = pieces.join(F.broadcast(joined), "text_sha256", "left")
    keep = F.when(F.col("n").isNotNull(), F.col("whole_id")).otherwise(F.col("piece_id"))
    # Rows equal in text and identifier lie together in one run: its first row stands for them.
    leads = (F.col("starts") == 1) & F.col("id").eqNullSafe(keep)
    return out.select(
        F.col("id").alias(id_col), keep.alias("keep_id"),
        F.coalesce("whole_size", "piece_size").alias("group_size"),
        leads.alias("kept"), "text_sha256")


def first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns.

    Whole rows go through the content sort once, and each range gives its first copies
    out. Only a text at a splitter can lie in several ranges; its smallest
    identifier is found beforehand, one row for each splitter.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    splitters = _splitters(docs, text_col, id_col, ranges)
    schema = "struct<head:string,digest:bigint,no_id:boolean,id_digest:bigint>"
    body = normalised(F.col(f"row.{text_col}"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row")).withColumn(
        "p", _position(body, F.col(f"row.{id_col}")))
    cuts = F.broadcast(spark.createDataFrame(sorted({(s["head"], s["digest"]) for s in splitters}), "head string, digest bigint"))
    cut_texts = F.broadcast(rows.join(cuts, (F.col("p.head") == cuts["head"]) & (F.col("p.digest") == cuts["digest"])).groupBy(
        "head", "digest", F.sha2(body, 256).alias("sha256")).agg(F.min(f"row.{id_col}").alias("least")))
    placed = rows.select("row", F.col("p.head").alias("head"), F.col("p.digest").alias("digest"),
                         _range_of(F.col("p"), splitters, schema).cast("int").alias("part")).repartitionById(ranges, F.col("part"))
    in_order = Window.partitionBy("part").orderBy("head", "digest", "body", F.col(f"row.{id_col}").asc_nulls_last())
    firsts = placed.withColumn("body", body).withColumn("before", F.lag("body").over(in_order)).filter(
        ~F.col("body").eqNullSafe(F.col("before")))
    same = ((firsts["head"] == cut_texts["head"]) & (firsts["digest"] == cut_texts["digest"])
            & (F.sha2(firsts["body"], 256) == cut_texts["sha256"]))
    return firsts.join(cut_texts, same, "left").filter(
        F.col("sha256").isNull() | F.col(f"row.{id_col}").eqNullSafe(F.col("least"))).select("row.*")


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))
