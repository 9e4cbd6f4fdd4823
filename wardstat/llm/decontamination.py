"""Finds benchmark items inside training documents.

Each test item keeps a MinHash sketch: the smallest hashes of its word
shingles. Items of similar size form a class with one sketch size, and a
document is a candidate for an item when it holds enough of that sketch, which
tells how much of the item the document contains however long the document is.
Candidates are verified on all their shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.tables import read_table, written

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
SKETCH_SIZE = 16
BROADCAST_ROWS = 2_000_000


def shingle_hashes(text: Column, n: int = SHINGLE_WORDS) -> Column:
    """Hashes of the ``n``-word shingles of a text; words are runs of letters
    and digits in lower case. Fewer than ``n`` words give none."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(
        F.array(words),
        lambda ws: F.when(F.size(ws) >= n, F.transform(
            F.sequence(F.lit(0), F.size(ws) - n),
            lambda i: F.xxhash64(*(F.get(ws, i + k) for k in range(n))))).otherwise(F.array().cast("array<bigint>")),
    )[0]


def _lookup(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast while its counted rows stay below a bound."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_id_col: str = "item_id", item_text_col: str = "text",
                    min_containment: float = MIN_CONTAINMENT, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """Documents that contain at least ``min_containment`` of an item's
    distinct five-word shingles.

    Null and empty texts, and items of fewer than five words, match nothing.
    Rows with a null identifier are left out, as no result could name them;
    rows that share an identifier count as one text. Other columns are ignored.

    Returns ``<id_col>, item_id, item_shingles, shared_shingles, containment``.
    """
    wanted = (
        items.filter(F.col(item_id_col).isNotNull())
        .select(F.col(item_id_col).alias("item_id"), F.explode(shingle_hashes(F.col(item_text_col))).alias("h"))
        .distinct()
    )
    sized = wanted.withColumn("item_shingles", F.count(F.lit(1)).over(Window.partitionBy("item_id")))
    # Items of one size class (powers of two) share a sketch size: all shingles
    # of short items, the smallest hashes of longer ones.
    size_class = F.pow(2, F.floor(F.log2("item_shingles")))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy("h"))
    sketches = (
        sized.withColumn("sketch_shingles", F.least(size_class, F.lit(sketch_size)).cast("int"))
        .withColumn("rank", rank).filter("rank <= sketch_shingles").select("h", "item_id", "sketch_shingles")
    )
    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # A third of the containment asked for, in the sketch, leaves room for the
    # spread of a sample of shingles.
    candidates = written(
        texts.select("id", F.explode(shingle_hashes(F.col("text"))).alias("h"))
        .join(_lookup(sketches), "h").groupBy("id", "item_id", "sketch_shingles")
        .agg(F.count_distinct("h").alias("met"))
        .filter(F.col("met") >= F.greatest(F.lit(1.0), F.col("sketch_shingles") * (min_containment / 3)))
        .select("id", "item_id")
    )
    held = (
        texts.join(candidates.select("id").distinct(), "id", "left_semi")
        .select("id", F.explode(F.array_distinct(shingle_hashes(F.col("text")))).alias("h")).distinct()
    )
    shared = held.join(_lookup(sized), "h").groupBy("id", "item_id", "item_shingles").agg(
        F.count(F.lit(1)).alias("shared_shingles"))
    containment = F.col("shared_shingles") / F.col("item_shingles")
    return (
        shared.join(candidates, ["id", "item_id"], "left_semi").withColumn("containment", containment)
        .filter(F.col("containment") >= min_containment)
        .select(F.col("id").alias(id_col), "item_id", "item_shingles", "shared_shingles", "containment")
    )


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items found."""
    return contained_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
