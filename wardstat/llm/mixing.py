"""A training mix that takes every source to its target weight.

Sources share the corpus' words by weight, none beyond a few times its own
size. A source's documents lie on a line of words in random order, and the mix
takes that line from its start up to the target, starting again at its end. What
it takes is cut into blocks. A tree splits the block counts of all sources among
the output shards: at each fork one side draws its blocks without replacement
(multivariate hypergeometric), so that counts are exact and shards differ only as
much as chance has it. Each source's blocks are then dealt to its places in the
shards in permuted order, and every shard orders its documents at random.

All random choices are hashes, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import read_table, written
from wardstat.operators.ordering import with_running_sums

MAX_REPEATS = 3
SHARDS = 64
BLOCKS_PER_SHARD = 256
#: Documents above this share of their source are placed first; the others make up for their rounding.
LONG_SHARE = 0.01


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    starts = F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return starts.cast("long")


def repeating(*weights: float) -> Callable[[Column, Column], Column]:
    """Weights dealt to the sources in order, from the first again after the last."""
    return lambda source, place: F.get(F.array(*map(F.lit, map(float, weights))), place % len(weights))


def source_targets(sizes: DataFrame, weight: Callable[[Column, Column], Column],
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """How many words the mix takes of each source.

    ``sizes`` has ``source, source_size``. The sources share the sum of all
    sizes by ``weight(source, place)``, where ``place`` counts them from 0 in code
    point order, null last. No target exceeds ``max_repeats`` times its source's
    size; what is cut off goes to the others by weight. Returns
    ``place, source, source_size, target``. One row in between holds one number
    for each source.
    """
    entry = F.struct(F.col("source").isNull().alias("no_name"), "source", "source_size")
    weighed = F.transform("entries", lambda e, i: F.struct(
        e["source"].alias("source"), e["source_size"].alias("source_size"),
        (e["source_size"] * F.lit(float(max_repeats))).alias("most"),
        weight(e["source"], i).cast("double").alias("weight")))
    # The sources that reach their limit first, so that the rest share what is then left.
    in_order = F.array_sort(F.transform(F.filter("weighed", lambda e: e["weight"] > 0), lambda e: F.struct(
        (e["most"] / e["weight"]).alias("limit"), e["most"].alias("most"), e["weight"].alias("weight"))))
    total = lambda name: F.aggregate("weighed", F.lit(0.0), lambda s, e: s + e[name])

    def limited(left: Column, e: Column) -> Column:
        full = left["words"] * e["weight"] > e["most"] * left["weight"]
        return F.struct((left["words"] - F.when(full, e["most"]).otherwise(0.0)).alias("words"),
                        (left["weight"] - F.when(full, e["weight"]).otherwise(0.0)).alias("weight"))

    level = F.aggregate(in_order, F.struct(total("source_size").alias("words"), total("weight").alias("weight")),
                        limited, lambda left: F.when(left["weight"] > 1e-9, left["words"] / left["weight"]))
    row = sizes.agg(F.array_sort(F.collect_list(entry)).alias("entries")).withColumn("weighed", weighed)
    return row.withColumn("level", level).select("level", F.posexplode("weighed").alias("place", "e")).select(
        "place", "e.source", "e.source_size",
        F.least("e.most", F.coalesce(F.col("level") * F.col("e.weight"), F.col("e.most"))).alias("target"))


def hypergeometric(total: Column, marked: Column, drawn: Column, uniform: Column) -> Column:
    """How many of ``marked`` among ``total`` items are in a random draw of
    ``drawn``, by inversion of ``uniform`` in [0, 1). Counts further than 12
    deviations (and 12) from the mean, whose chance is below 1e-30, are left out."""
    share = marked / F.greatest(total, F.lit(1))
    middle = F.struct((drawn * share).alias("mean"), (12 * F.sqrt(
        drawn * share * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1))) + 12).alias("reach"))
    bounds = _with(middle, lambda m: F.struct(
        F.greatest(F.lit(0), drawn + marked - total, F.floor(m["mean"] - m["reach"])).cast("long").alias("low"),
        F.least(drawn, marked, F.ceil(m["mean"] + m["reach"])).cast("long").alias("high")))
    # Chance of k + 1 over that of k; only their proportions matter.
    step = lambda k: (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1)).cast("double")

    def picked(b: Column) -> Column:
        counts, one = F.sequence(b["low"], b["high"]), F.lit(1.0)
        whole = F.aggregate(counts, F.struct(one.alias("chance"), F.lit(0.0).alias("sum")), lambda s, k: F.struct(
            (s["chance"] * step(k)).alias("chance"), (s["sum"] + s["chance"]).alias("sum")), lambda s: s["sum"])
        start = F.struct(one.alias("chance"), (uniform * whole).alias("left"), b["low"].alias("k"))
        return F.aggregate(counts, start, lambda s, k: F.struct(
            (s["chance"] * step(k)).alias("chance"), (s["left"] - s["chance"]).alias("left"),
            F.when(s["left"] >= s["chance"], F.least(k + 1, b["high"])).otherwise(s["k"]).alias("k")), lambda s: s["k"])

    return _with(bounds, picked)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _uniform(*parts: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def shard_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Split block counts among shards.

    ``quotas`` has one row with an array ``blocks``, the number of blocks of each
    source. Returns ``shard, blocks``: the counts of each shard. They add up to the
    given ones, and the shards' sums differ by one at most.
    """
    size = F.aggregate("blocks", F.lit(0).cast("long"), lambda s, b: s + b)
    nodes = quotas.select(F.lit(0).alias("first"), F.lit(shards).alias("end"), "blocks", size.alias("all"))
    before = lambda shard: F.floor(F.col("all") * F.col(shard) / shards).cast("long")

    def draw(state: Column, blocks: Column) -> Column:
        got = hypergeometric(state["total"], blocks, state["drawn"], _uniform(
            F.lit(seed), F.col("first"), F.col("end"), F.size(state["got"])))
        return _with(got, lambda n: F.struct(
            (state["total"] - blocks).alias("total"), (state["drawn"] - n).alias("drawn"),
            F.concat(state["got"], F.array(n)).alias("got")))

    middle = F.floor((F.col("first") + F.col("end")) / 2).cast("int")
    start = F.struct((before("end") - before("first")).alias("total"), (before("middle") - before("first")).alias("drawn"),
                     F.array().cast("array<bigint>").alias("got"))
    left = F.aggregate("blocks", start, draw, lambda s: s["got"])
    right = F.zip_with("blocks", "left", lambda whole, part: whole - part)
    halves = F.array(F.struct("first", F.col("middle").alias("end"), F.col("left").alias("blocks")),
                     F.struct(F.col("middle").alias("first"), "end", right.alias("blocks")))
    fork = F.explode(F.filter(halves, lambda n: n["first"] < n["end"]))
    for _ in range((shards - 1).bit_length()):
        nodes = nodes.withColumn("middle", middle).withColumn("left", left).select("all", fork.alias("n")).select("n.*", "all")
    return nodes.select(F.col("first").alias("shard"), "blocks")


def _lines(placed: DataFrame, max_repeats: int) -> DataFrame:
    """The two lines of each source, long and short documents, with the words
    that the mix takes of each (``goal``)."""
    lines = written(placed.groupBy("place", "short").agg(
        F.min(F.col("end") - F.col("size")).alias("line_start"), F.sum("size").alias("line_size"),
        F.first("source_size").alias("source_size"), F.first("target").alias("target")))
    share = F.coalesce(F.try_divide(F.col("target") * F.col("line_size"), F.col("source_size")), F.lit(0.0))
    long = lines.filter("not short").withColumn("goal", share)
    taken = placed.filter("not short").join(long.select("place", "line_start", "line_size", "goal"), "place").groupBy(
        "place").agg(F.sum(F.col("size") * _times()).alias("taken"))
    rest = F.greatest(F.lit(0.0), F.least(F.col("target") - F.coalesce("taken", F.lit(0)),
                                          F.col("line_size") * F.lit(float(max_repeats))))
    short = lines.filter("short").join(taken, "place", "left").withColumn("goal", rest).drop("taken")
    return long.unionByName(short).select("place", "short", "line_start", "line_size", "goal")


def _middle() -> Column:
    """Where a document's middle lies on its line."""
    return F.col("end") - F.col("line_start") - F.col("size") / 2


def _times() -> Column:
    """How often the line up to its goal passes the middle of a document."""
    passes = F.ceil(F.try_divide(F.col("goal") - _middle(), F.col("line_size")))
    return F.greatest(F.lit(0), F.coalesce(passes, F.lit(0))).cast("int")


def mix_sources(docs: DataFrame, weight: Callable[[Column, Column], Column], shards: int = SHARDS,
                max_repeats: int = MAX_REPEATS, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """Where each document stands in a mix of the sources by ``weight`` (see
    :func:`source_targets`).

    Returns one row per input row: ``<id_col>``, its ``size`` in words,
    ``source_size`` and ``target`` of its source, ``mark`` (a hash of identifier
    and text) and ``places``, an array of ``(shard, position)`` with an entry for
    each time that the mix takes it, ``max_repeats`` at most. A source's taken
    words differ from its target by half a short document, or half a long one
    where it has no others.

    Null and empty texts have no words and no places. Null sources are one source;
    null and repeated identifiers stay as they are. Other columns are ignored, and an
    empty table gives an empty result.
    """
    rows = written(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("mark")))
    targets = written(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weight, max_repeats))
    # Sources are few rows of true size, so the join broadcasts them only where they fit.
    known = rows.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "id", "size", "mark", "place", "source_size", "target",
        (F.col("size") <= LONG_SHARE * F.col("source_size")).alias("short"))
    placed = with_running_sums(known, ["place", "short", "mark", "id", "size"], {"end": "size"})

    all_blocks, words = shards * BLOCKS_PER_SHARD, F.aggregate("t", F.lit(0.0), lambda s, t: s + t["target"])
    quotas = targets.agg(F.array_sort(F.collect_list(F.struct("place", "target"))).alias("t")).select(
        F.transform("t", lambda t: F.coalesce(F.ceil(F.try_divide(t["target"] * all_blocks, words)), F.lit(0))
                    .cast("long")).alias("blocks"))
    dealt = shard_quotas(quotas, shards, seed).select("shard", F.posexplode("blocks").alias("place", "n")).filter(
        "n > 0").select("place", F.posexplode(F.array_repeat("shard", F.col("n").cast("int"))).alias("k", "shard"))
    # Sorting the places by a hash permutes them: block b goes to the b-th.
    order = F.struct(F.xxhash64(F.lit(seed), F.lit("deal"), "place", "shard", "k").alias("at"), "shard")
    blocks = written(dealt.groupBy("place").agg(
        F.transform(F.array_sort(F.collect_list(order)), lambda o: o["shard"]).alias("shard_of")))
    lines = written(_lines(placed, max_repeats).join(blocks, "place", "left"))

    block = lambda k: F.least(F.size("shard_of") - 1, F.floor(
        (k * F.col("line_size") + _middle()) / F.col("goal") * F.size("shard_of")).cast("int"))
    places = F.transform(F.slice(F.sequence(F.lit(0), F.lit(max_repeats)), F.lit(1), F.col("times")), lambda k: F.struct(
        F.get("shard_of", block(k)).alias("shard"),
        F.xxhash64(F.lit(seed), F.lit("shuffle"), "mark", k).alias("position")))
    times = F.when(F.col("size") > 0, _times()).otherwise(0)
    return placed.join(lines, ["place", "short"]).withColumn("times", times).select(
        F.col("id").alias(id_col), "size", "source_size", "target", "mark", places.alias("places"))


def mixed_documents(docs: DataFrame, mix: DataFrame, seed: int = 0, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The documents of a mix made with the same ``seed``, a partition for each
    group of shards, every shard in its own random order.

    Returns the columns of ``docs`` with ``mix_shard`` and ``mix_position`` in
    front. Rows that agree in identifier and text stand for each other.
    """
    mark = F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])
    places = mix.groupBy("mark").agg(F.flatten(F.collect_list("places")).alias("mix places"))
    once = docs.withColumn("mix mark", mark).dropDuplicates(["mix mark"])
    placed = once.join(places, once["mix mark"] == places["mark"]).select(
        F.inline("mix places").alias("mix_shard", "mix_position"), *[once[c] for c in docs.columns])
    return placed.repartition("mix_shard").sortWithinPartitions("mix_shard", "mix_position")


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 5, 2 and
    1 in turn, and the shards that they go to."""
    mix = mix_sources(read_table(spark, base_dir, "documents"), repeating(5, 2, 1))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("places")).alias("taken"),
                      F.transform("places", lambda p: p["shard"]).alias("shards"))
