"""Source mixes: targets against step-by-step sharing, exact quotas, reruns."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardstat.llm.mixing import (
    document_mix, hypergeometric, mix_sources, mixed_documents, repeating, shard_quotas, source_targets)


def shared(sizes, weights, most):
    """Share by weight, cut at the limit, share the excess again."""
    target, open_ = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s] > 0}
    left = float(sum(sizes.values()))
    while left > 1e-6 and open_:
        whole = sum(weights[s] for s in open_)
        for s in open_:
            target[s] += left * weights[s] / whole
        left = sum(max(0.0, target[s] - most * sizes[s]) for s in open_)
        target = {s: min(t, most * sizes[s]) for s, t in target.items()}
        open_ = {s for s in open_ if target[s] < most * sizes[s]}
    return target


@pytest.mark.parametrize("sizes", [[100, 100, 100, 100], [10_000, 5, 7, 90, 0], [0, 0], [1], [3, 1000, 1, 1, 2, 900]])
def test_targets_match_step_by_step_sharing(spark, sizes):
    names = [None if i == 1 else f"s{i}" for i in range(len(sizes))]
    by_place = sorted(names, key=lambda n: (n is None, n or ""))
    weights = {n: (5, 2, 1)[i % 3] for i, n in enumerate(by_place)}
    rows = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    got = source_targets(rows, repeating(5, 2, 1)).collect()
    assert [r.source for r in sorted(got, key=lambda r: r.place)] == by_place
    for name, target in shared(dict(zip(names, sizes)), weights, 3).items():
        assert math.isclose(next(r.target for r in got if r.source == name), target, rel_tol=1e-9, abs_tol=1e-6)


def test_draws_follow_the_hypergeometric_distribution(spark):
    total, marked, drawn, n = 30, 12, 9, 4000
    got = spark.range(n).select(hypergeometric(F.lit(total), F.lit(marked), F.lit(drawn), F.col("id") / n).alias("k"))
    count = Counter(r.k for r in got.collect())
    for k in range(drawn + 1):
        chance = math.comb(marked, k) * math.comb(total - marked, drawn - k) / math.comb(total, drawn)
        assert abs(count[k] / n - chance) <= 1 / n + 1e-9


@pytest.mark.parametrize("shards", [1, 2, 7])
def test_quotas_add_up(spark, shards):
    blocks = [0, 1, 2000, 13, 500]
    got = [r.blocks for r in shard_quotas(spark.createDataFrame([(blocks,)], "blocks array<long>"), shards).collect()]
    assert len(got) == shards and [sum(b) for b in zip(*got)] == blocks
    assert max(map(sum, got)) - min(map(sum, got)) <= 1 and min(map(min, got)) >= 0


def test_mix_reaches_targets_and_repeats(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(4, 1))), rng.choice(["a"] * 6 + ["b", "c", None]), 1, i % 3)
            for i in range(2000)]
    rows += [(None, "x y", "a", 1, 1), (None, "x y", "a", 1, 1), (7, None, "b", 1, 1), (7, "", "c", 1, 1), (8, "one", "", 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, place int")
    mix = mix_sources(docs, repeating(5, 2, 1), shards=5).cache()
    assert mix.count() == len(rows)
    sizes = mix.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.size("places")).alias("taken")).collect()
    assert len(sizes) == 5
    assert all(abs(r.taken - r.target) <= 0.01 * r.source_size + 1 for r in sizes)
    assert mix.filter("size(places) > 3 or (size = 0 and size(places) > 0)").count() == 0
    again = mix_sources(docs.repartition(7), repeating(5, 2, 1), shards=5)
    assert again.exceptAll(mix).count() == 0 == mix.exceptAll(again).count()

    texts = mixed_documents(docs, mix)
    assert texts.columns == ["mix_shard", "mix_position", *docs.columns]
    assert texts.count() == mix.agg(F.sum(F.size("places"))).first()[0]
    words = [r.w for r in texts.groupBy("mix_shard").agg(F.sum(F.size(F.split("text", " "))).alias("w")).collect()]
    assert len(words) == 5 and max(words) < 1.5 * min(words)


def test_empty_and_wordless_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert document_mix(spark, str(tmp_path)).collect() == []
    blank = spark.createDataFrame([(1, None, None), (2, " ", "a")], docs.schema)
    assert [(r.size, r.target, r.places) for r in mix_sources(blank, repeating(1)).collect()] == [(0, 0.0, [])] * 2
