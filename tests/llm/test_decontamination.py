"""Benchmark items inside documents against plain shingle sets."""

from __future__ import annotations

import random
import re

from wardstat.llm.decontamination import contained_items


def shingles(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_matches_plain_containment(spark, documents):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(words, k=n))) for i, n in enumerate([5, 6, 9, 30, 45, 200, 45, 4])]
    items += [(20, None), (21, ""), (None, items[3][1]), (22, items[3][1])]
    rows = [(0, None), (1, ""), (2, "short")]
    for i in range(3, 90):
        body = rng.choices(words, k=rng.choice([20, 300, 9000]))
        if i % 3:
            item = rng.choice(items[:8])[1].split()
            for _ in range(i % 4):
                item[rng.randrange(len(item))] = "changed"
            body[10:10] = item
        text = " ".join(body)
        rows.append((i, text.upper().replace(" ", ", ") if i % 2 else text))
    want = {(d, i): len(s & shingles(t)) for d, t in rows for i, x in items if i is not None and (s := shingles(x))
            and len(s & shingles(t)) >= 0.8 * len(s)}
    out = contained_items(documents(rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.shared_shingles for r in out.collect()} == want
    assert len(want) > 30


def test_empty_tables_and_null_identifiers(spark, documents):
    items = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    assert contained_items(documents([]), items).collect() == []
    assert contained_items(documents([(None, "one two three four five")]), items).collect() == []
    assert contained_items(documents([(1, "one two three four five")]), items.limit(0)).collect() == []
