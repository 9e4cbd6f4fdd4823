"""The corpus pipeline on documents that the test makes up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline
from wardstat.llm.tables import written


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no vocabulary")
def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in ("ma", "te", "ko") for b in ("na", "so", "vi", "pe") for c in ("ri", "lu", "do", "xa")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    item = text(30)
    clean = {i: text(rng.randint(80, 300)) for i in range(200)}
    docs = list(clean.items())
    docs += [(1000 + i, clean[i].replace(" ", "\n ", 3)) for i in range(20)]
    docs += [(2000 + i, clean[i] + " end") for i in range(20, 30)]
    docs += [(3000 + i, text(50) + " " + item + " " + text(60)) for i in range(10)]
    docs += [(4000 + i, text(100).replace(" ", "### ")) for i in range(200)]
    docs += [(7, clean[7]), (None, clean[8]), (None, text(90)), (5000, None), (5001, "")]
    rows = [(i, t, "en", None, 1) for i, t in docs]
    base = str(tmp_path)
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i < 4000), 0) for i, _ in docs if i is not None], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")

    now, kept = spark.read.parquet(f"{base}/documents.parquet"), {}
    columns = now.columns
    for name, stage in pipeline.STAGES[:-1]:
        now = written(stage(spark, now, base))
        assert now.columns == columns
        kept[name] = [r.doc_id for r in now.collect()]
    good, exact, near, last = kept.values()
    assert set(good) >= set(clean) and sum(4000 <= (i or 0) < 4200 for i in good) < 10
    assert not [i for i in exact if 1000 <= (i or 0) < 2000] and set(exact) >= set(clean) and exact.count(7) == 1
    assert exact.count(None) == 1
    assert not [i for i in near if 2000 <= (i or 0) < 3000] and set(near) >= set(clean)
    assert not [i for i in last if 3000 <= (i or 0) < 4000] and set(last) >= set(clean) and None in last
    assert sorted(str(r.doc_id) for r in pipeline.run(spark, base).collect()) == sorted(map(str, last))
