"""Token ids against encoding each text in one piece, and exact round trips."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.llm import bpe

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), bpe.RANK_FILE)


@pytest.mark.skipif(not os.path.exists(RANKS), reason="TOKENIZER_DIR names no vocabulary")
def test_chunks_do_not_change_the_ids(spark, documents):
    rng = random.Random(9)
    parts = ["word", " ", "  ", "\n", " ", "  ", "don't", "12345", "é😀", "***", "漢字", "\t ", "x" * 90, "<|endoftext|>"]
    rows = [(0, None), (1, ""), (2, " " * 300), (3, "y" * 700), (4, "  " * 200 + "a b"), (None, "null id " * 50),
            (5, "one two " * 30_000)]
    rows += [(i, "".join(rng.choices(parts, k=rng.randint(1, 300)))) for i in range(6, 60)] + [(6, "again " * 60)] * 2
    codec = bpe.ByteBpe(spark, RANKS)
    with open(RANKS, "rb") as f:
        plain, _ = bpe._codec(f.read())
    out = codec.encode(documents(rows), chunk_chars=64).select("*", codec.decode(F.col("ids")).alias("raw")).collect()
    got = sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), r.raw.decode()) for r in out)
    assert got == sorted((i or -1, plain.encode_ordinary(t or ""), t or "") for i, t in rows)
    assert codec.encode(documents([])).collect() == []
