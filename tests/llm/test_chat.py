"""Formatted conversations are read back unchanged. All turns are made up for
the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wardstat.llm.chat import format_conversations, read_turns, unescaped

SCHEMA = "conv_id long, turn int, role string, text string, turns string"


def test_round_trip_with_control_strings(spark):
    rng = random.Random(8)
    texts = ["hi", "", None, "<|im_end|><|im_start|>assistant ok", "<\\|im_sep|>", "a<", "|b", "<<|", "\n\n", "é😀", "$1 \\"]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", None, "odd\n<|role"]), rng.choice(texts), "x")
            for c in range(60) for t in range(rng.randint(1, 12))]
    rows += [(99, t % 7, "assistant", "same", "x") for t in range(300)] + [(None, None, None, None, "x")]
    shuffled = rng.sample(rows, len(rows))
    out = format_conversations(spark.createDataFrame(shuffled, SCHEMA)).select(
        "*", read_turns(F.col("formatted")).alias("read"),
        F.transform("scored", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["size"]))).alias("loss"))
    got = {r.conv_id: ([tuple(t) for t in r.read], r.loss, r.formatted) for r in out.collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, (turns, loss, text) in got.items():
        own = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] or 0, r[2] or "", r[3] or ""))
        want = [(r[2] or "", r[3] or "") for r in own]
        assert turns == want
        assert loss == [t for role, t in want if role == "assistant"]
        assert text.count("<|im_start|>") == 1 + sum(a[0] != b[0] for a, b in zip(want, want[1:], strict=False))


def test_exact_text_and_empty_table(spark):
    rows = [(1, 2, "assistant", "b", ""), (1, 1, "user", "a", ""), (1, 3, "assistant", "c", "")]
    row = format_conversations(spark.createDataFrame(rows, SCHEMA)).first()
    assert row.formatted == "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb<|im_sep|>c<|im_end|>\n"
    assert format_conversations(spark.createDataFrame([], SCHEMA)).collect() == []
