"""Quality and toxicity models on texts that the tests make up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.llm.quality import CHUNK, WIDTH, ByteNetwork, _chunks, fit_quality, held_out
from wardstat.llm.toxicity import CATEGORY_WORDS, _IN_WORD, _BLOCK, fit_toxicity, toxicity, word_starts

LABELS = "doc_id long, quality int, toxic int, text string"


@pytest.fixture
def corpus(spark, documents):
    """Documents of which a third is junk and a third holds one abusive word."""
    rng = random.Random(12)
    words = [f"{a}{b}" for a in ("ma", "te", "ko", "li", "ru") for b in ("na", "so", "vi", "pe", "du")]
    docs, labels = [], []
    for i in range(900):
        text = rng.choices(words, k=rng.randint(20, 200))
        if i % 3 == 1:
            text = [w + "###" for w in text]
        if i % 3 == 2:
            text[rng.randrange(len(text))] = rng.choice(sum(CATEGORY_WORDS.values(), ())).upper()
        docs.append((i, " ".join(text)))
        labels.append((i, int(i % 3 != 1), int(i % 3 == 2), "clash"))
    odd = [(None, None), (5000, ""), (5001, "é"), (5002, "te na " * 60_000)]
    return documents(docs + odd), spark.createDataFrame([*labels, (5000, None, None, ""), (None, 1, 1, "")], LABELS)


def test_quality_on_held_out_documents(spark, corpus):
    docs, labels = corpus
    network = fit_quality(docs, labels, 700)
    scored = docs.select("doc_id", network.score(F.col("text")).alias("score"), held_out(F.col("doc_id")).alias("out"))
    rows = scored.collect()
    assert len(rows) == 904 and all(0 <= r.score <= 1 for r in rows)
    unseen = [r for r in rows if r.out and r.doc_id < 900]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 != 1) for r in unseen]) > 0.95
    empty = fit_quality(docs, labels.limit(0))
    assert docs.limit(3).select(empty.score(F.col("text")).alias("s")).filter("s > 0.9").count() == 3


def test_chunks_cover_every_filter_position():
    for size in (0, 1, CHUNK - WIDTH, CHUNK, 3 * CHUNK + 7):
        text = "".join(chr(97 + i % 26) for i in range(size))
        chunks, sizes = _chunks(text)
        windows = [c[k:k + WIDTH].tobytes() for c, n in zip(chunks, sizes, strict=True) for k in range(int(n))]
        raw = text.encode() + bytes(WIDTH)
        assert windows == [raw[i:i + WIDTH] for i in range(size + 1)]


def test_quality_learns_from_every_part_of_a_text(spark, documents):
    """The made-up junk stands only in the second of nine chunks."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(400):
        text = "".join(rng.choices("abcdefgh ", k=9 * CHUNK - WIDTH))
        if i % 2:
            text = text[:CHUNK + 100] + "#" * 200 + text[CHUNK + 300:]
        docs.append((i, text))
        labels.append((i, int(i % 2 == 0), 0, ""))
    network = fit_quality(documents(docs), spark.createDataFrame(labels, LABELS))
    assert np.mean((network.scores(t for _, t in docs) >= 0.5) == [i % 2 == 0 for i, _ in docs]) > 0.95


def test_pooling_matches_plain_convolution():
    network, (chunks, sizes) = ByteNetwork(3), _chunks("Some text, é. " * 90)
    w = network.weights["filters"]
    plain = [max(sum(w[k][c[i + k]] for k in range(WIDTH))[f] for i in range(int(n))) for c, n in
             zip(chunks[-1:], sizes[-1:], strict=True) for f in range(3)]
    assert np.allclose(network._pooled(chunks, sizes)[0][-1, :3], plain, atol=2e-3)


def test_toxicity_on_held_out_documents(corpus):
    docs, labels = corpus
    chain = fit_toxicity(docs, labels)
    rows = toxicity(docs, chain).join(docs.select("doc_id", held_out(F.col("doc_id")).alias("out")), "doc_id").collect()
    unseen = [r for r in rows if r.out and r.doc_id < 900]
    assert np.mean([r.predicted == (r.doc_id % 3 == 2) for r in unseen]) > 0.97
    assert np.mean([max(r.insult, r.contempt) > 0.5 for r in unseen if r.doc_id % 3 == 2]) > 0.9
    assert toxicity(docs, chain).count() == 904
    assert toxicity(docs, fit_toxicity(docs, labels.limit(0))).filter("predicted = 1").count() == 0


def test_word_starts_do_not_depend_on_blocks():
    text = "Ab cdefghij é12 " * (_BLOCK // 12)
    raw = text.lower().encode()
    starts = [i for i in range(len(raw)) if _IN_WORD[raw[i]] and (i == 0 or not _IN_WORD[raw[i - 1]])]
    assert len(word_starts(text)) == 3 * len(starts)
    assert len(np.unique(word_starts(text))) <= 3 * 5
    assert len(word_starts(None)) == 0
