"""Exact duplicates against a plain grouping of normalised texts."""

from __future__ import annotations

import hashlib
import random
import re

from wardstat.llm.exact_dedup import exact_duplicates, first_copies


def expected(rows):
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    return sorted(
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids)


def test_matches_grouping_with_a_hot_text(documents):
    rng = random.Random(3)
    texts = ["a b", "a  b", "a\tb\n", "", None, " ", "é" * 40 + "x", "é" * 40 + "y", "same head " * 9 + "1",
             "same head " * 9 + "2", "long " * 30_000, " a b"]
    rows = [(i, "hot text" if i % 3 == 0 else rng.choice(texts)) for i in range(3000)]
    rng.shuffle(rows)
    docs = documents(rows)
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == expected(rows)
    kept = first_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, *_, stays, _ in expected(rows) if stays)


def test_null_and_repeated_identifiers_keep_one_row(documents):
    docs = documents([(None, "a"), (4, "a"), (4, "a"), (None, "b"), (None, "b")])
    out = exact_duplicates(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in first_copies(docs).collect()) == [(0, "b"), (4, "a")]
    assert len(out) == 5
    assert sorted((r.keep_id or 0, r.group_size) for r in out) == [(0, 2), (0, 2), (4, 3), (4, 3), (4, 3)]
    assert [r.keep_id for r in out if r.kept].count(4) == 1 and sum(r.kept for r in out) == 2


def test_empty_table(documents):
    assert exact_duplicates(documents([])).collect() == first_copies(documents([])).collect() == []
