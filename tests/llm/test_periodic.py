"""Runs of repeated words against a search of every period at every place."""

from __future__ import annotations

import random

import numpy as np

from wardstat.llm.periodic import periodic_runs, run_digests, word_runs


def plain_runs(words, min_words=24, min_repeats=3):
    found, n = [], len(words)
    has_period = lambda s, e, p: all(words[t] == words[t + p] for t in range(s, e - p))
    for q in range(1, n // min_repeats + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(min_words, min_repeats * q) and not any(has_period(i, j + q, p) for p in range(1, q)):
                found.append((i, j - i + q, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words, kinds = [], rng.choice([1, 2, 3, 5, 20])
    while len(words) < rng.randint(24, 150):
        part = [rng.randrange(kinds) for _ in range(rng.randint(1, 12))]
        words += (part * rng.randint(1, 8))[:rng.randint(1, 60)] if rng.random() < 0.5 else part
    return words


def test_all_runs_of_random_words():
    rng = random.Random(1)
    for _ in range(400):
        words = made_up_words(rng)
        assert [tuple(r) for r in word_runs(np.array(words)).tolist()] == plain_runs(words), words
        assert [tuple(r) for r in word_runs(np.array(words), 9, 4).tolist()] == plain_runs(words, 9, 4), words


def test_no_run_crosses_a_gap():
    rng = random.Random(2)
    for _ in range(100):
        texts = [made_up_words(rng) for _ in range(rng.randint(1, 6))]
        line, expected = [], []
        for words in texts:
            expected += [(len(line) + start, length, period) for start, length, period in plain_runs(words)]
            line += [*words, -1]
        assert [tuple(r) for r in word_runs(np.array(line)).tolist()] == expected, texts


def test_texts_of_a_batch_do_not_touch(documents):
    rng = random.Random(3)
    texts = [" ".join(map(str, made_up_words(rng))) for _ in range(60)]
    texts[10:10] = ["a b c " * 5, "a b c " * 5, None, "", "a b c " * 5, "\u00a0\x1f é " * 12]
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(documents(list(enumerate(texts)))).collect()}
    assert found[10] == found[11] == found[14] == ([], " ".join("abc" * 5))
    assert found[12] == found[13] == ([], "")
    assert found[15] == ([(0, 24, 2)], "\u00a0\x1f é")
    for i, text in enumerate(texts):
        assert found[i][0] == plain_runs((text or "").strip(" ").split(" ")), text


def test_long_texts():
    tile = np.tile(np.arange(1000), 300)
    assert word_runs(np.r_[tile, 7, 7]).tolist() == [[0, 300_000, 1000]]
    assert len(word_runs(np.random.default_rng(0).integers(0, 300, 300_000))) == 0


def test_odd_texts(documents):
    texts = ["a b c " * 10, "\x0b a\tb  c\n" * 10, None, "", " ", "one two", "x " * 24, "x " * 23, "  " * 30]
    rows = [(i % 7 or None, t) for i, t in enumerate(texts)]
    got = {(r.doc_id, r.collapsed): [tuple(x) for x in r.runs] for r in periodic_runs(documents(rows)).collect()}
    run = [(0, 30, 3)]
    assert got == {(None, "a b c"): run, (1, "a b c"): run, (2, ""): [], (3, ""): [], (4, ""): [], (5, "one two"): [],
                   (6, "x"): [(0, 24, 1)], (None, " ".join("x" * 23)): [], (1, " "): [(0, 30, 1)]}
    assert periodic_runs(documents([])).collect() == []


def test_digests_name_the_run_with_most_periods(documents):
    text = "a b c " * 10 + "one two " + "d e " * 20 + "three " + "f g " * 20
    row = run_digests(documents([(4, text), (5, None)])).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (4, 3, 32, 40, 2, 20_000)
    assert tuple(row[1])[:6] == (5, 0, None, None, None, None)
