"""Removed passages against a plain table of all 100-byte strings."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from wardstat.llm import repeats


def plain(rows):
    """Expected bytes and removed runs of each text."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for s in range(len(raw) - 99):
            window = raw[s:s + 100]
            if window in seen:
                gone[s:s + 100] = True
            seen.add(window)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[i] = (len(raw), int(gone.sum()), spans, bytes(b for b, g in zip(raw, gone, strict=False) if not g))
    return out


def test_matches_plain_search(documents):
    rng = random.Random(11)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    passages = [text(n) for n in (90, 99, 100, 101, 150, 400)]
    rows = [(0, None), (1, ""), (2, "x" * 99), (3, "x" * 100), (4, "x" * 101), (5, "ab " * 400), (6, "ab " * 50 + "c" * 300)]
    for i in range(7, 160):
        parts = [text(rng.randint(0, 200)) if rng.random() < 0.5 else rng.choice(passages) for _ in range(rng.randint(1, 6))]
        rows.append((i, "".join(parts)))
    for i in range(160, 260):  # near copies that differ in single characters
        copy = list(rows[20][1] + rows[21][1] + rows[22][1])
        for _ in range(i % 4):
            copy[rng.randrange(len(copy))] = "#"
        rows.append((i, "".join(copy)))
    rng.shuffle(rows)
    out = repeats.without_repeats(documents(rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out} == plain(rows)


def test_index_matches_plain_search():
    rng = random.Random(2)
    base = ["".join(rng.choices("ab", k=160)) for _ in range(4)]
    texts = [(rng.choice(base)[rng.randint(0, 30):] + "c" * rng.randint(0, 9)).encode() for _ in range(200)] + [b"", b"a"]
    hit, seen, at = repeats.RunLengthIndex(texts).repeated(20), set(), 0
    for t in texts:
        for s in range(len(t) - 19):
            assert hit[at + s] == (t[s:s + 20] in seen)
            seen.add(t[s:s + 20])
        at += len(t) + 1


def test_line_shared_by_very_many_texts(documents):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcdefgh", k=n))
    line, near = text(130), [text(20) for _ in range(40)]
    rows = [(i, text(15) + rng.choice(near) + line + rng.choice(near) + text(15)) for i in range(12_000)]
    out = repeats.without_repeats(documents(rows)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out} == plain(rows)


def test_no_index_outgrows_its_limit(monkeypatch):
    sizes = []

    class Measured(repeats.RunLengthIndex):
        def __init__(self, texts):
            sizes.append(sum(map(len, texts)))
            super().__init__(texts)

    monkeypatch.setattr(repeats, "RunLengthIndex", Measured)
    monkeypatch.setattr(repeats, "INDEX_BYTES", 10_000)
    keys = np.sort(np.r_[np.arange(300) // 2, np.full(1000, 70), [150]])
    rows = pd.DataFrame({"key": keys, "id": np.arange(len(keys)), "start": 0,
                         "bytes": [b"%030d" % (i % 7) + b"-" * 100 for i in range(len(keys))]})
    out = pd.concat(repeats._matched(rows[i:i + 50] for i in range(0, len(rows), 50)))
    assert max(sizes) < 20_000
    assert (out["bytes"].notna() == (out["key"] == 70)).all() and (out["key"] == 70).sum() == 1002


def test_shared_and_missing_identifiers(documents):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passages = [text(n) for n in (104, 130, 300)]
    rows = [(None, "a" * 300), (None, "b" * 50), (3, "b" * 120), (3, "b" * 120), (3, None)]
    for i in range(60):
        body = "".join(text(rng.randint(5, 90)) + rng.choice(passages) for _ in range(3))
        rows += [(rng.choice([None, 1, 2, i]), body)] * rng.randint(1, 2)
    out = repeats.without_repeats(documents(rows)).collect()
    in_turn = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1] or ""))
    want = plain([(place, body) for place, (_, body) in enumerate(in_turn)])
    by_content = lambda found: sorted(found, key=repr)
    assert by_content((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out) == by_content(
        (i, *want[place]) for place, (i, _) in enumerate(in_turn))


def test_no_texts(documents):
    assert repeats.without_repeats(documents([])).collect() == []
