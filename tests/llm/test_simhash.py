"""SimHash groups against all pairs, and components against a plain search."""

from __future__ import annotations

import random
import re

import numpy as np
import pandas as pd
import pytest
import xxhash

from wardstat.llm import simhash
from wardstat.llm.components import components


def plain_fingerprint(text, n=4):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    parent = {x: x for x in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in linked:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return {x: root(x) for x in nodes}


def test_near_duplicates_match_all_pairs(documents):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one"), (5, "Ünë dos"), (6, "a b c d"), (7, "x y " * 9000)]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(60, 400))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    prints = {i: plain_fingerprint(t) for i, t in rows}
    ids = list(prints)
    near = [(a, b) for a in ids for b in ids if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = groups(ids, near)
    out = simhash.near_duplicates(documents(rows)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in out} == {i: (f"{prints[i]:016x}", want[i]) for i in ids}
    assert len(near) > 100


@pytest.mark.parametrize("clustered", [False, True])
def test_links_connect_every_near_pair(clustered):
    """Random fingerprints with neighbours up to four bits away, or one dense
    cluster that exceeds the size of a small group."""
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 1 if clustered else 300, dtype=np.int64)
    prints = set(base.tolist())
    while len(prints) < 900:
        x = int(rng.choice(base))
        for bit in rng.choice(63, rng.integers(1, 5), replace=False):
            x ^= 1 << int(bit)
        prints.add(x)
    nodes = np.array(sorted(prints))
    frame = pd.concat(simhash._at_anchors(iter([pd.DataFrame({"fingerprint": nodes})]), 2))
    frame = frame.sort_values("anchor")
    batches = (frame[i:i + 777] for i in range(0, len(frame), 777))
    links = pd.concat(simhash._links(batches, 4))
    assert (np.bitwise_count((links.a ^ links.b).to_numpy().view(np.uint64)) <= 4).all()
    near = [(int(a), int(b)) for i, a in enumerate(nodes) for b in nodes[i + 1:][
        np.bitwise_count((nodes[i + 1:] ^ a).view(np.uint64)) <= 4]]
    assert groups(prints, zip(links.a.tolist(), links.b.tolist(), strict=True)) == groups(prints, near)


def test_null_identifiers_and_empty_table(documents):
    out = simhash.near_duplicates(documents([(None, "a b c"), (7, "a b c"), (7, "A b c"), (None, "zz")])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in out) == [(0, 0), (0, 7), (7, 7), (7, 7)]
    assert simhash.near_duplicates(documents([])).collect() == []


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (90, 91)]
    out = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in out} == (
        dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 160), 100) | {90: 90, 91: 90})
