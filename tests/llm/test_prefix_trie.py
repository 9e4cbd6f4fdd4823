"""The conversation trie against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from wardstat.llm.prefix_trie import conversation_trie

TURNS = "conv_id long, turn int, role string, text string, depth int, part int"


def plain_trie(turns, conversations=()):
    convs = defaultdict(list, {c: [] for c in conversations})
    for c, turn, role, text, *_ in turns:
        if c is not None:
            convs[c].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for c, said in sorted(convs.items()):
        said = tuple(t[2:] for t in sorted(said))
        for d in range(len(said) + 1):
            members[said[:d]].append((c, len(said)))
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        own = (len(members[node]) - 1) * len(re.findall(r"[^ \t-\r]+", node[-1][1])) if node else 0
        saved[node] = own + sum(saved[k] for k in children[node])
    ends = {n: ",".join(str(c) for c, size in m if size == len(n)) for n, m in members.items()}
    key = lambda row: tuple(-1 if v is None else v for v in row)
    return sorted(((m[0][0], len(n), members[n[:-1]][0][0] if n else None, len(m), len(children[n]), leaves[n], saved[n],
                    hashlib.sha256(ends[n].encode()).hexdigest()) for n, m in members.items()), key=key)


def found(spark, turns, conversations=None):
    names = conversations and spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    rows = conversation_trie(spark.createDataFrame([(*t, 1, 1) for t in turns], TURNS), names).collect()
    return sorted(map(tuple, rows), key=lambda row: tuple(-1 if v is None else v for v in row))


@pytest.fixture(params=[1, 4, 13])
def ranges(spark, request):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield request.param
    spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_over_many_ranges(spark, ranges, seed):
    """Made-up chats of few different turns; a third of them are the same chat."""
    rng, turns, names = random.Random(seed), [], list(range(0, 500, 3))
    for c in range(rng.choice([9, 400])):
        for t in range(rng.choice([0, 1, 2, 3, 9]) if c % 3 else 4):
            pick = rng.random() if c % 3 else 0.5
            turns.append((c, t, "user" if t % 2 == 0 else "assistant", ["a b", " one", "x y z", "", "four", "5 ,"][int(pick * 6)]))
    assert found(spark, turns, names) == plain_trie(turns, names)


def test_odd_turns(spark):
    turns = [(5, None, None, None), (5, 1, "user", "hi there"), (6, 0, "", ""), (6, 2, "user", "hi there"), (None, 1, "user", "x"),
             (7, 1, "user", "b"), (7, 1, "user", "b"), (8, 1, "use", "rb"), (-9, 1, "user", "b")]
    turns += [(10, i, "user", f"turn {i % 7}") for i in range(3000)] + [(11, i, "user", f"turn {i % 7}") for i in range(2990)]
    assert found(spark, turns) == plain_trie(turns)
    assert found(spark, []) == []
    assert found(spark, [], [4, 4, 3]) == plain_trie([], [3, 4])
