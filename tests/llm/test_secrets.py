"""Secret spans against Python's regular expressions. All credentials here are
made up for the test."""

from __future__ import annotations

import random
import re

from wardstat.llm.secrets import RULES, secret_spans, trigram_query


def plain(text):
    spans = [(m.start(), k, m.end(), r.kind) for k, r in enumerate(RULES) for m in re.finditer(r.pattern, text or "")
             if len(m.group(r.group)) >= r.min_chars]
    return sorted(spans)


def test_spans_match_a_plain_scan(documents):
    rng = random.Random(6)
    parts = ["password=abcdef1", "PassWd : 'short'", "token: secret: abcdefgh", "api_key=\"A1b2c3d4\"", "apikey=xyz",
             "AKIA" + "A1" * 8, "AKIA12", "AKIAAKIA" + "Z" * 14, "0123456789abcdef" * 2, "deadbeef", "é😀", "plain words",
             "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a" * 36, "xoxb-0123456789-x", "eyJabcde.eyJabcde.sig",
             "secret=" + "0a" * 14, "password=", "=", "\n"]
    rows = [(0, None), (1, ""), (2, "token=abcdef"), (None, "x AKIA" + "B" * 16), (3, "é " * 40_000 + "secret=abcdef")]
    rows += [(i, rng.choice(["", " ", "x"]).join(rng.choices(parts, k=i % 30))) for i in range(4, 90)]
    out = secret_spans(documents(rows)).collect()
    assert {r.doc_id: list(map(tuple, r.found)) for r in out} == {i: plain(t) for i, t in rows}
    assert {k for r in out for *_, k in r.found} >= {r.kind for r in RULES} - {"map-key"}


def test_trigram_queries():
    assert trigram_query(r"AKIA[A-Z0-9]+") == [{"aki", "kia"}]
    assert trigram_query(r"[0-9a-f]{24,}") == [frozenset()]
    assert trigram_query(r"(?i:token|api_?key)\s*=") == [{"api", "key"}, {"tok", "oke", "ken"}]
    assert trigram_query(r"(?:abc)?x|abcd") == [frozenset()]


def test_empty_table(documents):
    assert secret_spans(documents([])).collect() == []
