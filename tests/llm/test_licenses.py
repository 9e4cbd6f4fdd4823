"""Licence places against a plain scan of word lists."""

from __future__ import annotations

import random
import re

from wardstat.llm.licenses import NOTICES, license_places


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_places_match_a_plain_scan(documents):
    rng = random.Random(4)
    phrases = ["Released under the MIT License.", "Apache License, Version 2.0", "CC BY-NC 4.0", "mit", "under the",
               "license", "Größe", "cc by", "CC\nBY\nNC cc by nc", "GNU General Public License, version 3"]
    rows = [(0, None), (1, ""), (2, "cc by nc"), (3, "nc cc by"), (4, "MIT License: " + NOTICES[3].wording.upper())]
    rows += [(i, " ".join(rng.choices(phrases, k=i % 40 * (50 if i == 60 else 1)))) for i in range(5, 80)]
    found = {r.doc_id: r for r in license_places(documents(rows)).collect()}
    short = [n for n in NOTICES if n.base]
    for i, text in rows:
        own = words(text)
        want = sorted((k, n.label) for n in short for k in range(len(own)) if own[k:k + len(n.words)] == n.words)
        assert (found[i].n_words, [(p.start, p.label) for p in found[i].places if p.base]) == (len(own), want), i
    assert [(p.start, p.label, p.likeness) for p in found[4].places] == [(2, "mit", 1.0)]
    assert any(p.label == "gpl-3" for r in found.values() for p in r.places)


def test_changed_notice_keeps_its_label(documents):
    text = "x " + NOTICES[11].wording.replace("permitted", "allowed").replace("redistribution", "Distribution")
    place, = license_places(documents([(None, text)])).first().places
    assert (place.label, place.start) == ("bsd", 1) and 0.8 < place.likeness < 1
    assert license_places(documents([])).collect() == []
