"""Licence notices found through a positional index of rare words.

Each licence has known notices. Of every notice, the words that fewest
documents of the corpus contain go into an index with their positions. A file's
own occurrences of these words are looked up; where several of them agree on
the place at which a notice would start, its mandatory key phrase is compared
word by word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import read_table

RARE_WORDS = 3
_NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Notice:
    """Wording of a licence. ``key`` is the phrase that must stand in it
    unchanged (by default all of it); ``base`` marks short references."""

    label: str
    wording: str
    key: str = ""
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.wording.split()

    @property
    def key_words(self) -> list[str]:
        return (self.key or self.wording).split()

    @property
    def key_at(self) -> int:
        size = len(self.key_words)
        return next(i for i in range(len(self.words)) if self.words[i:i + size] == self.key_words)


NOTICES = (
    Notice("mit", "under the mit license", base=True),
    Notice("apache-2", "apache license version 2", base=True),
    Notice("cc-by-nc", "cc by nc", base=True),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
                  "and associated documentation files", "granted free of charge to any person obtaining a copy"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except "
                       "in compliance with the license", "apache license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl", "redistribute it and or modify it under the terms of the gnu general public license as published "
                  "by the free software foundation", "gnu general public license as published"),
    Notice("lgpl", "gnu lesser general public license"),
    Notice("agpl", "gnu affero general public license"),
    Notice("mpl-2", "mozilla public license v 2 0", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met", "in source and binary forms with or without"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                  "is hereby granted", "distribute this software for any purpose with or without fee"),
    Notice("cc-by-sa", "cc by sa"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain",
           "free and unencumbered software"),
)


def words_of(text: Column) -> Column:
    """Words of a text in lower case: runs of ASCII letters, ASCII digits and
    all characters beyond ASCII; null as empty."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _NOT_WORD), lambda w: w != "")


def _document_frequency(words: DataFrame, notices: tuple[Notice, ...]) -> dict[str, int]:
    """In how many documents each notice word occurs (at most one row for each
    distinct word of the notices)."""
    vocabulary = sorted({w for n in notices for w in n.words})
    found = F.array_distinct(F.filter("words", lambda w: w.isin(vocabulary)))
    counts = words.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts}


def _lit_map(entries: dict[str, Column]) -> Column:
    return F.create_map(*(c for k, v in entries.items() for c in (F.lit(k), v)))


def license_places(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """The notices in every text.

    Returns one row per input row: ``<id_col>, n_words`` and ``places``, an
    array of ``(start, label, base, likeness)`` in order, where ``start`` is
    the notice's first word (from 0) and ``likeness`` the share of its words
    found in place. Null and empty texts have no words and no places; a null
    identifier stays null. Other columns are ignored.
    """
    words = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    frequency = _document_frequency(words, notices)
    postings: dict[str, list[Column]] = {}
    needed = []
    for number, notice in enumerate(notices):
        short = notice.key == ""  # only whole short phrases: all their index words must agree
        seen = [frequency[w] or float("inf") for w in notice.words]  # words of no document find nothing
        rare = sorted(range(len(seen)), key=lambda i: (seen[i], i))[:RARE_WORDS]
        needed.append(len(rare) if short else 2)
        for at in rare:
            postings.setdefault(notice.words[at], []).append(
                F.struct(F.lit(number).alias("notice"), F.lit(at).alias("at")))
    index = _lit_map({w: F.array(*p) for w, p in postings.items()})
    column = lambda values: F.array(*map(F.lit, values))
    wording = F.array(*(column(n.words) for n in notices))
    keys = F.array(*(column(n.key_words) for n in notices))
    about = F.array(*(F.struct(F.lit(n.label).alias("label"), F.lit(n.base).alias("base"), F.lit(k).alias("needed"),
                               F.lit(n.key_at).alias("key_at"), F.lit(len(n.key_words)).alias("key_size"))
                      for n, k in zip(notices, needed, strict=True)))
    hits = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                    lambda h: h["word"].isin(sorted(postings)))
    votes = F.array_sort(F.flatten(F.transform("hits", lambda h: F.transform(
        F.element_at(index, h["word"]),
        lambda p: F.struct(p["notice"].alias("notice"), (h["at"] - p["at"]).alias("start"))))))

    def agreed(vote: Column, i: Column) -> Column:
        """The first of as many equal votes as the notice needs."""
        return ((i == 0) | (F.get("votes", i - 1) != vote)) & (
            F.get("votes", i + F.get(about, vote["notice"])["needed"] - 1) == vote)

    def has_key(vote: Column) -> Column:
        notice, key_start = F.get(about, vote["notice"]), vote["start"] + F.get(about, vote["notice"])["key_at"]
        return F.when(key_start >= 0, F.slice("words", key_start + 1, notice["key_size"])
                      == F.get(keys, vote["notice"])).otherwise(False)

    def place(vote: Column) -> Column:
        notice, own = F.get(about, vote["notice"]), F.get(wording, vote["notice"])
        in_place = F.filter(own, lambda w, i: F.when(
            vote["start"] + i >= 0, F.get("words", vote["start"] + i) == w).otherwise(False))
        return F.struct(F.greatest(vote["start"], F.lit(0)).cast("long").alias("start"), notice["label"].alias("label"),
                        notice["base"].alias("base"), (F.size(in_place) / F.size(own)).alias("likeness"))

    return (
        words.withColumn("hits", hits).withColumn("votes", votes)
        .select(F.col("id").alias(id_col), F.size("words").cast("long").alias("n_words"),
                F.array_sort(F.transform(F.filter(F.filter("votes", agreed), has_key), place)).alias("places"))
    )


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of short references."""
    found = license_places(read_table(spark, base_dir, "documents"))
    label = lambda places: F.array_join(
        F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform("base", lambda p: p["start"])
    return found.withColumn("base", F.filter("places", lambda p: p["base"])).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        label(F.col("base")).alias("base_labels"), label(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["likeness"])), F.lit(0.0)).alias("score"))
