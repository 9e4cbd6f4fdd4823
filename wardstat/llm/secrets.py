"""Secrets found by regular expressions behind a trigram index.

From each rule's pattern follow the trigrams that every match must contain, as
alternatives of trigram sets. Postings say which documents hold a trigram;
those that hold a whole set are candidates, and only they are matched against
the pattern. Patterns without mandatory trigrams are matched everywhere.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import read_table, written


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts when its ``group`` has at least
    ``min_chars`` characters; others are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private-key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("code-host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat-token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("map-key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web-token", r"eyJ[A-Za-z0-9_-]{5,}\.eyJ[A-Za-z0-9_-]{5,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match contains all of at least one
    set. An empty set means that a match may contain no known trigram."""
    def within(items) -> list[frozenset[str]]:
        sets, literal = [frozenset()], ""
        for op, value in [*items, (None, None)]:
            if op is regex_parser.LITERAL:
                literal += chr(value).lower()
                continue
            own = frozenset(literal[i:i + 3] for i in range(len(literal) - 2))
            sets, literal = [s | own for s in sets], ""
            inner = [frozenset()]
            if op is regex_parser.SUBPATTERN:
                inner = within(value[3])
            elif op is regex_parser.BRANCH:
                inner = [s for branch in value[1] for s in within(branch)]
            elif op is regex_parser.MAX_REPEAT and value[0] > 0:
                inner = within(value[2])
            sets = [s | i for s in sets for i in inner]
        return sets
    found = set(within(regex_parser.parse(pattern)))
    return sorted((s for s in found if not any(o < s for o in found)), key=sorted)


def _candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``id, kinds``: the rules whose trigrams a document holds."""
    sets = [(r.kind, n, sorted(s)) for r in rules for n, s in enumerate(trigram_query(r.pattern)) if s]
    wanted = sorted({t for _, _, s in sets for t in s})
    held = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in wanted)))
    postings = docs.select("id", F.lower("body").alias("lower")).select("id", F.explode(held).alias("trigram"))
    asked = docs.sparkSession.createDataFrame(
        [(t, kind, n, len(s)) for kind, n, s in sets for t in s], "trigram string, kind string, set int, size int")
    return (
        postings.join(F.broadcast(asked), "trigram")  # a few rows for each rule
        .groupBy("id", "kind", "set", "size").agg(F.count_distinct("trigram").alias("met"))
        .filter("met = size").groupBy("id").agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(body: Column, rule: Rule, order: int) -> Column:
    """Spans of the rule's matches, leftmost first and without overlap."""
    pattern = F.lit(rule.pattern)
    gaps = F.transform(F.split(body, rule.pattern, -1), lambda g: F.length(g))
    matches = F.arrays_zip(
        gaps.alias("gap"), F.transform(F.regexp_extract_all(body, pattern, F.lit(0)), lambda m: F.length(m)).alias("size"),
        F.transform(F.regexp_extract_all(body, pattern, F.lit(rule.group)), lambda m: F.length(m)).alias("checked"))
    span = lambda start, end: F.struct(
        start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def add(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + F.coalesce(match["size"], F.lit(0))
        return F.struct(end.alias("at"), F.when(
            match["checked"] >= rule.min_chars, F.concat(state["found"], F.array(span(start, end)))
        ).otherwise(state["found"]).alias("found"))

    return F.when(body.rlike(rule.pattern), F.aggregate(
        matches, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"])).otherwise(none)


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in every text.

    Returns one row per input row: ``<id_col>`` and ``found``, an array of
    ``(start, order, end, kind)`` sorted by start, then by the rules' order;
    offsets count code points and ``end`` is exclusive. Null and empty texts
    have no secrets; texts without an identifier are matched against every rule
    and texts that share one against the rules that any of them needs. Other
    columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    # Written, so that its true size decides how it joins: as a broadcast only while it is small.
    candidates = written(_candidates(rows.filter("id is not null"), rules))
    everywhere = {r.kind for r in rules if frozenset() in trigram_query(r.pattern)}
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(F.col("body"), rule, order)
        if rule.kind not in everywhere:
            asked = F.col("id").isNull() | F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))
            spans = F.when(asked, spans)
        found.append(F.coalesce(spans, F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")))
    return rows.join(candidates, "id", "left").select(
        F.col("id").alias(id_col), F.array_sort(F.concat(*found)).alias("found"))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and spans of the secrets in every document."""
    found = secret_spans(read_table(spark, base_dir, "documents"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *(number(k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
