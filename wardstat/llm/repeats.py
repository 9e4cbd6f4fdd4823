"""Removes passages that repeat earlier text, with a run-length suffix index.

Every window of ``MATCH_BYTES`` bytes is filed under its anchor, the 32-byte
gram in it with the smallest hash. Equal windows have equal anchors, so only
stretches of windows that share an anchor need to be compared. Most are unique
or repeat as a whole, which a digest shows. What is left goes into indexes: the
Burrows-Wheeler transform of the stretches, reduced to its runs. At the run ends
it is known which suffix comes before and how much both share; streaming over
the text, these samples give the longest match at every position, and matches of
full length are marked. Where very many different stretches share the same bytes,
as around a common footer, they would not fit one index; there each window is
compared by its digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.tables import prepare_workers, read_table, written

MATCH_BYTES = 100
GRAM = 32
_GRAMS = MATCH_BYTES - GRAM + 1
_HALF = _GRAMS // 2
_BLOCK = 1 << 22
INDEX_BYTES = 1 << 20
_FOUND = ["id", "start", "windows", "key", "bytes"]


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def stretches(raw: np.ndarray) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share an anchor: the anchor's hash, a digest of
    the stretch's bytes, the first window's start, the number of windows, and
    how far behind the first start the anchor lies."""
    parts = []
    for at in range(0, len(raw) - MATCH_BYTES + 1, _BLOCK):
        part = raw[at:at + _BLOCK + MATCH_BYTES - 1]
        gram, size, base = part.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
        while size < GRAM:
            gram = gram[:-size] * np.uint64(base) + gram[size:]
            size, base = 2 * size, base * base % (1 << 64)
        gram = (gram ^ (gram >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        gram ^= gram >> np.uint64(32)
        place = np.arange(len(gram), dtype=np.uint64)
        anchor = (_least(gram >> np.uint64(24) << np.uint64(24) | place, _GRAMS) & np.uint64((1 << 24) - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        windows, text = np.diff(np.r_[first, len(anchor)]), memoryview(part)
        digests = [xxhash.xxh3_64_intdigest(text[s:s + n + MATCH_BYTES - 1])
                   for s, n in zip(first.tolist(), windows.tolist(), strict=True)]
        parts.append((gram[anchor[first]].view(np.int64), np.array(digests, np.uint64).view(np.int64), first + at,
                      windows, anchor[first] - first))
    if not parts:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    return tuple(np.concatenate(p) for p in zip(*parts, strict=True))


def _first_here(anchor: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Which stretches are the first of their content in their text."""
    order = np.lexsort((np.arange(len(anchor)), digest, anchor))
    a, d = anchor[order], digest[order]
    first = np.empty(len(anchor), bool)
    first[order] = np.r_[True, (a[1:] != a[:-1]) | (d[1:] != d[:-1])][:len(anchor)]
    return first


def _filed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The stretches of each text, repeats inside the text left out."""
    names = ("anchor", "digest", "start", "windows", "behind")
    for batch in batches:
        parts, rows = [], []
        for text in batch["body"]:
            found = stretches(_bytes(text))
            first = _first_here(*found[:2])
            parts.append([f[first] for f in found])
            rows.append(int(first.sum()))
        if sum(rows):
            columns = dict(zip(names, map(np.concatenate, zip(*parts, strict=True)), strict=True))
            yield pd.DataFrame({**columns, "id": batch["id"].repeat(rows).array})


def _open_halves(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of stretches that may repeat in part. Windows that reach far to
    the left of the anchor and those that reach far to the right are filed apart,
    under all the bytes that they must share."""
    for batch in batches:
        rows = []
        for doc, text, marks in zip(batch["id"], batch["body"], batch["open"], strict=True):
            raw = _bytes(text).tobytes()
            for mark in marks:
                lo, hi = mark["start"], mark["start"] + mark["windows"]
                at = lo + mark["behind"]
                cut = min(max(at - _HALF + 1, lo), hi)
                for start, end, key in ((lo, cut, at - _HALF), (cut, hi, at)):
                    if start < end:
                        rows.append((xxhash.xxh3_64_intdigest(raw[key:key + GRAM + _HALF], key == at) - (1 << 63), doc,
                                     start, raw[start:end + MATCH_BYTES - 1]))
        yield pd.DataFrame(rows, columns=["key", "id", "start", "bytes"])


class RunLengthIndex:
    """Run-compressed Burrows-Wheeler transform of several texts, each shorter
    than 224 bytes, with samples where its runs begin."""

    def __init__(self, texts: list[bytes]):
        sizes = np.array([len(t) + 1 for t in texts])
        self.size = int(sizes.sum())
        symbols = np.zeros(self.size + 8, np.int64)  # 0 ends a text
        inside = np.ones(self.size, bool)
        inside[np.cumsum(sizes) - 1] = False
        symbols[:self.size][inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
        order, levels = self._sorted(symbols)
        before = symbols[order - 1]
        heads = np.flatnonzero(np.r_[True, before[1:] != before[:-1]] | (before == 0) | (order == 0))
        suffix, previous = order[heads], order[heads - 1]
        shared = self._shared(symbols, levels, suffix, previous)
        shared[0] = 0  # the very first suffix has none before it
        by_place = np.argsort(suffix)
        self.sampled, self.previous, self.shared = suffix[by_place], previous[by_place], shared[by_place]

    @staticmethod
    def _sorted(symbols: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """Suffix order by doubling, and the ranks by the first 7, 14, ... symbols.
        Suffixes that reach the end of their text are told apart by place."""
        n = len(symbols) - 8
        key, ended = np.zeros(n, np.int64), np.zeros(n, bool)
        for k in range(7):
            key = key << 9 | np.where(ended, 0, symbols[k:n + k])
            ended |= symbols[k:n + k] == 0
        depth, levels = 7, []
        while True:
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            new = np.r_[True, ordered[1:] != ordered[:-1]]
            if depth == 7:
                new |= ended[order]
            rank = np.zeros(n + 1, np.int64)
            rank[order] = np.cumsum(new)
            levels.append((depth, rank))
            if new.all() or depth >= 224:
                return order, levels
            key = rank[:n] * (n + 1) + rank[np.minimum(np.arange(n) + depth, n)]
            depth *= 2

    @staticmethod
    def _shared(symbols: np.ndarray, levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols the suffixes at ``a`` and ``b`` have in common."""
        last, length = len(symbols) - 8, np.zeros(len(a), np.int64)
        for depth, rank in reversed(levels):
            length += depth * (rank[np.minimum(a + length, last)] == rank[np.minimum(b + length, last)])
        going = np.ones(len(a), bool)
        for _ in range(6):
            x = symbols[np.minimum(a + length, last)]
            going &= (x == symbols[np.minimum(b + length, last)]) & (x != 0)
            length += going
        return length

    def repeated(self, size: int = MATCH_BYTES) -> np.ndarray:
        """For each place in the texts, one after another with a symbol between
        them, whether the ``size`` bytes from there also start earlier."""
        # Between samples both the match and its source move on by one symbol.
        gaps = np.diff(np.r_[self.sampled, self.size])
        moved = np.arange(self.size) - np.repeat(self.sampled, gaps)
        matched = np.repeat(self.shared, gaps) - moved >= size
        source = np.where(matched, np.repeat(self.previous, gaps) + moved, np.arange(self.size))
        while True:  # follow the sources to one place for all equal strings
            further = source[source]
            if (further == source).all():
                break
            source = further
        earliest = np.arange(self.size)
        np.minimum.at(earliest, source, np.arange(self.size))
        return earliest[source] < np.arange(self.size)


def _matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows that repeat an earlier one; rows come sorted by key. Rows of a key
    with more bytes than one index takes are passed on with their bytes."""
    def matches(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows[rows.duplicated("key", keep=False)].sort_values(["id", "start"], kind="stable")
        if not len(rows):
            return rows.assign(windows=0)[_FOUND]
        texts = rows["bytes"].tolist()
        hit = np.r_[RunLengthIndex(texts).repeated(), False]
        edge = np.flatnonzero(np.diff(np.r_[False, hit].astype(np.int8)))
        begin, end = edge[::2], edge[1::2]
        offsets = np.r_[0, np.cumsum([len(t) + 1 for t in texts])]
        row = np.searchsorted(offsets, begin, "right") - 1
        return pd.DataFrame({"id": rows["id"].to_numpy()[row],
                             "start": rows["start"].to_numpy()[row] + begin - offsets[row], "windows": end - begin,
                             "key": rows["key"].to_numpy()[row], "bytes": None})

    held, size, crowded = [], 0, None
    for batch in batches:
        if crowded is not None:
            more = batch["key"] == crowded
            yield batch[more].assign(windows=0)[_FOUND]
            batch = batch[~more]
        if not len(batch):
            continue
        held.append(batch)
        size += int(batch["bytes"].map(len).sum())
        if size >= INDEX_BYTES:
            rows = pd.concat(held)
            last = rows["key"].iloc[-1]
            going_on = rows["key"] == last
            yield matches(rows[~going_on])
            held = [rows[going_on]]
            size = int(held[0]["bytes"].map(len).sum())
            if size >= INDEX_BYTES:
                yield held[0].assign(windows=0)[_FOUND]
                held, size, crowded = [], 0, last
    if held:
        yield matches(pd.concat(held))


def _single_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every window of the given stretches with a digest of its bytes."""
    for batch in batches:
        windows = batch["bytes"].map(len).to_numpy(np.int64) - MATCH_BYTES + 1
        digests = [xxhash.xxh3_64_intdigest(raw[s:s + MATCH_BYTES])
                   for raw, n in zip(batch["bytes"], windows.tolist(), strict=True) for s in range(n)]
        moved = np.arange(len(digests)) - np.repeat(np.cumsum(windows) - windows, windows)
        yield pd.DataFrame({"key": batch["key"].repeat(windows).array, "digest": np.array(digests, np.uint64).view(np.int64),
                            "id": batch["id"].repeat(windows).array,
                            "start": batch["start"].to_numpy().repeat(windows) + moved})


def _repeated_windows(crowded: DataFrame, id_type: str) -> DataFrame:
    """Windows of the stretches under crowded keys that repeat an earlier one:
    all but the first of each content."""
    windows = crowded.mapInPandas(_single_windows, f"key long, digest long, id {id_type}, start int")
    place = F.struct("id", "start")
    first = windows.groupBy("key", "digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1")
    return windows.join(first, ["key", "digest"]).filter(place != F.col("first")).select(
        "id", "start", F.lit(1).alias("windows"))


def _kept(text: str | None, marks: list | None) -> tuple[bytes, int, int]:
    """What is left of a text, and the number of bytes and runs removed."""
    raw = _bytes(text)
    anchor, digest, start, windows, _ = stretches(raw)
    again = ~_first_here(anchor, digest)
    marks = [] if marks is None else marks
    start = np.r_[start[again], np.array([m["start"] for m in marks], np.int64)].astype(np.int64)
    windows = np.r_[windows[again], np.array([m["windows"] for m in marks], np.int64)].astype(np.int64)
    change = np.bincount(start, minlength=len(raw) + 1) - np.bincount(start + windows + MATCH_BYTES - 1,
                                                                     minlength=len(raw) + 1)
    gone = np.cumsum(change)[:len(raw)] > 0
    return raw[~gone].tobytes(), int(gone.sum()), int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(raw) else 0


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the bytes that repeat earlier text.

    A byte goes when a string of 100 bytes covers it that also starts earlier:
    in a text with a smaller identifier, or before it in the same text. Texts with
    equal identifiers follow each other in the order of their content, and those
    without one come last. Matches are judged on the texts as given and never cross
    them. Null counts as empty. Other columns are ignored.

    Returns one row per input row: ``<id_col>, n_bytes, n_removed, n_spans``
    (runs of removed bytes) and ``kept`` (the remaining bytes).
    """
    prepare_workers(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"))
    if rows.groupBy("doc").count().filter("count > 1 or doc is null").isEmpty():
        placed = rows.withColumn("id", F.col("doc"))
    else:
        in_turn = rows.orderBy(F.col("doc").asc_nulls_last(), "body")
        placed = written(in_turn.withColumn("id", F.monotonically_increasing_id()))
    texts = placed.select("id", "body")
    doc_type, id_type = (placed.schema[c].dataType.simpleString() for c in ("doc", "id"))
    filed = texts.mapInPandas(
        _filed, f"anchor long, digest long, start int, windows short, behind short, id {id_type}")
    in_order = Window.partitionBy("anchor").orderBy("digest", "id", "start")
    content = Window.partitionBy("anchor")
    marks = written(
        filed.withColumn("repeats", F.coalesce(F.lag("digest").over(in_order) == F.col("digest"), F.lit(False)))
        .withColumn("varied", F.min("digest").over(content) != F.max("digest").over(content))
        .filter("repeats or varied").select("id", "start", "windows", "behind", "repeats"))
    mark = F.struct("start", "windows", "behind")
    undecided = marks.filter("not repeats").groupBy("id").agg(F.collect_list(mark).alias("open"))
    found = written(
        texts.join(undecided, "id")
        .mapInPandas(_open_halves, f"key long, id {id_type}, start int, bytes binary")
        .repartition("key").sortWithinPartitions("key")
        .mapInPandas(_matched, f"id {id_type}, start int, windows int, key long, bytes binary")
    )
    partly = found.filter("bytes is null").select("id", "start", "windows").unionByName(
        _repeated_windows(found.filter("bytes is not null"), id_type))
    removed = marks.filter("repeats").select("id", "start", F.col("windows").cast("int")).unionByName(partly)
    by_doc = removed.groupBy("id").agg(F.collect_list(F.struct("start", "windows")).alias("marks"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [_kept(t, m) for t, m in zip(batch["body"], batch["marks"], strict=True)]
            kept, gone, spans = zip(*parts, strict=True) if parts else ((), (), ())
            yield pd.DataFrame({id_col: batch["doc"], "n_bytes": [len(k) + g for k, g in zip(kept, gone, strict=True)],
                                "n_removed": gone, "n_spans": spans, "kept": kept})

    return placed.join(by_doc, "id", "left").select("doc", "body", "marks").mapInPandas(
        cut, f"`{id_col}` {doc_type}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    found = without_repeats(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
