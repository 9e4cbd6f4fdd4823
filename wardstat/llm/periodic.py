"""Texts that repeat themselves: runs of words with a period.

A run of period q is a stretch of words in which words q apart are the same. Each
word of a run that holds its period three times occurs three times in it. So words
that occur less often in a segment of the text belong to no run there and split the
segment; the parts are split again by their own counts, until nothing changes. In
what is left a scan finds at which lag each window of words comes back. A run of
period q shows as neighbouring windows, at least q words wide, that all come back
after exactly q words. Windows double in width from scan to scan, so a text of n
words takes about log(n) sorts of the windows that recur at all.

Short texts are searched together, as one line of words with a gap after each text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from wardstat.llm.tables import prepare_workers

MIN_WORDS = 24
MIN_REPEATS = 3
#: A round of splitting that removes less than this share of the words is the last one. The scan is exact either way.
LEAST_SPLIT = 0.01
#: Texts are searched together up to about this many bytes, so that memory does not depend on the size of a batch.
PART_BYTES = 1 << 20
_RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])


def _counts(keys: np.ndarray) -> np.ndarray:
    """How often each element's value occurs."""
    if keys.max(initial=0) < 4 * len(keys):
        return np.bincount(keys)[keys]
    _, at, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[at]


def frequent_segments(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """Positions of the words that can belong to a run, in order. Neighbouring
    positions are one segment: at least ``min_words`` words, of which nearly every
    one occurs ``min_repeats`` times in the segment."""
    at, removed = np.flatnonzero(words >= 0), len(words)
    while len(at) and removed > LEAST_SPLIT * len(at):
        segment = np.cumsum(np.diff(at, prepend=at[0]) != 1)
        keep = np.bincount(segment)[segment] >= min_words
        keep[keep] = _counts(segment[keep] * (int(words.max()) + 1) + words[at[keep]]) >= min_repeats
        removed = len(at) - int(keep.sum())
        at = at[keep]
    return at


def word_runs(words: np.ndarray, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS) -> np.ndarray:
    """All runs in ``words`` (whole numbers from 0, or -1 for a gap that no run
    crosses), as rows ``start, length, period`` sorted by start and period.

    A run has the smallest period that fits, cannot be made longer on either side,
    and has at least ``min_words`` words and ``min_repeats`` periods.
    """
    if min_repeats < 3 or min_words < 3:
        raise ValueError("runs need three periods and three words at least")
    at = frequent_segments(words, min_words, min_repeats)
    found = [np.empty((0, 3), np.int64)]
    if len(at):
        # Segments side by side, with a word of its own between them, so that no window across it recurs.
        gap = np.flatnonzero(np.diff(at) != 1) + 1
        n_words = int(words.max()) + 1
        window = np.insert(words[at], gap, n_words + np.arange(len(gap)))
        origin = np.insert(at, gap, -1)
        width, n = 1, len(window)
        while True:
            live = np.flatnonzero(window >= 0)
            order = live[np.argsort(window[live], kind="stable")]
            same = window[order[1:]] == window[order[:-1]]
            lag = np.zeros(n + 1, np.int64)
            lag[order[:-1][same]] = np.diff(order)[same]
            cut = np.flatnonzero(np.diff(lag, prepend=0))
            start, period = cut[:-1], lag[cut[:-1]]
            length = np.diff(cut) + period + width - 1
            fits = (period > width // 2) & (period <= width) & (length >= np.maximum(min_words, min_repeats * period))
            found.append(np.c_[origin[start], length, period][fits])
            # Wider windows recur only where both of their halves do.
            recurs = np.zeros(n, bool)
            recurs[order[1:][same]] = recurs[order[:-1][same]] = True
            pairs = np.flatnonzero(recurs[:-width] & recurs[width:]) if width < n else live[:0]
            if not len(pairs) or min_repeats * (width + 1) > n:
                break
            _, ranks = np.unique(window[pairs] * (int(window.max()) + 1) + window[pairs + width], return_inverse=True)
            window = np.full(n, -1, np.int64)
            window[pairs] = ranks
            width *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _counted(chosen: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many elements are chosen before each of ``ends``."""
    return np.cumsum(np.append(False, chosen), dtype=np.int32)[ends]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and where those of each text begin and end."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    words = split.flatten()
    # White space at either end of a text leaves an empty word there.
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(filled), _counted(filled, split.offsets.to_numpy())


def _read(texts: pa.Array, min_words: int, min_repeats: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without their repetitions."""
    words, ends = _split(texts)
    line = np.insert(words.dictionary_encode().indices.to_numpy().astype(np.int64), ends[1:], -1)
    first = ends + np.arange(len(ends))
    runs = word_runs(line, min_words, min_repeats)
    inside = np.zeros(len(line) + 1, np.int32)
    np.add.at(inside, runs[:, 0] + runs[:, 2], 1)
    np.add.at(inside, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(inside[:-1])[line >= 0] == 0
    collapsed = pa.ListArray.from_arrays(_counted(kept, ends), words.filter(kept))
    found = np.searchsorted(runs[:, 0], first).astype(np.int32)
    runs[:, 0] -= np.repeat(first[:-1], np.diff(found))
    return pa.ListArray.from_arrays(found, pa.StructArray.from_arrays(list(runs.T), _RUN.names)), pc.binary_join(collapsed, " ")


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS,
                  min_repeats: int = MIN_REPEATS) -> DataFrame:
    """The runs of every text, and the text without their repetitions.

    Words are what stands between ASCII white space. Returns one row per input row:
    ``<id_col>``; ``runs``, an array of ``(start, length, period)`` in words from 0,
    sorted by start and period; and ``collapsed``, the words joined by single spaces,
    without those that a run holds after its first period. Null and empty texts have no
    words and no runs; null and repeated identifiers stay as they are. Other columns are
    ignored.
    """
    prepare_workers(docs.sparkSession)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    schema = StructType([rows.schema["id"], StructField("runs", ArrayType(_RUN)), StructField("collapsed", StringType())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.string())
            part = np.cumsum(pc.binary_length(texts).fill_null(0), dtype=np.int64) // PART_BYTES
            for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]):
                yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], *_read(texts[start:end], min_words, min_repeats)],
                                                 schema.names)

    return rows.mapInArrow(read, schema).withColumnRenamed("id", id_col)


def _exponent_order(run: Column) -> Column:
    """Sorts the run with most periods first, then by start and period. Equal
    fractions below 1 are equal doubles, so the order is exact."""
    return F.struct(-F.floor(run["length"] / run["period"]), -(run["length"] % run["period"]) / run["period"],
                    run["start"], run["period"], run["length"].alias("length"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs of every document, its run with most periods, and digests of
    all its runs and of the text without repetitions."""
    best = F.array_min(F.transform("runs", _exponent_order))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"),
        F.col("best.length").alias("length"), F.col("best.period").alias("period"),
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
