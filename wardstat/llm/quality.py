"""Text quality judged by a small convolutional network over raw bytes.

Every text is read in full, in chunks of ``CHUNK`` byte positions. A chunk
reads on into the next one by the width of a filter less one byte, so no
position is lost between them. In a chunk each learned filter keeps its largest
response; a small dense layer turns these into one logit, and the mean over all
chunks gives the text's probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import prepare_workers, read_table

CHUNK = 512
WIDTH = 5
FILTERS = 24
HIDDEN = 16
SAMPLE_ROWS = 4000
EPOCHS = 12
ACCEPTED = 0.3
_ROWS = 32


def _chunks(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping chunks of a text's bytes and how many filter positions each has."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace") + bytes(WIDTH), np.uint8)
    positions = len(raw) - WIDTH + 1
    n = -(-positions // CHUNK)
    padded = np.zeros(n * CHUNK + WIDTH - 1, np.uint8)
    padded[:len(raw)] = raw[:len(padded)]
    rows = np.lib.stride_tricks.sliding_window_view(padded, CHUNK + WIDTH - 1)[::CHUNK]
    sizes = np.full(n, CHUNK, np.float32)
    sizes[-1] = positions - (n - 1) * CHUNK
    return rows, sizes


class ByteNetwork:
    """Filters over bytes, max-pooling and a dense layer, in numpy."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        self.weights = {
            "filters": draw(WIDTH, 256, FILTERS, scale=0.3), "dense": draw(FILTERS + 1, HIDDEN, scale=0.3),
            "dense_bias": np.zeros(HIDDEN, np.float32), "out": draw(HIDDEN, scale=0.3), "bias": np.zeros(1, np.float32)}

    def _rounded(self) -> tuple[np.ndarray, np.ndarray]:
        """The filters as 16-bit integers, eight to an element so that one
        look-up serves eight filters, and each filter's scale."""
        w = self.weights["filters"]
        scale = 32_000 / np.abs(w).max(axis=1).sum(axis=0)
        eights = np.round(w * scale).astype(np.int16).reshape(WIDTH, 256, -1, 8)
        return np.ascontiguousarray(eights.transpose(2, 0, 1, 3)).view(np.complex128)[..., 0], scale

    def _pooled(self, chunks: np.ndarray, sizes: np.ndarray, positions: bool = False) -> list[np.ndarray]:
        """Largest response of each filter in each chunk; with ``positions``
        also where it is."""
        tables, scale = self._rounded()
        most = np.empty((len(chunks), FILTERS), np.int16)
        at = np.empty((len(chunks), FILTERS), np.int64) if positions else None
        for i in range(0, len(chunks), _ROWS):
            rows = chunks[i:i + _ROWS].astype(np.intp)
            here = [np.ascontiguousarray(rows[:, k:k + CHUNK]) for k in range(WIDTH)]
            cut = [(j, int(size)) for j, size in enumerate(sizes[i:i + _ROWS]) if size < CHUNK]
            for eight, table in enumerate(tables):
                sums = np.take(table[0], here[0], mode="clip").view(np.int16).reshape(len(rows), CHUNK, 8)
                for k in range(1, WIDTH):
                    sums += np.take(table[k], here[k], mode="clip").view(np.int16).reshape(sums.shape)
                for j, size in cut:
                    sums[j, size:] = -32_768
                to = np.s_[i:i + _ROWS, 8 * eight:8 * eight + 8]
                if at is not None:
                    at[to] = sums.argmax(axis=1)
                width = CHUNK
                while width > 1:
                    width //= 2
                    np.maximum(sums[:, :width], sums[:, width:2 * width], out=sums[:, :width])
                most[to] = sums[:, 0]
        return [(most / scale).astype(np.float32)] + ([at] if positions else [])

    def _dense(self, pooled: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        w = self.weights
        inputs = np.c_[pooled, np.log2(sizes) - 6].astype(np.float32)
        hidden = np.maximum(inputs @ w["dense"] + w["dense_bias"], 0)
        return inputs, hidden, hidden @ w["out"] + w["bias"][0]

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability that each text is good."""
        found: list[np.ndarray] = []
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def score() -> None:
            chunks, sizes = (np.concatenate(x) for x in zip(*waiting, strict=True))
            doc = np.repeat(np.arange(len(waiting)), [len(x[1]) for x in waiting])
            logits = self._dense(self._pooled(chunks, sizes)[0], sizes)[2]
            mean = np.bincount(doc, logits * sizes) / np.bincount(doc, sizes)
            found.append(1 / (1 + np.exp(-np.clip(mean, -30, 30))))
            waiting.clear()

        for text in texts:
            waiting.append(_chunks(text))
            if sum(len(x[1]) for x in waiting) >= 4 * _ROWS:
                score()
        if waiting:
            score()
        return np.concatenate(found) if found else np.empty(0)

    def fit(self, parts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS,
            seed: int = 0) -> ByteNetwork:
        """Adam on the log loss of texts, given as their chunks; only the position
        that won the pooling passes a gradient on to its filter."""
        rng, w = np.random.default_rng(seed), self.weights
        if len(set(labels.tolist())) < 2:  # nothing to tell apart: one probability for all
            w["out"][:], w["bias"][:] = 0, 30 if labels.sum() == len(labels) else -30
            return self
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
        step, batch = 0, 32
        for epoch in range(epochs):
            order, rate = rng.permutation(len(parts)), 0.01 * (1 - epoch / epochs) + 0.0005
            for i in range(0, len(order), batch):
                chosen = order[i:i + batch]
                chunks, sizes = (np.concatenate(x) for x in zip(*(parts[j] for j in chosen), strict=True))
                doc = np.repeat(np.arange(len(chosen)), [len(parts[j][1]) for j in chosen])
                share = sizes / np.bincount(doc, sizes)[doc]
                pooled, at = self._pooled(chunks, sizes, positions=True)
                inputs, hidden, logits = self._dense(pooled, sizes)
                p = 1 / (1 + np.exp(-np.bincount(doc, logits * share)))
                d = ((p - labels[chosen])[doc] * share / len(chosen)).astype(np.float32)
                d_hidden = np.outer(d, w["out"]) * (hidden > 0)
                d_pooled = (d_hidden @ w["dense"].T)[:, :FILTERS]
                d_filters = np.zeros_like(w["filters"])
                for k in range(WIDTH):
                    np.add.at(d_filters[k], (np.take_along_axis(chunks, at + k, 1), np.arange(FILTERS)), d_pooled)
                grads = {"filters": d_filters, "dense": inputs.T @ d_hidden, "dense_bias": d_hidden.sum(0),
                         "out": hidden.T @ d, "bias": d.sum(keepdims=True)}
                step += 1
                for name, g in grads.items():
                    m, v = moments[name]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    w[name] -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
        return self

    def score(self, text: Column) -> Column:
        """The column's probability to be good text."""
        @F.pandas_udf("double")
        def probability(texts: pd.Series) -> pd.Series:
            return pd.Series(self.scores(texts))
        return probability(text)


def held_out(doc_id: Column) -> Column:
    """Whether a labelled document is kept from training: a fifth of all."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label_cols: list[str], rows: int) -> DataFrame:
    """At most ``rows`` labelled training documents, ``text`` and the label
    columns, chosen by a hash of their identifiers."""
    known = labels.filter(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()).dropna(subset=label_cols)
    chosen = known.select("doc_id", *label_cols).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", *label_cols)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ByteNetwork:
    """A network fitted on the whole texts of at most ``sample_rows`` labelled
    documents, which reach the driver. Labels come from ``labels.quality`` and join on ``doc_id``; null
    labels are left out. Without labels of both kinds every text gets one score:
    near 1, or near 0 when all labels are 0."""
    prepare_workers(docs.sparkSession)

    def chunked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [_chunks(t) for t in batch["text"]]
            yield pd.DataFrame({"quality": batch["quality"], "chunks": [c.tobytes() for c, _ in parts],
                                "sizes": [s.tobytes() for _, s in parts]})

    sample = labelled_sample(docs, labels, ["quality"], sample_rows)
    rows = sample.mapInPandas(chunked, "quality int, chunks binary, sizes binary").collect()
    rows.sort(key=lambda r: (r.chunks, r.quality))  # one result whatever the order of the tasks
    parts = [(np.frombuffer(r.chunks, np.uint8).reshape(-1, CHUNK + WIDTH - 1), np.frombuffer(r.sizes, np.float32))
             for r in rows]
    return ByteNetwork().fit(parts, np.array([r.quality for r in rows], np.float32))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, base_dir, "documents")
    network = fit_quality(docs, read_table(spark, base_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), network.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
