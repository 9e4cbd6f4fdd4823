"""Toxicity by a chain of linear classifiers, one for each category.

Categories are predicted in a fixed order, and each model also sees the
probabilities of the categories before it. While training, these come from
models that were fitted on the other folds, so later models learn from
predictions as good as those that they will get. Features say which beginnings
of words a text contains; the whole text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.quality import labelled_sample
from wardstat.llm.tables import prepare_workers, read_table

#: Words that tell kinds of toxic text apart; each kind is a category before the general one.
CATEGORY_WORDS = {
    "insult": ("idiot", "moron", "stupid", "loser", "clown"),
    "contempt": ("trash", "scum", "worthless", "disgusting", "pathetic"),
}
CATEGORIES = (*CATEGORY_WORDS, "toxic")
PREFIX_BYTES = (4, 6, 8)
HASH_BITS = 20
SAMPLE_ROWS = 6000
FEATURES = 150
FOLDS = 5
TOXIC = 0.5
_BLOCK = 1 << 20
_FOLDED = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)
_IN_WORD = np.array([c >= 128 or chr(c).isalnum() for c in range(256)])


def word_starts(text: str | None) -> np.ndarray:
    """Hashes of the first 4, 6 and 8 bytes at each word's start."""
    raw = (text or "").encode("utf-8", "replace")
    found = []
    for at in range(0, len(raw), _BLOCK):
        part = _FOLDED[np.frombuffer(b" "[at > 0:] + raw[max(at - 1, 0):at + _BLOCK + 7] + bytes(8), np.uint8)]
        inside = _IN_WORD[part]
        first = np.flatnonzero(inside[1:_BLOCK + 1] & ~inside[:_BLOCK][:len(part) - 1]) + 1
        first = first[first <= len(part) - 8]
        whole = np.lib.stride_tricks.sliding_window_view(part, 8)[first].copy().view("<u8").ravel()
        for n in PREFIX_BYTES:
            mixed = (whole << np.uint64(64 - 8 * n)) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            found.append(mixed >> np.uint64(64 - HASH_BITS))
    return np.concatenate(found).astype(np.int32) if found else np.empty(0, np.int32)


def _fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the bias."""
    x = np.c_[x, np.ones(len(x))]
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-5:
            break
    return w


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


class ClassifierChain:
    """One linear model for each category, in order."""

    def __init__(self, starts: list[np.ndarray], labels: np.ndarray, features: int = FEATURES, folds: int = FOLDS):
        """``starts`` are the distinct :func:`word_starts` of each text,
        ``labels`` has a column for each category."""
        self.slot = np.full(1 << HASH_BITS, -1, np.int32)
        if not len(starts):
            self.models = [np.r_[np.zeros(k + 1), -30.0] for k in range(labels.shape[1])]
            self.slot[0] = 0
            return
        chosen: set[int] = set()
        for y in labels.T:  # the word starts whose share differs most between the two sides
            sides = [np.bincount(np.concatenate([s for s, v in zip(starts, y, strict=True) if v == side]
                                                or [np.empty(0, np.int32)]), minlength=1 << HASH_BITS) for side in (0, 1)]
            share = [n / max(1, (y == side).sum()) for side, n in enumerate(sides)]
            spread = np.sqrt((sides[0] + sides[1] + 3) / len(y))
            chosen.update(np.argsort(-np.abs(share[1] - share[0]) / spread, kind="stable")[:features].tolist())
        self.slot[sorted(chosen)] = np.arange(len(chosen))
        x, fold, self.models = self._matrix(starts), np.arange(len(starts)) % folds, []
        for y in labels.T:
            self.models.append(_fit_linear(x, y))
            unseen = np.empty(len(x))
            for k in range(folds):
                if (fold == k).any():
                    unseen[fold == k] = _probability(x[fold == k], _fit_linear(x[fold != k], y[fold != k]))
            x = np.c_[x, unseen]

    def _matrix(self, starts: list[np.ndarray]) -> np.ndarray:
        x = np.zeros((len(starts), self.slot.max() + 1), np.float32)
        for row, s in zip(x, starts, strict=True):
            at = self.slot[s]
            row[at[at >= 0]] = 1
        return x

    def predict(self, texts: pd.Series) -> np.ndarray:
        """Probabilities of the categories, one column each."""
        x, width = self._matrix([word_starts(t) for t in texts]), self.slot.max() + 1
        for model in self.models:
            x = np.c_[x, _probability(x, model)]
        return x[:, width:]


def category_labels(text: Column, toxic: Column) -> list[Column]:
    """A label for each category: toxic texts with one of its words, and last
    the toxic label itself."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    kinds = [(toxic == 1) & lower.rlike(rf"\b(?:{'|'.join(words)})\b") for words in CATEGORY_WORDS.values()]
    return [*(k.cast("int") for k in kinds), toxic.cast("int")]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ClassifierChain:
    """A chain fitted on at most ``sample_rows`` documents with a label in
    ``labels.toxic``, a fifth of the labels being left for tests. Only hashes of
    their word starts reach the driver. Without labels no text counts as toxic."""
    prepare_workers(docs.sparkSession)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["labels"]].assign(starts=[np.unique(word_starts(t)).tobytes() for t in batch["text"]])

    sample = labelled_sample(docs, labels, ["toxic"], sample_rows)
    rows = sample.select("text", F.array(*category_labels(F.col("text"), F.col("toxic"))).alias("labels")).mapInPandas(
        hashed, "labels array<int>, starts binary").collect()
    rows.sort(key=lambda r: (r.starts, r.labels))  # one result whatever the order of the tasks
    return ClassifierChain([np.frombuffer(r.starts, np.int32) for r in rows],
                           np.array([r.labels for r in rows], np.float64).reshape(-1, len(CATEGORIES)))


def toxicity(docs: DataFrame, chain: ClassifierChain, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability of each category for every text.

    Returns one row per input row: ``<id_col>``, a double column for each of
    ``CATEGORIES`` and ``predicted`` (1 where ``toxic`` is at least 0.5). Null
    and empty texts are scored as texts without words; null and repeated
    identifiers stay as they are. Other columns are ignored.
    """
    @F.pandas_udf("array<double>")
    def predict(texts: pd.Series) -> pd.Series:
        return pd.Series(list(chain.predict(texts).astype(np.float64)), dtype=object)

    scored = docs.select(F.col(id_col).alias("id"), predict(F.col(text_col)).alias("p"))
    return scored.select(F.col("id").alias(id_col), *(F.get("p", F.lit(k)).alias(c) for k, c in enumerate(CATEGORIES)),
                         (F.get("p", F.lit(len(CATEGORIES) - 1)) >= TOXIC).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document by category."""
    docs = read_table(spark, base_dir, "documents")
    return toxicity(docs, fit_toxicity(docs, read_table(spark, base_dir, "labels")))
