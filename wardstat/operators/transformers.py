"""Fitted feature stages as Spark ML estimators and models.

Fitted state (means, deviations, vocabulary, idf) lives in JSON-serialisable
params, so every model saves and loads with Spark ML persistence, alone or
inside a ``PipelineModel``. Fitting reads only aggregates: the scaler two
numbers per column, the vocabulary at most ``vocabSize`` terms.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, HashingTF, NGram, Normalizer, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstat.config import TOKEN_PATTERN
from wardstat.functions.text import tokens
from wardstat.operators.profile import exact_medians, impute, medians_map


def english_stop_words() -> list[str]:
    """Spark's English stop-word list (needs a running session)."""
    return list(StopWordsRemover.loadDefaultStopWords("english"))


# --- standardisation -------------------------------------------------------

class _ScalerParams(HasInputCols):
    prefix = Param(Params._dummy(), "prefix", "prefix of the scaled output columns", TypeConverters.toString)

    def getPrefix(self) -> str:
        return self.getOrDefault(self.prefix)


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """z-scores with the training mean and population deviation (divide by
    n); a constant column is divided by 1. Nulls are taken as 0."""

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, prefix: str = ""):
        super().__init__()
        self._setDefault(prefix="")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "PopulationScalerModel":
        cols = self.getInputCols()
        vals = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols]
        row = dataset.agg(*[F.avg(v).alias(f"m{i}") for i, v in enumerate(vals)],
                          *[F.stddev_pop(v).alias(f"s{i}") for i, v in enumerate(vals)]).first()
        means = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
        sds = [float(row[f"s{i}"] or 0.0) for i in range(len(cols))]
        sds = [s if s > 0 else 1.0 for s in sds]
        return PopulationScalerModel(inputCols=cols, prefix=self.getPrefix(), means=means, stds=sds)


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "training means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "training population deviations (0 replaced by 1)",
                 TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, prefix: str = "", means=None, stds=None):
        super().__init__()
        self._setDefault(prefix="")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols, p = self.getInputCols(), self.getPrefix()
        m, s = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        return dataset.withColumns({
            f"{p}{c}": (F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(m[i])) / F.lit(s[i])
            for i, c in enumerate(cols)
        })


# --- imputation --------------------------------------------------------------

class MedianImputer(Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the exact median of each input column. Rows are told apart by
    ``hadm_id``."""

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "MedianImputerModel":
        cols = self.getInputCols()
        medians = medians_map(exact_medians(dataset, cols)) if cols else {}
        return MedianImputerModel(inputCols=cols, medians=[math.nan if medians[c] is None else medians[c] for c in cols])


class MedianImputerModel(Model, HasInputCols, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces nulls by the learned medians and makes the columns doubles; a
    column that had no values when it was learned stays null."""

    medians = Param(Params._dummy(), "medians", "learned medians (NaN without values)", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, medians=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        learned = zip(self.getInputCols(), self.getOrDefault(self.medians), strict=True)
        return impute(dataset, {c: None if math.isnan(m) else m for c, m in learned})


# --- TF-IDF ----------------------------------------------------------------

class _TfidfParams(HasInputCol, HasOutputCol):
    stopWords = Param(Params._dummy(), "stopWords", "tokens removed before counting", TypeConverters.toListString)

    def getStopWords(self) -> list[str]:
        return self.getOrDefault(self.stopWords)


def _token_column(text: str, stop_words: Sequence[str]):
    toks = tokens(text, TOKEN_PATTERN)
    if stop_words:
        stop = F.array(*[F.lit(w) for w in stop_words])
        toks = F.filter(toks, lambda t: ~F.array_contains(stop, t))
    return toks


class TfidfVectorizer(Estimator, _TfidfParams, DefaultParamsReadable, DefaultParamsWritable):
    """Bag-of-words TF-IDF fitted on the training rows.

    Text is lower-cased; tokens are runs of two or more letters, digits or
    underscores. The vocabulary holds the ``vocabSize`` terms with the
    highest total count, ties by term; ``idf = ln((1 + n) / (1 + df)) + 1``;
    rows are scaled to unit length; unseen terms are ignored.
    """

    vocabSize = Param(Params._dummy(), "vocabSize", "maximum vocabulary size", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, vocabSize: int = 1000, stopWords=()):
        super().__init__()
        self._setDefault(vocabSize=1000, stopWords=[])
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "TfidfModel":
        toks = dataset.select(F.monotonically_increasing_id().alias("_row"),
                              _token_column(self.getInputCol(), self.getStopWords()).alias("_t"))
        n = dataset.count()
        per_doc = toks.select("_row", F.explode("_t").alias("term")).groupBy("_row", "term").count()
        stats = per_doc.groupBy("term").agg(F.sum("count").alias("total"), F.count(F.lit(1)).alias("df"))
        top = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(self.getOrDefault(self.vocabSize))
        rows = top.collect()
        vocab = [r["term"] for r in rows]
        idf = [math.log((1.0 + n) / (1.0 + r["df"])) + 1.0 for r in rows]
        return TfidfModel(inputCol=self.getInputCol(), outputCol=self.getOutputCol(),
                          stopWords=self.getStopWords(), vocabulary=vocab, idf=idf)


class TfidfModel(Model, _TfidfParams, DefaultParamsReadable, DefaultParamsWritable):
    vocabulary = Param(Params._dummy(), "vocabulary", "terms in index order", TypeConverters.toListString)
    idf = Param(Params._dummy(), "idf", "inverse document frequency per term", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, stopWords=(), vocabulary=None, idf=None):
        super().__init__()
        self._setDefault(stopWords=[])
        self._set(**self._input_kwargs)

    def vocabulary_list(self) -> list[str]:
        return list(self.getOrDefault(self.vocabulary))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vocab, idf = self.vocabulary_list(), self.getOrDefault(self.idf)
        out, tok, cnt, wt = self.getOutputCol(), f"{self.getOutputCol()}_tokens", f"{self.getOutputCol()}_counts", f"{self.getOutputCol()}_raw"
        df = dataset.withColumn(tok, _token_column(self.getInputCol(), self.getStopWords()))
        if not vocab:
            return df.drop(tok).withColumn(out, F.lit(None))
        df = CountVectorizerModel.from_vocabulary(vocab, inputCol=tok, outputCol=cnt).transform(df)
        df = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol=cnt, outputCol=wt).transform(df)
        df = Normalizer(p=2.0, inputCol=wt, outputCol=out).transform(df)
        return df.drop(tok, cnt, wt)

    def long_weights(self, dataset: DataFrame, key: str = "hadm_id") -> DataFrame:
        """The same weights as rows (key, term, weight), one per non-zero
        weight. The vocabulary table joined here has at most ``vocabSize``
        rows, a proven bound for its broadcast."""
        spark = dataset.sparkSession
        vocab = spark.createDataFrame(list(zip(self.vocabulary_list(), self.getOrDefault(self.idf))),
                                      "term string, idf double")
        toks = dataset.select(key, F.explode(_token_column(self.getInputCol(), self.getStopWords())).alias("term"))
        counts = toks.join(F.broadcast(vocab), "term").groupBy(key, "term", "idf").count()
        raw = counts.select(key, "term", (F.col("count") * F.col("idf")).alias("_w"))
        norms = raw.groupBy(key).agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
        return raw.join(norms, key).select(key, "term", (F.col("_w") / F.col("_norm")).alias("weight"))


# --- note features -----------------------------------------------------------

class HashedText(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Texts as vectors of unit length: counts of words and of pairs of
    neighbouring words, hashed into ``numFeatures`` places. Null is empty, and
    an empty text gives the zero vector."""

    numFeatures = Param(Params._dummy(), "numFeatures", "length of the vector", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, numFeatures: int = 256):
        super().__init__()
        self._setDefault(numFeatures=256)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.getOutputCol()
        words, pairs, counts = f"{out}_words", f"{out}_pairs", f"{out}_counts"
        df = dataset.withColumn(words, F.coalesce(_token_column(self.getInputCol(), ()), F.array().cast("array<string>")))
        df = NGram(n=2, inputCol=words, outputCol=pairs).transform(df).withColumn(words, F.concat(words, pairs))
        df = HashingTF(numFeatures=self.getOrDefault(self.numFeatures), inputCol=words, outputCol=counts).transform(df)
        return Normalizer(p=2.0, inputCol=counts, outputCol=out).transform(df).drop(words, pairs, counts)


# --- class weights -----------------------------------------------------------

def balanced_weights(dataset: DataFrame, label: str) -> dict[int, float]:
    """``n / (2 * rows)`` per label value present: two numbers."""
    counts = {int(r[label]): int(r["count"]) for r in dataset.groupBy(label).count().collect()}
    n = sum(counts.values())
    return {k: n / (2.0 * v) for k, v in counts.items()}


def weight_column(label: str, weights: dict[int, float]):
    """Per-row weight expression from the label's weights."""
    expr = F.lit(0.0)
    for k, w in weights.items():
        expr = F.when(F.col(label) == k, F.lit(w)).otherwise(expr)
    return expr
