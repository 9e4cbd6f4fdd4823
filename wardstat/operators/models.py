"""Base readmission models, the stacking model and their persistence.

Each base model is a Spark ML ``PipelineModel`` (fitted scaler and
vocabulary included), fitted on training rows only and saved in its own
folder with a small manifest. The ensemble reloads a saved model only when
its manifest matches the current training data, and refits the rest.

Logistic models reproduce the published objective exactly:
``0.5 * ||w||^2 + sum_i c_i * logloss_i`` with balanced class weights
``c_i``. Spark minimises ``sum_i c_i * logloss_i / sum_i c_i + regParam/2 *
||w||^2``, so ``regParam = 1 / sum_i c_i``. The text models also penalise the
intercept: it becomes the coefficient of a constant feature, fitted without
Spark's own intercept, and one extra all-zero row gives that feature a
non-zero spread (Spark leaves constant columns at zero). An all-zero row has
the same loss for every coefficient vector, so the optimum is unchanged. It
weighs as much as all other rows: Spark divides features by their spread, and a
light row would make the constant the larger, and the fit the slower, the more
rows there are.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from wardstat.config import (
    BOOSTING_PATIENCE,
    CONTEXT_COLUMNS,
    DRUG_VOCAB_SIZE,
    HISTORY_VOCAB_SIZE,
    LABEL,
    LAB_MODEL,
    NOTE_MODEL_MAX_ITER,
    STACKER,
    TEXT_MODEL_MAX_ITER,
    VALIDATION_SHARE,
)
from wardstat.operators.boosting import BoostedTreesModel, BoostingFit
from wardstat.operators.transformers import (
    english_stop_words,
    PopulationScaler,
    TfidfVectorizer,
    balanced_weights,
    weight_column,
)

SCALED = "z_"
WEIGHT = "_weight"
FEATURES = "features"
CONSTANT = "_one"
OPINIONS = ("op_lab", "op_note", "op_pharm", "op_hist")


def probability_of_positive(df: DataFrame, name: str, probability: str = "probability") -> DataFrame:
    """P(label = 1) from a classifier's probability vector."""
    return df.withColumn(name, vector_to_array(F.col(probability)).getItem(1))


def _scaled_context(context: Sequence[str]) -> list[str]:
    return [f"{SCALED}{c}" for c in context]


# --- logistic models -------------------------------------------------------

def fit_penalised_logistic(train: DataFrame, features: str, label: str, weight: str,
                           penalise_intercept: bool, max_iter: int, tol: float = 1e-10):
    """Fit L2 logistic regression minimising ``0.5 * ||w||^2 + sum c_i loss_i``.

    With ``penalise_intercept`` the last feature must be the constant 1 and
    stands for the intercept (see the module notes).
    """
    spark = train.sparkSession
    total = train.agg(F.sum(weight)).first()[0] or 0.0
    data = train.select(features, label, weight)
    if penalise_intercept:
        size = train.select(features).first()[0].size
        schema = StructType([StructField(features, VectorUDT()), StructField(label, DoubleType()),
                             StructField(weight, DoubleType())])
        zero = spark.createDataFrame([(SparseVector(size, {}), 0.0, max(total, 1.0))], schema)
        zero = zero.select(*[F.col(f.name).cast(f.dataType) for f in data.schema.fields])
        data = data.unionByName(zero)
        total += max(total, 1.0)
    lr = LogisticRegression(
        featuresCol=features, labelCol=label, weightCol=weight, maxIter=max_iter, tol=tol,
        regParam=1.0 / max(total, 1e-12), elasticNetParam=0.0, standardization=False,
        fitIntercept=not penalise_intercept,
    )
    return lr.fit(data)


# --- base models -----------------------------------------------------------

@dataclass
class BaseSpec:
    """What a base model reads and how it is fitted."""

    name: str
    opinion: str
    kind: str  # "boosted", "text", "note"
    text_col: str | None = None
    vocab_size: int | None = None
    stop_words: Sequence[str] = ()
    numeric_cols: Sequence[str] = field(default_factory=list)
    context: Sequence[str] = CONTEXT_COLUMNS


def lab_spec(numeric_cols: Sequence[str]) -> BaseSpec:
    return BaseSpec("lab", "op_lab", "boosted", numeric_cols=list(numeric_cols))


def note_spec(embedding: str = "embedding") -> BaseSpec:
    return BaseSpec("note", "op_note", "note", text_col=embedding)


def drug_spec() -> BaseSpec:
    return BaseSpec("pharm", "op_pharm", "text", text_col="med_list_text", vocab_size=DRUG_VOCAB_SIZE,
                    stop_words=english_stop_words())


def history_spec(text_col: str = "diagnosis_list_text") -> BaseSpec:
    return BaseSpec("hist", "op_hist", "text", text_col=text_col, vocab_size=HISTORY_VOCAB_SIZE)


def _boosted(rows: DataFrame, label: str, params: dict) -> BoostedTreesModel:
    with BoostingFit(rows, FEATURES, label, params) as fit:
        fit.grow(params["maxIter"])
        return fit.model()


def boosting_rounds(learning: DataFrame, validation: DataFrame, label: str, params: dict,
                    patience: int = BOOSTING_PATIENCE) -> int:
    """The number of rounds, up to ``maxIter``, after which trees fitted on
    ``learning`` have their lowest loss on ``validation``. Trees are added, twice as
    many each time, until ``patience`` rounds in a row brought nothing better. Without
    validation rows it is ``maxIter``."""
    most = params["maxIter"]
    if validation.isEmpty() or learning.isEmpty():
        return most
    part = lambda rows, held: rows.select(FEATURES, label, F.lit(held).alias("held"))
    rounds, losses = min(most, 2 * patience), []
    with BoostingFit(part(learning, False).unionByName(part(validation, True)), FEATURES, label, params, "held") as fit:
        while True:
            losses += fit.grow(rounds - len(losses))
            best = min(range(rounds), key=losses.__getitem__) + 1
            if rounds == most or best + patience <= rounds:
                return best
            rounds = min(most, 2 * rounds)


def fit_boosted(prepared: DataFrame, label: str, params: dict) -> BoostedTreesModel:
    """Boosted trees on all rows. The number of rounds comes from a first fit that
    leaves out rows chosen by a hash of ``hadm_id`` and is measured on them."""
    held = F.pmod(F.xxhash64("hadm_id"), F.lit(1000)) < int(1000 * VALIDATION_SHARE)
    rounds = boosting_rounds(prepared.filter(~held), prepared.filter(held), label, params)
    return _boosted(prepared, label, {**params, "maxIter": rounds})


def fit_base(spec: BaseSpec, train: DataFrame, label: str = LABEL, lab_params: dict | None = None) -> PipelineModel:
    """Fit one base model on training rows; the result scores any rows."""
    scaler = PopulationScaler(inputCols=list(spec.context), prefix=SCALED).fit(train)
    ctx = _scaled_context(spec.context)
    if spec.kind == "boosted":
        assembler = VectorAssembler(inputCols=[*spec.numeric_cols, *ctx], outputCol=FEATURES)
        prepared = assembler.transform(scaler.transform(train.fillna(0.0, subset=list(spec.numeric_cols))))
        params = {**LAB_MODEL, **(lab_params or {})}
        return PipelineModel([scaler, assembler, fit_boosted(prepared, label, params)])
    weights = balanced_weights(train, label)
    weighted = train.withColumn(WEIGHT, weight_column(label, weights))
    if spec.kind == "note":
        assembler = VectorAssembler(inputCols=[spec.text_col, "risk_score", *ctx], outputCol=FEATURES)
        prepared = assembler.transform(scaler.transform(weighted)).cache()
        lr = fit_penalised_logistic(prepared, FEATURES, label, WEIGHT, False, NOTE_MODEL_MAX_ITER)
        prepared.unpersist()
        return PipelineModel([scaler, assembler, lr])
    tfidf = TfidfVectorizer(inputCol=spec.text_col, outputCol="tfidf", vocabSize=spec.vocab_size,
                            stopWords=list(spec.stop_words)).fit(train)
    constant = SQLTransformer(statement=f"SELECT *, 1.0 AS {CONSTANT} FROM __THIS__")
    assembler = VectorAssembler(inputCols=["tfidf", *ctx, CONSTANT], outputCol=FEATURES)
    prepared = assembler.transform(constant.transform(scaler.transform(tfidf.transform(weighted)))).cache()
    lr = fit_penalised_logistic(prepared, FEATURES, label, WEIGHT, True, TEXT_MODEL_MAX_ITER)
    prepared.unpersist()
    return PipelineModel([tfidf, scaler, constant, assembler, lr])


def score_base(spec: BaseSpec, model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's P(label = 1) added as the spec's opinion
    column; the model's working columns are dropped again."""
    inputs = rows.fillna(0.0, subset=list(spec.numeric_cols)) if spec.kind == "boosted" else rows
    scored = probability_of_positive(model.transform(inputs), spec.opinion)
    return scored.select(*rows.columns, spec.opinion)


def logistic_coefficients(spark: SparkSession, model: PipelineModel, context: Sequence[str] = CONTEXT_COLUMNS) -> DataFrame:
    """One row per feature of a text model: terms, context names, intercept."""
    tfidf, lr = model.stages[0], model.stages[-1]
    names = [*tfidf.vocabulary_list(), *context, "intercept"]
    values = [float(v) for v in lr.coefficients.toArray()]
    return spark.createDataFrame(list(zip(names, values)), "feature string, coefficient double")


def logistic_contributions(spec: BaseSpec, model: PipelineModel, rows: DataFrame) -> DataFrame:
    """What each feature of a text model adds to the log-odds of each stay:
    ``hadm_id, kind, feature, value, contribution``.

    ``kind`` is 'term' for the terms that the stay has, 'context' for every scaled
    context feature and 'intercept'. A stay's contributions add up to the log-odds
    of its probability.
    """
    tfidf, scaler, lr = model.stages[0], model.stages[1], model.stages[-1]
    vocabulary, weights = tfidf.vocabulary_list(), [float(v) for v in lr.coefficients.toArray()]
    # At most as many rows as the vocabulary has terms.
    terms = F.broadcast(rows.sparkSession.createDataFrame(
        list(zip(vocabulary, weights)), "term string, coefficient double"))
    of_terms = tfidf.long_weights(rows).join(terms, "term").select(
        "hadm_id", F.lit("term").alias("kind"), F.col("term").alias("feature"), F.col("weight").alias("value"), "coefficient")
    entry = lambda kind, name, value, weight: F.struct(
        F.lit(kind).alias("kind"), F.lit(name).alias("feature"), value.cast("double").alias("value"),
        F.lit(weight).alias("coefficient"))
    others = [entry("context", c, F.col(f"{SCALED}{c}"), w)
              for c, w in zip(spec.context, weights[len(vocabulary):-1], strict=True)]
    always = scaler.transform(rows).select(
        "hadm_id", F.inline(F.array(*others, entry("intercept", "intercept", F.lit(1), weights[-1]))))
    return of_terms.unionByName(always).select(
        "hadm_id", "kind", "feature", "value", (F.col("coefficient") * F.col("value")).alias("contribution"))


# --- stacking model --------------------------------------------------------

def fit_stacker(stacked: DataFrame, label: str = LABEL, params: dict | None = None,
                context: Sequence[str] = CONTEXT_COLUMNS) -> PipelineModel:
    """Boosted trees on the four opinions and the unscaled context. All rows train
    in every round: at its small learning rate single rounds gain too little to
    tell when to stop."""
    assembler = VectorAssembler(inputCols=[*OPINIONS, *context], outputCol=FEATURES)
    prepared = assembler.transform(stacked)
    return PipelineModel([assembler, _boosted(prepared, label, {**STACKER, **(params or {})})])


def score_stacker(model: PipelineModel, stacked: DataFrame) -> DataFrame:
    """``stacked`` with the stacking model's ``probability`` of readmission."""
    out = probability_of_positive(model.transform(stacked), "_p")
    return out.select(*stacked.columns, F.col("_p").alias("probability"))
