"""Training jobs: the ordered split, fitted feature stages, the four base
models, the stacking model, the decision threshold, scoring and the audit.

The ensemble lives in one folder per input (see ``output_path``). Every model
is saved with a manifest naming a fingerprint of the training rows; a later
run reloads a model whose folder reads back and whose fingerprint matches,
and refits only the others. Training is therefore idempotent on unchanged
data, and a stopped run resumes where it stopped.
"""

from __future__ import annotations

import hashlib
import json
import logging
import math
import os
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, UserDefinedType

from wardstat.config import (
    BOOSTING_PATIENCE,
    CONTEXT_COLUMNS,
    DRUG_VOCAB_SIZE,
    HISTORY_VOCAB_SIZE,
    LAB_MODEL,
    LABEL,
    MODEL_ROWS_PER_TASK,
    NOT_LAB_FEATURES,
    NOTE_MODEL_MAX_ITER,
    PRECISION_FLOOR,
    STACKER,
    TEST_FRACTION,
    TEXT_MODEL_MAX_ITER,
    VALIDATION_SHARE,
)
from wardstat.functions.text import hybrid_text
from wardstat.operators import evaluation as ev
from wardstat.operators import models
from wardstat.operators import profile
from wardstat.operators.cohort import episode_order
from wardstat.operators.ordering import with_position
from wardstat.operators.transformers import (
    english_stop_words,
    HashedText,
    MedianImputerModel,
    PopulationScaler,
    TfidfVectorizer,
    balanced_weights,
)
from wardstat.plans.cohort import cohort_frame
from wardstat.plans.common import output_path
from wardstat.plans.features import (
    build_feature_table,
    context_columns,
    context_frame,
    feature_imputer,
    unfilled_features,
)
from wardstat.plans.text import tagged_frame
from wardstat.session import checkpoint_dir
from wardstat.sources.sinks import write_table

# What turns note texts into vectors; it is part of what a saved model was fitted on.
DEFAULT_ENCODER = "hashed-pairs-256"
# What the note model reads of the texts of a stay.
NOTE_INPUTS = ("risk_score", "tagged_text", "embedding")
_LOG = logging.getLogger(__name__)


# --- split -------------------------------------------------------------------

def ordered_split(rows: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """``(hadm_id, position, split)``: position 1..n in episode order; the last
    ``ceil(test_fraction * n)`` positions are 'test', the rest 'train'."""
    pos = with_position(rows.select("hadm_id", "subject_id", "admittime"), episode_order(), name="position")
    n = pos.count()
    first_test = n - math.ceil(test_fraction * n)
    return pos.select("hadm_id", "position",
                      F.when(F.col("position") > first_test, "test").otherwise("train").alias("split"))


def labelled_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Context features, the code-list texts, label and split of every cohort stay."""
    keep = ("subject_id", "admittime", LABEL, "med_list_text", "diagnosis_list_text", "procedure_list_text")
    ctx = context_frame(spark, base_dir, keep=keep)
    return ctx.join(ordered_split(ctx), "hadm_id")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patient-ordered, unshuffled split of the cohort."""
    return ordered_split(cohort_frame(spark, base_dir).select("hadm_id", "subject_id", "admittime"))


def class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced weights of the label over training rows."""
    train = labelled_rows(spark, base_dir).where(F.col("split") == "train")
    weights = balanced_weights(train, LABEL)
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("rows"))
    lookup = spark.createDataFrame([(int(k), float(v)) for k, v in weights.items()], f"{LABEL} int, weight double")
    return counts.join(lookup, LABEL).select(F.col(LABEL).cast("int"), "rows", "weight")


def context_standardised(spark: SparkSession, base_dir: str) -> DataFrame:
    """Context features standardised with training-row statistics."""
    rows = labelled_rows(spark, base_dir)
    scaler = PopulationScaler(inputCols=list(CONTEXT_COLUMNS), prefix="z_").fit(rows.where(F.col("split") == "train"))
    return scaler.transform(rows).select("hadm_id", *[F.col(f"z_{c}").alias(c) for c in CONTEXT_COLUMNS])


def _tfidf(spark: SparkSession, base_dir: str, text: str, vocab: int, stop_words) -> DataFrame:
    rows = labelled_rows(spark, base_dir)
    model = TfidfVectorizer(inputCol=text, outputCol="tfidf", vocabSize=vocab, stopWords=list(stop_words)).fit(
        rows.where(F.col("split") == "train"))
    return model.long_weights(rows)


def medication_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medication TF-IDF over an 800-term training vocabulary, as long rows."""
    return _tfidf(spark, base_dir, "med_list_text", DRUG_VOCAB_SIZE, english_stop_words())


def diagnosis_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosis-code TF-IDF over a 1500-term training vocabulary, as long rows."""
    return _tfidf(spark, base_dir, "diagnosis_list_text", HISTORY_VOCAB_SIZE, ())


# --- model inputs --------------------------------------------------------------

def lab_feature_columns(table: DataFrame) -> list[str]:
    """Numeric feature-table columns the lab model reads."""
    return profile.numeric_columns(table, (*NOT_LAB_FEATURES, *CONTEXT_COLUMNS))


def history_column(table: DataFrame) -> str:
    """The history text: a full history column when the table has one."""
    return "full_history_text" if "full_history_text" in table.columns else "diagnosis_list_text"


class ModelInputs(NamedTuple):
    """What the models read: the rows, the names of the lab columns and of the
    history text, and the medians that filled the rows."""

    rows: DataFrame
    lab_columns: list[str]
    history_text: str
    imputer: MedianImputerModel


# Checkpointed model inputs of this application, by (application, input folder).
_INPUTS: dict[tuple[str, str], ModelInputs] = {}


def model_inputs(spark: SparkSession, base_dir: str) -> ModelInputs:
    """Every cohort stay with what the four models read, computed once per
    application and input folder and kept as a reliable checkpoint in the
    shared folder: context, lab columns, texts, risk-tagged note text and its
    embedding, label and split. Later model jobs of the same application read
    that checkpoint instead of extracting again."""
    memo = (spark.sparkContext.applicationId, f"{base_dir} {folder_state(spark, base_dir)}")
    if memo not in _INPUTS:
        table = build_feature_table(spark, base_dir)
        labs, hist = lab_feature_columns(table), history_column(table)
        rows = model_rows(table, labs, hist).join(ordered_split(table), "hadm_id")
        checkpoint_dir(spark)
        _INPUTS[memo] = ModelInputs(rows.checkpoint(eager=True), labs, hist, feature_imputer(spark, base_dir))
    return _INPUTS[memo]


def model_rows(features: DataFrame, lab_columns: Sequence[str], history_text: str) -> DataFrame:
    """What the models read of each row of a filled feature table; the label
    is kept where there is one."""
    return model_columns(with_note_inputs(features), lab_columns, history_text)


def with_note_inputs(features: DataFrame) -> DataFrame:
    """``features`` with ``NOTE_INPUTS``, what the note model reads of the texts. They
    follow from the texts of each row alone, so a table that is filled with several sets
    of medians needs them only once."""
    hybrid = hybrid_text("clinical_text", "diagnosis_list_text", "procedure_list_text")
    rows = tagged_frame(features.drop(*NOTE_INPUTS).withColumn("hybrid_text", hybrid), keep=True)
    return HashedText(inputCol="tagged_text", outputCol="embedding").transform(rows)


def model_columns(features: DataFrame, lab_columns: Sequence[str], history_text: str) -> DataFrame:
    """:func:`model_rows` of a filled feature table that has ``NOTE_INPUTS``."""
    label = [c for c in (LABEL,) if c in features.columns]
    keep = ["subject_id", "admittime", *label, "med_list_text", *sorted({history_text, "diagnosis_list_text"}), *lab_columns,
            *NOTE_INPUTS]
    return context_columns(features, None, keep).fillna(0, subset=list(CONTEXT_COLUMNS))


def folder_state(spark: SparkSession, base_dir: str) -> int:
    """A number that changes when any table in ``base_dir`` is written again."""
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(base_dir)
    files, state = folder.getFileSystem(context._jsc.hadoopConfiguration()).listFiles(folder, True), 0
    while files.hasNext():
        file = files.next()
        state ^= hash((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return state


# --- the ensemble ----------------------------------------------------------------

def data_digest(train: DataFrame, columns: Collection[str] | None = None) -> list[int]:
    """:func:`data_digests` of one choice of columns."""
    return data_digests(train, columns)[0]


def data_digests(train: DataFrame, *choices: Collection[str] | None) -> list[list[int]]:
    """Row count and a sum of hashes over each choice of columns (None: all), in one
    aggregate. Embeddings are left out, as they follow from text and encoder;
    numbers count by value, whatever their type."""
    def digest(columns: Collection[str] | None) -> Column:
        read = [F.col(f"`{f.name}`").cast("double") if isinstance(f.dataType, NumericType) else F.col(f"`{f.name}`")
                for f in sorted(train.schema.fields, key=lambda f: f.name)
                if not isinstance(f.dataType, UserDefinedType) and (columns is None or f.name in columns)]
        return F.sum(F.xxhash64(*read).cast("decimal(38,0)"))

    n, *sums = train.agg(F.count(F.lit(1)), *(digest(c).alias(f"s{i}") for i, c in enumerate(choices))).first()
    return [[int(n), int(s or 0)] for s in sums]


def sized_for_fits(rows: DataFrame, n_rows: int, rows_per_task: int = MODEL_ROWS_PER_TASK) -> DataFrame:
    """``rows`` cached in ``ceil(n_rows / rows_per_task)`` partitions (at
    least one, never more than it has): the iterative fits then schedule one
    task per slice of rows. Fewer partitions come from a narrow coalesce, so
    no shuffle is added."""
    wanted = max(1, math.ceil(n_rows / rows_per_task))
    if wanted < rows.rdd.getNumPartitions():
        rows = rows.coalesce(wanted)
    return rows.persist()


def fingerprint(digest: list[int], config: dict) -> str:
    """Digest of the training rows together with a model's configuration."""
    text = json.dumps({"rows": digest, "config": config}, sort_keys=True)
    return hashlib.sha1(text.encode()).hexdigest()


class ReadmissionEnsemble:
    """Four base models, the stacker and the threshold, saved under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, lab_columns: list[str], history_text: str,
                 encoder: str = DEFAULT_ENCODER, lab_params: dict | None = None, stacker_params: dict | None = None,
                 parallel_fits: int = 4):
        self.spark = spark
        self.parallel_fits = max(1, parallel_fits)
        self.folder = folder
        self.encoder = encoder
        self.lab_params = lab_params or {}
        self.stacker_params = stacker_params or {}
        self.specs = [models.lab_spec(lab_columns), models.note_spec(), models.drug_spec(),
                      models.history_spec(history_text)]
        self.models: dict[str, PipelineModel] = {}
        self.stacker: PipelineModel | None = None
        self.threshold: float = 0.5
        self.train_auc: float | None = None
        self.status: dict[str, str] = {}

    # persistence
    def _path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def _config(self, name: str) -> dict:
        spec = {s.name: s for s in self.specs}.get(name)
        base = {"name": name, "encoder": self.encoder}
        if spec is not None:
            base.update(kind=spec.kind, text=spec.text_col, vocab=spec.vocab_size,
                        numeric=list(spec.numeric_cols), context=list(spec.context),
                        iterations=[NOTE_MODEL_MAX_ITER, TEXT_MODEL_MAX_ITER])
            if spec.kind == "boosted":
                base.update(lab={**LAB_MODEL, **self.lab_params})
            base.update(stopping=[VALIDATION_SHARE, BOOSTING_PATIENCE])
        else:
            base.update(stacker={**STACKER, **self.stacker_params}, precision_floor=PRECISION_FLOOR)
        return base

    def _save(self, name: str, model: PipelineModel, fp: str, extra: dict | None = None) -> None:
        model.write().overwrite().save(self._path(name))
        manifest = {"fingerprint": fp, **(extra or {})}
        self.spark.createDataFrame([(json.dumps(manifest),)], "manifest string").coalesce(1) \
            .write.mode("overwrite").text(self._path(f"{name}.manifest"))

    def _read(self, name: str) -> tuple[PipelineModel, dict]:
        manifest = json.loads(self.spark.read.text(self._path(f"{name}.manifest")).first()[0])
        return PipelineModel.load(self._path(name)), manifest

    def _load(self, name: str, fp: str) -> tuple[PipelineModel, dict] | None:
        """The saved model if it was fitted on the same rows and settings; a
        missing or damaged one is fitted again."""
        try:
            model, manifest = self._read(name)
        except (AnalysisException, Py4JJavaError, ValueError, TypeError) as reason:
            _LOG.info("model %s is fitted anew: %s", name, str(reason).splitlines()[0])
            return None
        return (model, manifest) if manifest.get("fingerprint") == fp else None

    def keep_inputs(self, imputer: MedianImputerModel) -> None:
        """Save what scoring needs before the models: the medians of the rows
        that they were trained on, and the names of the columns that they read."""
        lab, hist = (next(s for s in self.specs if s.name == name) for name in ("lab", "hist"))
        self._save("inputs", PipelineModel([imputer]), "", {"lab": list(lab.numeric_cols), "history": hist.text_col})

    @classmethod
    def saved(cls, spark: SparkSession, folder: str) -> tuple["ReadmissionEnsemble", MedianImputerModel] | None:
        """The ensemble saved in ``folder`` with its medians, or None where no
        training ended."""
        try:
            stages, names = cls(spark, folder, [], "")._read("inputs")
        except AnalysisException:
            return None
        return cls(spark, folder, names["lab"], names["history"]).load(), stages.stages[0]

    def load(self) -> "ReadmissionEnsemble":
        """The saved models as they are, ready to score; no training rows are
        needed, and a missing model is an error."""
        for spec in self.specs:
            self.models[spec.name] = self._read(spec.name)[0]
        self.stacker, manifest = self._read("stacker")
        self.threshold, self.train_auc = manifest["threshold"], manifest["train_auc"]
        self.status = dict.fromkeys([*self.models, "stacker"], "loaded")
        return self

    # training
    def fit(self, rows: DataFrame, resume: bool = True) -> "ReadmissionEnsemble":
        """Fit (or reload) every model on the rows whose split is 'train'."""
        train = rows.where((F.col("split") == "train") & F.col(LABEL).isNotNull())
        cached = [sized_for_fits(train, train.count())]
        try:
            return self._fit(cached, resume)
        finally:
            # The cached training rows hold executor memory; release them
            # once every model is fitted or loaded.
            for frame in cached:
                frame.unpersist()

    @staticmethod
    def _read_by(spec: models.BaseSpec) -> set[str]:
        """The columns that a base model is fitted on."""
        text = {"tagged_text", "risk_score"} if spec.kind == "note" else {spec.text_col}
        return {"hadm_id", LABEL, *spec.context, *spec.numeric_cols, *text}

    def _fit_base(self, spec: models.BaseSpec, train: DataFrame, digest: list[int], resume: bool) -> str:
        """Fit (or reload) one base model; returns the fingerprint of what it read."""
        fp = fingerprint(digest, self._config(spec.name))
        loaded = self._load(spec.name, fp) if resume else None
        if loaded is None:
            model = models.fit_base(spec, train, lab_params=self.lab_params)
            trees = {"trees": model.stages[-1].getNumTrees} if spec.kind == "boosted" else {}
            self._save(spec.name, model, fp, trees)
            # The saved model scores from now on. A fitted one still holds the session, which tasks
            # cannot take with them once something in it was observed.
            self.models[spec.name] = PipelineModel.load(self._path(spec.name))
        else:
            self.models[spec.name] = loaded[0]
        self.status[spec.name] = "fitted" if loaded is None else "loaded"
        return fp

    def fit_only(self, name: str, rows: DataFrame, resume: bool = True) -> models.BaseSpec:
        """Fit (or reload) the base model ``name`` and no other; ``rows`` need
        only the columns that it reads."""
        spec = next(s for s in self.specs if s.name == name)
        train = rows.where((F.col("split") == "train") & F.col(LABEL).isNotNull())
        train = sized_for_fits(train, train.count())
        try:
            self._fit_base(spec, train, data_digest(train, self._read_by(spec)), resume)
        finally:
            train.unpersist()
        return spec

    def _fit(self, cached: list[DataFrame], resume: bool) -> "ReadmissionEnsemble":
        train = cached[0]
        # This one pass also fills the cache. Concurrent fits would wait for each other's tasks to do so.
        digest, *own = data_digests(train, None, *map(self._read_by, self.specs))
        # The base models are independent: fit them as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=min(self.parallel_fits, len(self.specs))) as pool:
            base_fps = list(pool.map(lambda spec, d: self._fit_base(spec, train, d, resume), self.specs, own))
        fp = fingerprint(digest, {**self._config("stacker"), "bases": base_fps})
        loaded = self._load("stacker", fp) if resume else None
        if loaded is not None:
            self.stacker, manifest = loaded
            self.threshold, self.train_auc = manifest["threshold"], manifest["train_auc"]
            self.status["stacker"] = "loaded"
            return self
        checkpoint_dir(self.spark)
        stacked_train = sized_for_fits(self.stacked(train).checkpoint(eager=True), digest[0])
        cached.append(stacked_train)
        self.stacker = models.fit_stacker(stacked_train, params=self.stacker_params)
        scored = models.score_stacker(self.stacker, stacked_train)
        best = ev.choose_threshold(ev.pr_curve(scored, LABEL, "probability"), PRECISION_FLOOR).first()
        self.threshold = float(best["threshold"])
        self.train_auc = ev.roc_auc(scored, LABEL, "probability").first()["auc"]
        self._save("stacker", self.stacker, fp, {"threshold": self.threshold, "train_auc": self.train_auc,
                                                 "context": list(CONTEXT_COLUMNS), "opinions": list(models.OPINIONS)})
        self.status["stacker"] = "fitted"
        return self

    # scoring
    def opinions(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the four base opinions, scored by chained transforms
        on the same keyed rows (no positional alignment)."""
        out = rows
        for spec in self.specs:
            out = models.score_base(spec, self.models[spec.name], out)
        return out

    def stacked(self, rows: DataFrame) -> DataFrame:
        """The stacker's input: opinions beside the unscaled context, with the
        patient, the label and the split where ``rows`` has them."""
        known = [c for c in ("subject_id", LABEL, "split") if c in rows.columns]
        return self.opinions(rows).select("hadm_id", *known, *models.OPINIONS, *CONTEXT_COLUMNS)

    def score(self, rows: DataFrame) -> DataFrame:
        """Probability and thresholded prediction (probability > threshold)."""
        scored = models.score_stacker(self.stacker, self.stacked(rows))
        return scored.withColumn("prediction", ev.apply_threshold("probability", self.threshold))


def ensemble_folder(spark: SparkSession, base_dir: str) -> str:
    return output_path(spark, base_dir, "ensemble")


def trained_ensemble(spark: SparkSession, base_dir: str, resume: bool = True) -> tuple[ReadmissionEnsemble, DataFrame]:
    """The fitted (or reloaded) ensemble and its checkpointed inputs."""
    rows, labs, hist, imputer = model_inputs(spark, base_dir)
    ens = ReadmissionEnsemble(spark, ensemble_folder(spark, base_dir), labs, hist).fit(rows, resume=resume)
    ens.keep_inputs(imputer)
    return ens, rows


# --- jobs ------------------------------------------------------------------------

def note_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Embedding of each cohort stay's tagged note text, with the encoder name."""
    rows = model_inputs(spark, base_dir).rows
    return rows.select("hadm_id", F.lit(DEFAULT_ENCODER).alias("encoder"),
                       vector_to_array("embedding", "float32").alias("embedding"))


# Checkpointed rows of the medication and history models, by (application, input folder).
_TEXT_ROWS: dict[tuple[str, str], DataFrame] = {}


def _text_model_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the medication and history models read, computed once per application
    and input folder."""
    memo = (spark.sparkContext.applicationId, f"{base_dir} {folder_state(spark, base_dir)}")
    if memo not in _TEXT_ROWS:
        checkpoint_dir(spark)
        _TEXT_ROWS[memo] = labelled_rows(spark, base_dir).fillna(0, subset=list(CONTEXT_COLUMNS)).checkpoint()
    return _TEXT_ROWS[memo]


def _base_model(spark: SparkSession, base_dir: str, name: str) -> tuple[models.BaseSpec, PipelineModel, DataFrame]:
    """One base model with the rows that it can score. The medication and
    history models read neither measurements nor notes, so these stay unread."""
    if name in ("pharm", "hist"):
        rows, labs, hist = _text_model_rows(spark, base_dir), [], "diagnosis_list_text"
    else:
        rows, labs, hist, _ = model_inputs(spark, base_dir)
    ens = ReadmissionEnsemble(spark, ensemble_folder(spark, base_dir), labs, hist)
    spec = ens.fit_only(name, rows)
    return spec, ens.models[name], rows


def _opinion(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    spec, model, rows = _base_model(spark, base_dir, name)
    return models.score_base(spec, model, rows).select("hadm_id", spec.opinion)


def lab_model_opinions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree lab model probability per cohort stay."""
    return _opinion(spark, base_dir, "lab")


def note_model_opinions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Note model probability per cohort stay."""
    return _opinion(spark, base_dir, "note")


def drug_model_opinions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medication model probability per cohort stay."""
    return _opinion(spark, base_dir, "pharm")


def history_model_opinions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Diagnosis-history model probability per cohort stay."""
    return _opinion(spark, base_dir, "hist")


def drug_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the medication logistic model."""
    return models.logistic_coefficients(spark, _base_model(spark, base_dir, "pharm")[1])


def history_model_coefficients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the diagnosis-history logistic model."""
    return models.logistic_coefficients(spark, _base_model(spark, base_dir, "hist")[1])


def risk_factor_contributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Why a stay is at risk: the drugs, diagnoses and context features that raise
    (above 0) or lower its log-odds in the medication and the history model."""
    parts = []
    for name, model in (("pharm", "drug"), ("hist", "history")):
        found = models.logistic_contributions(*_base_model(spark, base_dir, name))
        parts.append(found.select("hadm_id", F.lit(model).alias("model"), "kind", "feature", "value", "contribution"))
    return parts[0].unionByName(parts[1])


def stacked_opinions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stacker's input for every cohort stay."""
    ens, rows = trained_ensemble(spark, base_dir)
    return ens.stacked(rows).select("hadm_id", *models.OPINIONS, *CONTEXT_COLUMNS)


def _summary(spark: SparkSession, ens: ReadmissionEnsemble, rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("split").count().collect()
    n = {r["split"]: int(r["count"]) for r in counts}
    return spark.createDataFrame([(n.get("train", 0), n.get("test", 0), float(ens.threshold),
                                   None if ens.train_auc is None else float(ens.train_auc))],
                                 "n_train bigint, n_test bigint, threshold double, train_auc double")


def train_readmission_ensemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train (or reuse identical saved) models and report the split sizes,
    the chosen threshold and the in-sample ROC area."""
    ens, rows = trained_ensemble(spark, base_dir)
    return _summary(spark, ens, rows)


def resume_ensemble_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resume training: per model, whether it was reloaded or refitted."""
    ens, _ = trained_ensemble(spark, base_dir, resume=True)
    return spark.createDataFrame([(k, v, os.path.join(ens.folder, k)) for k, v in ens.status.items()],
                                 "model string, status string, path string")


def score_readmission(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out stays scored by the saved ensemble and threshold."""
    ens, rows = trained_ensemble(spark, base_dir)
    return ens.score(rows.where(F.col("split") == "test")).select("hadm_id", "probability", "prediction")


def score_open_admissions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the stays whose patients have not come back, with the saved ensemble.

    These are the cohort's stays without a next admission. Medians, scaling and
    vocabularies are those of the training, no label is read and nothing is fitted,
    so a score does not depend on the rows scored with it. Training runs first only
    if no ensemble is saved. The scores are written as a table.
    """
    folder = ensemble_folder(spark, base_dir)
    found = ReadmissionEnsemble.saved(spark, folder)
    if found is None:
        trained_ensemble(spark, base_dir)
        found = ReadmissionEnsemble.saved(spark, folder)
    path = output_path(spark, base_dir, "open_admission_scores")
    write_table(score_features(*found, unfilled_features(spark, base_dir).filter("next_admittime is null")), path)
    return spark.read.parquet(path)


def score_features(ens: ReadmissionEnsemble, imputer: MedianImputerModel, features: DataFrame) -> DataFrame:
    """``subject_id, hadm_id, probability, prediction`` of unfilled feature rows."""
    filled = imputer.transform(features.drop(LABEL))
    rows = model_rows(filled, ens.specs[0].numeric_cols, ens.specs[3].text_col)
    return ens.score(rows).select("subject_id", "hadm_id", "probability", "prediction")


def holdout_quality(ens: ReadmissionEnsemble, rows: DataFrame) -> dict[str, float | None]:
    """ROC area (None with one label only), recall, precision and F1 on the rows
    whose split is 'test'."""
    scored = ens.score(rows.where(F.col("split") == "test")).persist()
    auc = ev.roc_auc(scored, LABEL, "probability").first()["auc"]
    metrics = ev.binary_metrics(scored, LABEL, "prediction").first().asDict()
    scored.unpersist()
    return {"roc_auc": auc, **metrics}


def audit(ens: ReadmissionEnsemble, rows: DataFrame) -> DataFrame:
    """Hold-out ROC area, recall, precision, F1 and opinion correlations."""
    scored = ens.score(rows.where(F.col("split") == "test")).persist()
    auc = ev.roc_auc(scored, LABEL, "probability").select(F.lit("roc_auc").alias("metric"), F.col("auc").alias("value"))
    metrics = ev.binary_metrics(scored, LABEL, "prediction")
    stack = "stack(3, 'recall', recall, 'precision', precision, 'f1', f1) as (metric, value)"
    corr = ev.correlations(scored, list(models.OPINIONS), LABEL, "metric", "value").select(
        F.concat(F.lit("corr_"), F.col("metric")).alias("metric"), "value")
    return auc.unionByName(metrics.selectExpr(stack)).unionByName(corr)


def readmission_model_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out quality of the saved ensemble."""
    ens, rows = trained_ensemble(spark, base_dir)
    return audit(ens, rows)


def _holdout_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    ens, rows = trained_ensemble(spark, base_dir)
    return ens.score(rows.where(F.col("split") == "test"))


def holdout_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calibration of the ensemble on hold-out stays: per score decile (equal
    counts, ascending probability), the mean predicted probability beside the
    observed 30-day readmission rate."""
    bins = ev.calibration_bins(_holdout_scores(spark, base_dir), LABEL, "probability", "hadm_id", 10)
    return bins.select(F.col("bin").alias("decile"), "admissions", "mean_probability", "observed_rate",
                       "min_probability", "max_probability")


def base_model_holdout_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out ROC area of each base opinion and of the stacked probability,
    showing which specialist carries the ensemble."""
    scored = _holdout_scores(spark, base_dir).persist()
    names = {"lab": "op_lab", "note": "op_note", "pharm": "op_pharm", "hist": "op_hist", "stacker": "probability"}
    return ev.roc_auc_by_score(scored, names, LABEL, "model")


def ensemble_subgroup_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hold-out quality of the ensemble per patient group, to reveal groups that
    it serves worse."""
    groups = ("gender", "race", "insurance", "language")
    known = cohort_frame(spark, base_dir, groups[1:]).select("hadm_id", *groups)
    return ev.quality_by_group(_holdout_scores(spark, base_dir).join(known, "hadm_id"), groups, LABEL)


def end_to_end_readmission_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract, train (resuming saved models), score and audit in one run;
    the audit metrics followed by the split sizes and threshold."""
    ens, rows = trained_ensemble(spark, base_dir)
    summary = _summary(spark, ens, rows)
    extra = summary.selectExpr(
        "stack(4, 'n_train', cast(n_train as double), 'n_test', cast(n_test as double), "
        "'threshold', threshold, 'train_auc', train_auc) as (metric, value)")
    return audit(ens, rows).unionByName(extra)
