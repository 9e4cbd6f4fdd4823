"""Default parameters of the readmission pipeline.

Every operator takes these as arguments; the values here are the presets that
reproduce the published MIMIC-IV readmission design (item ids, lexicon,
section patterns, model settings).
"""

from __future__ import annotations

# Vital-sign concepts and their MIMIC-IV chartevents item ids (concept -> item ids).
VITAL_CONCEPTS: dict[str, tuple[int, ...]] = {
    "hr": (220045,),
    "sbp": (220179, 220050),
    "dbp": (220180, 220051),
    "resp_rate": (220210, 224690),
    "spo2": (220277,),
    "temp": (223761, 223762),
}

# Laboratory concepts and their MIMIC-IV labevents item ids (concept -> item ids).
LAB_CONCEPTS: dict[str, tuple[int, ...]] = {
    "wbc": (51300, 51301),
    "creat": (50912,),
    "gluc": (50931, 50809),
    "hgb": (51222, 51221),
    "plt": (51265,),
    "na": (50983,),
    "k": (50971,),
    "bnp": (50963,),
}

# The three per-series statistics, in the order their wide columns appear.
SERIES_STATS: tuple[str, ...] = ("mean", "last", "trend")

# Social and clinical risk patterns searched in lower-cased note text
# (Python/Java regex syntax; no word boundaries, " ama " keeps both spaces).
RISK_LEXICON: tuple[str, ...] = (
    "non.?complian", "refus", "against medical advice", " ama ",
    "homeless", "shelter", "undomiciled", "substance", "alcohol", "etoh",
    "unstable", "frail", "dementia", "fall", "metast", "hospice",
    "palliative", "poor prognosis", "severe", "critical",
)

# Whitespace as Python's re understands it for str input: Unicode whitespace
# plus the file/group/record/unit separators U+001C..U+001F (Java syntax).
WHITESPACE_RUN = r"(?U)[\s\x1c-\x1f]+"

# Section of a discharge summary read by the note model: the first header
# word, then the shortest text up to a closing word or the end of the note.
# The capture is any character, line breaks included; dot-all mode states that
# with one test per character (half the time of the class [\s\S]).
SECTION_PATTERN = r"(?s)(?:assessment|impression|plan|discharge instructions)(.*?)(?:signed|dictated|\z)"
SECTION_MIN_CHARS = 50
SECTION_TAIL_CHARS = 1000
SECTION_KEEP_CHARS = 1500

# Tokens of the TF-IDF vectorisers: runs of two or more word characters.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Note category kept by the extractor (compared exactly).
DISCHARGE_CATEGORY = "Discharge summary"

# Text placeholders.
MISSING_TEXT = "empty"
UNKNOWN_SERVICE = "UNKNOWN"
NULL_TOKEN = "nan"

# Readmission horizon in days (both bounds inclusive).
HORIZON_DAYS = 30

# Context features, in model order.
BASE_CONTEXT: tuple[str, ...] = ("anchor_age", "gender_M", "prior_visits_count", "los_days")
DERIVED_CONTEXT: tuple[str, ...] = ("n_meds", "n_diagnoses", "n_procs", "is_surgery", "age_x_meds")
CONTEXT_COLUMNS: tuple[str, ...] = BASE_CONTEXT + DERIVED_CONTEXT

LABEL = "readmitted_30d"
KEY = "hadm_id"

# Columns that are never imputed by the median step.
NOT_IMPUTED: tuple[str, ...] = ("subject_id", "hadm_id", "readmitted_30d", "gender_M", "prior_visits_count")

# Columns that never reach the lab model, besides the context columns.
NOT_LAB_FEATURES: tuple[str, ...] = (
    "clinical_text", "med_list_text", "diagnosis_list_text", "procedure_list_text",
    "proc_list_text", "full_history_text", "subject_id", "hadm_id", "admittime",
    "dischtime", "deathtime", "next_admittime", "days_to_next", "curr_service",
    "readmitted_30d",
)

# Rows per task of the model fits. L-BFGS runs many small
# jobs over the same training rows; their partition count follows the row
# count, not the shuffle setting, so each job has as many tasks as the data
# needs and no more. A row with its texts takes a few kilobytes, so a task holds
# one or two hundred megabytes however many rows there are.
MODEL_ROWS_PER_TASK = 50_000

# Hold-out share of the ordered split.
TEST_FRACTION = 0.2

# Threshold choice: precision floor (strict) and the F1 smoothing term.
PRECISION_FLOOR = 0.40
F1_EPSILON = 1e-10

# Vocabulary sizes of the two TF-IDF models.
DRUG_VOCAB_SIZE = 800
HISTORY_VOCAB_SIZE = 1500

# Boosted-tree settings of the lab model and the stacker.
LAB_MODEL = {"maxIter": 300, "stepSize": 0.05, "maxDepth": 5, "maxBins": 255,
             "minInstancesPerNode": 20, "subsamplingRate": 0.7, "seed": 42}
STACKER = {"maxIter": 300, "stepSize": 0.02, "maxDepth": 5, "seed": 42}

# The lab model has as many rounds as serve a validation share of the training rows
# best; the search ends when so many further rounds brought nothing better.
VALIDATION_SHARE = 0.2
BOOSTING_PATIENCE = 25

# Logistic models: iteration limits of the note model and the text models.
NOTE_MODEL_MAX_ITER = 2000
TEXT_MODEL_MAX_ITER = 1000
