"""Hand-derived answers for the corner cases of each operator."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wardstat.functions.columns import coerce_key, contains_flag, count_items, normalise_whitespace
from wardstat.functions.text import extract_section, lexicon_score, tag_and_truncate
from wardstat.operators import cohort, evaluation, lists, measurements, profile
from wardstat.operators.transformers import PopulationScaler, TfidfVectorizer, balanced_weights

ADM_SCHEMA = "subject_id bigint, hadm_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, deathtime timestamp_ntz"


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def test_cohort_labels_and_visit_counts(spark):
    rows = [
        (1, 10, ts("2150-01-01"), ts("2150-01-03"), None),
        (1, 11, ts("2150-02-02"), ts("2150-02-04 12:00:00"), None),
        (1, 12, ts("2150-03-06 12:00:01"), ts("2150-03-07 12:00:01"), None),
        (2, 20, ts("2150-01-01"), ts("2150-01-05"), None),
        (2, 21, ts("2150-01-04"), ts("2150-01-06"), None),
        (2, 22, ts("2150-01-06"), ts("2150-01-08"), ts("2150-01-08")),
    ]
    adm = spark.createDataFrame(rows, ADM_SCHEMA)
    pats = spark.createDataFrame([(1, 70, "M"), (2, 50, None)], "subject_id bigint, anchor_age int, gender string")
    svc = spark.createDataFrame([], "hadm_id bigint, transfertime timestamp_ntz, curr_service string")
    out = {r.hadm_id: r for r in cohort.build_cohort(adm, pats, svc).collect()}
    assert sorted(out) == [10, 11, 12, 20, 21]
    assert out[10].days_to_next == pytest.approx(30.0) and out[10].readmitted_30d == 1
    assert out[11].days_to_next == pytest.approx(30.0 + 1 / 86400) and out[11].readmitted_30d == 0
    assert out[12].days_to_next is None and out[12].readmitted_30d == 0
    assert out[20].days_to_next == pytest.approx(-1.0) and out[20].readmitted_30d == 0
    assert out[21].days_to_next == pytest.approx(0.0) and out[21].readmitted_30d == 1
    assert [out[h].prior_visits_count for h in (10, 11, 12, 20, 21)] == [0, 1, 2, 0, 1]
    assert out[11].los_days == pytest.approx(2.5)
    assert out[10].gender_M == 1 and out[20].gender_M == 0
    assert {r.curr_service for r in out.values()} == {"UNKNOWN"}


def test_stays_without_a_patient_are_kept(spark):
    rows = [(1, 1, ts("2150-01-01"), ts("2150-01-02"), None), (1, 2, ts("2150-01-05"), ts("2150-01-06"), None),
            (None, 3, ts("2150-01-03"), ts("2150-01-04"), None), (None, 4, ts("2150-01-07"), ts("2150-01-08"), None)]
    out = cohort.prior_episodes(cohort.next_episode(spark.createDataFrame(rows, ADM_SCHEMA))).collect()
    assert {r.hadm_id: (r.next_admittime, r.prior_visits_count) for r in out} == {
        1: (ts("2150-01-05"), 0), 2: (None, 1), 3: (None, 0), 4: (None, 0)}


def test_gaps_ignore_clock_changes(spark):
    from wardstat.functions.columns import fractional_days
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        gap = spark.sql("select timestamp_ntz'2024-03-10 01:30:00' a, timestamp_ntz'2024-03-10 04:00:00.5' b").select(
            fractional_days("a", "b").alias("there"), fractional_days("b", "a").alias("back")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert gap.there == pytest.approx((2.5 * 3600 + 0.5) / 86400, abs=1e-12) and gap.back == -gap.there


def test_keys_with_tiny_fractions_are_junk(spark):
    from wardstat.functions.columns import coerce_key
    cases = {"20012345.00000000001": None, " 7.0 ": 7, "7.": 7, "-3": -3, "1e3": None, "": None, "NaN": None, "7.5": None,
             "99999999999999999999": None}
    df = spark.createDataFrame(list(cases.items()), "t string, want bigint")
    assert df.where(~coerce_key("t").eqNullSafe(F.col("want"))).count() == 0


def test_coverage_has_a_row_for_an_empty_block(spark):
    keys = spark.range(4).select(F.col("id").alias("hadm_id"))
    rows = profile.join_coverage(keys, {"all": keys, "none": keys.limit(0)}).collect()
    assert {tuple(r) for r in rows} == {("all", 4, 4, 4), ("none", 0, 0, 4)}


def test_export_tells_empty_text_from_null(spark, tmp_path):
    from wardstat.sources.sinks import NULL_MARK, export_csv
    df = spark.createDataFrame([(1, ""), (2, None), (3, 'a "b"\n')], "k int, t string")
    export_csv(df, str(tmp_path / "out"), ["k"])
    back = spark.read.csv(str(tmp_path / "out"), schema=df.schema, header=True, multiLine=True, escape='"',
                          nullValue=NULL_MARK, emptyValue="")
    assert {r.k: r.t for r in back.collect()} == {1: "", 2: None, 3: 'a "b"\n'}


def test_latest_value_orders_undated_last(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, None), (1, None, "z")],
                               "k int, t int, v string")
    row = df.groupBy("k").agg(cohort.latest_value("v", "t").alias("last"),
                              cohort.earliest_value("v", "t").alias("first")).first()
    assert (row["first"], row["last"]) == ("a", "z")


def test_concept_average_is_unweighted(spark):
    rows = [(1, 220179, v, ts(f"2150-01-0{i + 1}")) for i, v in enumerate([None, 100.0, 110.0, 150.0, None])]
    rows.append((1, 220050, 90.0, ts("2150-01-01")))
    events = spark.createDataFrame(rows, "hadm_id bigint, itemid bigint, valuenum double, charttime timestamp_ntz")
    concepts = {"sbp": (220179, 220050)}
    stats = measurements.concept_stats(measurements.series_stats(events, concepts), concepts).first()
    assert (stats["mean"], stats["last"], stats["trend"]) == (105.0, 120.0, 25.0)
    wide = measurements.pivot_stats(measurements.series_stats(events, concepts), concepts).first()
    assert (wide["sbp_mean"], wide["sbp_last"], wide["sbp_trend"]) == (105.0, 120.0, 25.0)


def test_code_lists(spark):
    drugs = spark.createDataFrame([(1, "Heparin"), (1, "HEPARIN"), (1, "Sodium Chloride"), (1, None)],
                                  "hadm_id bigint, drug string")
    assert lists.medication_lists(drugs).first()["med_list_text"] == "heparin nan sodium chloride"
    codes = spark.createDataFrame([(1, 3, "I10"), (1, 1, "I10"), (1, 2, "0389")],
                                  "hadm_id bigint, seq_num int, icd_code string")
    assert lists.diagnosis_lists(codes).first()["diagnosis_list_text"] == "I10 0389 I10"


def test_text_columns(spark):
    df = spark.createDataFrame([("heparin nan sodium chloride",), ("empty",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(count_items("t")).collect()] == [4, 1, 0, 0]
    svc = spark.createDataFrame([("CSURG",), ("surg",), ("ORTHO",), (None,)], "s string")
    assert [r[0] for r in svc.select(contains_flag("s", "surg")).collect()] == [1, 1, 0, 0]
    keys = spark.createDataFrame([("100",), ("100.0",), (" 100 ",), ("100.5",), ("x",), ("NaN",), ("",), (None,)], "k string")
    assert [r[0] for r in keys.select(coerce_key("k")).collect()] == [100, 100, 100, None, None, None, None, None]
    messy = spark.createDataFrame([("  a\r\n\tb\x1c c  ",), ("  \n",)], "t string")
    assert [r[0] for r in messy.select(normalise_whitespace("t")).collect()] == ["a b c", ""]


def test_risk_score_and_sections(spark):
    notes = ["Severe severe FALL", "left AMA today", "left AMA.", "no alcohol", "non\ncompliant", "noncompliant"]
    df = spark.createDataFrame([(n,) for n in notes], "t string")
    assert [r[0] for r in df.select(lexicon_score("t")).collect()] == [2, 1, 0, 1, 0, 1]
    cases = ["Plan " + "x" * 50 + "Signed", "Plan " + "x" * 49 + "Signed", "transplant " + "x" * 60, "y" * 1200]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cases], "t string").select(extract_section("t")).collect()]
    assert got == ["x" * 50, cases[1].lower(), "t " + "x" * 60, "y" * 1000]
    tagged = spark.createDataFrame([("plan" + "z" * 2000,)], "t string").select(
        tag_and_truncate(lexicon_score("t"), extract_section("t"))).first()[0]
    assert tagged == "[RISK_SCORE: 0] " + "z" * 1500


def test_exact_and_approximate_medians(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])], "hadm_id bigint, x double")
    assert profile.medians_map(profile.exact_medians(df, ["x"])) == {"x": 2.5}
    odd = spark.createDataFrame([(i, float(v)) for i, v in enumerate([5, 1, 3])], "hadm_id bigint, x double")
    assert profile.medians_map(profile.exact_medians(odd, ["x"])) == {"x": 3.0}
    empty = spark.createDataFrame([(1, None)], "hadm_id bigint, x double")
    assert profile.medians_map(profile.exact_medians(empty, ["x"])) == {"x": None}
    n = 5000
    big = spark.range(n).select(F.col("id").alias("hadm_id"), ((F.col("id") * 7919) % n).cast("double").alias("x"))
    approx = profile.medians_map(profile.approx_medians(big, ["x"]))["x"]
    assert abs(approx - n / 2) <= 0.001 * n + 1
    assert profile.impute(df, {"x": 2.5}).where(F.col("x").isNull()).count() == 0


def test_population_scaler_and_weights(spark):
    df = spark.createDataFrame([(1.0, 7.0, 1), (2.0, 7.0, 0), (3.0, 7.0, 0)], "a double, b double, y int")
    model = PopulationScaler(inputCols=["a", "b"], prefix="z_").fit(df)
    out = model.transform(df).orderBy("a").collect()
    assert [round(r.z_a, 6) for r in out] == [-1.224745, 0.0, 1.224745]
    assert [r.z_b for r in out] == [0.0, 0.0, 0.0]
    labels = spark.createDataFrame([(1,), (0,), (0,), (0,)], "y int")
    assert balanced_weights(labels, "y") == {1: 2.0, 0: pytest.approx(2 / 3)}


def test_tfidf_weights(spark):
    docs = spark.createDataFrame([(1, "Aspirin aspirin heparin"), (2, "aspirin 0.9% insulin"), (3, "empty")],
                                 "hadm_id bigint, t string")
    model = TfidfVectorizer(inputCol="t", outputCol="v", vocabSize=10).fit(docs)
    idf = dict(zip(model.vocabulary_list(), model.getOrDefault(model.idf)))
    assert idf["aspirin"] == pytest.approx(1.287682, abs=1e-6)
    assert idf["heparin"] == pytest.approx(math.log(2) + 1, abs=1e-6)
    long = {(r.hadm_id, r.term): r.weight for r in model.long_weights(docs).collect()}
    assert long[(1, "aspirin")] == pytest.approx(0.8356, abs=1e-4)
    assert long[(1, "heparin")] == pytest.approx(0.5494, abs=1e-4)
    assert long[(2, "aspirin")] == pytest.approx(0.6053, abs=1e-4)
    assert long[(3, "empty")] == pytest.approx(1.0)
    vectors = {r.hadm_id: r.v for r in model.transform(docs).collect()}
    assert vectors[1][model.vocabulary_list().index("aspirin")] == pytest.approx(0.8356, abs=1e-4)


def test_curve_threshold_and_metrics(spark):
    rows = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 1), (0.3, 0), (0.1, 0)]
    df = spark.createDataFrame(rows, "score double, y int")
    curve = {r.threshold: r for r in evaluation.pr_curve(df, "y", "score").collect()}
    assert (curve[0.8].tp, curve[0.8].fp) == (2, 1)
    assert curve[0.4].f1 == pytest.approx(0.857143, abs=1e-6)
    pick = lambda floor: evaluation.choose_threshold(evaluation.pr_curve(df, "y", "score"), floor).first().threshold
    assert (pick(0.40), pick(0.75), pick(1.0)) == (0.4, 0.9, 0.4)
    predicted = df.withColumn("p", evaluation.apply_threshold("score", 0.4))
    m = evaluation.binary_metrics(predicted, "y", "p").first()
    assert (m.recall, m.precision, m.f1) == pytest.approx((2 / 3, 2 / 3, 2 / 3))
    assert evaluation.roc_auc(df, "y", "score").first().auc == pytest.approx(0.833333, abs=1e-6)
    corr = evaluation.correlations(df, ["score"], "y").first().correlation
    assert corr == pytest.approx(0.502331, abs=1e-6)
    const = spark.createDataFrame([(1.0, 1), (1.0, 0)], "score double, y int")
    assert evaluation.correlations(const, ["score"], "y").first().correlation is None


def test_quality_by_group(spark):
    rows = [("a", 0.9, 1, 1), ("a", 0.5, 0, 1), ("a", 0.5, 1, 1), ("a", 0.1, 0, 0), ("b", 0.7, 0, 1), (None, 0.2, 1, 0)]
    df = spark.createDataFrame(rows, "g string, probability double, readmitted_30d int, prediction int")
    got = {r.group_value: tuple(r)[2:] for r in evaluation.quality_by_group(df, ["g"]).collect()}
    assert got == {"a": (4, 2, 3, 1.0, pytest.approx(2 / 3), 0.875), "b": (1, 0, 1, 0.0, 0.0, None),
                   "(missing)": (1, 1, 0, 0.0, 0.0, None)}


def test_care_episodes(spark):
    day = lambda n: ts(f"2150-01-{n:02d}")
    rows = [(1, 10, day(1), day(5), None), (1, 11, day(3), day(4), None), (1, 12, day(5), day(9), None),
            (1, 13, day(11), day(10), None), (None, 14, day(1), day(2), None), (None, 15, day(1), None, None)]
    got = {r.first_hadm_id: (r.episode_end, r.stays, r.days_to_next, r.returned_30d)
           for r in cohort.care_episodes(spark.createDataFrame(rows, ADM_SCHEMA)).collect()}
    assert got == {10: (day(9), 3, 2.0, 1), 13: (day(11), 1, None, 0), 14: (day(2), 1, None, 0), 15: (day(1), 1, None, 0)}


def test_strip_matches_python_strip(spark):
    from wardstat.functions.columns import strip_whitespace
    # Made-up texts: every kind of edge whitespace Python strips, inner runs
    # kept, a zero-width space (not whitespace) kept, and all-blank text.
    cases = [" \x1c plan: rest 　\n", " a b ", "​x​", " \t\x1f\x85 ", "", "k "]
    got = [r[0] for r in spark.createDataFrame([(c,) for c in cases], "t string").select(strip_whitespace("t")).collect()]
    assert got == [c.strip() for c in cases]


@pytest.mark.parametrize("accuracy", [10_000, 3])
def test_exact_medians_match_numpy(spark, accuracy):
    import numpy as np
    rng = np.random.default_rng(5)
    n = 2001
    # Made-up columns: spread values, a value held by a third of the rows,
    # an even count with nulls, and a column with a single value.
    spread = rng.normal(size=n)
    heavy = np.where(rng.uniform(size=n) < 0.34, 7.0, rng.integers(0, 20, size=n).astype(float))
    even = np.where(np.arange(n) < 1000, rng.uniform(size=n), np.nan)
    rows = [(i, float(spread[i]), float(heavy[i]), None if np.isnan(even[i]) else float(even[i]), 1.5 if i == 3 else None)
            for i in range(n)]
    df = spark.createDataFrame(rows, "hadm_id bigint, spread double, heavy double, even double, single double")
    got = profile.medians_map(profile.exact_medians(df, ["spread", "heavy", "even", "single"], accuracy=accuracy))
    assert got["spread"] == pytest.approx(float(np.median(spread)))
    assert got["heavy"] == pytest.approx(float(np.median(heavy)))
    assert got["even"] == pytest.approx(float(np.median(even[~np.isnan(even)])))
    assert got["single"] == pytest.approx(1.5)


def test_ranked_medians_agree_with_band_selection(spark):
    rows = [(i, float(i % 7), float((i * 37) % 11) if i % 3 else None) for i in range(301)]
    df = spark.createDataFrame(rows, "hadm_id bigint, a double, b double")
    full = {r.column_name: r.median for r in profile.ranked_medians(df, ["a", "b"]).collect()}
    assert full == profile.medians_map(profile.exact_medians(df, ["a", "b"]))


def test_section_pattern_is_searched_once(spark):
    assert str(extract_section("t")).count("regexp_extract(") == 1
