"""Threshold choice and evaluation of scores against a 0/1 label.

Scores are first aggregated to one row per distinct value (positives and
negatives), so the curve and the ROC area work on the distinct scores, whose
running totals come from the range-partitioned helper instead of a window
without partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.config import F1_EPSILON, PRECISION_FLOOR
from wardstat.operators.ordering import with_position, with_running_sums


def _score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    return df.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))


def _with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """``df`` with the columns of ``totals``, which is a single row."""
    return df.withColumn("_k", F.lit(1)).join(F.broadcast(totals.withColumn("_k", F.lit(1))), "_k").drop("_k")


def pr_curve(df: DataFrame, label: str = "readmitted_30d", score: str = "score") -> DataFrame:
    """One point per distinct score t, predicting positive when score >= t:
    tp, fp, precision, recall (0 without positives) and
    f1 = 2pr / (p + r + 1e-10)."""
    counts = _score_counts(df, label, score)
    cum = with_running_sums(counts, [F.col("threshold").desc()], {"tp": "_pos", "fp": "_neg"})
    totals = df.agg(F.count_if(F.col(label) == 1).alias("_P"))
    out = _with_totals(cum, totals)
    precision = F.col("tp") / (F.col("tp") + F.col("fp"))
    recall = F.when(F.col("_P") > 0, F.col("tp") / F.col("_P")).otherwise(F.lit(0.0))
    out = out.select("threshold", F.col("tp").cast("bigint"), F.col("fp").cast("bigint"),
                     precision.alias("precision"), recall.alias("recall"))
    f1 = 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(F1_EPSILON))
    return out.withColumn("f1", f1)


def choose_threshold(curve: DataFrame, min_precision: float = PRECISION_FLOOR) -> DataFrame:
    """The curve point with the best F1 among those with precision strictly
    above the floor, else the best overall; ties to the lowest threshold."""
    safe = (F.col("precision") > F.lit(min_precision)).cast("int")
    return curve.orderBy(safe.desc(), F.col("f1").desc(), F.col("threshold").asc()).limit(1)


def roc_auc_by_score(df: DataFrame, scores: dict[str, str], label: str = "readmitted_30d",
                     name: str = "model") -> DataFrame:
    """Exact ROC area of several score columns of the same rows, one row
    per entry of ``scores`` (output name -> column)."""
    parts = [roc_auc(df, label, col).select(F.lit(out).alias(name), "auc") for out, col in scores.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def calibration_bins(df: DataFrame, label: str = "readmitted_30d", score: str = "probability",
                     key: str = "hadm_id", bins: int = 10) -> DataFrame:
    """Equal-count score bins with the mean score beside the observed rate.

    Rows are numbered 1..n by ascending score (ties by ``key``, so the order
    is total); row p falls in bin ``ceil(bins * p / n)``. The numbering is
    range-partitioned (no single-task window), and every bin is a partial
    aggregate.
    """
    pos = with_position(df.select(key, label, score), [F.col(score).asc(), F.col(key).asc()], name="_pos")
    n = pos.agg(F.count(F.lit(1)).alias("_n"))
    binned = _with_totals(pos, n).withColumn("bin", F.ceil(F.lit(bins) * F.col("_pos") / F.col("_n")).cast("int"))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.avg(F.col(score).cast("double")).alias("mean_probability"),
        F.avg((F.col(label) == 1).cast("double")).alias("observed_rate"),
        F.min(F.col(score).cast("double")).alias("min_probability"),
        F.max(F.col(score).cast("double")).alias("max_probability"),
    )


def apply_threshold(score: str | Column, threshold: float) -> Column:
    """1 when score > threshold (strictly), else 0."""
    s = F.col(score) if isinstance(score, str) else score
    return (s > F.lit(threshold)).cast("int")


def roc_auc(df: DataFrame, label: str = "readmitted_30d", score: str = "score") -> DataFrame:
    """Exact ROC area (tied pairs count half) as one row; null without
    positives or negatives."""
    counts = _score_counts(df, label, score)
    cum = with_running_sums(counts, [F.col("threshold").desc()], {"_tp": "_pos"})
    part = cum.agg(
        F.sum(F.col("_neg") * (F.col("_tp") - F.col("_pos") / 2.0)).alias("_area"),
        F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    return part.select(F.try_divide(F.col("_area"), F.col("_P") * F.col("_N")).cast("double").alias("auc"))


def roc_auc_by_group(df: DataFrame, groups: Sequence[str], label: str = "readmitted_30d", score: str = "score") -> DataFrame:
    """Per group: rows with a score, how many of them are positive, the exact ROC
    area (tied pairs count half) and its distance ``z`` from 0.5 in standard errors of
    a score without any link to the label; area and ``z`` are null without pairs.

    Groups may be many and uneven: all are ranked in one global order over their
    distinct scores, and what earlier groups add to the running total is taken off.
    """
    counts = df.where(F.col(score).isNotNull()).groupBy(*groups, F.col(score).alias("_score")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    cum = with_running_sums(counts, [*groups, F.col("_score").desc()], {"_tp": "_pos"})
    sums = cum.groupBy(*groups).agg(
        F.sum("_pos").alias("positives"), F.sum("_neg").alias("_N"),
        F.sum(F.col("_neg") * (F.col("_tp") - F.col("_pos") / 2.0)).alias("_area"),
        F.min(F.col("_tp") - F.col("_pos")).alias("_before"))
    p, n = F.col("positives").cast("double"), F.col("_N").cast("double")
    sums = sums.withColumn("roc_auc", F.try_divide(F.col("_area") - F.col("_before") * n, p * n))
    error = F.sqrt(F.try_divide(p + n + 1, 12 * p * n))
    return sums.select(*groups, (F.col("positives") + F.col("_N")).alias("n"), "positives", "roc_auc",
                       F.try_divide(F.col("roc_auc") - 0.5, error).alias("z"))


def distribution_distances(values: DataFrame, feature: str, group: str, value: str, groups: Sequence[str]) -> DataFrame:
    """Per feature and group in ``groups``: how far its values lie from those of the
    first group, the base. ``distance`` is the greatest difference between the two groups'
    shares of values that are at most x, over all x (the two-sample Kolmogorov-Smirnov
    distance; null when either has no value); ``n_base``, ``n_group`` count the values
    and ``missing_base``, ``missing_group`` give the share of nulls.

    Each distinct value is one row with a count for every group, so one global order
    serves all groups.
    """
    known = F.col(value).isNotNull()
    index = range(len(groups))
    points = values.groupBy(feature, value).agg(*(
        F.count_if((F.col(group) == g) & there).alias(f"{name}{i}")
        for i, g in enumerate(groups) for name, there in (("_n", known), ("_m", ~known))))
    cum = with_running_sums(points, [feature, value], {f"_c{i}": f"_n{i}" for i in index})
    totals = cum.groupBy(feature).agg(*(c for i in index for c in (
        F.sum(f"_n{i}").alias(f"_all{i}"), F.sum(f"_m{i}").alias(f"_null{i}"),
        F.min(F.col(f"_c{i}") - F.col(f"_n{i}")).alias(f"_before{i}"))))
    share = lambda i: F.try_divide(F.col(f"_c{i}") - F.col(f"_before{i}"), F.col(f"_all{i}"))
    gaps = cum.join(totals, feature).groupBy(feature).agg(*(F.max(F.abs(share(i) - share(0))).alias(f"_d{i}") for i in index))
    missing = lambda i: F.try_divide(F.col(f"_null{i}"), F.col(f"_null{i}") + F.col(f"_all{i}"))
    rows = F.array(*(F.struct(
        F.lit(g).alias(group), F.col("_all0").alias("n_base"), F.col(f"_all{i}").alias("n_group"),
        missing(0).alias("missing_base"), missing(i).alias("missing_group"), F.col(f"_d{i}").alias("distance"))
        for i, g in enumerate(groups)))
    return totals.join(gaps, feature).select(feature, F.inline(rows))


def quality_by_group(df: DataFrame, groups: Sequence[str], label: str = "readmitted_30d", score: str = "probability",
                     prediction: str = "prediction", missing: str = "(missing)") -> DataFrame:
    """Counts, recall, precision and exact ROC area for each value of each
    column in ``groups``. One global order serves all groups: what earlier
    groups add to the running total is taken off again."""
    named = F.explode(F.array(*(F.struct(
        F.lit(g).alias("attribute"), F.coalesce(g, F.lit(missing)).alias("group_value")) for g in groups)))
    positive, flagged = F.col(label) == 1, F.col(prediction) == 1
    counts = df.select(label, score, prediction, named.alias("_g")).groupBy(
        "_g.attribute", "_g.group_value", F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(positive).alias("_pos"), F.count_if(~positive).alias("_neg"),
        F.count_if(flagged).alias("_flagged"), F.count_if(positive & flagged).alias("_hit"))
    cum = with_running_sums(counts, ["attribute", "group_value", F.col("threshold").desc()], {"_tp": "_pos"})
    sums = cum.groupBy("attribute", "group_value").agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("admissions"), F.sum("_pos").alias("readmitted"),
        F.sum("_flagged").alias("flagged"), F.sum("_hit").alias("_hit"), F.sum("_neg").alias("_N"),
        F.sum(F.col("_neg") * (F.col("_tp") - F.col("_pos") / 2.0)).alias("_area"),
        F.min(F.col("_tp") - F.col("_pos")).alias("_before"))
    share = lambda of: F.coalesce(F.try_divide(F.col("_hit"), F.col(of)), F.lit(0.0))
    area = F.try_divide(F.col("_area") - F.col("_before") * F.col("_N"), F.col("readmitted") * F.col("_N"))
    return sums.select("attribute", "group_value", "admissions", "readmitted", "flagged",
                       share("readmitted").alias("recall"), share("flagged").alias("precision"), area.alias("roc_auc"))


def binary_metrics(df: DataFrame, label: str = "readmitted_30d", prediction: str = "prediction") -> DataFrame:
    """Positive-class recall, precision and F1 as one row; 0 on a zero denominator."""
    y, p = F.col(label) == 1, F.col(prediction) == 1
    counts = df.agg(F.count_if(y & p).alias("tp"), F.count_if(~y & p).alias("fp"), F.count_if(y & ~p).alias("fn"))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")), F.lit(0.0))
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")), F.lit(0.0))
    out = counts.select(recall.cast("double").alias("recall"), precision.cast("double").alias("precision"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1.cast("double"))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Aggregate: Pearson correlation over rows where both are non-null;
    null for a constant side or fewer than two rows."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xv, yv = F.when(both, xc.cast("double")), F.when(both, yc.cast("double"))
    denom = F.stddev_pop(xv) * F.stddev_pop(yv)
    return F.when(F.count(xv) >= 2, F.try_divide(F.covar_pop(xv, yv), F.when(denom > 0, denom)))


def correlations(df: DataFrame, signals: Sequence[str], label: str = "readmitted_30d",
                 name: str = "signal", value: str = "correlation") -> DataFrame:
    """One row per signal with its correlation to the label."""
    row = df.agg(*[pearson(s, label).alias(f"_c{i}") for i, s in enumerate(signals)])
    stack = ", ".join(f"'{s}', `_c{i}`" for i, s in enumerate(signals))
    return row.selectExpr(f"stack({len(signals)}, {stack}) as ({name}, {value})").select(
        name, F.col(value).cast("double"))
