"""The default-prediction ranking metric and its parts.

Customers are ordered by score descending (ties by key ascending).
Non-defaulters (target 0) weigh 20 and defaulters 1; ``W`` is the total
weight and ``P`` the number of defaulters.

* capture: defaulters whose inclusive running weight is at most
  ``floor(0.04 W)``, over ``P``;
* gini: ``G / G_perfect`` with ``G = sum(w * (cp / P - cw / W))``;
* metric: ``(gini + capture) / 2``.

``G`` needs the running weight only at defaulters:
``sum(w * cp) = sum over defaulters of (W - cw + 1)`` and
``sum(w * cw) = (W^2 + sum(w^2)) / 2``, so one ordered pass of integer sums
gives every statistic.  Sums that can pass 2^63 at scale run in decimal(38,0).
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.operators.folds import running_sums

NEG_WEIGHT = 20
TOP_FRACTION = 0.04


def weighted(df: DataFrame, target: str = "target") -> DataFrame:
    return df.withColumn(
        "weight", F.when(F.col(target) == 0, F.lit(NEG_WEIGHT)).otherwise(F.lit(1)).cast("int")
    )


def lorenz(df: DataFrame, key: str = "customer_ID", score: str = "score", target: str = "target",
           groups: tuple = ()) -> DataFrame:
    """Adds ``weight``, ``cum_weight`` and ``cum_positives`` in score order."""
    w = weighted(df, target)
    return running_sums(
        w, score, key,
        {"cum_weight": F.col("weight").cast("long"), "cum_positives": F.col(target).cast("long")},
        groups=groups,
    )


ALL = "_all"


def _grouped(df: DataFrame, groups: tuple):
    """Groups to aggregate by; without any, one constant group."""
    if groups:
        return df, tuple(groups)
    return df.withColumn(ALL, F.lit(0)), (ALL,)


def top_fraction(curve: DataFrame, groups: tuple = (), fraction: float = TOP_FRACTION) -> DataFrame:
    """Rows of a Lorenz curve whose running weight stays within ``floor(fraction * W)``."""
    cols = curve.columns
    curve, g = _grouped(curve, groups)
    totals = curve.groupBy(*g).agg(F.sum("weight").alias("_W"))
    joined = curve.join(F.broadcast(totals), list(g))
    return joined.filter(F.col("cum_weight") <= F.floor(F.col("_W") * F.lit(fraction))).select(*cols)


def rank_metric(df: DataFrame, key: str = "customer_ID", score: str = "score",
                target: str = "target", groups: tuple = ()) -> DataFrame:
    """capture, gini and metric (per group); all null when only one class occurs."""
    df, g = _grouped(df, groups)
    curve = lorenz(df, key, score, target, g)
    dec = "decimal(38,0)"
    totals = curve.groupBy(*g).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.col(target).cast("long")).alias("_P"),
        F.sum((1 - F.col(target)).cast("long")).alias("_Q"),
        F.sum("weight").cast("long").alias("_W"),
    )
    j = curve.join(F.broadcast(totals), list(g))
    cutoff = F.floor(F.col("_W") * F.lit(TOP_FRACTION))
    parts = j.groupBy(*g).agg(
        F.first("customers").alias("customers"),
        F.first("_P").alias("_P"),
        F.first("_Q").alias("_Q"),
        F.first("_W").alias("_W"),
        F.sum(F.when((F.col(target) == 1) & (F.col("cum_weight") <= cutoff), 1).otherwise(0)).alias("_hit"),
        F.sum(
            F.when(F.col(target) == 1, (F.col("_W") - F.col("cum_weight") + 1).cast(dec))
            .otherwise(F.lit(0).cast(dec))
        ).alias("_wcp"),
    )
    P = F.col("_P").cast("double")
    Q = F.col("_Q").cast("double")
    W = F.col("_W").cast("double")
    both = (F.col("_P") > 0) & (F.col("_Q") > 0)
    g_order = F.col("_wcp").cast("double") / P - (W * W + P + 400.0 * Q) / (2.0 * W)
    # The perfect order puts all defaulters first.
    g_perfect = ((P + 1) / 2.0 - P * (P + 1) / (2.0 * W)) + (
        20.0 * Q - 20.0 * Q * P / W - 200.0 * Q * (Q + 1) / W
    )
    capture = F.col("_hit").cast("double") / P
    gini = g_order / g_perfect
    return parts.select(
        *groups,
        "customers",
        F.when(both, capture).alias("capture"),
        F.when(both, gini).alias("gini"),
        F.when(both, (gini + capture) / 2.0).alias("metric"),
    )


def log_loss(df: DataFrame, score: str = "score", target: str = "target", eps: float = 1e-15) -> DataFrame:
    """Mean binary cross-entropy with scores clipped to [eps, 1 - eps]."""
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1.0 - eps))
    y = F.col(target).cast("double")
    return df.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    )


def cv_report(df: DataFrame, key: str = "customer_ID", score: str = "score",
              target: str = "target", fold: str = "fold", k: int = 5) -> DataFrame:
    """Metric and mean score of folds 0 to ``k`` - 1, and of all rows as fold -1 with
    the mean fold metric.  An empty fold has no metric, and without the metric of
    every fold there is no mean of them."""
    spark = df.sparkSession
    means = df.groupBy(F.col(fold).cast("int").alias("fold")).agg(F.avg(score).alias("mean_score"))
    measured = rank_metric(df, key, score, target, groups=(fold,)).withColumn("fold", F.col(fold).cast("int"))
    folds = spark.range(k).select(F.col("id").cast("int").alias("fold")).join(measured, "fold", "left").join(
        means, "fold", "left").select("fold", F.coalesce("customers", F.lit(0)).alias("customers"), "metric", "mean_score")
    mean = folds.agg(F.when(F.count("metric") == k, F.avg("metric")).alias("mean_fold_metric"), F.lit(-1).alias("fold"))
    whole = spark.range(1).select(F.lit(-1).alias("fold")).join(
        rank_metric(df, key, score, target).withColumn("fold", F.lit(-1)), "fold", "left").join(
        df.agg(F.avg(score).alias("mean_score"), F.lit(-1).alias("fold")), "fold").join(mean, "fold")
    return folds.withColumn("mean_fold_metric", F.lit(None).cast("double")).unionByName(whole.select(
        "fold", F.coalesce("customers", F.lit(0)).alias("customers"), "metric", "mean_score", "mean_fold_metric"))


def rank_metric_by_period(scores: DataFrame, labels: DataFrame, periods: DataFrame, key: str = "customer_ID",
                          target: str = "target", period: str = "month", missing: float = 0.0) -> DataFrame:
    """The ranking metric as of the end of every period, from what was known then.

    ``scores`` has a row per key and period in which the key was seen, with its new
    ``score`` or null; a key keeps its last score until a later one, and has
    ``missing`` before its first.  ``periods`` lists the periods to report, few
    enough to send to every task.  Returns per period ``customers`` (labelled keys
    seen by then), ``defaulters``, ``silent`` (not seen in the period itself) and the
    metric's parts.
    """
    seen = Window.partitionBy(key).orderBy(period)
    states = scores.join(labels.select(key, target), key).select(
        key, target, F.col(period).alias("_from"), F.lead(period).over(seen).alias("_until"),
        F.coalesce(F.last("score", ignorenulls=True).over(seen), F.lit(missing)).alias("score"))
    periods = periods.select(period).distinct()
    held = (F.col("_from") <= F.col(period)) & (F.col("_until").isNull() | (F.col(period) < F.col("_until")))
    known = states.join(F.broadcast(periods), held)
    counts = known.groupBy(period).agg(
        F.sum(F.col(target).cast("long")).alias("defaulters"), F.count_if(F.col("_from") != F.col(period)).alias("silent"))
    found = rank_metric(known, key, "score", target, groups=(period,)).join(counts, period)
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return periods.join(found, period, "left").select(
        period, zero("customers"), zero("defaulters"), zero("silent"), "capture", "gini", "metric")


def calibrate(labelled: DataFrame, rows: DataFrame, score: str = "score", target: str = "target") -> DataFrame:
    """``rows`` with ``probability``: how often labelled rows of that score have
    target 1, by the curve that never falls and fits them best.

    Between two labelled scores the curve is linear, beyond them it is level.  Spark
    fits it within score ranges first; what is left to merge are the steps of the
    curve, about the number of rows to the power of two thirds at most.
    """
    if labelled.isEmpty():
        return rows.withColumn("probability", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol=score, labelCol="_label", predictionCol="probability").fit(
        labelled.select(score, F.col(target).cast("double").alias("_label")))
    return curve.transform(rows)


BLEND_WEIGHTS = (0.3, 0.35, 0.15, 0.1)


def blend(preds: list, key: str = "customer_ID", weights=BLEND_WEIGHTS,
          normalize: bool = False) -> DataFrame:
    """Weighted sum of several models' ``prediction`` columns, joined by key.

    Summed left to right in the given order; weights are not rescaled unless
    ``normalize``.  A key missing from any input stops the job.
    """
    if len(preds) != len(weights):
        raise ValueError("one weight per prediction table")
    if normalize:
        total = float(sum(weights))
        weights = [w / total for w in weights]
    joined = None
    for i, p in enumerate(preds):
        side = p.select(key, F.col("prediction").alias(f"_p{i}"), F.lit(True).alias(f"_in{i}"))
        joined = side if joined is None else joined.join(side, key, "full")
    present = F.lit(True)
    for i in range(len(preds)):
        present = present & F.coalesce(F.col(f"_in{i}"), F.lit(False))
    total = None
    for i, w in enumerate(weights):
        term = F.lit(float(w)) * F.col(f"_p{i}")
        total = term if total is None else total + term
    return joined.select(
        key,
        F.when(~present, F.raise_error(F.concat(F.lit("key missing from a prediction table: "),
                                                 F.col(key).cast("string"))))
        .otherwise(total).alias("prediction"),
    )
