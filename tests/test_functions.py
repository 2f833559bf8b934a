"""Golden cases for the scalar expressions, ranks, binning and metrics."""

import math

import pytest
from pyspark.sql import functions as F

from panelwise.functions.numeric import denoise, quantize
from panelwise.operators import metrics, ranks, windows


def test_denoise_floors_hundredths(spark):
    rows = [(0.29,), (0.07,), (-0.001,), (1.0,), (None,), (float("nan"),), (float("inf"),)]
    df = spark.createDataFrame(rows, "x double")
    got = [r[0] for r in df.select(denoise(F.col("x"))).collect()]
    assert got[:5] == [28.0, 7.0, -1.0, 100.0, None]
    assert got[5] is None
    assert got[6] == float("inf")


def test_quantize_is_float_floor_division(spark):
    values = [1.0, 0.5, 170.0, 170.456, -1.0, 0.0, 22.0, -0.29, 12345.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(quantize(F.col("x"))).collect()]
    assert got == [float(v // 0.01) for v in values]
    assert got[:6] == [99.0, 49.0, 16999.0, 17045.0, -100.0, 0.0]


def test_quantize_nulls_nan_and_infinities(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),)], "x double")
    assert [r[0] for r in df.select(quantize(F.col("x"))).collect()] == [None, None, None]


def test_percentile_rank_averages_ties(spark):
    df = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("a", 20.0), ("a", None), ("b", 5.0)],
                               "g string, value double")
    got = sorted(
        ranks.with_pct_rank(df, ["g"]).collect(), key=lambda r: (r["g"], r["value"] is None, r["value"] or 0)
    )
    vals = [(r["g"], r["value"], r["rank"]) for r in got]
    assert vals[0][2] == pytest.approx(1 / 3)
    assert vals[1][2] == pytest.approx(5 / 6) and vals[2][2] == pytest.approx(5 / 6)
    assert vals[3][2] is None
    assert vals[4][2] == 1.0


def test_rank_of_matches_window_rank(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (15.0,)], "value double")
    got = df.agg(ranks.rank_of(F.lit(15.0), F.col("value")).alias("r")).first()["r"]
    assert got == pytest.approx(2 / 3)


def _scores(spark, labels):
    n = len(labels)
    return spark.createDataFrame(
        [(f"k{i}", float(n - i), t) for i, t in enumerate(labels)], "customer_ID string, score double, target int"
    )


def test_rank_metric_goldens(spark):
    r = metrics.rank_metric(_scores(spark, [1, 0, 1, 0, 0])).first()
    assert r["capture"] == pytest.approx(0.5)
    assert r["gini"] == pytest.approx(67 / 129)
    assert r["metric"] == pytest.approx(0.509690, abs=1e-6)
    r = metrics.rank_metric(_scores(spark, [1, 1, 0, 0, 0])).first()
    assert (r["capture"], r["gini"], r["metric"]) == pytest.approx((1.0, 1.0, 1.0))
    r = metrics.rank_metric(_scores(spark, [0, 0, 0])).first()
    assert r["metric"] is None


def test_blend_weights_sum_to_point_nine(spark):
    preds = [spark.createDataFrame([("a", 1.0)], "customer_ID string, prediction double") for _ in range(4)]
    assert metrics.blend(preds).first()["prediction"] == pytest.approx(0.9)


def test_blend_fails_on_missing_key(spark):
    a = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "customer_ID string, prediction double")
    b = spark.createDataFrame([("a", 1.0)], "customer_ID string, prediction double")
    with pytest.raises(Exception):
        metrics.blend([a, a, a, b]).collect()


def test_last_k_ranks_tied_dates(spark):
    df = spark.createDataFrame(
        [("c", "2024-01-01", 1), ("c", "2024-02-01", 2), ("c", "2024-02-01", 3), ("c", "2024-03-01", 4)],
        "customer_ID string, S_2 string, line_no long",
    )
    ranks_ = {r["line_no"]: r["date_rank"] for r in windows.last_k(df, 10).collect()}
    assert ranks_ == {1: 4.0, 2: 2.5, 3: 2.5, 4: 1.0}
    assert windows.last_k(df, 2).count() == 1
    assert windows.last_k(df, 3).count() == 3
