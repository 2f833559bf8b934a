"""Score reports and curves against small cases worked out by hand or step by step."""

import random

import pytest

from panelwise.operators import metrics


def test_report_with_an_empty_fold_and_one_of_a_single_class(spark):
    rows = [("a", 0.9, 1, 0), ("b", 0.1, 0, 0), ("c", 0.5, 1, 1), ("d", 0.7, 1, 1), ("e", 0.2, 1, 3), ("f", 0.6, 0, 3)]
    df = spark.createDataFrame(rows, "customer_ID string, score double, target int, fold int")
    found = {r["fold"]: tuple(r)[1:] for r in metrics.cv_report(df, k=4).collect()}
    assert found[0] == (2, pytest.approx(0.5), pytest.approx(0.5), None)  # nobody fits in the top 4%
    assert found[1] == (2, None, pytest.approx(0.6), None)
    assert found[2] == (0, None, None, None)
    assert found[3][0] == 2 and found[3][1] < 0
    assert found[-1][0] == 6 and found[-1][3] is None
    full = {r["fold"]: r for r in metrics.cv_report(df.where("fold != 1").replace(3, 1, "fold"), k=2).collect()}
    assert full[-1]["mean_fold_metric"] == pytest.approx((full[0]["metric"] + full[1]["metric"]) / 2)
    assert [tuple(r) for r in metrics.cv_report(df.limit(0), k=1).orderBy("fold").collect()] == [(-1, 0, None, None, None), (0, 0, None, None, None)]


def test_later_periods_never_change_earlier_ones(spark):
    rnd = random.Random(5)
    months = ["2023-01", "2023-02", "2023-04"]
    rows = [(f"c{i}", m, rnd.choice([None, rnd.random()])) for i in range(60) for m in months if rnd.random() < 0.6]
    labels = spark.createDataFrame([(f"c{i}", int(i % 3 == 0)) for i in range(50)], "customer_ID string, target int")
    scores = spark.createDataFrame(rows, "customer_ID string, month string, score double")
    periods = spark.createDataFrame([(m,) for m in ["2022-12", *months]], "month string")
    found = {r["month"]: tuple(r)[1:] for r in metrics.rank_metric_by_period(scores, labels, periods).collect()}
    assert found["2022-12"] == (0, 0, 0, None, None, None)
    for month in months:
        known = {}
        for key, m, score in rows:
            if m <= month and int(key[1:]) < 50:
                known[key] = score if score is not None else known.get(key, 0.0)
        state = spark.createDataFrame(list(known.items()), "customer_ID string, score double").join(labels, "customer_ID")
        capture, gini, metric = metrics.rank_metric(state).select("capture", "gini", "metric").first()
        silent = len(known) - len({k for k, m, _ in rows if m == month and k in known})
        assert found[month] == (len(known), sum(int(k[1:]) % 3 == 0 for k in known), silent, capture, pytest.approx(gini), pytest.approx(metric))


def test_calibration_is_the_best_rising_curve(spark):
    train = spark.createDataFrame([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)], "score double, target int")
    rows = spark.createDataFrame([(s,) for s in (0.0, 0.1, 0.15, 0.2, 0.3, 0.35, 0.4, 9.0)], "score double")
    found = {r["score"]: r["probability"] for r in metrics.calibrate(train, rows).collect()}
    assert found == pytest.approx({0.0: 0, 0.1: 0, 0.15: 0.25, 0.2: 0.5, 0.3: 0.5, 0.35: 0.75, 0.4: 1, 9.0: 1})
    assert metrics.calibrate(train.limit(0), rows).where("probability IS NULL").count() == 8
    rnd = random.Random(2)
    many = [(round(x, 2), int(rnd.random() < x)) for x in (rnd.random() for _ in range(2000))]
    table = spark.createDataFrame(many, "score double, target int").repartition(7)
    curve = metrics.calibrate(table, table).orderBy("score").toPandas()
    assert curve["probability"].is_monotonic_increasing
    assert curve["probability"].mean() == pytest.approx(sum(t for _, t in many) / len(many))
    assert curve.groupby("score")["probability"].nunique().max() == 1
