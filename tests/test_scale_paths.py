"""The skew-safe paths give the same answers as the plain ones."""

from pyspark.sql import functions as F

from helpers import assert_same, duck
from panelwise.operators import folds, metrics
from panelwise.plans import history


def test_hot_entity_lag_matches_plain_window(spark, odd):
    # With a threshold of 20 rows the catch-all accounts take the split path.
    split = history.lag_diff(spark, odd, hot_rows=20)
    assert_same(split, duck(history.LAG_DIFF_SQL, odd))


def test_hot_entity_ranks_match_sorted_ones(spark, odd):
    ranks = history.customer_pct_rank(spark, odd, hot_rows=20)
    assert_same(ranks, duck(history.CUSTOMER_PCT_RANK_SQL, odd))


def test_hot_entity_diff_summary(spark, odd):
    got = history.diff_history_summary(spark, odd, hot_rows=20)
    assert_same(got, duck(history.DIFF_HISTORY_SUMMARY_SQL, odd), abs_tol={"std": 1})


def test_running_sums_match_brute_force_with_heavy_ties(spark):
    # Made-up scores: a third of the rows share one score, the rest spread.
    rows = [(f"k{i:04d}", 0.5 if i % 3 == 0 else (i % 97) / 97.0, i % 2) for i in range(900)]
    df = spark.createDataFrame(rows, "customer_ID string, score double, target int")
    got = {r["customer_ID"]: (r["cum_weight"], r["cum_positives"])
           for r in metrics.lorenz(df).collect()}
    order = sorted(rows, key=lambda r: (-r[1], r[0]))
    cw = cp = 0
    for key, _, t in order:
        cw += 20 if t == 0 else 1
        cp += t
        assert got[key] == (cw, cp)


def test_running_sums_ignore_partitioning(spark):
    rows = [(f"k{i:03d}", float(i % 7), i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "customer_ID string, score double, target int")
    a = sorted(metrics.lorenz(df).collect())
    b = sorted(metrics.lorenz(df.repartition(7)).collect())
    assert a == b


def test_stratified_folds_are_balanced_and_stable(spark):
    rows = [(f"c{i:04d}", int(i % 10 < 3)) for i in range(503)]
    df = spark.createDataFrame(rows, "customer_ID string, target int")
    a = folds.stratified_folds(df)
    counts = {}
    for r in a.collect():
        counts.setdefault(r["target"], {}).setdefault(r["fold"], 0)
        counts[r["target"]][r["fold"]] += 1
    for per_fold in counts.values():
        assert set(per_fold) == set(range(5))
        assert max(per_fold.values()) - min(per_fold.values()) <= 1
    b = folds.stratified_folds(df.repartition(9).orderBy(F.rand(3)))
    assert sorted(a.collect()) == sorted(b.collect())


def test_large_accounts_get_the_same_statistics(spark, odd):
    from panelwise.plans.common import feature_panel

    panel = feature_panel(spark, odd)
    whole = history.numeric_statistics(panel).toPandas()
    # With a threshold of 20 rows the catch-all accounts are summed up where they lie.
    assert_same(history.numeric_statistics(panel, large=20), whole, abs_tol={c: 1 for c in whole.columns if c.endswith("_std")})


def test_month_ranks_need_no_shuffle_of_the_statements(spark, odd):
    plan = history.month_pct_rank(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_recent_statements_meet_before_they_turn_long(spark, odd):
    plan = history.last6_numeric_summary(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("RepartitionByExpression [customer_ID")
    assert "Generate inline" in above and below and "Generate inline" not in below
