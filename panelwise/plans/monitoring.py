"""Reports that watch the exports from month to month: accounts that grow out of
proportion, and measures whose values drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.operators.reshape import to_long
from panelwise.plans.common import KEPT_SQL, NUMERIC_LONG_SQL, STACKED_SQL, clean_panel, raw_panel, with_ctes
from panelwise.spec import STATEMENTS as S


def hot_account_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most rows in each export, month by month:
    rows, distinct dates and share of the export, overall and in the month.

    All rows count, as delivered.  Rows are first combined per account and date,
    so a catch-all account costs one partial row per date and task.
    """
    month = F.substring(S.date, 1, 7).alias("month")
    dates = raw_panel(spark, data_dir).groupBy("split", S.key, month, S.date).agg(F.count(F.lit(1)).alias("n"))
    months = dates.groupBy("split", S.key, "month").agg(
        F.sum("n").alias("month_rows"), F.count(F.lit(1)).alias("month_dates"))
    accounts = months.groupBy("split", S.key).agg(F.sum("month_rows").alias("rows"), F.sum("month_dates").alias("dates"))
    largest = Window.partitionBy("split").orderBy(F.desc("rows"), S.key)
    top = accounts.withColumn("rank", F.row_number().over(largest)).where(F.col("rank") <= k)
    # One row per export and calendar month, and one per export.
    whole_months = months.groupBy("split", "month").agg(F.sum("month_rows").alias("_month"))
    whole = whole_months.groupBy("split").agg(F.sum("_month").alias("_all"))
    return (
        months.join(F.broadcast(top), ["split", S.key])
        .join(F.broadcast(whole_months), ["split", "month"]).join(F.broadcast(whole), "split")
        .select("split", "rank", S.key, "rows", "dates", (F.col("rows") / F.col("_all")).alias("share"), "month",
                "month_rows", "month_dates", (F.col("month_rows") / F.col("_month")).alias("month_share"))
    )


HOT_ACCOUNT_REPORT_SQL = with_ctes(STACKED_SQL, """accounts AS (
  SELECT split, customer_ID, count(*) AS "rows", count(DISTINCT S_2) AS dates,
         count(*) / sum(count(*)) OVER (PARTITION BY split) AS share,
         row_number() OVER (PARTITION BY split ORDER BY count(*) DESC, customer_ID) AS rank
  FROM stacked GROUP BY split, customer_ID)""", """months AS (
  SELECT *, month_rows / sum(month_rows) OVER (PARTITION BY split, month) AS month_share FROM (
    SELECT split, customer_ID, substr(S_2, 1, 7) AS month, count(*) AS month_rows,
           count(DISTINCT S_2) AS month_dates
    FROM stacked GROUP BY ALL))""") + """
SELECT split, CAST(rank AS INTEGER) AS rank, customer_ID, "rows", dates, share, month, month_rows, month_dates, month_share
FROM accounts JOIN months USING (split, customer_ID) WHERE rank <= 10
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each measure's value histogram moved since the month before, and
    how far it is from that of all training statements.

    The shift of two histograms is half the sum of absolute share differences;
    as both sum to 1, that is what the later one gained.  Missing is a value.
    Statements are combined into value counts before the shuffle, and a value
    then has at most one row per export and month.
    """
    panel = clean_panel(spark, data_dir)
    measures = S.numeric(panel.columns)
    panel = panel.withColumn("month", F.substring(S.date, 1, 7))
    # A few rows: one per export and calendar month.
    periods = panel.groupBy("split", "month").agg(F.count(F.lit(1)).alias("rows"))
    periods = periods.select(
        "*", F.row_number().over(Window.orderBy("month", F.desc("split"))).alias("_at"),
        F.sum(F.when(F.col("split") == "train", F.col("rows"))).over(Window.partitionBy()).alias("_train"))
    counts = to_long(panel, ["split", "month"], measures).groupBy(
        "column", "value", "split", "month").agg(F.count(F.lit(1)).alias("n"))
    value = Window.partitionBy("column", "value")
    share = F.col("n") / F.col("rows")
    shares = counts.join(F.broadcast(periods), ["split", "month"]).withColumn("_share", share)
    before = F.when(F.lag("_at").over(value.orderBy("_at")) == F.col("_at") - 1, F.lag("_share").over(value.orderBy("_at")))
    train = F.sum(F.when(F.col("split") == "train", F.col("n"))).over(value) / F.col("_train")
    zero = F.lit(0.0)
    gained = shares.select(
        "column", "split", "month", "rows",
        F.when(F.col("_at") > 1, F.greatest(F.col("_share") - F.coalesce(before, zero), zero)).alias("_month"),
        F.when(F.col("_train") > 0, F.greatest(F.col("_share") - F.coalesce(train, zero), zero)).alias("_training"))
    return gained.groupBy("column", "split", "month", "rows").agg(
        F.sum("_month").alias("month_shift"), F.sum("_training").alias("training_shift"))


FEATURE_DRIFT_SQL = with_ctes(STACKED_SQL, KEPT_SQL, NUMERIC_LONG_SQL, """periods AS (
  SELECT *, row_number() OVER (ORDER BY month, split DESC) AS place FROM (
    SELECT split, substr(S_2, 1, 7) AS month, count(*) AS "rows" FROM kept GROUP BY ALL))""", """shares AS (
  SELECT "column", place, d, count(*) / any_value("rows") AS share
  FROM numeric_long n JOIN periods p ON n.split = p.split AND substr(n.S_2, 1, 7) = p.month
  GROUP BY ALL)""", """training AS (
  SELECT "column", d, count(*) / (SELECT count(*) FROM kept WHERE split = 'train') AS share
  FROM numeric_long WHERE split = 'train' GROUP BY ALL)""", """month_shifts AS (
  SELECT "column", place, sum(abs(x)) / 2 AS month_shift FROM (
    SELECT "column", place, d, sum(share) AS x FROM (
      SELECT "column", place, d, share FROM shares
      UNION ALL SELECT "column", place + 1, d, -share FROM shares) GROUP BY ALL) GROUP BY ALL)""", """training_shifts AS (
  SELECT "column", place, sum(abs(x)) / 2 AS training_shift FROM (
    SELECT "column", place, d, sum(share) AS x FROM (
      SELECT "column", place, d, share FROM shares
      UNION ALL SELECT "column", place, d, -share FROM training, periods) GROUP BY ALL) GROUP BY ALL)""") + """
SELECT "column", split, month, "rows", CASE WHEN place > 1 THEN month_shift END AS month_shift, training_shift
FROM month_shifts JOIN training_shifts USING ("column", place) JOIN periods USING (place)
"""
