"""Per-customer history features of the statement panel.

Each job takes a session and the folder holding the statement exports and
returns one row per customer and source column (long form).  Most have a
DuckDB restatement below them (``*_SQL``) that the tests run over the same
tables.

Scale notes: per-customer statistics are algebraic aggregates combined
map-side, so the catch-all account costs no more than any other key.  Recent
windows rank dates on the (customer, date) skeleton; changes use
:func:`panelwise.operators.windows.lag_diff`, which splits accounts too large
for one task by date.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.names import year_month
from panelwise.functions.numeric import nan_to_null, q, quantize
from panelwise.operators import histories, windows
from panelwise.operators.categories import code_counts, fit_vocabulary, one_hot_long
from panelwise.operators.ranks import rank_of, rank_table, sorted_rank
from panelwise.operators.reshape import to_long
from panelwise.operators.summaries import FIVE, SIX, stat_expr, last_non_null
from panelwise.plans.common import (
    CODED_LONG_SQL,
    KEPT_SQL,
    NUMERIC_LONG_SQL,
    STACKED_SQL,
    clean_panel,
    feature_panel,
    quantize_sql,
    raw_panel,
    with_ctes,
)
from panelwise.session import work_dir
from panelwise.spec import STATEMENTS, PanelSpec

K = STATEMENTS.key


def numeric_long(panel: DataFrame, spec: PanelSpec = STATEMENTS, extra: tuple = ()) -> DataFrame:
    """Numeric measures of a panel in long form: key, seq, ``column``, ``value``."""
    cols = spec.numeric(panel.columns)
    return to_long(panel, [spec.key, "seq", *extra], cols)


def long_summary(long: DataFrame, stats, spec: PanelSpec = STATEMENTS, quantized: bool = True,
                 round_digits: dict | None = None, value: str = "value") -> DataFrame:
    """Statistics per (customer, column) over a long history."""
    round_digits = round_digits or {}
    agg = long.groupBy(spec.key, "column").agg(
        *[stat_expr(value, s).alias(s) for s in stats]
    )
    out = []
    for s in stats:
        v = F.col(s)
        if s in round_digits:
            v = F.round(v, round_digits[s])
        out.append((quantize(v) if quantized else v).alias(s))
    return agg.select(spec.key, "column", *out)


# ---------------------------------------------------------------- raw lasts

def last_non_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest raw value per customer and numeric measure, skipping null and NaN.

    Uses every row (nothing is dropped or denoised); infinities count as values.
    """
    raw = STATEMENTS.with_order_key(raw_panel(spark, data_dir))
    cols = STATEMENTS.numeric(raw.columns)
    long = raw.select(
        K, "seq", F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c)).alias("value")) for c in cols
        ]))
    )
    return long.groupBy(K, "column").agg(last_non_null(F.col("value")).alias("last"))


LAST_NON_NULL_SQL = with_ctes(STACKED_SQL, """long AS (
  SELECT customer_ID, "column", CASE WHEN isnan(x) THEN NULL ELSE x END AS x,
         S_2 || '#' || lpad(line_no::VARCHAR, 20, '0') AS ord
  FROM stacked UNPIVOT INCLUDE NULLS (x FOR "column" IN (
    COLUMNS(* EXCLUDE (split, customer_ID, S_2, line_no, D_63, D_64,
                       B_30, B_38, D_66, D_68, D_114, D_116, D_117, D_120, D_126)))))""") + """
SELECT customer_ID, "column", arg_max(x, ord) FILTER (WHERE x IS NOT NULL) AS "last"
FROM long GROUP BY customer_ID, "column"
"""

# ---------------------------------------------------------- numeric blocks

def numeric_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-history mean, std, min, max, sum and last of every denoised measure,
    each quantized (``x // 0.01``).  The block is written as a table under the
    shared checkpoint folder and returned as read back."""
    path = work_dir(spark, "numeric-history")
    long_summary(numeric_long(feature_panel(spark, data_dir)), SIX).write.parquet(path)
    return spark.read.parquet(path)


def _stats_sql(value: str, stats, source: str, round9: bool = False, order: str = "ord") -> str:
    exprs = {
        "mean": f"avg({value})",
        "std": f"stddev_samp({value})",
        "min": f"min({value})",
        "max": f"max({value})",
        "sum": f"coalesce(sum({value}), 0)",
        "last": f"arg_max({value}, {order}) FILTER (WHERE {value} IS NOT NULL)",
    }
    parts = []
    for s in stats:
        e = exprs[s]
        if round9 and s in ("mean", "std", "sum"):
            e = f"round({e}, 9)"
        parts.append(f"{quantize_sql(e)} AS \"{s}\"")
    return (
        f"SELECT customer_ID, \"column\", {', '.join(parts)}\n"
        f"FROM {source} GROUP BY customer_ID, \"column\"\n"
    )


NUMERIC_HISTORY_SUMMARY_SQL = with_ctes(STACKED_SQL, KEPT_SQL, NUMERIC_LONG_SQL) + _stats_sql(
    "v", SIX, "filled"
)


def diff_long(panel: DataFrame, spec: PanelSpec = STATEMENTS,
              hot_rows: int = windows.HOT_ROWS) -> DataFrame:
    """Per statement, each measure minus the customer's previous statement's."""
    cols = spec.numeric(panel.columns)
    diffs = windows.lag_diff(panel.select(spec.key, spec.date, "seq", *cols), cols, spec,
                             hot_rows=hot_rows)
    # Copies share ``seq``; ``seq_tie`` makes the later copy the latest row.
    return to_long(diffs.drop("seq").withColumnRenamed("seq_tie", "seq"), [spec.key, "seq"], cols)


def diff_history_summary(spark: SparkSession, data_dir: str,
                         hot_rows: int = windows.HOT_ROWS) -> DataFrame:
    """Statistics of statement-to-statement changes over the full history."""
    return long_summary(diff_long(feature_panel(spark, data_dir), hot_rows=hot_rows), SIX)


# A re-sent copy right after its original is the later row (its change is 0).
DIFF_LONG_SQL = """diffs AS (
  SELECT customer_ID, "column", ord,
         v - lag(v) OVER w AS dv,
         ord || CASE WHEN lag(ord) OVER w = ord THEN '1' ELSE '0' END AS ord_tie
  FROM filled
  WINDOW w AS (PARTITION BY customer_ID, "column" ORDER BY S_2, line_no))"""

DIFF_HISTORY_SUMMARY_SQL = with_ctes(
    STACKED_SQL, KEPT_SQL, NUMERIC_LONG_SQL, DIFF_LONG_SQL
) + _stats_sql("dv", SIX, "diffs", order="ord_tie")


def entity_rank_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentile of each customer's latest non-null value within its own history.

    Two aggregations and a join, no sort: find the latest value, then count
    the history's values below and equal to it.
    """
    long = numeric_long(feature_panel(spark, data_dir))
    lasts = long.groupBy(K, "column").agg(last_non_null(F.col("value")).alias("_v"))
    return (
        long.join(lasts, [K, "column"])
        .groupBy(K, "column", "_v")
        .agg(rank_of(F.col("_v"), F.col("value")).alias("rank_last"))
        .drop("_v")
    )


ENTITY_RANK_LAST_SQL = with_ctes(STACKED_SQL, KEPT_SQL, NUMERIC_LONG_SQL, """ranked AS (
  SELECT customer_ID, "column", ord, v,
         (rank() OVER w + count(v) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0
           / count(v) OVER (PARTITION BY customer_ID, "column") AS r
  FROM filled
  WINDOW w AS (PARTITION BY customer_ID, "column" ORDER BY v NULLS LAST))""") + """
SELECT customer_ID, "column", arg_max(r, ord) FILTER (WHERE v IS NOT NULL) AS rank_last
FROM ranked GROUP BY customer_ID, "column"
"""


def last_k_panel(panel: DataFrame, k: int, spec: PanelSpec = STATEMENTS) -> DataFrame:
    return windows.last_k(panel, k, spec)


def by_customer(panel: DataFrame, rows: int) -> DataFrame:
    """A panel of about ``rows`` rows dealt by customer to tasks of about TASK_ROWS."""
    return panel.repartition(max(rows // TASK_ROWS, panel.sparkSession.sparkContext.defaultParallelism), K)


def last_k_numeric_summary(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """Statistics over each customer's ``k`` most recent statements.

    These are few per customer, so they are brought together while they are wide.  A
    task then sums up whole customers, and no more of them in larger tables.
    """
    rows = raw_panel(spark, data_dir).count()
    panel = last_k_panel(feature_panel(spark, data_dir), k)
    return long_summary(numeric_long(by_customer(panel, rows)), FIVE)


def last3_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, std, min, max, sum over each customer's 3 most recent statements."""
    return last_k_numeric_summary(spark, data_dir, 3)


def last6_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, std, min, max, sum over each customer's 6 most recent statements."""
    return last_k_numeric_summary(spark, data_dir, 6)


def _last_k_sql(k: int) -> str:
    return f"""recent AS (
  SELECT * FROM (
    SELECT *, (rank() OVER (PARTITION BY customer_ID, "column" ORDER BY S_2 DESC)
               + count(*) OVER (PARTITION BY customer_ID, "column" ORDER BY S_2 DESC
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 AS date_rank
    FROM filled) WHERE date_rank <= {k})"""


LAST3_NUMERIC_SUMMARY_SQL = with_ctes(
    STACKED_SQL, KEPT_SQL, NUMERIC_LONG_SQL, _last_k_sql(3)
) + _stats_sql("v", FIVE, "recent")

LAST6_NUMERIC_SUMMARY_SQL = with_ctes(
    STACKED_SQL, KEPT_SQL, NUMERIC_LONG_SQL, _last_k_sql(6)
) + _stats_sql("v", FIVE, "recent")


def last3_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change statistics within each customer's 3 most recent statements.

    The kept rows are at most a handful per customer, so an ordinary
    customer window is safe here.
    """
    panel = last_k_panel(feature_panel(spark, data_dir), 3)
    return long_summary(diff_long(panel, hot_rows=None), FIVE)


LAST3_DIFF_SUMMARY_SQL = with_ctes(STACKED_SQL, KEPT_SQL, NUMERIC_LONG_SQL, _last_k_sql(3), """diffs AS (
  SELECT customer_ID, "column", ord,
         v - lag(v) OVER (PARTITION BY customer_ID, "column" ORDER BY S_2, line_no) AS dv
  FROM recent)""") + _stats_sql("dv", FIVE, "diffs")


#: Month ranks of up to this many distinct values are sent to every task (about 100 MB).
SENT_RANKS = 1_500_000


def month_ranks(panel: DataFrame, spec: PanelSpec = STATEMENTS, most_sent: int = SENT_RANKS) -> DataFrame:
    """Per calendar month, measure and distinct value: its percentile (``ym_rank``).

    Denoised values repeat heavily, so the table is far smaller than the panel.  It
    is written first; up to ``most_sent`` rows are then broadcast to the statements,
    which need no shuffle for their ranks.
    """
    cols = spec.numeric(panel.columns)

    def counted(batches):
        for batch in batches:
            yield from histories.value_counts(batch, cols)

    counts = panel.select(year_month(spec.date), *cols).mapInArrow(
        counted, "year_month string, column string, value double, rows long")
    return sent_if_small(rank_table(counts, ["year_month", "column"], "value", "ym_rank", "rows"), "month-ranks", most_sent)


def sent_if_small(table: DataFrame, name: str, most_rows: int = SENT_RANKS) -> DataFrame:
    """``table`` written under the shared checkpoint folder and read back, marked for
    broadcast if it has at most ``most_rows`` rows."""
    path = work_dir(table.sparkSession, name)
    table.write.parquet(path)
    written = table.sparkSession.read.parquet(path)
    return F.broadcast(written) if written.count() <= most_rows else written


def month_rank_long(panel: DataFrame, spec: PanelSpec = STATEMENTS, extra: tuple = (),
                    ranks: DataFrame | None = None) -> DataFrame:
    """Per statement and measure: its percentile among all statements of the
    same calendar month (``ym_rank``), by ``ranks`` or those of the panel itself."""
    long = numeric_long(panel.withColumn("year_month", year_month(spec.date)), spec,
                        extra=("year_month", *extra))
    return long.join(month_ranks(panel, spec) if ranks is None else ranks, ["year_month", "column", "value"], "left")


def month_rank_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month percentile ranks summarized per customer (six statistics; mean,
    std and sum rounded to 9 places before quantizing)."""
    long = month_rank_long(feature_panel(spark, data_dir))
    return long_summary(long, SIX, round_digits={"mean": 9, "std": 9, "sum": 9}, value="ym_rank")


MONTH_RANK_SQL = """month_ranked AS (
  SELECT *, CASE WHEN v IS NULL THEN NULL ELSE
         (rank() OVER w + count(v) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0
           / count(v) OVER (PARTITION BY substr(S_2, 1, 7), "column") END AS ym_rank
  FROM filled
  WINDOW w AS (PARTITION BY substr(S_2, 1, 7), "column" ORDER BY v NULLS LAST))"""

MONTH_RANK_SUMMARY_SQL = with_ctes(
    STACKED_SQL, KEPT_SQL, NUMERIC_LONG_SQL, MONTH_RANK_SQL
) + _stats_sql("ym_rank", SIX, "month_ranked", round9=True)

# ------------------------------------------------------ categorical blocks


def coded_long(panel: DataFrame, spec: PanelSpec = STATEMENTS) -> DataFrame:
    cats = spec.categoricals(panel.columns)
    return to_long(panel, [spec.key, "seq"], cats, value="code")


def onehot_summary_of(panel: DataFrame, with_last: bool, spec: PanelSpec = STATEMENTS) -> DataFrame:
    cats = spec.categoricals(panel.columns)
    vocab = fit_vocabulary(panel, cats)
    long = one_hot_long(panel, vocab, cats, [spec.key, "seq"], dtype="double")
    stats = ("mean", "std", "sum") + (("last",) if with_last else ())
    agg = long.groupBy(spec.key, "column").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.sum("value").alias("sum"),
        *([F.max_by("value", F.col("seq")).alias("last")] if with_last else []),
    )
    return agg.select(spec.key, "column", *stats)


def onehot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how recently each customer held each category code."""
    return onehot_summary_of(clean_panel(spark, data_dir), with_last=True)


def last3_onehot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category code shares within each customer's 3 most recent statements;
    the vocabulary is fitted on the kept statements."""
    panel = windows.last_k(clean_panel(spark, data_dir), 3)
    return onehot_summary_of(panel, with_last=False)


def _onehot_ctes(source: str) -> list:
    return [
        f"""vocab AS (SELECT DISTINCT "column", code FROM {source} WHERE code IS NOT NULL)""",
        f"""ind AS (
  SELECT s.customer_ID, s.ord,
         'oneHot_' || v."column" || '_' || replace(CAST(CAST(v.code AS BIGINT) AS VARCHAR), '-', 'm') AS name,
         CASE WHEN s.code = v.code THEN 1.0 ELSE 0.0 END AS ind
  FROM {source} s JOIN vocab v ON s."column" = v."column")""",
    ]


def _onehot_select(with_last: bool) -> str:
    last = ', CAST(arg_max(ind, ord) AS DOUBLE) AS "last"' if with_last else ""
    return f"""SELECT customer_ID, name AS "column", avg(ind) AS mean, stddev_samp(ind) AS std,
       sum(ind) AS "sum"{last}
FROM ind GROUP BY customer_ID, name
"""


ONEHOT_SUMMARY_SQL = with_ctes(
    STACKED_SQL, KEPT_SQL, CODED_LONG_SQL, *_onehot_ctes("coded_long")
) + _onehot_select(True)

LAST3_CODED_SQL = """recent_coded AS (
  SELECT * FROM (
    SELECT *, (rank() OVER (PARTITION BY customer_ID, "column" ORDER BY S_2 DESC)
               + count(*) OVER (PARTITION BY customer_ID, "column" ORDER BY S_2 DESC
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 AS date_rank
    FROM coded_long) WHERE date_rank <= 3)"""

LAST3_ONEHOT_SUMMARY_SQL = with_ctes(
    STACKED_SQL, KEPT_SQL, CODED_LONG_SQL, LAST3_CODED_SQL, *_onehot_ctes("recent_coded")
) + _onehot_select(False)


def categorical_summary_of(panel: DataFrame, with_last: bool, spec: PanelSpec = STATEMENTS) -> DataFrame:
    long = coded_long(panel, spec)
    aggs = []
    if with_last:
        aggs.append(last_non_null(F.col("code")).alias("last"))
    aggs += [
        F.count_distinct("code").alias("nunique"),
        F.count(F.lit(1)).alias("statements"),
    ]
    return long.groupBy(spec.key, "column").agg(*aggs)


def categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest code, distinct codes held and statement count per customer and
    categorical column."""
    return categorical_summary_of(clean_panel(spark, data_dir), with_last=True)


def last3_categorical_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct codes and statement count over the 3 most recent statements."""
    panel = windows.last_k(clean_panel(spark, data_dir), 3)
    return categorical_summary_of(panel, with_last=False)


def category_blocks_of(panel: DataFrame) -> list:
    """(feature prefix, block) of the category blocks: code shares and distinct
    codes, over the full history and the 3 most recent statements."""
    recent = windows.last_k(panel, 3)
    return [
        ("", onehot_summary_of(panel, with_last=True)),
        ("", categorical_summary_of(panel, with_last=True)),
        ("last3_", onehot_summary_of(recent, with_last=False)),
        ("last3_", categorical_summary_of(recent, with_last=False)),
    ]


CATEGORICAL_SUMMARY_SQL = with_ctes(STACKED_SQL, KEPT_SQL, CODED_LONG_SQL) + """
SELECT customer_ID, "column", arg_max(code, ord) FILTER (WHERE code IS NOT NULL) AS "last",
       count(DISTINCT code) AS nunique, count(*) AS statements
FROM coded_long GROUP BY customer_ID, "column"
"""

LAST3_CATEGORICAL_SUMMARY_SQL = with_ctes(
    STACKED_SQL, KEPT_SQL, CODED_LONG_SQL, LAST3_CODED_SQL
) + """
SELECT customer_ID, "column", count(DISTINCT code) AS nunique, count(*) AS statements
FROM recent_coded GROUP BY customer_ID, "column"
"""


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of each categorical column, as coded, with its row count."""
    panel = clean_panel(spark, data_dir)
    return code_counts(panel, STATEMENTS.categoricals(panel.columns))


DISTINCT_VALUES_SQL = with_ctes(STACKED_SQL, KEPT_SQL, CODED_LONG_SQL) + """
SELECT "column", code, count(*) AS "rows" FROM coded_long WHERE code IS NOT NULL
GROUP BY "column", code
"""


def value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per distinct denoised value of every numeric measure (not zero-filled)."""
    long = numeric_long(clean_panel(spark, data_dir))
    return (
        long.filter(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


VALUE_HISTOGRAM_SQL = with_ctes(STACKED_SQL, KEPT_SQL, NUMERIC_LONG_SQL) + """
SELECT "column", d AS value, count(*) AS "rows" FROM numeric_long WHERE d IS NOT NULL
GROUP BY "column", d
"""


def customer_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last statement date, statement and date counts per customer,
    flagging histories longer than the 13 statements sequence features keep."""
    raw = raw_panel(spark, data_dir)
    d = STATEMENTS.date
    return raw.groupBy(K).agg(
        F.min("split").alias("split"),
        F.min(d).alias("first_S_2"),
        F.max(d).alias("last_S_2"),
        F.count(F.lit(1)).alias("statements"),
        F.count_distinct(d).alias("dates"),
    ).withColumn("over_13", F.col("statements") > 13)


CUSTOMER_SPANS_SQL = with_ctes(STACKED_SQL) + """
SELECT customer_ID, min(split) AS split, min(S_2) AS first_S_2, max(S_2) AS last_S_2,
       count(*) AS statements, count(DISTINCT S_2) AS dates, count(*) > 13 AS over_13
FROM stacked GROUP BY customer_ID
"""

# ------------------------------------------------------- per-statement views


def last_k_statements(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each customer's k most recent statements with their date rank (ties
    averaged), counting statements rather than months."""
    raw = raw_panel(spark, data_dir).select("split", K, STATEMENTS.date, STATEMENTS.line)
    return windows.last_k(raw, k).select("split", K, STATEMENTS.date, STATEMENTS.line, "date_rank")


LAST_K_STATEMENTS_SQL = with_ctes(STACKED_SQL) + """
SELECT * FROM (
  SELECT split, customer_ID, S_2, line_no,
         (rank() OVER (PARTITION BY customer_ID ORDER BY S_2 DESC)
          + count(*) OVER (PARTITION BY customer_ID ORDER BY S_2 DESC
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 AS date_rank
  FROM stacked) WHERE date_rank <= 3
"""


def lag_diff(spark: SparkSession, data_dir: str, hot_rows: int = windows.HOT_ROWS) -> DataFrame:
    """Per statement and measure: change since the customer's previous statement."""
    panel = feature_panel(spark, data_dir)
    cols = STATEMENTS.numeric(panel.columns)
    ids = ["split", K, STATEMENTS.date, STATEMENTS.line]
    diffs = windows.lag_diff(panel.select(*ids, "seq", *cols), cols, hot_rows=hot_rows)
    return to_long(diffs, ids, cols, value="diff")


LAG_DIFF_SQL = with_ctes(STACKED_SQL, KEPT_SQL, NUMERIC_LONG_SQL) + """
SELECT split, customer_ID, S_2, line_no, "column",
       v - lag(v) OVER (PARTITION BY customer_ID, "column" ORDER BY S_2, line_no) AS diff
FROM filled
"""


def customer_pct_rank(spark: SparkSession, data_dir: str, hot_rows: int = 10_000) -> DataFrame:
    """Per statement and measure: percentile within the customer's own history.

    Statements are brought together by customer before they are turned long, so
    one shuffle of wide rows does.  Accounts with more than ``hot_rows`` rows are
    ranked by their value histograms instead, spread over tasks.  Rows without a
    customer get no rank.
    """
    panel = feature_panel(spark, data_dir)
    ids = ["split", K, STATEMENTS.date, STATEMENTS.line]
    cols = STATEMENTS.numeric(panel.columns)
    hot = windows.hot_keys(raw_panel(spark, data_dir), hot_rows=hot_rows).select(K, F.lit(True).alias("_hot"))
    marked = panel.join(F.broadcast(hot), K, "left")
    apart = F.col("_hot").isNotNull() | F.col(K).isNull()
    ordinary = to_long(marked.where(~apart).repartition(K), ids, cols)
    heavy = to_long(marked.where(apart), ids, cols)
    ranks = rank_table(heavy, [K, "column"], "value", "rank")
    return ordinary.select(*ids, "column", sorted_rank("value", [K, "column"]).alias("rank")).unionByName(
        heavy.join(ranks, [K, "column", "value"], "left").select(*ids, "column", "rank"))


CUSTOMER_PCT_RANK_SQL = with_ctes(STACKED_SQL, KEPT_SQL, NUMERIC_LONG_SQL) + """
SELECT split, customer_ID, S_2, line_no, "column",
       CASE WHEN v IS NULL THEN NULL ELSE
       (rank() OVER w + count(v) OVER (w RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0
         / count(v) OVER (PARTITION BY customer_ID, "column") END AS "rank"
FROM filled
WINDOW w AS (PARTITION BY customer_ID, "column" ORDER BY v NULLS LAST)
"""


def month_pct_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per statement and measure: percentile among all statements of its month."""
    panel = feature_panel(spark, data_dir)
    ids = ("split", STATEMENTS.date, STATEMENTS.line)
    long = month_rank_long(panel, extra=ids)
    return long.select("split", K, STATEMENTS.date, STATEMENTS.line, "column", "ym_rank")


MONTH_PCT_RANK_SQL = with_ctes(STACKED_SQL, KEPT_SQL, NUMERIC_LONG_SQL, MONTH_RANK_SQL) + """
SELECT split, customer_ID, S_2, line_no, "column", ym_rank FROM month_ranked
"""

# ------------------------------------------------------------- assembly

BLOCK_STATS = [
    ("num_", "numeric_history_summary", SIX),
    ("diff_", "diff_history_summary", SIX),
    ("", "entity_rank_last", ("rank_last",)),
    ("last3_", "last3_numeric_summary", FIVE),
    ("last3_diff_", "last3_diff_summary", FIVE),
    ("last6_", "last6_numeric_summary", FIVE),
    ("ym_rank_", "month_rank_summary", SIX),
]


#: Accounts with more rows than this are summarized by partial results from every task.
LARGE_ACCOUNT = 10_000
#: Statements of ordinary customers that one task brings together.
TASK_ROWS = 20_000
#: Distinct values per month and measure whose ranks are sent to every task, at 16 bytes each.
SENT_VALUES = 8_000_000


def numeric_statistics(panel: DataFrame, large: int = LARGE_ACCOUNT, most_sent: int = SENT_VALUES) -> DataFrame:
    """All statistics of BLOCK_STATS per customer and measure of a prepared panel.

    Statements are brought together by customer while they are wide, once; every
    statistic then comes from one pass over a customer's rows.  Accounts of more than
    ``large`` rows would overload a task: they go through the blocks one by one, which
    sum up their rows where they lie.  So does everything if the months hold more than
    ``most_sent`` distinct values.  The result is written under the shared checkpoint
    folder and read back.
    """
    spark, path, panel = panel.sparkSession, work_dir(panel.sparkSession, "numeric-statistics"), panel.persist()
    sizes = panel.groupBy(K).agg(F.count("*").alias("_n"))
    rows, hot = sizes.agg(F.sum("_n"), F.count_if((F.col("_n") > large) & F.col(K).isNotNull())).first()
    ranks = month_ranks(panel)
    if ranks.count() > most_sent:
        return assemble(spread_blocks(panel, ranks))
    ordinary = panel
    if hot:
        keys = F.broadcast(sizes.where(F.col("_n") > large).select(K))
        ordinary = panel.join(keys, K, "left_anti")
        assemble(spread_blocks(panel.join(keys, K, "left_semi"), ranks)).write.parquet(f"{path}/accounts=large")
    customer_statistics(by_customer(ordinary, rows or 0), ranks).write.parquet(f"{path}/accounts=ordinary")
    panel.unpersist()
    return spark.read.parquet(path).drop("accounts")


def customer_statistics(panel: DataFrame, ranks: DataFrame, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """:func:`numeric_statistics` of a panel whose tasks hold whole customers."""
    cols = spec.numeric(panel.columns)
    tables = ranks.groupBy("year_month", "column").agg(F.array_sort(F.collect_list(F.struct("value", "ym_rank"))).alias("_t")).select(
        "year_month", "column", F.col("_t.value"), F.col("_t.ym_rank")).toArrow()
    month, column, values, places = (tables.column(i) for i in range(4))
    sent = panel.sparkSession.sparkContext.broadcast({
        (m, c): (v.values.to_numpy(), r.values.to_numpy())
        for m, c, v, r in zip(month.to_pylist(), column.to_pylist(), values, places)})
    names = [p + s for p, _, stats in BLOCK_STATS for s in stats]

    def summed(batches):
        for rows, entity in histories.whole_entities(batches):
            starts = np.flatnonzero(np.r_[True, entity[1:] != entity[:-1]])
            sizes = np.diff(np.r_[starts, len(entity)])
            x = np.stack([c.to_numpy() for c in rows.columns[3:]], 1)
            months, days = np.array(rows.column(1).to_pylist(), object).astype(str), rows.column(2).to_numpy()
            recent = histories.date_ranks(days, entity, starts, sizes)
            in3, change = recent <= 3, histories.changes(x, starts)
            # Within the latest statements, the first one has no statement before it.
            change3 = np.where(np.r_[False, in3[:-1]][:, None], change, np.nan)
            of = lambda *a, **o: histories.summarize(a[0], starts, sizes, *a[1:], **o)
            blocks = {"num_": of(x), "diff_": of(change), "": {"rank_last": histories.rank_of_latest(x, starts, sizes)},
                      "last3_": of(x, in3), "last3_diff_": of(change3, in3), "last6_": of(x, recent <= 6),
                      "ym_rank_": of(histories.ranks_within(x, months, sent.value, cols), digits=9)}
            key = rows.column(0).combine_chunks().take(pa.array(np.repeat(starts, len(cols))))
            yield pa.RecordBatch.from_arrays([
                key, pa.array(cols).take(pa.array(np.tile(np.arange(len(cols)), len(starts)))),
                *[pa.array(blocks[p][s].ravel(), from_pandas=True) for p, _, stats in BLOCK_STATS for s in stats]],
                [K, "column", *names])

    return panel.sortWithinPartitions(K, spec.date, "seq").select(
        K, year_month(spec.date).alias("_month"), spec.day().alias("_day"), *cols).mapInArrow(
        summed, f"{q(K)} string, column string, " + ", ".join(f"{n} double" for n in names))


def numeric_blocks_of(panel: DataFrame) -> dict:
    """The seven numeric feature blocks of a prepared panel, in long form."""
    found = numeric_statistics(panel)
    blocks = {}
    for prefix, name, stats in BLOCK_STATS:
        # Sums are null only where a customer has no rows in the block.
        held = F.col(K).isNotNull() if name == "entity_rank_last" else F.col(f"{prefix}sum").isNotNull()
        blocks[name] = found.where(held).select(K, "column", *[F.col(prefix + s).alias(s) for s in stats])
    return blocks


def spread_blocks(panel: DataFrame, ranks: DataFrame, hot_rows: int = windows.HOT_ROWS) -> dict:
    """The numeric blocks of accounts of any size, each from partial results per task."""
    long = numeric_long(panel)
    recent3 = windows.last_k(panel, 3)
    lasts = long.groupBy(K, "column").agg(last_non_null(F.col("value")).alias("_v"))
    return {
        "numeric_history_summary": long_summary(long, SIX),
        "diff_history_summary": long_summary(diff_long(panel, hot_rows=hot_rows), SIX),
        "entity_rank_last": long.join(lasts, [K, "column"])
        .groupBy(K, "column", "_v")
        .agg(rank_of(F.col("_v"), F.col("value")).alias("rank_last"))
        .drop("_v"),
        "last3_numeric_summary": long_summary(numeric_long(recent3), FIVE),
        "last3_diff_summary": long_summary(diff_long(recent3, hot_rows=None), FIVE),
        "last6_numeric_summary": long_summary(numeric_long(windows.last_k(panel, 6)), FIVE),
        "month_rank_summary": long_summary(
            month_rank_long(panel, ranks=ranks), SIX, round_digits={"mean": 9, "std": 9, "sum": 9}, value="ym_rank"
        ),
    }


def assemble(blocks: dict) -> DataFrame:
    """Blocks side by side per (customer, column).

    The blocks share the (customer, column) key, so they are combined with a
    union and one aggregation (each statistic comes from exactly one block)
    instead of a chain of joins: one shuffle whatever the number of blocks.
    A statistic whose block has no row for the pair stays null.
    """
    names = [p + s for p, _, stats in BLOCK_STATS for s in stats]
    union = None
    for prefix, block, stats in BLOCK_STATS:
        own = {prefix + s: F.col(s) for s in stats}
        part = blocks[block].select(
            K, "column",
            *[own.get(n, F.lit(None).cast("double")).alias(n) for n in names],
        )
        union = part if union is None else union.unionByName(part)
    return union.groupBy(K, "column").agg(*[F.max(n).alias(n) for n in names])


def assemble_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All numeric statistics of a customer and measure side by side."""
    return numeric_statistics(feature_panel(spark, data_dir))
