"""Order-dependent operators within an entity's history.

A window partitioned by the entity alone puts all rows of one entity in one
task, which breaks down when a single catch-all account holds a large share of
the table.  The operators here therefore work on small per-(entity, date)
skeletons or split the hot entities off:

* :func:`date_ranks` / :func:`last_k` rank dates on the skeleton of
  (entity, date, row count), which has at most one row per calendar day of an
  entity, and join the kept dates back on (entity, date).
* :func:`previous_values` runs an ordinary entity window for ordinary entities
  and, for entities above ``hot_rows`` rows, a window per (entity, date) plus a
  per-date carry of the previous date's last row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwise.functions.numeric import q
from panelwise.spec import STATEMENTS, PanelSpec

# An entity with more rows than this is split by date for ordered windows.
HOT_ROWS = 1_000_000


def hot_keys(df: DataFrame, spec: PanelSpec = STATEMENTS, hot_rows: int = HOT_ROWS) -> DataFrame:
    """Entities holding more than ``hot_rows`` rows.

    At most ``rows / hot_rows`` keys qualify, so the result is small enough to
    broadcast whatever the table size.
    """
    return (
        df.groupBy(spec.key).count().filter(F.col("count") > hot_rows).select(spec.key)
    )


def date_ranks(df: DataFrame, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """Per (entity, date): the average 1-based rank of the date's rows when the
    entity's rows are sorted by date descending (tied rows share the rank)."""
    counts = df.groupBy(spec.key, spec.date).agg(F.count(F.lit(1)).alias("_n"))
    later = Window.partitionBy(spec.key).orderBy(F.col(spec.date).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = F.coalesce(F.sum("_n").over(later), F.lit(0))
    return counts.select(
        spec.key, spec.date, (before + (F.col("_n") + 1) / 2.0).alias("date_rank")
    )


def last_k(df: DataFrame, k: int, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """Rows whose date rank (descending, ties averaged) is at most ``k``.

    Counts statements rather than months; an entity whose latest date holds
    more than ``2k - 1`` rows keeps none.  Adds ``date_rank``.
    """
    kept = date_ranks(df, spec).filter(F.col("date_rank") <= k)
    return df.join(kept, [spec.key, spec.date], "inner")


def previous_values(
    df: DataFrame,
    columns: list,
    spec: PanelSpec = STATEMENTS,
    order: str = "seq",
    hot_rows: int | None = HOT_ROWS,
    prefix: str = "prev__",
) -> DataFrame:
    """Adds ``prev__<c>``: the value of ``c`` in the entity's previous row in
    ``order`` (null on the first row).

    ``hot_rows=None`` skips the hot-entity split, for inputs whose entities
    are bounded in size (such as the output of :func:`last_k`).
    """
    key, date = spec.key, spec.date
    keep = [q(c) for c in df.columns]
    by_key = f"OVER (PARTITION BY {q(key)} ORDER BY {q(order)})"
    if hot_rows is None:
        return df.selectExpr(*keep, *[f"lag({q(c)}) {by_key} AS {q(prefix + c)}" for c in columns])
    hot = F.broadcast(hot_keys(df, spec, hot_rows))

    ordinary = df.join(hot, key, "left_anti").selectExpr(
        *keep, *[f"lag({q(c)}) {by_key} AS {q(prefix + c)}" for c in columns]
    )

    by_date = f"OVER (PARTITION BY {q(key)}, {q(date)} ORDER BY {q(order)})"
    heavy_rows = df.join(hot, key, "left_semi")
    heavy = heavy_rows.selectExpr(
        *keep,
        f"lag({q(order)}) {by_date} IS NULL AS _first",
        *[f"lag({q(c)}) {by_date} AS {q(prefix + c)}" for c in columns],
    )
    fields = ", ".join(q(c) for c in columns)
    last_of_date = heavy_rows.groupBy(key, date).agg(
        F.expr(f"max_by(struct({fields}), {q(order)})").alias("_last")
    )
    carry = last_of_date.selectExpr(
        q(key), q(date), f"lag(_last) OVER (PARTITION BY {q(key)} ORDER BY {q(date)}) AS _carry"
    )
    heavy = heavy.join(carry, [key, date], "left").selectExpr(
        *keep,
        *[
            f"CASE WHEN _first THEN _carry.{q(c)} ELSE {q(prefix + c)} END AS {q(prefix + c)}"
            for c in columns
        ],
    )
    return ordinary.unionByName(heavy)


def lag_diff(df: DataFrame, columns: list, spec: PanelSpec = STATEMENTS,
             order: str = "seq", hot_rows: int | None = HOT_ROWS) -> DataFrame:
    """Each measure minus its value in the entity's previous row.

    Null on the entity's first row or when either side is null; date gaps are
    ignored.  Columns keep their names.  ``seq_tie`` orders rows that share an
    order value (re-sent copies): ``2 * order``, plus 1 for a row whose
    previous row has the same order value, so the copy that comes second
    (with change 0) counts as the later one.
    """
    prev = previous_values(df, [*columns, order], spec, order, hot_rows)
    cols = set(columns)
    keep = [q(c) for c in df.columns if c not in cols]
    tie = (
        f"{q(order)} * 2 + CASE WHEN {q('prev__' + order)} = {q(order)} THEN 1 ELSE 0 END AS seq_tie"
    )
    return prev.selectExpr(*keep, tie, *[f"{q(c)} - {q('prev__' + c)} AS {q(c)}" for c in columns])
