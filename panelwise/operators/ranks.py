"""Percentile ranks within groups.

The percentile rank of a value is its average 1-based rank among the group's
non-null values divided by their count (10, 20, 20 give 1/3, 5/6, 5/6); null
stays null.

Ranks are computed on the value histogram of each group instead of sorting
the rows (but see :func:`sorted_rank`): denoised measures repeat heavily, the histogram aggregates map-side,
and the ordered window then runs over distinct values only.  The ranks join
back to the rows on (group, value).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_table(df: DataFrame, groups: list, value: str = "value", out: str = "rank",
               rows: str | None = None) -> DataFrame:
    """Per group and distinct non-null value: its percentile rank.  With ``rows``,
    that column tells how many rows each row of ``df`` stands for."""
    hist = df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(
        (F.sum(rows) if rows else F.count(F.lit(1))).alias("_n")
    )
    below = Window.partitionBy(*groups).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    n_below = F.coalesce(F.sum("_n").over(below), F.lit(0))
    return hist.select(
        *groups, value, ((n_below + (F.col("_n") + 1) / 2.0) / F.sum("_n").over(whole)).alias(out)
    )


def with_pct_rank(df: DataFrame, groups: list, value: str = "value", out: str = "rank") -> DataFrame:
    """Adds the percentile rank of ``value`` within ``groups`` to every row."""
    return df.join(rank_table(df, groups, value, out), [*groups, value], "left")


def sorted_rank(value: str, groups: list) -> Column:
    """The percentile rank of ``value`` within ``groups`` by sorting their rows, for
    groups that are small enough for one task."""
    whole = Window.partitionBy(*groups)
    sorted_ = whole.orderBy(F.col(value).asc_nulls_last())
    rank = (F.rank().over(sorted_) + F.count(value).over(sorted_)) / 2.0 / F.count(value).over(whole)
    return F.when(F.col(value).isNotNull(), rank)


def rank_of(v: Column, values: Column) -> Column:
    """Percentile rank of ``v`` among the non-null ``values`` of an aggregate
    group, as an aggregate expression (no sort): count below, count equal."""
    below = F.count_if(values < v)
    equal = F.count_if(values == v)
    return F.try_divide(below + (equal + 1) / 2.0, F.count(values))


def approx_rank_table(df: DataFrame, groups: list, value: str = "value",
                      levels: int = 400, accuracy: int = 5000) -> DataFrame:
    """Per group: ``levels + 1`` approximate quantiles of ``value`` and the
    non-null count ``_n``.

    ``percentile_approx`` is a mergeable sketch, so each group's summary is
    built map-side in bounded memory whatever the group's size.  With rank
    error ``1 / accuracy`` (0.0002) and a level step of ``1 / levels``
    (0.0025) a value's rank is pinned within half a step plus the sketch
    error, well inside 0.005.
    """
    probs = [i / levels for i in range(levels + 1)]
    return df.filter(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.percentile_approx(value, probs, accuracy).alias("_q"),
        F.count(value).alias("_n"),
    )


def approx_rank(v: np.ndarray, quantiles: np.ndarray, n: int) -> np.ndarray:
    """Approximate percentile ranks of ``v`` from their group's ascending quantiles.

    With ``A`` values below ``v`` and ``B`` at most ``v`` among ``n``, the
    average rank over ``n`` is ``(A/n + B/n) / 2 + 1/(2n)``.  ``lo`` (levels
    holding a value below ``v``) and ``hi`` (levels at most ``v``) pin ``A/n``
    and ``B/n`` within half a level step each.  The result depends on ``v``
    only, so equal values get equal ranks; missing values (NaN) get none.
    """
    levels = len(quantiles) - 1
    lo, hi = (np.searchsorted(quantiles, v, side) for side in ("left", "right"))
    below, at_most = np.maximum(lo - 0.5, 0) / levels, np.minimum(hi - 0.5, levels) / levels
    return np.where(np.isnan(v), np.nan, np.minimum((below + at_most) / 2 + 0.5 / n, 1))
