"""Per-entity summaries of measure histories.

Statistics run on long tables (one row per entity, time and measure) grouped
by (entity, measure): a handful of narrow aggregates per group keeps every
stage inside whole-stage code generation, which hundreds of wide aggregate
columns would break.  Every statistic is an algebraic aggregate (partial
results merge), so the hash aggregation combines map-side before the shuffle
and a hot entity sends at most one partial row per input task.

Null rules: statistics skip nulls, ``std`` is the sample form (null under two
values), ``sum`` of an all-null group is 0 while the others are null, and
``last`` is the latest non-null value in the panel's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


FIVE = ("mean", "std", "min", "max", "sum")
SIX = FIVE + ("last",)


def last_non_null(c: Column, order: str = "seq") -> Column:
    """Value of ``c`` at the largest ``order`` among rows where ``c`` is not null."""
    return F.max_by(c, F.when(c.isNotNull(), F.col(order)))


def stat_expr(c: str, stat: str, order: str = "seq") -> Column:
    col = F.col(c)
    if stat == "mean":
        return F.avg(col)
    if stat == "std":
        return F.stddev_samp(col)
    if stat == "min":
        return F.min(col)
    if stat == "max":
        return F.max(col)
    if stat == "sum":
        return F.coalesce(F.sum(col), F.lit(0.0))
    if stat == "last":
        return last_non_null(col, order)
    raise ValueError(f"unknown statistic {stat}")
