"""Seeded cross-validation folds and exact running sums over a global order.

Both need positions in an order over the whole table.  A window without a
partition would run in one task, so positions are computed in ranges: the
order is cut into buckets, each bucket's rows are counted, the counts are
turned into offsets (a small table), and each bucket numbers its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelwise.spec import STATEMENTS, PanelSpec

# Hex digits of the hash that pick a fold bucket: 16^4 buckets per class.
BUCKET_DIGITS = 4


def hash_order(key: str, seed: int) -> Column:
    """A seeded pseudo-random order key for an entity (hex text)."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def stratified_folds(entities: DataFrame, k: int = 5, seed: int = 42,
                     spec: PanelSpec = STATEMENTS, label: str | None = None) -> DataFrame:
    """Assign each (entity, label) row a fold 0..k-1.

    Within each label value, entities are ordered by a seeded hash of the key
    (then the key) and dealt round-robin, so the k folds' counts differ by at
    most one.  The result depends only on the seed and the keys, never on row
    order or partitioning.
    """
    label = label or spec.target
    h = hash_order(spec.key, seed)
    rows = entities.select(
        spec.key, label, h.alias("_h"), F.substring(h, 1, BUCKET_DIGITS).alias("_b")
    )
    counts = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(label, "_b").orderBy("_h", spec.key)
    pos = F.row_number().over(within) + F.col("_off") - 1
    return (
        rows.join(offsets, [label, "_b"])
        .select(spec.key, label, (pos % k).cast("int").alias("fold"))
    )


def entity_folds(rows: DataFrame, folds: DataFrame, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """Copy each entity's fold to all of its rows (rows of entities without a
    fold are dropped), so no entity straddles folds."""
    return rows.join(folds.select(spec.key, "fold"), spec.key, "inner")


def running_sums(
    df: DataFrame,
    score: str,
    key: str,
    sums: dict,
    groups: tuple = (),
    quantiles: int = 256,
    prefix_len: int = 2,
) -> DataFrame:
    """Inclusive running sums in the order (score descending, key ascending),
    within ``groups``.

    ``sums`` maps output names to numeric columns.  Ranges: approximate
    quantiles of the score give boundary values; a score equal to a boundary
    falls in that boundary's own point range, otherwise in the open range
    between two boundaries.  Point ranges hold a single score, so they are cut
    further by key prefix (an order-preserving split of heavy ties).  Range
    totals become offsets on a table of at most a few hundred thousand rows.
    """
    from pyspark.ml.feature import Bucketizer

    gcols = list(groups)
    probs = [i / quantiles for i in range(1, quantiles)]
    bounds = df.agg(F.percentile_approx(score, probs, 10_000).alias("q")).first()["q"] or []
    bounds = sorted({float(b) for b in bounds if b is not None})
    splits = [float("-inf"), *bounds, float("inf")]
    if len(splits) < 3:
        splits = [float("-inf"), 0.0, float("inf")]
        bounds = [0.0]
    bucketed = Bucketizer(splits=splits, inputCol=score, outputCol="_k",
                          handleInvalid="keep").transform(df)
    b_arr = F.array(*[F.lit(b) for b in bounds])
    k = F.col("_k").cast("int")
    point = (k >= 1) & (F.element_at(b_arr, F.greatest(k, F.lit(1))) == F.col(score))
    bucketed = bucketed.withColumn(
        "_r", (k * 2 + 1 - point.cast("int"))
    ).withColumn(
        "_p", F.when(point, F.substring(F.col(key).cast("string"), 1, prefix_len)).otherwise(F.lit(""))
    )
    totals = bucketed.groupBy(*gcols, "_r", "_p").agg(
        *[F.sum(c).alias(f"_t_{name}") for name, c in sums.items()]
    )
    earlier = (
        Window.partitionBy(*gcols)
        .orderBy(F.col("_r").desc(), F.col("_p").asc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *gcols, "_r", "_p",
        *[F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0)).alias(f"_o_{name}") for name in sums],
    )
    within = (
        Window.partitionBy(*gcols, "_r", "_p")
        .orderBy(F.col(score).desc(), F.col(key).asc())
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    out = bucketed.join(F.broadcast(offsets), [*gcols, "_r", "_p"])
    return out.select(
        *df.columns,
        *[(F.sum(c).over(within) + F.col(f"_o_{name}")).alias(name) for name, c in sums.items()],
    )


def augment_fold(train_rows: DataFrame, extra_rows: DataFrame, folds: DataFrame, fold: int,
                 spec: PanelSpec = STATEMENTS) -> DataFrame:
    """A fold's training side plus extra rows, but only extra rows of entities
    already on that side (so held-out entities never leak in).  Adds
    ``source``: 'train' or 'extra'."""
    side = folds.filter(F.col("fold") != fold).select(spec.key)
    base = train_rows.join(side, spec.key, "left_semi").withColumn("source", F.lit("train"))
    extra = extra_rows.join(side, spec.key, "left_semi").withColumn("source", F.lit("extra"))
    return base.unionByName(extra)
