"""Labels and populations, matched by key (never by row position)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.spec import STATEMENTS, PanelSpec


def attach_labels(rows: DataFrame, labels: DataFrame, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """Each row with its entity's label (null without one); row count unchanged
    since labels hold one row per entity."""
    return rows.join(labels.select(spec.key, spec.target), spec.key, "left")


def split_by_label(rows: DataFrame, labels: DataFrame, spec: PanelSpec = STATEMENTS):
    """(rows whose entity has a label, rows whose entity has none): the
    semi-join and the anti-join."""
    keys = labels.select(spec.key)
    return rows.join(keys, spec.key, "left_semi"), rows.join(keys, spec.key, "left_anti")


def populations(train: DataFrame, test: DataFrame, labels: DataFrame,
                spec: PanelSpec = STATEMENTS) -> DataFrame:
    """One row per distinct entity of either table: split 'train' (labelled),
    'unlabelled' or 'test', with the label of 'train' rows."""
    k = spec.key
    tr = train.select(k).distinct()
    te = test.select(k).distinct()
    train_side = tr.join(labels.select(k, spec.target), k, "left").select(
        k,
        F.when(F.col(spec.target).isNotNull(), F.lit("train")).otherwise(F.lit("unlabelled")).alias("split"),
        F.col(spec.target).cast("int").alias(spec.target),
    )
    test_side = te.select(k, F.lit("test").alias("split"), F.lit(None).cast("int").alias(spec.target))
    return train_side.unionByName(test_side)


def labelled_population(train: DataFrame, labels: DataFrame, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """Labelled entities with at least one training row: (key, target)."""
    return labels.select(spec.key, spec.target).join(train.select(spec.key), spec.key, "left_semi")


def coverage(train: DataFrame, test: DataFrame, labels: DataFrame,
             spec: PanelSpec = STATEMENTS) -> DataFrame:
    """One row: labelled (labels with statements), orphan_labels, unlabelled
    statement customers, scoring_overlap and the default share."""
    k = spec.key
    tr = train.select(k).distinct().withColumn("_tr", F.lit(1))
    te = test.select(k).distinct().withColumn("_te", F.lit(1))
    lab = labels.select(k, spec.target).withColumn("_lab", F.lit(1))
    allk = tr.join(lab, k, "full").join(te, k, "full")
    has_tr = F.col("_tr").isNotNull()
    has_lab = F.col("_lab").isNotNull()
    has_te = F.col("_te").isNotNull()
    return allk.agg(
        F.count_if(has_lab & has_tr).alias("labelled"),
        F.count_if(has_lab & ~has_tr).alias("orphan_labels"),
        F.count_if(has_tr & ~has_lab).alias("unlabelled"),
        F.count_if(has_te & has_lab).alias("scoring_overlap"),
        F.avg(F.when(has_lab & has_tr, F.col(spec.target).cast("double"))).alias("default_share"),
    )
