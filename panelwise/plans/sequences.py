"""Sequence inputs for the networks: statement tensors and static vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import sequences
from panelwise.operators.categories import fit_vocabulary
from panelwise.plans.common import clean_panel
from panelwise.sources.statements import read_train_labels
from panelwise.spec import STATEMENTS

S = STATEMENTS


def sequence_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest 13 kept statements as a 13-step matrix of scaled
    measures and one-hot codes, a validity mask and its label (if any)."""
    panel = clean_panel(spark, data_dir)
    cats = S.categoricals(panel.columns)
    vocab = fit_vocabulary(panel, cats)
    seqs = sequences.sequences(panel, S.numeric(panel.columns), vocab, cats)
    labels = read_train_labels(spark, data_dir)
    return seqs.join(labels, S.key, "left").select(
        S.key, "series", "mask", F.col(S.target).cast("float").alias("y")
    )


def mirror_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest kept statement as scaled measures plus their
    mirrored copy (double width): the networks' static input."""
    panel = clean_panel(spark, data_dir)
    return sequences.static_vectors(panel, S.numeric(panel.columns))
