"""Model properties: fold discipline, score ranges, saved-model reuse, quality."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from panelwise.plans import training


def test_vectors_are_gathered_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = spark.createDataFrame(
        [(r[0], f, 1.0) for r in training.read_train_labels(spark, folder).select("customer_ID").collect() for f in ("a", "b")],
        "customer_ID string, feature string, value double")
    train, test, names = training.customer_model_inputs(spark, folder, base_long=base)
    assert names == ["a", "b"] and train.count() > 0
    for rows in (train, test):
        assert "collect_list" not in rows._jdf.queryExecution().toString()


def test_saved_run_scores_as_it_did(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    base = training.materialized_block_features(spark, folder)
    run = training.gbt_run(spark, folder, rounds=2, base_long=base)
    # A feature that the run never saw comes first by name and must not shift the others.
    new = base.select("customer_ID").distinct().select("customer_ID", F.lit("A_new").alias("feature"), F.lit(5.0).alias("value"))
    again = training.score_saved_folds(spark, folder, run.run_dir, base_long=base.unionByName(new))
    own, scored = (dict(df.select("customer_ID", "prediction").collect()) for df in (run.test, again))
    assert own and scored == pytest.approx(own)
    names = base.select("feature").distinct().count()
    assert training.importance_summary(spark, run.run_dir).count() == names
    parts = training.explain_default_scores(spark, folder, run.run_dir, base_long=base).toPandas()
    assert set(parts["customer_ID"]) == set(own)
    for _, mine in parts.groupby("customer_ID"):
        assert mine["contribution"].sum() == pytest.approx(mine["log_odds"].iloc[0], abs=1e-6)
