"""Model jobs: cross-validated trees and networks, stacking, importances,
scoring saved folds and the final blended submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import folds as folds_op
from panelwise.operators import labels as labels_op
from panelwise.operators import metrics, models, recurrent, sequences, trees
from panelwise.operators.categories import fit_vocabulary
from panelwise.operators.trees import Boosting
from panelwise.plans import history
from panelwise.plans.common import clean_panel, feature_panel
from panelwise.plans.exchange import read_predictions_zip, write_submission
from panelwise.session import ensure_checkpoint_dir, work_dir
from panelwise.sources.statements import TRAIN, read_statements, read_train_labels, table_path
from panelwise.spec import STATEMENTS

S = STATEMENTS
K = 5
#: Feature prefixes of the numeric blocks that don't use their statistics' own.
PREFIXES = {"num_": "", "": "rank_"}


def block_features_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """All nine blocks as (customer, feature, value).

    A feature is named by its block's prefix, source column and statistic:
    ``P_2_mean`` over the full history, ``diff_P_2_last``, ``last3_B_30_nunique``.
    Values are as in the blocks; those a customer lacks are null.
    """
    numeric = history.assemble_blocks(spark, data_dir)
    named = lambda prefix, stat: F.concat(F.lit(prefix), F.col("column"), F.lit(f"_{stat}")).alias("feature")
    values = lambda stats: F.inline(F.array(*[
        F.struct(named(prefix, stat), F.col(source).cast("double").alias("value")) for prefix, stat, source in stats]))
    out = numeric.select(S.key, values([
        (PREFIXES.get(prefix, prefix), stat.removeprefix("rank_"), prefix + stat)
        for prefix, _, stats in history.BLOCK_STATS for stat in stats]))
    for prefix, block in history.category_blocks_of(clean_panel(spark, data_dir)):
        stats = [c for c in block.columns if c not in (S.key, "column")]
        out = out.unionByName(block.select(S.key, values([(prefix, stat, stat) for stat in stats])))
    return out


def prefix_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-customer feature table in long form, each value named by its
    block prefix, source column and statistic (``diff_P_2_last``)."""
    return block_features_long(spark, data_dir)


def _population(spark: SparkSession, data_dir: str):
    train = read_statements(spark, table_path(data_dir, TRAIN))
    labels = read_train_labels(spark, data_dir)
    pop = labels_op.labelled_population(train, labels)
    return folds_op.stratified_folds(pop, K, 42), labels


def materialized_block_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`block_features_long` written once under the shared checkpoint
    folder, so several model runs can reuse it."""
    path = f"{work_dir(spark, 'block-features')}/long"
    block_features_long(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_model_inputs(spark: SparkSession, data_dir: str, extra_long: DataFrame | None = None,
                          base_long: DataFrame | None = None):
    """(training rows with label and fold, scoring rows, feature names).  Vectors are
    gathered once and written, as training and scoring read them several times."""
    long = base_long if base_long is not None else materialized_block_features(spark, data_dir)
    if extra_long is not None:
        long = long.unionByName(extra_long)
    names = models.feature_index(long)
    path = work_dir(spark, "model-vectors")
    models.to_vectors(long, names).write.parquet(f"{path}/all")
    vec = spark.read.parquet(f"{path}/all")
    f, _ = _population(spark, data_dir)
    vec.join(f, S.key).select(S.key, "features", F.col(S.target).cast("double").alias("label"), "fold").write.parquet(f"{path}/train")
    train = spark.read.parquet(f"{path}/train")
    panel = clean_panel(spark, data_dir)
    test_keys = panel.filter(F.col("split") == "test").select(S.key).distinct()
    test = vec.join(test_keys, S.key, "left_semi")
    return train, test, names


def gbt_run(spark: SparkSession, data_dir: str, name: str = "gbt", extra_long: DataFrame | None = None,
            rounds: int = 4500, base_long: DataFrame | None = None):
    train, test, names = customer_model_inputs(spark, data_dir, extra_long, base_long)
    run_dir = work_dir(spark, name)
    run = models.cross_validate_trees(train, test, Boosting(rounds=rounds), run_dir, K)
    imp = models.split_importances(spark, run_dir, names, K)
    imp.write.mode("overwrite").parquet(f"{run_dir}/importances")
    run.importances = spark.read.parquet(f"{run_dir}/importances")
    spark.createDataFrame(list(enumerate(names)), "position int, feature string").write.parquet(f"{run_dir}/features")
    labels = read_train_labels(spark, data_dir).select(S.key, F.col(S.target).cast("int").alias("target"))
    models.append_run_metrics(spark, f"{ensure_checkpoint_dir(spark)}/run_metrics", run_dir.rsplit("/", 1)[-1],
                              name, run, labels)
    return run


def gbt_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees over 5 customer folds on the assembled blocks: out-of-fold
    score per training customer (scoring predictions, losses, fold metrics,
    models and the run-metrics row are written beside)."""
    run = gbt_run(spark, data_dir)
    return run.oof.select(S.key, "fold", "score")


def feature_importance(spark: SparkSession, run_dir: str) -> DataFrame:
    """Split count and summed gain per fold and feature of a finished tree run."""
    return spark.read.parquet(f"{run_dir}/importances")


def importance_summary(spark: SparkSession, run_dir: str) -> DataFrame:
    """Mean gain and split count per feature over a finished tree run's folds."""
    return models.importance_summary(feature_importance(spark, run_dir))


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of a tree run's fold models per scoring customer."""
    return gbt_run(spark, data_dir).test


def scoring_vectors(spark: SparkSession, data_dir: str, run_dir: str, base_long: DataFrame | None = None):
    """The scoring customers' features, placed as the run under ``run_dir`` saved
    them, and their names.  Features that the run did not know are left out, and
    those that customers lack count as missing."""
    long = base_long if base_long is not None else materialized_block_features(spark, data_dir)
    names = [r["feature"] for r in spark.read.parquet(f"{run_dir}/features").orderBy("position").collect()]
    keys = clean_panel(spark, data_dir).filter(F.col("split") == "test").select(S.key).distinct()
    return models.to_vectors(long.join(keys, S.key, "left_semi"), names), names


def score_saved_folds(spark: SparkSession, data_dir: str, run_dir: str, skip_missing: bool = False,
                      base_long: DataFrame | None = None) -> DataFrame:
    """Score the scoring customers of ``data_dir`` with the fold models saved
    under ``run_dir``, without training.

    ``base_long`` takes a feature table built before.  Predictions are written under
    the shared checkpoint folder and returned as read back.
    """
    rows, _ = scoring_vectors(spark, data_dir, run_dir, base_long)
    out = work_dir(spark, "predictions")
    models.average_folds(rows, run_dir, K, skip_missing=skip_missing).write.parquet(out)
    return spark.read.parquet(out)


def explain_default_scores(spark: SparkSession, data_dir: str, run_dir: str, base_long: DataFrame | None = None) -> DataFrame:
    """What each feature adds to each scoring customer's score, in log-odds, by the
    tree run saved under ``run_dir`` (see :func:`panelwise.operators.trees.explain`)."""
    rows, names = scoring_vectors(spark, data_dir, run_dir, base_long)
    return trees.explain(rows, trees.load(spark, [f"{run_dir}/models/fold={f}" for f in range(K)]), names)


def append_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a tree job (which appends its row) and return the shared run log."""
    gbt_run(spark, data_dir)
    return spark.read.parquet(f"{ensure_checkpoint_dir(spark)}/run_metrics")


# ------------------------------------------------------ statement stacking


def statement_rows(spark: SparkSession, data_dir: str):
    """Per kept statement: vector of its denoised measures and codes."""
    panel = clean_panel(spark, data_dir)
    feats = S.features(panel.columns)
    vec = panel.select(
        S.key, "seq", "split",
        F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(models.MISSING)) for c in feats]).alias("_a"),
    )
    return models.arrays_to_vectors(vec, ["_a"]).drop("_a"), feats


def series_score_stacking(spark: SparkSession, data_dir: str, rounds: int = 4500) -> DataFrame:
    """Score single statements with 5-fold boosted trees (folds by customer),
    then spread each customer's latest 13 statement scores into lag columns.

    Re-sent copies are identical, so each distinct statement is scored once
    and the score is copied back to every copy before the lags are taken.
    """
    rows, feats = statement_rows(spark, data_dir)
    f, _ = _population(spark, data_dir)
    row_id = F.concat_ws("#", S.key, F.col("seq").cast("string")).alias("row_id")
    path = work_dir(spark, "statement-vectors")
    rows.dropDuplicates([S.key, "seq"]).write.parquet(path)
    distinct = spark.read.parquet(path)
    train = distinct.join(f, S.key).select(
        row_id, "features", F.col(S.target).cast("double").alias("label"), "fold"
    )
    test = distinct.filter(F.col("split") == "test").select(row_id, "features")
    run_dir = work_dir(spark, "stacking")
    # Statement features are few; each tree may look at 70% of them.
    run = models.cross_validate_trees(train, test, Boosting(rounds=rounds, features=0.7), run_dir, K, key="row_id")
    models.append_run_metrics(spark, f"{ensure_checkpoint_dir(spark)}/run_metrics", run_dir.rsplit("/", 1)[-1], "stacking",
                              run, train.select("row_id", F.col("label").cast("int").alias("target")), key="row_id")
    imp = models.split_importances(spark, run_dir, feats, K)
    imp.write.mode("overwrite").parquet(f"{run_dir}/importances")
    parts = F.split(F.col("row_id"), "#")
    scores = run.oof.select("row_id", "score").unionByName(
        run.test.select("row_id", F.col("prediction").alias("score"))
    ).select(parts[0].alias(S.key), parts[1].cast("long").alias("seq"), "score")
    scores.write.mode("overwrite").parquet(f"{run_dir}/statement_scores")
    scored = rows.select(S.key, "seq", "split").join(
        spark.read.parquet(f"{run_dir}/statement_scores"), [S.key, "seq"]
    )
    lags = sequences.score_lags(scored, "score", keep=("split",))
    lags.write.mode("overwrite").parquet(f"{run_dir}/lags")
    return spark.read.parquet(f"{run_dir}/lags")


# ------------------------------------------------------------ networks


def network_inputs(spark: SparkSession, data_dir: str, with_static: bool):
    """Training and scoring customers' 13-step series for the networks, with the
    mirrored features of the latest statement if ``with_static``."""
    panel = clean_panel(spark, data_dir)
    cats, numeric = S.categoricals(panel.columns), S.numeric(panel.columns)
    seqs = sequences.sequences(panel, numeric, fit_vocabulary(panel, cats), cats)
    if with_static:
        seqs = seqs.join(sequences.static_vectors(panel, numeric), S.key)
    path = work_dir(spark, "network-inputs")
    recurrent.network_rows(seqs, "feature" if with_static else None).write.parquet(path)
    rows = spark.read.parquet(path)
    f, _ = _population(spark, data_dir)
    rows.join(f, S.key).select(*rows.columns, F.col(S.target).cast("double").alias("label"), "fold").write.parquet(f"{path}-train")
    test_keys = panel.filter(F.col("split") == "test").select(S.key).distinct()
    return spark.read.parquet(f"{path}-train"), rows.join(test_keys, S.key, "left_semi")


def network_run(spark: SparkSession, data_dir: str, with_static: bool = False, name: str = "network"):
    train, test = network_inputs(spark, data_dir, with_static)
    run_dir = work_dir(spark, name)
    run = models.cross_validate_networks(train, test, recurrent.Epochs(), run_dir, K)
    models.append_run_metrics(spark, f"{ensure_checkpoint_dir(spark)}/run_metrics", run_dir.rsplit("/", 1)[-1],
                              name, run, train.select(S.key, F.col("label").cast("int").alias("target")))
    return run


def neural_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recurrent network per fold on statement sequences, trained for 10 epochs and
    kept as it was after the epoch that ranked the held-out customers best."""
    return network_run(spark, data_dir).oof.select(S.key, "fold", "score")


def sequence_network_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold scores of recurrent networks that also see the mirrored features
    of the latest statement (scoring customers' means are written beside)."""
    return network_run(spark, data_dir, True, "network_static").oof.select(S.key, "fold", "score")


def score_trained_network(spark: SparkSession, data_dir: str, networks: list[dict]) -> DataFrame:
    """Mean score of ``networks``, trained elsewhere, for every scoring customer's
    statement series; see :mod:`panelwise.operators.recurrent` for their form."""
    return recurrent.score(network_inputs(spark, data_dir, False)[1], networks)


# ------------------------------------------------------------ ensemble

BLEND = metrics.BLEND_WEIGHTS


def train_ensemble_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trees on blocks, trees on blocks plus statement-score lags, a network on
    sequences and one on sequences plus static features; fold-averaged
    scoring predictions blended 0.3/0.35/0.15/0.1 (not rescaled) and written
    as a zipped CSV submission, which is returned as read back."""
    base = materialized_block_features(spark, data_dir)
    t0 = gbt_run(spark, data_dir, "gbt_blocks", base_long=base)
    lags = series_score_stacking(spark, data_dir)
    lag_long = lags.select(
        S.key,
        F.inline(F.array(*[
            F.struct(F.lit(f"target{i}").alias("feature"), F.col(f"target{i}").alias("value"))
            for i in range(1, 14)
        ])),
    )
    t1 = gbt_run(spark, data_dir, "gbt_lags", extra_long=lag_long, base_long=base)
    n0 = network_run(spark, data_dir, False, "network_series")
    n1 = network_run(spark, data_dir, True, "network_static")
    preds = [r.test.select(S.key, "prediction") for r in (t0, t1, n0, n1)]
    blended = metrics.blend(preds)
    out = work_dir(spark, "submission")
    write_submission(blended, f"{out}/submission.zip", f"{out}/parts")
    return read_predictions_zip(spark, out)
