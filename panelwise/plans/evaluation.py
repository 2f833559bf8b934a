"""Label, population and fold jobs over the statement exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.operators import folds, labels
from panelwise.sources.statements import (
    TEST,
    TRAIN,
    read_statements,
    read_train_labels,
    table_path,
)
from panelwise.spec import STATEMENTS

S = STATEMENTS
ROW_IDS = [S.key, S.date, S.line]


def _train(spark, data_dir):
    return read_statements(spark, table_path(data_dir, TRAIN))


def _test(spark, data_dir):
    return read_statements(spark, table_path(data_dir, TEST))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training statement with its customer's default label (or null)."""
    rows = _train(spark, data_dir).select(*ROW_IDS)
    return labels.attach_labels(rows, read_train_labels(spark, data_dir))


ATTACH_LABELS_SQL = """
SELECT s.customer_ID, s.S_2, s.line_no, l.target
FROM train_statements s LEFT JOIN train_labels l ON s.customer_ID = l.customer_ID
"""


def customer_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training statements marked 'kept' (customer has a label) or 'left_out'."""
    rows = _train(spark, data_dir).select(*ROW_IDS)
    kept, left_out = labels.split_by_label(rows, read_train_labels(spark, data_dir))
    return kept.withColumn("side", F.lit("kept")).unionByName(
        left_out.withColumn("side", F.lit("left_out"))
    )


CUSTOMER_SEMI_JOIN_SQL = """
SELECT customer_ID, S_2, line_no,
       CASE WHEN customer_ID IN (SELECT customer_ID FROM train_labels) THEN 'kept' ELSE 'left_out' END AS side
FROM train_statements
"""


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every statement customer with its population and (training) label."""
    return labels.populations(_train(spark, data_dir), _test(spark, data_dir),
                              read_train_labels(spark, data_dir))


SPLIT_TRAIN_TEST_SQL = """
SELECT DISTINCT s.customer_ID, CASE WHEN l.target IS NULL THEN 'unlabelled' ELSE 'train' END AS split,
       l.target
FROM train_statements s LEFT JOIN train_labels l ON s.customer_ID = l.customer_ID
UNION ALL
SELECT DISTINCT customer_ID, 'test', NULL FROM test_statements
"""


def label_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How labels and training statements match up, in one row."""
    return labels.coverage(_train(spark, data_dir), _test(spark, data_dir),
                           read_train_labels(spark, data_dir))


LABEL_COVERAGE_CHECK_SQL = """
WITH tr AS (SELECT DISTINCT customer_ID FROM train_statements),
     te AS (SELECT DISTINCT customer_ID FROM test_statements)
SELECT (SELECT count(*) FROM train_labels WHERE customer_ID IN (SELECT customer_ID FROM tr)) AS labelled,
       (SELECT count(*) FROM train_labels WHERE customer_ID NOT IN (SELECT customer_ID FROM tr)) AS orphan_labels,
       (SELECT count(*) FROM tr WHERE customer_ID NOT IN (SELECT customer_ID FROM train_labels)) AS unlabelled,
       (SELECT count(*) FROM te WHERE customer_ID IN (SELECT customer_ID FROM train_labels)) AS scoring_overlap,
       (SELECT avg(target) FROM train_labels WHERE customer_ID IN (SELECT customer_ID FROM tr)) AS default_share
"""


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Labelled training customers dealt into k seeded folds, balanced per label."""
    pop = labels.labelled_population(_train(spark, data_dir), read_train_labels(spark, data_dir))
    return folds.stratified_folds(pop, k, seed)


def customer_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Every labelled training statement with its customer's fold."""
    train = _train(spark, data_dir)
    pop = labels.labelled_population(train, read_train_labels(spark, data_dir))
    f = folds.stratified_folds(pop, k, seed)
    return folds.entity_folds(train.select(*ROW_IDS), f).select(*ROW_IDS, "fold")
