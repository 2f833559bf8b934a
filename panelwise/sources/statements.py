"""Statement tables: declared schema and readers.

Column types come from roles, never from the data: the key, the date and the
text category columns are strings, the line number is a bigint and every
other column is a double.  Parquet readers take the column names from the file
footer (metadata, not inference) and then read with the declared schema, so a
file whose types drift fails instead of silently changing the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelwise.spec import STATEMENTS, PanelSpec

TRAIN = "train_statements"
TEST = "test_statements"
LABELS = "train_labels"


def statement_schema(columns, spec: PanelSpec = STATEMENTS) -> T.StructType:
    """Declared schema of a statement export with these columns, by role."""
    fields = []
    for c in columns:
        if c in (spec.key, spec.date) or c in spec.text_codes:
            t = T.StringType()
        elif c == spec.line:
            t = T.LongType()
        else:
            t = T.DoubleType()
        fields.append(T.StructField(c, t, c not in (spec.key, spec.date, spec.line)))
    return T.StructType(fields)


def label_schema(spec: PanelSpec = STATEMENTS) -> T.StructType:
    return T.StructType(
        [
            T.StructField(spec.key, T.StringType(), False),
            T.StructField(spec.target, T.IntegerType(), False),
        ]
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_statements(spark: SparkSession, path: str, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """Read one statement table (Parquet) with the declared schema."""
    names = spark.read.parquet(path).columns
    return spark.read.schema(statement_schema(names, spec)).parquet(path)


def read_labels(spark: SparkSession, path: str, spec: PanelSpec = STATEMENTS) -> DataFrame:
    return spark.read.schema(label_schema(spec)).parquet(path)


def stack_splits(train: DataFrame, test: DataFrame, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """UNION ALL by column name, marking each row's population in ``split``."""
    return train.withColumn(spec.split, F.lit("train")).unionByName(
        test.withColumn(spec.split, F.lit("test")), allowMissingColumns=True
    )


def read_panel(spark: SparkSession, data_dir: str, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """Both statement populations of a folder, stacked, with ``split``."""
    train = read_statements(spark, table_path(data_dir, TRAIN), spec)
    test = read_statements(spark, table_path(data_dir, TEST), spec)
    return stack_splits(train, test, spec)


def read_train_labels(spark: SparkSession, data_dir: str, spec: PanelSpec = STATEMENTS) -> DataFrame:
    return read_labels(spark, table_path(data_dir, LABELS), spec)
