"""Category vocabularies and one-hot indicators.

A vocabulary is fitted once (a small distinct aggregation, checked against a
size bound before it reaches the driver) and then applied as literals, so the
transform has a fixed schema and needs no join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.functions.names import code_label_text
from panelwise.operators.reshape import to_long
from panelwise.spec import STATEMENTS, PanelSpec

# A categorical column with more codes than this is not a category.
MAX_CODES = 10_000


def coded_long(df: DataFrame, columns: list, ids: list) -> DataFrame:
    """Category codes in long form: ``ids``, ``column``, ``code`` (double)."""
    return to_long(df, ids, columns, value="code")


def code_counts(df: DataFrame, columns: list) -> DataFrame:
    """Rows per categorical column and non-null code."""
    return (
        coded_long(df, columns, [])
        .filter(F.col("code").isNotNull())
        .groupBy("column", "code")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def fit_vocabulary(df: DataFrame, columns: list, max_codes: int = MAX_CODES) -> dict:
    """Sorted distinct non-null codes per categorical column.

    The distinct pairs are counted first; only a vocabulary within
    ``max_codes`` entries in all is brought to the driver.
    """
    pairs = code_counts(df, columns).select("column", "code")
    n = pairs.count()
    if n > max_codes:
        raise ValueError(f"{n} category codes exceed the vocabulary bound {max_codes}")
    vocab = {c: [] for c in columns}
    for row in pairs.collect():
        vocab[row["column"]].append(row["code"])
    return {c: sorted(v) for c, v in vocab.items()}


def onehot_columns(vocab: dict, order: list) -> list:
    """(indicator name, source column, code) in column order, codes ascending."""
    return [
        (f"oneHot_{c}_{code_label_text(code)}", c, code)
        for c in order
        for code in vocab.get(c, [])
    ]


def one_hot(df: DataFrame, vocab: dict, order: list, keep: list, scale: float = 1.0,
            dtype: str = "int") -> DataFrame:
    """Adds one indicator per (column, code): ``scale`` if the row's code equals
    it, else 0; a null code gives 0 everywhere."""
    ind = [
        F.when(F.col(c) == F.lit(code), F.lit(scale)).otherwise(F.lit(0)).cast(dtype).alias(name)
        for name, c, code in onehot_columns(vocab, order)
    ]
    return df.select(*keep, *ind)


def one_hot_long(df: DataFrame, vocab: dict, order: list, ids: list, scale: float = 1.0,
                 dtype: str = "int") -> DataFrame:
    """Indicators in long form: ``ids``, ``column`` (indicator name), ``value``."""
    names = [name for name, _, _ in onehot_columns(vocab, order)]
    wide = one_hot(df, vocab, order, ids, scale, dtype)
    return to_long(wide, ids, names, dtype=dtype)
