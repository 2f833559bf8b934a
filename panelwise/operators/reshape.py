"""Wide-to-long reshaping.

Measures are turned long with one ``inline`` generator over an array of
structs (a single projection, no shuffle); statistics per measure are turned
long the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelwise.functions.numeric import q


def stat_name(column: str, stat: str) -> str:
    return f"{column}__{stat}"


def unpivot_stats(
    wide: DataFrame,
    ids: list,
    columns: list,
    stats: list,
    name: str = "column",
    types: dict | None = None,
) -> DataFrame:
    """One row per id and source column, one output column per statistic.

    ``wide`` holds ``<column>__<stat>`` for each pair.
    """
    types = types or {}
    structs = ", ".join(
        "struct('{0}' AS {1}, {2})".format(
            c, q(name),
            ", ".join(f"CAST({q(stat_name(c, s))} AS {types.get(s, 'double')}) AS {q(s)}" for s in stats),
        )
        for c in columns
    )
    return wide.selectExpr(*[q(i) for i in ids], f"inline(array({structs}))")


def to_long(df: DataFrame, ids: list, columns: list, name: str = "column",
            value: str = "value", dtype: str = "double") -> DataFrame:
    """One row per input row and value column."""
    structs = ", ".join(
        f"struct('{c}' AS {q(name)}, CAST({q(c)} AS {dtype}) AS {q(value)})" for c in columns
    )
    return df.selectExpr(*[q(i) for i in ids], f"inline(array({structs}))")
