"""Row-level preparation: category codes, denoising, validation, fills.

Every function here is a narrow projection or filter, so a chain of them runs
in one stage with no shuffle and Catalyst prunes the columns a later step
does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.functions.numeric import denoise_sql, is_infinite_sql, q
from panelwise.spec import STATEMENTS, PanelSpec


def _any(conds) -> Column:
    """Balanced OR, so a few hundred conditions do not build a deep tree."""
    conds = list(conds)
    if not conds:
        return F.lit(False)
    while len(conds) > 1:
        conds = [
            conds[i] | conds[i + 1] if i + 1 < len(conds) else conds[i]
            for i in range(0, len(conds), 2)
        ]
    return conds[0]


def text_code(column: str, spec: PanelSpec = STATEMENTS) -> Column:
    """Fixed code of a text category as tinyint; null for an unknown text.

    A null text gets the table's null code (-1 for the channel), which differs
    from the code of the text "-1".
    """
    table, null_code = spec.text_codes[column]
    c = F.col(column)
    mapping = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    coded = F.try_element_at(mapping, c)
    if null_code is not None:
        coded = F.when(c.isNull(), F.lit(null_code)).otherwise(coded)
    return coded.cast("tinyint")


def bad_code(spec: PanelSpec = STATEMENTS) -> Column:
    """True when a text category that must be coded holds an unknown text.

    Only text columns without a null code are checked: their value must be one
    of the exact codes (case, spaces and empty text count as unknown).
    """
    conds = []
    for column, (table, null_code) in spec.text_codes.items():
        c = F.col(column)
        known = c.isin(*table.keys())
        if null_code is None:
            conds.append(c.isNull() | ~known)
        else:
            conds.append(c.isNotNull() & ~known)
    return _any(conds)


def any_infinite_sql(columns) -> str:
    return " OR ".join(is_infinite_sql(q(c)) for c in columns) or "false"


def any_nan_sql(columns) -> str:
    return " OR ".join(f"isnan({q(c)})" for c in columns) or "false"


def failure_reason(df: DataFrame, spec: PanelSpec = STATEMENTS) -> Column:
    """Why a raw row fails ingest, or null when it passes."""
    numeric = spec.denoised(df.columns)
    return (
        F.when(bad_code(spec), F.lit("bad_code"))
        .when(F.expr(any_infinite_sql(numeric)), F.lit("infinite"))
    )


def passes(df: DataFrame, spec: PanelSpec = STATEMENTS) -> Column:
    return failure_reason(df, spec).isNull()


def text_code_sql(column: str, spec: PanelSpec = STATEMENTS) -> str:
    """SQL text of :func:`text_code`."""
    table, null_code = spec.text_codes[column]
    pairs = ", ".join(f"'{k}', {v}" for k, v in table.items())
    coded = f"try_element_at(map({pairs}), {q(column)})"
    if null_code is not None:
        coded = f"CASE WHEN {q(column)} IS NULL THEN {null_code} ELSE {coded} END"
    return f"CAST({coded} AS TINYINT)"


def encode_and_denoise(df: DataFrame, spec: PanelSpec = STATEMENTS, fill: bool = False,
                       order_key: bool = False) -> DataFrame:
    """Text categories to codes, every other feature to ``floor(100 * x)``.

    Column order and names are kept; only types and values change.  With
    ``fill`` missing spend and payment measures become 0; with ``order_key``
    the bigint order key ``seq`` is added.  All in one projection.
    """
    keep = spec.bookkeeping()
    filled = set(spec.zero_filled(df.columns)) if fill else set()
    out = []
    for c in df.columns:
        if c in spec.text_codes:
            out.append(f"{text_code_sql(c, spec)} AS {q(c)}")
        elif c in keep:
            out.append(q(c))
        elif c in filled:
            out.append(f"coalesce({denoise_sql(q(c))}, 0D) AS {q(c)}")
        else:
            out.append(f"{denoise_sql(q(c))} AS {q(c)}")
    if order_key:
        return df.select(*[F.expr(e) for e in out], spec.order_key().alias("seq"))
    return df.selectExpr(*out)


def clean(raw: DataFrame, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """Rows that pass ingest, encoded and denoised (the clean statement table)."""
    return encode_and_denoise(raw.filter(passes(raw, spec)), spec)


def quarantine(raw: DataFrame, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """Rows that fail ingest, with their table, line number and reason."""
    cols = [c for c in (spec.split, spec.key, spec.date, spec.line) if c in raw.columns]
    reason = failure_reason(raw, spec)
    return raw.select(*cols, reason.alias("reason")).filter(F.col("reason").isNotNull())


def fill_spend_payment(df: DataFrame, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """Missing spend and payment measures (names with S_ or P_, not the date) become 0."""
    filled = set(spec.zero_filled(df.columns))
    return df.selectExpr(
        *[f"coalesce({q(c)}, 0D) AS {q(c)}" if c in filled else q(c) for c in df.columns]
    )


def prepared(raw: DataFrame, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """The input of every feature block: clean, zero-filled, with the order key ``seq``."""
    return encode_and_denoise(raw.filter(passes(raw, spec)), spec, fill=True, order_key=True)
