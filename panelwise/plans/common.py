"""Shared inputs of the statement jobs, and the DuckDB statements that restate
them for cross-checking.

Every job reads the raw exports of a folder (``train_statements``,
``test_statements``, ``train_labels``) and derives what it needs with Spark, so
each job's work grows with the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwise.operators.prepare import encode_and_denoise, passes
from panelwise.sources.statements import read_panel
from panelwise.spec import STATEMENTS, PanelSpec


def raw_panel(spark: SparkSession, data_dir: str, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """Both raw exports stacked with ``split``; nothing dropped or changed."""
    return read_panel(spark, data_dir, spec)


def clean_panel(spark: SparkSession, data_dir: str, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """Rows passing ingest: codes for text categories, ``floor(100 * x)``
    elsewhere, plus the order key ``seq``."""
    raw = raw_panel(spark, data_dir, spec)
    return encode_and_denoise(raw.filter(passes(raw, spec)), spec, order_key=True)


def feature_panel(spark: SparkSession, data_dir: str, spec: PanelSpec = STATEMENTS) -> DataFrame:
    """The clean panel with missing spend and payment measures as zero: the
    input of every numeric feature block."""
    raw = raw_panel(spark, data_dir, spec)
    return encode_and_denoise(raw.filter(passes(raw, spec)), spec, fill=True, order_key=True)


# ----- DuckDB restatements (tables registered as views under their names) -----

SEGMENTS_SQL = "('CR', 'XZ', 'XM', 'CO', 'CL', 'XL')"
TEXT_AND_BOOK = "split, customer_ID, S_2, line_no, D_63, D_64"
NUMERIC_CODES_SQL = "B_30, B_38, D_66, D_68, D_114, D_116, D_117, D_120, D_126"

STACKED_SQL = """stacked AS (
  SELECT 'train' AS split, * FROM train_statements
  UNION ALL BY NAME
  SELECT 'test' AS split, * FROM test_statements)"""

KEPT_SQL = f"""kept AS (
  SELECT * FROM stacked
  WHERE D_63 IN {SEGMENTS_SQL}
    AND list_bool_or(list_transform(
      [*COLUMNS(* EXCLUDE ({TEXT_AND_BOOK}))], lambda x: coalesce(isinf(x), false))) = false)"""

# Denoised numeric measures of kept rows, one row per row and measure; ``d`` is
# floor(100 x) with NaN as null, ``v`` additionally zero-fills spend/payment.
NUMERIC_LONG_SQL = f"""numeric_long AS (
  SELECT split, customer_ID, S_2, line_no, "column",
         CASE WHEN isnan(x) THEN NULL ELSE floor(x * 100) END AS d,
         S_2 || '#' || lpad(line_no::VARCHAR, 20, '0') AS ord
  FROM kept UNPIVOT INCLUDE NULLS (x FOR "column" IN (
    COLUMNS(* EXCLUDE ({TEXT_AND_BOOK}, {NUMERIC_CODES_SQL}))))),
filled AS (
  SELECT *, CASE WHEN d IS NULL AND (contains("column", 'S_') OR contains("column", 'P_'))
                 THEN 0.0 ELSE d END AS v
  FROM numeric_long)"""

# Coded categoricals of kept rows, one row per row and categorical column.
CODED_LONG_SQL = f"""coded AS (
  SELECT split, customer_ID, S_2, line_no,
         S_2 || '#' || lpad(line_no::VARCHAR, 20, '0') AS ord,
         CAST(CASE D_63 WHEN 'CR' THEN 0 WHEN 'XZ' THEN 1 WHEN 'XM' THEN 2 WHEN 'CO' THEN 3
                        WHEN 'CL' THEN 4 WHEN 'XL' THEN 5 END AS DOUBLE) AS D_63,
         CAST(CASE WHEN D_64 IS NULL THEN -1 WHEN D_64 = 'O' THEN 0 WHEN D_64 = '-1' THEN 1
                   WHEN D_64 = 'R' THEN 2 WHEN D_64 = 'U' THEN 3 END AS DOUBLE) AS D_64,
         CASE WHEN isnan(COLUMNS([{', '.join(repr(c) for c in NUMERIC_CODES_SQL.split(', '))}]))
              THEN NULL ELSE floor(COLUMNS([{', '.join(repr(c) for c in NUMERIC_CODES_SQL.split(', '))}]) * 100) END
  FROM kept),
coded_long AS (
  SELECT split, customer_ID, S_2, line_no, ord, "column", code
  FROM coded UNPIVOT INCLUDE NULLS (code FOR "column" IN (
    B_30, B_38, D_63, D_64, D_66, D_68, D_114, D_116, D_117, D_120, D_126)))"""


def quantize_sql(x: str) -> str:
    """DuckDB form of the floor division by the double 0.01 (its ``%`` is the
    exact IEEE remainder; its ``fmod`` function is not)."""
    return (
        f"(round(({x} - ({x}) % 0.01::DOUBLE) / 0.01::DOUBLE)"
        f" - CASE WHEN ({x}) % 0.01::DOUBLE < 0 THEN 1 ELSE 0 END)"
    )


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"
