"""Feature naming and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def code_label(code: Column) -> Column:
    """A category code as text for column names: an integer, minus written ``m``."""
    return F.regexp_replace(code.cast("long").cast("string"), "-", "m")


def code_label_text(code: float) -> str:
    """Driver-side twin of :func:`code_label`."""
    return str(int(code)).replace("-", "m")


def year_month(date_col) -> Column:
    """Calendar-month cohort ``YYYY-MM`` of a statement date.

    Text dates keep their first seven characters; date columns are formatted.
    """
    c = F.col(date_col) if isinstance(date_col, str) else date_col
    return F.substring(c.cast("string"), 1, 7)
