"""Scalar expressions on measures.  All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
# The double nearest one hundredth; it lies slightly above 0.01.
HUNDREDTH = 0.01


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; everything else, infinities included, is kept."""
    c = _col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def is_infinite(c) -> Column:
    c = _col(c)
    return c.isin(F.lit(INF), F.lit(-INF))


def denoise(c) -> Column:
    """``floor(100 * x)`` in IEEE doubles: 0.29 gives 28, -0.001 gives -1.

    Null and NaN give null; infinities stay infinite.
    """
    c = _col(c)
    return (
        F.when(F.isnan(c), F.lit(None).cast("double"))
        .when(is_infinite(c), c)
        .otherwise(F.floor(c * F.lit(100.0)).cast("double"))
    )


def quantize(c) -> Column:
    """Floating-point floor division by the double 0.01 (``x // 0.01``).

    The division works from the exact remainder, so 1.0 gives 99, 170.0 gives
    16999 and -1.0 gives -100; ``floor(x / 0.01)`` differs on many values.
    Null, NaN and infinities give null.
    """
    c = nan_to_null(_col(c))
    c = F.when(~is_infinite(c), c)
    q = F.lit(HUNDREDTH)
    rem = c % q
    whole = F.round((c - rem) / q)
    return whole - F.when(rem < 0, F.lit(1.0)).otherwise(F.lit(0.0))


def quantize_array(x: np.ndarray) -> np.ndarray:
    """:func:`quantize` of an array; missing values are NaN."""
    x = np.where(np.isfinite(x), x, np.nan)
    rem = np.fmod(x, HUNDREDTH)
    return np.round((x - rem) / HUNDREDTH) - (rem < 0)


def rescale(c) -> Column:
    """A denoised value back in units of one, missing as zero."""
    return F.coalesce(_col(c) / F.lit(100.0), F.lit(0.0))


def mirror(x: Column) -> Column:
    """Mirror of a scaled value: 0 stays 0, else ``1 - x + 0.001``."""
    return F.when(x == 0, F.lit(0.0)).otherwise(F.lit(1.0) - x + F.lit(0.001))


# ----- SQL-text forms ------------------------------------------------------
# Wide tables take hundreds of expressions per step.  Building them as SQL text
# and handing them to ``selectExpr`` / ``filter`` in one call keeps plan
# construction fast; the expressions are the same built-ins as above.


def q(name: str) -> str:
    """Quoted column reference."""
    return "`" + name.replace("`", "``") + "`"


def is_infinite_sql(x: str) -> str:
    return f"abs({x}) = double('Infinity')"


def denoise_sql(x: str) -> str:
    return (
        f"CASE WHEN isnan({x}) THEN CAST(NULL AS DOUBLE) WHEN {is_infinite_sql(x)} THEN {x} "
        f"ELSE CAST(floor({x} * 100D) AS DOUBLE) END"
    )


def quantize_sql(x: str) -> str:
    """SQL text of :func:`quantize` (input assumed free of NaN and infinities)."""
    return (
        f"(round(({x} - {x} % 0.01D) / 0.01D) - CASE WHEN {x} % 0.01D < 0 THEN 1D ELSE 0D END)"
    )


def rescale_sql(x: str) -> str:
    return f"coalesce({x} / 100D, 0D)"
