"""Customer features that are kept up to date instead of computed anew.

The store holds, per customer and measure, partial sums from which every statistic
of the full history follows.  A delivery of new statements is summed up on its own,
merged with the stored rows of its customers, and written as a part of its own; the
latest part that holds a customer counts.  Earlier parts are never changed, so a
delivery that is applied again, or after a stop midway, finds the same history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.functions.names import year_month
from panelwise.functions.numeric import quantize
from panelwise.operators.models import path_exists
from panelwise.operators.summaries import last_non_null
from panelwise.plans.common import feature_panel
from panelwise.plans.history import numeric_long
from panelwise.session import work_dir
from panelwise.sources.statements import TEST, read_statements, table_path
from panelwise.spec import STATEMENTS

S = STATEMENTS
KEY = [S.key, "column"]
#: Partial results per customer and measure: count, sum, sum of squares, extremes,
#: and the latest value with its place in the order of statements.
PARTS = ["n", "total", "squares", "low", "high", "last_seq", "last"]


def partial_sums(panel: DataFrame) -> DataFrame:
    """PARTS of a prepared panel.  Measures are whole numbers, so sums are exact."""
    x = F.col("value")
    return numeric_long(panel).groupBy(*KEY).agg(
        F.count(x).alias("n"), F.coalesce(F.sum(x), F.lit(0.0)).alias("total"),
        F.coalesce(F.sum(x * x), F.lit(0.0)).alias("squares"), F.min(x).alias("low"), F.max(x).alias("high"),
        F.max(F.when(x.isNotNull(), F.col("seq"))).alias("last_seq"), last_non_null(x).alias("last"))


def stored(spark: SparkSession, store: str, before: str | None = None) -> DataFrame:
    """The store's current row of each customer and measure, or the one that was
    current ``before`` a delivery."""
    rows = spark.read.option("basePath", store).schema(
        f"{S.key} string, column string, n long, total double, squares double, low double, high double, "
        "last_seq long, last double, delivery string").parquet(store)
    if before:
        rows = rows.where(F.col("delivery") < before)
    return rows.groupBy(*KEY).agg(F.max_by(F.struct(*PARTS), "delivery").alias("_now")).select(*KEY, "_now.*")


def apply_delivery(store: str, delivery: str, panel: DataFrame) -> None:
    """Merge the statements of ``panel`` into ``store`` as the part ``delivery``.

    Parts count in the order of their names.  A delivery that is already in the
    store is left as it is.
    """
    spark, path = panel.sparkSession, f"{store}/delivery={delivery}"
    if path_exists(spark, f"{path}/_SUCCESS"):
        return
    merged = partial_sums(panel)
    if path_exists(spark, store):
        old = stored(spark, store, delivery).select(*KEY, F.struct(*PARTS).alias("_old"))
        newer = F.coalesce(F.col("last_seq") >= F.col("_old.last_seq"), F.col("last_seq").isNotNull())
        either = lambda c: F.when(newer, F.col(c)).otherwise(F.col(f"_old.{c}")).alias(c)
        merged = merged.join(old, KEY, "left").select(
            *KEY, *[(F.col(c) + F.coalesce(F.col(f"_old.{c}"), F.lit(0))).alias(c) for c in ("n", "total", "squares")],
            F.least("low", "_old.low").alias("low"), F.greatest("high", "_old.high").alias("high"),
            either("last_seq"), either("last"))
    merged.write.mode("append").parquet(path)


def statistics() -> list[Column]:
    """The six quantized statistics of a full history, from PARTS."""
    n, total = F.col("n"), F.col("total")
    spread = F.sqrt(F.greatest(n * F.col("squares") - total * total, F.lit(0.0)) / (n * (n - 1)))
    found = {
        "mean": F.when(n > 0, total / n), "std": F.when(n > 1, spread), "min": F.col("low"), "max": F.col("high"),
        "sum": total, "last": F.col("last"),
    }
    return [quantize(value).alias(name) for name, value in found.items()]


def refresh_customer_features(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Bring the store up to date with the scoring export's latest month.

    Earlier months form the history, which is stored first if ``store`` is new.
    Returns, for the month's customers, their statistics over history and month,
    the latest value before it, and whether they are new.
    """
    store = store or work_dir(spark, "customer-features")
    panel = feature_panel(spark, data_dir).where("split = 'test'").withColumn("_month", year_month(S.date))
    month = read_statements(spark, table_path(data_dir, TEST)).agg(F.max(year_month(S.date))).first()[0] or "none"
    delivered = panel.where(F.col("_month") == month).drop("_month")
    if not path_exists(spark, store):
        apply_delivery(store, "0000-history", panel.where(F.col("_month") < month).drop("_month"))
    apply_delivery(store, month, delivered)
    now = stored(spark, store).join(delivered.select(S.key).distinct(), S.key, "left_semi")
    before = stored(spark, store, month).select(*KEY, quantize(F.col("last")).alias("previous_last"), F.lit(False).alias("_known"))
    return now.select(*KEY, *statistics()).join(before, KEY, "left").select(
        *KEY, "mean", "std", "min", "max", "sum", "last", "previous_last", F.coalesce("_known", F.lit(True)).alias("new_customer"))
