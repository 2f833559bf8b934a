"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.session import work_dir

#: Folders that :func:`written` made in this process, by the table read from them.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone.
    Pure ASCII text takes Spark's faster general lower-casing."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the session's shared folder and read back:
    later steps neither recompute it nor depend on executors that held it."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    found = df.sparkSession.read.schema(df.schema).parquet(path)
    _folders[found] = path
    return found


def discard(spark: SparkSession, *tables: DataFrame) -> None:
    """Delete tables that :func:`written` made and no later step reads.

    Spark deletes the shuffle files of finished jobs only once the driver has
    collected its garbage, which a driver with memory to spare puts off, so this
    asks for it.
    """
    jvm = spark.sparkContext._jvm
    for made in tables:
        path = jvm.org.apache.hadoop.fs.Path(_folders.pop(made))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    jvm.System.gc()


def attach(rows: DataFrame, values: DataFrame, on: list[str], weight: str, spread: list[str],
           shares: int = 1000) -> DataFrame:
    """Left-join ``values`` (one row per key ``on``, none null) onto ``rows``.

    ``weight`` says how many rows hold the key.  Keys holding more than one
    part in ``shares`` of them, at most ``shares`` keys, are joined by
    broadcast, and their rows are then dealt out by ``spread``, so no task gets
    all rows of a frequent key.  The other keys are always joined by a shuffle:
    no bound is known for their number.  ``values`` is read three times: pass a
    written table.
    """
    total = values.agg(F.sum(weight)).first()[0] or 0
    added = [c for c in values.columns if c not in on]
    hot = values.where(F.col(weight) * shares > F.lit(total)).select(
        *on, F.lit(True).alias("_hot"), *[F.col(c).alias(f"_hot_{c}") for c in added]
    )
    salt = F.when(F.col("_hot"), 1 + F.pmod(F.xxhash64(*spread), F.lit(1 << 20))).otherwise(F.lit(0))
    dealt = rows.join(F.broadcast(hot), on, "left").withColumn("_salt", salt.cast("long"))
    joined = dealt.join(values.withColumn("_salt", F.lit(0).cast("long")).hint("merge"), [*on, "_salt"], "left")
    return joined.select(
        *rows.columns, *[F.coalesce(F.col(f"_hot_{c}"), F.col(c)).alias(c) for c in added]
    )
