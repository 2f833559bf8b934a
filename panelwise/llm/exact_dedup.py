"""Exact deduplication by most-significant-byte radix partitioning.

Documents are split into groups by their leading bytes, groups of two or more
by the bytes after those, and so on until a group is a single document or its
texts have ended.  Texts are compared byte by byte; no digest decides equality.
Each level reads sixteen times as many bytes as the one before, so even very
long copies need few levels, and only documents that still share everything
read so far take part in the next one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import ascii_lower, attach, table, written


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                carry: Sequence[str] = (), width: int = 64, growth: int = 16) -> DataFrame:
    """Group rows whose texts are equal once A-Z is lower-cased.

    Returns per row: the id, the columns named in ``carry``, ``keep_id`` (the
    group's largest id), ``group_size`` (rows) and ``kept``.  A null text
    counts as empty.  Rows that repeat an id and its text are kept or dropped
    together; a null id is smaller than any other.  An empty table gives an
    empty result.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    state = docs.select(
        F.col(id_col).alias("_id"), *[F.col(c).alias(f"_carry_{i}") for i, c in enumerate(carry)],
        F.lit("").alias("_group"), F.xxhash64(text).alias("_tag"), text.alias("_rest"),
    )
    # A text's first `width` characters hold its first `width` bytes.
    piece = F.substring(ascii_lower(F.substring("_rest", 1, width)).cast("binary"), 1, width)
    lowered = ascii_lower(F.col("_rest")).cast("binary")
    held = [c for c in state.columns if c.startswith("_carry_")]
    done = []
    while True:
        state = state.withColumn("_piece", piece)
        # The largest id names a group; the tag tells apart texts that share an id.
        groups = written(
            state.groupBy("_group", "_piece")
            .agg(F.count(F.lit(1)).alias("_n"), F.max(F.struct("_id", "_tag")).alias("_last"))
            .where("_n > 1"), "radix-groups")
        going = F.col("_n").isNotNull() & (F.octet_length("_piece") == width)
        rest = F.substring(lowered, width + 1, 2**31 - 1)
        level = written(
            attach(state, groups, ["_group", "_piece"], "_n", ["_id", "_tag"]).select(
                "_id", *held, "_tag", going.alias("_going"), F.when(going, rest).alias("_rest"),
                F.when(going, F.concat_ws(":", "_last._id", "_last._tag")).alias("_group"),
                F.when(F.col("_n").isNull(), F.col("_id")).otherwise(F.col("_last._id")).alias("keep_id"),
                F.coalesce("_n", F.lit(1)).cast("long").alias("group_size"),
            ), "radix-level")
        done.append(level.where("not _going").select("_id", *held, "keep_id", "group_size"))
        state = level.where("_going").select("_id", *held, "_group", "_tag", "_rest")
        if state.isEmpty():
            break
        width *= growth
        piece, lowered = F.substring("_rest", 1, width), F.col("_rest")
    found = done[0]
    for part in done[1:]:
        found = found.unionByName(part)
    return found.select(
        F.col("_id").alias(id_col), *[F.col(h).alias(c) for h, c in zip(held, carry)],
        "keep_id", "group_size", F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text a row with a larger id repeats."""
    dropped = copy_groups(docs, id_col, text_col).where("not kept").select(F.col(id_col).alias("_dropped"))
    return docs.join(dropped, F.col(id_col).eqNullSafe(F.col("_dropped")), "left_anti")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place, the number of
    copies, and the digest of its normalised text."""
    docs = table(spark, folder, "documents")
    normal = ascii_lower(F.coalesce("text", F.lit("")))
    docs = docs.select("doc_id", "text", F.sha2(normal.cast("binary"), 256).alias("text_sha256"))
    return copy_groups(docs, carry=["text_sha256"]).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")
