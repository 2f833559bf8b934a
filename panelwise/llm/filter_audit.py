"""What each of several document filters removes, alone and beside the others.

Filters run one after another, so how much one of them seems to remove depends
on those before it.  The audit finds once, for every document, the set of
filters it fails.  The few sets that occur then give the result of every order
of the filters, so documents are read only once however many orders there are.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import attach, table, written


def repeated_rows(rows: DataFrame, id_col: str, text_col: str, task_rows: int = 10_000) -> DataFrame:
    """``rows`` whose exact text a row with a smaller id holds too.

    A left-semi join of the rows with themselves, on the text's hash, the text
    and the smaller id.  Only texts whose hash repeats take part, each as one
    row that holds its smallest id, and texts with many rows are joined in
    parts of about ``task_rows``.  Texts and ids must not be null.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(text_col))
    often = written(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "repeated-hashes")
    held = written(attach(hashed, often, ["_hash"], "_n", [id_col]).where("_n > 1"), "repeated-texts")
    parts = F.floor(F.col("_n") / task_rows) + 1
    first = held.groupBy("_hash", F.col(text_col).alias("_text"), parts.alias("_parts")).agg(
        F.min(id_col).alias("_first")).withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    mine = held.withColumn("_mine", F.pmod(F.xxhash64(id_col), parts))
    same = (mine["_hash"] == first["_hash"]) & (mine["_mine"] == first["_part"]) & (mine[text_col] == first["_text"])
    return mine.join(first, same & (first["_first"] < mine[id_col]), "left_semi").select(*rows.columns)


def failed_sets(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str = "E",
                id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """How many documents of each part fail exactly which filters.

    Returns ``part``, ``failed`` (bit i for the i-th filter, ``repeats`` last),
    ``docs``, ``good`` (label quality 1) and ``toxic`` (label toxic 1).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("_text"))
    key = ["_id", "part", F.xxhash64("_text").alias("_hash")]
    bits = F.lit(0)
    for i, failing in enumerate(filters.values()):
        bits = bits + F.when(failing, 1 << i).otherwise(0)
    read = docs.select(
        F.col(id_col).alias("_id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"),
        text.alias("text"), F.array_remove(F.split(text, r"[ \t-\r]+"), "").alias("words"),
    ).select("_id", "part", F.xxhash64("text").alias("_hash"), bits.alias("failed"), F.lit(1).alias("docs"))
    again = repeated_rows(rows.where("_id IS NOT NULL"), "_id", "_text").select(
        *key, F.lit(1 << len(filters)).alias("failed"), F.lit(0).alias("docs"))
    failed = read.unionByName(again).groupBy("_id", "part", "_hash").agg(
        F.bit_or("failed").alias("failed"), F.sum("docs").alias("docs"))
    marks = labels.groupBy(F.col(id_col).alias("_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("_good"), F.max((F.col("toxic") == 1).cast("int")).alias("_toxic"))
    count = lambda mark: F.coalesce(F.sum(F.col("docs") * F.col(mark)), F.lit(0))
    return failed.join(marks, "_id", "left").groupBy("part", "failed").agg(
        F.sum("docs").alias("docs"), count("_good").alias("good"), count("_toxic").alias("toxic"))


def audit(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str = "E", **columns) -> DataFrame:
    """Results of every order of the filters, step by step.

    ``filters`` maps one-letter names to failure conditions over ``text`` (null
    counts as empty) and ``words``; ``repeats`` names the filter that fails a
    text which a smaller id holds too.  There are at most seven filters, as all
    their orders are reported.  Returns per part, ``filter_order`` and ``step``,
    zeros included: ``kept`` after the step, ``removed`` by it, ``redundant``
    (its filter fails them, removed earlier), ``unique_fails`` (fail only its
    filter), ``good_lost`` and ``toxic_lost`` (labelled ones among the removed)
    and ``shapley`` (removed by its filter, summed over all orders).

    A null part counts as the part ''.  Repeated rows each count as a document
    and share their labels; a row without id never repeats another.  An empty
    table has no parts and gives no rows.  Other columns are ignored.
    """
    names = [*filters, repeats]
    if len(names) > 7 or len(set(names)) < len(names):
        raise ValueError("give at most seven filters of different names")
    steps = [
        f"struct('{''.join(names[i] for i in order)}' AS filter_order, {at + 1} AS step, {1 << own} AS own, "
        f"{sum(1 << i for i in order[:at])} AS earlier)"
        for order in permutations(range(len(names))) for at, own in enumerate(order)
    ]
    sets = written(failed_sets(docs, labels, filters, repeats, **columns), "failed-filters")
    every = sets.select("*", F.expr(f"inline(array({', '.join(steps)}))"))
    fails, before = F.expr("failed & own > 0"), F.expr("failed & earlier > 0")
    total = lambda of, when: F.sum(F.when(when, F.col(of)).otherwise(0)).cast("long")
    # A filter comes first among c failed ones in one of c orders.
    first = F.expr(f"docs * {factorial(len(names))} div greatest(bit_count(failed), 1)")
    return every.groupBy("part", "filter_order", "step").agg(
        total("docs", ~fails & ~before).alias("kept"), total("docs", fails & ~before).alias("removed"),
        total("docs", fails & before).alias("redundant"), total("docs", F.col("failed") == F.col("own")).alias("unique_fails"),
        total("good", fails & ~before).alias("good_lost"), total("toxic", fails & ~before).alias("toxic_lost"),
        F.sum(F.when(fails, first).otherwise(0)).cast("long").alias("shapley"))


def text_filters() -> dict[str, Column]:
    """Few words, few distinct words, many capitals, and symbols of code or markup."""
    capitals = F.length(F.regexp_replace("text", "[^A-Z]+", ""))
    return {
        "A": F.size("words") < 100,
        "B": 100 * F.size(F.array_distinct("words")) < 80 * F.size("words"),
        "C": 100 * capitals > 10 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
    }


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The text filters and the repeated-text filter in all 120 orders, per language."""
    return audit(table(spark, folder, "documents"), table(spark, folder, "labels"), text_filters())


FILTER_INTERACTIONS_SQL = """
WITH read AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS t,
         list_filter(regexp_split_to_array(coalesce(text, ''), '[ \\t-\\r]+'), lambda w: w <> '') AS words
  FROM documents),
failing AS (
  SELECT doc_id, part,
         CASE WHEN len(words) < 100 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 10 * length(t) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(t, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY t) THEN 'E' ELSE '' END AS fails
  FROM read),
sets AS (
  SELECT part, fails, count(*) AS n, count(*) FILTER (WHERE quality = 1) AS good, count(*) FILTER (WHERE toxic = 1) AS toxic
  FROM failing LEFT JOIN labels USING (doc_id) GROUP BY part, fails),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.l, b.l, c.l, d.l, e.l])) = 5),
steps AS (
  SELECT part, filter_order, step, n, good, toxic, fails, filter_order[step] AS own,
         contains(fails, filter_order[step]) AS hit,
         fails <> '' AND translate(fails, filter_order[:step - 1], '') <> fails AS gone
  FROM sets, orders, (SELECT unnest(range(1, 6)) AS step)),
results AS (
  SELECT part, filter_order, step, any_value(own) AS own,
         coalesce(sum(n) FILTER (WHERE NOT hit AND NOT gone), 0)::BIGINT AS kept,
         coalesce(sum(n) FILTER (WHERE hit AND NOT gone), 0)::BIGINT AS removed,
         coalesce(sum(n) FILTER (WHERE hit AND gone), 0)::BIGINT AS redundant,
         coalesce(sum(n) FILTER (WHERE fails = own), 0)::BIGINT AS unique_fails,
         coalesce(sum(good) FILTER (WHERE hit AND NOT gone), 0)::BIGINT AS good_lost,
         coalesce(sum(toxic) FILTER (WHERE hit AND NOT gone), 0)::BIGINT AS toxic_lost
  FROM steps GROUP BY part, filter_order, step)
SELECT * EXCLUDE (own), (sum(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley FROM results
"""
