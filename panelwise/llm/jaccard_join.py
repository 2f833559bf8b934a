"""Near-duplicate join on word shingles: exact Jaccard links by grouped prefixes.

Two sets that are similar enough share a token among the first few of each, when
tokens are put in one order for all.  Rare tokens come first, so few sets meet
by chance.  Documents with the same leading tokens and set size form a group;
groups are filtered before any set is compared:

* a similar pair shares several leading tokens, so a group with fewer tokens
  that anyone else has cannot have a partner, and two groups that meet at rare
  tokens only must meet at several;
* frequent tokens that lead to the same groups are followed only once.

What is left is expanded to the documents and verified on whole sets.  A token
with many documents is cut into blocks, and every two blocks meet in a task of
bounded size.  Tasks return a tree of links per cluster instead of all pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import attach, discard, table, written
from panelwise.llm.components import components
from panelwise.llm.shingles import shingle_set

#: Token frequencies are counted in this many hash buckets (as a power of two).
BUCKET_BITS = 18
#: Up to so many groups, a token's groups are paired before sets are compared.
FEW = 8


def leading(size: int, percent: int) -> tuple[int, int]:
    """Leading tokens of a set of ``size``: how many hold at least one token of
    every similar set, and how many more make sure of ``1 + size // 20``."""
    base = size - -(-percent * size // 100) + 1
    return base, min(size, base + size // 20)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """Documents per bucket of shingle hashes, over all documents."""

    def count(batches):
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(total, _bucket(shingle_set(text.as_py(), words)), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = rows.toPandas()
    total = np.zeros(1 << BUCKET_BITS, np.int64)
    total[found["bucket"]] = found["n"]
    return total


def _profiles(texts: DataFrame, frequencies, words: int, percent: int) -> DataFrame:
    """Per document: set size, two halves of the set's digest and of the leading
    tokens' digest, and the leading tokens, rarest first."""

    def profile(batches):
        often = frequencies.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                tokens = shingle_set(text.as_py(), words)
                lead = tokens[np.lexsort((tokens, often[_bucket(tokens)]))[:leading(len(tokens), percent)[1]]]
                rows.append((len(tokens), *_digest(tokens), *_digest(lead), lead.view(np.int64)))
            sizes, a, b, c, d, leads = zip(*rows) if rows else [()] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(x, pa.int64()) for x in (sizes, a, b, c, d)),
                 pa.array(leads, pa.list_(pa.int64()))],
                ["doc", "size", "set_a", "set_b", "lead_a", "lead_b", "lead"])

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(profile, f"doc {kind}, size long, set_a long, set_b long, lead_a long, lead_b long, "
                                     "lead array<long>")


def _digest(tokens: np.ndarray) -> list[int]:
    return np.frombuffer(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest(), "<i8").tolist()


def link_trees(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets as all pairs with at least ``percent`` per
    cent in common would: each set but a cluster's first with an earlier one."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(n), sizes)
    _, token, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[token] > 1
    row, token = row[shared], np.unique(token[shared], return_inverse=True)[1]
    order = np.argsort(token, kind="stable")
    row, token = row[order], token[order]
    common = np.zeros((n, n), np.float32)
    width = 4096
    for first in range(0, int(token.max(initial=-1)) + 1, width):
        lo, hi = np.searchsorted(token, [first, first + width])
        has = np.zeros((n, width), np.float32)
        has[row[lo:hi], token[lo:hi] - first] = 1
        common += has @ has.T
    linked = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
    left, links = np.ones(n, bool), []
    for root in range(n):
        if left[root]:
            left[root], reached = False, [root]
            while reached:
                at = reached.pop()
                new = np.flatnonzero(linked[at] & left)
                left[new] = False
                reached.extend(new.tolist())
                links.extend((at, int(i)) for i in new)
    return links


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5, id_col: str = "doc_id",
                    text_col: str = "text", block_docs: int = 1000, block_tokens: int = 1 << 21) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` per cent, and find connected groups.

    Words are runs without ASCII white space, A-Z counting as a-z.  A text with
    fewer words is one shingle; null, empty and wordless texts have none and
    are linked with nothing, and neither is a null id.  Returns a row per
    document: the id, ``n_shingles`` and ``component_id``, the smallest id
    reachable.  Rows that repeat an id are returned as often as given.
    """
    spark = docs.sparkSession
    texts = _texts(docs, id_col, text_col)
    often = spark.sparkContext.broadcast(_frequencies(texts, words))
    leads = written(_profiles(texts, often, words, percent), "leads")
    profiles = written(leads.drop("lead"), "profiles")
    some = profiles.where("size > 0 and doc is not null")

    # Equal sets are one class, led by its smallest id.
    classes = written(some.groupBy("set_a", "set_b").agg(
        F.min("doc").alias("first"), F.count(F.lit(1)).alias("copies")), "classes")
    leaders = some.join(classes.select("set_a", "set_b", F.col("first").alias("doc")), ["set_a", "set_b", "doc"])
    leaders = written(leaders.dropDuplicates(["doc"]), "leaders")

    # Leaders with the same leading tokens and size are one group.
    same = ["lead_a", "lead_b", "size"]
    groups = written(leaders.groupBy(*same).agg(F.min("doc").alias("grp"), F.count(F.lit(1)).alias("members")), "groups")
    members = written(attach(leaders.select("doc", *same), groups, same, "members", ["doc"]).select(
        "doc", "grp", "size"), "members")
    # Only one row of each group brings its tokens.
    named = groups.withColumnRenamed("grp", "doc")
    heads = written(leads.select("doc", *same, "lead").join(named, ["doc", *same]).dropDuplicates(["doc", *same]).select(
        F.col("doc").alias("grp"), "members", "lead"), "heads")
    discard(spark, leads)
    tokens = heads.select("grp", "members", F.explode("lead").alias("token"))

    # Tokens of two or more documents, then groups with enough of them.
    shared = tokens.groupBy("token").agg(F.sum("members").alias("n")).where("n > 1").select("token")
    found = written(tokens.select("grp", "token").join(shared, "token"), "shared-tokens")
    discard(spark, heads)
    met = found.join(groups.select("grp", "size", "members"), "grp")
    smallest = lambda size: F.ceil(size * percent / 100)  # of a similar set
    enough = met.groupBy("grp", "size").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= 1 + F.floor(smallest(F.col("size")) / 20)).select("grp")
    met = written(met.join(enough, "grp"), "leading-tokens")
    discard(spark, found)

    # Few groups at a token: pairs, counted over all such tokens.  A similar
    # pair has enough of them, or else meets at a token with many groups.
    lists = met.groupBy("token").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("members").alias("n"),
        F.sum(F.col("members") * F.col("size")).alias("weight"),
        F.bit_xor(F.xxhash64("grp")).alias("x"), F.bit_xor(F.xxhash64("grp", F.lit(1))).alias("y"))
    lists = written(lists.where("n > 1"), "lists")
    few = met.join(lists.where(F.col("groups") <= FEW).select("token"), "token").groupBy("token").agg(
        F.array_sort(F.collect_list(F.struct("size", "grp"))).alias("all"))
    pairs = few.select(F.explode(F.flatten(F.transform("all", lambda a: F.transform(
        F.filter("all", lambda b: (a < b) & (smallest(b["size"]) <= a["size"])),
        lambda b: F.struct(a.alias("a"), b.alias("b")))))).alias("pair"))
    pairs = pairs.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= 1 + F.floor(F.col("pair.a.size") / 20)).select(
        F.col("pair.a.grp").alias("a"), F.col("pair.b.grp").alias("b"))
    alone = groups.where("members > 1").select(F.col("grp").alias("a"), F.col("grp").alias("b"))
    pairs = written(pairs.unionByName(alone), "group-pairs")

    # Many groups at a token: one token for each list of groups.
    followed = written(lists.where(F.col("groups") > FEW).groupBy("groups", "x", "y").agg(
        F.min("token").alias("token"), F.max("n").alias("n"), F.max("weight").alias("weight")), "followed")
    led = written(met.select("token", "grp").join(followed.select("token", "n", "weight"), "token"), "led")

    # Groups chained by pairs and tokens have one meeting, unless letting them
    # meet by pair and by token sends fewer sets.
    blocks = lambda docs, weight: F.greatest(F.ceil(F.col(docs) / block_docs), F.ceil(F.col(weight) / block_tokens))
    firsts = led.groupBy("token", "n", "weight").agg(F.min("grp").alias("a"))
    chains = components(pairs.unionByName(
        led.join(firsts.select("token", "a"), "token").select("a", F.col("grp").alias("b"))))
    whole = members.join(chains, F.col("grp") == F.col("node")).groupBy("component").agg(
        F.count(F.lit(1)).alias("docs"), F.sum("size").alias("tokens")).withColumn("blocks", blocks("docs", "tokens"))
    apart = firsts.join(chains, F.col("a") == F.col("node")).groupBy("component").agg(
        F.sum(F.col("weight") * blocks("n", "weight")).alias("sent"))
    cheap = (F.col("blocks") == 1) | (F.col("tokens") * F.col("blocks") <= F.coalesce("sent", F.lit(0)))
    whole = whole.join(apart, "component", "left").where(cheap).select("component", "blocks")
    chained = written(chains.join(whole, "component"), "chains")
    one = F.lit(1).cast("long").alias("blocks")
    other_pairs = pairs.join(chained, F.col("a") == F.col("node"), "left_anti")
    meetings = written(
        chained.select(F.xxhash64("component").alias("meeting"), F.col("node").alias("grp"), "blocks")
        .unionByName(led.join(chained, F.col("grp") == F.col("node"), "left_anti").select(
            F.col("token").alias("meeting"), "grp", blocks("n", "weight").alias("blocks")))
        .unionByName(other_pairs.select(
            F.xxhash64("a", "b").alias("meeting"), F.explode(F.array_distinct(F.array("a", "b"))).alias("grp"), one))
        .join(members, "grp").select("meeting", "doc", "blocks"), "meetings")

    discard(spark, met, lists, led)
    links = _verified(texts, meetings, words, percent)
    discard(spark, meetings)
    found = components(links).withColumnRenamed("node", "first")
    named = written(classes.join(found, "first", "left").select(
        "set_a", "set_b", F.coalesce("component", "first").alias("component_id"), "copies"), "named")
    rows = attach(profiles.select("doc", "size", "set_a", "set_b"), named, ["set_a", "set_b"], "copies", ["doc"])
    alone = (F.col("size") == 0) | F.col("doc").isNull()
    return rows.select(F.col("doc").alias(id_col), F.col("size").alias("n_shingles"),
                       F.when(alone, F.col("doc")).otherwise(F.col("component_id")).alias("component_id"))


def _verified(texts: DataFrame, meetings: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between documents that meet, checked on whole sets.
    Documents of a meeting with several blocks go to every pair of blocks that
    has their own."""
    kind = texts.schema["doc"].dataType.simpleString()

    def verify(group: pa.Table) -> pa.Table:
        docs = group.column("doc").to_pylist()
        sets = [shingle_set(t.as_py(), words) for t in group.column("text")]
        links = link_trees(sets, percent)
        kind = group.schema.field("doc").type
        return pa.table({"a": pa.array([docs[i] for i, _ in links], kind), "b": pa.array([docs[j] for _, j in links], kind)})

    # Joined by shuffle at every size: no bound is known for the documents that meet.
    wanted = texts.join(meetings.select("doc").distinct().hint("merge"), "doc").dropDuplicates(["doc"])
    own = F.pmod(F.xxhash64("doc"), F.col("blocks"))
    pairs = meetings.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    placed = pairs.select("doc", "meeting", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    return written(
        placed.join(wanted, "doc").groupBy("meeting", "i", "j").applyInArrow(verify, f"a {kind}, b {kind}").distinct(), "links")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document, that with the smallest id, of each group."""
    found = near_duplicates(docs, id_col=id_col, **options)
    dropped = found.where(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias("_dropped"))
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents: three-word shingles, 90 per cent."""
    return near_duplicates(table(spark, folder, "documents"), percent=90, words=3)
