"""Balanced label propagation: linked documents gather in one shard.

Every linked document starts with a shard drawn from its id.  In each round the
documents around a link vote for the shard most of them have, and those not yet
settled move there as far as the shard's quota of rows reaches.  Groups choose
by size, the largest first; one that finds its shard too full goes to another
with room for all of it, and only a group that fits into none is cut.  Documents
without links fill the places left, so shards end up equally full: no two differ
by more than one row.
"""

from __future__ import annotations

from functools import reduce
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelwise.llm.common import attach, table, written

#: Parts in which a shard's small groups are admitted and its rows numbered.
PARTS = 1024


def _part(*cols: str | Column) -> Column:
    return F.pmod(F.xxhash64(*cols), F.lit(PARTS))


def _numbered(rows: DataFrame, by: str, order: list[str], spread: Column | None = None) -> DataFrame:
    """``rows`` with ``_number``, counting from 0 without gaps within ``by``.
    Rows are numbered within parts, drawn from ``spread`` if given; the parts'
    offsets are a table of at most PARTS rows for each value of ``by``, so no
    task sorts a whole shard."""
    rows = rows.withColumn("_part", _part(*order) if spread is None else _part(spread))
    sizes = rows.groupBy(by, "_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(by, "_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(by, "_part").orderBy(*order)
    return (
        rows.withColumn("_row", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), [by, "_part"])
        .withColumn("_number", F.col("_offset") + F.col("_row"))
        .drop("_part", "_row", "_offset")
    )


def _places(groups: list, room: list[int], last: bool) -> list[tuple[int, int, int, int, bool]]:
    """(group, its first member there, the one after its last, shard, cut).

    ``groups`` are rows of ``n``, ``shard`` (the one wanted), ``unit`` (the
    group's name) and ``alone``; ``room`` is what the shards have left.  The
    largest choose first.  A refused group takes the tightest place that holds
    all of it; if there is none, it fills the roomiest shard and its rest
    chooses again.  Refused bundles of small groups wait for the last round.
    """
    room, found = list(room), []
    queue = [(-g["n"], g["unit"], g["shard"], g["alone"], 0) for g in groups]
    heapify(queue)
    while queue and any(room):
        size, unit, shard, alone, start = heappop(queue)
        size = -size
        if room[shard] < size:
            if not alone and not last:
                continue
            shard = min((s for s, r in enumerate(room) if r >= size), key=room.__getitem__,
                        default=room.index(max(room)))
        taken = min(size, room[shard])
        room[shard] -= taken
        found.append((unit, start, start + taken, shard, start > 0 or taken < size))
        if taken < size:
            heappush(queue, (taken - size, unit, shard, alone, start + taken))
    return found


def propagate(links: DataFrame, shards: int, quota: int, rounds: int = 4) -> DataFrame:
    """Shards for linked items, at most ``quota`` items in each.

    ``links`` holds (``item``, ``hub``); items that share a hub are neighbours.
    Returns (``item``, ``shard``) for the items that found room.  Each round is
    written to the shared folder.  Repeated links count as one; null items or
    hubs are no links.

    Hubs with more than one part in PARTS of a quota are placed one by one, the
    others in PARTS bundles for each shard.  The driver chooses the places: it
    gets a row for each such hub or bundle, about 2 * PARTS a shard where items
    have one hub.
    """
    spark = links.sparkSession
    links = written(links.dropna().distinct(), "links")
    state = links.select("item").distinct().select(
        "item", F.pmod(F.xxhash64("item"), F.lit(shards)).cast("int").alias("shard"),
        F.lit(False).alias("settled"))
    for turn in range(rounds):
        state = written(state, "labels")
        held = {r["shard"]: r["n"] for r in
                state.where("settled").groupBy("shard").agg(F.count(F.lit(1)).alias("n")).collect()}
        room = [max(0, quota - held.get(s, 0)) for s in range(shards)]
        if not any(room) or state.where("not settled").isEmpty():
            break
        free = F.array(*[F.lit(r) for r in room])
        votes = links.join(state, "item").groupBy("hub", "shard").agg(
            F.count(F.lit(1)).alias("votes"), F.max("settled").alias("home"))
        # A full shard takes nobody in: its voters turn to one drawn from the hub.
        other = F.pmod(F.xxhash64("hub", F.lit(turn)), F.lit(shards)).cast("int")
        votes = votes.withColumn("shard", F.when(F.get(free, F.col("shard")) > 0, F.col("shard")).otherwise(other))
        wanted = written(votes.groupBy("hub").agg(
            F.sum("votes").alias("members"),
            F.max(F.struct("home", "votes", F.xxhash64("hub", "shard").alias("tie"), "shard")).alias("best"),
        ).select("hub", "members", "best.votes", "best.shard"), "wanted")
        alone = F.col("members") * PARTS > quota
        wishes = (
            attach(links.join(state.where("not settled").select("item"), "item"), wanted, ["hub"], "members", ["item"])
            .groupBy("item").agg(F.max(F.struct("votes", "shard", "hub", "members")).alias("wish"))
            .select("item", "wish.*").withColumn("alone", alone)
            .withColumn("unit", F.when(F.col("alone"), F.xxhash64("hub")).otherwise(F.col("shard") * PARTS + _part("hub")))
            .select("item", "hub", "shard", "alone", "unit")
        )
        wishes = written(wishes, "wishes")
        groups = wishes.groupBy("unit", "shard", "alone").agg(F.count(F.lit(1)).alias("n")).collect()
        names = ["unit", "start", "end", "new", "cut"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_()]
        columns = list(zip(*_places(groups, room, turn == rounds - 1))) or [()] * len(names)
        places = spark.createDataFrame(pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names))
        moved = wishes.join(F.broadcast(places.where("not cut")), "unit").select("item", "new")
        if any(columns[-1]):
            # Members of a cut hub are dealt by number; a cut bundle keeps its hubs in a row.
            pieces = places.where("cut")
            members = wishes.join(F.broadcast(pieces.select("unit").distinct()), "unit", "left_semi")
            spread = F.when(F.col("alone"), F.xxhash64("item")).otherwise(F.xxhash64("hub"))
            moved = moved.unionByName(
                _numbered(members, "unit", ["hub", "item"], spread).join(F.broadcast(pieces), "unit")
                .where("_number >= start AND _number < end").select("item", "new"))
        state = state.join(moved, "item", "left").select(
            "item", F.coalesce("new", "shard").alias("shard"), (F.col("settled") | F.col("new").isNotNull()).alias("settled"))
    return written(state.where("settled").select("item", "shard"), "settled")


def balanced_shards(docs: DataFrame, links: DataFrame, shards: int, id_col: str = "doc_id",
                    rounds: int = 4) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, linked documents together.

    ``links`` is as for :func:`propagate`, its items being ids.  Row counts of
    shards differ by at most one; slots count from 0 within a shard.  Ids are
    taken to be unique: repeats of one get slots of their own, in one shard if
    linked, as room allows.  Rows with a null id are placed like unlinked ones.
    """
    docs = written(docs, "placed")
    total = docs.count()
    quota = total // shards
    placed = propagate(links, shards, quota, rounds)
    pool = docs.join(placed.withColumnRenamed("item", id_col), id_col, "left").withColumn(
        "_class", F.coalesce("shard", F.lit(-1))).drop("shard")
    pool = written(_numbered(pool, "_class", docs.columns), "numbered")
    held = {r["_class"]: r["n"] for r in pool.groupBy("_class").agg(F.count(F.lit(1)).alias("n")).collect()}
    # Repeated ids may exceed a shard's share; the surplus follows the unlinked rows.
    share = [quota + (s < total % shards) for s in range(shards)]
    taken = [min(share[s], held.get(s, 0)) for s in range(shards)]
    surplus = [held.get(s, 0) - taken[s] for s in range(shards)]
    at = [held.get(-1, 0) + sum(surplus[:s]) for s in range(shards)]
    ints = lambda values: F.array(*[F.lit(int(v)).cast("long") for v in values])
    own = F.col("_class")
    stays = (own >= 0) & (F.col("_number") < F.get(ints(taken), own))
    queue = F.when(own < 0, F.col("_number")).otherwise(
        F.get(ints(at), own) + F.col("_number") - F.get(ints(taken), own))
    # The queue fills the shards' free places one shard after the other.
    start = [sum(share[:s]) - sum(taken[:s]) for s in range(shards)]
    into = reduce(lambda e, s: F.when(F.col("_queue") >= start[s], F.lit(s)).otherwise(e), range(1, shards), F.lit(0))
    return (
        pool.withColumn("_queue", F.when(~stays, queue))
        .withColumn("shard", F.when(stays, own).otherwise(into).cast("int"))
        .withColumn("slot", F.when(stays, F.col("_number")).otherwise(
            F.get(ints(taken), F.col("shard")) + F.col("_queue") - F.get(ints(start), F.col("shard"))).cast("long"))
        .select(*docs.columns, "shard", "slot")
    )


def copy_links(docs: DataFrame, key: list[str], id_col: str = "doc_id") -> DataFrame:
    """Links between documents with equal ``key``."""
    groups = written(docs.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1"), "copies")
    return attach(docs.select(id_col, *key), groups, key, "_n", [id_col]).where("_n is not null").select(
        F.col(id_col).alias("item"), F.xxhash64(*key).alias("hub"))


def sharded_documents(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents dealt to shards of equal row counts, equal texts together."""
    text = F.col("text")
    docs = written(table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("_text"),
    ), "sizes")
    links = copy_links(docs, ["size", "text_crc32", "_text"])
    return balanced_shards(docs, links, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
