"""Benchmark decontamination with suffix arrays over the training documents.

Each task builds a suffix array over the words of its documents and
binary-searches every benchmark suffix in it.  That gives all places where a
benchmark passage occurs verbatim, which are then extended to the longest match.
Words that no benchmark text has end a match wherever they stand, so they, and
the runs between them that are too short, need no place in the array.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import table

#: Words of a text in UTF-8 with A-Z lower-cased: digits, a-z and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
#: Bytes of text that a task searches at once.
SLICE = 2 << 20
MATCH = "array<struct<item_id: string, item_start: int, start: long, length: int>>"


class Benchmark:
    """The searchable side: passages of ``window`` words (or whole shorter
    texts), each with its place in the benchmark and the items that have it."""

    def __init__(self, names: list[str], texts: list[bytes], window: int):
        self.words: dict[bytes, int] = {}
        parts, passages = [np.zeros(1, np.int64)], {}
        at = 1
        for item, text in zip(names, texts):
            ids = [self.words.setdefault(w, len(self.words) + 1) for w in WORD.findall(text.lower())]
            width = min(window, len(ids))
            for i in range(len(ids) - width + 1 if ids else 0):
                passages.setdefault(tuple(ids[i:i + width]), (at + i, item, i, set()))[3].add(item)
            parts.append(np.array([*ids, 0], np.int64))
            at += len(ids) + 1
        self.text = np.concatenate(parts)
        self.lengths = np.array([len(p) for p in passages], np.int64)
        self.at = np.array([p[0] for p in passages.values()], np.int64)
        self.places = [p[1:3] for p in passages.values()]
        self.items = [p[3] for p in passages.values()]
        self.window = window
        self.passages = np.zeros((len(passages), window), np.int64)
        for row, p in zip(self.passages, passages):
            row[:len(p)] = p


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by their first ``depth`` words or more
    (prefix doubling)."""
    rank, known = text, 1
    while known < depth:
        later = np.zeros_like(rank)
        later[:-known] = rank[known:]
        rank = np.unique(rank * (rank.max(initial=0) + 1) + later, return_inverse=True)[1].astype(np.int64)
        known *= 2
    return np.argsort(rank, kind="stable")


def find(text: np.ndarray, order: np.ndarray, bench: Benchmark) -> tuple[np.ndarray, np.ndarray]:
    """For each benchmark passage, the range of ``order`` whose suffixes start
    with it; all passages are searched at once."""
    padded = np.r_[text, np.zeros(bench.window, np.int64)]
    columns = np.arange(bench.window)
    inside = columns < bench.lengths[:, None]
    bounds = []
    for upper in (False, True):
        lo, hi = np.zeros(len(inside), np.int64), np.full(len(inside), len(order), np.int64)
        while (open_ := lo < hi).any():
            mid = (lo + hi) // 2
            have = padded[order[np.minimum(mid, len(order) - 1)][:, None] + columns]
            differs = (have != bench.passages) & inside
            first = differs.argmax(1)
            rows = np.arange(len(first))
            below = np.where(differs[rows, first], have[rows, first] < bench.passages[rows, first], upper)
            lo, hi = np.where(open_ & below, mid + 1, lo), np.where(open_ & ~below, mid, hi)
        bounds.append(lo)
    return bounds[0], bounds[1]


def _runs(ids: np.ndarray, least: int) -> np.ndarray:
    """Positions to index: runs of at least ``least`` benchmark words, each with
    the word that ends it."""
    ends = np.flatnonzero(np.r_[ids == 0, True])
    starts = np.r_[0, ends[:-1] + 1]
    long = ends - starts >= least
    starts, sizes = starts[long], ends[long] - starts[long] + 1
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.repeat(starts, sizes) + np.arange(len(first)) - first


def matches(ids: np.ndarray, bench: Benchmark):
    """(place, passage, length) of the verbatim matches in ``ids``, a text with
    0 for foreign words; and (place, passage) of every occurrence."""
    none = np.zeros(0, np.int64)
    kept = _runs(np.r_[ids, 0], int(bench.lengths.min(initial=1)))
    if not len(kept) or not len(bench.lengths):
        return none, none, none, none, none
    text = np.r_[ids, 0][kept]
    order = suffix_order(text, bench.window)
    lo, hi = find(text, order, bench)
    sizes = hi - lo
    passage = np.repeat(np.arange(len(sizes)), sizes)
    place = order[np.repeat(lo, sizes) + np.arange(len(passage)) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
    length = bench.lengths[passage].copy()
    text = np.r_[text, 0]
    growing = np.arange(len(place))
    while len(growing):
        mine, theirs = text[place[growing] + length[growing]], bench.text[bench.at[passage[growing]] + length[growing]]
        growing = growing[(mine == theirs) & (mine > 0)]
        length[growing] += 1
    # Of matches that end at one place, the longest says it all.
    by_end = np.lexsort((-length, place + length))
    ends = (place + length)[by_end]
    longest = by_end[np.r_[True, ends[1:] != ends[:-1]][:len(by_end)]]
    return kept[place[longest]], passage[longest], length[longest], kept[place], passage


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, id_col: str = "doc_id",
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                   block_bytes: int = 32 << 20) -> DataFrame:
    """Where documents repeat benchmark texts verbatim.

    A passage is ``window`` consecutive words of an item, or a whole item that
    has fewer.  Returns per document the id, ``n_words``, ``n_hit`` (words
    inside an occurrence of any passage), ``items`` (ids with an occurring
    passage, sorted as strings) and ``matches``: the longest verbatim matches,
    as (item_id, item_start, start, length) in words.  Null, empty and wordless
    texts hold nothing.  The benchmark is searched in blocks of about
    ``block_bytes``, the only part of it that is ever held at once; rows that
    share a document id are then reported as one.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item"), F.coalesce(item_text_col, F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    kind = docs.schema[id_col].dataType.simpleString()
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast(
            Benchmark([str(r["item"]) for r in rows], [r["text"].encode() for r in rows], window))
        parts.append(docs.select(
            F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("_text"),
        ).mapInArrow(_search(sent), f"_id {kind}, n_words long, items array<string>, matches {MATCH}"))
    found = parts[0]
    if blocks > 1:
        for part in parts[1:]:
            found = found.unionByName(part)
        found = found.groupBy("_id").agg(
            F.max("n_words").alias("n_words"), F.flatten(F.collect_list("items")).alias("items"),
            F.flatten(F.collect_list("matches")).alias("matches"))
    by_start = F.array_sort(F.transform("matches", lambda m: F.struct(m["start"].alias("a"), (m["start"] + m["length"]).alias("b"))))
    covered = F.aggregate(
        by_start, F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n")),
        lambda s, m: F.struct(
            F.greatest(s["end"], m["b"]).alias("end"),
            (s["n"] + F.greatest(F.lit(0).cast("long"), m["b"] - F.greatest(s["end"], m["a"]))).alias("n")))
    return found.select(F.col("_id").alias(id_col), "n_words", covered["n"].alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"), "matches")


def _slices(batch: pa.RecordBatch):
    """Parts of ``batch`` that hold about SLICE bytes in column 1, one row at least."""
    first, held = 0, 0
    for at, text in enumerate(batch.column(1), 1):
        held += len(text.as_buffer())
        if held >= SLICE or at == batch.num_rows:
            yield batch.slice(first, at - first)
            first, held = at, 0


def _search(sent):
    keys = ["item_id", "item_start", "start", "length"]
    kinds = [pa.int64(), pa.list_(pa.string()), pa.list_(pa.struct(
        [("item_id", pa.string()), ("item_start", pa.int32()), ("start", pa.int64()), ("length", pa.int32())]))]

    def search(batches):
        bench = sent.value
        known = bench.words.get
        for part in (p for batch in batches for p in _slices(batch)):
            texts = [np.array([known(w, 0) for w in WORD.findall(t.as_py().lower())] + [0], np.int64) for t in part.column(1)]
            counts = np.array([len(t) - 1 for t in texts], np.int64)
            first = np.cumsum(counts + 1) - counts - 1
            place, passage, length, every, its = matches(np.concatenate(texts), bench)
            found, items = [[] for _ in texts], [set() for _ in texts]
            for d, p, q, n in zip(np.searchsorted(first, place, "right") - 1, place, passage, length):
                found[d].append((*bench.places[q], int(p - first[d]), int(n)))
            pairs = np.unique(np.c_[np.searchsorted(first, every, "right") - 1, its], axis=0)
            for d, q in pairs.tolist():
                items[d].update(bench.items[q])
            values = counts, [sorted(i) for i in items], [[dict(zip(keys, m)) for m in f] for f in found]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *map(pa.array, values, kinds)], ["_id", "n_words", "items", "matches"])

    return search


def contaminated(share: int = 20):
    """Whether at least one word in ``share`` lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """``docs`` without the contaminated ones."""
    bad = find_benchmark(docs, benchmark, id_col=id_col, **options).where(contaminated()).select(
        F.col(id_col).alias("_bad"))
    return docs.join(bad, F.col(id_col) == F.col("_bad"), "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document repeats benchmark items, and whether it must go."""
    found = find_benchmark(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"))
