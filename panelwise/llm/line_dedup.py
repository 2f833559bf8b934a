"""Removal of lines that many documents share.

Hashes of long lines are range-partitioned together with the documents that hold
them, and sorted by document and position within each hash.  Each task streams
its range once: the first document met keeps the line, the others lose it when
enough documents hold it.  A frequent line may fill several ranges; what its
parts lack to decide alone is settled from one small row per part.  The result
is a compressed bitmap of kept lines per document, not text.
"""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import table, written

#: Stands for a null id, which no document may have otherwise.
NO_ID = -(2**63)
SPACE = b" \t\n\v\f\r"


def _hashed_lines(least: int):
    """Rows (a, b, doc, line): 128 hash bits of each normalised line of at least
    ``least`` code points, its document and its position."""

    def lines(batches):
        for batch in batches:
            keys, docs, at = [], [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for i, line in enumerate((text.as_py() or b"").split(b"\n")):
                    if len(line) < least:
                        continue
                    line = line.strip(SPACE).lower()
                    if len(line) >= least and (line.isascii() or len(line.decode("utf-8", "replace")) >= least):
                        keys.append(hashlib.blake2b(line, digest_size=16).digest())
                        docs.append(doc)
                        at.append(i)
            halves = np.frombuffer(b"".join(keys), "<i8").reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(docs, pa.int64()), pa.array(at, pa.int32())],
                ["a", "b", "doc", "line"])

    return lines


class _Run:
    """The rows of one hash at an edge of a batch, fed in pieces."""

    def __init__(self, key, first: bool):
        self.key, self.first = key, first
        self.docs, self.keep, self.last, self.waiting = 0, None, None, []


def _first_occurrences(fewest: int):
    """Stream rows sorted by hash, document (largest first) and position.

    Returns three kinds of rows: lines to drop (no hash); lines of a hash that
    reaches the edge of the range, not decided yet (hash, no ``docs``); and, for
    each such hash, the documents seen and the largest one (``docs``).
    """
    names = ["a", "b", "doc", "line", "docs"]

    def rows(key, docs, lines, count=None):
        n = len(docs)
        a, b = (pa.nulls(n, pa.int64()),) * 2 if key is None else (pa.array([k] * n, pa.int64()) for k in key)
        return pa.RecordBatch.from_arrays(
            [a, b, pa.array(docs, pa.int64()), pa.array(lines, pa.int32()), pa.array([count] * n, pa.int64())], names)

    def feed(run, docs, lines):
        run.docs += int((docs[1:] != docs[:-1]).sum()) + int(run.last != docs[0])
        run.last = docs[-1]
        run.keep = docs[0] if run.keep is None else run.keep
        if run.first:
            yield rows(run.key, docs, lines)
            return
        run.waiting.append((docs, lines))
        if run.docs >= fewest:  # until then fewer than `fewest` documents wait
            for d, at in run.waiting:
                others = d != run.keep
                yield rows(None, d[others], at[others])
            run.waiting = []

    def close(run, last: bool):
        if run.first or last:
            yield rows(run.key, [int(run.keep)], [None], run.docs)
            for d, at in run.waiting:
                yield rows(run.key, d, at)

    def stream(batches):
        run = None
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, doc, line = (batch.column(i).to_numpy() for i in range(4))
            starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            ends = np.r_[starts[1:], len(a)]
            if run is None or run.key != (a[0], b[0]):
                if run is not None:
                    yield from close(run, False)
                run = _Run((a[0], b[0]), run is None)
            yield from feed(run, doc[:ends[0]], line[:ends[0]])
            if len(starts) == 1:
                continue
            yield from close(run, False)
            # Whole runs between the first and the last one of the batch.
            lo, hi = ends[0], starts[-1]
            if hi > lo:
                inner, of = starts[1:-1] - lo, np.repeat(np.arange(len(starts) - 2), np.diff(starts[1:]))
                d = doc[lo:hi]
                new = np.r_[True, d[1:] != d[:-1]]
                new[inner] = True
                drop = (np.add.reduceat(new.astype(np.int64), inner)[of] >= fewest) & (d != d[inner][of])
                if drop.any():
                    yield rows(None, d[drop], line[lo:hi][drop])
            run = _Run((a[-1], b[-1]), False)
            yield from feed(run, doc[hi:], line[hi:])
        if run is not None:
            yield from close(run, True)

    return stream


def _bitmaps(batches):
    for batch in batches:
        keeps, dropped = [], []
        for n, lines in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            keep = np.ones(n, bool)
            keep[np.array(lines or [], int)] = False
            keeps.append(zlib.compress(np.packbits(keep).tobytes()))
            dropped.append(int(n - keep.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(dropped, pa.int64()), pa.array(keeps, pa.binary())],
            ["doc", "n_lines", "n_dropped", "keep"])


def line_bitmaps(docs: DataFrame, least: int = 40, fewest: int = 5, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Which lines each document keeps.

    Lines count as equal once white space is stripped at both ends and A-Z is
    lower-cased.  A line of at least ``least`` characters found in at least
    ``fewest`` documents stays only in the one with the largest id.  Returns
    the id, ``n_lines``, ``n_dropped`` and ``keep``: a zlib-compressed bitmap,
    first line first.  Null and empty texts have one empty line.  Ids are
    integers; rows that share one count as one document.
    """
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID))
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = docs.select(key.alias("doc"), text.cast("binary").alias("text")).mapInArrow(
        _hashed_lines(least), "a long, b long, doc long, line int")
    ranges = lines.repartitionByRange("a", "b", F.desc("doc")).sortWithinPartitions("a", "b", F.desc("doc"), "line")
    found = written(
        ranges.mapInArrow(_first_occurrences(fewest), "a long, b long, doc long, line int, docs long"), "lines")
    # At most two rows per range, so their sums are safe to broadcast.
    edges = found.where("docs is not null").groupBy("a", "b").agg(
        F.sum("docs").alias("docs"), F.max("doc").alias("last")).where(F.col("docs") >= fewest)
    late = found.where("a is not null and docs is null").drop("docs").join(F.broadcast(edges), ["a", "b"]).where(
        "doc < last")
    drops = found.where("a is null").select("doc", "line").unionByName(late.select("doc", "line"))
    counts = docs.groupBy(key.alias("doc")).agg(F.max(F.size(F.split(text, "\n", -1))).alias("n_lines"))
    marked = counts.join(drops.groupBy("doc").agg(F.collect_set("line").alias("lines")), "doc", "left")
    return marked.select("doc", F.col("n_lines").cast("long"), "lines").mapInArrow(
        _bitmaps, "doc long, n_lines long, n_dropped long, keep binary"
    ).select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias(id_col), "n_lines", "n_dropped", "keep")


def _kept(batches):
    for batch in batches:
        texts = []
        for text, keep in zip(batch.column("_text"), batch.column("keep").to_pylist()):
            lines = (text.as_py() or "").split("\n")
            bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
            texts.append("\n".join(line for line, stay in zip(lines, bits) if stay))
        rest = [i for i, c in enumerate(batch.schema.names) if c not in ("_text", "keep")]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in rest), pa.array(texts, pa.string())],
            [*(batch.schema.names[i] for i in rest), "kept_text"])


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The kept lines of each document as ``kept_text``, with its line counts."""
    joined = docs.select(F.col(id_col), F.col(text_col).alias("_text")).join(
        bitmaps.withColumnRenamed(id_col, "_doc"), F.col(id_col).eqNullSafe(F.col("_doc"))).drop("_doc")
    kind = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(_kept, f"`{id_col}` {kind}, n_lines long, n_dropped long, kept_text string")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line counts and the digest of the lines it keeps."""
    docs = table(spark, folder, "documents")
    return keep_lines(docs, line_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
