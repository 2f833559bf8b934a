"""Alignment of two tokenizers' tokens over the same texts, by pointer jumping.

Tokens of the two kinds overlap in chains.  Every token points to the token of
the other kind that reaches farthest to the right among those it overlaps, and
following two pointers at once halves the way left each time, until all tokens of
a chain point to the one where both tokenizers end a token.  Such chains are the
smallest groups of tokens that stand for the same bytes.

Overlapping tokens are links.  How often two ids are linked in the whole corpus
shows which id of one vocabulary stands for which of the other.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import table, written
from panelwise.llm.packing import Encoder

#: Characters of text that a task works on at once, and words whose alignment it remembers.
SLICE, REMEMBER = 1 << 19, 100_000
#: Both tokenizers end a token before a space that stands between two words.
BETWEEN = re.compile(r"(?<=[^ ]) (?=\S)")


def _written(pieces: list[bytes], last: str) -> tuple[np.ndarray, list[bytes]]:
    """Length of each token, and its id followed by a comma or by ``last``."""
    return np.array([len(p) for p in pieces]), [f"{i}{mark}".encode() for i in range(len(pieces)) for mark in (",", last)]


class Bytes:
    """Ids and bytes of the tokens of a byte-level vocabulary (A)."""

    def __init__(self, path: str):
        encoder = Encoder(path)
        self.encode, token = encoder.encode, encoder.tokens
        self.pieces = [token.get(i, b"") for i in range(max(token) + 1)]
        self.lengths, self.marked = _written(self.pieces, "|")

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a space followed by each word, and their numbers.  Words are
        encoded together where none but the space between them separates them."""
        ids, first = [], 0
        for at in [*(i for i, w in enumerate(words) if w[0].isspace() or w[-1].isspace()), len(words)]:
            for run in (words[first:at], words[at:at + 1]):
                if run:
                    ids += self.encode(" " + " ".join(run))
            first = at + 1
        ids = np.array(ids, np.int32)
        ends = np.cumsum([len(w.encode()) + 1 for w in words])
        return ids, np.diff(np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right"), prepend=0)


class Pieces:
    """Ids and bytes of the tokens of a sentence-piece model (B), which puts a
    space before each text itself."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        piece = lambda i: self.model.id_to_piece(i)
        self.pieces = [
            bytes([int(piece(i)[3:-1], 16)]) if self.model.is_byte(i) else piece(i).replace("▁", " ").encode()
            for i in range(self.model.get_piece_size())]
        if any(re.search(b"[^ ] ", p) for p in self.pieces):
            raise ValueError(f"{path} has tokens that go on after a space")
        self.lengths, self.marked = _written(self.pieces, ";")

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = self.model.encode(words, num_threads=1)
        return np.fromiter(chain.from_iterable(ids), np.int32), np.array([len(i) for i in ids])


def _unlike(ids: np.ndarray, sizes: np.ndarray, pieces: list[bytes], words: list[str]) -> list[int]:
    """Words, by position, that the tokens don't spell."""
    spelt = [pieces[i] for i in ids.tolist()]
    if b"".join(spelt) == "".join(" " + w for w in words).encode():
        return []
    ends = np.r_[0, np.cumsum(sizes)].tolist()
    return [i for i, w in enumerate(words) if b"".join(spelt[ends[i]:ends[i + 1]]) != (" " + w).encode()]


@lru_cache(maxsize=1)
def tokenizers(bytes_path: str, pieces_path: str) -> tuple[Bytes, Pieces]:
    """Both tokenizers, loaded once per worker process."""
    return Bytes(bytes_path), Pieces(pieces_path)


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token, A's and then B's, the B token that ends its group.

    ``ends_a`` and ``ends_b`` are the ascending ends of two ways to cut the same
    bytes.
    """
    a, own = len(ends_a), np.arange(len(ends_b))
    over = np.searchsorted(ends_a, ends_b)
    both = ends_a[over] == ends_b if a else own < 0
    point = np.r_[a + np.searchsorted(ends_b, ends_a), np.where(both, a + own, over)]
    while True:
        further = point[point]
        if np.array_equal(further, point):
            return point - a
        point = further


def align_words(words: list[str], a: Bytes, b: Pieces) -> list[tuple[int, int, int, bytes, bytes, bytes]]:
    """For a space followed by each word: the numbers of A tokens, B tokens and
    groups, the groups, and the linked A and B ids (32-bit).  All are empty for a
    word that either kind's tokens don't spell."""
    (all_a, sizes_a), (all_b, sizes_b) = a(words), b(words)
    if bad := {*_unlike(all_a, sizes_a, a.pieces, words), *_unlike(all_b, sizes_b, b.pieces, words)}:
        good = np.array([i not in bad for i in range(len(words))])
        all_a, all_b = all_a[np.repeat(good, sizes_a)], all_b[np.repeat(good, sizes_b)]
        sizes_a, sizes_b = sizes_a * good, sizes_b * good
    ends_a, ends_b = np.cumsum(a.lengths[all_a]), np.cumsum(b.lengths[all_b])
    last = last_of_group(ends_a, ends_b)
    closes = np.zeros(len(all_b), bool)
    closes[last] = True
    n_groups = np.diff(np.r_[0, np.cumsum(closes)][np.r_[0, np.cumsum(sizes_b)]])
    # Written out, a group's A ids stand before its B ids; the last of either has its own mark.
    last_a, last_b = last[:len(all_a)], last[len(all_a):]
    order = np.argsort(np.r_[last_a, last_b], kind="stable")
    marked = np.r_[2 * all_a + (np.diff(last_a, append=-1) != 0), len(a.marked) + 2 * all_b + closes][order].tolist()
    name = (a.marked + b.marked).__getitem__
    # Each stretch between two neighbouring ends, of either kind, is the overlap of one pair.
    cuts = np.sort(np.r_[ends_a, ends_b[~closes]], kind="stable")
    link_a, link_b = (ids[np.searchsorted(ends, cuts)].tobytes() for ids, ends in ((all_a, ends_a), (all_b, ends_b)))
    found, at, link = [], 0, 0
    for x, y, n in zip(sizes_a.tolist(), sizes_b.tolist(), n_groups.tolist()):
        to = link + 4 * (x + y - n)
        found.append((x, y, n, b"".join(map(name, marked[at:at + x + y])), link_a[link:to], link_b[link:to]))
        at, link = at + x + y, to
    return found


def _align_texts(texts: list[str], known: dict, a: Bytes, b: Pieces) -> list[pa.Array]:
    """:func:`align_words` for whole texts; ``known`` remembers words."""
    cut = [BETWEEN.split(t) if t else [] for t in texts]
    new = set().union(*cut).difference(known)
    if len(known) + len(new) > REMEMBER:
        known.clear()
        new = set().union(*cut)
    known.update(zip(new, align_words(list(new), a, b)) if new else ())
    rows = []
    for words in cut:
        x, y, n, groups, link_a, link_b = zip(*map(known.__getitem__, words)) if words else ((0,),) * 3 + ((b"",),) * 3
        rows.append((sum(x), sum(y), sum(n), b"".join(groups)[:-1], b"".join(link_a), b"".join(link_b))
                    if all(n) else (0, 0, 0, b"", b"", b""))
    *sizes, groups, link_a, link_b = zip(*rows)
    ends = np.r_[0, np.cumsum([len(x) // 4 for x in link_a])].astype(np.int32)
    links = [pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(x), np.int32))) for x in (link_a, link_b)]
    return [*(pa.array(x, pa.int64()) for x in sizes), pa.array(groups, pa.binary()).cast(pa.string()), *links]


def align(docs: DataFrame, bytes_path: str, pieces_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) and a sentence-piece
    model (B) over a space followed by each text.

    Both files must be readable on every executor.  Returns the id, the numbers of
    tokens ``n_a`` and ``n_b`` and of groups ``n_groups``, ``groups`` (text such as
    ``5,9|7;3|2,4``: the A and B ids that stand for the same bytes, in order), and
    ``link_a`` and ``link_b``, the ids of every pair of tokens that overlap.  A text
    that is null or empty, or that either kind's tokens don't spell, has no tokens.
    Repeated rows are aligned as often as given; other columns are ignored.
    """

    names = ["_id", "n_a", "n_b", "n_groups", "groups", "link_a", "link_b"]

    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        (a, b), known = tokenizers(bytes_path, pieces_path), {}
        for batch in batches:
            first, texts, held = 0, [], 0
            for at, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py() or "")
                held += len(texts[-1])
                if held >= SLICE or at == batch.num_rows:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, at - first), *_align_texts(texts, known, a, b)], names)
                    first, texts, held = at, [], 0

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        cut, f"_id {kind}, n_a long, n_b long, n_groups long, groups string, link_a array<int>, link_b array<int>").withColumnRenamed("_id", id_col)


def links(aligned: DataFrame, *keep: str) -> DataFrame:
    """One row per link: ``keep``, ``a`` and ``b``."""
    return aligned.select(*keep, "link_b", F.posexplode("link_a").alias("at", "a")).select(
        *keep, "a", F.get("link_b", "at").alias("b"))


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids is linked (``a``, ``b``, ``n``), and whether no
    other A id is linked with the B id more often (``best``)."""
    pairs = written(links(aligned).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")), "link-counts")
    most = pairs.groupBy("b").agg(F.max("n").alias("most"))
    return pairs.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame, key: str, block_pairs: int = 1_000_000) -> DataFrame:
    """For each value of ``key``, ``n_best``, the number of its links that are their
    B id's best, and ``count_sum``, the sum of its links' counts.

    ``counts`` (see :func:`link_counts`; pass a written table) is sent to the tasks
    in blocks of about ``block_pairs`` pairs, so links need no shuffle.
    """
    blocks = counts.count() // block_pairs + 1
    parts = aligned.select(key, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))
    for block in range(blocks):
        mine = counts.where(F.pmod(F.xxhash64("a", "b"), F.lit(blocks)) == block)
        parts = parts.unionByName(links(aligned, key).join(F.broadcast(mine), ["a", "b"]).select(
            key, F.col("best").cast("long").alias("n_best"), F.col("n").alias("count_sum")))
    return parts.groupBy(key).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def aligned_documents(spark: SparkSession, folder: str, bytes_path: str | None = None,
                      pieces_path: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies align in every document.

    The paths default to the 50k byte-level vocabulary and the 32k sentence-piece
    model in the folder that TOKENIZER_DIR names.
    """
    home = os.environ.get("TOKENIZER_DIR", "")
    aligned = align(table(spark, folder, "documents"), bytes_path or os.path.join(home, "byte_bpe_50k.json"),
                    pieces_path or os.path.join(home, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    kept = written(aligned.select(
        "doc_id", "n_a", "n_b", "n_groups", F.size("link_a").cast("long").alias("n_links"), "link_a", "link_b",
        digest.alias("groups_sha256"), F.monotonically_increasing_id().alias("row")), "aligned")
    scores = score_links(kept, written(link_counts(kept), "best-links"), "row")
    return kept.join(scores, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
