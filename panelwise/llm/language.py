"""Language identification with character language models.

One interpolated Kneser-Ney model per language, counted over all labelled
documents.  The models share sorted arrays of hashed character runs, so one
binary search scores a run for every language.  A text gets the language whose
model needs the fewest bits per character; one that even that model finds far
stranger than the texts it was calibrated on is rejected.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import table, written

#: Bits of a character's hash; runs of up to five characters fit in 63 bits.
BITS = 12
GAP = 0  # stands for everything between words; no letter has this code
UNKNOWN = "und"
CHUNK = 1 << 21
#: Parts of a bit per character by which texts are counted to find a language's limit.
STEPS = 1000


@lru_cache(maxsize=1)
def _symbols() -> np.ndarray:
    """Hash of every code point: 1 or more for letters, GAP for the rest."""
    letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letter, np.arange(0x110000) % ((1 << BITS) - 1) + 1, GAP).astype(np.int64)


def runs(text: str, order: int) -> np.ndarray:
    """All runs of ``order`` characters of the lower-cased text, hashed, each
    ending one character after the one before; other characters between
    letters count as one gap.  Empty if the text has no letter."""
    codes = _symbols()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]
    codes = codes[np.r_[True, (codes[1:] != GAP) | (codes[:-1] != GAP)][:len(codes)]]
    if not (codes != GAP).any():
        return codes[:0]
    inner = codes[int(codes[0] == GAP):len(codes) - int(codes[-1] == GAP)]
    codes = np.r_[np.full(order - 1, GAP), inner, GAP].astype(np.int64)
    found = np.zeros(len(codes) - order + 1, np.int64)
    for i in range(order):
        found = found << BITS | codes[i:len(codes) - order + 1 + i]
    return found


@dataclass
class Models:
    """Kneser-Ney models of several languages over shared keys.

    ``keys[k]`` and ``logs[k]``: runs of k+1 characters and, per language, the
    log-probability of their last one.  ``contexts[k]`` and ``weights[k]``:
    what comes before it, and the log-weight of the shorter run where the whole
    one is new.  ``limits``: bits per character above which a language rejects.
    """

    languages: list[str]
    order: int
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    limits: np.ndarray | None = None

    def log_probabilities(self, found: np.ndarray, level: int | None = None) -> np.ndarray:
        level = self.order - 1 if level is None else level
        at = np.minimum(np.searchsorted(self.keys[level], found), len(self.keys[level]) - 1)
        logs, new = self.logs[level][at], self.keys[level][at] != found
        if new.any():
            rare = found[new]
            if level == 0:
                logs[new] = self.weights[0][0] - np.log(1 << BITS)
            else:
                before = rare >> BITS
                at = np.minimum(np.searchsorted(self.contexts[level], before), len(self.contexts[level]) - 1)
                seen = self.contexts[level][at] == before
                shorter = self.log_probabilities(rare & ((1 << BITS * level) - 1), level - 1)
                logs[new] = shorter + np.where(seen[:, None], self.weights[level][at], 0)
        return logs

    def bits(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy per character for each language, and the characters."""
        total, n = np.zeros(len(self.languages)), 0
        found = runs(text, self.order)
        for i in range(0, len(found), CHUNK):
            total -= self.log_probabilities(found[i:i + CHUNK]).sum(0, dtype=np.float64)
            n += len(found[i:i + CHUNK])
        return total / max(n, 1) / np.log(2), n


def estimate(languages: list[str], levels: list[dict[str, np.ndarray]], discounts: np.ndarray) -> Models:
    """Models from the kept runs of each length, the shortest first.

    A level has, for each kept run of a language, its ``language`` (by number),
    ``run``, count ``n`` and the ``total`` count of all runs with the same
    context.  ``discounts`` (lengths x languages) are subtracted from the counts.
    What the discounts and the runs left out take of a total goes to the shorter
    run, so probabilities after a context add up to one.
    """
    models = Models(languages, len(levels), [], [], [], [])
    for level, found in enumerate(levels):
        runs_, at = np.unique(found["run"], return_inverse=True)
        if not len(runs_):
            runs_ = np.full(1, GAP, np.int64)
        n = np.zeros((len(runs_), len(languages)))
        n[at, found["language"]] = found["n"]
        before, of = np.unique(runs_ >> BITS, return_inverse=True)
        total = np.zeros((len(before), len(languages)))
        total[of[at], found["language"]] = found["total"]
        own = np.maximum(n - discounts[level], 0)
        rest = total.copy()
        np.subtract.at(rest, of, own)
        total = np.maximum(total, 1)
        rest = np.where(rest > 0, rest / total, 1)
        if level:
            shorter = np.exp(models.logs[-1][np.searchsorted(models.keys[-1], runs_ & ((1 << BITS * level) - 1))])
        else:
            shorter = 1 / (1 << BITS)
        models.keys.append(runs_)
        models.logs.append(np.log(own / total[of] + rest[of] * shorter).astype(np.float32))
        models.contexts.append(before)
        models.weights.append(np.log(rest).astype(np.float32))
    return models


def _counted(order: int):
    def count(batches):
        for batch in batches:
            for language in batch.column(0).unique().to_pylist():
                texts = batch.filter(pa.compute.equal(batch.column(0), language)).column(1)
                held, size = [], 0
                for i, text in enumerate(texts):
                    held.append(runs(text.as_py() or "", order))
                    size += len(held[-1])
                    if size > CHUNK or i == len(texts) - 1:
                        keys, n = np.unique(np.concatenate(held), return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([language] * len(keys), pa.string()), pa.array(keys), pa.array(n)],
                            ["language", "run", "n"])
                        held, size = [], 0

    return count


def _own_bits(sent):
    """Texts with letters, counted by their bits per character (in steps of one part
    in STEPS) under their own language's model."""
    def score(batches):
        models, total = sent.value, Counter()
        for batch in batches:
            for k, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                bits, n = models.bits(text.as_py())
                if n:
                    total[k, int(bits[k] * STEPS)] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in total], pa.int32()), pa.array([step for _, step in total], pa.int64()),
             pa.array(total.values(), pa.int64())], ["language", "step", "n"])

    return score


def _levels(counts: DataFrame, order: int) -> list[DataFrame]:
    """Runs of 1 to ``order`` characters as (``language``, ``run``, ``seen``,
    ``n``), from the counts of the longest.  ``seen`` is how often a run occurs;
    ``n`` is the same for the longest runs, and for shorter ones the number of
    different characters seen before them."""
    levels = [written(counts.withColumn("seen", F.col("n")), "runs")]
    for level in range(order - 1, 0, -1):
        short = F.col("run").bitwiseAND(F.lit((1 << BITS * level) - 1))
        levels.append(written(levels[-1].groupBy("language", short.alias("run")).agg(
            F.sum("seen").alias("seen"), F.count(F.lit(1)).alias("n")), "runs"))
    return levels[::-1]


def train(docs: DataFrame, order: int = 4, whole: int = 1_000_000, slack: float = 0.5,
          text_col: str = "text", language_col: str = "lang") -> Models | None:
    """Fit one model per value of ``language_col`` on all ``docs`` that have one.

    Runs are counted over every document, and discounts and the totals of
    contexts come from all of them.  The model keeps every run of a language with
    up to ``whole`` characters; of one with k times as many it keeps those seen
    at least sqrt(k) times, so it grows with the text, but more slowly.  A
    language's limit is found on all of its own documents: the highest cross-entropy
    among them, without the strangest hundredth, and ``slack`` of the way from there
    to a text of random letters.
    Without any labelled text there is no model, and None is returned.
    """
    docs = docs.where(F.col(language_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(language_col).cast("string").alias("language"), F.col(text_col).alias("text"))
    found = docs.groupBy("language").agg(F.sum(F.char_length("text")).alias("n")).collect()
    if not found:
        return None
    totals = {r["language"]: r["n"] for r in found}
    languages = sorted(totals)
    number = F.create_map(*[F.lit(x) for p in enumerate(languages) for x in reversed(p)])
    counts = docs.select("language", "text").mapInArrow(_counted(order), "language string, run long, n long").groupBy(
        number[F.col("language")].alias("language"), "run").agg(F.sum("n").alias("n"))
    levels = _levels(counts, order)
    rare = reduce(DataFrame.unionByName, [
        runs_.groupBy("language").agg(F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"))
        .withColumn("level", F.lit(level)) for level, runs_ in enumerate(levels)])
    discounts = np.full((order, len(languages)), 0.1)
    for r in rare.collect():
        discounts[r["level"], r["language"]] = np.clip(r["once"] / max(r["once"] + 2 * r["twice"], 1), 0.1, 0.9)
    # A run's end occurs at least as often as the run, so it is kept as well.
    least = F.array(*[F.lit(float(np.sqrt(totals[x] / whole))) for x in languages])
    context = F.shiftright("run", BITS).alias("context")
    kept = []
    for runs_ in levels:
        total = runs_.groupBy("language", context).agg(F.sum("n").alias("total"))
        found = runs_.where(F.col("seen") >= F.get(least, F.col("language"))).select("language", "run", "n", context).join(
            total, ["language", "context"]).select("language", "run", "n", "total").toArrow()
        kept.append({c: found.column(c).to_numpy() for c in found.column_names})
    models = estimate(languages, kept, discounts)
    own = docs.select(number[F.col("language")].alias("language"), "text").mapInArrow(
        _own_bits(docs.sparkSession.sparkContext.broadcast(models)), "language int, step long, n long").groupBy(
        "language", "step").agg(F.sum("n").alias("n")).orderBy("step").toPandas()
    usual = np.zeros(len(languages))
    for k, mine in own.groupby("language"):
        usual[k] = (mine["step"].iloc[np.searchsorted(mine["n"].cumsum(), 0.99 * mine["n"].sum())] + 1) / STEPS
    letters = [chr(c) for c in range(97, 123)]
    noise = models.bits("".join(np.random.default_rng(0).choice([*letters, " "], 20_000)))[0]
    models.limits = np.maximum(usual, usual + slack * (noise - usual))
    return models


def identify(docs: DataFrame, models: Models | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id, ``lang_pred``, ``score``, ``bits`` and ``rejected`` per document.

    ``score`` is the share of the best language when each is weighed by how
    likely 30 characters of the text are under its model (all of a shorter
    text).  Texts that are null or have no letter get ``und``, score 0, and are
    rejected; so are texts above the language's limit, which short texts may
    exceed by more.  Without models every text gets ``und``, and none is rejected.
    """
    if models is None:
        return docs.select(id_col, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(None).cast("double").alias("bits"), F.lit(False).alias("rejected"))
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def score(batches):
        models = sent.value
        for batch in batches:
            rows = []
            for text in batch.column(1):
                bits, n = models.bits(text.as_py() or "")
                if not n:
                    rows.append((UNKNOWN, 0.0, None, True))
                    continue
                best = int(bits.argmin())
                share = 1 / np.exp2((bits[best] - bits) * min(n, 30)).sum()
                rows.append((models.languages[best], float(share), float(bits[best]),
                             bool(bits[best] > models.limits[best] + 10 / np.sqrt(n))))
            columns = zip(*rows) if rows else [()] * 4
            types = [pa.string(), pa.float64(), pa.float64(), pa.bool_()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["_id", "lang_pred", "score", "bits", "rejected"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(
        score, f"_id {kind}, lang_pred string, score double, bits double, rejected boolean"
    ).withColumnRenamed("_id", id_col)


def held_out(id_col: str = "doc_id") -> Column:
    """A quarter of all documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def drop_unidentified(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose language the models reject.  The models learn from
    every labelled document: nothing is tested here that would need some held out."""
    found = identify(docs, train(docs))
    return docs.join(found.where("rejected").select(F.col("doc_id").alias("_bad")),
                     F.col("doc_id") == F.col("_bad"), "left_anti")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, from models of the documents that
    are not held out."""
    docs = table(spark, folder, "documents")
    return identify(docs, train(docs.where(~held_out()))).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "bits", "rejected")
