"""Quality scores from the statistics of whole texts.

Shares of letters, capitals, digits, spaces and symbols, word and line lengths,
and repetition describe a document; boosted trees learn from labelled ones how
these tell good text from bad.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.boosting import Trees, fit
from panelwise.llm.common import table, written
from panelwise.llm.language import held_out
from panelwise.llm.shingles import word_hashes

MARKS = b".,;:!?-_'\"()[]{}<>|/\\#$%&*+=@^~`"
FEATURES = [
    "length", "words", "lines", "word_length", "line_length", "capitals", "small", "digits", "spaces", "beyond_ascii",
    "controls", "distinct_words", "distinct_lines", "distinct_pairs", "top_word", *(f"mark_{m}" for m in MARKS),
]


def statistics(text: bytes) -> list[float]:
    """FEATURES of a UTF-8 text; all 0 if it is empty."""
    if not text:
        return [0.0] * len(FEATURES)
    n = len(text)
    count = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / n
    words, lines = word_hashes(text), text.split(b"\n")
    kinds, times = np.unique(words, return_counts=True)
    pairs = words[1:] * np.uint64(3) + words[:-1]
    w = max(1, len(words))
    return [
        np.log1p(n), np.log1p(len(words)), np.log1p(len(lines)), n / w, n / len(lines), count[65:91].sum(),
        count[97:123].sum(), count[48:58].sum(), count[32], count[128:].sum(), count[:32].sum() - count[10],
        len(kinds) / w, len(set(lines)) / len(lines), len(np.unique(pairs)) / max(1, len(pairs)),
        times.max(initial=0) / w, *count[list(MARKS)],
    ]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and ``features``, an array in the order of FEATURES."""

    def measure(batches):
        for batch in batches:
            rows = [statistics(t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float32()))], ["_id", "features"])

    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), text).mapInArrow(measure, f"_id {kind}, features array<float>").withColumnRenamed(
        "_id", id_col)


def train(features: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
          most_rows: int = 50_000, **options) -> Trees:
    """Fit trees to the 0/1 column ``label_col``.  At most ``most_rows``
    labelled rows are used, drawn by the hash of their id; null labels are
    left out, and with no labels every score is 0.5."""
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_label"))
    rows, place = features.join(known, id_col), F.xxhash64(id_col)
    # Few more rows than needed lie below this hash, so tasks don't each send their first most_rows.
    share = (most_rows + 10 * most_rows**0.5 + 100) / max(1, rows.count())
    if share < 1:
        rows = rows.where(place < F.lit(int(share * 2**64) - 2**63))
    rows = rows.orderBy(place, id_col).limit(most_rows).select("features", "_label").toPandas()
    x = np.stack(rows["features"]).astype(np.float32) if len(rows) else np.zeros((0, len(FEATURES)), np.float32)
    return fit(x, rows["_label"].to_numpy(np.float64), **options)


def score(features: DataFrame, model: Trees, id_col: str = "doc_id") -> DataFrame:
    """The id and ``score``, the probability of label 1."""
    sent = features.sparkSession.sparkContext.broadcast(model)

    def walk(batches):
        for batch in batches:
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sent.value.probability(flat.reshape(-1, len(FEATURES))))], ["_id", "score"])

    kind = features.schema[id_col].dataType.simpleString()
    return features.select(id_col, "features").mapInArrow(walk, f"_id {kind}, score double").withColumnRenamed("_id", id_col)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from the labels of documents that are
    not held out; a score of 0.7 or more counts as good."""
    features = written(document_statistics(table(spark, folder, "documents")), "statistics")
    model = train(features.where(~held_out()), table(spark, folder, "labels"), "quality")
    return score(features, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
