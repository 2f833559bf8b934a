"""Sequence packing by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two: as many
full sequences as fit, then the binary digits of what is left, longest first.
Every piece is a sequence of its own, so no sequence crosses documents and none
needs padding; training draws each batch from one length.
"""

from __future__ import annotations

import json
import os
import re
import struct

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelwise.llm.common import table

#: How byte-level BPE vocabularies of this kind cut a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Such a cut lies before every space that a word follows.
SPACE = re.compile(r" (?=\S)")
#: Rows of output handed to Spark at once, in tokens.
FLUSH = 1 << 22


def _pack(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for:
    printable ones stand for themselves, the others follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Known(dict):
    """Ids of words that follow a space, encoded when first asked for."""

    def __init__(self, encode, most: int):
        self.encode, self.most = encode, most

    def __missing__(self, word: str) -> bytes:
        ids = _pack(self.encode(" " + word))
        if len(word) <= 64:
            if len(self) >= self.most:
                self.clear()
            self[word] = ids
        return ids


class Encoder:
    """Token ids of whole texts as little-endian 32-bit integers.

    Gives the ids of the tokenizer file at ``path``, several times faster than
    encoding texts whole: merges are looked up by rank, and up to ``remember``
    words are encoded only once.  The vocabulary must number its tokens in the
    order of its merges.
    """

    def __init__(self, path: str, remember: int = 300_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        model, value = json.loads(self.tokenizer.to_str())["model"], _byte_values()
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path} does not number its tokens in the order of its merges")
        ranks = {bytes(map(value.__getitem__, t)): i for t, i in model["vocab"].items() if t not in self.added}
        self.tokens = {i: t for t, i in ranks.items()}
        self.encode = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known = _Known(self.encode, remember)

    def __call__(self, text: str) -> bytes:
        if any(t in text for t in self.added):
            return _pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *words = SPACE.split(text)
        return _pack(self.encode(first)) + b"".join(map(self.known.__getitem__, words))


def pieces(length: int, longest: int) -> list[int]:
    """Power-of-two lengths that add up to ``length``, none above ``longest``."""
    full, rest = divmod(length, longest)
    return [longest] * full + [1 << b for b in range(longest.bit_length() - 2, -1, -1) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut documents into sequences whose lengths are powers of two.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read; ``longest`` is a power of two.  Each document's ids end with
    ``end_id``.  Returns a row per piece: the id, ``start`` (ids before it),
    ``length``, ``tokens`` (little-endian 32-bit), ``doc_tokens``,
    ``sequence_id`` (unique) and ``offset`` (always 0: a piece is a sequence).
    Null and empty texts give one piece holding ``end_id``; repeated rows are
    packed as often as given; other columns are ignored.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    kind = docs.schema[id_col].dataType
    names = ["_id", "start", "length", "tokens", "doc_tokens"]

    def cut(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = Encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            ids, rows, held = batch.column(0), [], 0
            types = [ids.type, pa.int64(), pa.int64(), pa.binary(), pa.int64()]
            build = lambda rows: pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            for key, text in zip(ids.to_pylist(), batch.column(1)):
                tokens = encode(text.as_py() or "") + end
                total, start = len(tokens) // 4, 0
                for n in pieces(total, longest):
                    rows.append((key, start, n, tokens[4 * start:4 * (start + n)], total))
                    start += n
                held += total
                if held > FLUSH:
                    yield build(rows)
                    rows, held = [], 0
            if rows:
                yield build(rows)

    schema = f"_id {kind.simpleString()}, start long, length long, tokens binary, doc_tokens long"
    cuts = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(cut, schema)
    return cuts.select(
        F.col("_id").alias(id_col), "start", "length", "tokens", "doc_tokens",
        F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("long").alias("offset"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """All documents as sequences of at most 2,048 tokens, with each piece's
    checksum.  ``tokenizer`` defaults to the 50k byte-level vocabulary in the
    folder that TOKENIZER_DIR names."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
