"""Allow and block lists for URLs, looked up in a sorted array of digests.

A rule is a host and a path.  All rules lie in one file: their texts, then their
64-bit xxhash digests in ascending order, then where each text ends.  Tasks map
the file into memory, so a list of many millions of rules costs them no more than
the pages of it that they touch.  Every rule that could fit a URL is looked up by
binary search, all URLs of a batch at once, and compared with the stored text, as
different texts can share a digest.
"""

from __future__ import annotations

import os
import re
import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import table
from panelwise.session import work_dir
from panelwise.sources.files import _fs

#: Host and path of a URL: what follows the first "://".
PARTS = re.compile(r"://([^/?#]*)([^?#]*)")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def digests(keys: list[str], digest=xxhash.xxh64_intdigest) -> np.ndarray:
    return np.array([digest(k.encode()) for k in keys], np.uint64).view(np.int64)


def write_index(rules: DataFrame, path: str, digest=xxhash.xxh64_intdigest) -> dict | None:
    """Write ``rules`` (host, path, verdict) as the file ``path`` and return what
    a search must know: the file, the longest host and the lengths of the paths.

    ``path`` must lie where the driver and all executors can read.  Verdicts are
    'allow' and 'block'; of rules equal in host and path, a blocking one counts.
    Rules without host or verdict are left out, and a null path fits every path.
    Without any rule there is no file, and None is returned.
    """
    lower = F.translate("host", string.ascii_uppercase, string.ascii_lowercase)
    known = rules.where("host != '' AND verdict IN ('allow', 'block')").groupBy(
        lower.alias("host"), F.coalesce("path", F.lit("")).alias("path")).agg(F.max("verdict").alias("verdict"))

    def add_digest(batches):
        for batch in batches:
            keys = [h + p for h, p in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(digests(keys, digest)), *batch.columns], ["digest", *batch.schema.names])

    def write(batches):
        fs, target = _fs(path)
        fs.create_dir(os.path.dirname(target), recursive=True)
        kept, ends, at, host, lengths = [np.zeros(0, np.int64)], [], 0, 0, set()
        with fs.open_output_stream(target) as out:
            for batch in batches:
                kept.append(batch.column(0).to_numpy())
                for h, p, verdict in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                    at += out.write(f"{verdict[0]}{h}{p}".encode())
                    ends.append(at)
                    host = max(host, len(h))
                    lengths.add(len(p))
            out.write(bytes(-at % 8))
            for part in (*kept, np.array([*ends, len(ends)], np.int64)):
                out.write(part.tobytes())
        yield pa.RecordBatch.from_pydict({"host": [host], "lengths": [sorted(lengths)]})

    # The file is one sorted run, so one task writes it, batch by batch.
    ordered = known.mapInArrow(add_digest, "digest long, host string, path string, verdict string").repartition(
        1).sortWithinPartitions("digest")
    found = ordered.mapInArrow(write, "host long, lengths array<long>").first()
    return {"path": path, **found.asDict()} if found else None


class Index:
    """A file of :func:`write_index`, mapped into memory."""

    def __init__(self, path: str):
        size = os.path.getsize(path) // 8
        count = int(np.memmap(path, np.int64, "r", 8 * (size - 1), (1,))[0])
        numbers = 8 * (size - 1 - 2 * count)
        self.digests = np.memmap(path, np.int64, "r", numbers, (count,)) if count else np.zeros(0, np.int64)
        self.ends = np.memmap(path, np.int64, "r", numbers + 8 * count, (count,)) if count else self.digests
        self.texts = np.memmap(path, np.uint8, "r")

    def find(self, keys: list[str], digest=xxhash.xxh64_intdigest) -> dict[int, str]:
        """Verdict of each key that is a rule, by its position in ``keys``."""
        wanted = digests(keys, digest)
        first, last = (np.searchsorted(self.digests, wanted, side) for side in ("left", "right"))
        found = {}
        for i in np.flatnonzero(first < last).tolist():
            for at in range(first[i], last[i]):
                text = bytes(self.texts[self.ends[at - 1] if at else 0:self.ends[at]]).decode()
                if text[1:] == keys[i]:
                    found[i] = {"a": "allow", "b": "block"}[text[0]]
        return found


def candidates(host: str, path: str, longest_host: int, lengths: list[int]) -> list[str]:
    """Every rule that would fit, longest first: the host and the domains above
    it, with the path's beginnings of the given lengths."""
    hosts, at = [], max(0, len(host) - longest_host)
    if at == 0 or host[at - 1] == ".":
        hosts.append(host[at:])
    while (at := host.find(".", at) + 1) > 0:
        hosts.append(host[at:])
    keys = {h + path[:n] for h in hosts if h for n in lengths if n <= len(path)}
    return sorted(keys, key=lambda k: (-len(k), k))


def judge(pages: DataFrame, index: dict | None, otherwise: str = "allow", id_col: str = "page_id", url_col: str = "url",
          digest=xxhash.xxh64_intdigest) -> DataFrame:
    """Allow or block each URL by the longest rule that fits it.

    A rule fits its host and all subdomains where the URL's path starts with the
    rule's; of equally long rules, the first in text order counts.  Returns the id, ``host`` (A-Z lower-cased), ``path``, ``rule`` (host
    and path, null if none fits) and ``verdict``: the rule's, or ``otherwise``.
    A URL that is null or lacks "://" has neither host nor path, so no rule fits.
    Repeated rows are judged as often as given; other columns are ignored.
    """
    name, longest, lengths = None, 0, []
    if index:
        pages.sparkSession.sparkContext.addFile(index["path"])
        name, longest, lengths = os.path.basename(index["path"]), index["host"], index["lengths"]

    def search(batches):
        rules = Index(SparkFiles.get(name)) if name else None
        for batch in batches:
            parts = [PARTS.search(url or "") for url in batch.column(1).to_pylist()]
            hosts = [p[1].translate(LOWER) if p else "" for p in parts]
            paths = [p[2] if p else "" for p in parts]
            keys, ends = [], []
            for host, path in zip(hosts, paths):
                keys += candidates(host, path, longest, lengths)
                ends.append(len(keys))
            found = rules.find(keys, digest) if rules else {}
            best: dict[int, int] = {}
            for row, at in zip(np.searchsorted(ends, list(found), "right").tolist(), found):
                best.setdefault(row, at)
            rows = range(len(hosts))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(hosts, pa.string()), pa.array(paths, pa.string()),
                pa.array([keys[best[r]] if r in best else None for r in rows], pa.string()),
                pa.array([found[best[r]] if r in best else otherwise for r in rows], pa.string()),
            ], ["_id", "host", "path", "rule", "verdict"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(F.col(id_col), F.col(url_col)).mapInArrow(
        search, f"_id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("_id", id_col)


#: Rules that the page report applies: host, path, verdict.
PAGE_RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"),
]


def judged_pages(spark: SparkSession, folder: str, rules: list[tuple[str, str, str]] = PAGE_RULES) -> DataFrame:
    """Every page's URL, judged by ``rules``."""
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    return judge(table(spark, folder, "pages"), write_index(listed, work_dir(spark, "url-rules")))


JUDGED_PAGES_SQL = r"""
WITH parts AS (
  SELECT page_id, coalesce(regexp_extract(url, '://([^/?#]*)', 1), '') AS raw,
         coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages),
urls AS (
  SELECT page_id, path,
         translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM parts),
rules(rule_host, rule_path, verdict) AS (
  VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow'))
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
       coalesce(arg_max(verdict, length(rule_host || rule_path)), 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
GROUP BY page_id, host, path
"""
