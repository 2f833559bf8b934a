"""WARC archives compressed record by record with a shared Zstandard dictionary.

Each archive opens with a skippable frame that holds a dictionary trained on its
own records; every record is a frame of its own, so records can be read singly
and small pages still compress well.  Payloads seen before are written as
revisit records that point to the response holding them.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
import uuid

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwise.llm.common import attach, table, written
from panelwise.session import work_dir
from panelwise.sources.files import _fs

#: Skippable frame that carries the dictionary of a .warc.zst file.
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, id_col: str = "page_id", payload_col: str = "html",
                  least: int = 100) -> DataFrame:
    """Add ``payload`` (UTF-8; null is empty), ``payload_digest`` (SHA-256) and
    ``refers_to``: for payloads of at least ``least`` bytes, the smallest id
    with the same payload, null on the row with that id."""
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    pages = pages.withColumn("payload", payload).withColumn("payload_digest", F.sha2("payload", 256))
    groups = written(
        pages.where(F.octet_length("payload") >= least).groupBy("payload_digest")
        .agg(F.count(F.lit(1)).alias("_copies"), F.min(id_col).alias("_first")).where("_copies > 1"),
        "payloads")
    return attach(pages, groups, ["payload_digest"], "_copies", [id_col]).withColumn(
        "refers_to", F.when(F.col("_first") != F.col(id_col), F.col("_first"))).drop("_first", "_copies")


def _record(page, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header and drops the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    target = re.sub(r"[\x00-\x20\x7f<>]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page}")
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def train(samples: list[bytes], size: int) -> bytes:
    """A dictionary of about ``size`` bytes; where the samples are too few to
    train on, their own last bytes serve as one."""
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   date: str = "1970-01-01T00:00:00Z", archive_bytes: int = 256 << 20,
                   sample_bytes: int = 2 << 20, dictionary_bytes: int = 64 << 10) -> DataFrame:
    """Write rows of :func:`with_revisits` as ``.warc.zst`` files in ``folder``.

    A task starts a new archive after ``archive_bytes``; each dictionary is
    trained on the archive's first ``sample_bytes`` of records, cut to 16 KiB
    each.  Returns the written list of archives (``path``, ``records``):
    archives of attempts that were lost are not on it.  ``folder`` must be
    shared by all executors.
    """

    def write(batches):
        fs, root = _fs(folder)
        fs.create_dir(root, recursive=True)
        records = (
            _record(*row, date)
            for batch in batches
            for row in zip(*(batch.column(i).to_pylist() for i in range(5)))
        )
        record = next(records, None)
        while record is not None:
            first, held = [], 0
            while record is not None and held < sample_bytes:
                first.append(record)
                held += len(record)
                record = next(records, None)
            dictionary = train([r[:16 << 10] for r in first], dictionary_bytes)
            pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            name, count = f"{uuid.uuid4().hex}.warc.zst", len(first)
            with fs.open_output_stream(f"{root}/{name}") as out:
                out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
                for r in first:
                    out.write(pack.compress(r))
                while record is not None and out.tell() < archive_bytes:
                    out.write(pack.compress(record))
                    count += 1
                    record = next(records, None)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    rows = pages.select(id_col, url_col, "payload", "payload_digest", "refers_to")
    return written(rows.mapInArrow(write, "path string, records long"), "archives")


def records(stream):
    """(header fields, block) of each record in a stream of WARC bytes."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        fields = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        yield fields, stream.read(int(fields["Content-Length"]))
        stream.read(4)


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Read the archives listed in ``path``, record by record.

    Returns ``record_id``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload, also for
    revisits) and, unless switched off, ``payload`` (null for revisits).  A
    response whose payload doesn't match its digest stops the job.
    """
    schema = ("record_id string, record_type string, target_uri string, refers_to string, "
              "payload_bytes long, payload_digest string, payload binary")
    strip = re.compile(r"^<|>$")

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                fs, local = _fs(path)
                with fs.open_input_stream(local) as raw:
                    magic, size = struct.unpack("<II", raw.read(8))
                    if magic != DICTIONARY_MAGIC:
                        raise ValueError(f"{path} does not start with a dictionary")
                    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw.read(size)))
                    stream = io.BufferedReader(unpack.stream_reader(raw, read_across_frames=True), 1 << 20)
                    rows, held = [], 0
                    for fields, block in records(stream):
                        head, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                        response = fields["WARC-Type"] == "response"
                        if response and hashlib.sha256(payload).hexdigest() != digest:
                            raise ValueError(f"{path}: damaged payload of {fields['WARC-Record-ID']}")
                        refers = fields.get("WARC-Refers-To")
                        rows.append((
                            strip.sub("", fields["WARC-Record-ID"]), fields["WARC-Type"], fields["WARC-Target-URI"],
                            refers and strip.sub("", refers), int(re.search(rb"Content-Length: (\d+)", head)[1]),
                            digest, payload if response and payloads else None))
                        held += len(payload)
                        if held > 16 << 20 or len(rows) >= 10_000:
                            yield _batch(rows)
                            rows, held = [], 0
                    if rows:
                        yield _batch(rows)

    # A task per archive: with a given number, Spark doesn't merge these tiny partitions.
    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, schema)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    text, names = pa.string(), ["record_id", "record_type", "target_uri", "refers_to", "payload_bytes",
                                "payload_digest", "payload"]
    types = [text, text, text, text, pa.int64(), text, pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and say what each record holds."""
    pages = with_revisits(table(spark, folder, "pages"))
    archives = write_archives(pages, work_dir(spark, "warc"))
    page = lambda c: F.expr(f"try_cast(substring_index({c}, ':', -1) AS bigint)")
    return read_archives(archives, payloads=False).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
