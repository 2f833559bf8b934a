"""File formats Spark has no reader or writer for: zipped CSV and Arrow IPC
(Feather).

The work is spread the Spark way: one row per file (or per record batch) is
turned into data inside tasks with ``mapInArrow`` / ``mapInPandas``, and
writers produce one file per task.  Files are opened through
``pyarrow.fs`` so the same code reads local, HDFS or object-store paths.
Only small metadata (file lists, batch counts, checksums) reaches the driver.
"""

from __future__ import annotations

import json
import uuid
import zipfile
import zlib

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.ipc as ipc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MANIFEST = "_MANIFEST.json"


def _fs(path: str):
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Paths of the files under ``path`` matching ``pattern`` (contents are not read)."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true").load(path).select("path")
    )


# ------------------------------------------------------------- zipped CSV


def read_zip_csv(spark: SparkSession, path: str, schema: T.StructType,
                 pattern: str = "*.zip") -> DataFrame:
    """Read zip files holding one headed CSV member each, one task per file.

    Members are decompressed as a stream and parsed in chunks, so a file
    never has to fit in memory.  Columns are parsed with the declared types.
    """
    files = list_files(spark, path, pattern)
    files = files.repartition(files.rdd.getNumPartitions() or 1, "path")
    dtypes = {f.name: ("string" if isinstance(f.dataType, T.StringType) else None) for f in schema}
    names = [f.name for f in schema]

    def read(batches):
        for pdf in batches:
            for p in pdf["path"]:
                fs, local = _fs(p)
                with fs.open_input_file(local) as raw, zipfile.ZipFile(raw) as zf:
                    for member in zf.namelist():
                        with zf.open(member) as fh:
                            for chunk in pd.read_csv(
                                fh, chunksize=200_000, keep_default_na=False, na_values=[""],
                                dtype={k: v for k, v in dtypes.items() if v}, float_precision="round_trip",
                            ):
                                yield chunk[names]

    return files.mapInPandas(read, schema)


def _crc32_combine(crc1: int, crc2: int, len2: int) -> int:
    """CRC-32 of two concatenated byte strings from their CRCs (zlib's method)."""
    if len2 == 0:
        return crc1

    def times(mat, vec):
        s = 0
        i = 0
        while vec:
            if vec & 1:
                s ^= mat[i]
            vec >>= 1
            i += 1
        return s

    def square(mat):
        return [times(mat, mat[n]) for n in range(32)]

    odd = [0xEDB88320] + [1 << n for n in range(31)]
    even = square(odd)
    odd = square(even)
    while True:
        even = square(odd)
        if len2 & 1:
            crc1 = times(even, crc1)
        len2 >>= 1
        if not len2:
            break
        odd = square(even)
        if len2 & 1:
            crc1 = times(odd, crc1)
        len2 >>= 1
        if not len2:
            break
    return crc1 ^ crc2


def write_zip_csv(df: DataFrame, out_file: str, member: str, parts_dir: str) -> str:
    """Write ``df`` as one zip file holding one headed CSV member.

    Each task compresses its partition into a raw-deflate part (flushed to a
    byte boundary) under ``parts_dir`` and reports its checksum and sizes;
    the parts are then joined into the zip entry by one task that copies the
    compressed bytes in sequence, so compression runs in parallel and no data
    passes through the driver.
    """
    columns = df.columns
    meta_schema = "path string, crc long, raw long, comp long"
    header = (",".join(columns) + "\n").encode()

    def compress(batches):
        fs, root = _fs(parts_dir)
        fs.create_dir(root, recursive=True)
        name = f"{root}/part-{uuid.uuid4().hex}.deflate"
        comp = zlib.compressobj(9, zlib.DEFLATED, -15)
        crc, raw, written = 0, 0, 0
        with fs.open_output_stream(name) as out:
            for pdf in batches:
                text = pdf.to_csv(header=False, index=False, float_format=None).encode()
                crc = zlib.crc32(text, crc)
                raw += len(text)
                block = comp.compress(text)
                out.write(block)
                written += len(block)
            tail = comp.flush(zlib.Z_SYNC_FLUSH)
            out.write(tail)
            written += len(tail)
        yield pd.DataFrame({"path": [name], "crc": [crc], "raw": [raw], "comp": [written]})

    parts = df.mapInPandas(compress, meta_schema).collect()
    # Header first, then the parts; the driver only combines the small checksums.
    hcomp = zlib.compressobj(9, zlib.DEFLATED, -15)
    head_block = hcomp.compress(header) + hcomp.flush(zlib.Z_SYNC_FLUSH)
    crc, raw = zlib.crc32(header), len(header)
    for p in parts:
        crc = _crc32_combine(crc, p["crc"], p["raw"])
        raw += p["raw"]
    final_block = b"\x03\x00"  # an empty final deflate block
    comp_total = len(head_block) + sum(p["comp"] for p in parts) + len(final_block)
    paths = [p["path"] for p in parts]
    spark = df.sparkSession

    def assemble(_):
        import struct

        fs, target = _fs(out_file)
        fs.create_dir(target.rsplit("/", 1)[0], recursive=True)
        pfs, _unused = _fs(parts_dir)
        name = member.encode()
        zip64 = raw >= 0xFFFFFFFF or comp_total >= 0xFFFFFFFF
        extra = struct.pack("<HHQQ", 1, 16, raw, comp_total) if zip64 else b""
        size32 = 0xFFFFFFFF if zip64 else comp_total
        raw32 = 0xFFFFFFFF if zip64 else raw
        version = 45 if zip64 else 20
        local = struct.pack("<IHHHHHIIIHH", 0x04034B50, version, 0, 8, 0, 0x21,
                            crc, size32, raw32, len(name), len(extra)) + name + extra
        with fs.open_output_stream(target) as out:
            out.write(local)
            out.write(head_block)
            for p in paths:
                with pfs.open_input_stream(_fs(p)[1]) as src:
                    while True:
                        buf = src.read(8 << 20)
                        if not buf:
                            break
                        out.write(buf)
            out.write(final_block)
            cd_offset = len(local) + comp_total
            cextra = struct.pack("<HHQQQ", 1, 24, raw, comp_total, 0) if zip64 else b""
            central = struct.pack("<IHHHHHHIIIHHHHHII", 0x02014B50, version, version, 0, 8, 0, 0x21,
                                  crc, size32, raw32, len(name), len(cextra), 0, 0, 0, 0,
                                  0xFFFFFFFF if zip64 else 0) + name + cextra
            out.write(central)
            if zip64:
                z64_off = cd_offset + len(central)
                out.write(struct.pack("<IQHHIIQQQQ", 0x06064B50, 44, 45, 45, 0, 0, 1, 1,
                                      len(central), cd_offset))
                out.write(struct.pack("<IIQI", 0x07064B50, 0, z64_off, 1))
                out.write(struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, 0xFFFF, 0xFFFF,
                                      0xFFFFFFFF, 0xFFFFFFFF, 0))
            else:
                out.write(struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, 1, 1, len(central),
                                      cd_offset, 0))
        yield pd.DataFrame({"path": [out_file]})

    spark.range(1).coalesce(1).mapInPandas(assemble, "path string").collect()
    return out_file


# ---------------------------------------------------------------- Feather


def feather_batches(spark: SparkSession, path: str, pattern: str = "*.feather") -> DataFrame:
    """One row per (file, record batch) of the Arrow IPC files under ``path``
    (the files its manifest lists, when it has one).

    Only file footers are read here; a file of any size is split into its
    record batches, so no task has to hold a whole file.
    """
    listed = manifest_files(path)
    if listed is not None:
        files = spark.createDataFrame([(p,) for p in listed], "path string")
    else:
        files = list_files(spark, path, pattern)
    files = files.repartition(max(spark.sparkContext.defaultParallelism, 1), "path")

    def batches(pdf_iter):
        for pdf in pdf_iter:
            for p in pdf["path"]:
                fs, local = _fs(p)
                with fs.open_input_file(local) as fh:
                    n = ipc.open_file(fh).num_record_batches
                if n:  # a task without rows leaves a file without batches
                    yield pd.DataFrame({"path": [p] * n, "batch": list(range(n))})

    return files.mapInPandas(batches, "path string, batch int")


def read_feather(spark: SparkSession, path: str, schema: T.StructType,
                 pattern: str = "*.feather") -> DataFrame:
    """Read Arrow IPC (Feather v2) files as one table with the declared schema;
    only the schema's columns are read from each record batch."""
    parts = feather_batches(spark, path, pattern)
    parts = parts.repartition(max(spark.sparkContext.defaultParallelism, 1), "path", "batch")
    names = [f.name for f in schema]
    target = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema])

    def read(batch_iter):
        for b in batch_iter:
            for p, i in zip(b.column("path").to_pylist(), b.column("batch").to_pylist()):
                fs, local = _fs(p)
                with fs.open_input_file(local) as fh:
                    rb = ipc.open_file(fh).get_batch(i)
                    cols = [rb.column(rb.schema.get_field_index(n)).cast(target.field(n).type) for n in names]
                    yield pa.RecordBatch.from_arrays(cols, schema=target)

    return parts.mapInArrow(read, schema)


def _arrow_type(t: T.DataType):
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.ByteType):
        return pa.int8()
    if isinstance(t, T.FloatType):
        return pa.float32()
    if isinstance(t, T.BooleanType):
        return pa.bool_()
    return pa.float64()


def write_feather(df: DataFrame, out_dir: str) -> list:
    """Write ``df`` as Feather files, one per task, under ``out_dir``.

    File names are unique per task attempt, and ``_MANIFEST.json`` lists the
    files of this export; a later export of the same name replaces the
    manifest, so readers of the manifest see exactly one export.
    """
    schema = df.schema

    def write(batch_iter):
        fs, root = _fs(out_dir)
        fs.create_dir(root, recursive=True)
        name = f"{root}/part-{uuid.uuid4().hex}.feather"
        writer = None
        sink = fs.open_output_stream(name)
        try:
            for b in batch_iter:
                if writer is None:
                    writer = ipc.new_file(sink, b.schema, options=ipc.IpcWriteOptions(compression="zstd"))
                writer.write_batch(b)
            if writer is None:
                writer = ipc.new_file(sink, pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema]))
        finally:
            if writer is not None:
                writer.close()
            sink.close()
        yield pa.RecordBatch.from_pydict({"path": [name]})

    files = [r["path"] for r in df.mapInArrow(write, "path string").collect()]
    fs, root = _fs(out_dir)
    with fs.open_output_stream(f"{root}/{MANIFEST}") as out:
        out.write(json.dumps({"files": files}).encode())
    return files


def manifest_files(out_dir: str):
    """Files listed by an export's manifest, or None without one."""
    fs, root = _fs(out_dir)
    if fs.get_file_info(f"{root}/{MANIFEST}").type == pafs.FileType.NotFound:
        return None
    with fs.open_input_stream(f"{root}/{MANIFEST}") as fh:
        return json.loads(fh.read().decode())["files"]
