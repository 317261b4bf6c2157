"""File-system helpers that work on any Hadoop-compatible store (local, HDFS, S3A ...).

Only metadata goes through the driver here: listing, existence checks, small
marker files and renames. Row data is always read and written by Spark tasks.
"""

from __future__ import annotations

import os
import shutil
import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """Names of the direct children of a folder, with a flag telling folders apart."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted((s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p))


def is_empty_or_missing(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return True
    if not fs.getFileStatus(p).isDirectory():
        return False
    return len(fs.listStatus(p)) == 0


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a dataset folder was committed by a finished Spark write."""
    return exists(spark, f"{path.rstrip('/')}/{SUCCESS_MARKER}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small metadata file (overwriting)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst``, atomically replacing a file already there."""
    sc = spark.sparkContext
    jvm = sc._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    conf = sc._jsc.hadoopConfiguration()
    fs, _ = _fs(spark, dst)
    if d.getParent() is not None and not fs.exists(d.getParent()):
        fs.mkdirs(d.getParent())
    sums = [jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.crc") for p in (s, d)]
    if fs.getUri().getScheme() == "file" and fs.exists(sums[1]) and not fs.exists(sums[0]):
        # An empty checksum file is passed over; it takes the place of the one that belongs to the old content.
        open(sums[0].toUri().getPath(), "w").close()
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(d.toUri(), conf)
    opts = sc._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(s, d, opts)


def can_join_files(spark: SparkSession, path: str) -> bool:
    """Whether ``join_files`` works in this store; object stores can't join files."""
    fs, p = _fs(spark, path)
    return fs.getUri().getScheme() == "file" or bool(fs.hasPathCapability(p, "fs.capability.paths.concat"))


def join_files(spark: SparkSession, parts: list[str], dst: str) -> None:
    """Put files of one folder together, in their order, into the new file ``dst`` in it.

    Stores such as HDFS join files without copying them. On a local or mounted
    disk, which the executors share, each task copies one part to its place.
    """
    fs, d = _fs(spark, dst)
    paths = [_fs(spark, p)[1] for p in parts]
    sizes = [fs.getFileStatus(p).getLen() for p in paths]
    if fs.getUri().getScheme() != "file":
        first, *rest = [p for p, size in zip(paths, sizes) if size]
        if rest:
            others = spark.sparkContext._gateway.new_array(spark.sparkContext._jvm.org.apache.hadoop.fs.Path, len(rest))
            for i, p in enumerate(rest):
                others[i] = p
            fs.concat(first, others)
        fs.rename(first, d)
        return
    target = d.toUri().getPath()
    places = [(p.toUri().getPath(), sum(sizes[:i])) for i, p in enumerate(paths)]

    def copy(place: tuple[str, int]) -> None:
        part, start = place
        with open(part, "rb") as source, open(os.open(target, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as out:
            out.seek(start)
            shutil.copyfileobj(source, out, 1 << 20)

    spark.sparkContext.parallelize(places, len(places)).foreach(copy)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a path that this library created itself in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def work_dir(spark: SparkSession) -> str:
    """Shared scratch folder for staged tables.

    The session's checkpoint folder (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``), which on a cluster names shared
    storage. When the session has none, a ``_graphcrate_scratch`` folder under
    the session's warehouse directory (``spark.sql.warehouse.dir``) is used.
    """
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_graphcrate_scratch"
    return d.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared scratch folder."""
    return f"{work_dir(spark)}/graphcrate-{name}-{uuid.uuid4().hex[:12]}"
