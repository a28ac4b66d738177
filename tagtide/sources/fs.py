"""Directory operations through Hadoop's FileSystem API.

They work on any file system Spark can write to (local, HDFS, object
stores), so jobs can name directories, refuse to overwrite them and publish a
staged directory by renaming it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of ``path`` (scheme and authority added)."""
    fs, hpath = _path(spark, path)
    return fs.makeQualified(hpath).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _path(spark, path)
    fs.mkdirs(hpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``; fails if the move is refused."""
    fs, src = _path(spark, source)
    _, dst = _path(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


def write_once(frame: DataFrame, root: str, target: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``frame`` as Parquet to ``target``, whole or not at all; an existing ``target`` is kept.

    The files are written below ``root`` and renamed into place once, so a
    retried batch publishes nothing twice and no reader sees a part of it.
    """
    spark = frame.sparkSession
    if exists(spark, target):
        return
    staging = f"{root}/_staging/{uuid.uuid4().hex}"
    frame.write.partitionBy(*partition_by).parquet(staging)
    mkdirs(spark, target.rsplit("/", 1)[0])
    rename(spark, staging, target)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``."""
    fs, hpath = _path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a directory that the calling job created earlier in the same run."""
    fs, hpath = _path(spark, path)
    fs.delete(hpath, True)


def is_inside(spark: SparkSession, path: str, root: str) -> bool:
    """True when ``path`` equals ``root`` or lies below it."""
    p, r = qualified(spark, path), qualified(spark, root)
    return p == r or p.startswith(r + "/")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (overwriting it), e.g. a job's state record."""
    fs, hpath = _path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file written by ``write_text``."""
    fs, hpath = _path(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
