"""Small files and folder checks on whatever store Spark reads: local disk, HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, and the path as it takes it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _located(spark, path)
    return files.exists(place)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Sorted names of the files and folders in ``folder``; none if it doesn't exist."""
    files, place = _located(spark, folder)
    return sorted(entry.getPath().getName() for entry in files.listStatus(place)) if files.exists(place) else []


def version_of(spark: SparkSession, path: str) -> str:
    """Text that changes when files are added to, removed from or rewritten at ``path``; the files aren't read."""
    files, place = _located(spark, path)
    held, status = files.getContentSummary(place), files.getFileStatus(place)
    return f"{files.makeQualified(place)} {held.getLength()} {held.getFileCount()} {status.getModificationTime()}"


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small text file."""
    return spark.read.text(path, wholetext=True).first()[0]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step: readers see the older file or the whole new one.

    The text goes to a hidden file beside it, which then takes its name.
    """
    files, place = _located(spark, path)
    fs = spark._jvm.org.apache.hadoop.fs
    draft = fs.Path(place.getParent(), f".{place.getName()}.{uuid.uuid4().hex}")
    out = files.create(draft, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    replace = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    replace[0] = fs.Options.Rename.OVERWRITE
    context = fs.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(draft), files.makeQualified(place), replace)
