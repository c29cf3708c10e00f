"""Atomically replaced Parquet tables.

A table lives in a root folder. Each write goes to a new data folder; the
write becomes visible only when a numbered commit file naming that folder
appears in ``_commits``. That file is written under another name and then
renamed, which never replaces an existing file, so readers see the old table
or the new one, never a half-written commit, and of two writers that started
from the same version one gets a ``Conflict``. Earlier data folders are left in
place for readers that still use them.

All file-system calls go through Hadoop's ``FileSystem`` API, so the same
code works for local, HDFS and other Hadoop-supported paths.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

COMMITS = "_commits"


class Conflict(RuntimeError):
    """Another writer has committed since this one read the table."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def current_version(spark: SparkSession, root: str) -> tuple[int, str | None]:
    """Latest committed version number and its data folder (0, None if none)."""
    fs, _ = _fs(spark, root)
    jvm = spark.sparkContext._jvm
    commits = jvm.org.apache.hadoop.fs.Path(f"{root}/{COMMITS}")
    if not fs.exists(commits):
        return 0, None
    best = 0
    for status in fs.listStatus(commits):
        name = status.getPath().getName()
        if name.isdigit():
            best = max(best, int(name))
    if best == 0:
        return 0, None
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{root}/{COMMITS}/{best:08d}"))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        folder = reader.readLine()
    finally:
        stream.close()
    return best, folder


def exists(spark: SparkSession, root: str) -> bool:
    """True when the table has at least one committed version."""
    return current_version(spark, root)[0] > 0


def read(spark: SparkSession, root: str) -> DataFrame:
    """The current version of the table."""
    version, folder = current_version(spark, root)
    if version == 0:
        raise FileNotFoundError(f"no committed table at {root}")
    return spark.read.parquet(f"{root}/{folder}")


def _publish(spark: SparkSession, root: str, version: int, text: str) -> int:
    fs, _ = _fs(spark, root)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = fs.makeQualified(hadoop.Path(f"{root}/{COMMITS}/{version:08d}"))
    draft = fs.makeQualified(hadoop.Path(f"{root}/{COMMITS}/draft-{uuid.uuid4().hex}"))
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    kind = getattr(hadoop, "Options$Rename")
    never_replace = spark.sparkContext._gateway.new_array(kind, 1)
    never_replace[0] = kind.NONE
    try:
        hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()).rename(draft, target, never_replace)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if fs.exists(target):
            raise Conflict(f"version {version} of {root} exists already") from error
        raise
    return version


def commit(spark: SparkSession, df: DataFrame, root: str, read_version: int | None = None) -> int:
    """Write ``df`` as the next version of the table and return its number.

    ``read_version`` is the version that ``df`` was made from, by default the
    current one. When the table has moved on since, nothing changes and
    ``Conflict`` is raised.
    """
    version = current_version(spark, root)[0] if read_version is None else read_version
    folder = f"data-{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{folder}")
    return _publish(spark, root, version + 1, folder)
