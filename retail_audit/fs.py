"""Minimal file-system queries through Hadoop's FileSystem, for any storage scheme."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of `path` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def has_parquet(spark: SparkSession, path: str) -> bool:
    """Whether `path` holds at least one committed Parquet file (recursively).

    Files under hidden folders, such as those of a write that was interrupted, do not count.
    """
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    root = fs.getFileStatus(p).getPath().toUri().getPath()
    files = fs.listFiles(p, True)
    while files.hasNext():
        inner = files.next().getPath().toUri().getPath()[len(root) :].strip("/")
        if inner.endswith(".parquet") and not any(part.startswith(("_", ".")) and "=" not in part for part in inner.split("/")):
            return True
    return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the write of the table at `path` has ended well."""
    return exists(spark, f"{path}/_SUCCESS")


def signature(spark: SparkSession, paths: list[str]) -> tuple:
    """(path, length, modification time) of every file under `paths`; changes when the data does."""
    out = []
    for path in paths:
        fs, p = _fs_and_path(spark, path)
        if not fs.exists(p):
            out.append((path, None, None))
            continue
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))
