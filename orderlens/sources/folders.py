"""Publishing DataFrames as folders that are either complete or absent.

Rows are written to a fresh staging folder, and the finished folder is then
renamed into place through Hadoop's FileSystem, the same layer Spark writes
through. Several tables can be published together: one rename shows all of
them or none. A job that fails removes its own staging folder.

Published folders belong to one state of the input: ``input_state`` changes
whenever an input file is added, replaced or removed, and jobs put it into the
name of the folder they publish.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, folder: str) -> bool:
    fs, path = _fs(spark, folder)
    return bool(fs.exists(path))


def input_state(spark: SparkSession, folder: str, tables: Iterable[str]) -> str:
    """A short name for the present files of ``tables``: their paths, sizes and times."""
    seen = hashlib.sha1()
    for table in sorted(tables):
        fs, path = _fs(spark, f"{folder}/{table}.parquet")
        files, found = fs.listFiles(path, True), []
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
        seen.update("\n".join([table, *sorted(found)]).encode())
    return seen.hexdigest()[:16]


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of all files under ``path``, or of the file itself."""
    fs, stored = _fs(spark, path)
    return int(fs.getContentSummary(stored).getLength())


def publish(tables: Mapping[str, DataFrame], folder: str,
            write: Callable[[DataFrame, str], None] = lambda rows, path: rows.write.parquet(path),
            check: Callable[[str], None] = lambda staged: None) -> bool:
    """Write ``tables`` as sub-folders of ``folder``, all at once, unless it exists.

    ``write`` stores one table; ``check`` gets the folder that holds all of them
    before anyone else can see it, and publishes nothing if it raises. Returns
    True when it wrote. Only this function creates ``folder``, so an existing
    one is complete.
    """
    spark = next(iter(tables.values())).sparkSession
    if exists(spark, folder):
        return False
    staging = posixpath.join(posixpath.dirname(folder), "_staging", uuid.uuid4().hex)
    fs, source = _fs(spark, staging)
    try:
        for name, rows in tables.items():
            write(rows, posixpath.join(staging, name))
        check(staging)
        _, target = _fs(spark, folder)
        if not fs.rename(source, target):
            raise OSError(f"could not publish {staging} as {folder}")
    finally:
        fs.delete(source, True)  # gone already unless something failed
    return True
