"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame

from shopflow.session import work_path

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_folders: dict[int, tuple[weakref.ref, str]] = {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back.

    Later steps start from these files, so they are neither recomputed nor
    lost with an executor, and each step reads only the columns it needs.
    The shuffle files of the write go at once instead of filling the disks.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, name)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    written = spark.read.schema(df.schema).parquet(path)
    _folders[id(written)] = (weakref.ref(written), path)
    return written


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``stored`` wrote in this run; nothing may read them later."""
    for table in tables:
        made, path = _folders.pop(id(table))
        if made() is not table:
            raise ValueError("not a table written by this process")
        folder = table.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(table.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)
