"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from creamline.sources.store import shared_work_dir


_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    What follows reads files that every executor sees, so a lost executor
    costs its running tasks alone, and a frame used twice is computed once.
    """
    path = f"{shared_work_dir(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _paths[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete the files of a table that :func:`stored` made in this run, once nothing will read it again."""
    spark = table.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_paths.pop(table))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
