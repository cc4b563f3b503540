"""Readers for the source tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from creamline.sources.schemas import SOURCE_SCHEMAS


class SourceTables:
    """The parquet tables of one folder, each read with its fixed schema.

    ``root`` is any Hadoop-compatible folder (local, HDFS, object store);
    a table ``name`` lives at ``<root>/<name>.parquet`` (a file or a folder
    of part files).
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = SOURCE_SCHEMAS.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def has(self, name: str) -> bool:
        p = self.path(name)
        return not p.startswith("/") or os.path.exists(p)

    def deliveries(self) -> DataFrame:
        return self.read("deliveries")

    def contact_sheet(self) -> DataFrame:
        return self.read("contact_sheet")

    def contact_edits(self) -> DataFrame:
        return self.read("contact_edits")

    def staff(self) -> DataFrame:
        return self.read("staff")

    def targets(self) -> DataFrame:
        return self.read("targets")

    def target_edits(self) -> DataFrame:
        return self.read("target_edits")

    def landed_days(self) -> DataFrame:
        return self.read("landed_days")

    def run_log(self) -> DataFrame:
        return self.read("run_log")
