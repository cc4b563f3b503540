"""Scope parameters, schema alignment and month reads."""

import datetime as dt

from pyspark.sql import types as T
from creamline.plans.loading import latest_date, read_month
from creamline.sources.store import align_schema


def test_align_schema_adds_missing_columns(spark):
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("milk_type", T.StringType())])
    df = align_schema(spark.createDataFrame([(1,)], "a int"), schema)
    assert df.schema == schema and df.first()["milk_type"] is None


def test_month_reads_and_latest_day(spark):
    raw = spark.createDataFrame([(dt.date(2025, 5, 31),), (dt.date(2025, 6, 1),), (dt.date(2025, 6, 30),)],
                                "proc_date date")
    assert read_month(raw, 2025, 6).count() == 2
    assert latest_date(raw) == dt.date(2025, 6, 30)
    assert latest_date(raw.limit(0)) is None
