"""Runs of days on which a centre collected nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def collection_outages(rows: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per centre and unbroken run of days without deliveries, up to ``as_of``.

    Runs are the gaps between a centre's successive collection days, so no calendar is
    laid out per centre. Days on which the whole network has no rows are the load's fault
    and not the centre's. Each day with rows anywhere has a number; the numbers at both
    ends of a run tell how many of its days the rest of the network was collecting.
    """
    days = (rows.filter(F.col("hpc_plant_key").isNotNull() & (F.col("proc_date") <= F.lit(as_of)))
            .select("hpc_plant_key", "proc_date").distinct())
    loaded = days.select("proc_date").distinct().withColumn("nth", F.row_number().over(Window.orderBy("proc_date")))
    total = loaded.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    centre = Window.partitionBy("hpc_plant_key").orderBy("proc_date")
    following = lambda c, last: F.coalesce(F.lead(c).over(centre), F.lit(last))
    runs = days.join(F.broadcast(loaded), "proc_date").select(  # one row per day of the calendar
        "hpc_plant_key", F.date_add("proc_date", 1).alias("first_day"),
        F.date_sub(following("proc_date", as_of + dt.timedelta(days=1)), 1).alias("last_day"),
        F.lead("proc_date").over(centre).isNull().cast("int").alias("ongoing"),
        (following("nth", total + 1) - F.col("nth") - 1).alias("collecting"))
    length = (F.date_diff("last_day", "first_day") + 1).cast("long")
    return runs.withColumn("days", length).filter("days > 0").select(
        "hpc_plant_key", "first_day", "last_day", "days", "ongoing", (F.col("days") - F.col("collecting")).alias("load_gap_days"))
