"""Exact numbers of different farmers over any span of days and in any scope, without the deliveries.

Distinct counts can't be added up over days or centres. So the days on which a farmer
came to a centre are kept as bits of a month, one small row for a month of deliveries.
Such rows are merged with OR, in any order, and answer every range and scope exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creamline.functions.codes import is_real_farmer
from creamline.functions.dates import within_months
from creamline.operators.summaries import with_month
from creamline.sources.store import Warehouse

PLACE = ["zone", "region", "plant_code", "hpc_plant_key"]
KEYS = ["yr", "mth", "farmer_code", *PLACE]
TABLE = "farmer_days"


def farmer_days(rows: DataFrame) -> DataFrame:
    """Days of the month (bit 0 is the first) on which each real farmer delivered, per month and place."""
    real = with_month(rows.filter(F.col("farmer_code").isNotNull() & is_real_farmer()))
    return real.groupBy(*KEYS).agg(F.bit_or(F.expr("shiftleft(1, dayofmonth(proc_date) - 1)")).alias("days"))


def add_days(wh: Warehouse, rows: DataFrame) -> None:
    """Add conformed rows of new days to the stored table; of the others only those of the same months are read."""
    new = wh.stage(farmer_days(rows), "new-farmer-days")
    if wh.exists(TABLE):
        months = F.broadcast(new.select("yr", "mth").distinct())  # bounded by the calendar
        new = new.unionByName(wh.read(TABLE).join(months, ["yr", "mth"], "left_semi").select(new.columns))
    wh.replace_partitions(new.groupBy(*KEYS).agg(F.bit_or("days").alias("days")), TABLE)


def farmers_between(days: DataFrame, first: dt.date, last: dt.date, by: list[str] | None = None) -> DataFrame:
    """Different farmers from ``first`` to ``last``, per values of the place columns in ``by`` or in all."""
    month = F.make_date("yr", "mth", F.lit(1))
    low = F.greatest(F.date_diff(F.lit(first), month), F.lit(0))
    high = F.least(F.date_diff(F.lit(last), month), F.lit(30))
    inside = F.call_function("shiftleft", F.lit(2).cast("long"), high) - F.call_function("shiftleft", F.lit(1).cast("long"), low)
    some = within_months(days, first, last).filter(F.col("days").bitwiseAND(inside) != 0)
    return some.groupBy(*by or []).agg(F.count_distinct("farmer_code").alias("farmers"))


def farmers_by_span(days: DataFrame, months: list[int]) -> DataFrame:
    """Different farmers of every scope in each span of ``months`` (yyyymm): company, zones, regions, plants, centres.

    In any span a farmer counts through the first active month in it. A month is that for
    all spans that begin after the farmer's active month before. So each scope needs only
    the number of farmers per pair of successive active months, and these can be added up.
    """
    scope = lambda kind, value: F.struct(F.lit(kind).alias("scope_type"), value.alias("scope_value"))
    scopes = F.array(scope("company", F.lit("")), *map(scope, ["zone", "region", "plant", "centre"], map(F.col, PLACE)))
    ym = (F.col("yr") * 100 + F.col("mth")).alias("ym")
    active = (days.select("farmer_code", ym, F.explode(scopes).alias("s"))
              .filter("s.scope_type = 'company' or s.scope_value != ''").select("s.*", "farmer_code", "ym").distinct())
    farmer = Window.partitionBy("scope_type", "scope_value", "farmer_code").orderBy("ym")
    steps = (active.withColumn("before", F.coalesce(F.lag("ym").over(farmer), F.lit(0)))
             .groupBy("scope_type", "scope_value", "before", "ym").agg(F.count(F.lit(1)).alias("n")))
    calendar = F.array(*map(F.lit, months))
    starts = F.filter(calendar, lambda m: (m > F.col("before")) & (m <= F.col("ym")))
    return (steps.withColumn("first_ym", F.explode(starts))
            .withColumn("last_ym", F.explode(F.filter(calendar, lambda m: m >= F.col("ym"))))
            .groupBy("scope_type", "scope_value", "first_ym", "last_ym").agg(F.sum("n").alias("farmers")))
