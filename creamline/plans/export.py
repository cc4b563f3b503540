"""Dashboard documents: every result set of the dashboard, narrowed to what a user may see.

Users with the same scope see the same data, so a document is built once for each
scope, all scopes together, and users refer to it. It consists of pages, each with a
bounded number of rows of one result set as JSON: a document of the whole network may
list every farmer, which no single task should have to hold.

=====================  =======================================================
``dashboard_pages``    ``scope_id``, ``result_set``, ``page``, ``content`` (JSON rows)
``user_documents``     a user's scope, its ``scope_id`` and the rows in each result set
=====================  =======================================================
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creamline.operators import cohorts as C
from creamline.operators import insights as I
from creamline.operators import serving as SV
from creamline.operators import snapshot as SN
from creamline.operators.scope import rows_in_scopes

#: Rows on a page of a document, about.
PAGE_ROWS = 5000

RESULT_SETS = ["hpc_list", "monthly_hpc", "daily", "quality_incidents", "farmer_health", "farmer_rfm", "zone_summary",
               "region_summary", "filters", "snapshot", "insights"]


def with_scope_id(scopes: DataFrame) -> DataFrame:
    """Name each scope by the levels it sets, so equal scopes have equal names."""
    return scopes.withColumn("scope_id", F.to_json(F.struct("scope_zone", "scope_region", "scope_plant")))


def scoped_sets(p, scopes: DataFrame, as_of: dt.date) -> dict[str, DataFrame]:
    """Rows of each result set with the ``scope_id`` of every scope that holds them (``p`` is a prepared run)."""
    snap, daily, mf = p.snapshot(as_of), p.table("daily_centre"), p.table("monthly_farmer")
    rfm = p.wh.stage(p.rfm(as_of), "rfm")
    centres = p.wh.stage(p.centre_list(as_of), "centre-list")
    months = p.wh.stage(SV.monthly_centre_view(p.table("monthly_centre"), snap), "monthly-view")
    whole = {
        "hpc_list": centres,
        "monthly_hpc": months,
        "daily": SV.network_trend(daily, as_of, 90),
        "quality_incidents": SV.incident_summary(p.table("quality_incidents"), snap),
        "farmer_health": C.farmer_health_view(C.farmer_health(mf, as_of), snap),
        "farmer_rfm": C.rfm_view(rfm, snap),
        "zone_summary": SN.zone_summary(daily, as_of),
        "region_summary": SN.region_summary(daily, as_of),
    }
    sets = {name: rows_in_scopes(rows, scopes, "scope_id") for name, rows in whole.items()}
    as_users = scopes.select(F.col("scope_id").alias("user_id"), F.lit(None).cast("string").alias("role"),
                             "scope_zone", "scope_region", "scope_plant")
    return sets | {
        "filters": SV.filter_options(rows_in_scopes(snap, scopes, "scope_id"), per=("scope_id",)),
        "snapshot": SV.user_kpis(as_users, centres, months).withColumnRenamed("user_id", "scope_id").drop("role"),
        "insights": I.insights_by_scope(I.insights(snap, rfm, p.table("monthly_centre")), scopes, "scope_id"),
    }


def write_documents(p, scopes: DataFrame, as_of: dt.date) -> DataFrame:
    """Write the pages of every scope's document; return ``scope_id``, ``result_set`` and ``rows``, 0 included."""
    scopes = p.wh.stage(scopes, "scopes")
    # each set is a job of its own: a plan of all eleven takes much of the driver's memory
    rows = reduce(DataFrame.unionByName, [
        p.wh.stage(df.select("scope_id", F.lit(name).alias("result_set"),
                             F.to_json(F.struct(*[c for c in df.columns if c != "scope_id"])).alias("row")), f"scoped-{name}")
        for name, df in scoped_sets(p, scopes, as_of).items()])
    counts = p.wh.stage(rows.groupBy("scope_id", "result_set").agg(F.count(F.lit(1)).alias("rows")), "scoped-counts")
    page = F.pmod(F.xxhash64("row"), F.expr(f"1 + rows div {PAGE_ROWS}"))
    pages = (rows.join(counts, ["scope_id", "result_set"]).groupBy("scope_id", "result_set", page.alias("page"))
             .agg(F.collect_list("row").alias("content")))
    p.wh.overwrite(pages, "dashboard_pages")
    every = scopes.select("scope_id", F.explode(F.array(*map(F.lit, RESULT_SETS))).alias("result_set"))
    return every.join(counts, ["scope_id", "result_set"], "left").select(
        "scope_id", "result_set", F.coalesce("rows", F.lit(0)).alias("rows"))


def user_documents(users: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per user: their scope, the name of its document, and the rows in each result set."""
    sets = counts.groupBy("scope_id").agg(F.map_from_entries(F.collect_list(F.struct("result_set", "rows"))).alias("result_sets"))
    return users.join(sets, "scope_id")
