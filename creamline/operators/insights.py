"""Rule-based alerts for the dashboard.

Six rules, each a small frame of the same shape, unioned:

==============  ========  ====================================================
category        priority  rule
==============  ========  ====================================================
Volume Risk     critical  centres with no collection this month that delivered
                          last month (the five largest by last month)
YoY Decline     critical  centres more than 30% below last year (all counted,
                          the three worst named)
Region Alert    warning   regions whose mean centre growth is below -5%
Farmer Risk     warning   more than 100 farmers with fewer than 10 delivery days
Quality Alert   warning   regions whose mean monthly fat is below 3.8%
Growth          positive  regions whose mean centre growth is above 25%
==============  ========  ====================================================

Region-level rows carry their zone and region so that a zone or region user
sees only their own (:func:`is_visible`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creamline.operators.serving import (dark_centres, low_attendance_farmers, low_fat_regions,
                                         region_yoy_ranking, side_by_side, worst_yoy_centres)

INSIGHT_COLUMNS = ["priority", "category", "title", "detail", "action", "zone", "region", "value"]


def _names(order: str, name: str) -> Column:
    """Names of a few ranked rows joined by commas in rank order."""
    return F.array_join(F.transform(F.sort_array(F.collect_list(F.struct(order, name))),
                                    lambda s: s[name]), ", ")


def insights(snap: DataFrame, rfm: DataFrame, mc: DataFrame) -> DataFrame:
    none = F.lit(None).cast("string")
    dark = dark_centres(snap).agg(F.count(F.lit(1)).alias("n"),
                                  _names("rank", "hpc_name").alias("names"))
    volume = dark.filter(F.col("n") > 0).select(
        F.lit("critical").alias("priority"), F.lit("Volume Risk").alias("category"),
        F.format_string("%d centres with zero collection this month", F.col("n")).alias("title"),
        F.concat(F.lit("Delivered last month but nothing month to date: "), F.col("names")).alias("detail"),
        F.lit("Call the centre contacts and check equipment and route status").alias("action"),
        none.alias("zone"), none.alias("region"), F.col("n").cast("double").alias("value"))

    worst = worst_yoy_centres(snap).agg(F.max("severe_count").alias("n"),
                                        _names("rank", "hpc_name").alias("names"))
    decline = worst.filter(F.col("n") > 0).select(
        F.lit("critical").alias("priority"), F.lit("YoY Decline").alias("category"),
        F.format_string("%d centres down more than 30%% on last year", F.col("n")).alias("title"),
        F.concat(F.lit("Worst: "), F.col("names")).alias("detail"),
        F.lit("Review farmer retention and competition in these catchments").alias("action"),
        none.alias("zone"), none.alias("region"), F.col("n").cast("double").alias("value"))

    rank = region_yoy_ranking(snap)
    region_alert = rank.filter(F.col("kind") == "alert").select(
        F.lit("warning").alias("priority"), F.lit("Region Alert").alias("category"),
        F.format_string("%s down %.1f%% on last year", F.col("region"), -F.col("avg_yoy")).alias("title"),
        F.format_string("%d of %d centres declining", F.col("declining"), F.col("hpcs")).alias("detail"),
        F.lit("Plan a regional review with the plant teams").alias("action"),
        "zone", "region", F.col("avg_yoy").alias("value"))
    growth = rank.filter(F.col("kind") == "growth").select(
        F.lit("positive").alias("priority"), F.lit("Growth").alias("category"),
        F.format_string("%s up %.1f%% on last year", F.col("region"), F.col("avg_yoy")).alias("title"),
        F.format_string("%d centres compared", F.col("hpcs")).alias("detail"),
        F.lit("Share what works in this region with the others").alias("action"),
        "zone", "region", F.col("avg_yoy").alias("value"))

    attend = low_attendance_farmers(rfm).filter(F.col("alert") == 1).select(
        F.lit("warning").alias("priority"), F.lit("Farmer Risk").alias("category"),
        F.concat(F.format_number(F.col("farmers"), 0),
                 F.lit(" farmers delivered on fewer than 10 days")).alias("title"),
        F.lit("Irregular suppliers are the first to leave").alias("detail"),
        F.lit("Visit irregular farmers and review payment timeliness").alias("action"),
        none.alias("zone"), none.alias("region"), F.col("farmers").cast("double").alias("value"))

    quality = low_fat_regions(mc, snap).select(
        F.lit("warning").alias("priority"), F.lit("Quality Alert").alias("category"),
        F.format_string("%s mean fat %.3f%%", F.col("region"), F.col("fat")).alias("title"),
        F.lit("Mean monthly fat of the region's centres is below 3.8%").alias("detail"),
        F.lit("Check adulteration and feed advice at the weakest centres").alias("action"),
        "zone", "region", F.col("fat").alias("value"))

    out = volume
    for part in (decline, region_alert, attend, quality, growth):
        out = out.unionByName(part)
    severity = F.when(F.col("priority") == "critical", 0).when(F.col("priority") == "warning", 1).otherwise(2)
    return out.select(*INSIGHT_COLUMNS).orderBy(severity, "category", "region")


def is_visible(insight: Column, zone: Column, region: Column) -> Column:
    """Whether users of a zone and region, null where open, see an insight: network-wide ones always."""
    fits = lambda own, scope: own.isNull() | (own == "") | scope.isNull() | (own == scope)
    return fits(insight["zone"], zone) & fits(insight["region"], region)


def insights_by_scope(ins: DataFrame, scopes: DataFrame, scope_id: str) -> DataFrame:
    """The insights that each scope may see. There are never more than a dozen, so they are attached as a list."""
    every = ins.agg(F.collect_list(F.struct(*ins.columns)).alias("all"))
    seen = F.filter("all", lambda i: is_visible(i, F.col("scope_zone"), F.col("scope_region")))
    return side_by_side(scopes, every).select(scope_id, F.explode(seen).alias("insight")).select(scope_id, "insight.*")
