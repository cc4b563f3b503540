"""Source delivery rows -> conformed raw-store rows.

The source repeats rows and restates them (same ``txn_id``, other values,
later ``entered_at``). A conformed row is the newest version of each
transaction, typed, renamed and keyed; every other job reads these rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creamline.functions.codes import centre_key, milk_type_label

MEASURES = ["qty_ltr", "qty_kg", "fat", "snf", "fat_kg", "snf_kg", "base_price",
            "mcc_incentive", "qty_incentive", "bonus", "dumping_amt", "net_price"]

CONFORMED_COLUMNS = [
    "txn_id", "proc_date", "plant_code", "hpc_code", "hpc_plant_key", "hpc_name",
    "plant_name", "area", "region_code", "region", "zone", "route_code", "shift",
    "farmer_code", "farmer_code_seq", "farmer_name", "milk_type", *MEASURES, "entered_at",
]

# Version order within a transaction: newest entry first, then the larger
# quantity and payment.
VERSION_ORDER = ["entered_at", "qty_ltr", "net_price"]

#: Transactions with several versions that are sent to every task, at most (some 150 MB).
FEW_KEYS = 2_000_000


def project_source(src: DataFrame) -> DataFrame:
    """Rename and derive the conformed columns of every source row (no dedup)."""
    return src.select(
        F.col("txn_id"),
        F.col("mcs_date").alias("proc_date"),
        F.col("plant").alias("plant_code"),
        F.col("hpc_code"),
        centre_key("plant", "hpc_code").alias("hpc_plant_key"),
        "hpc_name", "plant_name", "area", "region_code", "region", "zone", "route_code", "shift",
        F.col("vendor").alias("farmer_code"),
        F.col("farmer_code").alias("farmer_code_seq"),
        "farmer_name",
        milk_type_label("milk_type_desc").alias("milk_type"),
        *MEASURES,
        "entered_at",
    )


def newest_first(rows: DataFrame, key: str = "txn_id") -> list[Column]:
    """Sort order of the versions of one ``key``; a hash of the remaining columns breaks exact ties."""
    others = [c for c in rows.columns if c != key and c not in VERSION_ORDER]
    return [*(F.col(c).desc_nulls_last() for c in VERSION_ORDER), F.xxhash64(*others).desc()]


def latest_versions(rows: DataFrame, key: str = "txn_id") -> DataFrame:
    """One row per ``key``: the newest version by :data:`VERSION_ORDER`. Every run keeps the same row.

    Most keys have a single version. The others are found from the key column alone and
    sent to every task, so that only their rows are moved and sorted and all others stay
    in the order of the source. With more than :data:`FEW_KEYS` of them, all rows move.
    """
    several = (rows.groupBy(F.col(key).alias("_several")).agg(F.count(F.lit(1)).alias("_versions"))
               .filter("_versions > 1").select("_several"))
    if several.count() > FEW_KEYS:
        return newest_of_each(rows, key)
    marked = rows.join(F.broadcast(several), F.col(key) == F.col("_several"), "left")
    single = F.col("_several").isNull() & F.col(key).isNotNull()
    return marked.filter(single).drop("_several").unionByName(newest_of_each(marked.filter(~single).drop("_several"), key))


def newest_of_each(rows: DataFrame, key: str) -> DataFrame:
    """The first row of each ``key`` by :func:`newest_first`, after one shuffle by the key.

    It is the row with none before it. A filter on ``row_number`` would make Spark sort all
    rows before the shuffle as well, which removes hardly any of them.
    """
    w = Window.partitionBy(key).orderBy(*newest_first(rows, key))
    return rows.withColumn("_newer", F.lag(F.lit(True)).over(w)).filter("_newer is null").drop("_newer")


def conform_deliveries(src: DataFrame) -> DataFrame:
    """Typed, keyed, deduplicated delivery rows in :data:`CONFORMED_COLUMNS` order."""
    return latest_versions(project_source(src)).select(*CONFORMED_COLUMNS)


def conform_from(src: DataFrame, first: dt.date) -> DataFrame:
    """Conformed rows of the days from ``first`` on, without comparing the versions of older history."""
    of_days = src.filter(F.col("mcs_date") >= F.lit(first))
    return conform_deliveries(entered_since_first(src, of_days)).filter(F.col("proc_date") >= F.lit(first))


def entered_since_first(src: DataFrame, of_days: DataFrame) -> DataFrame:
    """Source rows that matter to some days, given the rows ``of_days``: none if there are no such rows.

    A version that replaces one on these days was entered after it. So rows entered before
    the first entry of these days can't matter to them, neither as rows nor as newer versions.
    """
    since = of_days.agg(F.min(F.unix_micros("entered_at"))).first()[0]
    return src.filter(F.col("entered_at") >= F.timestamp_micros(F.lit(since).cast("long")))
