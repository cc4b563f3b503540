"""Data audits of the source feed, the raw day store and the summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creamline.functions.dates import month_start
from creamline.functions.numeric import exact_sum, round_half_up


def months_present(rows: DataFrame, from_ym: tuple[int, int] | None = None) -> DataFrame:
    """(yr, mth) holding conformed rows, from ``from_ym`` on, with day and row counts."""
    m = rows.select(F.year("proc_date").cast("int").alias("yr"),
                    F.month("proc_date").cast("int").alias("mth"), "proc_date")
    if from_ym is not None:
        m = m.filter(F.col("yr") * 100 + F.col("mth") >= from_ym[0] * 100 + from_ym[1])
    return m.groupBy("yr", "mth").agg(F.count_distinct("proc_date").alias("days"),
                                      F.count(F.lit(1)).alias("rows"))


def calendar_gaps(landed: DataFrame) -> DataFrame:
    """Calendar days without a landed day inside every month that has one."""
    months = landed.select(month_start("proc_date").alias("m0")).distinct()
    days = months.select(F.explode(F.sequence("m0", F.last_day("m0"))).alias("missing_date"))
    gaps = days.join(landed.select(F.col("proc_date").alias("missing_date")), "missing_date", "left_anti")
    return gaps.select("missing_date", F.year("missing_date").cast("int").alias("yr"),
                       F.month("missing_date").cast("int").alias("mth"))


def milk_type_distribution(rows: DataFrame) -> DataFrame:
    return rows.groupBy("milk_type").agg(F.count(F.lit(1)).alias("rows")).select(
        "milk_type", "rows", F.col("milk_type").isin("1", "2").cast("int").alias("numeric_code"))


def monthly_coverage(daily: DataFrame, n: int = 6) -> DataFrame:
    per = daily.groupBy(F.date_format("proc_date", "yyyy-MM").alias("ym")).agg(
        F.count_distinct("proc_date").alias("days"), F.count(F.lit(1)).alias("rows"))
    return per.orderBy(F.desc("ym")).limit(n)


def snapshot_grain_audit(snapshots: DataFrame, n: int = 5) -> DataFrame:
    per = snapshots.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("hpc_plant_key").alias("centres"))
    return per.orderBy(F.desc("snapshot_date")).limit(n).select(
        "snapshot_date", "rows", "centres", (F.col("rows") > F.col("centres")).cast("int").alias("duplicated"))


def raw_store_audit(landed: DataFrame) -> DataFrame:
    return landed.agg(
        F.count_distinct("proc_date").alias("days"), F.min("proc_date").alias("first_day"),
        F.max("proc_date").alias("last_day"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("long").alias("total_rows"))


def duplicate_delivery_audit(src: DataFrame) -> DataFrame:
    """Per collection day: repeated rows (same values) and restated rows (other values).

    A transaction is restated when its rows differ in any column other than
    ``entered_at``: the least and greatest row (as structs, nulls equal) differ.
    """
    payload = [c for c in src.columns if c != "entered_at"]
    row = F.struct(*payload)
    per_txn = src.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("n"), F.min(row).alias("lo"), F.max(row).alias("hi"),
        F.collect_set("mcs_date").alias("days"))
    restated = ~F.col("lo").eqNullSafe(F.col("hi"))
    per_txn = per_txn.select("days", restated.alias("restated"),
                             ((F.col("n") > 1) & ~restated).alias("repeated"))
    per_day_txn = per_txn.select(F.explode("days").alias("proc_date"), "restated", "repeated").groupBy(
        "proc_date").agg(F.count(F.lit(1)).alias("distinct_txns"),
                         F.count_if("repeated").alias("repeated_txns"),
                         F.count_if("restated").alias("restated_txns"))
    per_day = src.groupBy(F.col("mcs_date").alias("proc_date")).agg(F.count(F.lit(1)).alias("source_rows"))
    j = per_day.join(per_day_txn, "proc_date", "left")
    return j.select("proc_date", "source_rows", "distinct_txns",
                    (F.col("source_rows") - F.col("distinct_txns")).alias("extra_rows"),
                    "repeated_txns", "restated_txns")


def late_delivery_report(src: DataFrame, landed: DataFrame) -> DataFrame:
    """Source rows of each landed day that arrived after the day was written.

    The manifest has one row per calendar day, so it is broadcast.
    """
    days = landed.select("proc_date", "row_count", "written_at")
    late = (src.select(F.col("mcs_date").alias("proc_date"), "entered_at", "txn_id", "qty_ltr")
            .join(F.broadcast(days.select("proc_date", "written_at")), "proc_date")
            .filter(F.col("entered_at") > F.col("written_at"))
            .groupBy("proc_date").agg(F.count(F.lit(1)).alias("late_rows"),
                                      F.count_distinct("txn_id").alias("late_txns"),
                                      exact_sum("qty_ltr").alias("_l")))
    j = days.join(late, "proc_date", "left")
    return j.select(
        "proc_date", F.col("row_count").alias("landed_rows"),
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        F.coalesce("late_txns", F.lit(0)).cast("long").alias("late_txns"),
        F.coalesce(round_half_up("_l", 2), F.lit(0.0)).alias("late_litres"))
