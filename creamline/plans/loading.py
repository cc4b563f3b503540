"""Incremental load of source days into the raw day store, and its upkeep.

The raw store holds conformed rows partitioned by ``proc_date`` plus a
manifest with one row per landed day. A nightly load lands every source day
in the look-back window that the manifest lacks, backdated days included;
landed days are never rewritten by it.

The look-back starts at the later of ``as_of`` minus 15 calendar months and
the first day of the month that contains ``as_of`` minus 45 days. Raw days
are purged before that same month start, so a purged month is never fetched
again in part.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from creamline.functions.dates import py_add_months
from creamline.operators.conform import conform_deliveries, entered_since_first
from creamline.sources.schemas import LANDED_DAYS
from creamline.sources.store import Warehouse

LOOKBACK_MONTHS = 15
RAW_KEEP_DAYS = 45

# Summary retention: (table, days kept, by date or by whole month).
SUMMARY_RETENTION = [
    ("daily_centre", 730, "date"),
    ("quality_incidents", 365, "date"),
    ("monthly_centre", 1095, "month"),
    ("monthly_farmer", 730, "month"),
]

RUN_LOG_SCHEMA = ("run_at timestamp, trigger string, stage string, status string, "
                  "rows_processed long, duration_sec double, message string")


def purge_cutoff(as_of: dt.date, days: int = RAW_KEEP_DAYS) -> dt.date:
    return (as_of - dt.timedelta(days=days)).replace(day=1)


def lookback_start(as_of: dt.date, months: int = LOOKBACK_MONTHS) -> dt.date:
    return py_add_months(as_of, -months)


def latest_date(raw: DataFrame) -> dt.date | None:
    """Latest stored day (None for an empty store)."""
    return raw.agg(F.max("proc_date")).first()[0]


def read_month(raw: DataFrame, yr: int, mth: int) -> DataFrame:
    """Rows of one month; the day-partition filter prunes to that month's folders."""
    start = dt.date(yr, mth, 1)
    end = py_add_months(start, 1)
    return raw.filter((F.col("proc_date") >= F.lit(start)) & (F.col("proc_date") < F.lit(end)))


def source_at(src: DataFrame, day: dt.date) -> DataFrame:
    """The source as it stood at the end of a day (UTC)."""
    end = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    return src.filter(F.col("entered_at") < F.lit(end))


def available_source_dates(src: DataFrame, as_of: dt.date, months: int = LOOKBACK_MONTHS) -> DataFrame:
    d = F.col("mcs_date")
    rows = src.filter((d >= F.lit(lookback_start(as_of, months))) & (d <= F.lit(as_of)))
    return rows.groupBy(d.alias("proc_date")).agg(F.count(F.lit(1)).alias("source_rows"))


def missing_source_dates(src: DataFrame, landed: DataFrame, as_of: dt.date,
                         months: int = LOOKBACK_MONTHS, keep_days: int = RAW_KEEP_DAYS) -> DataFrame:
    lo = max(lookback_start(as_of, months), purge_cutoff(as_of, keep_days))
    d = F.col("mcs_date")
    days = src.filter((d >= F.lit(lo)) & (d <= F.lit(as_of))).select(d.alias("proc_date")).distinct()
    return days.join(F.broadcast(landed.select("proc_date")), "proc_date", "left_anti")


def rows_to_land(src: DataFrame, landed: DataFrame, as_of: dt.date) -> DataFrame:
    """Conformed rows of the missing days (a day with none lands nothing).

    Only versions entered since the first row of a missing day are compared. Day
    lists are bounded by the calendar (at most ~460 days in the look-back), so
    they are broadcast.
    """
    missing = F.broadcast(missing_source_dates(src, landed, as_of))
    of_days = src.join(missing, F.col("mcs_date") == F.col("proc_date"), "left_semi")
    return conform_deliveries(entered_since_first(src, of_days)).join(missing, "proc_date", "left_semi")


def months_to_rebuild(src: DataFrame, landed: DataFrame, as_of: dt.date) -> DataFrame:
    days = rows_to_land(src, landed, as_of).select("proc_date").distinct()
    return days.groupBy(F.year("proc_date").cast("int").alias("yr"),
                        F.month("proc_date").cast("int").alias("mth")).agg(
        F.count(F.lit(1)).alias("days_loaded"), F.min("proc_date").alias("first_day"),
        F.max("proc_date").alias("last_day"))


def land_rows(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Write conformed rows as day partitions, then record the days in the manifest.

    The partitions are written first and the manifest last: a run stopped
    in between leaves days that are not in the manifest, and the next run
    replaces exactly those partitions, so no day is duplicated or lost. The
    months of the days are marked before the manifest names the days, so a run
    stopped before it has summarised them leaves that to the next.
    Returns (proc_date, rows) of the landed days.
    """
    written = wh.replace_partitions(rows, "raw")
    per_day = written.groupBy("proc_date").agg(F.count(F.lit(1)).alias("rows"))
    per_day = wh.stage(per_day, "landed-counts")
    manifest = per_day.select(
        "proc_date", F.concat(F.lit("proc_date="), F.col("proc_date").cast("string")).alias("file_name"),
        F.col("rows").alias("row_count"), F.current_timestamp().alias("written_at"))
    wh.append(per_day.select(F.year("proc_date").alias("yr"), F.month("proc_date").alias("mth")).distinct(), "pending_months")
    wh.append(manifest, "manifest")
    return per_day


def months_to_summarise(wh: Warehouse) -> list[tuple[int, int]]:
    """Months with landed days that no finished run has summarised yet."""
    pending = wh.read("pending_months", schema=T.StructType().add("yr", "integer").add("mth", "integer"))
    return sorted((r["yr"], r["mth"]) for r in pending.distinct().collect())


def manifest(wh: Warehouse) -> DataFrame:
    return wh.read("manifest", schema=LANDED_DAYS)


def log_run(wh: Warehouse, stage: str, status: str, rows: int | None, seconds: float,
            message: str | None = None, trigger: str = "scheduled") -> None:
    row = wh.spark.createDataFrame(
        [(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), trigger, stage, status, rows,
          float(seconds), message)], RUN_LOG_SCHEMA)
    wh.append(row, "run_log")


def incremental_load(wh: Warehouse, src: DataFrame, as_of: dt.date, trigger: str = "scheduled") -> DataFrame:
    """Land every missing source day; log the fetch stage. Returns (proc_date, rows)."""
    t0 = time.time()
    rows = rows_to_land(src, manifest(wh), as_of)
    landed = land_rows(wh, rows)
    total = landed.agg(F.sum("rows")).first()[0] or 0
    log_run(wh, "fetch", "ok", int(total), time.time() - t0, trigger=trigger)
    return landed


def purge_raw_days(wh: Warehouse, as_of: dt.date, keep_days: int = RAW_KEEP_DAYS) -> DataFrame:
    """Drop raw day partitions before the retention month and rewrite the manifest.

    Returns the purged manifest rows (proc_date, file_name, row_count).
    """
    cutoff = purge_cutoff(as_of, keep_days)
    man = manifest(wh)
    purged = wh.stage(man.filter(F.col("proc_date") < F.lit(cutoff))
                      .select("proc_date", "file_name", "row_count"), "purged-days")
    stale = wh.partition_values("raw").filter(F.col("proc_date") < F.lit(cutoff)).collect()
    wh.drop_partitions("raw", drop=[{"proc_date": r["proc_date"]} for r in stale])
    wh.overwrite(man.filter(F.col("proc_date") >= F.lit(cutoff)), "manifest")
    return purged


def summary_retention(wh: Warehouse, as_of: dt.date,
                      windows: list[tuple[str, int, str]] | None = None) -> DataFrame:
    """Apply the retention windows to the summary tables.

    By-date tables drop rows with proc_date < as_of - N days (the boundary
    month is rewritten with its kept rows); by-month tables drop whole months
    before the month of as_of - N days. Returns (table_name, cutoff, removed, kept).
    """
    spark = wh.spark
    report = []
    for table, days, unit in windows or SUMMARY_RETENTION:
        cutoff = as_of - dt.timedelta(days=days)
        if not wh.exists(table):
            report.append((table, cutoff, 0, 0))
            continue
        df = wh.read(table)
        ym = F.col("yr") * 100 + F.col("mth")
        if unit == "date":
            gone = F.col("proc_date") < F.lit(cutoff)
        else:
            gone = ym < F.lit(cutoff.year * 100 + cutoff.month)
        counts = df.agg(F.count_if(gone).alias("removed"), F.count_if(~gone).alias("kept")).first()
        report.append((table, cutoff, counts["removed"], counts["kept"]))
        whole = ym < F.lit(cutoff.year * 100 + cutoff.month)
        old_months = df.filter(whole).select("yr", "mth").distinct().collect()
        if unit == "date":
            boundary = df.filter((F.col("yr") == cutoff.year) & (F.col("mth") == cutoff.month))
            kept = wh.stage(boundary.filter(~gone), f"retain-{table}")
            if kept.count():
                wh.replace_partitions(kept, table)
            elif boundary.limit(1).count():
                old_months.append({"yr": cutoff.year, "mth": cutoff.month})
        wh.drop_partitions(table, drop=[{"yr": r["yr"], "mth": r["mth"]} for r in old_months])
    return spark.createDataFrame(report, "table_name string, cutoff date, removed long, kept long")


def keep_last_snapshots(wh: Warehouse, n: int = 10, table: str = "period_snapshot") -> None:
    dates = [r["snapshot_date"] for r in
             wh.partition_values(table).orderBy(F.desc("snapshot_date")).collect()]
    wh.drop_partitions(table, drop=[{"snapshot_date": d} for d in dates[n:]])


def drop_snapshots_after(wh: Warehouse, last: dt.date, tables=("period_snapshot", "farmer_health",
                                                                "farmer_rfm")) -> None:
    for t in tables:
        if wh.exists(t):
            late = wh.partition_values(t).filter(F.col("snapshot_date") > F.lit(last)).collect()
            wh.drop_partitions(t, drop=[{"snapshot_date": r["snapshot_date"]} for r in late])


def scrub_dummy_farmers(wh: Warehouse) -> DataFrame:
    """Rewrite the raw day partitions that hold dummy-farmer rows without them.

    Returns (proc_date, removed, kept) for each affected day; other days are
    not touched, and a second run finds nothing to remove.
    """
    from creamline.functions.codes import is_dummy_vendor
    raw = wh.read("raw")
    per_day = raw.groupBy("proc_date").agg(F.count_if(is_dummy_vendor()).alias("removed"),
                                           F.count_if(~is_dummy_vendor()).alias("kept"))
    report = wh.stage(per_day.filter(F.col("removed") > 0), "scrub-report")
    affected = report.select("proc_date")
    clean = raw.join(F.broadcast(affected), "proc_date", "left_semi").filter(~is_dummy_vendor())
    # stored rows lie together by day already, so they are written by the tasks that read them
    wh.replace_partitions(clean, "raw", [{"proc_date": r["proc_date"]} for r in affected.collect()], gather=False)
    return report
