"""Batch runs over a warehouse: summary rebuilds, snapshot refresh, nightly run,
full backfill.

Summaries are rebuilt per month: a run computes the four monthly-replaced
tables for the months it touches in one pass over those months' raw rows
and replaces exactly those month partitions, so rerunning a month leaves the
tables as they were. Snapshot tables are replaced per snapshot date.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creamline.functions.dates import py_add_months
from creamline.operators.cohorts import farmer_health, farmer_rfm, rfm_threshold_values
from creamline.operators.conform import conform_deliveries
from creamline.operators.snapshot import period_snapshot
from creamline.operators.summaries import (daily_centre_summary, monthly_centre_summary,
                                           monthly_farmer_summary, quality_incidents, with_month)
from creamline.plans import loading
from creamline.sources.store import Warehouse

SUMMARY_TABLES = ["daily_centre", "monthly_centre", "monthly_farmer", "quality_incidents"]


def month_rows(raw: DataFrame, months: list[tuple[int, int]] | None = None,
               from_ym: tuple[int, int] | None = None) -> DataFrame:
    """Rows of ``months``, or of every month from ``from_ym`` on."""
    d = F.col("proc_date")
    if from_ym is not None:
        raw = raw.filter(d >= F.lit(dt.date(from_ym[0], from_ym[1], 1)))
    if months is not None:
        cond = F.lit(False)
        for y, m in months:
            start = dt.date(y, m, 1)
            end = py_add_months(start, 1)
            cond = cond | ((d >= F.lit(start)) & (d < F.lit(end)))
        raw = raw.filter(cond)
    return raw


def build_summaries(wh: Warehouse, months: list[tuple[int, int]] | None = None,
                    from_ym: tuple[int, int] | None = None) -> None:
    """Rebuild the four summaries for ``months`` (or every month from ``from_ym``,
    or all months) from the raw store, replacing those month partitions."""
    rows = month_rows(wh.read("raw"), months, from_ym)
    stored = {(d.year, d.month) for (d,) in wh.partition_values("raw").collect()}
    replaced = set(months) if months is not None else {m for m in stored if from_ym is None or m >= tuple(from_ym)}
    write_summaries(wh, rows, [{"yr": y, "mth": m} for y, m in replaced])


def write_summaries(wh: Warehouse, rows: DataFrame, covers: list[dict] | None = None) -> None:
    """Write the four summaries of conformed ``rows``, replacing their months and those in ``covers``."""
    wh.replace_partitions(with_month(daily_centre_summary(rows)), "daily_centre", covers)
    wh.replace_partitions(monthly_centre_summary(rows), "monthly_centre", covers)
    wh.replace_partitions(monthly_farmer_summary(rows), "monthly_farmer", covers)
    wh.replace_partitions(with_month(quality_incidents(rows)), "quality_incidents", covers, gather=False)


def summary_month_counts(wh: Warehouse, from_ym: tuple[int, int]) -> DataFrame:
    """(table_name, yr, mth, rows) for every raw month from ``from_ym`` on; 0 if none."""
    spark = wh.spark
    ym = F.col("yr") * 100 + F.col("mth")
    lo = from_ym[0] * 100 + from_ym[1]
    months = (wh.read("raw").select(F.year("proc_date").cast("int").alias("yr"),
                                    F.month("proc_date").cast("int").alias("mth")).distinct()
              .filter(ym >= lo))
    parts = []
    for t in SUMMARY_TABLES:
        counts = (wh.read(t).filter(ym >= lo).groupBy("yr", "mth").agg(F.count(F.lit(1)).alias("rows"))
                  if wh.exists(t) else spark.createDataFrame([], "yr int, mth int, rows long"))
        parts.append(months.join(counts, ["yr", "mth"], "left").select(
            F.lit(t).alias("table_name"), "yr", "mth",
            F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild_from_month(wh: Warehouse, from_ym: tuple[int, int], trigger: str = "manual") -> DataFrame:
    t0 = time.time()
    build_summaries(wh, from_ym=from_ym)
    counts = wh.stage(summary_month_counts(wh, from_ym), "rebuild-counts")
    total = counts.agg(F.sum("rows")).first()[0] or 0
    loading.log_run(wh, "build", "ok", int(total), time.time() - t0, trigger=trigger)
    return counts


def refresh_snapshot(wh: Warehouse, as_of: dt.date, keep: int = 10) -> DataFrame:
    """Rebuild the period snapshot, farmer health and RFM of ``as_of``.

    Replaces that snapshot date in all three tables, drops snapshot dates
    after ``as_of`` and keeps the ``keep`` latest snapshot dates. Returns
    (table_name, snapshot_date, rows).
    """
    daily = wh.read("daily_centre")
    mf = wh.read("monthly_farmer")
    snap = wh.stage(period_snapshot(daily, as_of), "snapshot")
    day = [{"snapshot_date": as_of}]
    wh.replace_partitions(snap, "period_snapshot", day)
    health = farmer_health(mf, as_of)
    wh.replace_partitions(health, "farmer_health", day)
    thresholds = rfm_threshold_values(mf, as_of)
    rfm = farmer_rfm(mf, snap, as_of, thresholds)
    wh.replace_partitions(rfm, "farmer_rfm", day)
    loading.drop_snapshots_after(wh, as_of)
    loading.keep_last_snapshots(wh, keep)
    spark = wh.spark
    out = []
    for t in ("period_snapshot", "farmer_health", "farmer_rfm"):
        n = wh.read(t).filter(F.col("snapshot_date") == F.lit(as_of)).count()
        out.append((t, as_of, n))
    return spark.createDataFrame(out, "table_name string, snapshot_date date, rows long")


def run_night(wh: Warehouse, src: DataFrame, as_of: dt.date, trigger: str = "scheduled") -> DataFrame:
    """One night on the stored tables: land missing days, rebuild the months they touch, apply retention and
    purge, and rebuild snapshot, health and RFM.

    Returns ``action`` ('landed' or 'purged'), ``proc_date`` and ``rows`` of each day. Every stage can be
    repeated: months that an earlier run landed but did not summarise are rebuilt first, and a night that is run
    again lands and purges nothing.
    """
    with logged_failure(wh, "fetch", trigger):
        landed = loading.incremental_load(wh, src, as_of, trigger)
        months = loading.months_to_summarise(wh)
    t0 = time.time()
    if months:
        with logged_failure(wh, "build", trigger):
            build_summaries(wh, months=months)
            wh.truncate("pending_months")
            built = [y * 100 + m for y, m in months]
            n = sum(wh.read(t).filter((F.col("yr") * 100 + F.col("mth")).isin(built)).count() for t in SUMMARY_TABLES)
        loading.log_run(wh, "build", "ok", n, time.time() - t0,
                        message=f"{len(months)} months rebuilt", trigger=trigger)
    else:
        loading.log_run(wh, "build", "skipped", None, 0.0, message="no new days", trigger=trigger)
    t0 = time.time()
    with logged_failure(wh, "retention", trigger):
        removed = loading.summary_retention(wh, as_of).agg(F.sum("removed")).first()[0]
        purged = loading.purge_raw_days(wh, as_of)
    loading.log_run(wh, "retention", "ok", removed, time.time() - t0, trigger=trigger)
    t0 = time.time()
    with logged_failure(wh, "snapshot", trigger):
        last = wh.read("raw").agg(F.max("proc_date")).first()[0] or as_of
        refreshed = refresh_snapshot(wh, min(last, as_of))
        n = refreshed.filter(F.col("table_name") == "period_snapshot").first()["rows"]
    loading.log_run(wh, "snapshot", "ok", int(n), time.time() - t0, trigger=trigger)
    return (landed.select(F.lit("landed").alias("action"), "proc_date", "rows")
            .unionByName(purged.select(F.lit("purged").alias("action"), "proc_date", F.col("row_count").alias("rows"))))


def nightly_run(wh: Warehouse, src: DataFrame, as_of: dt.date, trigger: str = "scheduled") -> DataFrame:
    """:func:`run_night`, returning the run-log rows it wrote."""
    started = F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
    run_night(wh, src, as_of, trigger)
    return wh.read("run_log").filter(F.col("run_at") >= started).orderBy("run_at")


@contextmanager
def logged_failure(wh: Warehouse, stage: str, trigger: str) -> Iterator[None]:
    """Log a stage that fails as ``error`` before the failure ends the run."""
    t0 = time.time()
    try:
        yield
    except Exception as failure:
        loading.log_run(wh, stage, "error", None, time.time() - t0, message=str(failure)[:500], trigger=trigger)
        raise


def full_backfill(wh: Warehouse, src: DataFrame, as_of: dt.date) -> DataFrame:
    """Wipe the store, land every source day of the look-back, rebuild every
    month, apply retention and purge, and build the snapshot tables of ``as_of``.
    Returns the raw store after the run."""
    for t in ["raw", "manifest", "pending_months", *SUMMARY_TABLES, "period_snapshot", "farmer_health", "farmer_rfm"]:
        wh.truncate(t)
    t0 = time.time()
    d = F.col("proc_date")
    rows = conform_deliveries(src).filter((d >= F.lit(loading.lookback_start(as_of))) & (d <= F.lit(as_of)))
    landed = loading.land_rows(wh, rows)
    loading.log_run(wh, "fetch", "ok", int(landed.agg(F.sum("rows")).first()[0] or 0),
                    time.time() - t0, trigger="manual")
    t0 = time.time()
    build_summaries(wh)
    wh.truncate("pending_months")
    loading.log_run(wh, "build", "ok", None, time.time() - t0, trigger="manual")
    t0 = time.time()
    loading.summary_retention(wh, as_of)
    loading.purge_raw_days(wh, as_of)
    loading.log_run(wh, "retention", "ok", None, time.time() - t0, trigger="manual")
    t0 = time.time()
    refreshed = refresh_snapshot(wh, as_of)
    loading.log_run(wh, "snapshot", "ok",
                    int(refreshed.filter(F.col("table_name") == "period_snapshot").first()["rows"]),
                    time.time() - t0, trigger="manual")
    return wh.read("raw")
