"""Reruns, restarts and arrival order: tables end up the same."""

import datetime as dt
import os
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from creamline.operators import summaries as S
from creamline.operators.conform import CONFORMED_COLUMNS, conform_deliveries
from creamline.plans import batch as B
from creamline.plans import loading as L
from creamline.sources.store import Warehouse
from creamline.sources.tables import SourceTables
from creamline.streaming import alerts, ingest
from helpers import deliveries

AS_OF = dt.date(2025, 6, 30)


def rows_of(df, cols=None):
    df = df.select(*(cols or sorted(df.columns)))
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(repr(x) for x in t))


def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_rebuilding_a_month_changes_nothing(spark, data_root, scratch):
    src = SourceTables(spark, small(data_root))
    wh = Warehouse.create(spark, "rerun", parent=scratch)
    wh.replace_partitions(conform_deliveries(src.deliveries()), "raw")
    B.build_summaries(wh)
    before = {t: rows_of(wh.read(t)) for t in B.SUMMARY_TABLES}
    B.build_summaries(wh, months=[(2025, 6), (2025, 5)])
    B.build_summaries(wh, from_ym=(2025, 1))
    assert {t: rows_of(wh.read(t)) for t in B.SUMMARY_TABLES} == before


def test_daily_sums_equal_monthly_sums(spark, data_root):
    rows = conform_deliveries(SourceTables(spark, small(data_root)).deliveries())
    d = S.with_month(S.daily_centre_summary(rows)).groupBy("yr", "mth", "hpc_plant_key", "milk_type").agg(
        F.sum("delivery_count").alias("n"))
    m = S.monthly_centre_summary(rows).select("yr", "mth", "hpc_plant_key", "milk_type", "dumping_incidents")
    assert d.count() == m.count()
    assert rows_of(d.join(m, ["yr", "mth", "hpc_plant_key", "milk_type"]).select(F.count("*"))) == [(d.count(),)]


def test_incremental_load_lands_each_day_once(spark, data_root, scratch):
    src = SourceTables(spark, small(data_root))
    wh = Warehouse.create(spark, "load", parent=scratch)
    wh.overwrite(src.landed_days(), "manifest")
    first = L.incremental_load(wh, src.deliveries(), AS_OF)
    landed = rows_of(first)
    assert landed
    assert L.incremental_load(wh, src.deliveries(), AS_OF).count() == 0
    raw = wh.read("raw")
    assert raw.count() == sum(n for _, n in landed)
    assert raw.select("txn_id").distinct().count() == raw.count()


def test_transaction_that_moves_between_days_lands_on_its_newest_day(spark):
    older, newer = dt.date(2025, 6, 28), dt.date(2025, 6, 29)
    src = deliveries(spark, [dict(txn_id=1, mcs_date=older, entered_at=dt.datetime(2025, 6, 28, 9)),
                             dict(txn_id=1, mcs_date=newer, entered_at=dt.datetime(2025, 6, 29, 9)),
                             dict(txn_id=2, mcs_date=older, entered_at=dt.datetime(2025, 6, 28, 9))])
    for landed, expected in [(newer, [(2, older)]), (older, [(1, newer)])]:
        days = spark.createDataFrame([(landed,)], "proc_date date")
        assert rows_of(L.rows_to_land(src, days, AS_OF), ["txn_id", "proc_date"]) == expected


def test_restart_after_partitions_but_before_manifest(spark, data_root, scratch):
    src = SourceTables(spark, small(data_root))
    wh = Warehouse.create(spark, "restart", parent=scratch)
    wh.overwrite(src.landed_days(), "manifest")
    pending = L.rows_to_land(src.deliveries(), src.landed_days(), AS_OF)
    wh.replace_partitions(pending, "raw")            # stopped here: manifest not updated
    L.incremental_load(wh, src.deliveries(), AS_OF)  # the rerun
    raw = wh.read("raw")
    assert raw.count() == pending.count()
    assert raw.select("txn_id").distinct().count() == raw.count()


def test_purge_and_retention_are_idempotent(spark, data_root, scratch):
    src = SourceTables(spark, small(data_root))
    wh = Warehouse.create(spark, "purge", parent=scratch)
    wh.overwrite(src.landed_days(), "manifest")
    wh.replace_partitions(conform_deliveries(src.deliveries()).join(src.landed_days().select("proc_date"),
                                                                    "proc_date", "left_semi"), "raw")
    purged = L.purge_raw_days(wh, AS_OF).count()
    assert purged > 0
    assert L.purge_raw_days(wh, AS_OF).count() == 0
    cutoff = L.purge_cutoff(AS_OF)
    assert wh.read("raw").filter(F.col("proc_date") < F.lit(cutoff)).count() == 0


def _split_source(spark, data_root, folder, parts=5, seed=7):
    """The small deliveries table cut into shuffled part files (arrival order scrambled)."""
    table = pq.read_table(os.path.join(small(data_root), "deliveries.parquet"))
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    os.makedirs(folder, exist_ok=True)
    step = len(idx) // parts + 1
    for i in range(parts):
        pq.write_table(table.take(idx[i * step:(i + 1) * step]), os.path.join(folder, f"part-{i}.parquet"))
    return folder


def test_stream_ingest_matches_batch_whatever_the_order(spark, data_root, scratch):
    folder = _split_source(spark, data_root, os.path.join(scratch, "src"))
    wh = Warehouse.create(spark, "stream", parent=scratch)
    ingest.run_ingest(spark, wh, folder, keep_daily=True, files_per_batch=1)
    batch = conform_deliveries(SourceTables(spark, small(data_root)).deliveries())
    assert rows_of(wh.read("raw"), CONFORMED_COLUMNS) == rows_of(batch, CONFORMED_COLUMNS)
    live = wh.read("daily_centre_live")
    want = S.daily_centre_summary(batch)
    assert rows_of(live, want.columns) == rows_of(want, want.columns)


def test_stream_ingest_resumes_after_a_stop(spark, data_root, scratch):
    folder = _split_source(spark, data_root, os.path.join(scratch, "all"), parts=4, seed=11)
    names = sorted(os.listdir(folder))
    live = os.path.join(scratch, "live")
    os.makedirs(live)
    for n in names[:2]:
        os.link(os.path.join(folder, n), os.path.join(live, n))
    wh = Warehouse.create(spark, "resume", parent=scratch)
    ingest.run_ingest(spark, wh, live, files_per_batch=1)
    for n in names[2:]:
        os.link(os.path.join(folder, n), os.path.join(live, n))
    ingest.run_ingest(spark, wh, live, files_per_batch=1)
    batch = conform_deliveries(SourceTables(spark, small(data_root)).deliveries())
    assert rows_of(wh.read("raw"), CONFORMED_COLUMNS) == rows_of(batch, CONFORMED_COLUMNS)


def test_alerts_and_intake_do_not_depend_on_batches(spark, data_root, scratch):
    folder = _split_source(spark, data_root, os.path.join(scratch, "src"), parts=3, seed=5)
    one = Warehouse.create(spark, "one", parent=scratch)
    many = Warehouse.create(spark, "many", parent=scratch)
    alerts.run_incident_alerts(spark, one, folder)
    alerts.run_incident_alerts(spark, many, folder, files_per_batch=1)
    assert rows_of(alerts.settled_alerts(spark, one)) == rows_of(alerts.settled_alerts(spark, many))
    alerts.run_hourly_intake(spark, one, folder)
    alerts.run_hourly_intake(spark, many, folder, files_per_batch=1)
    assert rows_of(alerts.intake_windows(spark, one)) == rows_of(alerts.intake_windows(spark, many))
