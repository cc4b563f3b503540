"""How much of the deliveries the shared steps move between tasks. All deliveries are made for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creamline.operators import conform as C
from creamline.operators import summaries as S
from creamline.plans import batch, incremental
from creamline.plans import loading as L
from creamline.sources.store import Warehouse
from helpers import deliveries


def source(spark):
    """Ten days of 20 deliveries; every tenth is restated, and one comes a third time on another day."""
    day = lambda n: dt.date(2025, 6, 1 + n % 10)
    at = lambda hour: dt.datetime(2025, 6, 20, hour)
    rows = [dict(txn_id=n, mcs_date=day(n), qty_ltr=1.0, entered_at=at(1)) for n in range(200)]
    rows += [dict(txn_id=n, mcs_date=day(n), qty_ltr=2.0, entered_at=at(2)) for n in range(0, 200, 10)]
    rows += [dict(txn_id=0, mcs_date=day(5), qty_ltr=3.0, entered_at=at(3))]
    return deliveries(spark, rows)


@pytest.mark.parametrize("few", [C.FEW_KEYS, 0])
def test_newest_versions_with_few_and_with_many_restated(spark, monkeypatch, few):
    monkeypatch.setattr(C, "FEW_KEYS", few, raising=False)
    got = {r.txn_id: (r.qty_ltr, r.proc_date.day) for r in C.conform_deliveries(source(spark)).collect()}
    assert got == {n: (2.0 if n % 10 == 0 else 1.0, 1 + n % 10) for n in range(200)} | {0: (3.0, 6)}


def test_rows_without_a_key_count_as_versions_of_one(spark):
    rows = C.latest_versions(C.project_source(deliveries(spark, [dict(txn_id=None), dict(txn_id=None), dict(txn_id=7)])))
    assert sorted(r.txn_id or 0 for r in rows.collect()) == [0, 7]


def test_only_restated_deliveries_move(spark):
    by_day = source(spark).repartition(10, "mcs_date")
    where = C.conform_deliveries(by_day).filter("txn_id % 10 != 0").select("proc_date", F.spark_partition_id().alias("task"))
    assert where.distinct().count() == 9


@pytest.mark.parametrize("summary, shuffles", [
    (S.daily_centre_summary, 2), (S.monthly_centre_summary, 4), (S.monthly_farmer_summary, 1)])
def test_summaries_do_not_shuffle_their_totals_again_for_a_join(spark, summary, shuffles):
    plan = summary(C.project_source(source(spark)))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Exchange hashpartitioning") == shuffles


def test_landed_days_are_counted_from_what_was_written(spark, scratch, monkeypatch):
    wh = Warehouse.create(spark, "landing", parent=scratch)
    monkeypatch.setattr(wh, "stage", lambda df, name, stage=wh.stage: stage(df, name) if name != "landing" else pytest.fail())
    wh.replace_partitions(C.conform_deliveries(deliveries(spark, [dict(mcs_date=dt.date(2025, 5, 1))])), "raw")
    landed = L.land_rows(wh, C.conform_deliveries(source(spark)))
    assert {r.proc_date.day: r.rows for r in landed.collect()} == {d: 20 + (d == 6) - (d == 1) for d in range(1, 11)}
    assert wh.read("raw").count() == 201


def test_update_does_not_join_whole_deliveries_with_every_new_one(spark, scratch, monkeypatch):
    """Of the stored rows only those that are replaced meet the new ones."""
    wh = Warehouse.create(spark, "update", parent=scratch)
    staged = {}
    monkeypatch.setattr(wh, "stage", lambda df, name, stage=wh.stage: staged.setdefault(name, stage(df, name)))
    since = dt.datetime(2025, 6, 20, 2)
    wh.replace_partitions(C.conform_deliveries(source(spark).filter(F.col("entered_at") < F.lit(since))), "raw")
    batch.build_summaries(wh)
    late = dict(txn_id=900, entered_at=dt.datetime(2025, 6, 21))  # replaces none
    incremental.update_summaries(wh, source(spark).unionByName(deliveries(spark, [late])), since)
    assert staged["new-versions"].count() == 21
    assert sorted(r.txn_id for r in staged["replaced"].collect()) == list(range(0, 200, 10))
    assert wh.read("raw").count() == 201


def test_scrubbed_days_are_written_where_they_are_read(spark, scratch, monkeypatch):
    """Neither a copy of the days on the way nor a shuffle of rows that lie together by day."""
    wh = Warehouse.create(spark, "scrub", parent=scratch)
    dummy = dict(txn_id=900, mcs_date=dt.date(2025, 6, 3), vendor="40000009999")
    wh.replace_partitions(C.conform_deliveries(source(spark).unionByName(deliveries(spark, [dummy]))), "raw")
    moved, copies = [], []
    monkeypatch.setattr(wh, "stage", lambda df, name, stage=wh.stage: copies.append(name) or stage(df, name))
    monkeypatch.setattr(wh, "_write", lambda df, table, parts, beside=None, gather=True, write=wh._write: (
        moved.append(gather or "hashpartitioning" in df._jdf.queryExecution().executedPlan().toString())
        or write(df, table, parts, beside, gather)))
    assert [(r.proc_date.day, r.removed, r.kept) for r in L.scrub_dummy_farmers(wh).collect()] == [(3, 1, 20)]
    assert copies == ["scrub-report"] and moved == [False]
    assert wh.read("raw").count() == 200
