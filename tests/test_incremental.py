"""Summaries brought up to date group by group equal a full rebuild. All deliveries are made for the test."""

import datetime as dt

from creamline.operators.conform import conform_deliveries
from creamline.plans import batch as B
from creamline.plans.incremental import update_summaries
from creamline.sources.store import Warehouse
from helpers import deliveries

SINCE = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def content(wh):
    return {t: sorted(map(str, wh.read(t).select(sorted(wh.read(t).columns)).collect())) for t in ["raw", *B.SUMMARY_TABLES]}


def test_update_equals_a_rebuild_and_can_be_repeated(spark, scratch):
    at = lambda m, d: dt.datetime(2025, m, d, 9)
    may, april = dt.date(2025, 5, 10), dt.date(2025, 4, 10)
    rows = [dict(txn_id=i, mcs_date=day, vendor=f"F{i % 3}", hpc_code=str(i % 2), shift="1", entered_at=at(5, 11))
            for i, day in enumerate([may, may, may, may, april, april])]
    rows += [dict(rows[0], entered_at=at(6, 2)),                                 # an exact repeat
             dict(rows[1], entered_at=at(6, 2), hpc_code="7", fat=3.0),          # moves to another centre
             dict(rows[4], entered_at=at(6, 3), mcs_date=may),                   # and to another month
             dict(rows[5], entered_at=at(6, 3), vendor=None, shift=None),
             dict(txn_id=90, mcs_date=dt.date(2025, 6, 1), entered_at=at(6, 1), hpc_code="1"),
             dict(txn_id=91, mcs_date=may, entered_at=at(6, 4), hpc_code="1", qty_ltr=99.0)]
    src = deliveries(spark, rows)
    wh, rebuilt = (Warehouse.create(spark, name, parent=scratch) for name in ("updated", "rebuilt"))
    wh.replace_partitions(conform_deliveries(src.filter("entered_at < '2025-06-01'")), "raw")
    rebuilt.replace_partitions(conform_deliveries(src), "raw")
    for w in (wh, rebuilt):
        B.build_summaries(w)
    changes = update_summaries(wh, src, SINCE).collect()
    assert {(str(r.proc_date), r.shift, r.hpc_plant_key[-1], r.change) for r in changes} == {
        ("2025-05-10", "1", "1", "changed"), ("2025-05-10", "1", "7", "added"), ("2025-05-10", "1", "0", "changed"),
        ("2025-04-10", "1", "0", "removed"), ("2025-04-10", "1", "1", "removed"), ("2025-04-10", None, "1", "added"),
        ("2025-06-01", "1", "1", "added")}
    assert content(wh) == content(rebuilt)
    assert update_summaries(wh, src, SINCE).collect() == []
    assert content(wh) == content(rebuilt)
