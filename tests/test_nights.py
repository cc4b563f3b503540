"""Nights on the same stored tables: late rows, purges, repeats and stopped runs. All deliveries are made for the test."""

import datetime as dt

import pytest

from creamline.plans import batch as B
from creamline.plans import loading as L
from creamline.sources.store import Warehouse
from helpers import deliveries

DAY = dt.timedelta(days=1)
START = dt.date(2025, 6, 12)


def source(spark):
    """A delivery on most days from April on; some rows reach the source days later."""
    on = lambda d, late=0, **k: dict(mcs_date=d, entered_at=dt.datetime.combine(d + late * DAY, dt.time(9)), **k)
    days = [dt.date(2025, 4, 29), dt.date(2025, 4, 30), dt.date(2025, 5, 2), dt.date(2024, 6, 5), START]
    rows = [on(d) for d in days] + [on(START + i * DAY) for i in (1, 3, 4)]
    rows += [on(dt.date(2025, 5, 20), 25),           # a whole day that arrives on 14 June
             on(START, 2), on(START + DAY, 3),       # late rows of landed days
             on(dt.date(2025, 4, 10), 65)]           # arrives on 14 June, purged a day later
    return deliveries(spark, rows)


def night(spark, root, day):
    wh = Warehouse.open(spark, root)
    return sorted((r.action, r.proc_date, r.rows) for r in B.run_night(wh, L.source_at(source(spark), day), day).collect())


def tables(wh):
    return {t: sorted(map(str, wh.read(t).collect())) for t in ["raw", *B.SUMMARY_TABLES, "period_snapshot", "farmer_rfm"]}


@pytest.fixture()
def started(spark, scratch):
    wh = Warehouse.create(spark, "nights", parent=scratch)
    B.full_backfill(wh, L.source_at(source(spark), START), START)
    return wh


def test_what_each_night_lands_and_purges(spark, started):
    d = dt.date
    assert night(spark, started.root, d(2025, 6, 13)) == [("landed", d(2025, 6, 13), 1)]
    assert night(spark, started.root, d(2025, 6, 14)) == [("landed", d(2025, 4, 10), 1), ("landed", d(2025, 5, 20), 1)]
    april = [("purged", d(2025, 4, x), 1) for x in (10, 29, 30)]
    assert night(spark, started.root, d(2025, 6, 15)) == [("landed", d(2025, 6, 15), 1), *april]
    before = tables(started)
    assert night(spark, started.root, d(2025, 6, 15)) == []
    assert tables(started) == before
    months = {(r.yr, r.mth) for r in started.read("monthly_centre").select("yr", "mth").collect()}
    assert months == {(2024, 6), (2025, 4), (2025, 5), (2025, 6)}  # those of purged days stay
    assert started.read("period_snapshot").filter("snapshot_date = '2025-06-15' and lymtd > 0").count() == 1


def test_purge_on_a_night_without_new_days(spark, started):
    early = L.source_at(source(spark), START)
    purged = B.run_night(started, early, dt.date(2025, 6, 15)).collect()
    assert sorted((r.action, r.proc_date.day) for r in purged) == [("purged", 29), ("purged", 30)]


def test_a_stopped_night_is_finished_by_the_next_run(spark, started, monkeypatch):
    day = dt.date(2025, 6, 14)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(B, "build_summaries", stop)
        with pytest.raises(RuntimeError):
            night(spark, started.root, day)
    failed = started.read("run_log").filter("status = 'error'").collect()
    assert [(r.stage, r.message) for r in failed] == [("build", "stopped for the test")]
    assert night(spark, started.root, day) == []  # everything has landed already
    whole = tables(started)
    B.build_summaries(started)
    B.refresh_snapshot(started, dt.date(2025, 6, 13))
    assert tables(started) == whole
