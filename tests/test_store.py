"""Tables across sessions, complete replacement, and runs that stop halfway."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creamline.operators import serving
from creamline.operators.conform import conform_deliveries
from creamline.operators.snapshot import SNAPSHOT_COLUMNS
from creamline.plans import batch, loading
from creamline.sources.store import Warehouse
from helpers import deliveries, monthly_farmers


def test_reopened_warehouse_runs_further_nights(spark, scratch):
    day = lambda d, m=6: dt.date(2025, m, d)
    src = deliveries(spark, [dict(mcs_date=day(d)) for d in (1, 2, 3)] + [dict(mcs_date=day(9, 3))])
    first = Warehouse.create(spark, "nights", parent=scratch)
    batch.nightly_run(first, src.filter(F.col("mcs_date") < F.lit(day(3))), day(2))
    again = Warehouse.open(spark, first.root)
    log = batch.nightly_run(again, src, day(3)).collect()
    assert [r["status"] for r in log] == ["ok"] * 4
    assert {r["proc_date"] for r in again.read("raw").collect()} == {day(1), day(2), day(3)}
    assert loading.purge_raw_days(Warehouse.open(spark, first.root), dt.date(2025, 9, 30)).count() == 3
    assert Warehouse.open(spark, first.root).read("raw").count() == 0


def test_month_whose_incidents_vanish_is_empty(spark, scratch):
    wh = Warehouse.create(spark, "incidents", parent=scratch)
    wh.replace_partitions(conform_deliveries(deliveries(spark, [dict(fat=2.0)])), "raw")
    batch.build_summaries(wh)
    assert wh.read("quality_incidents").count() == 1
    wh.replace_partitions(conform_deliveries(deliveries(spark, [dict(fat=4.0)])), "raw")
    batch.build_summaries(wh, months=[(2025, 6)])
    assert wh.read("quality_incidents").count() == 0


def test_stop_between_write_and_publication_loses_nothing(spark, scratch, monkeypatch):
    wh = Warehouse.create(spark, "stop", parent=scratch)
    wh.replace_partitions(conform_deliveries(deliveries(spark, [dict(qty_ltr=1.0)])), "raw")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(wh, "_publish", stop)
        wh.replace_partitions(conform_deliveries(deliveries(spark, [dict(qty_ltr=2.0)])), "raw")
    assert [r["qty_ltr"] for r in Warehouse.open(spark, wh.root).read("raw").collect()] == [1.0]


def test_latest_month_counts_dummy_rows(spark):
    mf = monthly_farmers(spark, [dict(mth=6), dict(mth=7, farmer_code_seq="9999")])
    assert tuple(serving.network_farmers(mf).first()) == (202507, 202506, 0, 1)


def test_growth_is_rounded_and_compared_exactly(spark):
    def snapshot(values):
        rows = spark.createDataFrame([(f"c{i}", v) for i, v in enumerate(values)], "hpc_plant_key string, yoy_growth_pct double")
        fixed = dict(region=F.lit("R"), zone=F.lit("Z"), hpc_name=F.lit("n"), mtd=F.lit(1.0), lymtd=F.lit(1.0))
        return rows.withColumns(fixed)

    assert set(snapshot([0.0]).columns) <= set(SNAPSHOT_COLUMNS)
    assert serving.worst_yoy_centres(snapshot([-0.3005])).first()["yoy"] == -30.1
    assert serving.region_yoy_ranking(snapshot([-0.05] * 7 + [-0.06, -0.04, -0.07, -0.03])).count() == 0


def test_one_schema_for_partitions_written_in_different_layouts(spark, scratch):
    wh = Warehouse.create(spark, "layouts", parent=scratch)
    month = lambda m, columns, *values: spark.createDataFrame([(2025, m, *values)], f"yr int, mth int, {columns}")
    read = lambda: {r.mth: r.asDict() for r in wh.read("monthly_centre").collect()}
    wh.replace_partitions(month(1, "n int, f float", 7, 0.5), "monthly_centre")
    wh.replace_partitions(month(2, "n long, extra string", 2**40, "x"), "monthly_centre")
    wh.replace_partitions(month(3, "f int", 3), "monthly_centre")  # hides no column of other months
    rows = read()
    assert [(rows[m]["n"], rows[m]["f"], rows[m]["extra"]) for m in (1, 2, 3)] == [
        (7, 0.5, None), (2**40, None, "x"), (None, 3.0, None)]
    for bad in ("n string", "n double", "extra long"):  # a long is not exact as a double
        with pytest.raises(ValueError, match="reconciled"):
            wh.replace_partitions(month(4, bad, None), "monthly_centre")
    assert read() == rows
    wh.truncate("monthly_centre")
    wh.replace_partitions(month(4, "n string", "free again"), "monthly_centre")
    assert read()[4]["n"] == "free again"
