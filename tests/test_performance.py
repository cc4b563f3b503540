"""Targets in force and actual values against the operators that handle one month at a time."""

import calendar
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from creamline import jobs
from creamline.functions.numeric import round_ratio
from creamline.operators.cohorts import farmer_health
from creamline.operators.performance import METRIC_COLUMNS
from creamline.operators.targets import KEY, apply_target_edits


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_targets_in_force_month_by_month(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    found = [r.asDict() for r in jobs.targets_in_force(spark, path).collect()]
    p = jobs.Prepared(spark, path, "performance")
    targets, edits = p.src.targets().cache(), p.src.target_edits().cache()
    months = sorted({(r["yr"], r["mth"]) for r in found})
    assert len(months) == p.table("monthly_centre").select("yr", "mth").distinct().count()
    for yr, mth in months[::4] + months[-1:]:
        end = dt.datetime(yr + mth // 12, mth % 12 + 1, 1, tzinfo=dt.timezone.utc)
        then = apply_target_edits(targets, edits.filter(F.col("edited_at") < F.lit(end)))
        want = {tuple(r[k] for k in KEY): r.target_value for r in then.collect()}
        assert {tuple(r[k] for k in KEY): r["target_value"] for r in found if (r["yr"], r["mth"]) == (yr, mth)} == want
    # the last month but one is last month's scorecard, and its attrition that of the farmer health table
    yr, mth = months[-2]
    card = {(r.scope_type, r.scope_value, r.milk_type): r for r in jobs.milk_type_scorecard(spark, path).filter("period = 'lm'").collect()}
    health = farmer_health(p.table("monthly_farmer"), dt.date(yr, mth, calendar.monthrange(yr, mth)[1]))
    lost = health.join(p.snapshot().select("hpc_plant_key").distinct(), "hpc_plant_key").agg(
        round_ratio(F.sum("churned") * 100, F.sum(F.expr("total_farmers - acquired + churned")), 1)).first()[0]
    compared = 0
    for r in found:
        if (r["yr"], r["mth"]) != (yr, mth):
            continue
        if r["metric_key"] == "attrition":
            if r["scope_type"] == "company":
                assert r["actual"] == lost
                compared += 1
        elif (row := card.get((r["scope_type"], r["scope_value"], r["milk_type"]))) and r["metric_key"] in METRIC_COLUMNS:
            assert r["actual"] == row[METRIC_COLUMNS[r["metric_key"]]]
            compared += 1
        low = r["metric_key"] in ("costPerKg", "attrition")
        fits = r["actual"] is not None and (r["actual"] <= r["target_value"] if low else r["actual"] >= r["target_value"])
        assert r["met"] == (None if r["actual"] is None else int(fits))
    assert compared > 5


def test_centre_attrition_is_that_of_its_health_row(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    rows = jobs.targets_vs_actuals(spark, path).filter("metric_key = 'attrition'").collect()
    health = farmer_health(jobs.Prepared(spark, path, "health").table("monthly_farmer"), dt.date(2025, 5, 31))
    want = {r.hpc_plant_key: r.attrition_pct for r in health.collect()}
    assert rows and all(r.actual == want.get(r.hpc_plant_key) for r in rows)
