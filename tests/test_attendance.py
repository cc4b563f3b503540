"""Distinct farmers from stored days, and the churn model. All deliveries are made for the test."""

import datetime as dt
import os
import random

from creamline import jobs
from creamline.operators import attendance as A
from creamline.operators.churn import churn_risk
from creamline.operators.conform import conform_deliveries
from creamline.operators.summaries import monthly_farmer_summary
from creamline.sources.store import Warehouse
from creamline.sources.tables import SourceTables
from helpers import deliveries


def test_any_range_of_days_from_days_added_one_after_the_other(spark, scratch):
    rng, day = random.Random(3), dt.date(2025, 1, 28)
    rows = [dict(mcs_date=day + dt.timedelta(days=rng.randint(0, 35)), vendor=f"F{rng.randint(0, 9)}",
                 zone=rng.choice(["North", "South"])) for _ in range(60)]
    rows += [dict(mcs_date=day, vendor="dummy", farmer_code="9999"), dict(mcs_date=day, vendor=None)]
    conformed = conform_deliveries(deliveries(spark, rows)).cache()
    wh = Warehouse.create(spark, "days", parent=scratch)
    for first, last in ((0, 9), (10, 20), (21, 35), (21, 35)):  # the last part twice
        A.add_days(wh, conformed.filter(f"datediff(proc_date, date'{day}') between {first} and {last}"))
    stored = wh.read(A.TABLE)
    for first, last in ((0, 0), (3, 4), (0, 35), (2, 30), (4, 12), (40, 50)):
        low, high = (day + dt.timedelta(days=n) for n in (first, last))
        inside = [r for r in rows[:60] if low <= r["mcs_date"] <= high]
        assert A.farmers_between(stored, low, high).first()[0] == len({r["vendor"] for r in inside})
        by_zone = {r.zone: r.farmers for r in A.farmers_between(stored, low, high, ["zone"]).collect()}
        assert by_zone == {z: len({r["vendor"] for r in inside if r["zone"] == z}) for z in {r["zone"] for r in inside}}


def test_churn_risk_against_the_real_next_month(spark, data_root):
    """Churned farmers rank above staying ones, and the mean risk is near the share that left."""
    folder = os.path.join(data_root, "sf0.01")
    risk = {r.farmer_code: r.churn_probability for r in jobs.farmer_churn_risk(spark, folder).collect()}
    later = monthly_farmer_summary(conform_deliveries(SourceTables(spark, folder).deliveries()))
    stay = {r.farmer_code for r in later.filter("yr = 2025 and mth = 6 and farmer_code_seq != '9999'").collect()}
    left, kept = ([p for f, p in risk.items() if (f in stay) == s] for s in (False, True))
    assert len(risk) >= 100 and left and kept and all(0 <= p <= 1 for p in risk.values())
    order = sum((a > b) + (a == b) / 2 for a in left for b in kept) / (len(left) * len(kept))
    assert order >= 0.7
    assert abs(sum(risk.values()) / len(risk) - len(left) / len(risk)) <= 0.1


def test_churn_risk_without_anyone_who_left(spark):
    rows = conform_deliveries(deliveries(spark, [dict(vendor=f"F{i}", mcs_date=dt.date(2025, m, 3)) for i in range(3) for m in (4, 5)]))
    risk = churn_risk(rows, monthly_farmer_summary(rows), dt.date(2025, 5, 31)).collect()
    assert [round(r.churn_probability, 3) for r in risk] == [0.2] * 3  # 0 of 3 left, smoothed
    assert churn_risk(rows.limit(0), monthly_farmer_summary(rows.limit(0)), dt.date(2025, 5, 31)).collect() == []
