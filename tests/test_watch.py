"""Region trend and lapse watch on hand-made rows."""

import datetime as dt

from creamline.operators import cohorts, serving, summaries
from creamline.operators.conform import conform_deliveries
from helpers import deliveries, monthly_farmers

AS_OF = dt.date(2025, 6, 30)


def test_lapse_watch_boundary(spark):
    days = {"half": [10, 10, 10, 5], "above": [10, 10, 10, 6], "stopped": [3, 0, 0, 0], "new": [0, 0, 0, 4]}
    rows = [dict(farmer_code=f, mth=3 + i, delivery_days=n, hpc_plant_key=f"c{i}")
            for f, months in days.items() for i, n in enumerate(months) if n]
    rows += [dict(farmer_code="dummy", farmer_code_seq="9999", mth=4), dict(farmer_code="old", mth=2)]
    got = {r.farmer_code: (r.hpc_plant_key, r.delivery_days, r.prior_avg_days, r.drop_pct)
           for r in cohorts.farmer_lapse_watch(monthly_farmers(spark, rows), AS_OF).collect()}
    assert got == {"half": ("c3", 5, 10.0, 50.0), "stopped": ("c0", 0, 1.0, 100.0)}


def test_region_trend_sums_to_plant_trend(spark):
    rows = [dict(mcs_date=AS_OF - dt.timedelta(days=d), region=r, vendor=f"V{d}{r}") for d in (0, 1, 90, 91) for r in ("A", "B", None)]
    daily = summaries.daily_centre_summary(conform_deliveries(deliveries(spark, rows)))
    region = serving.region_trend(daily, AS_OF).collect()
    plant = serving.plant_trend(daily, AS_OF).collect()
    assert {r.proc_date for r in region} == {AS_OF - dt.timedelta(days=d) for d in (0, 1, 90)}
    assert sum(r.qty_ltr for r in region) == sum(r.qty_ltr for r in plant) == 90.0
    assert {r.avg_fat for r in region} == {4.0}
