"""Forecast litres and moves between centres. All deliveries but those of the data folder are made for the test."""

import datetime as dt
import os
import random

from creamline import jobs
from creamline.operators.conform import conform_deliveries
from creamline.operators.forecast import centre_litres, volume_forecast
from creamline.operators.movements import farmer_movements
from creamline.sources.tables import SourceTables
from helpers import deliveries

AS_OF = dt.date(2025, 5, 31)


def test_forecast_against_the_real_fortnight(spark, data_root):
    """Nearer to the real litres than last week's same weekday, and most of them are in the range."""
    folder = os.path.join(data_root, "sf0.01")
    ahead = jobs.centre_volume_forecast(spark, folder).collect()
    real = {(r.hpc_plant_key, r.proc_date): r.litres / 1e4
            for r in centre_litres(conform_deliveries(SourceTables(spark, folder).deliveries())).collect()}
    assert len(ahead) >= 20 * 14 and len({(r.hpc_plant_key, r.proc_date) for r in ahead}) == len(ahead)
    assert {r.proc_date for r in ahead} == {AS_OF + dt.timedelta(days=n) for n in range(1, 15)}
    assert all(0 <= r.low_ltr <= r.expected_ltr <= r.high_ltr for r in ahead)
    at = lambda r, back=0: real.get((r.hpc_plant_key, r.proc_date - dt.timedelta(days=back)), 0.0)
    repeated = sum(abs(at(r) - at(r, 7 if (r.proc_date - AS_OF).days <= 7 else 14)) for r in ahead)
    assert sum(abs(at(r) - r.expected_ltr) for r in ahead) <= 0.9 * repeated
    assert sum(r.low_ltr <= at(r) <= r.high_ltr for r in ahead) >= 0.7 * len(ahead)
    assert sum(r.high_ltr - r.low_ltr for r in ahead) <= 3 * repeated


def test_forecast_of_new_quiet_and_closed_centres(spark):
    day = lambda back: AS_OF - dt.timedelta(days=back)
    rows = [dict(mcs_date=day(n), hpc_code="new", qty_ltr=50.0) for n in range(5)]
    rows += [dict(mcs_date=day(n), hpc_code="quiet", qty_ltr=None if n else 9.0) for n in range(0, 50, 10)]
    rows += [dict(mcs_date=day(28), hpc_code="closed"), dict(mcs_date=day(27), hpc_code="open"), dict(hpc_code="open", mcs_date=day(55))]
    litres = centre_litres(conform_deliveries(deliveries(spark, rows)))
    got = {r.hpc_plant_key[5:]: (r.low_ltr, r.expected_ltr, r.high_ltr) for r in volume_forecast(litres, AS_OF, days=1).collect()}
    assert got == {"new": (50.0, 50.0, 50.0), "quiet": (0.0, 0.0, 0.0), "open": (0.0, 0.0, 0.0)}
    assert volume_forecast(litres.limit(0), AS_OF).collect() == []


def test_movements_equal_a_walk_through_each_farmers_months(spark):
    rng = random.Random(6)
    rows = [dict(mcs_date=dt.date(2024 + m // 12, m % 12 + 1, rng.randint(1, 28)), vendor=f"F{f}", hpc_code=rng.choice("abc"),
                 qty_ltr=rng.choice([None, 1.0, 2.5, 4.0])) for f in range(12) for m in range(10, 16) for _ in range(rng.randint(0, 4))]
    rows += [dict(vendor=None), dict(vendor="F1", farmer_code="9999", hpc_code="z", qty_ltr=900.0), dict(vendor="F2", farmer_code=None, hpc_code="z")]
    months = {}
    for r in rows[:-3]:
        of_month = months.setdefault((r["vendor"], r["mcs_date"].year, r["mcs_date"].month), {})
        of_month[r["hpc_code"]] = of_month.get(r["hpc_code"], 0) + (r["qty_ltr"] or 0)
    want, last = {}, {}
    for (farmer, yr, mth), litres in sorted(months.items()):
        main, total = min(litres, key=lambda c: (-litres[c], c)), sum(litres.values())
        before, last[farmer] = last.get(farmer), (main, total)
        if before and before[0] != main:
            n, a, b = want.get((yr, mth, before[0], main), (0, 0, 0))
            want[yr, mth, before[0], main] = (n + 1, a + before[1], b + total)
    got = farmer_movements(conform_deliveries(deliveries(spark, rows))).collect()
    assert want and {(r.yr, r.mth, r.from_key[5:], r.to_key[5:]): (r.farmers, r.litres_before, r.litres_after) for r in got} == want
