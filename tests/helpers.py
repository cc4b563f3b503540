"""Small frames built by the tests."""

from __future__ import annotations

import datetime as dt

from creamline.sources.schemas import DELIVERIES

DEFAULTS = dict(
    mcs_date=dt.date(2025, 6, 10), plant="1101", hpc_code="101", hpc_name="Test Centre",
    plant_name="Test Plant", area="Area", region_code="R01", region="North Region", zone="North",
    route_code="7", shift="1", vendor="V1", farmer_code="1", farmer_name="Farmer One", milk_type=1,
    milk_type_desc="CGM", qty_ltr=10.0, qty_kg=10.3, fat=4.0, snf=8.5, fat_kg=0.412, snf_kg=0.876,
    base_price=400.0, mcc_incentive=4.0, qty_incentive=8.0, bonus=1.0, dumping_amt=None,
    net_price=396.0, entered_at=None,
)


def deliveries(spark, rows: list[dict]):
    """Source delivery rows; unspecified columns take :data:`DEFAULTS`."""
    out = []
    for i, r in enumerate(rows):
        rec = dict(DEFAULTS, txn_id=i + 1)
        rec.update(r)
        if rec["entered_at"] is None:
            d = rec["mcs_date"]
            rec["entered_at"] = dt.datetime(d.year, d.month, d.day, 8, 0)
        out.append(tuple(rec[f.name] for f in DELIVERIES.fields))
    return spark.createDataFrame(out, DELIVERIES)


MF_COLUMNS = ("yr int, mth int, farmer_code string, farmer_code_seq string, farmer_name string, "
              "hpc_plant_key string, hpc_code string, plant_code string, region string, zone string, "
              "milk_type string, days_in_month int, delivery_days long, total_qty_ltr double, "
              "avg_fat double, avg_snf double, total_fat_kg double, total_net_price double, "
              "avg_rate_per_ltr double, dumping_incidents long, lpd double")


def monthly_farmers(spark, rows: list[dict]):
    """Monthly farmer summary rows with defaults for unspecified columns."""
    base = dict(yr=2025, mth=6, farmer_code="F1", farmer_code_seq="1", farmer_name="Farmer",
                hpc_plant_key="1101_101", hpc_code="101", plant_code="1101", region="R", zone="Z",
                milk_type="Cow", days_in_month=30, delivery_days=5, total_qty_ltr=100.0, avg_fat=4.0,
                avg_snf=8.5, total_fat_kg=4.0, total_net_price=4000.0, avg_rate_per_ltr=40.0,
                dumping_incidents=0, lpd=3.333)
    names = [c.split()[0] for c in MF_COLUMNS.split(", ")]
    return spark.createDataFrame([tuple(dict(base, **r)[n] for n in names) for r in rows], MF_COLUMNS)
