"""Boundary rules on rows built by the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from creamline.functions.codes import is_dummy_vendor, milk_type_label
from creamline.functions.dates import months_back_rolling
from creamline.operators import cohorts as C
from creamline.operators import snapshot as SN
from creamline.operators import summaries as S
from creamline.operators.conform import conform_deliveries
from creamline.operators.ranking import kth_smallest
from helpers import deliveries, monthly_farmers


def collect_one(df, col):
    return [r[col] for r in df.collect()]


# ----------------------------------------------------------------- incidents

def test_quality_minimums_are_strict_and_nulls_never_fail(spark):
    rows = conform_deliveries(deliveries(spark, [
        dict(fat=3.5, snf=8.0),     # exactly on both minimums: passes
        dict(fat=3.4, snf=7.9),     # fails both
        dict(fat=None, snf=7.9),    # only snf can fail
        dict(fat=None, snf=8.5),    # nothing fails
        dict(fat=3.4, snf=None),
    ]))
    two = {r["txn_id"]: r["incident_type"] for r in S.quality_incidents(rows).collect()}
    three = {r["txn_id"]: r["incident_type"] for r in S.quality_incidents(rows, scheme="three").collect()}
    assert two == {2: "LOW_FAT", 3: "LOW_SNF", 5: "LOW_FAT"}
    assert three == {2: "LOW_FAT_SNF", 3: "LOW_SNF", 5: "LOW_FAT"}


def test_null_fat_keeps_its_weight_in_the_average(spark):
    rows = conform_deliveries(deliveries(spark, [dict(fat=4.0, qty_kg=10.0), dict(fat=None, qty_kg=10.0)]))
    r = S.daily_centre_summary(rows).first()
    assert r["avg_fat"] == 2.0
    assert r["quality_incidents"] == 0


def test_zero_kilograms_give_null_averages(spark):
    rows = conform_deliveries(deliveries(spark, [dict(qty_kg=0.0, qty_ltr=0.0, fat_kg=0.0)]))
    r = S.daily_centre_summary(rows).first()
    assert r["avg_fat"] is None and r["rate_per_ltr"] is None and r["cost_per_fat_kg"] is None


def test_ties_round_half_away_from_zero(spark):
    # 40.50375 per litre exactly: the tie must go up, whatever its binary error.
    rows = conform_deliveries(deliveries(spark, [dict(net_price=162.015, qty_ltr=4.0)]))
    assert S.daily_centre_summary(rows).first()["rate_per_ltr"] == 40.5038


def test_milk_codes(spark):
    df = spark.createDataFrame([("CGM",), ("BGM",), (None,), ("XYZ",)], "d string")
    assert collect_one(df.select(milk_type_label("d").alias("m")), "m") == ["Cow", "Buffalo", "Unknown", "XYZ"]


def test_dummy_vendor_codes(spark):
    df = spark.createDataFrame([("40000009999",), ("9999",), ("19998",), (None,)], "c string")
    assert collect_one(df.select(is_dummy_vendor("c").alias("d")), "d") == [True, True, False, False]


# ------------------------------------------------------------------ versions

def test_newest_version_wins_then_quantity(spark):
    t0 = dt.datetime(2025, 6, 10, 8)
    rows = conform_deliveries(deliveries(spark, [
        dict(txn_id=7, qty_ltr=5.0, entered_at=t0),
        dict(txn_id=7, qty_ltr=6.0, entered_at=t0 + dt.timedelta(days=3)),  # restated later
        dict(txn_id=8, qty_ltr=5.0, entered_at=t0),
        dict(txn_id=8, qty_ltr=9.0, entered_at=t0),                           # same time, more litres
    ]))
    got = {r["txn_id"]: r["qty_ltr"] for r in rows.collect()}
    assert got == {7: 6.0, 8: 9.0}


def test_restated_day_moves_the_row(spark):
    rows = conform_deliveries(deliveries(spark, [
        dict(txn_id=1, mcs_date=dt.date(2025, 6, 1), entered_at=dt.datetime(2025, 6, 1, 9)),
        dict(txn_id=1, mcs_date=dt.date(2025, 6, 2), entered_at=dt.datetime(2025, 6, 5, 9)),
    ]))
    assert collect_one(rows, "proc_date") == [dt.date(2025, 6, 2)]


# ------------------------------------------------------------ farmer health

def _health(spark, cur, prev, **kw):
    rows = [dict(mth=6, farmer_code=f, delivery_days=d) for f, d in cur]
    rows += [dict(mth=5, farmer_code=f, delivery_days=d) for f, d in prev]
    return C.farmer_health(monthly_farmers(spark, rows), dt.date(2025, 6, 30), **kw).first()


def test_consistency_boundaries(spark):
    r = _health(spark, [("a", 9), ("b", 10), ("c", 19), ("d", 20)], [])
    assert (r["irregular"], r["consistent"], r["total_farmers"]) == (1, 1, 4)
    assert r["attrition_pct"] == 0.0  # no farmers last month


def test_segments_at_their_boundaries(spark):
    # acquired == churned is not Growing; 3 of 20 churned is exactly 15%: not Churning
    prev = [(f"p{i}", 20) for i in range(20)]
    cur = [(f"p{i}", 20) for i in range(3, 20)] + [("n1", 5), ("n2", 5), ("n3", 5)]
    r = _health(spark, cur, prev)
    assert (r["acquired"], r["churned"]) == (3, 3)
    assert r["segment"] == "Stable"  # 17 of 20 consistent
    # exactly 60% consistent is Stable
    r = _health(spark, [("a", 20), ("b", 20), ("c", 20), ("d", 5), ("e", 5)],
                [("a", 20), ("b", 20), ("c", 20), ("d", 5), ("e", 5)])
    assert r["segment"] == "Stable" and r["consistency_pct"] == 60.0


def test_dummy_farmers_only_in_the_all_codes_variant(spark):
    rows = [dict(mth=6, farmer_code="a", delivery_days=3),
            dict(mth=6, farmer_code="x", farmer_code_seq="9999", delivery_days=3),
            dict(mth=6, farmer_code="y", farmer_code_seq=None, delivery_days=3)]
    mf = monthly_farmers(spark, rows)
    assert C.farmer_health(mf, dt.date(2025, 6, 30)).first()["total_farmers"] == 1
    assert C.farmer_health(mf, dt.date(2025, 6, 30), real_only=False).first()["total_farmers"] == 3


# ------------------------------------------------------------------ periods

def _bounds(spark, day):
    bounds = SN.period_bounds(F.lit(day))
    return spark.range(1).select(*[bound.alias(name) for name, bound in bounds.items()]).first()


def test_rolling_month_lookback(spark):
    r = spark.range(1).select(months_back_rolling(F.lit(dt.date(2026, 5, 31)), 3).alias("d")).first()
    assert r["d"] == dt.date(2026, 3, 3)
    assert _bounds(spark, dt.date(2025, 5, 31))["look0"] == dt.date(2025, 3, 3)


def test_last_month_to_date_may_reach_this_month(spark):
    b = _bounds(spark, dt.date(2025, 3, 31))
    assert (b["lm0"], b["lmtd_end"]) == (dt.date(2025, 2, 1), dt.date(2025, 3, 3))


def test_leap_day_clamps_last_year_but_not_its_divisor(spark):
    b = _bounds(spark, dt.date(2024, 2, 29))
    assert b["lymtd_end"] == dt.date(2023, 2, 28) and b["d"] == 29
    rows = conform_deliveries(deliveries(spark, [
        dict(mcs_date=dt.date(2023, 2, 28), qty_ltr=2800.0), dict(mcs_date=dt.date(2024, 2, 29), qty_ltr=29.0)]))
    z = SN.zone_summary(S.daily_centre_summary(rows), dt.date(2024, 2, 29)).first()
    assert (z["mtd"], z["lymtd"]) == (1.0, 100.0)  # last year divided by its 28 days


def test_january_compares_with_december(spark):
    b = _bounds(spark, dt.date(2025, 1, 15))
    assert (b["lm0"], b["lm_end"]) == (dt.date(2024, 12, 1), dt.date(2024, 12, 31))


def test_centre_without_rows_this_month(spark):
    rows = conform_deliveries(deliveries(spark, [dict(mcs_date=dt.date(2025, 5, 20))]))
    s = SN.period_snapshot(S.daily_centre_summary(rows), dt.date(2025, 6, 30)).first()
    assert s["mtd"] == 0 and s["mtd_avg_fat"] is None and s["mtd_payout"] is None and s["mtd_rate"] is None
    assert s["lymtd"] == 0 and s["yoy_growth_pct"] is None and s["yoy_lpd_diff"] == s["mtd"]


# ------------------------------------------------------------ rank thresholds

@pytest.mark.parametrize("n,expect", [(1, (1, 1)), (2, (1, 1)), (10, (3, 6))])
def test_threshold_ranks(spark, n, expect):
    rows = [dict(farmer_code=f"f{i}", delivery_days=i + 1, total_net_price=1000.0 * (i + 1)) for i in range(n)]
    t = C.rfm_threshold_values(monthly_farmers(spark, rows), dt.date(2025, 6, 30))
    assert (t["f_low"], t["f_high"]) == tuple(float(k) for k in expect)


def test_null_payouts_rank_first_and_fall_back(spark):
    rows = [dict(farmer_code=f"f{i}", delivery_days=5, total_net_price=None) for i in range(6)]
    rows += [dict(farmer_code="g", delivery_days=5, total_net_price=7000.0)]
    t = C.rfm_threshold_values(monthly_farmers(spark, rows), dt.date(2025, 6, 30))
    assert (t["m_low"], t["m_high"]) == (1000.0, 5000.0)


def test_ranks_are_exact_when_a_coarse_sketch_needs_several_passes(spark, monkeypatch):
    import random
    from creamline.operators import ranking
    monkeypatch.setattr(ranking, "SKETCH_ACCURACY", 20)
    rnd = random.Random(3)
    values = [float(rnd.randint(0, 500)) for _ in range(3000)] + [None] * 40
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ks = [1, 40, 41, 1000, 2000, 3040]
    got = kth_smallest(df, "v", ks, nulls_first=True)
    ordered = [None] * 40 + sorted(v for v in values if v is not None)
    assert got == [ordered[k - 1] for k in ks]


# ------------------------------------------------------------- scoped views

def test_scorecard_scope_and_milk_filters(spark):
    from creamline.operators.serving import scorecard
    mc = spark.createDataFrame(
        [(2025, 5, "A_1", "Cow", 310.0, 4.0, 8.5, 1000.0, 12.4), (2025, 5, "B_1", "Buffalo", 620.0, 6.0, 9.0, 2000.0, 37.2),
         (2025, 6, "A_1", "Cow", 1.0, 4.0, 8.5, 1.0, 1.0)],
        "yr int, mth int, hpc_plant_key string, milk_type string, total_qty_ltr double, avg_fat double, "
        "avg_snf double, total_net_price double, total_fat_kg double")
    mf = monthly_farmers(spark, [dict(mth=5, hpc_plant_key="A_1", farmer_code="f1", milk_type="Cow"),
                                 dict(mth=5, hpc_plant_key="B_1", farmer_code="f2", milk_type="Buffalo")])
    cols = SN.SNAPSHOT_COLUMNS
    snap = spark.createDataFrame(
        [tuple({"hpc_plant_key": k, "zone": z, "region": "R", "plant_code": p}.get(c) for c in cols)
         for k, z, p in (("A_1", "N", "A"), ("B_1", "S", "B"))], SN.snapshot_schema(None))
    whole = {r["period"]: r for r in scorecard(mc, mf, snap).collect()}["lm"]
    assert whole["hpc_productivity"] == 15.0 and whole["farmers_per_hpc"] == 1.0
    north = {r["period"]: r for r in scorecard(mc, mf, snap, scope={"zone": "N"}).collect()}["lm"]
    cow = {r["period"]: r for r in scorecard(mc, mf, snap, milk_type="Cow").collect()}["lm"]
    assert north["hpc_productivity"] == 10.0 and north["fat"] == 4.0
    assert cow["hpc_productivity"] == 10.0 and cow["farmer_productivity"] == 10.0


def test_recent_days_without_the_older_history(spark):
    """Deliveries restated into and out of the window, late ones, and repeats; all made for the test."""
    from creamline.operators.conform import conform_from
    at = lambda m, d: dt.datetime(2025, m, d, 9)
    old, new = dt.date(2025, 1, 5), dt.date(2025, 6, 5)
    rows = [dict(txn_id=1, mcs_date=old, entered_at=at(1, 5)), dict(txn_id=1, mcs_date=new, entered_at=at(6, 7)),   # into it
            dict(txn_id=2, mcs_date=new, entered_at=at(6, 5)), dict(txn_id=2, mcs_date=old, entered_at=at(6, 8)),   # out of it
            dict(txn_id=3, mcs_date=old, entered_at=at(1, 5)), dict(txn_id=4, mcs_date=new, entered_at=at(2, 1)),   # entered ahead
            dict(txn_id=5, mcs_date=new, entered_at=at(6, 6), qty_ltr=1.0), dict(txn_id=5, mcs_date=new, entered_at=at(6, 6), qty_ltr=2.0)]
    src = deliveries(spark, rows)
    whole = conform_deliveries(src).filter("proc_date >= '2025-06-01'").collect()
    assert sorted(map(str, conform_from(src, dt.date(2025, 6, 1)).collect())) == sorted(map(str, whole))
    assert {r.txn_id for r in whole} == {1, 4, 5}
    assert conform_from(src, dt.date(2025, 7, 1)).count() == 0
