"""Farmer retention per centre, RFM scoring and lifecycle states.

All inputs are monthly farmer summary rows (one row per farmer and month,
listed under one centre). A farmer-centre *pair* is active in a month when it
has a row with delivery days > 0. Month comparisons are pair joins expressed
as a grouped union (this month against last) or as left-anti joins (lapsed
farmers); none of them collects a centre's farmers in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creamline.functions.codes import is_real_farmer
from creamline.functions.dates import py_prev_month, ym_index
from creamline.functions.numeric import round_half_up, round_ratio
from creamline.operators.ranking import kth_smallest

PAIR = ["farmer_code", "hpc_plant_key"]

# RFM cut points used when the month gives none (no farmers, or a zero value).
DEFAULT_THRESHOLDS = {"f_low": 10.0, "f_high": 20.0, "m_low": 1000.0, "m_high": 5000.0}


def in_month(yr: int, mth: int) -> Column:
    return (F.col("yr") == F.lit(yr)) & (F.col("mth") == F.lit(mth))


def active_rows(mf: DataFrame, real_only: bool = True) -> DataFrame:
    rows = mf.filter(F.col("delivery_days") > 0)
    return rows.filter(is_real_farmer()) if real_only else rows


# --------------------------------------------------------------- farmer health

def farmer_health(mf: DataFrame, as_of: dt.date, consistent_days: int = 20,
                  irregular_days: int = 10, real_only: bool = True) -> DataFrame:
    """Per-centre retention of this month's pairs against last month's.

    ``real_only=False`` keeps dummy and unsequenced farmers in every count.
    """
    y, m = as_of.year, as_of.month
    py, pm = py_prev_month(y, m)
    base = active_rows(mf, real_only)
    cur = base.filter(in_month(y, m)).select(*PAIR, F.lit(1).alias("c"), F.lit(0).alias("p"),
                                             "delivery_days")
    prev = base.filter(in_month(py, pm)).select(*PAIR, F.lit(0).alias("c"), F.lit(1).alias("p"),
                                                F.lit(None).cast("long").alias("delivery_days"))
    both = cur.unionByName(prev)
    # A pair with a null part never matches: keep its sides apart.
    solo = F.when(F.col("farmer_code").isNull() | F.col("hpc_plant_key").isNull(), F.col("c"))
    pairs = both.groupBy(*PAIR, solo.alias("_solo")).agg(
        F.max("c").alias("c"), F.max("p").alias("p"), F.max("delivery_days").alias("days"))
    c, p, days = F.col("c") == 1, F.col("p") == 1, F.col("days")
    per = pairs.groupBy("hpc_plant_key").agg(
        F.count_if(c).alias("total_farmers"),
        F.count_if(c & (days >= consistent_days)).alias("consistent"),
        F.count_if(c & (days > 0) & (days < irregular_days)).alias("irregular"),
        F.count_if(p & ~c).alias("churned"),
        F.count_if(c & ~p).alias("acquired"),
        F.count_if(p).alias("_prev"),
    )
    total, churned, prev_n = F.col("total_farmers"), F.col("churned"), F.col("_prev")
    segment = (F.when(F.col("acquired") > churned, "Growing")
               .when(churned * 100 / F.greatest(prev_n, F.lit(1)) > 15, "Churning")
               .when(F.col("consistent") * 100 / F.greatest(total, F.lit(1)) >= 60, "Stable")
               .otherwise("At Risk"))
    return per.select(
        F.lit(as_of).alias("snapshot_date"), "hpc_plant_key", "total_farmers", "consistent",
        "irregular",
        F.coalesce(round_ratio(F.col("consistent") * 100, total, 1), F.lit(0.0)).alias("consistency_pct"),
        "churned", "acquired",
        (F.col("acquired") - churned).alias("net_change"),
        F.coalesce(round_ratio(churned * 100, prev_n, 1), F.lit(0.0)).alias("attrition_pct"),
        segment.alias("segment"),
    )


# ------------------------------------------------------------------------- RFM

def rfm_threshold_values(mf: DataFrame, as_of: dt.date) -> dict:
    """Tertile cut points of delivery days and payout among the month's active
    real farmers (k-th smallest with k = max(1, n div 3) and max(1, 2n div 3);
    payouts rank nulls first). Null or zero values fall back to the defaults."""
    rows = active_rows(mf).filter(in_month(as_of.year, as_of.month))
    rows = rows.select("delivery_days", "total_net_price")
    n = rows.count()
    k1, k2 = max(1, n // 3), max(1, (2 * n) // 3)
    if n:
        f_low, f_high = kth_smallest(rows, "delivery_days", [k1, k2])
        m_low, m_high = kth_smallest(rows, "total_net_price", [k1, k2], nulls_first=True)
    else:
        f_low = f_high = m_low = m_high = None
    got = {"f_low": f_low, "f_high": f_high, "m_low": m_low, "m_high": m_high}
    out = {k: float(v) if v else DEFAULT_THRESHOLDS[k] for k, v in got.items()}
    out["n"] = n
    return out


def rfm_thresholds(mf: DataFrame, as_of: dt.date) -> DataFrame:
    t = rfm_threshold_values(mf, as_of)
    return mf.sparkSession.createDataFrame(
        [(t["f_low"], t["f_high"], t["m_low"], t["m_high"], t["n"])],
        "f_low double, f_high double, m_low double, m_high double, n long")


RFM_COLUMNS = ["snapshot_date", "farmer_code", "farmer_name", "hpc_plant_key", "region", "zone",
               "plant_code", "milk_type", "r_score", "f_score", "m_score", "rfm_score", "tier",
               "total_qty_ltr", "total_payout", "delivery_days", "avg_fat", "lpd"]


def _tier(r: Column, f: Column, m: Column) -> Column:
    return (F.when((r == 3) & (f == 3) & (m >= 2), "Champion")
            .when((r == 3) & (f >= 2), "Loyal")
            .when(r == 3, "At Risk")
            .when(r == 2, "Dormant")
            .otherwise("Churned"))


def _score(x: Column, low: float, high: float) -> Column:
    return F.when(x >= F.lit(high), 3).when(x >= F.lit(low), 2).otherwise(1)


def farmer_rfm(mf: DataFrame, snap: DataFrame, as_of: dt.date, thresholds: dict,
               variant: str = "full") -> DataFrame:
    """RFM rows of active (R=3), dormant (R=2) and churned (R=1) farmers.

    Only farmers of centres in the snapshot ``snap`` are scored.
    ``variant='two_state'`` keeps dummy farmers, has no churned branch and
    shows dormant farmers with zero volumes.
    """
    if variant not in ("full", "two_state"):
        raise ValueError(f"unknown RFM variant {variant!r}")
    y, m = as_of.year, as_of.month
    p1 = py_prev_month(y, m)
    p2 = py_prev_month(y, m, 2)
    full = variant == "full"
    any_active = active_rows(mf, real_only=False)
    base = active_rows(mf, real_only=full)
    centres = snap.select("hpc_plant_key", F.col("plant_code").alias("_s_plant"),
                          F.col("region").alias("_s_region"), F.col("zone").alias("_s_zone"))
    scored = base.join(centres, "hpc_plant_key")

    act = scored.filter(in_month(y, m))
    active = act.select(
        "farmer_code", "farmer_name", "hpc_plant_key", "region", "zone",
        F.col("_s_plant").alias("plant_code"), "milk_type", F.lit(3).alias("r_score"),
        _score(F.col("delivery_days"), thresholds["f_low"], thresholds["f_high"]).alias("f_score"),
        _score(F.col("total_net_price"), thresholds["m_low"], thresholds["m_high"]).alias("m_score"),
        "total_qty_ltr", F.col("total_net_price").alias("total_payout"), "delivery_days",
        "avg_fat", "lpd")

    now_pairs = any_active.filter(in_month(y, m)).select(*PAIR)
    dorm = scored.filter(in_month(*p1)).join(now_pairs, PAIR, "left_anti")
    zero = F.lit(0.0)
    dormant = dorm.select(
        "farmer_code", "farmer_name", "hpc_plant_key", F.col("_s_region").alias("region"),
        F.col("_s_zone").alias("zone"), F.col("_s_plant").alias("plant_code"), "milk_type",
        F.lit(2).alias("r_score"), F.lit(1).alias("f_score"), F.lit(1).alias("m_score"),
        F.col("total_qty_ltr") if full else zero.alias("total_qty_ltr"),
        F.col("total_net_price").alias("total_payout") if full else zero.alias("total_payout"),
        "delivery_days" if full else F.lit(0).cast("long").alias("delivery_days"),
        "avg_fat",
        "lpd" if full else zero.alias("lpd"))
    parts = [active, dormant]
    if full:
        recent_pairs = any_active.filter(in_month(y, m) | in_month(*p1)).select(*PAIR)
        gone = scored.filter(in_month(*p2)).join(recent_pairs, PAIR, "left_anti")
        parts.append(gone.select(
            "farmer_code", "farmer_name", "hpc_plant_key", F.col("_s_region").alias("region"),
            F.col("_s_zone").alias("zone"), F.col("_s_plant").alias("plant_code"), "milk_type",
            F.lit(1).alias("r_score"), F.lit(1).alias("f_score"), F.lit(1).alias("m_score"),
            "total_qty_ltr", F.col("total_net_price").alias("total_payout"), "delivery_days",
            "avg_fat", "lpd"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    r, f, mm = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return rows.select(
        F.lit(as_of).alias("snapshot_date"), "farmer_code", "farmer_name", "hpc_plant_key",
        "region", "zone", "plant_code", "milk_type",
        r.cast("int").alias("r_score"), f.cast("int").alias("f_score"), mm.cast("int").alias("m_score"),
        (r + f + mm).cast("int").alias("rfm_score"), _tier(r, f, mm).alias("tier"),
        "total_qty_ltr", "total_payout", F.col("delivery_days").cast("long").alias("delivery_days"),
        "avg_fat", "lpd")


def rfm_tier_counts(rfm: DataFrame) -> DataFrame:
    return rfm.groupBy("tier").agg(F.count(F.lit(1)).alias("farmers"))


def cohort_counts(mf: DataFrame, as_of: dt.date) -> DataFrame:
    """Active, dormant and churned-candidate pair counts (no snapshot join)."""
    y, m = as_of.year, as_of.month
    p1 = py_prev_month(y, m)
    p2 = py_prev_month(y, m, 2)
    any_active = active_rows(mf, real_only=False)
    real = active_rows(mf)
    now_pairs = any_active.filter(in_month(y, m)).select(*PAIR)
    recent_pairs = any_active.filter(in_month(y, m) | in_month(*p1)).select(*PAIR)
    tagged = (real.filter(in_month(y, m)).select(F.lit("active").alias("t"))
              .unionByName(real.filter(in_month(*p1)).join(now_pairs, PAIR, "left_anti")
                           .select(F.lit("dormant").alias("t")))
              .unionByName(any_active.filter(in_month(*p2)).join(recent_pairs, PAIR, "left_anti")
                           .select(F.lit("churned").alias("t"))))
    return tagged.agg(F.lit(as_of).alias("snapshot_date"),
                      *[F.count_if(F.col("t") == t).alias(t) for t in ("active", "dormant", "churned")])


# ------------------------------------------------------------ lifecycle states

def farmer_status_history(mf: DataFrame) -> DataFrame:
    """Lifecycle state of every active pair in every month of the history.

    Each active (pair, month) casts itself forward onto the two following
    months; grouping by (pair, month) then tells whether the pair was active
    in the month, the month before and the month before that, and a running
    count over the pair's (few) rows gives the months active so far.
    """
    act = active_rows(mf).select(*PAIR, ym_index(F.col("yr"), F.col("mth")).alias("m")).distinct()
    last = mf.agg(F.max(ym_index(F.col("yr"), F.col("mth"))).alias("_last"))
    cast = (act.select(*PAIR, "m", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("k"))
               .withColumn("m", F.col("m") + F.col("k"))
               .join(F.broadcast(last), F.col("m") <= F.col("_last")).drop("_last"))
    grid = cast.groupBy(*PAIR, "m").agg(
        F.max((F.col("k") == 0).cast("int")).alias("a0"),
        F.max((F.col("k") == 1).cast("int")).alias("a1"),
        F.max((F.col("k") == 2).cast("int")).alias("a2"))
    w = (Window.partitionBy(*PAIR).orderBy("m")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    grid = grid.withColumn("months_active", F.sum("a0").over(w).cast("long"))
    a0, a1, a2 = F.col("a0") == 1, F.col("a1") == 1, F.col("a2") == 1
    status = (F.when(a0 & a1, "retained")
              .when(a0 & (F.col("months_active") > 1), "returned")
              .when(a0, "new")
              .when(a1, "dormant")
              .when(a2, "churned"))
    return grid.select(
        (F.floor(F.col("m") / 12)).cast("int").alias("yr"),
        (F.col("m") % 12 + 1).cast("int").alias("mth"),
        "farmer_code", "hpc_plant_key", status.alias("status"), "months_active",
    ).filter(F.col("status").isNotNull())


# -------------------------------------------------------------- display views

def centre_attributes(snap: DataFrame) -> DataFrame:
    """One row per snapshot centre (greatest values if a centre repeats)."""
    return snap.groupBy("hpc_plant_key").agg(
        F.max("hpc_name").alias("hpc_name"), F.max("region").alias("region"),
        F.max("zone").alias("zone"), F.max("plant_code").alias("plant_code"))


def farmer_health_view(health: DataFrame, snap: DataFrame) -> DataFrame:
    cols = ["hpc_plant_key", "total_farmers", "consistent", "irregular", "consistency_pct",
            "churned", "acquired", "net_change", "attrition_pct", "segment"]
    return health.select(*cols).join(centre_attributes(snap), "hpc_plant_key")


def rfm_view(rfm: DataFrame, snap: DataFrame, name_chars: int = 40) -> DataFrame:
    from creamline.functions.codes import FAT_MIN, is_sample_account
    s = snap.select("hpc_plant_key", F.col("plant_code").alias("_s_plant"))
    rows = rfm.join(s, "hpc_plant_key").filter(
        F.col("farmer_name").isNotNull() & ~is_sample_account("farmer_name"))
    return rows.select(
        "farmer_code", F.substring("farmer_name", 1, name_chars).alias("farmer_name"),
        "hpc_plant_key", "region", "zone", F.col("_s_plant").alias("plant_code"), "tier",
        "milk_type", round_half_up("total_qty_ltr", 0).alias("total_qty_ltr"),
        round_half_up("total_payout", 0).alias("total_payout"), "delivery_days",
        round_half_up("avg_fat", 2).alias("avg_fat"), round_half_up("lpd", 1).alias("lpd"),
        F.coalesce((F.col("avg_fat") < FAT_MIN).cast("int"), F.lit(0)).alias("quality_risk"))


def farmer_lapse_watch(mf: DataFrame, as_of: dt.date) -> DataFrame:
    """Real farmers whose delivery days fell to half or less of their mean over the three months before.

    A month without a row counts as no delivery; name and centre come from the
    farmer's latest row in the four months.
    """
    before = F.lit(as_of.year * 12 + as_of.month) - (F.col("yr") * 12 + F.col("mth"))
    rows = mf.filter(is_real_farmer() & F.col("farmer_code").isNotNull()).withColumn("_before", before)
    days = lambda when: F.coalesce(F.sum(F.when(when, F.col("delivery_days"))), F.lit(0)).cast("long")
    place = ["hpc_plant_key", "farmer_name", "region", "zone"]
    per = rows.filter(F.col("_before").between(0, 3)).groupBy("farmer_code").agg(
        F.min_by(F.struct(*place), "_before").alias("_place"),
        days(F.col("_before") == 0).alias("delivery_days"), days(F.col("_before") > 0).alias("_prior"))
    average = F.col("_prior") / 3
    return per.filter((F.col("_prior") > 0) & (F.col("delivery_days") * 6 <= F.col("_prior"))).select(
        "_place.hpc_plant_key", "farmer_code", "_place.farmer_name", "_place.region", "_place.zone", "delivery_days",
        average.alias("prior_avg_days"), ((average - F.col("delivery_days")) / average * 100).alias("drop_pct"))
