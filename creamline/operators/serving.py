"""Dashboard result sets built from the summaries and the period snapshot.

Inputs are the warehouse tables: daily centre rows (``daily``), monthly
centre rows (``mc``), monthly farmer rows (``mf``), incidents, the period
snapshot of one date (``snap``, one row per centre) and the contact table.
"Latest month" lookups fetch one or two (yr, mth) values first, so the month
filters reach the partitioned tables as literals and prune partitions.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creamline.functions.codes import is_real_farmer
from creamline.functions.dates import py_prev_month, within_months, ym_number
from creamline.functions.numeric import (RATIO_OPERAND, dec, exact_ratio, exact_sum,
                                         round_half_even, round_half_up, round_ratio, sum_double)
from creamline.operators.ranking import top_k_per_group


# ------------------------------------------------------------------ helpers

def latest_months(df: DataFrame, n: int = 1) -> list[tuple[int, int]]:
    """The ``n`` greatest (yr, mth) present in ``df``, newest first."""
    rows = (df.select("yr", "mth").distinct()
              .orderBy(F.desc("yr"), F.desc("mth")).limit(n).collect())
    return [(r["yr"], r["mth"]) for r in rows]


def month_filter(months: list[tuple[int, int]]) -> Column:
    cond = F.lit(False)
    for y, m in months:
        cond = cond | ((F.col("yr") == F.lit(y)) & (F.col("mth") == F.lit(m)))
    return cond


def rows_of_latest_month(df: DataFrame) -> DataFrame:
    months = latest_months(df, 1)
    return df.filter(month_filter(months))


def stable_sum(c: Column | str) -> Column:
    """Sum of derived doubles that does not depend on addition order."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(38,12)")).cast("double")


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Columns of several one-row frames in one row (each frame holds one row)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def ranked(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` with a ``rank`` column (a top-k report)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def snapshot_centres(snap: DataFrame) -> DataFrame:
    return snap.select("hpc_plant_key").distinct()


# -------------------------------------------------------------- farmer counts

def farmers_per_centre(mf: DataFrame) -> DataFrame:
    rows = rows_of_latest_month(mf).filter(is_real_farmer())
    return rows.groupBy("hpc_plant_key").agg(F.count_distinct("farmer_code").alias("distinct_farmers"))


def network_farmers(mf: DataFrame) -> DataFrame:
    real = mf.filter(is_real_farmer())
    months = latest_months(mf, 2)
    spark = mf.sparkSession
    latest = months[0] if months else None
    prev = months[1] if len(months) > 1 else None
    ym = ym_number(F.col("yr"), F.col("mth"))
    counted = real.filter(month_filter(months)).agg(*[
        F.count_distinct(F.when(ym == F.lit(y * 100 + m), F.col("farmer_code"))).alias(name)
        for name, (y, m) in (("farmers", latest or (0, 0)), ("lm_farmers", prev or (0, 0)))])
    head = spark.createDataFrame(
        [(latest[0] * 100 + latest[1] if latest else None, prev[0] * 100 + prev[1] if prev else None)],
        "latest_ym int, previous_ym int")
    return side_by_side(head, counted)


def top_farmers_per_centre(mf: DataFrame, k: int = 10, key: str | None = None) -> DataFrame:
    """The ``k`` highest-paid real farmers of each centre (or of centre ``key``)."""
    rows = rows_of_latest_month(mf).filter(is_real_farmer())
    if key is not None:
        rows = rows.filter(F.col("hpc_plant_key") == key)
    top = top_k_per_group(rows, ["hpc_plant_key"],
                          [F.desc_nulls_last("total_net_price"), F.asc("farmer_code")], k,
                          spread_by="farmer_code")
    return top.select(
        "hpc_plant_key", F.col("rank").cast("int").alias("rank"), "farmer_code", "farmer_name",
        "delivery_days", round_half_up("lpd", 1).alias("lpd"),
        round_half_up("avg_fat", 3).alias("avg_fat"),
        round_half_up("total_net_price", 0).alias("payout"))


# ----------------------------------------------------------------- centre list

def centre_list(snap: DataFrame, mf: DataFrame, contacts: DataFrame) -> DataFrame:
    fpc = farmers_per_centre(mf)
    cont = contacts.select("hpc_plant_key", "hpr_name", "mobile_no")
    rows = snap.join(fpc, "hpc_plant_key", "left").join(cont, "hpc_plant_key", "left")
    return rows.select(
        "hpc_plant_key", "hpc_name", "plant_name", "plant_code", "region", "zone", "hpr_name",
        "mobile_no",
        *[round_half_up(c, 1).alias(c) for c in ("mtd", "lm", "lmtd", "lymtd")],
        "yoy_growth_pct", "mom_growth_pct",
        F.coalesce(F.col("distinct_farmers"), F.lit(0)).cast("long").alias("mtd_farmers"),
        round_half_up("lm_farmers", 0).alias("lm_farmers"),
        round_half_up("mtd_avg_fat", 3).alias("mtd_avg_fat"),
        round_half_up("mtd_rate", 2).alias("mtd_rate"),
        round_half_up("mtd_payout", 0).alias("mtd_payout"),
    ).orderBy(F.desc("mtd"), "hpc_plant_key")


def monthly_centre_view(mc: DataFrame, snap: DataFrame) -> DataFrame:
    s = snap.select("hpc_plant_key", "zone", "region", "plant_code")
    rows = rows_of_latest_month(mc).drop("zone", "region", "plant_code").join(s, "hpc_plant_key")
    r = round_half_up
    return rows.select(
        "hpc_plant_key", "milk_type", "zone", "region", "plant_code",
        r("total_qty_ltr", 0).alias("total_qty_ltr"), r("avg_fat", 3).alias("avg_fat"),
        r("avg_snf", 3).alias("avg_snf"), "dumping_incidents",
        r("total_mcc_incentive", 0).alias("total_mcc_incentive"),
        r("total_qty_incentive", 0).alias("total_qty_incentive"),
        r("total_bonus", 0).alias("total_bonus"), r("total_net_price", 0).alias("total_net_price"),
        r("incentive_pct", 2).alias("incentive_pct"),
        r("avg_cost_per_fat_kg", 2).alias("avg_cost_per_fat_kg"),
        r("total_fat_kg", 3).alias("total_fat_kg"), r("avg_rate_per_ltr", 2).alias("avg_rate_per_ltr"),
        "morning_ltr", "evening_ltr")


# ------------------------------------------------------------------------ KPIs

def network_kpis(snap: DataFrame, zones: DataFrame, mf: DataFrame) -> DataFrame:
    """One KPI row for the whole network (rounding half to even)."""
    yoy, mtd = F.col("yoy_growth_pct"), F.col("mtd")
    s = snap.agg(
        F.max("snapshot_date").alias("snapshot_date"),
        *[stable_sum(c).alias(f"_{c}") for c in ("mtd", "lm", "lmtd", "lymtd", "mtd_payout")],
        F.count_distinct("hpc_plant_key").alias("total_hpcs"),
        F.count_if(mtd == 0).alias("dark_hpcs"),
        F.count_if((yoy < -0.2) & (mtd > 0)).alias("critical_hpcs"),
        F.count_if((yoy >= -0.2) & (yoy < 0) & (mtd > 0)).alias("declining_hpcs"),
        F.count_if(yoy >= 0.3).alias("star_hpcs"),
        F.avg(F.when(F.col("mtd_avg_fat") > 0, F.col("mtd_avg_fat"))).alias("_fat"),
        F.avg(F.when(F.col("mtd_rate") > 0, F.col("mtd_rate"))).alias("_rate"),
    )
    z = zones.agg(stable_sum("mtd").alias("_zm"), stable_sum("lymtd").alias("_zl"))
    nf = network_farmers(mf).select("farmers", "lm_farmers")
    row = side_by_side(s, z, nf)

    def pct(a: str, b: str) -> Column:
        return F.coalesce(F.when(F.col(b) != 0, round_half_even((F.col(a) - F.col(b)) / F.col(b) * 100, 1)),
                          F.lit(0.0))

    return row.select(
        "snapshot_date",
        *[round_half_even(f"_{c}", 0).alias(c) for c in ("mtd", "lm", "lmtd", "lymtd")],
        pct("_zm", "_zl").alias("yoy_pct"), pct("_mtd", "_lmtd").alias("mom_pct"),
        F.col("farmers").cast("long").alias("total_farmers"),
        F.col("lm_farmers").cast("long").alias("lm_farmers"),
        round_half_even("_mtd_payout", 0).alias("total_payout"),
        "total_hpcs", "dark_hpcs", "critical_hpcs", "declining_hpcs", "star_hpcs",
        F.coalesce(round_half_even("_fat", 3), F.lit(0.0)).alias("avg_fat"),
        F.coalesce(round_half_even("_rate", 2), F.lit(0.0)).alias("avg_rate"),
    )


def scoped_kpis(centres: DataFrame, mcv: DataFrame, scope_cols: list[str]) -> DataFrame:
    """KPI rows recomputed from a centre list, one per value of ``scope_cols``.

    ``centres`` are centre-list rows (rounded figures) and ``mcv`` the
    monthly centre view; every scope value is computed in the same pass.
    """
    yoy = F.coalesce(F.col("yoy_growth_pct"), F.lit(0.0))
    mtd = F.col("mtd")
    per = centres.groupBy(*scope_cols).agg(
        *[exact_sum(c).alias(f"_{c}") for c in ("mtd", "lm", "lmtd", "lymtd")],
        F.sum("mtd_farmers").cast("long").alias("total_farmers"),
        F.sum("lm_farmers").cast("long").alias("lm_farmers"),
        F.count_distinct("hpc_plant_key").alias("total_hpcs"),
        F.count_distinct(F.when(mtd == 0, F.col("hpc_plant_key"))).alias("dark_hpcs"),
        F.count_distinct(F.when((yoy >= 0.3) & (mtd != 0), F.col("hpc_plant_key"))).alias("star_hpcs"),
        F.count_distinct(F.when((yoy < -0.2) & (mtd != 0), F.col("hpc_plant_key"))).alias("critical_hpcs"),
        F.count_distinct(F.when((yoy >= -0.2) & (yoy < 0) & (mtd != 0), F.col("hpc_plant_key"))).alias("declining_hpcs"),
    )
    pay = mcv.groupBy(*scope_cols).agg(exact_sum("total_net_price").alias("_pay"))
    cond = [per[c].eqNullSafe(pay[c]) for c in scope_cols]
    joined = per.join(pay, cond, "left").select(per["*"], pay["_pay"])

    def pct(a: str, b: str) -> Column:
        return F.when(F.col(b) != 0, round_half_even(exact_ratio((F.col(a) - F.col(b)) * 100, F.col(b)), 1)).otherwise(0.0)

    return joined.select(
        *scope_cols,
        *[round_half_even(f"_{c}", 0).alias(c) for c in ("mtd", "lm", "lmtd", "lymtd")],
        pct("_mtd", "_lymtd").alias("yoy_pct"), pct("_mtd", "_lmtd").alias("mom_pct"),
        "total_farmers", "lm_farmers",
        F.coalesce(round_half_even("_pay", 0), F.lit(0.0)).alias("total_payout"),
        "total_hpcs", "dark_hpcs", "star_hpcs", "critical_hpcs", "declining_hpcs")


def user_kpis(scopes: DataFrame, centres: DataFrame, mcv: DataFrame) -> DataFrame:
    """A KPI row per user over the centres their scope lets them see.

    KPIs are computed once per distinct scope (all open users share one),
    then given to every user with that scope; a scope that sees no centre
    gets zeros. ``scopes`` are :func:`creamline.operators.scope.staff_scope`
    rows, ``centres`` centre-list rows and ``mcv`` monthly centre view rows.
    """
    from creamline.operators.scope import visible_centres
    levels = ["scope_zone", "scope_region", "scope_plant"]
    scope_id = F.struct(*[F.col(c) for c in levels])
    users = scopes.select("user_id", "role", *levels, scope_id.alias("scope_id"))
    distinct = users.select(*levels, "scope_id").distinct()
    seen = visible_centres(distinct.withColumnRenamed("scope_id", "user_id"), centres).withColumnRenamed(
        "user_id", "scope_id")
    kpis = scoped_kpis(seen.join(centres, "hpc_plant_key"), seen.join(mcv.drop("zone"), "hpc_plant_key"),
                       ["scope_id"])
    j = users.join(kpis, users["scope_id"].eqNullSafe(kpis["scope_id"]), "left").drop(kpis["scope_id"])
    zero = lambda c, t: F.coalesce(F.col(c), F.lit(0).cast(t)).alias(c)
    return j.select(
        "user_id", "role", *levels,
        *[zero(c, "double") for c in ("mtd", "lm", "lmtd", "lymtd", "yoy_pct", "mom_pct")],
        zero("total_farmers", "long"), zero("lm_farmers", "long"), zero("total_payout", "double"),
        *[zero(c, "long") for c in ("total_hpcs", "dark_hpcs", "star_hpcs", "critical_hpcs", "declining_hpcs")])


# -------------------------------------------------------------------- rankings

def dark_centres(snap: DataFrame, k: int = 5) -> DataFrame:
    rows = snap.filter((F.col("mtd") == 0) & (F.col("lm") > 0))
    top = ranked(rows, [F.desc("lm"), F.asc("hpc_plant_key")], k)
    return top.select("rank", "hpc_plant_key", "hpc_name", "region", "zone", "lm")


def worst_yoy_centres(snap: DataFrame, k: int = 3, cut: float = -0.3) -> DataFrame:
    rows = snap.filter((F.col("yoy_growth_pct") < cut) & (F.col("mtd") > 0))
    count = rows.agg(F.count(F.lit(1)).alias("severe_count"))
    top = ranked(rows, [F.asc("yoy_growth_pct"), F.asc("hpc_plant_key")], k)
    return side_by_side(top, count).select(
        "rank", "hpc_plant_key", "hpc_name", "region", "zone",
        round_half_up(F.col("yoy_growth_pct").cast(RATIO_OPERAND) * 100, 1).alias("yoy"), "severe_count")


def region_growth(snap: DataFrame) -> DataFrame:
    rows = snap.filter(F.col("yoy_growth_pct").isNotNull() & (F.col("lymtd") > 0))
    return rows.groupBy("region").agg(
        exact_ratio(exact_sum("yoy_growth_pct"), F.count(F.lit(1))).alias("_mean"), F.count(F.lit(1)).alias("hpcs"),
        F.count_if(F.col("yoy_growth_pct") < 0).alias("declining"), F.min("zone").alias("zone"))


def region_yoy_ranking(snap: DataFrame, alert_below: float = -0.05, growth_above: float = 0.25,
                       n_alert: int = 3, n_growth: int = 2) -> DataFrame:
    g = region_growth(snap)
    alert = ranked(g.filter(F.col("_mean") < alert_below), [F.asc("_mean"), F.asc("region")], n_alert)
    grow = ranked(g.filter(F.col("_mean") > growth_above), [F.desc("_mean"), F.asc("region")], n_growth)
    cols = lambda kind: [F.lit(kind).alias("kind"), "rank", "region", "zone",
                         round_half_up(F.col("_mean") * 100, 1).alias("avg_yoy"), "hpcs", "declining"]
    return alert.select(*cols("alert")).unionByName(grow.select(*cols("growth")))


def low_fat_regions(mc: DataFrame, snap: DataFrame, below: float = 3.8, k: int = 3) -> DataFrame:
    s = snap.select("hpc_plant_key", "region", "zone")
    rows = rows_of_latest_month(mc).select("hpc_plant_key", "avg_fat").join(s, "hpc_plant_key")
    per = rows.groupBy("region").agg(
        exact_ratio(exact_sum("avg_fat"), F.count("avg_fat")).alias("_fat"), F.min("zone").alias("zone"))
    top = ranked(per.filter(F.col("_fat") < below), [F.asc("_fat"), F.asc("region")], k)
    return top.select("rank", "region", "zone", round_half_up("_fat", 3).alias("fat"))


def low_attendance_farmers(rfm: DataFrame, days: int = 10, alert_over: int = 100) -> DataFrame:
    counted = rfm.agg(F.count_if(F.col("delivery_days") < days).alias("farmers"))
    return counted.select("farmers", (F.col("farmers") > alert_over).cast("int").alias("alert"))


def incident_summary(inc: DataFrame, snap: DataFrame) -> DataFrame:
    last = inc.agg(F.max("proc_date")).first()[0]
    if last is None:
        rows = inc.limit(0)
    else:
        rows = inc.filter((F.col("yr") == last.year) & (F.col("mth") == last.month)) \
            if "yr" in inc.columns else inc.filter(F.trunc("proc_date", "MM") == F.lit(last.replace(day=1)))
    s = snap.select("hpc_plant_key", "hpc_name", F.col("region").alias("_r"), F.col("zone").alias("_z"),
                    F.col("plant_code").alias("_p"))
    j = rows.select("hpc_plant_key", "milk_type", "incident_type", "fat", "snf").join(s, "hpc_plant_key")
    return j.groupBy("hpc_plant_key", "milk_type").agg(
        F.max("hpc_name").alias("hpc_name"), F.max("_r").alias("region"), F.max("_z").alias("zone"),
        F.max("_p").alias("plant_code"), F.count(F.lit(1)).alias("incidents"),
        F.min("incident_type").alias("incident_type"),
        round_ratio(exact_sum("fat"), F.count("fat"), 3).alias("avg_fat"),
        round_ratio(exact_sum("snf"), F.count("snf"), 3).alias("avg_snf"),
    )


# ------------------------------------------------------------------- scorecard

def scorecard(mc: DataFrame, mf: DataFrame, snap: DataFrame, scope: dict | None = None,
              milk_type: str | None = None) -> DataFrame:
    """Last month and the same month a year earlier.

    ``scope`` ({zone, region, plant}) limits the snapshot centres counted;
    ``milk_type`` (other than 'all') limits centre and farmer rows to one type.
    """
    spark = mc.sparkSession
    cur = latest_months(mc, 1)
    if not cur:
        return spark.createDataFrame([], "period string, yr int, mth int, farmer_productivity double, "
                                         "hpc_productivity double, farmers_per_hpc double, fat double, "
                                         "snf double, cost_per_fat_kg double")
    y, m = cur[0]
    periods = scorecard_periods(y, m)
    pdf = spark.createDataFrame(
        [(p, py, pm, calendar.monthrange(py, pm)[1]) for p, py, pm in periods],
        "period string, yr int, mth int, _days int")
    months = [(py, pm) for _, py, pm in periods]
    if scope:
        from creamline.operators.scope import in_scope
        snap = in_scope(snap, **scope)
    if milk_type and milk_type != "all":
        mc = mc.filter(F.col("milk_type") == milk_type)
        mf = mf.filter(F.col("milk_type") == milk_type)
    keys = snapshot_centres(snap)
    h = mc.filter(month_filter(months)).join(keys, "hpc_plant_key").groupBy("yr", "mth").agg(*centre_sums())
    f = (mf.filter(month_filter(months) & is_real_farmer()).join(keys, "hpc_plant_key")
           .groupBy("yr", "mth").agg(F.count_distinct("farmer_code").alias("_farmers")))
    j = pdf.join(h, ["yr", "mth"], "left").join(f, ["yr", "mth"], "left")
    return j.select("period", "yr", "mth", *productivity(F.col("_days"))).orderBy("period")


def scorecard_periods(yr: int, mth: int) -> list[tuple[str, int, int]]:
    """Months that a scorecard compares, seen from the latest month."""
    return [("lm", *py_prev_month(yr, mth)), ("ly", yr - 1, mth)]


def centre_sums() -> list[Column]:
    """What the scorecard needs of monthly centre rows."""
    return [exact_sum("total_qty_ltr").alias("_ltr"),
            F.count_distinct("hpc_plant_key").alias("_hpcs"),
            F.sum(dec("avg_fat") * dec("total_qty_ltr")).alias("_fatw"),
            F.sum(dec("avg_snf") * dec("total_qty_ltr")).alias("_snfw"),
            exact_sum("total_net_price").alias("_net"),
            exact_sum("total_fat_kg").alias("_fatkg")]


def productivity(days: Column) -> list[Column]:
    """Scorecard metrics from :func:`centre_sums` and the number of ``_farmers``; nulls stand for no rows."""
    hpcs = F.when(F.coalesce(F.col("_hpcs"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("_hpcs"))
    farmers = F.coalesce(F.col("_farmers"), F.lit(0))
    ltr_dec = F.coalesce(F.col("_ltr"), F.lit(0))
    nonzero = lambda c: F.when(c != 0, c)
    return [
        F.when(farmers > 0, round_half_even(exact_ratio(ltr_dec, days * farmers), 2)).alias("farmer_productivity"),
        round_half_even(exact_ratio(ltr_dec, days * hpcs), 2).alias("hpc_productivity"),
        round_half_even(exact_ratio(farmers, hpcs), 1).alias("farmers_per_hpc"),
        nonzero(round_half_even(exact_ratio("_fatw", "_ltr"), 3)).alias("fat"),
        nonzero(round_half_even(exact_ratio("_snfw", "_ltr"), 3)).alias("snf"),
        nonzero(round_half_even(exact_ratio("_net", "_fatkg"), 2)).alias("cost_per_fat_kg"),
    ]


# ------------------------------------------------------------- menus & status

def filter_options(snap: DataFrame, scope: dict | None = None, per: tuple[str, ...] = ()) -> DataFrame:
    """Distinct zones, regions and plants for filter menus (inside ``scope`` if given).

    ``per`` names columns of ``snap`` that each have menus of their own.
    """
    if scope:
        from creamline.operators.scope import in_scope
        snap = in_scope(snap, **scope)
    z = snap.filter(F.col("zone").isNotNull()).select(
        *per, F.lit("zone").alias("kind"), F.col("zone").alias("code"), F.lit(None).cast("string").alias("name"))
    r = snap.filter(F.col("region").isNotNull()).select(
        *per, F.lit("region").alias("kind"), F.col("region").alias("code"), F.lit(None).cast("string").alias("name"))
    p = snap.filter(F.col("plant_code").isNotNull()).select(
        *per, F.lit("plant").alias("kind"), F.col("plant_code").alias("code"), F.col("plant_name").alias("name"))
    return z.unionByName(r).unionByName(p).distinct()


def data_status(daily: DataFrame, mf: DataFrame, snapshots: DataFrame) -> DataFrame:
    d = daily.agg(F.max("proc_date").alias("latest_date"),
                  F.count_distinct("hpc_plant_key").alias("hpcs"))
    s = snapshots.agg(F.max("snapshot_date").alias("latest_snapshot"))
    f = mf.agg(F.count_distinct("farmer_code").alias("farmers"))
    return side_by_side(d, s, f).select("latest_date", "latest_snapshot", "hpcs", "farmers")


def recent_months_volume(daily: DataFrame, n: int = 4) -> DataFrame:
    per = daily.groupBy(F.date_format("proc_date", "yyyy-MM").alias("ym")).agg(
        F.count_distinct("hpc_plant_key").alias("hpcs"),
        round_half_up(exact_sum("qty_ltr") / 1000000, 2).alias("mn_ltr"))
    return per.orderBy(F.desc("ym")).limit(n)


def recent_runs(run_log: DataFrame, n: int = 5) -> DataFrame:
    return (run_log.orderBy(F.desc("run_at"), F.desc("run_id")).limit(n)
            .select("run_id", "run_at", "trigger", "stage", "status", "duration_sec", "message"))


# ---------------------------------------------------------------------- trends

def network_trend(daily: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    start = as_of - dt.timedelta(days=days)
    rows = within_months(daily, start).filter(F.col("proc_date") >= F.lit(start))
    return rows.groupBy("proc_date", "zone", "region").agg(
        round_half_up(exact_sum("qty_ltr"), 0).alias("qty_ltr"),
        F.sum("farmer_count").cast("long").alias("farmers"),
        sum_double("total_fat_kg").alias("fat_kg"), sum_double("total_snf_kg").alias("snf_kg"),
        sum_double("qty_kg").alias("qty_kg"),
        F.sum("quality_incidents").cast("long").alias("incidents"),
        sum_double("total_net_price").alias("net_price"))


def centre_trend(daily: DataFrame, as_of: dt.date, days: int = 60, key: str | None = None) -> DataFrame:
    """Daily series per centre (or of the one centre ``key``) over the look-back."""
    start = as_of - dt.timedelta(days=days)
    rows = within_months(daily, start).filter(F.col("proc_date") >= F.lit(start))
    if key is not None:
        rows = rows.filter(F.col("hpc_plant_key") == key)
    return rows.groupBy("hpc_plant_key", "proc_date").agg(
        sum_double("qty_ltr").alias("qty_ltr"),
        round_ratio(exact_sum("total_fat_kg") * 100, exact_sum("qty_kg"), 3).alias("avg_fat"),
        F.sum("farmer_count").cast("long").alias("farmers"))


def region_trend(daily: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Daily litres, farmer sessions and fat percentage of every region over the look-back."""
    start = as_of - dt.timedelta(days=days)
    rows = within_months(daily, start).filter(F.col("proc_date") >= F.lit(start))
    return rows.groupBy("region", "proc_date").agg(
        sum_double("qty_ltr").alias("qty_ltr"), F.sum("farmer_count").cast("long").alias("farmers"),
        round_ratio(exact_sum("total_fat_kg") * 100, exact_sum("qty_kg"), 3).alias("avg_fat"))


def plant_trend(daily: DataFrame, as_of: dt.date, days: int = 90, plant: str | None = None,
                milk_type: str | None = None, zone: str | None = None,
                region: str | None = None) -> DataFrame:
    start = as_of - dt.timedelta(days=days)
    daily = within_months(daily, start)
    cond = F.col("proc_date") >= F.lit(start)
    if plant is not None:
        cond = cond & (F.col("plant_code") == plant)
    if milk_type is not None and milk_type != "all":
        cond = cond & (F.col("milk_type") == milk_type)
    if zone is not None:
        cond = cond & (F.col("zone") == zone)
    if region is not None:
        cond = cond & (F.col("region") == region)
    return daily.filter(cond).groupBy("proc_date").agg(
        sum_double("qty_ltr").alias("qty_ltr"), F.sum("farmer_count").cast("long").alias("farmers"))
