"""Period comparison per centre: MTD, LM, LMTD, LYMTD, LYSM.

For an as-of day with day number d:

=======  =========================================================  =========
period   days                                                        divisor
=======  =========================================================  =========
MTD      1st of the as-of month .. as-of                             d
LM       the whole previous month                                    its days
LMTD     1st of previous month + 0 .. d-1 days (may reach this month) d
LYMTD    1st of the month last year .. day min(d, its length)        d
LYSM     the whole month last year                                   its days
=======  =========================================================  =========

A centre is listed when it has a daily row in the three months up to the
as-of day (rolling month rule: 31 May looks back to 3 March); its names and
hierarchy come from its latest daily row.

The whole snapshot is one scan of the daily table and one aggregation with a
conditional sum per period. Several as-of days are computed in the same pass:
each daily row is repeated for the as-of days whose 13-month reach
covers it, and the aggregation groups by (snapshot_date, centre).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creamline.functions.dates import (month_length, month_start, months_back_rolling,
                                       py_add_months, py_month_start, within_months)
from creamline.functions.numeric import exact_sum, ratio, round_half_up, round_ratio

ATTRS = ["hpc_code", "plant_code", "hpc_name", "plant_name", "area", "region_code", "region", "zone"]

SNAPSHOT_COLUMNS = [
    "snapshot_date", "hpc_plant_key", *ATTRS, "mtd", "lm", "lmtd", "lymtd", "lysm",
    "mtd_farmers", "lm_farmers", "lmtd_farmers", "lymtd_farmers", "mtd_avg_fat", "lymtd_avg_fat",
    "mtd_payout", "mtd_rate", "lm_rate", "yoy_lpd_diff", "mom_lpd_diff", "yoy_growth_pct",
    "mom_growth_pct", "yoy_farmer_diff", "yoy_farmer_pct",
]


def period_bounds(a: Column) -> dict[str, Column]:
    """Period boundaries of the as-of column ``a``."""
    d = F.dayofmonth(a)
    m0 = month_start(a)
    lm0 = F.add_months(m0, -1)
    ly0 = F.add_months(m0, -12)
    return {
        "d": d,
        "m0": m0,
        "lm0": lm0,
        "lm_end": F.date_sub(m0, 1),
        "lm_days": month_length(lm0),
        "lmtd_end": F.date_add(lm0, d - 1),
        "ly0": ly0,
        "lymtd_end": F.date_add(ly0, F.least(d, month_length(ly0)) - 1),
        "lysm_end": F.last_day(ly0),
        "ly_days": month_length(ly0),
        "look0": months_back_rolling(a, 3),
    }


def first_day_compared(as_of: dt.date) -> dt.date:
    """The earliest day that a snapshot of ``as_of`` looks at."""
    return py_add_months(py_month_start(as_of), -12)


def period_snapshots(daily: DataFrame, days: list[dt.date]) -> DataFrame:
    """Snapshot rows for each as-of day in ``days`` (one row per day and centre)."""
    spark = daily.sparkSession
    if not days:
        return spark.createDataFrame([], snapshot_schema(daily))
    lo = min(map(first_day_compared, days))
    hi = max(days)
    cols = ["proc_date", "shift", "milk_type", "hpc_plant_key", *ATTRS, "qty_ltr", "qty_kg",
            "farmer_count", "total_fat_kg", "total_net_price"]
    rows = within_months(daily, lo, hi).select(*cols).filter(
        (F.col("proc_date") >= F.lit(lo)) & (F.col("proc_date") <= F.lit(hi)))
    p = F.col("proc_date")
    if len(days) == 1:
        rows = rows.withColumn("snapshot_date", F.lit(days[0]))
    else:
        relevant = F.filter(F.array(*map(F.lit, days)), lambda a: (p >= period_bounds(a)["ly0"]) & (p <= a))
        rows = rows.withColumn("snapshot_date", F.explode(relevant))
    bounds = period_bounds(F.col("snapshot_date"))
    between = lambda low, high: (p >= bounds[low]) & (p <= (bounds[high] if high else F.col("snapshot_date")))
    periods = {
        "mtd": between("m0", None),
        "lm": between("lm0", "lm_end"),
        "lmtd": between("lm0", "lmtd_end"),
        "lymtd": between("ly0", "lymtd_end"),
        "lysm": between("ly0", "lysm_end"),
    }
    look = between("look0", None)

    def s(period: str, c: str) -> Column:
        return exact_sum(F.when(periods[period], F.col(c)))

    agg = rows.groupBy("snapshot_date", "hpc_plant_key").agg(
        F.max(F.when(look, F.struct("proc_date", "shift", "milk_type", *ATTRS))).alias("_latest"),
        *[s(k, "qty_ltr").alias(f"_{k}_ltr") for k in periods],
        *[s(k, "farmer_count").alias(f"_{k}_far") for k in ("mtd", "lm", "lmtd", "lymtd")],
        *[s(k, "total_fat_kg").alias(f"_{k}_fat") for k in ("mtd", "lymtd")],
        *[s(k, "qty_kg").alias(f"_{k}_kg") for k in ("mtd", "lymtd")],
        *[s(k, "total_net_price").alias(f"_{k}_net") for k in ("mtd", "lm")],
    ).filter(F.col("_latest").isNotNull())

    d = bounds["d"]
    divisors = {"mtd": d, "lm": bounds["lm_days"], "lmtd": d, "lymtd": d, "lysm": bounds["ly_days"]}
    ltr = {k: F.coalesce(F.col(f"_{k}_ltr"), F.lit(0)) for k in periods}
    far = {k: F.coalesce(F.col(f"_{k}_far"), F.lit(0)) for k in ("mtd", "lm", "lmtd", "lymtd")}

    def growth(sums: dict, now: str, base: str) -> Column:
        """round((now - base) / base, 4) for per-day figures, taken exactly
        from the period sums; null unless the base is positive."""
        a, b, da, db = sums[now], sums[base], divisors[now], divisors[base]
        return F.when(b > 0, round_ratio(a * db - b * da, b * da, 4))

    out = agg.select(
        "snapshot_date", "hpc_plant_key",
        *[F.col(f"_latest.{a}").alias(a) for a in ATTRS],
        *[(ltr[k].cast("double") / divisors[k]).alias(k) for k in periods],
        *[(far[k].cast("double") / divisors[k]).alias(f"{k}_farmers") for k in far],
        round_ratio(F.col("_mtd_fat") * 100, F.col("_mtd_kg"), 3).alias("mtd_avg_fat"),
        round_ratio(F.col("_lymtd_fat") * 100, F.col("_lymtd_kg"), 3).alias("lymtd_avg_fat"),
        F.col("_mtd_net").cast("double").alias("mtd_payout"),
        ratio(F.col("_mtd_net"), F.col("_mtd_ltr")).alias("mtd_rate"),
        ratio(F.col("_lm_net"), F.col("_lm_ltr")).alias("lm_rate"),
        growth(ltr, "mtd", "lymtd").alias("yoy_growth_pct"),
        growth(ltr, "mtd", "lmtd").alias("mom_growth_pct"),
        growth(far, "mtd", "lymtd").alias("yoy_farmer_pct"),
    )
    return out.select(
        *[c for c in out.columns],
        (F.col("mtd") - F.col("lymtd")).alias("yoy_lpd_diff"),
        (F.col("mtd") - F.col("lmtd")).alias("mom_lpd_diff"),
        (F.col("mtd_farmers") - F.col("lymtd_farmers")).alias("yoy_farmer_diff"),
    ).select(*SNAPSHOT_COLUMNS)


def period_snapshot(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """Snapshot rows of one as-of day (one row per current centre)."""
    return period_snapshots(daily, [as_of])


def snapshot_schema(daily: DataFrame) -> str:
    dbl = ", ".join(f"{c} double" for c in SNAPSHOT_COLUMNS[10:])
    return ("snapshot_date date, hpc_plant_key string, " + ", ".join(f"{a} string" for a in ATTRS)
            + ", " + dbl)


def period_sums(daily: DataFrame, keys: list[str], as_of: dt.date) -> DataFrame:
    """Litres per day this month to date and the same days last year, per ``keys``.

    Both figures are rounded to whole litres; the last-year divisor is the
    number of days actually compared (clamped to the length of that month).
    Every key value present in ``daily`` gets a row, zero when it has none.
    """
    d = as_of.day
    m0 = py_month_start(as_of)
    ly0 = py_add_months(m0, -12)
    ly_len = (py_add_months(ly0, 1) - dt.timedelta(days=1)).day
    lcount = min(d, ly_len)
    ly_end = ly0 + dt.timedelta(days=lcount - 1)
    p = F.col("proc_date")
    agg = daily.groupBy(*keys).agg(
        exact_sum(F.when((p >= F.lit(m0)) & (p <= F.lit(as_of)), F.col("qty_ltr"))).alias("_m"),
        exact_sum(F.when((p >= F.lit(ly0)) & (p <= F.lit(ly_end)), F.col("qty_ltr"))).alias("_l"),
    )
    return agg.select(
        *keys,
        round_half_up(F.coalesce(F.col("_m"), F.lit(0)) / F.lit(d), 0).alias("mtd"),
        round_half_up(F.coalesce(F.col("_l"), F.lit(0)) / F.lit(lcount), 0).alias("lymtd"),
    )


def zone_summary(daily: DataFrame, as_of: dt.date) -> DataFrame:
    return period_sums(daily.filter(F.col("zone").isNotNull()), ["zone"], as_of)


def region_summary(daily: DataFrame, as_of: dt.date) -> DataFrame:
    return period_sums(daily.filter(F.col("region").isNotNull()), ["region", "zone"], as_of)
