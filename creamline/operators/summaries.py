"""Daily and monthly summaries of conformed deliveries, and incident rows.

:func:`totals` adds up the measures of each group and takes the "greatest value" of its
descriptive text. Spark aggregates inside each task before the shuffle, so a hot centre is
reduced there. Distinct farmers are counted beside it from the key columns alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creamline.functions.codes import FAT_MIN, SNF_MIN, is_incident
from creamline.functions.numeric import round_half_up, round_ratio, scaled, unscale

DAILY_KEYS = ["proc_date", "shift", "hpc_plant_key", "milk_type"]
CENTRE_DIMS = ["hpc_code", "plant_code", "hpc_name", "plant_name", "area", "region_code",
               "region", "zone"]
MONEY = ["base_price", "mcc_incentive", "qty_incentive", "bonus", "dumping_amt", "net_price"]


def _sum(name: str) -> Column:
    """An exact total of :func:`totals` as a decimal."""
    return unscale(F.col(f"_{name}"))


def _rounded(name: str, places: int) -> Column:
    return round_half_up(_sum(name), places)


def _weighted(x: str, places: int) -> Column:
    """round(sum(x * qty_kg) / sum(qty_kg)): a row with null x still adds its weight below."""
    return round_ratio(_sum(f"{x}_by_kg"), _sum("qty_kg"), places)


def with_month(df: DataFrame, date_col: str = "proc_date") -> DataFrame:
    return df.withColumn("yr", F.year(date_col)).withColumn("mth", F.month(date_col))


def totals(rows: DataFrame, keys: list[str], text: list[str], sums: dict[str, Column],
           beside: DataFrame | None = None, large_groups: bool = False) -> DataFrame:
    """Per group of ``keys`` the greatest value of each ``text`` column (nulls ignored) and exact totals.

    The totals are ``_`` and the name in ``sums``, in units of 10^-SCALE, ``deliveries``, ``incidents`` and
    ``days`` (the days of a month, as bits). ``beside`` has more columns, in one row per group. A null key is a group.

    Each task sorts its rows by key and sends one row per group, which is the only shuffle. ``large_groups``
    are added up by key and text first: that needs no sort, but moves what is left of them twice.
    """
    measures = {f"_{name}": (F.sum, scaled(c)) for name, c in sums.items()} | {
        "deliveries": (F.sum, F.lit(1).cast("long")),
        "incidents": (F.sum, is_incident().cast("long")),
        "days": (F.bit_or, F.expr("shiftleft(1, dayofmonth(proc_date) - 1)")),
    }
    added = [how(c).alias(name) for name, (how, c) in measures.items()]
    if large_groups:
        parts = rows.groupBy(*keys, *text).agg(*added)
    else:
        parts = rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in text], *added)
        if beside is None:
            return parts
    if beside is not None:
        text = text + [c for c in beside.columns if c not in keys]
        parts = parts.unionByName(beside, allowMissingColumns=True)
    # without large groups, parts and ``beside`` lie together by key already and aren't moved again
    return parts.groupBy(*keys).agg(*[F.max(c).alias(c) for c in text],
                                    *[how(name).alias(name) for name, (how, _) in measures.items()])


def _measures(*names: str) -> dict[str, Column]:
    """The named measures, and the products that weighted means need."""
    return ({name: F.col(name) for name in names}
            | {f"{x}_by_kg": F.col(x) * F.col("qty_kg") for x in ("fat", "snf")})


def daily_centre_summary(rows: DataFrame) -> DataFrame:
    """One row per (proc_date, shift, hpc_plant_key, milk_type) of conformed rows."""
    # most rows of a cell differ in these two, so they are brought together without adding them up before
    farmers = (rows.select(*DAILY_KEYS, "farmer_code", "route_code").repartition(*DAILY_KEYS).groupBy(*DAILY_KEYS)
               .agg(F.count_distinct("farmer_code").alias("farmer_count"), F.max("route_code").alias("route_code")))
    sums = _measures("qty_ltr", "qty_kg", "fat_kg", "snf_kg", *MONEY)
    return totals(rows, DAILY_KEYS, CENTRE_DIMS, sums, farmers).select(
        *DAILY_KEYS, *CENTRE_DIMS, "route_code",
        _rounded("qty_ltr", 2).alias("qty_ltr"),
        _rounded("qty_kg", 2).alias("qty_kg"),
        "farmer_count",
        F.col("deliveries").alias("delivery_count"),
        _weighted("fat", 4).alias("avg_fat"),
        _weighted("snf", 4).alias("avg_snf"),
        _rounded("fat_kg", 3).alias("total_fat_kg"),
        _rounded("snf_kg", 3).alias("total_snf_kg"),
        *[_rounded(m, 2).alias(f"total_{m}") for m in MONEY],
        round_ratio(_sum("net_price"), _sum("qty_ltr"), 4).alias("rate_per_ltr"),
        round_ratio(_sum("net_price"), _sum("fat_kg"), 4).alias("cost_per_fat_kg"),
        F.col("incidents").alias("quality_incidents"),
    )


def _month_length() -> Column:
    return F.dayofmonth(F.last_day(F.make_date("yr", "mth", F.lit(1))))


def monthly_centre_summary(rows: DataFrame) -> DataFrame:
    """One row per (yr, mth, hpc_plant_key, milk_type) of conformed rows."""
    keys = ["yr", "mth", "hpc_plant_key", "milk_type"]
    rows = with_month(rows)
    farmers = rows.groupBy(*keys).agg(F.count_distinct("farmer_code").alias("farmer_count"))
    of_shift = {f"shift_{s}": F.when(F.col("shift") == s, F.col("qty_ltr")) for s in ("1", "2")}
    sums = _measures("qty_ltr", "qty_kg", "fat_kg", "snf_kg", *MONEY) | of_shift
    agg = totals(rows, keys, CENTRE_DIMS, sums, farmers, large_groups=True)
    ltr = F.round(_sum("qty_ltr"), 2)
    fat_kg = F.round(_sum("fat_kg"), 3)
    money = {m: F.round(_sum(m), 2) for m in MONEY}
    incentives = money["mcc_incentive"] + money["qty_incentive"] + money["bonus"]
    days = _month_length()
    return agg.select(
        F.col("yr").cast("int").alias("yr"), F.col("mth").cast("int").alias("mth"),
        "hpc_plant_key", "milk_type", *CENTRE_DIMS,
        days.cast("int").alias("days_in_month"), F.bit_count("days").cast("long").alias("active_days"), "farmer_count",
        ltr.cast("double").alias("total_qty_ltr"), _rounded("qty_kg", 2).alias("total_qty_kg"),
        _weighted("fat", 4).alias("avg_fat"), _weighted("snf", 4).alias("avg_snf"),
        fat_kg.cast("double").alias("total_fat_kg"), _rounded("snf_kg", 3).alias("total_snf_kg"),
        F.col("incidents").alias("dumping_incidents"),
        *[money[m].cast("double").alias(f"total_{m}")
          for m in ("net_price", "base_price", "mcc_incentive", "qty_incentive", "bonus", "dumping_amt")],
        F.coalesce(_rounded("shift_1", 2), F.lit(0.0)).alias("morning_ltr"),
        F.coalesce(_rounded("shift_2", 2), F.lit(0.0)).alias("evening_ltr"),
        round_ratio(ltr, days, 3).alias("lpd"),
        round_ratio(ltr, days * F.col("farmer_count"), 3).alias("lpd_per_farmer"),
        round_ratio(money["net_price"], ltr, 4).alias("avg_rate_per_ltr"),
        round_ratio(money["net_price"], fat_kg, 4).alias("avg_cost_per_fat_kg"),
        round_ratio(incentives * 100, money["base_price"], 2).alias("incentive_pct"),
    )


def monthly_farmer_summary(rows: DataFrame) -> DataFrame:
    """One row per (yr, mth, farmer_code); a farmer serving two centres is listed
    under the greater centre key."""
    dims = ["farmer_code_seq", "farmer_name", "hpc_plant_key", "hpc_code", "plant_code",
            "region", "zone", "milk_type"]
    agg = totals(with_month(rows), ["yr", "mth", "farmer_code"], dims,
                 _measures("qty_ltr", "qty_kg", "fat_kg", "net_price"))
    ltr = F.round(_sum("qty_ltr"), 2)
    days = _month_length()
    return agg.select(
        F.col("yr").cast("int").alias("yr"), F.col("mth").cast("int").alias("mth"),
        "farmer_code", *dims,
        days.cast("int").alias("days_in_month"), F.bit_count("days").cast("long").alias("delivery_days"),
        ltr.cast("double").alias("total_qty_ltr"), _weighted("fat", 4).alias("avg_fat"),
        _weighted("snf", 4).alias("avg_snf"), _rounded("fat_kg", 3).alias("total_fat_kg"),
        _rounded("net_price", 2).alias("total_net_price"),
        round_ratio(_sum("net_price"), _sum("qty_ltr"), 4).alias("avg_rate_per_ltr"),
        F.col("incidents").alias("dumping_incidents"),
        round_ratio(ltr, days, 3).alias("lpd"),
    )


INCIDENT_COLUMNS = ["txn_id", "proc_date", "hpc_plant_key", "hpc_code", "plant_code",
                    "farmer_code", "region", "zone", "milk_type", "fat", "snf", "qty_ltr",
                    "dumping_amt", "incident_type"]


def quality_incidents(rows: DataFrame, fat_min: float = FAT_MIN, snf_min: float = SNF_MIN,
                      scheme: str = "two") -> DataFrame:
    """One row per delivery failing a quality minimum.

    ``scheme='two'``: LOW_FAT if fat fails, else LOW_SNF.
    ``scheme='three'``: LOW_FAT_SNF when both fail, and no milk type column.
    """
    fat_low = F.coalesce(F.col("fat") < fat_min, F.lit(False))
    snf_low = F.coalesce(F.col("snf") < snf_min, F.lit(False))
    if scheme == "two":
        kind = F.when(fat_low, "LOW_FAT").otherwise("LOW_SNF")
        cols = INCIDENT_COLUMNS
    elif scheme == "three":
        kind = (F.when(fat_low & snf_low, "LOW_FAT_SNF")
                .when(fat_low, "LOW_FAT").otherwise("LOW_SNF"))
        cols = [c for c in INCIDENT_COLUMNS if c != "milk_type"]
    else:
        raise ValueError(f"unknown incident scheme {scheme!r}")
    return (rows.filter(is_incident("fat", "snf", fat_min, snf_min))
                .withColumn("incident_type", kind).select(*cols))
