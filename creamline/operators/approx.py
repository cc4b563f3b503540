"""Sketch-based aggregates for fast dashboards over long history.

Both are mergeable sketches: each task builds a partial sketch of its rows
and only sketches are shuffled, so a hot centre costs no more memory than a
small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation: 1%, so a 5% error band is five
# standard deviations wide; small groups are counted exactly by the sketch.
DISTINCT_RSD = 0.01

# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_farmers(rows: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    r = rows.filter(F.col("farmer_code").isNotNull())
    return r.groupBy(F.year("proc_date").cast("int").alias("yr"),
                     F.month("proc_date").cast("int").alias("mth"), "region").agg(
        F.approx_count_distinct("farmer_code", rsd).alias("farmers_est"))


def approx_fat_quantiles(rows: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    r = rows.filter(F.col("fat").isNotNull())
    g = r.groupBy(F.year("proc_date").cast("int").alias("yr"),
                  F.month("proc_date").cast("int").alias("mth"), "hpc_plant_key").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("fat", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return g.select("yr", "mth", "hpc_plant_key", "n", F.col("q")[0].alias("fat_p10"),
                    F.col("q")[1].alias("fat_p50"), F.col("q")[2].alias("fat_p90"))
