"""Deliveries far above their farmer's usual volume, such as mistyped litres."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creamline.functions.numeric import SCALE, scaled


def usual_volumes(rows: DataFrame) -> DataFrame:
    """Per farmer the sum of the two middle volumes (twice the median) and the largest volume, in 10^-SCALE litres.

    Equal volumes are counted first, inside each task. What is ranked is one row per
    farmer and different volume, so a farmer with a large share of all deliveries is
    no more work than the different readings a scale can show.
    """
    counts = (rows.filter("farmer_code is not null and qty_ltr is not null")
              .groupBy("farmer_code", scaled("qty_ltr").alias("volume")).agg(F.count(F.lit(1)).alias("n")))
    farmer = Window.partitionBy("farmer_code")
    ranked = (counts.withColumn("total", F.sum("n").over(farmer))
              .withColumn("up_to", F.sum("n").over(farmer.orderBy("volume").rowsBetween(Window.unboundedPreceding, 0))))
    holds = lambda rank: F.expr(f"int(up_to - n < {rank} and {rank} <= up_to)")
    middle = F.col("volume") * (holds("(total + 1) div 2") + holds("(total div 2 + 1)"))
    return ranked.groupBy("farmer_code").agg(F.sum(middle).alias("middle"), F.max("volume").alias("largest"))


def above_usual(volume: Column, factor: int) -> Column:
    return 2 * volume > factor * F.col("middle")


def farmers_to_check(rows: DataFrame, factor: int = 10) -> DataFrame:
    """Farmers with a delivery of more than ``factor`` times the median of their volumes, and that median."""
    return usual_volumes(rows).filter(above_usual(F.col("largest"), factor)).select(
        "farmer_code", "middle", (F.col("middle") / (2 * 10 ** SCALE)).alias("median_ltr"))


def with_usual_volume(rows: DataFrame, factor: int = 10, farmers: DataFrame | None = None) -> DataFrame:
    """Conformed rows with ``outsized``: more than ``factor`` times the median of the farmer's volumes.

    ``farmers`` can give the result of :func:`farmers_to_check`, if it is stored. Only those few,
    with their ``median_ltr``, meet the rows; all others pass, and so do rows without a farmer or a volume.
    """
    farmers = farmers_to_check(rows, factor) if farmers is None else farmers
    return (rows.join(farmers, "farmer_code", "left")
            .withColumn("outsized", F.coalesce(above_usual(scaled("qty_ltr"), factor), F.lit(False))).drop("middle"))
