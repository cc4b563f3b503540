"""Farmers who took their milk to another centre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creamline.functions.codes import is_real_farmer
from creamline.functions.dates import ym_index
from creamline.functions.numeric import round_half_up, scaled, unscale


def farmer_movements(rows: DataFrame) -> DataFrame:
    """Farmers and litres that moved between each two centres, by the month of the move.

    A farmer belongs to the centre that got most of the month's litres (of equal ones, the
    first by key) and moves when that differs from the last month with deliveries, however
    long ago. Litres are those of the farmer at all centres in either month.

    Deliveries are summed by farmer, month and centre before anything is shuffled, and one
    distribution by farmer then serves both the choice of the centre and the comparison of
    months, so a farmer with very many deliveries is a few rows by then.
    """
    key = ["farmer_code", "month"]
    month = ym_index(F.year("proc_date"), F.month("proc_date")).cast("int").alias("month")
    litres = (rows.filter(F.col("farmer_code").isNotNull() & F.col("hpc_plant_key").isNotNull() & is_real_farmer())
              .groupBy("farmer_code", month, "hpc_plant_key").agg(F.coalesce(F.sum(scaled("qty_ltr")), F.lit(0)).alias("litres")))
    in_month = Window.partitionBy(*key)
    main = (litres.repartition("farmer_code")
            .withColumn("place", F.row_number().over(in_month.orderBy(F.desc("litres"), "hpc_plant_key")))
            .withColumn("total", F.sum("litres").over(in_month)).filter("place = 1"))
    history = Window.partitionBy("farmer_code").orderBy("month")
    moves = (main.withColumn("from_key", F.lag("hpc_plant_key").over(history)).withColumn("before", F.lag("total").over(history))
             .filter(F.col("from_key") != F.col("hpc_plant_key")))
    total = lambda c: round_half_up(unscale(F.sum(c)), 2)
    return moves.groupBy("month", "from_key", F.col("hpc_plant_key").alias("to_key")).agg(
        F.count(F.lit(1)).alias("farmers"), total("before").alias("litres_before"), total("total").alias("litres_after")).select(
        F.floor(F.col("month") / 12).cast("int").alias("yr"), (F.col("month") % 12 + 1).cast("int").alias("mth"),
        "from_key", "to_key", "farmers", "litres_before", "litres_after")
