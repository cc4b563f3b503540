"""What late and restated deliveries change in months that are already closed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creamline.functions.dates import utc_date, ym_index
from creamline.functions.numeric import exact_sum
from creamline.operators.conform import newest_first, project_source

def payout_corrections(src: DataFrame) -> DataFrame:
    """Payout of each farmer, centre and month as it stood when the month closed, as it stands now, and the difference.

    A month closes when the next one begins. Two versions of a transaction can count
    in a month: the newest that was entered by then, and the newest of all. With the
    version that came after it beside it, each version tells whether it was the newest
    at the close of its own month. So both views come from one shuffle by transaction,
    and one aggregation, in which a restatement moves money between farmers, centres
    or months by itself. ``late_deliveries`` counts the present deliveries of the group
    that were not in their month at its close. Groups with equal payouts are left out.
    """
    rows = project_source(src)
    month = lambda day: ym_index(F.year(day), F.month(day))
    versions = Window.partitionBy("txn_id")
    newer = F.lag("entered").over(versions.orderBy(*newest_first(rows)))
    rows = (rows.withColumn("month", month("proc_date")).withColumn("entered", month(utc_date("entered_at")))
            .withColumn("newer", newer)
            .select("txn_id", "month", "farmer_code", "hpc_plant_key", "net_price", F.col("newer").isNull().alias("final"),
                    ((F.col("entered") <= F.col("month")) & F.coalesce(F.col("newer") > F.col("month"), F.lit(True)))
                    .alias("closing"))
            .withColumn("closing_months", F.collect_set(F.when(F.col("closing"), F.col("month"))).over(versions)))
    late = F.col("final") & ~F.array_contains("closing_months", F.col("month"))
    paid = lambda view: F.coalesce(F.round(exact_sum(F.when(F.col(view), F.col("net_price"))), 2), F.lit(0))
    groups = rows.filter("closing or final").groupBy("month", "farmer_code", "hpc_plant_key").agg(
        paid("closing").alias("closed"), paid("final").alias("now"), F.count_if(late).alias("late_deliveries"))
    return groups.filter(F.col("closed") != F.col("now")).select(
        (F.col("month").cast("int") / 12).cast("int").alias("yr"), (F.col("month") % 12 + 1).cast("int").alias("mth"),
        "farmer_code", "hpc_plant_key", F.col("closed").cast("double").alias("closed_payout"),
        F.col("now").cast("double").alias("final_payout"),
        (F.col("now") - F.col("closed")).cast("double").alias("correction"), "late_deliveries")
