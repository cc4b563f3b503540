"""How likely each active farmer is to deliver nothing next month."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creamline.functions.codes import is_real_farmer
from creamline.functions.dates import ym_index

FEATURES = ["attendance", "silence", "recent", "before", "before_that", "tenure", "regularity"]


def activity(rows: DataFrame, mf: DataFrame) -> DataFrame:
    """One row per real farmer and month of deliveries, described by this and earlier months alone.

    * ``attendance``: share of the month's days with a delivery; ``before`` and
      ``before_that``: the same for the two months before, 0 without deliveries
    * ``recent``: days with a delivery among the last ten; ``silence``: share of the
      month after the last delivery
    * ``tenure``: months since the first delivery, on a log scale; ``regularity``:
      share of them with deliveries
    * ``stays``: whether the farmer delivers in the next month too
    """
    month = ym_index(F.col("yr"), F.col("mth")).cast("int").alias("month")
    day, length = F.dayofmonth("proc_date"), F.dayofmonth(F.last_day("proc_date"))
    seen = rows.filter(F.col("farmer_code").isNotNull()).groupBy(
        "farmer_code", ym_index(F.year("proc_date"), F.month("proc_date")).cast("int").alias("month")).agg(
        F.bit_or(F.when(day > length - 10, F.expr("shiftleft(1, dayofmonth(proc_date) - 1)")).otherwise(0)).alias("last_days"), F.max(day).alias("last"))
    real = mf.filter(is_real_farmer() & F.col("farmer_code").isNotNull() & (F.col("delivery_days") > 0)).select(
        "farmer_code", month, "hpc_plant_key", "days_in_month", (F.col("delivery_days") / F.col("days_in_month")).alias("attendance"))
    history = Window.partitionBy("farmer_code").orderBy("month")
    so_far = history.rowsBetween(Window.unboundedPreceding, 0)
    months_ago = lambda n: F.coalesce(F.max("attendance").over(history.rangeBetween(-n, -n)), F.lit(0.0))
    age = F.col("month") - F.min("month").over(so_far) + 1
    return real.join(seen, ["farmer_code", "month"]).select(
        "farmer_code", "hpc_plant_key", "month", "attendance",
        ((F.col("days_in_month") - F.col("last")) / F.col("days_in_month")).alias("silence"),
        (F.bit_count("last_days") / 10).alias("recent"), months_ago(1).alias("before"), months_ago(2).alias("before_that"),
        F.log(age).alias("tenure"), (F.count(F.lit(1)).over(so_far) / age).alias("regularity"),
        F.coalesce(F.lead("month").over(history) == F.col("month") + 1, F.lit(False)).alias("stays"))


def churn_risk(rows: DataFrame, mf: DataFrame, as_of: dt.date) -> DataFrame:
    """``churn_probability`` of every farmer active in the month of ``as_of``.

    ``rows`` (conformed) and ``mf`` (their monthly farmer summary) must end at ``as_of``.
    A logistic model is fitted on all earlier months whose next month is over, so it
    learns from outcomes that were known by then. Before farmers both stayed and
    left in the history, everyone gets the same probability.
    """
    now = as_of.year * 12 + as_of.month - 1
    over = now if (as_of + dt.timedelta(days=1)).month != as_of.month else now - 1
    panel = activity(rows, mf)
    panel = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(panel)
    known = panel.filter(F.col("month") < over).withColumn("label", (~F.col("stays")).cast("double"))
    seen = known.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("label"), F.lit(0.0)).alias("left")).first()
    scored = panel.filter(F.col("month") == now)
    if 0 < seen["left"] < seen["n"]:
        model = LogisticRegression(regParam=0.001).fit(known.select("features", "label"))
        scored = model.transform(scored).withColumn("churn_probability", vector_to_array("probability")[1])
    else:
        scored = scored.withColumn("churn_probability", F.lit((seen["left"] + 1) / (seen["n"] + 2)))
    return scored.select("farmer_code", "hpc_plant_key", "churn_probability")
