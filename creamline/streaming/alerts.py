"""Stream-maintained incident alerts and hourly intake windows.

Incident alerts use a stateful streaming aggregation keyed by ``txn_id``: the
state keeps the newest version of each transaction and the first time any of
its versions failed a quality minimum. In update mode each micro-batch emits
the transactions it changed; they are appended to an alert log tagged with
the batch id, and the settled alert list is the last emitted row of each
transaction whose newest version fails. Arrival order does not matter:
``max`` and ``min`` give the same state in any order.

Hourly intake windows need no state at all: every source row counts, so each
micro-batch aggregates its own rows per (centre, hour of entry) and writes
those partial counts under its batch id; the windows are the sums of the
partials (litres as exact fixed-point units). Nothing is ever too late, and replaying a batch overwrites its own
partials.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creamline.functions.codes import centre_key, is_incident
from creamline.functions.numeric import round_half_up, scaled, unscale
from creamline.functions.dates import utc_date
from creamline.operators.conform import project_source
from creamline.sources.store import Warehouse
from creamline.streaming.ingest import delivery_stream

ALERT_FIELDS = ["entered_at", "qty_ltr", "net_price", "proc_date", "hpc_plant_key", "farmer_code",
                "fat", "snf"]


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def run_incident_alerts(spark: SparkSession, wh: Warehouse, source_path: str,
                        files_per_batch: int | None = None) -> None:
    rows = project_source(delivery_stream(spark, source_path, files_per_batch))
    state = rows.groupBy("txn_id").agg(
        F.max(F.struct(*ALERT_FIELDS)).alias("latest"),
        F.min(F.when(is_incident(), F.col("entered_at"))).alias("first_alert_at"))
    path = f"{wh.root}/alert_log"
    q = (state.writeStream.outputMode("update")
         .foreachBatch(lambda df, bid: _write_batch(df, path, bid))
         .option("checkpointLocation", f"{wh.root}/_checkpoints/alerts")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def settled_alerts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    log = spark.read.parquet(f"{wh.root}/alert_log")
    last = log.groupBy("txn_id").agg(F.max_by(F.struct("latest", "first_alert_at"), "batch_id").alias("s"))
    cur = last.select("txn_id", "s.latest.*", "s.first_alert_at")
    fails = is_incident()
    return cur.filter(fails).select(
        "txn_id", "proc_date", "hpc_plant_key", "farmer_code", "fat", "snf",
        F.when(F.coalesce(F.col("fat") < 3.5, F.lit(False)), "LOW_FAT").otherwise("LOW_SNF").alias("incident_type"),
        "first_alert_at")


def run_hourly_intake(spark: SparkSession, wh: Warehouse, source_path: str,
                      files_per_batch: int | None = None) -> None:
    src = delivery_stream(spark, source_path, files_per_batch)
    path = f"{wh.root}/intake_partials"

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(
            centre_key("plant", "hpc_code").alias("hpc_plant_key"),
            F.window("entered_at", "1 hour").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(scaled("qty_ltr")).alias("litres"),
            F.count_if(utc_date("entered_at") > F.col("mcs_date")).alias("late_rows"))
        _write_batch(part, path, batch_id)

    q = (src.writeStream.foreachBatch(handle)
         .option("checkpointLocation", f"{wh.root}/_checkpoints/intake")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def intake_windows(spark: SparkSession, wh: Warehouse) -> DataFrame:
    parts = spark.read.parquet(f"{wh.root}/intake_partials")
    return parts.groupBy("hpc_plant_key", "window_start").agg(
        F.sum("rows").cast("long").alias("rows"),
        round_half_up(unscale(F.sum("litres")), 2).alias("litres"),
        F.sum("late_rows").cast("long").alias("late_rows"))

