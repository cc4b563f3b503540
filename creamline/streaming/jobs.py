"""Streaming jobs of (spark, data_dir): each streams ``deliveries`` of the
folder through to the end of what is there, then returns the settled table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from creamline.sources.store import Warehouse
from creamline.sources.tables import SourceTables
from creamline.streaming import alerts, ingest


def _source(spark: SparkSession, data_dir: str) -> str:
    return SourceTables(spark, data_dir).path("deliveries")


def streaming_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, "stream-ingest")
    ingest.run_ingest(spark, wh, _source(spark, data_dir))
    return wh.read("raw").select(
        "txn_id", "proc_date", "hpc_plant_key", "farmer_code", "farmer_code_seq", "milk_type", "shift",
        "qty_ltr", "qty_kg", "fat", "snf", "net_price", "entered_at")


def streaming_daily_centre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, "stream-daily")
    ingest.run_ingest(spark, wh, _source(spark, data_dir), keep_daily=True)
    return wh.read("daily_centre_live").select(
        "proc_date", "shift", "hpc_plant_key", "milk_type", "qty_ltr", "farmer_count", "delivery_count",
        "avg_fat", "total_net_price", "quality_incidents")


def streaming_incident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, "stream-alerts")
    alerts.run_incident_alerts(spark, wh, _source(spark, data_dir))
    return alerts.settled_alerts(spark, wh)


def hourly_intake_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, "stream-intake")
    alerts.run_hourly_intake(spark, wh, _source(spark, data_dir))
    return alerts.intake_windows(spark, wh)


