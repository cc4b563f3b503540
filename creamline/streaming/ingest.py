"""Continuous ingest of source deliveries and the tables kept current by it.

The source is read as a file stream with the fixed delivery schema. Each
micro-batch is handled by ``foreachBatch`` on the batch's own rows:

* :func:`merge_batch` merges the batch into the raw store by ``txn_id``: the
  batch is deduplicated, the stored versions of the same transactions are
  found with a semi-join, the newest version of each wins, and only the day
  partitions that gain or lose a row are rewritten (staged first, then
  replaced). Replaying a batch after a failure merges the same versions
  again and changes nothing, so with the stream checkpoint every row is
  applied exactly once whatever the arrival order or batch boundaries.
* :func:`refresh_live_days` recomputes the daily centre cells of exactly the
  days a merge touched, so a restated delivery counts once with its last
  values, a late row lands in its own day however late, and cells whose rows
  moved away disappear.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creamline.operators.conform import CONFORMED_COLUMNS, latest_versions, project_source
from creamline.operators.summaries import daily_centre_summary
from creamline.sources.schemas import DELIVERIES
from creamline.sources.store import PARTITIONS, Warehouse

PARTITIONS.setdefault("daily_centre_live", ["proc_date"])


def delivery_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Source deliveries as a stream; ``path`` is a parquet file or folder."""
    reader = spark.readStream.schema(DELIVERIES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    is_dir = fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()
    return reader.parquet(path if is_dir else path.replace(".parquet", "[.]parquet"))


def merge_batch(wh: Warehouse, batch: DataFrame, batch_id: int) -> DataFrame:
    """Merge one batch of source rows into the raw store; return the touched days."""
    newest = latest_versions(project_source(batch)).select(*CONFORMED_COLUMNS)
    if not wh.exists("raw"):
        written = wh.replace_partitions(newest, "raw")
        return wh.stage(written.select("proc_date").distinct(), f"days-{batch_id}")
    fresh = wh.stage(newest, f"batch-{batch_id}")
    store = wh.read("raw").select(*CONFORMED_COLUMNS)
    keys = fresh.select("txn_id")
    old = store.join(keys, "txn_id", "left_semi")
    days = wh.stage(old.select("proc_date").unionByName(fresh.select("proc_date")).distinct(),
                    f"days-{batch_id}")
    winners = latest_versions(old.unionByName(fresh)).select(*CONFORMED_COLUMNS)
    kept = store.join(F.broadcast(days), "proc_date", "left_semi").join(keys, "txn_id", "left_anti")
    rewritten = wh.stage(kept.unionByName(winners), f"merge-{batch_id}")
    wh.replace_partitions(rewritten, "raw", [{"proc_date": r["proc_date"]} for r in days.collect()])
    return days


def refresh_live_days(wh: Warehouse, days: DataFrame) -> None:
    """Recompute the daily centre cells of ``days`` from the raw store."""
    rows = wh.read("raw").join(F.broadcast(days), "proc_date", "left_semi")
    wh.replace_partitions(daily_centre_summary(rows), "daily_centre_live",
                          [{"proc_date": r["proc_date"]} for r in days.collect()])


def run_ingest(spark: SparkSession, wh: Warehouse, source_path: str, keep_daily: bool = False,
               files_per_batch: int | None = None) -> None:
    """Ingest everything available at ``source_path`` and stop (restartable).

    The stream checkpoint lives in the warehouse; running again resumes after
    the last committed batch.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        days = merge_batch(wh, batch, batch_id)
        if keep_daily:
            refresh_live_days(wh, days)

    q = (delivery_stream(spark, source_path, files_per_batch).writeStream
         .foreachBatch(handle)
         .option("checkpointLocation", f"{wh.root}/_checkpoints/ingest")
         .trigger(availableNow=True).start())
    q.awaitTermination()
