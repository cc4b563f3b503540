"""Centre contacts: the pipe-delimited contact sheet and admin edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creamline.functions.codes import strip_space

SHEET_COLUMNS = {"Plant_Code": "plant_code", "HPC_Code": "hpc_code", "HPR_Name": "hpr_name",
                 "Mobile No": "mobile_no"}


def read_contact_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the '|'-separated contact file as text, header names trimmed.

    Lines get an increasing ``line_no`` in the order they are read (ids grow
    with the position of a line inside its file split), which is what the
    "last line wins" merge needs; it is not a dense line count.
    """
    raw = (spark.read.option("sep", "|").option("header", True).option("inferSchema", False)
           .csv(path))
    renamed = raw.select(*[F.col(f"`{c}`").alias(SHEET_COLUMNS.get(c.strip(), c.strip()))
                           for c in raw.columns])
    return renamed.withColumn("line_no", F.monotonically_increasing_id() + 1)


def load_contacts(sheet: DataFrame) -> DataFrame:
    """Contact rows keyed by plant_centre; lines without a centre code dropped."""
    code = F.col("hpc_code")
    rows = sheet.filter(code.isNotNull() & (code != ""))
    key = F.when(F.col("plant_code").isNull(), F.lit("")).otherwise(
        F.concat(F.col("plant_code"), F.lit("_"), code))
    return rows.select("line_no", key.alias("hpc_plant_key"),
                       F.coalesce("hpr_name", F.lit("")).alias("hpr_name"),
                       F.coalesce("mobile_no", F.lit("")).alias("mobile_no"))


def apply_contact_edits(loaded: DataFrame, edits: DataFrame) -> DataFrame:
    """One contact per key: the newest edit (trimmed) if any, else the last sheet line."""
    from_edits = edits.select(
        "hpc_plant_key",
        F.coalesce(strip_space("hpr_name"), F.lit("")).alias("hpr_name"),
        F.coalesce(strip_space("mobile_no"), F.lit("")).alias("mobile_no"),
        F.lit("edit").alias("source"), F.lit(1).alias("_p"), F.col("edit_id").alias("_o"))
    from_sheet = loaded.select("hpc_plant_key", "hpr_name", "mobile_no", F.lit("sheet").alias("source"),
                               F.lit(0).alias("_p"), F.col("line_no").alias("_o"))
    best = from_edits.unionByName(from_sheet).groupBy("hpc_plant_key").agg(
        F.max_by(F.struct("hpr_name", "mobile_no", "source"), F.struct("_p", "_o")).alias("b"))
    return best.select("hpc_plant_key", "b.hpr_name", "b.mobile_no", "b.source")
