"""Scoped performance targets: defaults, admin edits, lookup and resolution.

A target row is keyed by (metric_key, scope_type, scope_value, milk_type);
scope_type is company, zone, region or plant, and the company row of a
metric is ('company', '', 'all').
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["metric_key", "scope_type", "scope_value", "milk_type"]
TARGET_COLUMNS = [*KEY, "target_value", "unit", "description", "updated_at", "updated_by"]

# The seven dashboard metrics in display order, with the company default,
# unit and description used when a metric has no company row.
DEFAULT_TARGETS = [
    ("farmerProductivity", 12.0, "L/Farmer", "Average litres per farmer per day"),
    ("hpcProductivity", 250.0, "L/HPC", "Average litres per HPC per day"),
    ("farmerPerHPC", 25.0, "Count", "Average number of farmers per HPC"),
    ("fat", 3.5, "%", "Minimum average FAT percentage"),
    ("snf", 8.0, "%", "Minimum average SNF percentage"),
    ("costPerKg", 900.0, "₹/Kg", "Maximum cost per fat kilogram"),
    ("attrition", 8.0, "%", "Maximum acceptable farmer attrition rate"),
]
METRICS = [m[0] for m in DEFAULT_TARGETS]

# Resolution order: the most specific scope wins, then a milk-specific row.
SCOPE_PRIORITY = ["plant", "region", "zone", "company"]
CONTEXT_MILK_TYPES = ["all", "Cow", "Buffalo"]


def is_company(scope_type: Column | str = "scope_type", scope_value: Column | str = "scope_value",
               milk_type: Column | str = "milk_type") -> Column:
    c = lambda x: F.col(x) if isinstance(x, str) else x
    return (c(scope_type) == "company") & (c(scope_value) == "") & (c(milk_type) == "all")


def seed_default_targets(targets: DataFrame) -> DataFrame:
    """All rows, plus a company row with the default for each metric lacking one."""
    spark = targets.sparkSession
    defaults = spark.createDataFrame(
        [(m, "company", "", "all", v, u, d, None, None) for m, v, u, d in DEFAULT_TARGETS],
        "metric_key string, scope_type string, scope_value string, milk_type string, "
        "target_value double, unit string, description string, updated_at timestamp, updated_by long")
    have = targets.filter(is_company()).select("metric_key")
    return targets.select(*TARGET_COLUMNS).unionByName(defaults.join(have, "metric_key", "left_anti"))


def effective_edits(edits: DataFrame) -> DataFrame:
    """Edits that change a target: resets, and sets with a metric and a value."""
    return edits.filter((F.col("metric_key") != "") & (F.col("reset") | F.col("target_value").isNotNull()))


def apply_target_edits(targets: DataFrame, edits: DataFrame) -> DataFrame:
    """Final table after applying ``edits`` in ascending edit_id.

    Sequential semantics without a sequential loop: the final row of a key is
    decided by its last effective edit (a reset, or a set with a value). A
    row created by an edit takes the unit the metric's company row had at
    that moment, which is the original company unit until the first reset of
    the company row and '' afterwards (a re-created company row has unit '').
    """
    eff = effective_edits(edits)
    by_key = Window.partitionBy(*KEY)
    eff = eff.withColumn("_last_reset", F.max(F.when(F.col("reset"), F.col("edit_id"))).over(by_key))
    per_key = eff.groupBy(*KEY).agg(
        F.max_by(F.struct("reset", "target_value", "edited_at", "edited_by"), F.col("edit_id")).alias("_last"),
        F.max("_last_reset").alias("_last_reset"),
        F.min(F.when(~F.col("reset") & (F.col("_last_reset").isNull() | (F.col("edit_id") > F.col("_last_reset"))),
                     F.col("edit_id"))).alias("_created_at"))

    company_reset = (eff.filter(is_company() & F.col("reset")).groupBy("metric_key")
                     .agg(F.min("edit_id").alias("_company_reset")))
    company_unit = targets.filter(is_company()).select("metric_key", F.col("unit").alias("_u0"))
    initial = targets.select(*TARGET_COLUMNS)
    init_cols = initial.select(*KEY, *[F.col(c).alias(f"_i_{c}") for c in ("unit", "description")],
                               F.lit(True).alias("_existed"))

    j = (per_key.join(init_cols, KEY, "left")
         .join(company_unit, "metric_key", "left")
         .join(company_reset, "metric_key", "left")
         .filter(~F.col("_last.reset")))
    unit_then = F.when(F.col("_u0").isNotNull() & (F.col("_company_reset").isNull()
                                                  | (F.col("_created_at") < F.col("_company_reset"))),
                       F.col("_u0")).otherwise(F.lit(""))
    kept_original = F.col("_last_reset").isNull() & F.col("_existed").isNotNull()
    edited = j.select(
        *KEY, F.col("_last.target_value").alias("target_value"),
        F.when(kept_original, F.col("_i_unit")).otherwise(unit_then).alias("unit"),
        F.when(kept_original, F.col("_i_description")).alias("description"),
        F.col("_last.edited_at").alias("updated_at"), F.col("_last.edited_by").alias("updated_by"))
    untouched = initial.join(per_key.select(*KEY), KEY, "left_anti")
    return untouched.unionByName(edited)


def _metric_list() -> Column:
    return F.array(*[F.struct(F.lit(i + 1).alias("ord"), F.lit(m).alias("metric_key"))
                     for i, m in enumerate(METRICS)])


def targets_for_scope(targets: DataFrame) -> DataFrame:
    """Seven metric rows for every scope present, with the company value beside."""
    spark = targets.sparkSession
    company_scope = spark.createDataFrame([("company", "", "all")],
                                          "scope_type string, scope_value string, milk_type string")
    scopes = targets.select("scope_type", "scope_value", "milk_type").unionByName(company_scope).distinct()
    rows = scopes.select("*", F.explode(_metric_list()).alias("_m")).select(
        "scope_type", "scope_value", "milk_type", "_m.ord", "_m.metric_key")
    company = targets.filter(is_company()).select(
        "metric_key", F.col("target_value").alias("_company"), F.col("unit").alias("_unit"))
    own = targets.select(*KEY, F.col("target_value").alias("_own"))
    j = rows.join(F.broadcast(company), "metric_key", "left").join(own, KEY, "left")
    overridden = F.col("_own").isNotNull() & ~is_company()
    company_value = F.coalesce(F.col("_company"), F.lit(0.0))
    return j.select(
        "scope_type", "scope_value", "milk_type", F.col("ord").cast("int").alias("ord"), "metric_key",
        F.when(overridden, F.col("_own")).otherwise(company_value).alias("target_value"),
        F.coalesce(F.col("_unit"), F.lit("")).alias("unit"),
        overridden.cast("int").alias("is_overridden"),
        company_value.alias("company_value"))


def resolve_targets(targets: DataFrame, centres: DataFrame) -> DataFrame:
    """Target per (centre, milk type, metric): plant > region > zone > company,
    then a milk-specific row over 'all'.

    Each context is exploded to its candidate (scope, milk) keys, so the
    lookup is an equi-join; the best match per metric is a ``min_by``.
    """
    scopes = F.array(
        F.struct(F.lit("plant").alias("st"), F.col("plant_code").alias("sv"), F.lit(0).alias("sp")),
        F.struct(F.lit("region").alias("st"), F.col("region").alias("sv"), F.lit(1).alias("sp")),
        F.struct(F.lit("zone").alias("st"), F.col("zone").alias("sv"), F.lit(2).alias("sp")),
        F.struct(F.lit("company").alias("st"), F.lit("").alias("sv"), F.lit(3).alias("sp")))
    ctx = (centres.select("hpc_plant_key", "zone", "region", "plant_code").distinct()
           .select("*", F.explode(F.array(*[F.lit(m) for m in CONTEXT_MILK_TYPES])).alias("ctx_milk")))
    milks = F.array_distinct(F.array(F.col("ctx_milk"), F.lit("all")))
    cand = (ctx.select("hpc_plant_key", "ctx_milk", F.explode(scopes).alias("s"))
            .select("hpc_plant_key", "ctx_milk", "s.*", F.explode(milks).alias("tm"))
            .withColumn("mp", F.when(F.col("tm") == F.col("ctx_milk"), 0).otherwise(1)))
    t = targets.select(F.col("scope_type").alias("st"), F.col("scope_value").alias("sv"),
                       F.col("milk_type").alias("tm"), "metric_key", "target_value")
    m = cand.join(t, ["st", "sv", "tm"])
    best = m.groupBy("hpc_plant_key", "ctx_milk", "metric_key").agg(
        F.min_by(F.struct("target_value", "st", "tm"), F.struct("sp", "mp")).alias("b"))
    return best.select("hpc_plant_key", F.col("ctx_milk").alias("milk_type"), "metric_key",
                       F.col("b.target_value").alias("target_value"),
                       F.col("b.st").alias("source_scope"), F.col("b.tm").alias("source_milk"))
