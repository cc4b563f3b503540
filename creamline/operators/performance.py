"""Scorecard metrics of any scope, month and milk type, and targets beside them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creamline.functions.codes import is_real_farmer
from creamline.functions.dates import utc_date, ym_index
from creamline.functions.numeric import round_ratio
from creamline.operators.cohorts import PAIR, active_rows
from creamline.operators.serving import centre_sums, productivity
from creamline.operators.targets import CONTEXT_MILK_TYPES, KEY, effective_edits

#: Where each target's metric stands among the scorecard's, and metrics that should be low.
METRIC_COLUMNS = {"farmerProductivity": "farmer_productivity", "hpcProductivity": "hpc_productivity",
                  "farmerPerHPC": "farmers_per_hpc", "fat": "fat", "snf": "snf", "costPerKg": "cost_per_fat_kg",
                  "attrition": "attrition"}
LOW_IS_GOOD = ["costPerKg", "attrition"]

SCOPE = ["scope_type", "scope_value"]
GROUP = ["yr", "mth", *SCOPE, "milk_type"]


def centre_scopes(snap: DataFrame, centres: bool = False) -> DataFrame:
    """Every scope that each snapshot centre belongs to; with ``centres`` also itself."""
    levels = {"zone": "zone", "region": "region", "plant": "plant_code"} | ({"centre": "hpc_plant_key"} if centres else {})
    scope = lambda kind, value: F.struct(F.lit(kind).alias("scope_type"), value.alias("scope_value"))
    scopes = F.array(scope("company", F.lit("")), *[scope(kind, F.col(c)) for kind, c in levels.items()])
    return (snap.select("hpc_plant_key", F.explode(scopes).alias("s")).select("hpc_plant_key", "s.*")
            .filter("scope_type = 'company' or scope_value != ''").distinct())


def farmer_flows(mf: DataFrame) -> DataFrame:
    """Per centre and month the farmers who came the month before, and how many of them are gone.

    Each farmer's months at a centre are read once, in order, instead of comparing every pair of months.
    """
    pair = Window.partitionBy(*PAIR).orderBy("month")
    stays = F.col("farmer_code").isNotNull() & (F.lead("month").over(pair) == F.col("month") + 1)
    seen = active_rows(mf).select(*PAIR, ym_index(F.col("yr"), F.col("mth")).alias("month"))
    seen = seen.withColumn("gone", F.when(F.coalesce(stays, F.lit(False)), 0).otherwise(1))
    entry = lambda month, before, churned: F.struct(month.alias("month"), before.alias("before"), churned.alias("churned"))
    return (seen.select("hpc_plant_key", F.explode(F.array(
                entry(F.col("month"), F.lit(0), F.lit(0)), entry(F.col("month") + 1, F.lit(1), F.col("gone")))).alias("e"))
            .groupBy("hpc_plant_key", "e.month").agg(F.sum("e.before").alias("before"), F.sum("e.churned").alias("churned")))


def scope_metrics(asked: DataFrame, scopes: DataFrame, mc: DataFrame, mf: DataFrame) -> DataFrame:
    """``asked`` (month, scope and milk type) with the scorecard metrics of each row.

    ``scopes`` says which centres a scope counts. Every row is answered: without deliveries litres are 0.
    """
    milks = F.explode(F.array(F.lit("all"), "milk_type"))
    per_milk = lambda rows: rows.withColumn("milk_type", milks).join(scopes, "hpc_plant_key").groupBy(*GROUP)
    centres = per_milk(mc).agg(*centre_sums())
    farmers = per_milk(mf.filter(is_real_farmer())).agg(F.count_distinct("farmer_code").alias("_farmers"))
    flows = (farmer_flows(mf).join(scopes, "hpc_plant_key").groupBy("month", *SCOPE)
             .agg(F.sum("before").alias("_before"), F.sum("churned").alias("_churned")))
    month = F.make_date("yr", "mth", F.lit(1))
    found = (asked.join(centres, GROUP, "left").join(farmers, GROUP, "left")
             .withColumn("month", ym_index(F.col("yr"), F.col("mth"))).join(flows, ["month", *SCOPE], "left"))
    return found.select(*asked.columns, *productivity(F.dayofmonth(F.last_day(month))), "_before",
                        round_ratio(F.col("_churned") * 100, F.col("_before"), 1).alias("attrition"))


def milk_type_scorecard(snap: DataFrame, mc: DataFrame, mf: DataFrame, periods: dict[str, tuple[int, int]]) -> DataFrame:
    """Scorecard of the company and every zone, region and plant, for all milk and by milk type."""
    scopes = centre_scopes(snap)
    company = snap.sparkSession.createDataFrame([("company", "")], "scope_type string, scope_value string")
    period = F.array(*[F.struct(F.lit(p).alias("period"), F.lit(y).alias("yr"), F.lit(m).alias("mth"))
                       for p, (y, m) in periods.items()])
    asked = (scopes.select(*SCOPE).union(company).distinct().withColumn("p", F.explode(period))
             .select("p.period", *SCOPE, F.explode(F.array(*map(F.lit, CONTEXT_MILK_TYPES))).alias("milk_type"), "p.yr", "p.mth"))
    return scope_metrics(asked, scopes, mc, mf).drop("_before", "attrition")


def judged(rows: DataFrame) -> DataFrame:
    """Add ``actual``, the value of the row's own metric, and whether it meets the target."""
    actual = F.lit(None).cast("double")
    for metric, column in METRIC_COLUMNS.items():
        actual = F.when(F.col("metric_key") == metric, F.col(column)).otherwise(actual)
    fits = F.when(F.col("metric_key").isin(LOW_IS_GOOD), F.col("actual") <= F.col("target_value")).otherwise(
        F.col("actual") >= F.col("target_value"))
    return rows.withColumn("actual", actual).withColumn("met", fits.cast("int"))


def targets_vs_actuals(resolved: DataFrame, snap: DataFrame, mc: DataFrame, mf: DataFrame, month: tuple[int, int]) -> DataFrame:
    """Resolved targets of each centre beside the centre's own figures of ``month``."""
    asked = resolved.select(F.lit(month[0]).alias("yr"), F.lit(month[1]).alias("mth"), F.lit("centre").alias("scope_type"),
                            F.col("hpc_plant_key").alias("scope_value"), "milk_type").distinct()
    found = scope_metrics(asked, centre_scopes(snap, centres=True).filter("scope_type = 'centre'"), mc, mf)
    # a centre whose farmers are all new has lost none
    found = found.withColumn("attrition", F.coalesce("attrition", F.when(F.col("_before") == 0, F.lit(0.0))))
    return judged(resolved.join(found.withColumnRenamed("scope_value", "hpc_plant_key"), ["hpc_plant_key", "milk_type"])) \
        .select(*resolved.columns, "actual", "met")


def target_intervals(targets: DataFrame, edits: DataFrame) -> DataFrame:
    """Value of each target with the months (from, and before which) whose end it was in force at; null is open.

    Edits apply in order of their ids. One counts from the month it was made in until
    the first month in which a later one was made.
    """
    made = effective_edits(edits).withColumn("since", ym_index(F.year(utc_date("edited_at")), F.month(utc_date("edited_at"))))
    after = Window.partitionBy(*KEY).orderBy("edit_id").rowsBetween(1, Window.unboundedFollowing)
    later = made.select(*KEY, "reset", "target_value", "since", F.min("since").over(after).alias("until"))
    first = made.groupBy(*KEY).agg(F.min("since").alias("until"))
    initial = targets.select(*KEY, "target_value").distinct().join(first, KEY, "left").withColumn("since", F.lit(0))
    return later.filter("not reset").drop("reset").unionByName(initial)


def targets_in_force(targets: DataFrame, edits: DataFrame, snap: DataFrame, mc: DataFrame, mf: DataFrame) -> DataFrame:
    """Every month judged by the targets that applied at its end."""
    months = sorted((r["yr"], r["mth"]) for r in mc.select("yr", "mth").distinct().collect())  # bounded by the calendar
    month = lambda m: ym_index(m["yr"], m["mth"])
    calendar = F.array(*[F.struct(F.lit(y).alias("yr"), F.lit(m).alias("mth")) for y, m in months])
    held = F.filter(calendar, lambda m: (month(m) >= F.col("since")) & (F.col("until").isNull() | (month(m) < F.col("until"))))
    rows = target_intervals(targets, edits).select(F.explode(held).alias("m"), *KEY, "target_value").select("m.*", *KEY, "target_value")
    found = scope_metrics(rows.select(*GROUP).distinct(), centre_scopes(snap), mc, mf)
    return judged(rows.join(found, GROUP)).select(*GROUP, "metric_key", "target_value", "actual", "met")
