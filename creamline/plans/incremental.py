"""Bring stored summaries up to date after new, late and restated deliveries, group by group.

A restated delivery leaves the groups of its old version and enters those of the new
one, possibly on another day, centre or milk type. Only groups that a changed delivery
leaves or enters are computed again, from the stored conformed rows; the other rows of
their months are kept as they are. Distinct farmers and greatest names can't be taken
back from a total, so a group is always computed whole, and equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creamline.operators import summaries as S
from creamline.operators.conform import CONFORMED_COLUMNS, conform_deliveries
from creamline.plans.batch import month_rows
from creamline.sources.store import Warehouse

#: Groups of each summary, and how its rows are computed.
SUMMARIES = {
    "daily_centre": (S.DAILY_KEYS, lambda rows: S.with_month(S.daily_centre_summary(rows))),
    "monthly_centre": (["yr", "mth", "hpc_plant_key", "milk_type"], S.monthly_centre_summary),
    "monthly_farmer": (["yr", "mth", "farmer_code"], S.monthly_farmer_summary),
    "quality_incidents": (["txn_id"], lambda rows: S.with_month(S.quality_incidents(rows))),
}

COMPARED = ["qty_ltr", "farmer_count", "delivery_count", "total_net_price", "quality_incidents"]


def of_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "left_semi") -> DataFrame:
    """Rows in ``groups`` (or, with ``left_anti``, in none of them); a null key is a group."""
    other = groups.select(*[F.col(k).alias(f"_{k}") for k in keys])
    return rows.join(other, [rows[k].eqNullSafe(other[f"_{k}"]) for k in keys], how)


def update_summaries(wh: Warehouse, src: DataFrame, since: dt.datetime) -> DataFrame:
    """Apply what was entered at the source from ``since`` on; return the daily rows that changed.

    The ``raw`` table must hold the conformed rows of the months that are touched. Raw days
    are replaced last of all, so a run that stops can be repeated; after a whole run a
    repetition changes nothing.
    """
    new = wh.stage(conform_deliveries(src.filter(F.col("entered_at") >= F.lit(since))), "new-versions")
    raw = wh.read("raw").select(*CONFORMED_COLUMNS)
    # most new deliveries replace none, so whole rows are joined with the few stored transactions that they do replace
    replaced = wh.stage(raw.select("txn_id").join(new.select("txn_id"), "txn_id", "left_semi"), "replaced")
    old = wh.stage(raw.join(replaced, "txn_id", "left_semi"), "old-versions")
    current = raw.join(replaced, "txn_id", "left_anti").unionByName(new)
    content = [c for c in CONFORMED_COLUMNS if c != "entered_at"]
    changed = wh.stage(S.with_month(old.unionByName(new).groupBy(*content).agg(F.count(F.lit(1)).alias("sides"))
                                    .filter("sides = 1")), "changed-deliveries")
    months = [(r["yr"], r["mth"]) for r in changed.select("yr", "mth").distinct().collect()]
    rows = S.with_month(month_rows(current, months))
    covers = [{"yr": y, "mth": m} for y, m in months]
    changes = None
    for table, (keys, summary) in SUMMARIES.items():
        groups = wh.stage(changed.select(*keys).distinct(), f"groups-{table}")
        fresh = wh.stage(summary(of_groups(rows, groups, keys).drop("yr", "mth")), f"fresh-{table}")
        stored = wh.read(table).filter(F.struct("yr", "mth").isin([F.struct(F.lit(y), F.lit(m)) for y, m in months]))
        if table == "daily_centre":
            changes = wh.stage(daily_changes(of_groups(stored, groups, keys), fresh), "changes")
        if months:
            kept = of_groups(stored, groups, keys, "left_anti")
            wh.replace_partitions(kept.unionByName(fresh.select(kept.columns)), table, covers)
    days = [r["proc_date"] for r in old.select("proc_date").union(new.select("proc_date")).distinct().collect()]
    wh.replace_partitions(current.filter(F.col("proc_date").isin(days)), "raw", [{"proc_date": d} for d in days])
    return changes


def daily_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily rows that only one side has, or that differ in the compared measures."""
    side = lambda df, name: df.select(*S.DAILY_KEYS, F.struct(*COMPARED).alias(name))
    both = side(before, "old").unionByName(side(after, "new"), allowMissingColumns=True)
    pairs = both.groupBy(*S.DAILY_KEYS).agg(F.any_value("old", True).alias("old"), F.any_value("new", True).alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
        *S.DAILY_KEYS, change.alias("change"), "new.*", F.col("old.qty_ltr").alias("old_qty_ltr"),
        F.col("old.total_net_price").alias("old_net_price"))
