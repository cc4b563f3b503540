"""Queries checked against plain Python versions of their rules."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from creamline import jobs
from creamline.operators import approx as A
from creamline.operators import insights as I
from creamline.operators import snapshot as SN
from creamline.operators import summaries as S
from creamline.operators import targets as T
from creamline.operators.conform import conform_deliveries
from creamline.operators.ranking import top_k_per_group
from creamline.plans import export
from creamline.sources.tables import SourceTables


def folder(data_root, name="sf0.001"):
    return os.path.join(data_root, name)


def test_target_edits_equal_applying_them_one_by_one(spark, data_root):
    for name in ("sf0.001", "odd"):
        src = SourceTables(spark, folder(data_root, name))
        table = {tuple(r[k] for k in T.KEY): r.asDict() for r in src.targets().collect()}
        for e in sorted(src.target_edits().collect(), key=lambda r: r["edit_id"]):
            if not e["metric_key"]:
                continue
            key = tuple(e[k] for k in T.KEY)
            if e["reset"]:
                table.pop(key, None)
                continue
            if e["target_value"] is None:
                continue
            if key in table:
                table[key].update(target_value=e["target_value"], updated_at=e["edited_at"],
                                  updated_by=e["edited_by"])
            else:
                company = table.get((e["metric_key"], "company", "", "all"))
                table[key] = dict(zip(T.KEY, key), target_value=e["target_value"],
                                  unit=company["unit"] if company else "", description=None,
                                  updated_at=e["edited_at"], updated_by=e["edited_by"])
        got = {tuple(r[k] for k in T.KEY): r.asDict()
               for r in T.apply_target_edits(src.targets(), src.target_edits()).collect()}
        assert got.keys() == table.keys()
        for k, want in table.items():
            assert {c: got[k][c] for c in T.TARGET_COLUMNS} == {c: want[c] for c in T.TARGET_COLUMNS}, k


def test_resolution_prefers_plant_all_over_region_specific(spark):
    targets = spark.createDataFrame(
        [("fat", "company", "", "all", 3.5), ("fat", "region", "R", "Cow", 3.9), ("fat", "plant", "P", "all", 4.1)],
        "metric_key string, scope_type string, scope_value string, milk_type string, target_value double")
    centres = spark.createDataFrame([("P_1", "Z", "R", "P"), ("Q_1", "Z", "R", "Q")],
                                    "hpc_plant_key string, zone string, region string, plant_code string")
    got = {(r["hpc_plant_key"], r["milk_type"]): (r["target_value"], r["source_scope"], r["source_milk"])
           for r in T.resolve_targets(targets, centres).collect()}
    assert got[("P_1", "Cow")] == (4.1, "plant", "all")
    assert got[("Q_1", "Cow")] == (3.9, "region", "Cow")
    assert got[("Q_1", "Buffalo")] == (3.5, "company", "all")


def test_reset_override_falls_back_to_company(spark):
    targets = spark.createDataFrame(
        [("fat", "company", "", "all", 3.5, "%", None, None, None), ("fat", "zone", "N", "all", 3.8, "%", None, None, None)],
        "metric_key string, scope_type string, scope_value string, milk_type string, target_value double, "
        "unit string, description string, updated_at timestamp, updated_by long")
    edits = spark.createDataFrame(
        [(1, "fat", "zone", "N", "all", None, True, dt.datetime(2025, 1, 1), 1)],
        "edit_id long, metric_key string, scope_type string, scope_value string, milk_type string, "
        "target_value double, reset boolean, edited_at timestamp, edited_by long")
    after = T.apply_target_edits(targets, edits)
    row = T.targets_for_scope(after.unionByName(after.limit(0))).filter(
        (F.col("scope_type") == "company") & (F.col("metric_key") == "fat")).first()
    assert row["target_value"] == 3.5 and after.count() == 1


def test_top_k_with_a_hot_group(spark):
    rows = [("hot", f"f{i:04d}", float(i % 97)) for i in range(3000)]
    rows += [("cold", f"g{i}", float(i)) for i in range(4)] + [("cold", "g9", None)]
    df = spark.createDataFrame(rows, "k string, f string, v double")
    got = top_k_per_group(df, ["k"], [F.desc_nulls_last("v"), F.asc("f")], 10, spread=8, spread_by="f")
    got = {(r["k"], r["rank"]): r["f"] for r in got.collect()}
    for k in ("hot", "cold"):
        ordered = sorted([r for r in rows if r[0] == k], key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
        for i, r in enumerate(ordered[:10]):
            assert got[(k, i + 1)] == r[1]
    assert len(got) == 15


def test_snapshot_history_days_equal_single_day_runs(spark, data_root):
    daily = S.daily_centre_summary(conform_deliveries(SourceTables(spark, folder(data_root)).deliveries()))
    days = [dt.date(2025, 6, 30), dt.date(2025, 3, 31), dt.date(2024, 2, 29)]
    many = SN.period_snapshots(daily, days)
    for d in days:
        one = SN.period_snapshot(daily, d)
        cols = SN.SNAPSHOT_COLUMNS
        a = sorted(tuple(r) for r in many.filter(F.col("snapshot_date") == d).select(*cols).collect())
        b = sorted(tuple(r) for r in one.select(*cols).collect())
        assert a == b


def test_sketches_stay_within_their_bounds(spark, data_root):
    rows = conform_deliveries(SourceTables(spark, folder(data_root, "sf0.01")).deliveries())
    est = A.approx_distinct_farmers(rows)
    exact = rows.filter(F.col("farmer_code").isNotNull()).groupBy(
        F.year("proc_date").alias("yr"), F.month("proc_date").alias("mth"), "region").agg(
        F.count_distinct("farmer_code").alias("n"))
    j = est.join(exact, [est.yr.eqNullSafe(exact.yr), est.mth.eqNullSafe(exact.mth),
                         est.region.eqNullSafe(exact.region)], "full_outer")
    bad = j.filter(F.col("farmers_est").isNull() | F.col("n").isNull()
                   | (F.abs(F.col("farmers_est") - F.col("n")) > F.col("n") * 0.05 + 1))
    assert bad.count() == 0
    q = A.approx_fat_quantiles(rows).collect()
    vals = {}
    for r in rows.filter(F.col("fat").isNotNull()).select(
            F.year("proc_date").alias("y"), F.month("proc_date").alias("m"), "hpc_plant_key", "fat").collect():
        vals.setdefault((r["y"], r["m"], r["hpc_plant_key"]), []).append(r["fat"])
    import math
    for r in q:
        v = sorted(vals[(r["yr"], r["mth"], r["hpc_plant_key"])])
        n = len(v)
        assert r["n"] == n
        for p, col in ((0.1, "fat_p10"), (0.5, "fat_p50"), (0.9, "fat_p90")):
            target = math.ceil(p * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_dark_centre_alert_counts_at_most_five(spark):
    cols = SN.SNAPSHOT_COLUMNS
    rows = []
    for i in range(12):
        rec = {c: None for c in cols}
        rec.update(snapshot_date=dt.date(2025, 6, 30), hpc_plant_key=f"P_{i:02d}", hpc_name=f"C{i}",
                   region="R", zone="Z", mtd=0.0, lm=100.0 + i, lmtd=50.0, lymtd=0.0)
        rows.append(tuple(rec[c] for c in cols))
    snap = spark.createDataFrame(rows, SN.snapshot_schema(None))
    rfm = spark.createDataFrame([], "delivery_days long")
    mc = spark.createDataFrame([(2025, 6, "P_00", 4.0)], "yr int, mth int, hpc_plant_key string, avg_fat double")
    ins = I.insights(snap, rfm, mc).filter(F.col("category") == "Volume Risk").first()
    assert ins["value"] == 5.0 and ins["detail"].endswith("C11, C10, C9, C8, C7")


def test_low_attendance_alert_starts_above_one_hundred(spark):
    from creamline.operators.serving import low_attendance_farmers
    for n, alert in ((100, 0), (101, 1)):
        rfm = spark.createDataFrame([(5,)] * n + [(12,)], "delivery_days long")
        r = low_attendance_farmers(rfm).first()
        assert (r["farmers"], r["alert"]) == (n, alert)


def test_snapshot_refresh_and_export_run(spark, data_root):
    out = {r["table_name"]: r for r in jobs.snapshot_refresh(spark, folder(data_root)).collect()}
    assert set(out) == {"period_snapshot", "farmer_health", "farmer_rfm"}
    assert all(r["rows"] > 0 for r in out.values())
    rows = {(r["result_set"], r["zone"]): r["rows"] for r in jobs.serving_export(spark, folder(data_root)).collect()}
    zones = {zone for _, zone in rows}
    assert None in zones and len(zones) > 2
    for zone in zones:  # every copy is whole, with its own menus, figures and alerts
        assert {name for name, z in rows if z == zone} == set(export.RESULT_SETS)
        assert rows["snapshot", zone] == 1 and rows["filters", zone] > 0
    assert rows["hpc_list", None] == sum(n for (name, zone), n in rows.items() if name == "hpc_list" and zone)


def test_pages_hold_every_row_of_a_document(spark, data_root, monkeypatch):
    monkeypatch.setattr(export, "PAGE_ROWS", 10)
    p = jobs.Prepared(spark, folder(data_root), "pages")
    scopes = export.with_scope_id(spark.createDataFrame(
        [(None, None, None), ("North", None, None)], "scope_zone string, scope_region string, scope_plant string"))
    counts = {(r.scope_id, r.result_set): r.rows for r in export.write_documents(p, scopes, jobs.DEFAULT_AS_OF).collect()}
    pages = p.wh.read("dashboard_pages").selectExpr("scope_id", "result_set", "size(content) as n").collect()
    held = Counter()
    for page in pages:
        held[page.scope_id, page.result_set] += page.n
    assert held == Counter({k: n for k, n in counts.items() if n}) and len(pages) > len(counts)
