"""Runnable jobs: each takes a session and a folder of source tables.

Every job reads the source tables of ``data_dir`` (see
:class:`creamline.sources.tables.SourceTables`), does its work on Spark and
returns a DataFrame with its result. Jobs that maintain tables write them
into a warehouse made for the run under the session's checkpoint folder and
return what they wrote, read back from storage. Reports that need several
summaries first materialise the conformed rows once, so each summary is a
scan of stored rows rather than a repeat of the deduplication.

Dates default to :data:`DEFAULT_AS_OF`, the last day of the delivery history.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creamline.operators import approx as A
from creamline.operators import attendance as AT
from creamline.operators import audit as AU
from creamline.operators import churn as CH
from creamline.operators import cohorts as C
from creamline.operators import corrections as CO
from creamline.operators import forecast as FC
from creamline.operators import insights as I
from creamline.operators import movements as MV
from creamline.operators import outages as OU
from creamline.operators import outsized as OS
from creamline.operators import performance as PF
from creamline.operators import scope as SC
from creamline.operators import serving as SV
from creamline.operators import snapshot as SN
from creamline.operators import summaries as S
from creamline.operators import targets as T
from creamline.operators.conform import CONFORMED_COLUMNS, conform_from
from creamline.operators.conform import conform_deliveries as conform
from creamline.plans import batch as B
from creamline.plans import export as EX
from creamline.plans import incremental as IN
from creamline.plans import loading as L
from creamline.sources import contacts as CT
from creamline.sources.store import Warehouse
from creamline.sources.tables import SourceTables

DEFAULT_AS_OF = dt.date(2025, 6, 30)
CHURN_AS_OF = dt.date(2025, 5, 31)
FORECAST_AS_OF = dt.date(2025, 5, 31)
ENTERED_SINCE = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
SNAPSHOT_FROM = SN.first_day_compared(DEFAULT_AS_OF)
REBUILD_FROM = (2025, 1)
MONTHS_FROM = (2024, 7)
NIGHTS = [dt.date(2025, 6, day) for day in (13, 14, 15, 16)]


# ------------------------------------------------------------------- helpers

def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform(SourceTables(spark, data_dir).deliveries())


def conformed_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed rows, stored: for jobs that read them more than once."""
    return Warehouse.create(spark, "conformed").stage(conformed(spark, data_dir), "rows")


def recent_daily(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    """The daily summary of the last ``days`` days, from deliveries of those days alone."""
    rows = conform_from(SourceTables(spark, data_dir).deliveries(), DEFAULT_AS_OF - dt.timedelta(days=days))
    return S.daily_centre_summary(Warehouse.create(spark, "recent").stage(rows, "rows"))


class Prepared:
    """A run's warehouse with the conformed rows staged and summaries on demand.

    With ``first_day`` it holds no earlier days, for reports that don't look further back.
    """

    def __init__(self, spark: SparkSession, data_dir: str, name: str, first_day: dt.date | None = None):
        self.first_day = first_day
        self.spark = spark
        self.src = SourceTables(spark, data_dir)
        self.wh = Warehouse.create(spark, name)
        self._rows: DataFrame | None = None
        self._snap: dict[dt.date, DataFrame] = {}

    @property
    def rows(self) -> DataFrame:
        if self._rows is None:
            src = self.src.deliveries()
            rows = conform(src) if self.first_day is None else conform_from(src, self.first_day)
            self._rows = self.wh.stage(rows, "conformed")
        return self._rows

    def table(self, name: str) -> DataFrame:
        if not self.wh.exists(name):
            builders = {
                "daily_centre": lambda r: S.with_month(S.daily_centre_summary(r)),
                "monthly_centre": S.monthly_centre_summary,
                "monthly_farmer": S.monthly_farmer_summary,
                "quality_incidents": lambda r: S.with_month(S.quality_incidents(r)),
            }
            self.wh.replace_partitions(builders[name](self.rows), name, gather=name != "quality_incidents")
        return self.wh.read(name)

    def snapshot(self, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
        if as_of not in self._snap:
            snap = SN.period_snapshot(self.table("daily_centre"), as_of)
            self.wh.replace_partitions(snap, "period_snapshot")
            self._snap[as_of] = self.wh.read("period_snapshot").filter(
                F.col("snapshot_date") == F.lit(as_of)).select(*SN.SNAPSHOT_COLUMNS)
        return self._snap[as_of]

    def contacts(self) -> DataFrame:
        loaded = CT.load_contacts(self.src.contact_sheet())
        self.wh.overwrite(CT.apply_contact_edits(loaded, self.src.contact_edits()), "contacts")
        return self.wh.read("contacts")

    def rfm(self, as_of: dt.date = DEFAULT_AS_OF, variant: str = "full") -> DataFrame:
        mf = self.table("monthly_farmer")
        t = C.rfm_threshold_values(mf, as_of)
        return C.farmer_rfm(mf, self.snapshot(as_of), as_of, t, variant=variant)

    def centre_list(self, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
        return SV.centre_list(self.snapshot(as_of), self.table("monthly_farmer"), self.contacts())


def _stored(wh: Warehouse, df: DataFrame, table: str, date_col: str | None) -> DataFrame:
    wh.replace_partitions(S.with_month(df, date_col) if date_col else df, table)
    return wh.read(table).select(*df.columns)


# ------------------------------------------------------------ raw store jobs

def conform_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the conformed rows in the raw store, one partition per day."""
    wh = Warehouse.create(spark, "conform")
    wh.replace_partitions(conformed(spark, data_dir), "raw")
    return wh.read("raw").select(*CONFORMED_COLUMNS)


def available_source_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.available_source_dates(SourceTables(spark, data_dir).deliveries(), DEFAULT_AS_OF)


def missing_source_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return L.missing_source_dates(src.deliveries(), src.landed_days(), DEFAULT_AS_OF)


def months_to_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return L.months_to_rebuild(src.deliveries(), src.landed_days(), DEFAULT_AS_OF)


def _store_from_manifest(spark: SparkSession, data_dir: str, name: str) -> tuple[Warehouse, SourceTables]:
    """A run warehouse whose manifest is the given landed-day list."""
    src = SourceTables(spark, data_dir)
    wh = Warehouse.create(spark, name)
    wh.overwrite(src.landed_days(), "manifest")
    return wh, src


def farmer_payout_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """What farmers are still owed, or were overpaid, for closed months."""
    return CO.payout_corrections(SourceTables(spark, data_dir).deliveries())


def outsized_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries set aside for checking, since they are far above their farmer's usual volume."""
    wh = Warehouse.create(spark, "outsized")
    rows = wh.stage(conformed(spark, data_dir), "conformed")
    # stored first: Spark then knows that they are few, and doesn't shuffle the deliveries to join them
    judged = OS.with_usual_volume(rows, farmers=wh.stage(OS.farmers_to_check(rows), "farmers-to-check"))
    wh.replace_partitions(judged.filter("outsized").drop("outsized"), "quarantined_deliveries")
    wh.replace_partitions(judged.filter("not outsized").select(*CONFORMED_COLUMNS), "clean_deliveries")
    return wh.read("quarantined_deliveries").select(
        "txn_id", "proc_date", "hpc_plant_key", "farmer_code", "qty_ltr", "median_ltr", "net_price")


def incremental_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the missing days next to the given manifest; a rerun lands nothing."""
    wh, src = _store_from_manifest(spark, data_dir, "incremental-load")
    return L.incremental_load(wh, src.deliveries(), DEFAULT_AS_OF)


def full_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, "backfill")
    raw = B.full_backfill(wh, SourceTables(spark, data_dir).deliveries(), DEFAULT_AS_OF)
    return raw.select("txn_id", "proc_date", "hpc_plant_key", "farmer_code", "milk_type", "qty_ltr",
                      "net_price")


def nightly_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nightly run on a store holding the landed days of the manifest.

    The store is seeded with the state the manifest describes: the conformed
    rows of its days, and summaries of those and all earlier days. Then the run
    fetches, rebuilds, prunes and refreshes; the result is the run log it wrote.
    """
    wh, src = _store_from_manifest(spark, data_dir, "nightly")
    rows = wh.stage(conform(src.deliveries()), "conformed")
    landed = src.landed_days().select("proc_date")
    seeded = rows.join(landed, "proc_date", "left_semi")
    wh.replace_partitions(seeded, "raw")
    first = landed.agg(F.min("proc_date")).first()[0] or DEFAULT_AS_OF
    B.write_summaries(wh, seeded.unionByName(rows.filter(F.col("proc_date") < F.lit(first))))
    return B.nightly_run(wh, src.deliveries(), DEFAULT_AS_OF)


def successive_nightly_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days landed and purged by each of four nights on the same tables, while late rows keep arriving.

    The tables start as a full backfill of the day before leaves them. Each night
    opens them anew and sees the source as it stood at the end of that day.
    """
    src = SourceTables(spark, data_dir).deliveries()
    first = NIGHTS[0] - dt.timedelta(days=1)
    root = Warehouse.create(spark, "nights").root
    B.full_backfill(Warehouse.open(spark, root), L.source_at(src, first), first)
    actions = [B.run_night(Warehouse.open(spark, root), L.source_at(src, night), night)
               .select(F.lit(night).alias("night"), "action", "proc_date", "rows") for night in NIGHTS]
    return reduce(DataFrame.unionByName, actions)


def scrub_dummy_farmers(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, "scrub")
    wh.replace_partitions(conformed(spark, data_dir), "raw")
    return L.scrub_dummy_farmers(wh)


def purge_raw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge a store holding the manifest's days (rows conformed from the source)."""
    wh, src = _store_from_manifest(spark, data_dir, "purge")
    seeded = conform(src.deliveries()).join(src.landed_days().select("proc_date"), "proc_date", "left_semi")
    wh.replace_partitions(seeded, "raw")
    return L.purge_raw_days(wh, DEFAULT_AS_OF)


def summary_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "retention")
    for t in B.SUMMARY_TABLES:
        p.table(t)
    return L.summary_retention(p.wh, DEFAULT_AS_OF)


def rebuild_summaries_from_month(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, "rebuild")
    wh.replace_partitions(conformed(spark, data_dir), "raw")
    return B.rebuild_from_month(wh, REBUILD_FROM)


def incremental_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows that change when stored summaries take in what was entered since a given day."""
    src = SourceTables(spark, data_dir).deliveries()
    wh = Warehouse.create(spark, "incremental-summaries")
    wh.replace_partitions(conform(src.filter(F.col("entered_at") < F.lit(ENTERED_SINCE))), "raw")
    B.build_summaries(wh)
    return IN.update_summaries(wh, src, ENTERED_SINCE)


def _history_days(rows: DataFrame, n: int, as_of: dt.date) -> list[dt.date]:
    got = (rows.filter(F.col("proc_date") <= F.lit(as_of)).select("proc_date").distinct()
           .orderBy(F.desc("proc_date")).limit(n).collect())
    return [r["proc_date"] for r in got]


def _snapshot_history(p: Prepared, n: int, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    days = _history_days(p.table("daily_centre"), n, as_of)
    hist = SN.period_snapshots(p.table("daily_centre"), days)
    p.wh.replace_partitions(hist, "period_snapshot")
    return p.wh.read("period_snapshot").select(*SN.SNAPSHOT_COLUMNS)


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "snapshot-history")
    _snapshot_history(p, 10)
    L.keep_last_snapshots(p.wh, 10)
    return p.wh.read("period_snapshot").select(
        "snapshot_date", "hpc_plant_key", "zone", "region", "mtd", "lm", "lmtd", "lymtd",
        "mtd_farmers", "yoy_growth_pct", "mom_growth_pct")


def keep_last_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "keep-snapshots")
    _snapshot_history(p, 15)
    L.keep_last_snapshots(p.wh, 10)
    return p.wh.read("period_snapshot").groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("rows"))


def snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "snapshot-refresh")
    p.table("daily_centre")
    p.table("monthly_farmer")
    last = p.rows.agg(F.max("proc_date")).first()[0]
    return B.refresh_snapshot(p.wh, last)


# ---------------------------------------------------------------- summaries

def daily_centre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, "daily-centre")
    return _stored(wh, S.daily_centre_summary(conformed_once(spark, data_dir)), "daily_centre", "proc_date")


def monthly_centre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, "monthly-centre")
    return _stored(wh, S.monthly_centre_summary(conformed_once(spark, data_dir)), "monthly_centre", None)


def monthly_farmer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, "monthly-farmer")
    return _stored(wh, S.monthly_farmer_summary(conformed_once(spark, data_dir)), "monthly_farmer", None)


def quality_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, "incidents")
    return _stored(wh, S.quality_incidents(conformed(spark, data_dir)), "quality_incidents", "proc_date")


def quality_incidents_three_class(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = Warehouse.create(spark, "incidents-three-class")
    return _stored(wh, S.quality_incidents(conformed(spark, data_dir), scheme="three"),
                   "quality_incidents", "proc_date")


# ----------------------------------------------------------------- snapshot

def period_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the as-of day, written to the snapshot table (replacing that
    date, dropping later dates, keeping the ten latest) and read back."""
    p = Prepared(spark, data_dir, "period-snapshot", SNAPSHOT_FROM)
    snap = p.snapshot(DEFAULT_AS_OF)
    L.drop_snapshots_after(p.wh, DEFAULT_AS_OF, tables=("period_snapshot",))
    L.keep_last_snapshots(p.wh, 10)
    return snap


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.zone_summary(S.daily_centre_summary(conformed_once(spark, data_dir)), DEFAULT_AS_OF)


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return SN.region_summary(S.daily_centre_summary(conformed_once(spark, data_dir)), DEFAULT_AS_OF)


# ------------------------------------------------------------------ cohorts

def farmer_health(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "farmer-health")
    health = C.farmer_health(p.table("monthly_farmer"), DEFAULT_AS_OF)
    p.wh.replace_partitions(health, "farmer_health")
    return p.wh.read("farmer_health").select(*health.columns)


def farmer_health_all_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.farmer_health(Prepared(spark, data_dir, "cohorts").table("monthly_farmer"), DEFAULT_AS_OF,
                           real_only=False)


def rfm_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "rfm-thresholds")
    return C.rfm_thresholds(p.table("monthly_farmer"), DEFAULT_AS_OF)


def farmer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM rows of the as-of date, written to the RFM table; tier counts logged."""
    p = Prepared(spark, data_dir, "farmer-rfm")
    rfm = p.rfm()
    p.wh.replace_partitions(rfm, "farmer_rfm")
    out = p.wh.read("farmer_rfm").filter(F.col("snapshot_date") == F.lit(DEFAULT_AS_OF))
    tiers = ", ".join(f"{r['tier']}={r['farmers']}" for r in C.rfm_tier_counts(out).orderBy("tier").collect())
    L.log_run(p.wh, "snapshot", "ok", None, 0.0, message=f"rfm tiers: {tiers}")
    return out.select(*C.RFM_COLUMNS)


def farmer_rfm_two_state(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "farmer-rfm-two-state")
    return p.rfm(variant="two_state")


def rfm_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "rfm-tiers")
    return C.rfm_tier_counts(p.rfm())


def cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cohort_counts(Prepared(spark, data_dir, "cohorts").table("monthly_farmer"), DEFAULT_AS_OF)


def farmer_health_view(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "farmer-health-view")
    return C.farmer_health_view(C.farmer_health(p.table("monthly_farmer"), DEFAULT_AS_OF), p.snapshot())


def rfm_view(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "rfm-view")
    return C.rfm_view(p.rfm(), p.snapshot())


def farmer_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.farmer_status_history(Prepared(spark, data_dir, "cohorts").table("monthly_farmer"))


def farmer_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each farmer active in the month delivers nothing in the next, for early visits."""
    wh = Warehouse.create(spark, "churn")
    rows = wh.stage(conformed(spark, data_dir).filter(F.col("proc_date") <= F.lit(CHURN_AS_OF)), "conformed")
    wh.replace_partitions(S.monthly_farmer_summary(rows), "monthly_farmer")
    return CH.churn_risk(rows, wh.read("monthly_farmer"), CHURN_AS_OF)


def farmer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farmers who went from one centre to another, so that a move isn't taken for a loss."""
    return MV.farmer_movements(conformed(spark, data_dir))


def centre_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Litres to expect at each centre on each of the next 14 days, from deliveries up to the day of the forecast."""
    src = SourceTables(spark, data_dir).deliveries().filter(F.col("mcs_date") <= F.lit(FORECAST_AS_OF))
    rows = conform_from(src, FC.first_day_used(FORECAST_AS_OF))
    litres = Warehouse.create(spark, "forecast").stage(FC.centre_litres(rows), "centre-litres")
    return FC.volume_forecast(litres, FORECAST_AS_OF)


# ------------------------------------------------------------------ serving

def farmers_per_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "farmers-per-centre")
    return SV.farmers_per_centre(p.table("monthly_farmer"))


def distinct_farmers_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different farmers of every scope in each span of months, from the stored days of each farmer."""
    wh = Warehouse.create(spark, "farmer-days")
    rows = wh.stage(conformed(spark, data_dir), "conformed")
    AT.add_days(wh, rows)
    months = rows.select((F.year("proc_date") * 100 + F.month("proc_date")).alias("ym")).distinct().collect()
    return AT.farmers_by_span(wh.read(AT.TABLE), sorted(r["ym"] for r in months))


def network_farmers(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "network-farmers")
    return SV.network_farmers(p.table("monthly_farmer"))


def top_farmers_per_centre(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "top-farmers")
    return SV.top_farmers_per_centre(p.table("monthly_farmer"))


def incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "incident-summary")
    return SV.incident_summary(p.table("quality_incidents"), p.snapshot())


def low_fat_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "low-fat-regions")
    return SV.low_fat_regions(p.table("monthly_centre"), p.snapshot())


def low_attendance_farmers(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "low-attendance")
    return SV.low_attendance_farmers(p.rfm())


def insights(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "insights")
    return I.insights(p.snapshot(), p.rfm(), p.table("monthly_centre"))


def scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "scorecard")
    return SV.scorecard(p.table("monthly_centre"), p.table("monthly_farmer"), p.snapshot())


def milk_type_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scorecard by milk type of the company and every zone, region and plant."""
    p = Prepared(spark, data_dir, "milk-scorecard")
    mc = p.table("monthly_centre")
    periods = {name: (yr, mth) for latest in SV.latest_months(mc, 1) for name, yr, mth in SV.scorecard_periods(*latest)}
    return PF.milk_type_scorecard(p.snapshot(), mc, p.table("monthly_farmer"), periods)


def targets_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last month's figures of each centre beside the targets that apply to it."""
    p = Prepared(spark, data_dir, "targets-vs-actuals")
    mc, resolved = p.table("monthly_centre"), T.resolve_targets(p.src.targets(), p.snapshot())
    latest = SV.latest_months(mc, 1) or [(DEFAULT_AS_OF.year, DEFAULT_AS_OF.month)]
    return PF.targets_vs_actuals(resolved, p.snapshot(), mc, p.table("monthly_farmer"), SV.scorecard_periods(*latest[0])[0][1:])


def targets_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month's figures beside the targets that applied at its end."""
    p = Prepared(spark, data_dir, "targets-in-force")
    return PF.targets_in_force(p.src.targets(), p.src.target_edits(), p.snapshot(), p.table("monthly_centre"), p.table("monthly_farmer"))


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "filter-options", SNAPSHOT_FROM)
    return SV.filter_options(p.snapshot())


def data_status(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "data-status")
    hist = _snapshot_history(p, 10)
    return SV.data_status(p.table("daily_centre"), p.table("monthly_farmer"), hist)


def recent_months_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.recent_months_volume(S.daily_centre_summary(conformed_once(spark, data_dir)))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.recent_runs(SourceTables(spark, data_dir).run_log())


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "network-kpis")
    daily = p.table("daily_centre")
    return SV.network_kpis(p.snapshot(), SN.zone_summary(daily, DEFAULT_AS_OF), p.table("monthly_farmer"))


def scoped_kpis_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "scoped-kpis")
    mcv = SV.monthly_centre_view(p.table("monthly_centre"), p.snapshot())
    centres = p.wh.stage(p.centre_list(), "centre-list")
    return SV.scoped_kpis(centres, mcv, ["zone"])


def user_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI row of every active dashboard user over the centres they may see."""
    p = Prepared(spark, data_dir, "user-kpis")
    mcv = SV.monthly_centre_view(p.table("monthly_centre"), p.snapshot())
    centres = p.wh.stage(p.centre_list(), "centre-list")
    return SV.user_kpis(SC.staff_scope(p.src.staff()), centres, mcv)


def centre_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return Prepared(spark, data_dir, "centre-list").centre_list()


def dark_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.dark_centres(Prepared(spark, data_dir, "dark-centres", SNAPSHOT_FROM).snapshot())


def worst_yoy_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.worst_yoy_centres(Prepared(spark, data_dir, "worst-yoy", SNAPSHOT_FROM).snapshot())


def region_yoy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.region_yoy_ranking(Prepared(spark, data_dir, "region-ranking", SNAPSHOT_FROM).snapshot())


def monthly_centre_view(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "monthly-centre-view")
    return SV.monthly_centre_view(p.table("monthly_centre"), p.snapshot())


def network_trend_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.network_trend(recent_daily(spark, data_dir, 90), DEFAULT_AS_OF, 90)


def centre_trend_60d(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.centre_trend(recent_daily(spark, data_dir, 60), DEFAULT_AS_OF, 60)


def plant_trend_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    return SV.plant_trend(recent_daily(spark, data_dir, 90), DEFAULT_AS_OF, 90)


def region_trend_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily litres, farmer sessions and fat percentage per region, for the region drill-down."""
    return SV.region_trend(recent_daily(spark, data_dir, 90), DEFAULT_AS_OF, 90)


def farmer_lapse_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Farmers who deliver on half as many days as before, or fewer, so that someone calls them."""
    return C.farmer_lapse_watch(Prepared(spark, data_dir, "lapse-watch").table("monthly_farmer"), DEFAULT_AS_OF)


def serving_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard documents of the whole network and of each zone, and the rows in each result set."""
    p = Prepared(spark, data_dir, "serving-export")
    none = F.lit(None).cast("string")
    zones = p.snapshot().select(F.col("zone").alias("scope_zone")).filter("zone != ''").distinct()
    scopes = EX.with_scope_id(spark.range(1).select(none.alias("scope_zone")).unionByName(zones)
                              .select("scope_zone", none.alias("scope_region"), none.alias("scope_plant")))
    counts = EX.write_documents(p, scopes, DEFAULT_AS_OF)
    return counts.join(scopes, "scope_id").select("result_set", F.col("scope_zone").alias("zone"), "rows")


def user_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard document of every active user but administrators, and the rows in each of its result sets."""
    p = Prepared(spark, data_dir, "user-dashboards")
    users = EX.with_scope_id(SC.staff_scope(p.src.staff()).filter("role != 'admin'"))
    scopes = users.select("scope_id", "scope_zone", "scope_region", "scope_plant").distinct()
    p.wh.overwrite(EX.user_documents(users, EX.write_documents(p, scopes, DEFAULT_AS_OF)), "user_documents")
    return p.wh.read("user_documents").select("user_id", F.explode("result_sets")).select(
        "user_id", F.col("key").alias("result_set"), F.col("value").alias("rows"))


# ------------------------------------------------------------------- audits

def duplicate_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.duplicate_delivery_audit(SourceTables(spark, data_dir).deliveries())


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    return AU.late_delivery_report(src.deliveries(), src.landed_days())


def months_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.months_present(conformed(spark, data_dir), MONTHS_FROM)


def calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.calendar_gaps(SourceTables(spark, data_dir).landed_days())


def milk_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.milk_type_distribution(conformed(spark, data_dir))


def collection_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of days on which a centre collected nothing, apart from days without any data."""
    return OU.collection_outages(conformed_once(spark, data_dir), DEFAULT_AS_OF)


def monthly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.monthly_coverage(S.daily_centre_summary(conformed_once(spark, data_dir)))


def snapshot_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "snapshot-grain")
    return AU.snapshot_grain_audit(_snapshot_history(p, 10))


def raw_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return AU.raw_store_audit(SourceTables(spark, data_dir).landed_days())


# ------------------------------------------------- targets, contacts, scope

def seed_default_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.seed_default_targets(SourceTables(spark, data_dir).targets())


def apply_target_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    wh = Warehouse.create(spark, "targets")
    wh.overwrite(T.apply_target_edits(src.targets(), src.target_edits()), "targets")
    return wh.read("targets").select(*T.TARGET_COLUMNS)


def targets_for_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.targets_for_scope(SourceTables(spark, data_dir).targets())


def resolve_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "resolve-targets", SNAPSHOT_FROM)
    return T.resolve_targets(p.src.targets(), p.snapshot())


def load_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    wh = Warehouse.create(spark, "contacts")
    wh.overwrite(CT.load_contacts(src.contact_sheet()), "contacts")
    return wh.read("contacts")


def apply_contact_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    src = SourceTables(spark, data_dir)
    wh = Warehouse.create(spark, "contact-edits")
    loaded = CT.load_contacts(src.contact_sheet())
    wh.overwrite(CT.apply_contact_edits(loaded, src.contact_edits()), "contacts")
    return wh.read("contacts")


def hierarchy_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.hierarchy_roster(conformed_once(spark, data_dir))


def staff_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    return SC.staff_scope(SourceTables(spark, data_dir).staff())


def staff_visible_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    p = Prepared(spark, data_dir, "visible-centres", SNAPSHOT_FROM)
    return SC.visible_centres(SC.staff_scope(p.src.staff()), p.snapshot())


# ------------------------------------------------------------------- sketches

def approx_distinct_farmers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_farmers(conformed(spark, data_dir))


def approx_fat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_fat_quantiles(conformed(spark, data_dir))
