"""Refresh-stage jobs: landed feed pages, the previous snapshot, detail
records and gear lookups become each athlete's new activity snapshot.

Only athletes whose landed feed validates as ``ok`` are refreshed; every
other athlete keeps its previous snapshot untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from .. import rules as R
from ..operators import cleaning, ingest, insights
from ..operators.periods import yearly_kpis
from ..schema import TEXT_COLUMNS
from ..sources import details as details_src
from ..sources import feed as feed_src
from ..session import stage, stored_copy, work_path
from ..sources import changes, snapshot_csv, tables

ACTIVITY_KEYS = ["athlete_id", "activity_id"]
SNAPSHOT_OUTPUT = ["athlete_id", "activity_id", "started", "name", "activity_type", "distance_km", "elevation_m",
                   "moving_s", "avg_speed_kmh", "avg_hr", "avg_watts", "gear", "calories"]


@dataclass
class RefreshFrames:
    """Intermediate tables of one refresh, all lazy."""
    validation: DataFrame
    ok: DataFrame
    flat: DataFrame
    typed: DataFrame
    geared: DataFrame
    cached: DataFrame
    candidates: DataFrame
    enriched: DataFrame

    @property
    def snapshot(self) -> DataFrame:
        return self.enriched.select(*SNAPSHOT_OUTPUT)


def refresh_frames(feed: DataFrame, rows: DataFrame, details: DataFrame, catalog: DataFrame,
                   periods: DataFrame, sport_types: DataFrame, budget: int = R.DETAIL_BUDGET) -> RefreshFrames:
    landings = stage(feed_src.classify_landings(feed).drop("payload"))
    validation = stage(feed_src.validate_landings(landings))
    ok = feed_src.ok_athletes(validation)
    flat = stage(ingest.flatten_activities(feed_src.elements(landings)))
    typed = ingest.translate_types(flat, sport_types)
    geared = ingest.assign_gear_by_date(ingest.resolve_gear_names(typed, catalog), periods)
    cached = ingest.carry_forward_calories(geared, rows)
    candidates = ingest.backfill_candidates(cached, ok, budget)
    best = details_src.latest_success(details_src.read_activity_details(details))
    enriched = ingest.enrich_calories(cached, candidates, best, ok)
    return RefreshFrames(validation, ok, flat, typed, geared, cached, candidates, enriched)


def _frames(spark: SparkSession, root: str) -> RefreshFrames:
    return refresh_frames(tables.feed_pages(spark, root), tables.activity_rows(spark, root),
                          tables.activity_details(spark, root), tables.gear_catalog(spark, root),
                          tables.gear_periods(spark, root), tables.sport_types(spark, root))


def _flat(spark: SparkSession, root: str) -> DataFrame:
    return ingest.flatten_activities(feed_src.read_feed_pages(tables.feed_pages(spark, root), dedupe=False))


def refresh_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each ok athlete's new snapshot rows, one per distinct activity."""
    return _frames(spark, root).snapshot


def read_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per activity element of the landed feed payloads."""
    return feed_src.read_feed_pages(tables.feed_pages(spark, root)).drop("elapsed_time")


def validate_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Per-athlete verdict on the landed feed: ok, empty, malformed or error."""
    return feed_src.validate_feed_pages(tables.feed_pages(spark, root))


def read_activity_details(spark: SparkSession, root: str) -> DataFrame:
    """The detail fetch log as typed rows."""
    return details_src.read_activity_details(tables.activity_details(spark, root))


def flatten_activities(spark: SparkSession, root: str) -> DataFrame:
    """One snapshot-shaped row per distinct activity, latest version, units converted."""
    return _flat(spark, root).select("athlete_id", "activity_id", *[c for c in ingest.FLAT_FIELDS
                                                                    if c != "start_date_local"])


def translate_types(spark: SparkSession, root: str) -> DataFrame:
    """API activity types recoded to snapshot labels."""
    out = ingest.translate_types(_flat(spark, root), tables.sport_types(spark, root))
    return out.select("athlete_id", "activity_id", "api_type", "activity_type")


def resolve_gear_names(spark: SparkSession, root: str) -> DataFrame:
    """Gear ids replaced by catalog names, unknown ids kept."""
    out = ingest.resolve_gear_names(_flat(spark, root), tables.gear_catalog(spark, root))
    return out.select("athlete_id", "activity_id", "gear_id", "gear")


def assign_gear_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Ride gear from the athlete's date-bounded gear rules."""
    typed = ingest.translate_types(_flat(spark, root), tables.sport_types(spark, root))
    resolved = ingest.resolve_gear_names(typed, tables.gear_catalog(spark, root))
    out = ingest.assign_gear_by_date(resolved, tables.gear_periods(spark, root))
    return out.select("athlete_id", "activity_id", "activity_type", "started_at", "gear_resolved", "gear")


def carry_forward_calories(spark: SparkSession, root: str) -> DataFrame:
    """Positive calories reused from the previous snapshot, matched on start text."""
    out = ingest.carry_forward_calories(_flat(spark, root), tables.activity_rows(spark, root))
    return out.select("athlete_id", "activity_id", "started", "cached_calories")


def backfill_candidates(spark: SparkSession, root: str) -> DataFrame:
    """The first 80 activities per ok athlete still lacking calories."""
    return _frames(spark, root).candidates.select("athlete_id", "activity_id", "rank")


def enrich_calories(spark: SparkSession, root: str) -> DataFrame:
    """Final calories per activity: cached, else a budgeted detail, else 0."""
    return _frames(spark, root).enriched.select("athlete_id", "activity_id", "calories")


def latest_activities(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's newest 1,600 feed activities, as the paged fetcher reads them."""
    return ingest.latest_activities(_flat(spark, root)).select("athlete_id", "activity_id", "started", "feed_rank")


def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Start keys a refresh adds, removes or renames."""
    feed = tables.feed_pages(spark, root)
    ok = feed_src.ok_athletes(feed_src.validate_feed_pages(feed))
    return ingest.snapshot_changes(tables.activity_rows(spark, root), _flat(spark, root), ok)


def unresolved_gear_ids(spark: SparkSession, root: str) -> DataFrame:
    """Gear ids in the feed that the catalog cannot name."""
    return ingest.unresolved_gear_ids(_flat(spark, root), tables.gear_catalog(spark, root))


def detail_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per-athlete outcome counts of detail requests."""
    return details_src.detail_fetch_audit(tables.activity_details(spark, root))


def calorie_backfill_rounds(spark: SparkSession, root: str) -> DataFrame:
    """Run after run of the calorie backfill until a run fills nothing."""
    from ..operators.backfill_rounds import calorie_backfill_rounds as rounds
    fr = _frames(spark, root)
    best = details_src.latest_success(details_src.read_activity_details(tables.activity_details(spark, root)))
    return rounds(fr.cached, fr.ok, best)


def device_usage(spark: SparkSession, root: str) -> DataFrame:
    """Activities, km and time per athlete and recording device."""
    from ..operators import audits
    parsed = details_src.read_activity_details(tables.activity_details(spark, root))
    return audits.device_usage(_flat(spark, root), parsed)


def gear_catalog_usage(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog gear with its use in the feed."""
    from ..operators import audits
    return audits.gear_catalog_usage(_flat(spark, root), tables.gear_catalog(spark, root))


def double_recordings(spark: SparkSession, root: str) -> DataFrame:
    """Workouts recorded more than once: activities of an athlete that overlap in time."""
    return insights.double_recordings(_flat(spark, root))


def late_gear_activities(spark: SparkSession, root: str) -> DataFrame:
    """The activities logged with a gear after it was retired."""
    return insights.late_gear_activities(_flat(spark, root), tables.gear_catalog(spark, root),
                                         tables.gear_retirements(spark, root))


def gear_retirement_check(spark: SparkSession, root: str) -> DataFrame:
    """Every retired gear with what was still logged with it afterwards."""
    return insights.gear_retirement_check(_flat(spark, root), tables.gear_catalog(spark, root),
                                          tables.gear_retirements(spark, root))


def refresh_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-athlete account of one refresh: status, rows written and the
    origin of every calorie value."""
    fr = _frames(spark, root)
    prev = tables.activity_rows(spark, root).groupBy("athlete_id").agg(F.count(F.lit(1)).alias("previous_rows"))
    per = fr.enriched.groupBy("athlete_id").agg(
        F.count(F.lit(1)).alias("written"),
        F.count_if(F.col("calorie_source") == "cache").alias("from_cache"),
        F.count_if(F.col("is_candidate") & (F.col("calories") > 0) & (F.col("calorie_source") == "details"))
        .alias("from_details"),
        F.count_if(F.col("calories") == 0).alias("zero_calories"),
        F.count_if(~F.col("gear").eqNullSafe(F.col("gear_resolved"))).alias("gear_overridden"))
    out = (fr.validation.select("athlete_id", "status").join(prev, "athlete_id", "left")
           .join(per, "athlete_id", "left"))
    counts = ["written", "from_cache", "from_details", "zero_calories", "gear_overridden"]
    return out.fillna(0, subset=["previous_rows", *counts]).select("athlete_id", "status", "previous_rows", *counts)


def write_snapshot(spark: SparkSession, root: str, snapshot_root: str) -> DataFrame:
    """Refresh and write each ok athlete's snapshot file under
    ``snapshot_root`` (newest first), then return all files read back."""
    snap = refresh_snapshot(spark, root)
    moving = F.col("moving_s").cast("bigint").cast("string")
    out = snap.withColumn("moving_s", moving)
    snapshot_csv.write_snapshot_csv(
        out.select("athlete_id", "started", "name", "activity_type", F.col("distance_km").alias("distance"),
                   F.col("elevation_m").alias("elevation"), F.col("moving_s").alias("moving"),
                   F.col("avg_speed_kmh").alias("speed"), "avg_hr", "avg_watts", "gear", "calories"),
        snapshot_root, order=[F.col("started").desc()])
    return snapshot_csv.read_activity_csv(spark, snapshot_root)


def merge_snapshot(spark: SparkSession, root: str, table_root: str) -> DataFrame:
    """Upsert the refresh into the activities table at ``table_root``, keyed
    by (athlete_id, activity_id).  Of the ok athletes, new and changed activities
    are appended and missing ones marked as deleted; nothing else is written.  A
    stopped run changes nothing and a rerun yields the same table."""
    fr = _frames(spark, root)
    with stored_copy(fr.snapshot) as refreshed:
        changes.update(spark, table_root, refreshed, ACTIVITY_KEYS, fr.ok)
    return changes.read(spark, table_root, ACTIVITY_KEYS)


def snapshot_rows(enriched: DataFrame) -> DataFrame:
    """Refreshed activities in the layout of ``activity_rows``: measures as
    text, written when their feed page was fetched, speeds known to be km/h."""
    values = {"distance": "distance_km", "elevation": "elevation_m", "moving": "moving_s", "speed": "avg_speed_kmh"}
    return enriched.select("athlete_id", F.col("fetched_at").alias("snapshot_at"),
                           *[F.col(values.get(c, c)).cast("string").alias(c) for c in TEXT_COLUMNS],
                           F.lit(True).alias("speed_in_kmh"))


def stored_snapshots(spark: SparkSession, root: str, store: str) -> DataFrame:
    """The snapshots kept at ``store``; before the first refresh, those of the data folder."""
    stored = changes.read(spark, store, ["athlete_id"])
    return stored if stored is not None else tables.activity_rows(spark, root).withColumn("speed_in_kmh", F.lit(False))


def clean_stored(stored: DataFrame) -> DataFrame:
    """The clean table of stored snapshots.  Only speeds whose unit is not
    known are judged by the athlete's mean."""
    known = F.col("speed_in_kmh")
    return (cleaning.clean_activities(stored.filter(known), speed_unit="kmh")
            .unionByName(cleaning.clean_activities(stored.filter(~known))))


def refresh_store(spark: SparkSession, root: str, store: str) -> tuple[DataFrame, DataFrame]:
    """Refresh the snapshots kept at ``store`` and return them with the ok
    athletes.  Calories known there are kept; athletes without a usable feed
    keep their rows as they are.  Only athletes whose rows changed are written."""
    before = stored_snapshots(spark, root, store)
    if changes.read(spark, store, ["athlete_id"]) is None:
        changes.update(spark, store, before, ["athlete_id"])
    fr = refresh_frames(tables.feed_pages(spark, root), before, tables.activity_details(spark, root),
                        tables.gear_catalog(spark, root), tables.gear_periods(spark, root), tables.sport_types(spark, root))
    with stored_copy(snapshot_rows(fr.enriched)) as refreshed:
        changes.update(spark, store, refreshed, ["athlete_id"], fr.ok)
    return changes.read(spark, store, ["athlete_id"]), fr.ok


def refresh_and_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Refresh the stored snapshots, then report each athlete's yearly totals
    from what is stored, beside the sessions known before.  Without ``store``,
    the snapshots go to a fresh folder below the checkpoint folder."""
    store = store or work_path(spark, "snapshots")
    before = stored_snapshots(spark, root, store)
    stored, ok = refresh_store(spark, root, store)
    keys = ["athlete_id", "year"]
    sessions_before = (cleaning.normalize_timestamps(before).groupBy("athlete_id", F.year("started_at").alias("year"))
                       .agg(F.count(F.lit(1)).alias("sessions_before")))
    return (yearly_kpis(clean_stored(stored)).join(sessions_before, keys, "left")
            .join(ok.withColumn("_ok", F.lit(True)), "athlete_id", "left")
            .select(*keys, F.coalesce("_ok", F.lit(False)).alias("refreshed"), "sessions", "distance_km", "moving_s",
                    "calories", "elevation_m", F.coalesce("sessions_before", F.lit(0)).alias("sessions_before")))
