"""Feed and page jobs: normalize records, keep the keyed observation table, page and sync it."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions import columns as X
from fieldtally.operators import changes, filters, normalize, taxonomy
from fieldtally.operators import observations as O
from fieldtally.plans import common
from fieldtally.plans.history import accepted_records
from fieldtally.schemas import OBSERVATION_COLUMNS
from fieldtally.session import new_workspace, prepare
from fieldtally.sinks.bucketed import KeyedTable
from fieldtally.sinks.versioned import VersionedTable
from fieldtally.sources import pages as P

FEED = "obs_feed"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return common.table(spark, folder, FEED)


def normalize_wide(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_wide(_feed(spark, folder))


def normalize_slim(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.normalize_slim(_feed(spark, folder))


def wide_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.wide_part(_feed(spark, folder), normalize.wide_coordinate_columns())


def wide_taxon_columns(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.wide_part(_feed(spark, folder), normalize.wide_taxon_columns())


def wide_media_and_counts(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.wide_part(_feed(spark, folder), normalize.wide_media_columns())


def wide_times(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.wide_part(_feed(spark, folder), normalize.wide_time_columns())


def reject_bad_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    return normalize.timestamp_rejects(_feed(spark, folder))


def current_observations(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Upsert the whole feed into the keyed observation table and return the stored table."""
    prepare(spark)
    table = KeyedTable(spark, target or f"{new_workspace(spark, 'observations')}/observations", ["obs_id"])
    table.upsert(O.slim_versions(_feed(spark, folder)), O.landing_order())
    return table.read().select(*OBSERVATION_COLUMNS)


def expire_old_versions(spark: SparkSession, folder: str, keep: int = 2, target: str | None = None) -> DataFrame:
    """Load the feed month by month, keep the newest ``keep`` versions of the table and free the storage of the others.

    A table that exists takes only what has landed since its last load, so a repeated run changes nothing. Returns the
    rows of every remaining version; version 1 is the newest.
    """
    prepare(spark)
    whole = feed = _feed(spark, folder)
    table = KeyedTable(spark, target or f"{new_workspace(spark, 'retention')}/observations", ["obs_id"])
    held = table.read()
    loaded = None if held is None else held.agg(F.max("fetched_at")).first()[0]
    if loaded is not None:
        feed = whole.where(F.col("fetched_at") > F.lit(loaded))
    month = F.trunc(F.to_date("fetched_at"), "month")
    for (start,) in feed.select(month.alias("month")).distinct().orderBy("month").collect():
        first = F.lit(start.isoformat()).cast("timestamp")
        after = F.add_months(F.lit(start.isoformat()).cast("date"), 1).cast("timestamp")
        landed = feed.where((F.col("fetched_at") >= first) & (F.col("fetched_at") < after))
        table.upsert(O.slim_versions(landed), O.landing_order(), O.not_older)
    if not table.exists():
        table.upsert(O.slim_versions(whole), O.landing_order())
    table.keep_newest(keep)
    shown = ["obs_id", "user_login", "taxon_id", "updated_at", "quality_grade"]
    kept = [
        table.read(version=v).select(F.lit(age).alias("version"), *shown)
        for age, v in enumerate(reversed(table.versions()), start=1)
    ]
    return reduce(DataFrame.unionAll, kept)


def keyset_page(spark: SparkSession, folder: str, cursor: int | None = None, n: int = 100) -> DataFrame:
    return O.keyset_page(common.observations(spark, folder), cursor, n)


def updated_page(spark: SparkSession, folder: str, page: int = 1, n: int = 200) -> DataFrame:
    return O.updated_page(common.observations(spark, folder), page, n)


def feed_high_water_mark(spark: SparkSession, folder: str) -> DataFrame:
    return O.high_water_mark(common.observations(spark, folder))


def ingest_summary(
    spark: SparkSession, folder: str, since: dt.datetime | None = None, ledger: str | None = None
) -> DataFrame:
    """Per-batch ingest report; appends one run-ledger row per ingest with the rows written."""
    prepare(spark)
    summary = O.ingest_summary(_feed(spark, folder), since)
    ledger_table = VersionedTable(spark, ledger or f"{new_workspace(spark, 'ledger')}/score_runs")
    runs = ledger_table.read()
    if runs is None:
        runs = common.table(spark, folder, "score_runs")
    ledger_table.publish(runs.unionByName(ledger_rows(summary)))
    return summary


def ledger_rows(summary: DataFrame) -> DataFrame:
    """One ``score_runs`` row per ingest batch: a new id, start and end times, and the written count."""
    return summary.select(
        F.expr("uuid()").alias("id"),
        F.current_timestamp().alias("started_at"),
        F.current_timestamp().alias("ended_at"),
        F.col("rows_written").cast("long").alias("ingested_count"),
        F.lit(None).cast("string").alias("assignment_id"),
    )


def flatten_pages(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """One row per result element of every parseable page; bad pages go to a quarantine table."""
    prepare(spark)
    pages = common.table(spark, folder, "obs_pages")
    VersionedTable(spark, quarantine or f"{new_workspace(spark, 'pages')}/quarantine").publish(
        P.quarantined_pages(pages)
    )
    el = P.page_elements(pages)
    return el.select(
        "page_id",
        "position",
        F.col("id").alias("obs_id"),
        F.col("user.login").alias("user_login"),
        F.col("taxon.id").alias("taxon_id"),
        X.to_instant("updated_at").alias("updated_at"),
    )


def sync_scope_filter(
    spark: SparkSession,
    folder: str,
    project: str = common.DEFAULT_PROJECT,
    scope: filters.Scope | None = None,
) -> DataFrame:
    """Slim feed rows of one project inside the date and box bounds (default: the active config)."""
    if scope is None:
        b = common.bounds(spark, folder)
        scope = filters.Scope(project=project, d1=b.d1, d2=b.d2, south=b.south, west=b.west, north=b.north, east=b.east)
    slim = normalize.normalize_slim(_feed(spark, folder)).drop("raw_json")
    members = common.table(spark, folder, "project_members")
    return filters.combined_scope(slim, members, scope)


def default_cut(feed: DataFrame):
    """Midpoint of the landing times: an earlier part for the target, a later part as the batch."""
    row = feed.agg(F.min("fetched_at").alias("lo"), F.max("fetched_at").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"] + (row["hi"] - row["lo"]) / 2


def sync_feed_incremental_job(
    spark: SparkSession,
    folder: str,
    cut: dt.datetime | None = None,
    target: str | None = None,
    overlap_seconds: int = 30,
) -> tuple[DataFrame, dict]:
    """Incremental sync: rows updated since the target's high-water mark minus the overlap.

    The target starts as the observations upserted from feed rows landed before
    ``cut`` (default: the midpoint of the landing times); the batch is the rows
    landed at or after it. Rows with invalid timestamps are set aside, the rest
    are filtered by the mark and upserted. Returns the table after the sync and
    a report with the rows written and the new mark.
    """
    prepare(spark)
    root = target or new_workspace(spark, "sync")
    feed = accepted_records(spark, root, _feed(spark, folder))
    cut = cut if cut is not None else default_cut(feed)
    table = KeyedTable(spark, f"{root}/observations", ["obs_id"])
    if cut is not None:
        before = feed.where(F.col("fetched_at") < F.lit(cut))
        after = feed.where(F.col("fetched_at") >= F.lit(cut))
    else:
        before, after = feed.where(F.lit(False)), feed
    if table.current_version() is None:
        table.upsert(O.slim_versions(before), O.landing_order())
    report = incremental_sync(table, after, overlap_seconds, rejects=VersionedTable(spark, f"{root}/rejects"))
    return table.read().select(*OBSERVATION_COLUMNS), report


def sync_feed_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """The observations table after one incremental sync (see :func:`sync_feed_incremental_job`)."""
    return sync_feed_incremental_job(spark, folder)[0]


def incremental_sync(
    table: KeyedTable, batch_feed: DataFrame, overlap_seconds: int = 30, rejects: VersionedTable | None = None
) -> dict:
    """Upsert the feed rows updated at or after the stored mark minus the overlap.

    An empty target or no mark means a full load. Only the buckets that the
    batch touches are rewritten. Returns the rows written and the new mark.
    """
    target = table.read()
    mark = None
    if target is not None:
        mark = target.agg(F.max("updated_at").alias("m")).first()["m"]
    if rejects is not None:
        rejects.publish(normalize.timestamp_rejects(batch_feed))
    rows = O.slim_versions(normalize.valid_timestamps(batch_feed))
    if mark is not None:
        resume = mark - dt.timedelta(seconds=overlap_seconds)
        rows = rows.where(F.col("updated_at") >= F.lit(resume))
    table.upsert(rows, O.landing_order(), O.not_older)
    new_mark = table.read().agg(F.max("updated_at").alias("m")).first()["m"]
    return {"rows_written": table.last_written, "high_water": new_mark}


def taxonomy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Observations, taxa and observers at every taxonomic level, over the current version of each observation."""
    feed, wide = _feed(spark, folder), normalize.wide_taxon_columns()
    names = [wide[c].alias(c) for c in taxonomy.RANKS]
    slim = normalize.slim_columns()
    versions = feed.select(*[slim[c].alias(c) for c in OBSERVATION_COLUMNS], "fetched_at", *names)
    current = O.latest_per_key(versions, ["obs_id"], O.landing_order())
    # The wide row has no taxon 0 and no empty login.
    return taxonomy.taxonomy_rollup(
        current.withColumns({"taxon_id": X.null_if_falsy(F.col("taxon_id"), 0), "user_login": X.null_if_falsy(F.col("user_login"), "")})
    )


def repair_missed_updates(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the versions that daily incremental syncs missed because they landed late, and return what was missing.

    A new target is first filled as those syncs leave it. Repairing it again finds nothing.
    """
    prepare(spark)
    root = target or new_workspace(spark, "repair")
    feed = _feed(spark, folder)
    table = KeyedTable(spark, f"{root}/observations", ["obs_id"])
    if table.current_version() is None:
        table.upsert(O.slim_versions(changes.taken_by_daily_syncs(feed)), O.landing_order())
    newest = O.latest_per_key(O.slim_versions(feed), ["obs_id"], O.landing_order())
    missed = changes.missed_versions(table.read(), newest)
    report = VersionedTable(spark, f"{root}/missed", missed.schema)
    report.publish(missed)
    found = report.read()
    table.upsert(found.select(*OBSERVATION_COLUMNS, "fetched_at"), O.landing_order())
    return found.select("obs_id", "status", "synced_updated_at", "updated_at")
