"""Main ingest from landed pages, and the end-to-end trip board built from pages.

The ingest reads every landed page once (no paging loop: the scroll and the
offset pages are replaced by one scan), keeps the records of the chosen scope,
normalizes them to wide rows and upserts them by observation id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators import boards, filters, normalize, scoring
from fieldtally.plans import common
from fieldtally.plans.trip import daily_scores_from_run
from fieldtally.session import new_workspace, prepare
from fieldtally.sinks.bucketed import KeyedTable
from fieldtally.sinks.versioned import VersionedTable
from fieldtally.sources import pages as P

DEFAULT_OBSERVER = "tangara_tomas"


def wide_rows_from_pages(pages: DataFrame) -> DataFrame:
    """Wide rows of every element of every parseable page, with the page's landing time."""
    elements = P.page_elements(pages)
    return normalize.normalize_wide(elements, with_observed_at=True, keep=("fetched_at", "page_id"))


def batch_order() -> list:
    """Inside one ingest the newest page wins, then the newest update, then a payload hash."""
    return [
        F.desc("fetched_at"),
        F.desc("page_id"),
        F.desc_nulls_last("updated_at"),
        F.desc(F.xxhash64("raw_json")),
    ]


def ingest_pages(
    spark: SparkSession, pages: DataFrame, scope: filters.Scope, target: str, members: DataFrame | None = None
) -> DataFrame:
    """Select the scope from the pages, normalize wide, upsert into ``target`` and return the stored table."""
    rows = filters.select_scope(wide_rows_from_pages(pages), members, scope)
    table = KeyedTable(spark, target, ["obs_id"])
    table.upsert(rows, batch_order())
    stored = table.read()
    if stored is None:
        stored = rows.where(F.lit(False))
    return stored.drop("fetched_at", "page_id")


def _target(spark: SparkSession, target: str | None) -> str:
    return target or f"{new_workspace(spark, 'ingest')}/observations_wide"


def ingest_trip_observations(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Trip mode: the active config's dates and box (a trip with no bound is refused)."""
    prepare(spark)
    b = common.bounds(spark, folder)
    scope = filters.Scope(mode="trip", d1=b.d1, d2=b.d2, south=b.south, west=b.west, north=b.north, east=b.east)
    return ingest_pages(spark, common.table(spark, folder, "obs_pages"), scope, _target(spark, target))


def ingest_user_observations(
    spark: SparkSession, folder: str, login: str = DEFAULT_OBSERVER, target: str | None = None
) -> DataFrame:
    """Observer mode: one login's records, ignoring dates and box."""
    prepare(spark)
    scope = filters.Scope(user_login=login)
    return ingest_pages(spark, common.table(spark, folder, "obs_pages"), scope, _target(spark, target))


def ingest_project_observations(
    spark: SparkSession, folder: str, project: str = common.DEFAULT_PROJECT, target: str | None = None
) -> DataFrame:
    """Project mode: records whose id is a member of the project."""
    prepare(spark)
    scope = filters.Scope(project=project)
    members = common.table(spark, folder, "project_members")
    return ingest_pages(spark, common.table(spark, folder, "obs_pages"), scope, _target(spark, target), members)


def last_complete_scroll(scans: DataFrame):
    """scan_id and first landing time of the newest scroll whose pages are all valid JSON; None if there is none."""
    bad = P.quarantined_pages(scans).select("page_id", F.lit(True).alias("bad"))
    whole = scans.join(bad, "page_id", "left").groupBy("scan_id").agg(F.max("bad").alias("bad"), F.min("fetched_at").alias("begun"))
    return whole.where("bad is null and scan_id is not null").orderBy(F.desc("scan_id")).select("scan_id", "begun").first()


def deactivate_missing_observations(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Store all landed observations and mark those inactive that the last complete scroll no longer lists.

    A version that landed during or after that scroll stays active, and an unfinished scroll deactivates nothing. The
    flag is part of the upserted row, so readers never see a row active in between.
    """
    prepare(spark)
    root = target or new_workspace(spark, "scrolls")
    scans = common.table(spark, folder, "obs_rescans")
    pages = common.table(spark, folder, "obs_pages").unionByName(scans.drop("scan_id"))
    VersionedTable(spark, f"{root}/quarantine").publish(P.quarantined_pages(pages))
    without_id = P.page_elements(pages).where("id is null").select("page_id", "position", "raw_json")
    VersionedTable(spark, f"{root}/without_id").publish(without_id)
    rows, last = wide_rows_from_pages(pages), last_complete_scroll(scans)
    if last is None:
        rows = rows.withColumn("is_active", F.lit(True))
    else:
        listed = P.page_elements(scans.where(F.col("scan_id") == last["scan_id"])).select(F.col("id").alias("obs_id")).distinct()
        rows = rows.join(listed.withColumn("listed", F.lit(True)), "obs_id", "left")
        rows = rows.withColumn("is_active", F.col("listed").isNotNull() | (F.col("fetched_at") >= F.lit(last["begun"]))).drop("listed")
    table = KeyedTable(spark, f"{root}/observations", ["obs_id"])
    table.upsert(rows, batch_order())
    return table.read().select("obs_id", "user_login", "quality_grade", "updated_at", "is_active")


def trip_board_from_pages(
    spark: SparkSession, folder: str, trip_key: str = common.DEFAULT_TRIP, root: str | None = None
) -> DataFrame:
    """Pages to observations, score the latest run, build daily scores, publish the ranked trip board.

    Stored tables: the keyed observations, the daily scores, the board and its
    adult footnotes, each as a versioned table under ``root``. Returns the board.
    """
    prepare(spark)
    root = root or new_workspace(spark, "trip-board")
    slim = normalize.normalize_slim(P.page_elements(common.table(spark, folder, "obs_pages")), keep=("fetched_at", "page_id", "position"))
    order = [F.desc("fetched_at"), F.desc("page_id"), F.desc("position")]
    obs_table = KeyedTable(spark, f"{root}/observations", ["obs_id"])
    obs_table.upsert(slim.drop("raw_json"), order)
    observations = obs_table.read()
    if observations is None:
        observations = slim.drop("raw_json").where(F.lit(False))
    run = common.latest_run_id(spark, folder)
    eligible = scoring.eligible_observations(observations, common.bounds(spark, folder))
    scores = scoring.score_observations(eligible, run) if run is not None else scoring.empty_scores(eligible)
    participants = boards.active_participants(
        common.table(spark, folder, "roster"), common.table(spark, folder, "identities")
    )
    daily_table = VersionedTable(spark, f"{root}/daily_scores")
    daily_table.publish(daily_scores_from_run(scores, participants))
    daily = daily_table.read()
    board = boards.leaderboard_trip(daily, participants, common.table(spark, folder, "trip_windows"), trip_key)
    board_table = VersionedTable(spark, f"{root}/leaderboard_trip")
    board_table.publish(board)
    stored_board = board_table.read()
    notes_table = VersionedTable(spark, f"{root}/adult_footnotes_trip")
    notes_table.publish(boards.adult_footnotes_trip(stored_board))
    return stored_board
