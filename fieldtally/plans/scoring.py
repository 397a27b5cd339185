"""Scoring jobs and the boards of the latest run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators import boards, changes, scoring
from fieldtally.operators import observations as obs_ops
from fieldtally.plans import common
from fieldtally.session import new_workspace, prepare
from fieldtally.sinks import runs as run_store


def eligible_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Observations the active filter config admits for scoring."""
    return common.eligible(spark, folder)


def first_of_taxon(spark: SparkSession, folder: str) -> DataFrame:
    """Each observer's eligible records of a taxon numbered in time order."""
    return scoring.first_of_taxon(common.eligible(spark, folder))


def latest_run(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.latest_run(common.table(spark, folder, "score_runs"))


def recent_runs(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return scoring.recent_runs(common.table(spark, folder, "score_runs"), k)


def latest_run_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per-observation score rows of the newest run."""
    return common.run_scores(spark, folder)


def latest_run_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Who leads the latest run: activity metrics and total points per observer."""
    return boards.leaders(common.run_scores(spark, folder))


def leaderboard_overall(spark: SparkSession, folder: str) -> DataFrame:
    return boards.leaderboard_overall(common.run_scores(spark, folder))


def leaderboard_daily(spark: SparkSession, folder: str) -> DataFrame:
    return boards.leaderboard_daily(common.run_scores(spark, folder))


def leaderboard_all_time(spark: SparkSession, folder: str) -> DataFrame:
    return boards.leaderboard_all_time(common.observations(spark, folder))


def user_points(spark: SparkSession, folder: str) -> DataFrame:
    return boards.user_points(common.run_scores(spark, folder))


def top_leaders(spark: SparkSession, folder: str, by: str = "count", k: int = 10) -> DataFrame:
    return boards.top_leaders(boards.user_points(common.run_scores(spark, folder)), by, k)


def top_daily(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return boards.top_daily(boards.leaderboard_daily(common.run_scores(spark, folder)), k)


def top_scored(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return boards.top_scored(common.run_scores(spark, folder), k)


# ---------------------------------------------------------------- writes


DEFAULT_SINCE = dt.datetime(2025, 11, 17, tzinfo=dt.timezone.utc)


def explain_score_changes(spark: SparkSession, folder: str, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Observations whose points moved through feed records landed from ``since`` on, under today's bounds."""
    feed, bounds = common.table(spark, folder, "obs_feed"), common.bounds(spark, folder)

    def scored(rows: DataFrame) -> DataFrame:
        return scoring.with_points(scoring.eligible_observations(obs_ops.current_observations(rows), bounds))

    return changes.score_changes(scored(feed.where(F.col("fetched_at") < F.lit(since))), scored(feed))


def lost_participant_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points of the latest run that reach no participant, with the people they probably belong to."""
    roster, identities = (common.table(spark, folder, t) for t in ("roster", "identities"))
    participants = boards.active_participants(roster, identities)
    return changes.lost_points(common.run_scores(spark, folder), participants, roster, identities)


@dataclass(frozen=True)
class ScoreRunResult:
    """What a scoring run leaves behind: its id, the stored rows and how many were written."""

    run_id: str | None
    rows: DataFrame
    written: int


def score_run_job(
    spark: SparkSession,
    folder: str,
    run_id: str | None = None,
    scores_path: str | None = None,
) -> ScoreRunResult:
    """Score one run (the parameter, else the latest) and replace that run's stored rows.

    With no run at all nothing is written and the count is 0.
    """
    prepare(spark)
    scores_path = scores_path or f"{new_workspace(spark, 'scores')}/scores"
    run = run_id if run_id is not None else common.latest_run_id(spark, folder)
    if run is None:
        empty = scoring.empty_scores(common.eligible(spark, folder)).withColumn("created_at", F.current_timestamp())
        return ScoreRunResult(None, empty, 0)
    rows = scoring.score_observations(common.eligible(spark, folder), run)
    written = run_store.replace_run(scores_path, run, rows)
    stored = run_store.read_scores(spark, scores_path).where(F.col("run_id") == F.lit(run))
    return ScoreRunResult(run, stored, written)


def score_run(spark: SparkSession, folder: str) -> DataFrame:
    """The stored rows of the latest run after scoring it (see :func:`score_run_job`)."""
    return score_run_job(spark, folder).rows


def refresh_overall_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the overall board of the latest run as a new snapshot version and return it."""
    snaps = run_store.Snapshots(prepare(spark), root or new_workspace(spark, "snapshots"))
    run_store.refresh_overall(snaps, boards.leaderboard_overall(common.run_scores(spark, folder)))
    return snaps.overall.read()


def refresh_daily_snapshot(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Publish the daily board of the latest run after its uniqueness check and return it."""
    snaps = run_store.Snapshots(prepare(spark), root or new_workspace(spark, "snapshots"))
    if run_store.refresh_daily(snaps, boards.leaderboard_daily(common.run_scores(spark, folder))) is None:
        raise ValueError("daily board is not unique on (user_login, day_utc); snapshot not published")
    return snaps.daily.read()


def score_and_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Scheduled job: score the latest run, then refresh both stored boards from the stored rows.

    With no run in the ledger nothing changes, and the current overall snapshot
    (if any) is returned as it was.
    """
    prepare(spark)
    root = root or new_workspace(spark, "scoring")
    scores_path = f"{root}/scores"
    snaps = run_store.Snapshots(spark, f"{root}/snapshots")
    run = common.latest_run_id(spark, folder)
    if run is None:
        current = snaps.overall.read()
        if current is not None:
            return current
        return boards.leaderboard_overall(scoring.empty_scores(common.eligible(spark, folder)))
    rows = scoring.score_observations(common.eligible(spark, folder), run)
    run_store.replace_run(scores_path, run, rows)
    stored = run_store.read_scores(spark, scores_path).where(F.col("run_id") == F.lit(run))
    # The daily board is checked before it is published; if it fails, both boards stay as they were.
    if run_store.refresh_daily(snaps, boards.leaderboard_daily(stored)) is None:
        raise ValueError(f"the daily board of run {run} repeats a login and day")
    run_store.refresh_overall(snaps, boards.leaderboard_overall(stored))
    return snaps.overall.read()


def approx_points_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of observer totals for every run in the ledger.

    Scores do not depend on the run id, so every run's totals equal the totals
    of one scoring pass; its three summary numbers are attached to each ledger id.
    """
    from fieldtally.operators.approx import run_point_quantiles

    runs = common.table(spark, folder, "score_runs").select(F.col("id").alias("run_id"))
    return run_point_quantiles(common.eligible(spark, folder), runs, accuracy)


def observer_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Active days and the longest run of consecutive active days per observer in the latest run."""
    return boards.observer_streaks(common.run_scores(spark, folder))


def taxon_first_finders(spark: SparkSession, folder: str) -> DataFrame:
    """Per taxon among eligible observations: the first observer, with record and observer counts."""
    return boards.taxon_first_finders(common.eligible(spark, folder))
