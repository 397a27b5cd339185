"""Jobs over the daily scores: participants, ranked day and trip boards, footnotes, calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators import boards
from fieldtally.plans import common
from fieldtally.session import new_workspace, prepare
from fieldtally.sinks.versioned import VersionedTable


def _participants(spark: SparkSession, folder: str, provider: str = "inat") -> DataFrame:
    return boards.active_participants(
        common.table(spark, folder, "roster"), common.table(spark, folder, "identities"), provider
    )


def active_participants(spark: SparkSession, folder: str, provider: str = "inat") -> DataFrame:
    return _participants(spark, folder, provider)


def points_per_day(spark: SparkSession, folder: str, id_col: str = "roster_id") -> DataFrame:
    return boards.points_per_day(common.table(spark, folder, "daily_scores"), id_col)


def scores_in_trip(spark: SparkSession, folder: str, trip_key: str = common.DEFAULT_TRIP) -> DataFrame:
    return boards.scores_in_trip(
        common.table(spark, folder, "daily_scores"), common.table(spark, folder, "trip_windows"), trip_key
    )


def points_per_trip(
    spark: SparkSession, folder: str, trip_key: str = common.DEFAULT_TRIP, id_col: str = "roster_id"
) -> DataFrame:
    return boards.points_per_trip(scores_in_trip(spark, folder, trip_key), id_col)


def scoreboard_day(spark: SparkSession, folder: str, id_col: str = "roster_id") -> DataFrame:
    return boards.scoreboard_day(common.table(spark, folder, "daily_scores"), _participants(spark, folder), id_col)


def leaderboard_trip(
    spark: SparkSession, folder: str, trip_key: str = common.DEFAULT_TRIP, id_col: str = "roster_id"
) -> DataFrame:
    return boards.leaderboard_trip(
        common.table(spark, folder, "daily_scores"),
        _participants(spark, folder),
        common.table(spark, folder, "trip_windows"),
        trip_key,
        id_col,
    )


def leaderboard_trip_students_only(
    spark: SparkSession, folder: str, trip_key: str = common.DEFAULT_TRIP, id_col: str = "roster_id"
) -> DataFrame:
    return boards.leaderboard_trip(
        common.table(spark, folder, "daily_scores"),
        _participants(spark, folder),
        common.table(spark, folder, "trip_windows"),
        trip_key,
        id_col,
        rank_students_only=True,
    )


def adult_footnotes_day(spark: SparkSession, folder: str) -> DataFrame:
    return boards.adult_footnotes_day(scoreboard_day(spark, folder))


def adult_footnotes_trip(spark: SparkSession, folder: str, trip_key: str = common.DEFAULT_TRIP) -> DataFrame:
    return boards.adult_footnotes_trip(leaderboard_trip(spark, folder, trip_key))


def order_board(spark: SparkSession, folder: str) -> DataFrame:
    return boards.order_board(scoreboard_day(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return boards.daily_totals(common.table(spark, folder, "daily_scores"))


def score_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return boards.score_date_bounds(common.table(spark, folder, "daily_scores"))


def daily_scoreboard_filled(spark: SparkSession, folder: str) -> DataFrame:
    return boards.daily_scoreboard_filled(common.table(spark, folder, "daily_scores"))


def daily_scores_from_run(run_scores: DataFrame, participants: DataFrame) -> DataFrame:
    """Daily score rows from one run: points per active participant and UTC day.

    Scores are summed per (login, day) first, then joined to participants, so
    the join sees one row per login and day rather than one per observation.
    """
    from fieldtally.functions.columns import utc_day

    per_login_day = run_scores.groupBy("user_login", utc_day("observed_at").alias("score_date")).agg(
        F.sum("points").alias("points")
    )
    joined = per_login_day.join(participants, per_login_day["user_login"] == participants["login"])
    return joined.groupBy("score_date", "roster_id").agg(F.sum("points").cast("decimal(18,4)").alias("points")).select(
        "score_date",
        "roster_id",
        F.lit(None).cast("string").alias("student_id"),
        F.lit(None).cast("string").alias("person_id"),
        "points",
    )


def build_daily_scores(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the daily scores of the latest run as a new table version and return it."""
    prepare(spark)
    rows = daily_scores_from_run(common.run_scores(spark, folder), _participants(spark, folder))
    table = VersionedTable(spark, target or f"{new_workspace(spark, 'daily-scores')}/daily_scores")
    table.publish(rows)
    return table.read()


def upsert_trip_windows(spark: SparkSession, folder: str, batch: DataFrame, target: str | None = None) -> DataFrame:
    """Seed upsert of trip windows: new keys are inserted, a known key takes both batch dates.

    The stored table starts as the folder's ``trip_windows``; keys compare
    exactly and dates are not checked for order. Returns the stored table after
    the batch; applying the same batch again gives the same table.
    """
    from fieldtally.sinks.keyed import merge

    prepare(spark)
    table = VersionedTable(spark, target or f"{new_workspace(spark, 'trips')}/trip_windows")
    if table.current_version() is None:
        table.publish(common.table(spark, folder, "trip_windows"))
    rows = batch.select("trip_key", F.col("start_date").cast("date"), F.col("end_date").cast("date"))
    table.publish(merge(table.read(), rows, ["trip_key"]))
    return table.read()
