"""Jobs over the legacy per-run score entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import breakdowns as B
from fieldtally.plans import common


def _run_rows(spark: SparkSession, folder: str) -> tuple[DataFrame, str | None]:
    run = common.latest_run_id(spark, folder)
    return B.run_entries(common.table(spark, folder, "score_entries"), run), run


def run_logins(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _run_rows(spark, folder)
    return B.run_logins(rows, common.table(spark, folder, "roster"))


def run_participant_count(spark: SparkSession, folder: str) -> DataFrame:
    rows, run = _run_rows(spark, folder)
    return B.run_participant_count(rows, run)


def breakdown_by_roster(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _run_rows(spark, folder)
    return B.breakdown_by_roster(rows, common.table(spark, folder, "roster"))


def breakdown_by_identity(spark: SparkSession, folder: str, provider: str = "inat") -> DataFrame:
    rows, _ = _run_rows(spark, folder)
    return B.breakdown_by_identity(
        rows, common.table(spark, folder, "roster"), common.table(spark, folder, "identities"), provider
    )


def cohort_summary(spark: SparkSession, folder: str) -> DataFrame:
    return B.cohort_summary(breakdown_by_roster(spark, folder))


def leaderboard_run_participants(spark: SparkSession, folder: str) -> DataFrame:
    return B.leaderboard_run_participants(common.observations(spark, folder), run_logins(spark, folder))
