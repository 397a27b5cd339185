"""Streaming jobs over a folder of input tables.

Each job streams one table's Parquet file(s) from the folder (a landing folder
in production, where new files keep arriving) and keeps its target tables and
checkpoint under ``root`` on the shared storage. Running a job again with the
same ``root`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.plans import common
from fieldtally.session import new_workspace, prepare
from fieldtally.streaming import jobs, run_scores


def _root(spark: SparkSession, root: str | None, label: str) -> str:
    return root or new_workspace(spark, label)


def stream_feed_sync(spark: SparkSession, folder: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    prepare(spark)
    return jobs.stream_feed_sync(spark, folder, _root(spark, root, "stream-feed"), "obs_feed*.parquet", max_files)


def stream_incremental_scoring(
    spark: SparkSession, folder: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    prepare(spark)
    run = common.latest_run_id(spark, folder)
    out = jobs.stream_incremental_scoring(
        spark,
        folder,
        _root(spark, root, "stream-scoring"),
        common.bounds(spark, folder),
        run,
        "obs_feed*.parquet",
        max_files,
    )
    if out is None:
        return common.run_scores(spark, folder, run).where(F.lit(False))
    return out.select("run_id", "user_login", "obs_id", "taxon_id", "points", "observed_at")


def stream_pages_ingest(spark: SparkSession, folder: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    prepare(spark)
    return jobs.stream_pages_ingest(spark, folder, _root(spark, root, "stream-pages"), "obs_pages*.parquet", max_files)


def stream_signup_logins(spark: SparkSession, folder: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    prepare(spark)
    return jobs.stream_signup_logins(
        spark, folder, _root(spark, root, "stream-signups"), glob="signups*.parquet", max_files=max_files
    )


def stream_score_across_runs(
    spark: SparkSession, folder: str, root: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Scores of every run in the ledger: earlier runs as they were when the next one started, the newest one current."""
    prepare(spark)
    out = run_scores.stream_score_across_runs(
        spark, folder, _root(spark, root, "stream-runs"), common.bounds(spark, folder), max_files=max_files
    )
    return out.select("run_id", "obs_id", "user_login", "taxon_id", "points", "observed_at")
