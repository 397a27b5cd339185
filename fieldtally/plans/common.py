"""Inputs shared by the jobs, derived from the tables in one folder.

Each job is a function of ``(spark, tables_dir)`` that reads the input tables
and returns a DataFrame. Derived inputs here are lazy plans, so a job that uses
only a few columns reads only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.operators import observations as obs_ops
from fieldtally.operators import scoring
from fieldtally.session import prepare
from fieldtally.sources.tables import read_table

DEFAULT_TRIP = "cloudforest-nov-2025"
DEFAULT_PROJECT = "cloudforest-survey-2025"

# Session setting naming a stored keyed observation table (as the ingest, sync
# and stream jobs keep it). When set, jobs read it instead of folding the feed.
OBSERVATIONS_TABLE = "spark.fieldtally.observationsTable"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(prepare(spark), folder, name)


def observations(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed observation table as upserting the whole feed leaves it.

    With ``spark.fieldtally.observationsTable`` set to a stored keyed table, that
    table is read (one scan, no shuffle); otherwise the feed is folded by id.
    """
    stored = spark.conf.get(OBSERVATIONS_TABLE, None)
    if stored:
        from fieldtally.schemas import OBSERVATION_COLUMNS
        from fieldtally.sinks.bucketed import KeyedTable

        kept = KeyedTable(prepare(spark), stored, ["obs_id"]).read()
        if kept is None:
            raise FileNotFoundError(f"{OBSERVATIONS_TABLE} names {stored}, which holds no table")
        return kept.select(*OBSERVATION_COLUMNS)
    return obs_ops.current_observations(table(spark, folder, "obs_feed"))


def bounds(spark: SparkSession, folder: str) -> scoring.Bounds:
    return scoring.Bounds.from_config(table(spark, folder, "filter_config"))


def eligible(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.eligible_observations(observations(spark, folder), bounds(spark, folder))


def latest_run_id(spark: SparkSession, folder: str) -> str | None:
    return scoring.latest_run_id(table(spark, folder, "score_runs"))


def run_scores(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Score rows of one run (the latest by default), computed from the observations.

    Scores depend only on the observations and the config, so the stored rows
    of any run equal this plan; reading them back is not needed for the boards.
    """
    run = run_id if run_id is not None else latest_run_id(spark, folder)
    rows = eligible(spark, folder)
    if run is None:
        return scoring.empty_scores(rows)
    return scoring.score_observations(rows, run)
