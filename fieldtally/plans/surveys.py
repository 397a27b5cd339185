"""Survey jobs: completeness of projects and suggestions for participants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators import boards, places, scoring, surveys
from fieldtally.operators import observations as O
from fieldtally.operators.normalize import slim_columns
from fieldtally.plans import common
from fieldtally.schemas import OBSERVATION_COLUMNS


def survey_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Taxa found so far by day in each project's survey, and an estimate of how many there are in all."""
    return surveys.survey_completeness(common.observations(spark, folder), common.table(spark, folder, "project_members"))


def suggest_next_taxa(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The taxa most widely found on the trip that each participant hasn't found, each worth a bonus."""
    slim = slim_columns()
    versions = common.table(spark, folder, "obs_feed").select(
        *[slim[c].alias(c) for c in OBSERVATION_COLUMNS], "fetched_at", F.col("taxon.name").alias("taxon_name")
    )
    current = O.latest_per_key(versions, ["obs_id"], O.landing_order())
    names = current.where(F.col("taxon_id").isNotNull()).groupBy("taxon_id").agg(F.max("taxon_name").alias("taxon_name"))
    people = boards.active_participants(common.table(spark, folder, "roster"), common.table(spark, folder, "identities"))
    eligible = scoring.eligible_observations(current, common.bounds(spark, folder))
    return surveys.suggest_next_taxa(eligible, names, people, k)


def isolated_observations(spark: SparkSession, folder: str, min_km: float = 200.0) -> DataFrame:
    """Observations far from every other one of their taxon, which points to a wrong position or identification."""
    return places.isolated_observations(common.observations(spark, folder), min_km)
