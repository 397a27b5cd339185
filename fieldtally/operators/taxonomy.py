"""Summaries of observations along the taxonomic tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = ["taxon_kingdom", "taxon_phylum", "taxon_class", "taxon_order", "taxon_family", "taxon_genus"]


def taxonomy_rollup(obs: DataFrame) -> DataFrame:
    """Counts per group at level 0 (everything) to 6 (genus); a NULL name is a group of its own.

    Observations are first reduced to one row per taxon path, taxon and observer, so the rollup multiplies those
    and not the observations. Without observations there are no groups.
    """
    reduced = obs.groupBy(*RANKS, "taxon_id", "user_login").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(F.col("quality_grade") == "research", F.lit(False))).alias("research")
    )
    groups = reduced.rollup(*RANKS).agg(
        F.grouping_id().alias("rolled_up"),
        F.sum("n").alias("obs_count"),
        F.count_distinct("taxon_id").alias("distinct_taxa"),
        F.count_distinct("user_login").alias("observers"),
        F.sum("research").alias("research_count"),
    )
    # Each name left out of a group sets one bit.
    level = (F.lit(len(RANKS)) - F.bit_count("rolled_up")).cast("int").alias("level")
    return groups.select(level, *RANKS, "obs_count", "distinct_taxa", "observers", "research_count")
