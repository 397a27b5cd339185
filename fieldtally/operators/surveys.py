"""How far surveys have come, and which taxa a participant could look for next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions import columns as X
from fieldtally.operators.ranking import global_index, materialized


def survey_completeness(obs: DataFrame, members: DataFrame) -> DataFrame:
    """Taxa found so far per project and UTC day of observation, with an estimate of how many there are.

    The estimate is Chao1 in its bias-corrected form: the more taxa were seen only once, the more are still unseen.
    Observations without a taxon or a time are left out, and repeated memberships count once. Observations are
    first counted per project, taxon and day, so the running sums are over days and not over observations.
    """
    dated = obs.where(F.col("taxon_id").isNotNull() & F.col("observed_at").isNotNull())
    placed = dated.join(members.select("project_slug", "obs_id").distinct(), "obs_id")
    daily = placed.groupBy("project_slug", "taxon_id", X.utc_day("observed_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("project_slug", "taxon_id").orderBy("day"))
    daily = daily.withColumn("after", so_far).withColumn("before", F.col("after") - F.col("n"))

    def change(times: int):
        """Taxa that have been seen exactly so many times since this day, less those that no longer are."""
        return F.sum((F.col("after") == times).cast("long") - (F.col("before") == times).cast("long"))

    days = daily.groupBy("project_slug", "day").agg(
        F.count_if(F.col("before") == 0).alias("new_taxa"), F.sum("n").alias("n"), change(1).alias("once"), change(2).alias("twice")
    )
    running = Window.partitionBy("project_slug").orderBy("day")
    totals = {"obs_so_far": "n", "taxa_so_far": "new_taxa", "seen_once": "once", "seen_twice": "twice"}
    found = days.select("project_slug", "day", "new_taxa", *[F.sum(c).over(running).alias(name) for name, c in totals.items()])
    unseen = F.col("seen_once") * (F.col("seen_once") - 1) / (2 * (F.col("seen_twice") + 1))
    return found.withColumn("estimated_taxa", F.col("taxa_so_far") + unseen)


def suggest_next_taxa(eligible: DataFrame, names: DataFrame, logins: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` taxa with the most observers that each of ``logins`` (login) has no record of.

    ``names`` (taxon_id, taxon_name) has at most one row per taxon. Taxa are numbered once, by observers and then id. What
    a participant lacks are the gaps between the numbers they have, so no participant is paired with every taxon.
    """
    seen = materialized(eligible.where(F.col("taxon_id").isNotNull()).select("user_login", "taxon_id").distinct())
    taxa = seen.groupBy("taxon_id").agg(F.count(F.lit(1)).alias("observers"))
    taxa = global_index(taxa, [F.desc("observers"), F.asc("taxon_id")], name="place")
    total = taxa.count()

    people = logins.select(F.col("login").alias("user_login")).where(F.col("user_login").isNotNull()).distinct()
    own = seen.join(people, "user_login", "left_semi").join(taxa.select("taxon_id", "place"), "taxon_id")
    # Every participant starts at place 0, so those without records have a gap as well.
    marks = own.select("user_login", "place").unionByName(people.withColumn("place", F.lit(0).cast("long")))
    in_order = Window.partitionBy("user_login").orderBy("place")
    marks = marks.select(
        "user_login",
        "place",
        (F.col("place") - F.row_number().over(in_order) + 1).alias("lacking"),
        F.lead("place", 1, total + 1).over(in_order).alias("next"),
    )
    # Of each gap, only the places up to the k-th that the participant lacks.
    last = F.least(F.col("next") - 1, F.col("place") + k - F.col("lacking"))
    gaps = marks.where(last > F.col("place"))
    wanted = gaps.select(
        "user_login", (F.col("lacking") - F.col("place")).alias("shift"), F.explode(F.sequence(F.col("place") + 1, last)).alias("place")
    )
    found = wanted.join(taxa, "place").join(names, "taxon_id", "left")
    return found.select("user_login", (F.col("place") + F.col("shift")).cast("int").alias("rank"), "taxon_id", "taxon_name", "observers")
