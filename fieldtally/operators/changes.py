"""What changed, and what got lost: score differences, unmatched logins, versions that a sync missed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions import columns as X


def score_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Observations whose login, points or bonuses differ between two states of :func:`scoring.with_points`."""

    def side(scores: DataFrame, name: str) -> DataFrame:
        kept = {"user_login": "login", "points": "points", "research": "research", "first": "first"}
        return scores.select("obs_id", *[F.col(c).alias(f"{name}_{n}") for c, n in kept.items()])

    def gained(bonus: str) -> Column:
        return F.coalesce(F.col(f"new_{bonus}"), F.lit(0)) - F.coalesce(F.col(f"old_{bonus}"), F.lit(0))

    # Every scored observation has a login, so a missing one means the state has no score.
    change = F.when(F.col("old_login").isNull(), "added").when(F.col("new_login").isNull(), "removed").otherwise("changed")
    differs = ~F.col("old_login").eqNullSafe(F.col("new_login")) | (gained("research") != 0) | (gained("first") != 0)
    return (
        side(old, "old")
        .join(side(new, "new"), "obs_id", "full")
        .where(differs)
        .select(
            "obs_id",
            change.alias("change"),
            "old_login",
            "new_login",
            "old_points",
            "new_points",
            gained("research").cast("int").alias("research_change"),
            gained("first").cast("int").alias("first_change"),
        )
    )


def _folded(text: Column) -> Column:
    """Text without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def lost_points(scores: DataFrame, participants: DataFrame, roster: DataFrame, identities: DataFrame) -> DataFrame:
    """Scored logins that no participant has exactly, with each roster member they probably belong to.

    A member matches by the roster login or any observation account, active or not, ignoring case and surrounding
    white space. Scores are summed per login before anything is joined.
    """
    totals = scores.groupBy("user_login").agg(F.count(F.lit(1)).alias("obs_count"), F.sum("points").alias("total_points"))
    lost = totals.join(participants.select(F.col("login").alias("user_login")), "user_login", "left_anti")
    accounts = identities.where(_folded(F.col("provider")) == "inat")
    names = roster.select(F.col("id").alias("roster_id"), _folded(F.col("login")).alias("name")).union(
        accounts.select("user_id", _folded(F.col("provider_uid")))
    )
    members = roster.select(F.col("id").alias("roster_id"), "display_name")
    known = names.where(F.col("name") != "").distinct().join(members, "roster_id")
    return (
        lost.withColumn("name", _folded(F.col("user_login")))
        .join(known, "name")
        .select("user_login", "roster_id", "display_name", "obs_count", "total_points")
    )


def taken_by_daily_syncs(feed: DataFrame, overlap_seconds: int = 30) -> DataFrame:
    """The feed rows that one sync per UTC landing day takes.

    A day's sync takes rows updated at or after the newest update of all earlier days, less the overlap; the first takes
    all. The running mark is computed over one row per day.
    """
    days = feed.groupBy(X.utc_day("fetched_at").alias("landing_day")).agg(F.max(X.to_instant("updated_at")).alias("newest"))
    earlier = Window.orderBy("landing_day").rowsBetween(Window.unboundedPreceding, -1)
    marks = days.select("landing_day", F.max("newest").over(earlier).alias("mark"))
    resume = F.col("mark") - F.make_dt_interval(secs=F.lit(overlap_seconds))
    taken = F.col("mark").isNull() | (X.to_instant("updated_at") >= resume)
    return feed.withColumn("landing_day", X.utc_day("fetched_at")).join(marks, "landing_day").where(taken).drop("landing_day", "mark")


def missed_versions(stored: DataFrame, newest: DataFrame) -> DataFrame:
    """Rows of ``newest`` that ``stored`` lacks (``missing``) or holds in an older version (``stale``)."""
    held = stored.select("obs_id", F.col("fetched_at").alias("synced_fetched_at"), F.col("updated_at").alias("synced_updated_at"))
    landed, held_landed = F.col("fetched_at"), F.col("synced_fetched_at")
    later_update = F.col("synced_updated_at").isNull() | (F.col("updated_at") > F.col("synced_updated_at"))
    newer = (landed > held_landed) | ((landed == held_landed) & F.col("updated_at").isNotNull() & later_update)
    status = F.when(held_landed.isNull(), "missing").when(newer, "stale")
    return newest.join(held, "obs_id", "left").withColumn("status", status).where("status is not null").drop("synced_fetched_at")
