"""Legacy per-run score entries: breakdown boards and run participants.

Each entry has a student's total for a run and a JSON breakdown with integer
keys ``D, O, U, RG, assists_count`` and decimal keys ``novelty_sum,
rarity_sum``; a missing key, ``{}`` or a NULL breakdown counts as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.operators.boards import SUM_POINTS, activity_metrics

BREAKDOWN = T.StructType(
    [
        T.StructField("D", T.LongType()),
        T.StructField("O", T.LongType()),
        T.StructField("U", T.LongType()),
        T.StructField("RG", T.LongType()),
        T.StructField("assists_count", T.LongType()),
        T.StructField("novelty_sum", T.DecimalType(18, 4)),
        T.StructField("rarity_sum", T.DecimalType(18, 4)),
    ]
)


def run_entries(entries: DataFrame, run_id: str | None) -> DataFrame:
    if run_id is None:
        return entries.where(F.lit(False))
    return entries.where(F.col("score_run_id") == F.lit(run_id))


def included_roster(roster: DataFrame) -> DataFrame:
    """Roster rows not flagged ``exclude_from_scoring`` (NULL means included)."""
    return roster.where(~F.coalesce(F.col("exclude_from_scoring"), F.lit(False)))


def with_breakdown(entries: DataFrame) -> DataFrame:
    b = F.from_json(F.col("breakdown_json"), BREAKDOWN)
    z = F.lit(0)
    return entries.select(
        "*",
        (
            F.coalesce(b["D"], z) + F.coalesce(b["O"], z) + F.coalesce(b["U"], z) + F.coalesce(b["RG"], z)
        ).alias("_obs"),
        F.coalesce(b["novelty_sum"], F.lit(0).cast("decimal(18,4)")).alias("_novelty"),
        F.coalesce(b["rarity_sum"], F.lit(0).cast("decimal(18,4)")).alias("_rarity"),
        F.coalesce(b["assists_count"], z).alias("_assists"),
    )


def _sums() -> list:
    return [
        F.sum("total_points").cast(SUM_POINTS).alias("total_points"),
        F.sum("_obs").cast("int").alias("obs_count"),
        F.sum("_novelty").cast(SUM_POINTS).alias("novelty_sum"),
        F.sum("_rarity").cast(SUM_POINTS).alias("rarity_sum"),
        F.sum("_assists").cast("int").alias("assists_count"),
    ]


def breakdown_by_roster(run_rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Sums per roster login and name over non-excluded students, with an any-adult flag."""
    r = included_roster(roster)
    joined = with_breakdown(run_rows).join(r, run_rows["student_id"] == r["id"])
    return joined.groupBy(r["login"].alias("login"), r["display_name"]).agg(
        *_sums(), F.bool_or(r["is_adult"]).alias("is_adult")
    )


def breakdown_by_identity(run_rows: DataFrame, roster: DataFrame, identities: DataFrame, provider: str = "inat") -> DataFrame:
    """Sums per active provider account and name; each entry counts once per matching account."""
    accounts = identities.where((F.col("provider") == F.lit(provider)) & F.coalesce(F.col("active"), F.lit(True)))
    rows = with_breakdown(run_rows)
    joined = rows.join(roster, rows["student_id"] == roster["id"]).join(
        accounts, rows["student_id"] == accounts["user_id"]
    )
    return joined.groupBy(accounts["provider_uid"].alias("login"), roster["display_name"]).agg(*_sums())


def cohort_summary(board: DataFrame) -> DataFrame:
    return board.groupBy("is_adult").agg(
        F.count(F.lit(1)).alias("people"), F.sum("total_points").cast(SUM_POINTS).alias("total_points")
    )


def run_logins(run_rows: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct non-NULL logins of non-excluded students with entries in the run."""
    r = included_roster(roster)
    joined = run_rows.join(r, run_rows["student_id"] == r["id"], "inner")
    return joined.select(r["login"].alias("login")).where(F.col("login").isNotNull()).distinct()


def run_participant_count(run_rows: DataFrame, run_id: str | None) -> DataFrame:
    return run_rows.agg(F.count_distinct("student_id").alias("participants")).select(
        F.lit(run_id).cast("string").alias("run_id"), "participants"
    )


def leaderboard_run_participants(obs: DataFrame, logins: DataFrame) -> DataFrame:
    """Whole-history activity of the given logins (exact match), no date or box filter."""
    matched = obs.join(logins, obs["user_login"] == logins["login"], "left_semi")
    return activity_metrics(matched, "user_login")
