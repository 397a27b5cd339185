"""Leaderboards over run scores and over daily scores.

Aggregates come before joins (totals are joined to participants, not rows),
every sort states its NULL placement, and ranks use the skew-safe numbering in
:mod:`fieldtally.operators.ranking` rather than single-task windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions import columns as X
from fieldtally.operators.ranking import dense_rank_within, global_index, row_number_within
from fieldtally.sources.tables import select_rows

SUM_POINTS = "decimal(28,4)"


def _topk(df: DataFrame, order: list[Column], k: int, cols: list[str]) -> DataFrame:
    """First ``k`` rows of ``order`` with a 1-based ``position``.

    Planned as a take-ordered (a partial top-k in every task, then one merge of
    at most k rows per task), so only the k kept rows are ranked.
    """
    top = select_rows(df, order=order, limit=k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *cols)


# ---------------------------------------------------------------- run boards


def activity_metrics(df: DataFrame, *group: str | Column) -> DataFrame:
    """``obs_count, distinct_taxa, first_observed_at, last_observed_at`` per group."""
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("obs_count"),
        F.count_distinct("taxon_id").alias("distinct_taxa"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )


def leaderboard_overall(run_scores: DataFrame) -> DataFrame:
    """Activity metrics per observer over one run's score rows (no points, no rank)."""
    return activity_metrics(run_scores, "user_login")


def leaderboard_daily(run_scores: DataFrame) -> DataFrame:
    """Count and distinct taxa per observer and UTC day; a NULL day is its own group."""
    return run_scores.groupBy("user_login", X.utc_day("observed_at").alias("day_utc")).agg(
        F.count(F.lit(1)).alias("obs_count"), F.count_distinct("taxon_id").alias("distinct_taxa")
    )


def leaderboard_all_time(obs: DataFrame) -> DataFrame:
    """Activity metrics over every observation that has a login."""
    return activity_metrics(obs.where(F.col("user_login").isNotNull()), "user_login")


def user_points(run_scores: DataFrame) -> DataFrame:
    return run_scores.groupBy("user_login").agg(
        F.count(F.lit(1)).alias("obs_count"),
        F.sum("points").cast(SUM_POINTS).alias("total_points"),
        F.count_distinct("taxon_id").alias("distinct_taxa"),
    )


def leaders(run_scores: DataFrame) -> DataFrame:
    """Activity metrics and total points per observer, in one aggregate."""
    return run_scores.groupBy("user_login").agg(
        F.count(F.lit(1)).alias("obs_count"),
        F.count_distinct("taxon_id").alias("distinct_taxa"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
        F.sum("points").cast(SUM_POINTS).alias("total_points"),
    )


def top_leaders(points_board: DataFrame, by: str = "count", k: int = 10) -> DataFrame:
    """Top ``k`` observers by count or by points, the other measure and the login breaking ties."""
    if by not in ("count", "points"):
        raise ValueError("by must be 'count' or 'points'")
    measures = [F.desc_nulls_last("obs_count"), F.desc_nulls_last("total_points")]
    if by == "points":
        measures.reverse()
    return _topk(points_board, [*measures, F.asc("user_login")], k, ["user_login", "obs_count", "total_points"])


def top_daily(daily_board: DataFrame, k: int = 20) -> DataFrame:
    order = [F.desc_nulls_first("day_utc"), F.desc("obs_count"), F.asc_nulls_last("user_login")]
    return _topk(daily_board, order, k, ["user_login", "day_utc", "obs_count", "distinct_taxa"])


def top_scored(run_scores: DataFrame, k: int = 20) -> DataFrame:
    order = [F.desc("points"), F.desc_nulls_first("observed_at"), F.asc("obs_id")]
    return _topk(run_scores, order, k, ["obs_id", "user_login", "taxon_id", "points", "observed_at"])


# ---------------------------------------------------------------- daily-score boards


def active_participants(roster: DataFrame, identities: DataFrame, provider: str = "inat") -> DataFrame:
    """Roster members joined to their active accounts of ``provider`` (exact match), one row per account.

    NULL ``active`` means active and NULL ``is_adult`` means not adult.
    """
    accounts = identities.where((F.col("provider") == F.lit(provider)) & F.coalesce(F.col("active"), F.lit(True)))
    return roster.join(accounts, roster["id"] == accounts["user_id"]).select(
        roster["id"].alias("roster_id"),
        roster["display_name"],
        F.coalesce(roster["is_adult"], F.lit(False)).alias("is_adult"),
        accounts["provider_uid"].alias("login"),
    )


ID_COLUMNS = ("roster_id", "student_id", "person_id")


def _check_id_col(id_col: str) -> None:
    if id_col not in ID_COLUMNS:
        raise ValueError(f"id_col must be one of {ID_COLUMNS}")


def points_per_day(daily: DataFrame, id_col: str = "roster_id") -> DataFrame:
    """Whole points per date and participant, rounded half away from zero after summing."""
    _check_id_col(id_col)
    return daily.groupBy("score_date", F.col(id_col).alias("participant_id")).agg(
        X.round_to_int(F.sum("points")).alias("points")
    )


def trip_dates(trips: DataFrame, trip_key: str):
    """(start, end) of one trip; trip keys are unique, so at most one row reaches the driver."""
    row = trips.where(F.col("trip_key") == F.lit(trip_key)).select("start_date", "end_date").limit(1).collect()
    return (row[0]["start_date"], row[0]["end_date"]) if row else None


def scores_in_trip(daily: DataFrame, trips: DataFrame, trip_key: str) -> DataFrame:
    """Daily score rows inside the trip's inclusive dates, as literal bounds pushed to the scan."""
    window = trip_dates(trips, trip_key)
    if window is None or window[0] is None or window[1] is None:
        return daily.where(F.lit(False))
    start, end = window
    return daily.where((F.col("score_date") >= F.lit(start)) & (F.col("score_date") <= F.lit(end)))


def points_per_trip(in_trip: DataFrame, id_col: str = "roster_id") -> DataFrame:
    _check_id_col(id_col)
    return in_trip.groupBy(F.col(id_col).alias("participant_id")).agg(
        X.round_to_int(F.sum("points")).alias("points")
    )


def attach_participants(totals: DataFrame, participants: DataFrame) -> DataFrame:
    """Inner join of totals to active participants; two accounts repeat a person."""
    return totals.join(participants, totals["participant_id"] == participants["roster_id"]).drop("participant_id")


def _board_order() -> list[tuple[str, Column]]:
    return [("points", F.desc_nulls_last("points")), ("display_name", F.asc_nulls_last("display_name"))]


def _mask_adults(ranked: DataFrame, rank_col: str = "rank") -> Column:
    return F.when(F.col("is_adult"), F.lit(None).cast("long")).otherwise(F.col(rank_col)).alias("student_rank")


def scoreboard_day(daily: DataFrame, participants: DataFrame, id_col: str = "roster_id") -> DataFrame:
    """Per date, every row dense-ranked by points then name; adults take ranks but show NULL."""
    joined = attach_participants(points_per_day(daily, id_col), participants)
    ranked = dense_rank_within(joined, ["score_date"], _board_order())
    return ranked.select("score_date", "roster_id", "display_name", "points", _mask_adults(ranked), "is_adult")


def leaderboard_trip(
    daily: DataFrame,
    participants: DataFrame,
    trips: DataFrame,
    trip_key: str,
    id_col: str = "roster_id",
    rank_students_only: bool = False,
) -> DataFrame:
    """Trip totals ranked globally; with ``rank_students_only`` adults use up no ranks."""
    joined = attach_participants(points_per_trip(scores_in_trip(daily, trips, trip_key), id_col), participants)
    cols = ["roster_id", "display_name", "points"]
    if not rank_students_only:
        ranked = dense_rank_within(joined, [], _board_order())
        return ranked.select(*cols, _mask_adults(ranked), "is_adult")
    students = dense_rank_within(joined.where(~F.col("is_adult")), [], _board_order())
    adults = joined.where(F.col("is_adult")).withColumn("rank", F.lit(None).cast("long"))
    both = students.unionByName(adults)
    return both.select(*cols, F.col("rank").alias("student_rank"), "is_adult")


def _ordered_labels() -> Column:
    """Labels sorted by points descending (NULLs first), then name ascending (NULLs last)."""
    item = F.struct(
        F.col("points").isNotNull().alias("k1"),
        (-F.col("points")).alias("k2"),
        F.col("display_name").isNull().alias("k3"),
        F.col("display_name").alias("k4"),
        X.footnote_label(F.col("display_name"), F.col("points")).alias("label"),
    )
    return F.transform(F.sort_array(F.collect_list(item)), lambda s: s["label"])


def adult_footnotes_day(board: DataFrame) -> DataFrame:
    """Per date with adults, their ordered labels. The list is the output row itself."""
    return board.where(F.col("is_adult")).groupBy("score_date").agg(_ordered_labels().alias("adult_notes"))


def adult_footnotes_trip(board: DataFrame) -> DataFrame:
    """One row: the ordered adult labels of the trip board, NULL when there are none."""
    notes = board.where(F.col("is_adult")).agg(_ordered_labels().alias("notes"))
    return notes.select(F.when(F.size("notes") > 0, F.col("notes")).alias("adult_notes"))


def order_board(board: DataFrame) -> DataFrame:
    """The daily scoreboard in display order, with its 1-based ``position``."""
    order = [
        F.desc_nulls_first("score_date"),
        F.asc_nulls_last("student_rank"),
        F.desc_nulls_first("points"),
        F.asc_nulls_last("display_name"),
        F.asc_nulls_last("roster_id"),
    ]
    indexed = global_index(board, order, name="position")
    return indexed.select(
        "position", "score_date", "roster_id", "display_name", "points", "student_rank", "is_adult"
    )


# ---------------------------------------------------------------- calendar board


def daily_totals(daily: DataFrame) -> DataFrame:
    """Whole score and score-row count per day and roster id, skipping undated rows."""
    return (
        daily.where(F.col("score_date").isNotNull())
        .groupBy(F.col("score_date").alias("day"), F.col("roster_id").alias("user_id"))
        .agg(X.round_to_int(F.sum("points")).alias("score"), F.count(F.lit(1)).alias("observation_count"))
    )


def score_date_bounds(daily: DataFrame) -> DataFrame:
    return daily.agg(F.min("score_date").alias("first_day"), F.max("score_date").alias("last_day"))


def daily_scoreboard_filled(daily: DataFrame) -> DataFrame:
    """Every day from the first to the last score date; an empty day is one zero row with rank 1."""
    days = score_date_bounds(daily).select(F.explode(X.date_spine("first_day", "last_day")).alias("day"))
    totals = daily_totals(daily)
    filled = days.join(totals, "day", "left").select(
        "day",
        "user_id",
        F.coalesce(F.col("score"), F.lit(0)).alias("score"),
        F.coalesce(F.col("observation_count"), F.lit(0)).cast("long").alias("observation_count"),
    )
    ranked = dense_rank_within(filled, ["day"], [("score", F.desc_nulls_last("score"))], name="daily_rank")
    return ranked.select("day", "user_id", "score", "observation_count", "daily_rank")


# ---------------------------------------------------------------- any-id board


def match_scores_any_id(users: DataFrame, daily: DataFrame) -> DataFrame:
    """Per directory user: score rows naming them in any id column, and their point sum.

    A row counts once per distinct user it names. Rows are exploded to one row
    per named id and aggregated per id before the join, so the join sees one row
    per id on each side (the literal OR join would plan as a nested loop).
    """
    named = daily.select(
        F.explode(F.array_distinct(F.array_compact(F.array(*[F.col(c) for c in ID_COLUMNS])))).alias("user_id"),
        "points",
    )
    per_id = named.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("matched_rows"), F.sum("points").cast(SUM_POINTS).alias("points_sum")
    )
    return users.select("user_id").join(per_id, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("matched_rows"), F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce(F.col("points_sum"), F.lit(0)).cast(SUM_POINTS).alias("points_sum"),
    )


def unified_leaderboard(users: DataFrame, matches: DataFrame) -> DataFrame:
    """Every user with the rounded total and a dense rank on the unrounded sum."""
    ranked = dense_rank_within(matches, [], [("points_sum", F.desc_nulls_last("points_sum"))])
    return users.join(ranked, "user_id").select(
        "user_id", "email", "provider", X.round_to_int("points_sum").alias("total_score"), "rank"
    )


# ---------------------------------------------------------------- engagement boards


def observer_streaks(run_scores: DataFrame) -> DataFrame:
    """Per observer: active UTC days and the longest run of consecutive active days.

    Gaps and islands: the distinct (observer, day) pairs are numbered per
    observer with the skew-safe numbering, and ``day - number`` is constant
    along a run of consecutive days. Ties between equally long runs go to the
    earliest one.
    """
    days = run_scores.where(F.col("observed_at").isNotNull()).select(
        "user_login", X.utc_day("observed_at").alias("day")
    ).distinct()
    numbered = row_number_within(days, ["user_login"], [F.asc("day")], name="n")
    islands = numbered.withColumn("island", F.date_sub("day", F.col("n").cast("int")))
    runs = islands.groupBy("user_login", "island").agg(
        F.count(F.lit(1)).alias("length"), F.min("day").alias("start"), F.max("day").alias("end")
    )
    best = runs.groupBy("user_login").agg(
        F.sum("length").alias("active_days"),
        F.min(F.struct((-F.col("length")).alias("neg"), F.col("start"), F.col("end"))).alias("b"),
    )
    return best.select(
        "user_login",
        F.col("active_days").cast("long"),
        (-F.col("b.neg")).cast("long").alias("longest_streak"),
        F.col("b.start").alias("streak_start"),
        F.col("b.end").alias("streak_end"),
    )


def taxon_first_finders(eligible: DataFrame) -> DataFrame:
    """Per identified taxon: who recorded it first (earliest time, then creation, then id) and how widely.

    One aggregate per taxon, combined map-side, so a very common taxon is not one task.
    """
    first = F.min(
        F.struct(
            F.col("observed_at").isNull().alias("o_null"),
            F.col("observed_at").alias("o"),
            F.col("created_at").isNull().alias("c_null"),
            F.col("created_at").alias("c"),
            F.col("obs_id").alias("id"),
            F.col("user_login").alias("login"),
        )
    )
    per_taxon = eligible.where(F.col("taxon_id").isNotNull()).groupBy("taxon_id").agg(
        first.alias("f"), F.count(F.lit(1)).alias("records"), F.count_distinct("user_login").alias("observers")
    )
    return per_taxon.select(
        "taxon_id",
        F.col("f.id").alias("first_obs_id"),
        F.col("f.login").alias("first_login"),
        F.col("f.o").alias("first_observed_at"),
        "records",
        "observers",
    )
