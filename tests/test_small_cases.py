"""Small hand-built inputs with expected outputs for the rules that are easy to get wrong.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fieldtally.operators import boards, normalize, scoring
from fieldtally.schemas import OBS_FEED

UTC = dt.timezone.utc


def ts(s):
    return dt.datetime.fromisoformat(s)


OBS_SCHEMA = (
    "obs_id bigint, user_id bigint, user_login string, taxon_id bigint, observed_at timestamp, "
    "created_at timestamp, updated_at timestamp, latitude double, longitude double, quality_grade string"
)


def g1_observations(spark):
    c = ts("2025-11-20 00:00:00")
    rows = [
        (1, 1, "ana", 10, ts("2025-11-08 12:00:00"), c, c, 9.8, -84.0, "research"),
        (2, 1, "ana", 10, ts("2025-11-09 00:00:00"), c, c, 9.8, -84.0, "research"),
        (3, 1, "ana", 10, ts("2025-11-10 02:30:00"), c, c, 9.8, -84.0, "needs_id"),
        (4, 1, "ana", None, ts("2025-11-10 09:00:00"), c, c, 9.8, -84.0, "casual"),
        (5, 1, "ana", None, ts("2025-11-10 10:00:00"), c, c, 9.8, -84.0, "research"),
        (6, 2, "ben", 10, ts("2025-11-16 23:59:00"), c, c, 10.0, -83.5, "needs_id"),
        (7, 2, "ben", 11, ts("2025-11-17 00:00:00"), c, c, 9.8, -84.0, "research"),
        (8, 3, None, 10, ts("2025-11-10 12:00:00"), c, c, 9.8, -84.0, "research"),
        (9, 2, "ben", 10, None, c, c, 9.8, -84.0, "research"),
        (10, 2, "ben", 13, ts("2025-11-11 12:00:00"), c, c, None, None, "research"),
        (11, 4, "cy", 10, ts("2025-11-12 08:00:00"), ts("2025-11-12 10:00:00"), c, 9.8, -84.0, "needs_id"),
        (12, 4, "cy", 10, ts("2025-11-12 08:00:00"), ts("2025-11-12 09:00:00"), c, 9.8, -84.0, "needs_id"),
    ]
    return spark.createDataFrame(rows, OBS_SCHEMA)


TRIP_BOUNDS = scoring.Bounds(dt.date(2025, 11, 9), dt.date(2025, 11, 16), 9.70, -84.20, 10.00, -83.50)


def test_scoring_with_config(spark):
    scores = scoring.score_observations(scoring.eligible_observations(g1_observations(spark), TRIP_BOUNDS), "r1")
    points = {r["obs_id"]: float(r["points"]) for r in scores.collect()}
    assert points == {2: 3, 3: 1, 4: 2, 5: 2, 6: 2, 11: 1, 12: 2}
    totals = {r["user_login"]: (r["obs_count"], r["distinct_taxa"], float(r["total_points"])) for r in boards.user_points(scores).collect()}
    assert totals == {"ana": (4, 1, 8.0), "ben": (1, 1, 2.0), "cy": (2, 1, 3.0)}


def test_scoring_without_config(spark):
    scores = scoring.score_observations(scoring.eligible_observations(g1_observations(spark), scoring.Bounds()), "r1")
    points = {r["obs_id"]: float(r["points"]) for r in scores.collect()}
    assert points == {1: 3, 2: 2, 3: 1, 4: 2, 5: 2, 6: 2, 7: 3, 9: 2, 10: 3, 11: 1, 12: 2}


def test_first_of_taxon_numbers_in_time_order(spark):
    eligible = scoring.eligible_observations(g1_observations(spark), scoring.Bounds())
    seq = {r["obs_id"]: r["seq"] for r in scoring.first_of_taxon(eligible).collect()}
    assert seq[1] == 1 and seq[2] == 2 and seq[3] == 3
    assert seq[6] == 1 and seq[9] == 2  # a NULL time sorts last
    assert seq[12] == 1 and seq[11] == 2  # equal times: earlier creation first


def test_latest_run_nulls_last_and_id_tiebreak(spark):
    runs = spark.createDataFrame(
        [("a", None, None, 1, None), ("b", ts("2024-02-01 00:00:00"), None, 2, None), ("c", ts("2024-02-01 00:00:00"), None, 3, None)],
        "id string, started_at timestamp, ended_at timestamp, ingested_count bigint, assignment_id string",
    )
    assert scoring.latest_run_id(runs) == "c"
    assert [r["id"] for r in scoring.recent_runs(runs, 5).orderBy("position").collect()] == ["c", "b", "a"]
    assert scoring.latest_run_id(runs.where(F.lit(False))) is None


def _participants(spark, rows):
    return spark.createDataFrame(rows, "roster_id string, display_name string, is_adult boolean, login string")


def test_day_ranks_and_footnotes(spark):
    daily = spark.createDataFrame(
        [
            (dt.date(2025, 11, 10), "L", Decimal("9")),
            (dt.date(2025, 11, 10), "A", Decimal("7")),
            (dt.date(2025, 11, 10), "B", Decimal("7")),
            (dt.date(2025, 11, 10), "C", Decimal("2.5")),
        ],
        "score_date date, roster_id string, points decimal(18,4)",
    ).withColumn("student_id", F.lit(None).cast("string")).withColumn("person_id", F.lit(None).cast("string"))
    people = _participants(spark, [("L", "Lee", True, "l"), ("A", "Ana", False, "a"), ("B", "Ben", False, "b"), ("C", "Cy", False, "c")])
    board = {r["display_name"]: (r["points"], r["student_rank"]) for r in boards.scoreboard_day(daily, people).collect()}
    assert board == {"Lee": (9, None), "Ana": (7, 2), "Ben": (7, 3), "Cy": (3, 4)}
    notes = boards.adult_footnotes_day(boards.scoreboard_day(daily, people)).collect()
    assert [r["adult_notes"] for r in notes] == [["Lee — 9 pts"]]
    no_adult = people.where(F.col("roster_id") != "L")
    ranks = {r["display_name"]: r["student_rank"] for r in boards.scoreboard_day(daily, no_adult).collect()}
    assert ranks == {"Ana": 1, "Ben": 2, "Cy": 3}
    assert boards.adult_footnotes_day(boards.scoreboard_day(daily, no_adult)).count() == 0
    trip_notes = boards.adult_footnotes_trip(boards.scoreboard_day(daily, no_adult)).collect()
    assert len(trip_notes) == 1 and trip_notes[0]["adult_notes"] is None


def test_calendar_fill(spark):
    daily = spark.createDataFrame(
        [
            (dt.date(2025, 11, 9), "a", Decimal(2)),
            (dt.date(2025, 11, 9), "a", Decimal(3)),
            (dt.date(2025, 11, 9), "b", Decimal(5)),
            (dt.date(2025, 11, 11), "a", Decimal(1)),
            (None, "a", Decimal(9)),
        ],
        "score_date date, roster_id string, points decimal(18,4)",
    )
    got = sorted(
        (r["day"].isoformat(), r["user_id"], r["score"], r["observation_count"], r["daily_rank"])
        for r in boards.daily_scoreboard_filled(daily).collect()
    )
    assert got == [
        ("2025-11-09", "a", 5, 2, 1),
        ("2025-11-09", "b", 5, 1, 1),
        ("2025-11-10", None, 0, 0, 1),
        ("2025-11-11", "a", 1, 1, 1),
    ]


def test_any_id_match_and_unified_rank(spark):
    users = spark.createDataFrame([(u, f"{u}@x.org", "email") for u in ("u1", "u2", "u3", "u4")], "user_id string, email string, provider string")
    daily = spark.createDataFrame(
        [("u1", "u1", None, Decimal(5)), ("u1", "u2", "u3", Decimal(7))],
        "roster_id string, student_id string, person_id string, points decimal(18,4)",
    )
    matches = boards.match_scores_any_id(users, daily)
    board = {r["user_id"]: (r["total_score"], r["rank"]) for r in boards.unified_leaderboard(users, matches).collect()}
    assert board == {"u1": (12, 1), "u2": (7, 2), "u3": (7, 2), "u4": (0, 3)}


def test_rounding_is_half_away_from_zero(spark):
    daily = spark.createDataFrame(
        [(dt.date(2025, 1, 1), "a", Decimal("2.5")), (dt.date(2025, 1, 1), "b", Decimal("-2.5")), (dt.date(2025, 1, 1), "c", None)],
        "score_date date, roster_id string, points decimal(18,4)",
    ).withColumn("student_id", F.lit(None).cast("string")).withColumn("person_id", F.lit(None).cast("string"))
    got = {r["participant_id"]: r["points"] for r in boards.points_per_day(daily).collect()}
    assert got == {"a": 3, "b": -3, "c": None}


def _record(**kw):
    base = {f.name: None for f in OBS_FEED.fields}
    base["fetched_at"] = dt.datetime(2025, 11, 20, tzinfo=UTC)
    base.update(kw)
    return base


def test_normalization_cases(spark):
    recs = [
        _record(id=1, geojson={"coordinates": [-84.0, 9.8]}, location="1,2"),
        _record(id=2, location="9.5abc, -84.1"),
        _record(id=3, geojson={"coordinates": [None, None]}, location="1,2"),
        _record(id=4, geojson={"coordinates": [-84.0, 9.8, 100.0]}),
        _record(id=5, location="x,2"),
        _record(id=6, user={"id": 0, "login": ""}),
        _record(id=7, created_at="2025-11-09T10:00:00Z"),
        _record(id=8, observed_on_details={"date": "2025-11-09"}, time_observed_at="2025-11-09T20:30:00-06:00"),
        _record(id=9, photos=[{"url": "a/square.b/square.c"}]),
        _record(id=10, taxon={"id": 5, "name": "G", "rank": "genus", "rank_level": 20.0, "ancestors": [{"rank": "family", "name": "F"}]}),
    ]
    feed = spark.createDataFrame(recs, OBS_FEED)
    wide = {r["obs_id"]: r for r in normalize.normalize_wide(feed).collect()}
    slim = {r["obs_id"]: r for r in normalize.normalize_slim(feed).collect()}
    assert (wide[1]["latitude"], wide[1]["longitude"]) == (9.8, -84.0)
    assert (wide[2]["latitude"], wide[2]["longitude"]) == (9.5, -84.1)
    assert (slim[2]["latitude"], slim[2]["longitude"]) == (None, None)
    assert (wide[3]["latitude"], wide[3]["longitude"]) == (None, None)
    assert (wide[4]["latitude"], wide[4]["longitude"]) == (None, None)
    assert (slim[4]["latitude"], slim[4]["longitude"]) == (9.8, -84.0)
    assert (wide[5]["latitude"], wide[5]["longitude"]) == (None, 2.0)
    assert (wide[6]["user_id"], wide[6]["user_login"]) == (None, None)
    assert (slim[6]["user_id"], slim[6]["user_login"]) == (0, "")
    assert wide[7]["updated_at"] == wide[7]["created_at"] is not None and slim[7]["updated_at"] is None
    assert wide[8]["time_observed_at"] == dt.datetime(2025, 11, 10, 2, 30)
    assert slim[8]["observed_at"] == dt.datetime(2025, 11, 9, 0, 0)
    assert (wide[9]["photo_url"], wide[9]["photo_count"]) == ("a/medium.b/square.c", 1)
    assert (wide[1]["photo_url"], wide[1]["photo_count"], wide[1]["sound_count"], wide[1]["ofvs"]) == (None, 0, 0, "[]")
    assert wide[10]["taxon_genus"] is None and wide[10]["taxon_family"] == "F"
    assert json.loads(wide[1]["raw_json"])["id"] == 1


def test_timestamp_rejects(spark):
    recs = [
        _record(id=1, created_at="2025-13-41T25:61:00Z", updated_at="2025-11-09T10:00:00Z"),
        _record(id=2, created_at="not recorded", updated_at="10/11/2025 08:12"),
        _record(id=3, created_at=None, updated_at="2025-11-10T08:12:00+25:00"),
        _record(id=4, created_at="2025-11-09T10:00:00-06:00", updated_at=None),
    ]
    got = {r["obs_id"]: r["reason"] for r in normalize.timestamp_rejects(spark.createDataFrame(recs, OBS_FEED)).collect()}
    assert got == {1: "created_at", 2: "both", 3: "updated_at"}


def test_scope_rules(spark):
    from fieldtally.operators import filters

    with pytest.raises(ValueError):
        filters.Scope(mode="DEMO").resolved_mode()
    with pytest.raises(ValueError):
        filters.select_scope(g1_observations(spark), None, filters.Scope(mode="trip"))
    with pytest.raises(ValueError):
        filters.select_scope(g1_observations(spark), None, filters.Scope(mode="trip", south=10.0, north=9.0))
    assert filters.Scope(user_login="ana", project="p").resolved_mode() == "user"
    user_rows = filters.select_scope(g1_observations(spark), None, filters.Scope(user_login="ben", d1=dt.date(2030, 1, 1)))
    assert user_rows.count() == 4
    box = filters.select_scope(
        g1_observations(spark), None, filters.Scope(mode="trip", south=9.7, north=10.0, west=-84.2, east=-83.5)
    )
    assert 10 not in {r["obs_id"] for r in box.collect()}
