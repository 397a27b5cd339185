"""Survey, history and undo jobs compared with plain Python over whole tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fieldtally.operators import history as H
from fieldtally.operators import observations as O
from fieldtally.operators import surveys as S
from fieldtally.plans import common, feed, history, surveys, trip
from fieldtally.sinks.bucketed import KeyedTable


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_completeness_equals_counting_day_by_day(spark, folder):
    day = F.to_date("observed_at").alias("day")
    obs = {r["obs_id"]: r for r in common.observations(spark, folder).select("obs_id", "taxon_id", day).collect()}
    found = defaultdict(lambda: defaultdict(list))
    for slug, i in {tuple(r) for r in common.table(spark, folder, "project_members").select("project_slug", "obs_id").collect()}:
        if i in obs and obs[i]["taxon_id"] is not None and obs[i]["day"] is not None:
            found[slug][obs[i]["day"]].append(obs[i]["taxon_id"])
    want = []
    for slug, days in found.items():
        seen = Counter()
        for day in sorted(days):
            new = len(set(days[day]) - set(seen))
            seen.update(days[day])
            once, twice = (sum(n == times for n in seen.values()) for times in (1, 2))
            want.append((slug, day, new, seen.total(), len(seen), once, twice, len(seen) + once * (once - 1) / (2 * (twice + 1))))
    assert _rows(surveys.survey_completeness(spark, folder)) == sorted(want, key=repr) != []


def _suggested(pairs, logins, k):
    observers = Counter(taxon for _, taxon in pairs)
    ranked = sorted(observers, key=lambda t: (-observers[t], t))
    lacking = {login: [t for t in ranked if (login, t) not in pairs][:k] for login in logins}
    return sorted((login, rank, t, observers[t]) for login, taxa in lacking.items() for rank, t in enumerate(taxa, start=1))


def test_suggestions_equal_a_search_through_all_taxa(spark, folder):
    rows = common.eligible(spark, folder).where("taxon_id is not null").select("user_login", "taxon_id").collect()
    logins = {r["login"] for r in trip.active_participants(spark, folder).collect()} - {None}
    got = surveys.suggest_next_taxa(spark, folder)
    shown = got.select("user_login", "rank", "taxon_id", "observers")
    assert sorted(map(tuple, shown.collect())) == _suggested({tuple(r) for r in rows}, logins, 10) != []


def test_suggestions_for_those_who_found_much_or_nothing(spark):
    # Made-up observers: "all" found every taxon, "none" found none, "some" the most common ones.
    pairs = {("all", t) for t in range(12)} | {("some", t) for t in range(5)} | {("guest", 2), ("guest", 11)}
    eligible = spark.createDataFrame(sorted(pairs), "user_login string, taxon_id long")
    names = spark.createDataFrame([(2, "two")], "taxon_id long, taxon_name string")
    logins = spark.createDataFrame([("all",), ("none",), ("some",), ("none",), (None,)], "login string")
    got = S.suggest_next_taxa(eligible, names, logins, k=8)
    assert {r["taxon_name"] for r in got.where("taxon_id = 2").collect()} == {"two"}
    shown = got.select("user_login", "rank", "taxon_id", "observers")
    assert sorted(map(tuple, shown.collect())) == _suggested(pairs, {"all", "none", "some"}, 8)


def test_history_in_steps_equals_one_pass_and_the_table_at_any_time(spark, folder, tmp_path, monkeypatch):
    source = common.table(spark, folder, "obs_feed")
    whole = H.periods(H.states(source))
    instants = sorted(r[0] for r in source.select("fetched_at").distinct().collect())
    target = f"{tmp_path}/history"
    for cut in (instants[len(instants) // 3], instants[len(instants) * 2 // 3], instants[-1], instants[-1]):
        landed = source.where(F.col("fetched_at") <= F.lit(cut))
        monkeypatch.setattr(common, "table", lambda *_, landed=landed: landed)
        got = history.observation_history(spark, folder, target)
        then = got.where("valid_to is null").select("obs_id", *H.STATE)
        assert then.count() == landed.select("obs_id" if "obs_id" in landed.columns else "id").distinct().count()
    assert _rows(got) == _rows(whole) != []


def test_a_returning_value_begins_a_new_period(spark):
    # Made-up states: a, a again, nothing, a.
    at = [dt.datetime(2025, 1, d) for d in range(1, 5)]
    rows = [(1, t, login, 5, None) for t, login in zip(at, ["a", "a", None, "a"], strict=True)]
    got = H.periods(spark.createDataFrame(rows, "obs_id long, valid_from timestamp, user_login string, taxon_id long, quality_grade string"))
    assert sorted((r["valid_from"], r["valid_to"], r["user_login"]) for r in got.collect()) == [
        (at[0], at[2], "a"), (at[2], at[3], None), (at[3], None, "a")
    ]


def test_undone_load_leaves_the_table_as_if_it_had_never_landed(spark, folder, tmp_path):
    source = common.table(spark, folder, "obs_feed")
    days = source.groupBy(F.to_date("fetched_at").alias("day")).count().orderBy(F.desc("count"), "day")
    day = days.first()["day"]
    rest = source.where(F.to_date("fetched_at") != F.lit(day))
    want = O.current_observations(rest)
    before = {r["obs_id"] for r in O.latest_per_key(O.slim_versions(source), ["obs_id"], O.landing_order())
              .where(F.to_date("fetched_at") == F.lit(day)).collect()}
    kept = {r["id"] for r in rest.select("id").collect()}

    got = history.undo_faulty_load(spark, folder, str(day), str(tmp_path)).collect()
    assert {(r["obs_id"], r["status"]) for r in got} == {(i, "restored" if i in kept else "removed") for i in before} != set()
    assert all((r["fetched_at"] is None) == (r["status"] == "removed") for r in got)

    def stored():
        return _rows(KeyedTable(spark, f"{tmp_path}/observations", ["obs_id"]).read().select(want.columns))

    assert stored() == _rows(want)
    assert history.undo_faulty_load(spark, folder, str(day), str(tmp_path)).count() == 0
    feed.sync_feed_incremental_job(spark, folder, target=str(tmp_path))
    assert stored() == _rows(want)
