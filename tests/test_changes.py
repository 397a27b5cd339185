"""Score changes, lost points, missed versions, soft deletes and the taxonomic rollup."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldtally.operators import changes
from fieldtally.plans import feed, ingest, scoring


@pytest.fixture(params=["sf_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_changes_add_up_to_the_new_totals(spark, folder):
    rows = scoring.explain_score_changes(spark, folder).collect()
    assert len({r["obs_id"] for r in rows}) == len(rows) > 0
    for r in rows:
        bonus = r["research_change"] + r["first_change"]
        base = {"added": 1, "removed": -1, "changed": 0}[r["change"]]
        assert (r["new_points"] or 0) - (r["old_points"] or 0) == base + bonus


def test_rollup_levels_each_count_every_observation(spark, folder):
    rows = feed.taxonomy_rollup(spark, folder)
    totals = {r["level"]: r["n"] for r in rows.groupBy("level").agg(F.sum("obs_count").alias("n")).collect()}
    n = feed.current_observations(spark, folder).count()
    assert totals == {level: n for level in range(7)}


def test_repair_restores_the_current_table_once(spark, folder, tmp_path):
    first = feed.repair_missed_updates(spark, folder, str(tmp_path))
    assert {r["status"] for r in first.select("status").distinct().collect()} <= {"missing", "stale"}
    assert feed.repair_missed_updates(spark, folder, str(tmp_path)).count() == 0
    table = feed.KeyedTable(spark, f"{tmp_path}/observations", ["obs_id"]).read()
    current = feed.current_observations(spark, folder)
    assert table.select(current.columns).exceptAll(current).count() == 0 == current.exceptAll(table.select(current.columns)).count()


def test_deactivation_repeats(spark, folder, tmp_path):
    first = ingest.deactivate_missing_observations(spark, folder, str(tmp_path)).collect()
    again = ingest.deactivate_missing_observations(spark, folder, str(tmp_path)).collect()
    assert len({r["obs_id"] for r in first}) == len(first) > 0
    assert sorted(map(repr, first)) == sorted(map(repr, again))


def test_lost_points_name_the_likely_person(spark):
    # Made-up people and logins.
    scores = spark.createDataFrame([("Ana ", 1), ("Ana ", 2), ("ben", 1), ("zoe", 3)], "user_login string, points int")
    roster = spark.createDataFrame([("r1", "Ana", "ANA"), ("r2", "Ben", "ben"), ("r3", "Cy", " ")], "id string, display_name string, login string")
    accounts = spark.createDataFrame([("r1", " iNat", "ana"), ("r2", "inat", "ben")], "user_id string, provider string, provider_uid string")
    participants = spark.createDataFrame([("ben",)], "login string")
    found = changes.lost_points(scores, participants, roster, accounts).collect()
    assert [tuple(r) for r in found] == [("Ana ", "r1", "Ana", 2, 3)]
