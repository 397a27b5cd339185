"""Writes: bucketed upserts, versioned snapshots and per-run score folders.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from fieldtally.sinks import runs as run_store
from fieldtally.sinks.bucketed import KeyedTable
from fieldtally.sinks.versioned import VersionedTable

ROW = "id long, v string, t timestamp"


def _rows(df):
    return sorted(tuple(r) for r in df.select("id", "v").collect())


def test_bucketed_upsert_rewrites_only_touched_buckets(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", ["id"], buckets=16)
    t0 = dt.datetime(2025, 1, 1)
    base = spark.createDataFrame([(i, f"a{i}", t0) for i in range(200)], ROW)
    assert table.upsert(base, [F.desc("t")]) == 1
    before = table.manifest()["buckets"]
    batch = spark.createDataFrame([(3, "b3", t0), (3, "c3", t0 + dt.timedelta(1)), (500, "new", t0)], ROW)
    table.upsert(batch, [F.desc("t")])
    after = table.manifest()["buckets"]
    changed = {b for b in after if after[b] != before.get(b)}
    assert 1 <= len(changed) <= 2
    want = sorted([(i, f"a{i}") for i in range(200) if i != 3] + [(3, "c3"), (500, "new")])
    assert _rows(table.read()) == want
    table.upsert(batch, [F.desc("t")])
    assert _rows(table.read()) == want


def test_bucketed_upsert_can_keep_newer_stored_rows(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", ["id"], buckets=4)
    t0 = dt.datetime(2025, 1, 2)
    table.upsert(spark.createDataFrame([(1, "new", t0)], ROW), [F.desc("t")])
    late = spark.createDataFrame([(1, "old", t0 - dt.timedelta(1)), (2, "x", t0)], ROW)
    table.upsert(late, [F.desc("t")], lambda t, b: F.col("b.t") >= F.col("t.t"))
    assert _rows(table.read()) == [(1, "new"), (2, "x")]


def test_versioned_table_switches_only_after_commit(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="ver-") + "/t")
    assert table.read() is None
    table.publish(spark.createDataFrame([(1, "a", None)], ROW))
    v2 = table.write(spark.createDataFrame([(2, "b", None)], ROW))
    assert _rows(table.read()) == [(1, "a")]
    table.commit(v2)
    assert _rows(table.read()) == [(2, "b")]


def test_daily_snapshot_not_published_when_keys_repeat(spark):
    snaps = run_store.Snapshots(spark, tempfile.mkdtemp(prefix="snap-"))
    good = spark.createDataFrame([("a", dt.date(2025, 1, 1), 1, 1)], "user_login string, day_utc date, obs_count long, distinct_taxa long")
    assert run_store.refresh_daily(snaps, good) == 1
    bad = good.unionByName(good)
    assert run_store.refresh_daily(snaps, bad) is None
    assert snaps.daily.read().count() == 1


def test_replace_run_clears_the_run_even_when_empty(spark):
    path = tempfile.mkdtemp(prefix="scores-") + "/scores"
    cols = "run_id string, user_login string, obs_id long, taxon_id long, points decimal(18,4), observed_at timestamp"
    rows = spark.createDataFrame([("r1", "a", 1, 10, Decimal(3), None), ("r1", "a", 2, 10, Decimal(1), None)], cols)
    other = spark.createDataFrame([("r2", "b", 5, 11, Decimal(2), None)], cols)
    assert run_store.replace_run(path, "r1", rows) == 2
    assert run_store.replace_run(path, "r2", other) == 1
    assert run_store.replace_run(path, "r1", rows.where(F.lit(False))) == 0
    stored = run_store.read_scores(spark, path)
    assert [(r["run_id"], r["obs_id"]) for r in stored.collect()] == [("r2", 5)]


def test_replace_groups_rewrites_only_those_groups(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="groups-") + "/s", ["id"], buckets=8, bucket_by=["g"])
    cols = "id long, g string, v string"
    table.replace_groups(
        spark.createDataFrame([("a",), ("b",), ("c",)], "g string"),
        spark.createDataFrame([(1, "a", "x"), (2, "b", "x"), (3, "c", "x"), (4, "c", "x")], cols),
    )
    before = table.manifest()["buckets"]
    table.replace_groups(spark.createDataFrame([("c",), ("d",)], "g string"), spark.createDataFrame([(9, "d", "y")], cols))
    got = sorted(tuple(r) for r in table.read().select("id", "g", "v").collect())
    assert got == [(1, "a", "x"), (2, "b", "x"), (9, "d", "y")]
    after = table.manifest()["buckets"]
    untouched = {b for b in before if b in after and after[b] == before[b]}
    assert untouched, "buckets of groups a and b that were not named keep their version"


def test_jobs_read_a_stored_observation_table(spark, sf_dir):
    from fieldtally.plans import common, feed, scoring

    target = tempfile.mkdtemp(prefix="obs-") + "/observations"
    stored = feed.current_observations(spark, sf_dir, target=target)
    folded = sorted(tuple(r) for r in scoring.latest_run_leaders(spark, sf_dir).collect())
    spark.conf.set(common.OBSERVATIONS_TABLE, target)
    try:
        assert "Window" not in common.observations(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
        assert common.observations(spark, sf_dir).count() == stored.count()
        assert sorted(tuple(r) for r in scoring.latest_run_leaders(spark, sf_dir).collect()) == folded
    finally:
        spark.conf.unset(common.OBSERVATIONS_TABLE)


def test_empty_first_upsert_creates_an_empty_table(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", ["id"], buckets=4)
    empty = spark.createDataFrame([], ROW)
    assert table.upsert(empty, [F.desc("t")]) == 1
    assert table.read().count() == 0 and table.read().columns == ["id", "v", "t"]
    table.upsert(spark.createDataFrame([(1, "a", None)], ROW), [F.desc("t")])
    assert _rows(table.read()) == [(1, "a")]


def test_eligibility_bounds_reach_the_scan_of_a_stored_table(spark, sf_dir):
    from fieldtally.plans import common, feed

    target = tempfile.mkdtemp(prefix="obs-") + "/observations"
    feed.current_observations(spark, sf_dir, target=target)
    spark.conf.set(common.OBSERVATIONS_TABLE, target)
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = common.eligible(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(common.OBSERVATIONS_TABLE)
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan[plan.index("PushedFilters"):].split("]", 1)[0]
    assert "GreaterThanOrEqual(observed_at" in pushed and "LessThan(observed_at" in pushed
    assert "GreaterThanOrEqual(latitude" in pushed and "IsNotNull(user_login)" in pushed


def test_page_ingest_modes_select_their_scope_and_are_idempotent(spark, sf_dir):
    from fieldtally.operators import filters
    from fieldtally.plans import common, ingest

    pages = common.table(spark, sf_dir, "obs_pages")
    wide = ingest.wide_rows_from_pages(pages)
    target = tempfile.mkdtemp(prefix="ingest-") + "/wide"
    user = ingest.ingest_user_observations(spark, sf_dir, target=target)
    logins = {r[0] for r in user.select("user_login").distinct().collect()}
    assert logins == {ingest.DEFAULT_OBSERVER}
    assert user.count() == wide.where(F.col("user_login") == ingest.DEFAULT_OBSERVER).select("obs_id").distinct().count()
    again = ingest.ingest_user_observations(spark, sf_dir, target=target)
    assert sorted(tuple(r) for r in again.drop("raw_json").collect()) == sorted(tuple(r) for r in user.drop("raw_json").collect())

    members = common.table(spark, sf_dir, "project_members")
    project = ingest.ingest_project_observations(spark, sf_dir)
    ids = filters.project_ids(members, common.DEFAULT_PROJECT)
    assert project.join(ids, "obs_id", "left_anti").count() == 0

    b = common.bounds(spark, sf_dir)
    trip = ingest.ingest_trip_observations(spark, sf_dir)
    outside = trip.where(
        (F.col("latitude") < b.south) | (F.col("latitude") > b.north)
        | (F.col("longitude") < b.west) | (F.col("longitude") > b.east)
        | (F.to_date("observed_at") < F.lit(b.d1)) | (F.to_date("observed_at") > F.lit(b.d2))
        | F.col("latitude").isNull() | F.col("observed_at").isNull()
    )
    assert trip.count() > 0 and outside.count() == 0


def test_slim_rows_over_wide_rows_keep_the_wide_columns(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", ["obs_id"], buckets=4)
    wide = spark.createDataFrame([(1, "ana", "Tevuia", 10)], "obs_id long, user_login string, taxon_kingdom string, taxon_id long")
    table.upsert(wide, [F.asc("obs_id")])
    slim = spark.createDataFrame([(1, "ana", None)], "obs_id long, user_login string, taxon_id long")
    table.upsert(slim, [F.asc("obs_id")])
    row = table.read().collect()[0]
    assert (row["taxon_kingdom"], row["taxon_id"]) == ("Tevuia", None)


def test_incremental_sync_overlap_is_inclusive(spark):
    from fieldtally.operators import observations as O
    from fieldtally.plans import feed
    from fieldtally.schemas import OBS_FEED

    # Made-up feed rows around a high-water mark of 12:00:00.
    def rec(i, updated):
        base = {f.name: None for f in OBS_FEED.fields}
        base.update(id=i, updated_at=updated, created_at=updated, user={"id": i, "login": f"u{i}"},
                    fetched_at=dt.datetime(2025, 11, 20, 13, 0, tzinfo=dt.timezone.utc))
        return base

    table = KeyedTable(spark, tempfile.mkdtemp(prefix="sync-") + "/obs", ["obs_id"], buckets=4)
    table.upsert(O.slim_versions(spark.createDataFrame([rec(100, "2025-11-20T12:00:00Z")], OBS_FEED)), O.landing_order())
    batch = spark.createDataFrame(
        [rec(1, "2025-11-20T11:59:29Z"), rec(2, "2025-11-20T11:59:30Z"), rec(3, "2025-11-20T12:00:05Z")], OBS_FEED
    )
    report = feed.incremental_sync(table, batch)
    assert sorted(r["obs_id"] for r in table.read().collect()) == [2, 3, 100]
    assert report["rows_written"] == 2
    assert report["high_water"] == dt.datetime(2025, 11, 20, 12, 0, 5)


def test_scoring_with_an_empty_ledger_writes_nothing(spark, sf_dir):
    import os
    import shutil

    import pyarrow.parquet as pq

    from fieldtally.plans import scoring as scoring_jobs

    folder = tempfile.mkdtemp(prefix="no-runs-")
    for name in os.listdir(sf_dir):
        if name.endswith(".parquet") and name != "score_runs.parquet":
            shutil.copy(os.path.join(sf_dir, name), os.path.join(folder, name))
    runs = pq.read_table(os.path.join(sf_dir, "score_runs.parquet"))
    pq.write_table(runs.slice(0, 0), os.path.join(folder, "score_runs.parquet"))
    scores_path = tempfile.mkdtemp(prefix="scores-") + "/scores"
    result = scoring_jobs.score_run_job(spark, folder, scores_path=scores_path)
    assert result.run_id is None and result.written == 0 and result.rows.count() == 0
    assert not os.path.exists(scores_path)
    assert scoring_jobs.score_and_refresh(spark, folder).count() == 0
