"""Streams resume from their checkpoints and end where the batch jobs end; plans stay JVM-side."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldtally.operators import components, ranking
from fieldtally.operators import observations as O
from fieldtally.plans import common, scoring, trip
from fieldtally.schemas import OBSERVATION_COLUMNS
from fieldtally.streaming import jobs
from tests.conftest import normalized


def _landing(src: str, table: str, parts: int, order: str) -> tuple[str, list[str]]:
    """Copy a table into ``parts`` files sorted by ``order``, as successive landings would leave it."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    landing = tempfile.mkdtemp(prefix="landing-")
    step = (t.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        paths.append(path)
        pq.write_table(t.slice(i * step, step), path + ".tmp")
    return landing, paths


def _release(paths: list[str]) -> None:
    for p in paths:
        os.rename(p + ".tmp", p)


def _rows(df, cols):
    return normalized(df.select(*cols).collect())


@pytest.fixture(params=["sf0.01", "odd"])
def feed_dir(request):
    root = os.environ.get("TEST_DATA_DIR")
    if root is None:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, request.param)


def test_feed_stream_resumes_and_equals_batch(spark, feed_dir):
    sf_dir = feed_dir
    landing, paths = _landing(sf_dir, "obs_feed", 4, "fetched_at")
    root = tempfile.mkdtemp(prefix="stream-")
    _release(paths[:2])
    jobs.stream_feed_sync(spark, landing, root, glob="*.parquet", max_files=1)
    _release(paths[2:])
    out = jobs.stream_feed_sync(spark, landing, root, glob="*.parquet", max_files=1)
    batch = common.observations(spark, sf_dir)
    assert _rows(out, OBSERVATION_COLUMNS) == _rows(batch, OBSERVATION_COLUMNS)
    again = jobs.stream_feed_sync(spark, landing, root, glob="*.parquet", max_files=1)
    assert _rows(again, OBSERVATION_COLUMNS) == _rows(batch, OBSERVATION_COLUMNS)


def test_scoring_stream_moves_bonus_and_equals_batch(spark, feed_dir):
    sf_dir = feed_dir
    landing, paths = _landing(sf_dir, "obs_feed", 3, "fetched_at")
    root = tempfile.mkdtemp(prefix="stream-")
    run = common.latest_run_id(spark, sf_dir)
    bounds = common.bounds(spark, sf_dir)
    _release(paths[:1])
    jobs.stream_incremental_scoring(spark, landing, root, bounds, run, glob="*.parquet", max_files=1)
    _release(paths[1:])
    out = jobs.stream_incremental_scoring(spark, landing, root, bounds, run, glob="*.parquet", max_files=1)
    cols = ["run_id", "user_login", "obs_id", "taxon_id", "points", "observed_at"]
    assert _rows(out, cols) == _rows(common.run_scores(spark, sf_dir), cols)


def test_global_index_and_ranks_match_windows(spark):
    rnd = random.Random(5)
    # Made-up skewed values: one group holds most rows.
    rows = [(i, "hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 20)}", rnd.randint(0, 6) if rnd.random() > 0.1 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g string, v int")
    order = [F.desc_nulls_last("v"), F.asc("id")]
    idx = ranking.global_index(df, order, name="pos")
    ref = df.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert sorted(idx.select("id", "pos").collect()) == sorted(ref.select("id", "pos").collect())
    dense = ranking.dense_rank_within(df, ["g"], [("v", F.desc_nulls_last("v"))], name="r")
    ref_dense = df.withColumn("r", F.dense_rank().over(Window.partitionBy("g").orderBy(F.desc_nulls_last("v"))).cast("long"))
    assert sorted(dense.select("id", "r").collect()) == sorted(ref_dense.select("id", "r").collect())
    seq = ranking.row_number_within(df, ["g"], order, name="s")
    ref_seq = df.withColumn("s", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("long"))
    assert sorted(seq.select("id", "s").collect()) == sorted(ref_seq.select("id", "s").collect())


def test_components_match_union_find(spark):
    rnd = random.Random(11)
    # Made-up people and accounts: chains and stars of shared logins and accounts.
    roster = [(f"p{i:03d}", f"login{rnd.randint(0, 60)}" if rnd.random() < 0.7 else None) for i in range(120)]
    ids = [(f"p{rnd.randint(0, 119):03d}", rnd.choice(["inat", "google"]), f" Acct{rnd.randint(0, 80)} ") for _ in range(150)]
    r = spark.createDataFrame(roster, "id string, login string")
    i = spark.createDataFrame(ids, "user_id string, provider string, provider_uid string")
    got = {row["node_id"]: (row["component_id"], row["size"]) for row in components.components(components.graph_nodes(r, i), components.link_keys(r, i)).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    nodes = {n for n, _ in roster} | {u for u, _, _ in ids}
    by_key = {}
    for n, login in roster:
        if login is not None:
            by_key.setdefault(("l", login.strip().lower()), []).append(n)
    for u, p, uid in ids:
        by_key.setdefault(("a", p, uid.strip().lower()), []).append(u)
    for members in by_key.values():
        for m in members[1:]:
            union(members[0], m)
    for n in nodes:
        find(n)
    comp = {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}
    sizes = {}
    for n in nodes:
        sizes[comp[n]] = sizes.get(comp[n], 0) + 1
    assert got == {n: (comp[n], sizes[comp[n]]) for n in nodes}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [scoring.latest_run_leaders, scoring.first_of_taxon, trip.scoreboard_day, trip.leaderboard_trip],
)
def test_plans_have_no_python_evaluation(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_trip_dates_reach_the_scan(spark, sf_dir):
    df = trip.scores_in_trip(spark, sf_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(score_date), GreaterThanOrEqual(score_date" in text


def test_fold_keeps_one_row_per_id(spark, odd_dir):
    obs = common.observations(spark, odd_dir)
    assert obs.count() == obs.select("obs_id").distinct().count()
    assert O.current_observations(common.table(spark, odd_dir, "obs_feed")).columns == OBSERVATION_COLUMNS


def test_point_quantiles_within_rank_tolerance(spark, sf_dir):
    totals = sorted(
        float(r["total_points"]) for r in scoring.user_points(spark, sf_dir).collect()
    )
    n = len(totals)
    rows = scoring.approx_points_quantiles(spark, sf_dir).collect()
    runs = common.table(spark, sf_dir, "score_runs").count()
    assert len(rows) == runs and all(r["logins"] == n for r in rows)

    def rank_ok(v, q):
        lo = sum(1 for t in totals if t < v)
        hi = sum(1 for t in totals if t <= v)
        return lo - 0.01 * n <= q * n <= hi + 0.01 * n

    assert all(rank_ok(r["p50"], 0.5) and rank_ok(r["p90"], 0.9) for r in rows)


def test_streams_over_an_empty_landing_folder_return_typed_empty_tables(spark):
    from fieldtally.operators.scoring import Bounds

    landing = tempfile.mkdtemp(prefix="landing-empty-")
    bounds = Bounds()
    outs = [
        jobs.stream_feed_sync(spark, landing, tempfile.mkdtemp(prefix="s-"), glob="*.parquet"),
        jobs.stream_incremental_scoring(spark, landing, tempfile.mkdtemp(prefix="s-"), bounds, "r", glob="*.parquet"),
        jobs.stream_pages_ingest(spark, landing, tempfile.mkdtemp(prefix="s-"), glob="*.parquet"),
        jobs.stream_signup_logins(spark, landing, tempfile.mkdtemp(prefix="s-"), glob="*.parquet"),
    ]
    assert all(o is not None and o.count() == 0 for o in outs)
    assert outs[0].columns == OBSERVATION_COLUMNS


def test_signup_batches_find_held_addresses_in_any_case_and_can_be_repeated(spark, tmp_path):
    from fieldtally.schemas import TABLES
    from fieldtally.sinks.bucketed import KeyedTable

    # Made-up sign-ups.
    def land(name, *rows):
        at = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
        frame = spark.createDataFrame([(i, email, None, at) for i, email in rows], TABLES["signups"])
        frame.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/in/{name}")

    def run():
        out = jobs.stream_signup_logins(spark, f"{tmp_path}/in/*", f"{tmp_path}/root")
        return sorted(map(tuple, out.select("user_id", "email").collect()))

    land("a", ("u1", "Ana@x.org"), ("u2", None))
    assert [u for u, _ in run()] == ["u1", "u2"]
    # A stopped batch has written the address of u3 but not u3 itself.
    addresses = KeyedTable(spark, f"{tmp_path}/root/user_login_addresses", ["address"])
    addresses.upsert(spark.createDataFrame([("bo@x.org", "u3")], "address string, holder string"), [F.asc("holder")])
    land("b", ("u3", "bo@x.org"), ("u4", "ANA@X.ORG"), ("u5", "Bo@x.org"), ("u6", None))
    assert [u for u, _ in run()] == ["u1", "u2", "u3", "u6"]
    rejects = KeyedTable(spark, f"{tmp_path}/root/user_login_rejects", ["user_id"]).read()
    assert sorted(r["user_id"] for r in rejects.collect()) == ["u4", "u5"]
