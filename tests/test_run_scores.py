"""Streamed scoring across runs ends where scoring each run by itself ends, however its inputs arrive."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fieldtally.operators import observations as O
from fieldtally.operators import scoring
from fieldtally.plans import common, streams
from fieldtally.sinks import bucketed
from fieldtally.streaming import jobs, run_scores
from tests.conftest import normalized
from tests.test_streams_and_plans import _landing, _release

COLUMNS = ["run_id", "obs_id", "user_login", "taxon_id", "points", "observed_at"]


def _expected(feed, ledger, bounds):
    """Every run scored by itself over what had landed when the next one started."""
    newest = {}
    for r in ledger.where("started_at is not null").collect():
        newest[r["started_at"]] = max(r["id"], newest.get(r["started_at"], r["id"]))
    starts, rows = sorted(newest), []
    for start, end in zip(starts, [*starts[1:], None], strict=True):
        landed = feed if end is None else feed.where(F.col("fetched_at") < F.lit(end))
        eligible = scoring.eligible_observations(O.current_observations(landed), bounds)
        rows += scoring.score_observations(eligible, newest[start]).select(*COLUMNS).collect()
    return normalized(rows)


def _stream(spark, feed_dir, root, bounds, runs_glob="runs/*.parquet", max_files=1):
    return run_scores.stream_score_across_runs(spark, feed_dir, root, bounds, "part-*.parquet", runs_glob, max_files)


@pytest.fixture
def landed(spark, tmp_path):
    """The feed in three landings, and a ledger whose runs start between and inside them."""
    data = os.environ.get("TEST_DATA_DIR")
    if data is None:
        pytest.skip("TEST_DATA_DIR is not set")
    source = os.path.join(data, "sf0.001")
    landing, paths = _landing(source, "obs_feed", 3, "fetched_at")
    feed = common.table(spark, source, "obs_feed")
    low, high = feed.agg(F.min("fetched_at"), F.max("fetched_at")).first()
    step = (high - low) / 5
    # Made-up runs: two share a start, one has none, one starts after the last record.
    starts = {"a": low + step, "b": low + step, "c": low + 2 * step, "d": None, "e": low + 4 * step, "f": high + dt.timedelta(days=1)}
    ledger = spark.createDataFrame([(k, v, None, None, None) for k, v in starts.items()], common.table(spark, source, "score_runs").schema)
    return landing, paths, feed, ledger, common.bounds(spark, source)


def _add_runs(ledger, landing, *ids):
    ledger.where(F.col("id").isin(*ids)).coalesce(1).write.mode("append").parquet(f"{landing}/runs-{'-'.join(ids)}")
    folder = f"{landing}/runs-{'-'.join(ids)}"
    for n, f in enumerate(x for x in os.listdir(folder) if x.startswith("part-")):
        os.rename(f"{folder}/{f}", f"{landing}/ledger-{'-'.join(ids)}-{n}.parquet")


@pytest.mark.parametrize("order", ["a0b1c2ef", "012fecba"])
def test_any_arrival_gives_the_scores_of_each_run(spark, landed, tmp_path, order):
    landing, paths, feed, ledger, bounds = landed
    given = [c for c in order if c.isalpha()]
    out = None
    for c in order:
        if c.isalpha():
            _add_runs(ledger, landing, c)
        else:
            _release([paths[int(c)]])
        if c in "b2e":
            out = _stream(spark, landing, str(tmp_path), bounds, "ledger-*.parquet")
    out = _stream(spark, landing, str(tmp_path), bounds, "ledger-*.parquet")
    assert normalized(out.select(*COLUMNS).collect()) == _expected(feed, ledger.where(F.col("id").isin(*given)), bounds)


def test_a_stop_after_any_write_loses_nothing(spark, landed, tmp_path, monkeypatch):
    landing, paths, feed, ledger, bounds = landed
    _release(paths[:2])
    _add_runs(ledger, landing, "b", "c")
    write, left = bucketed._write_text, [0]

    def stopping(*args):
        write(*args)
        left[0] -= 1
        if left[0] == 0:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(bucketed, "_write_text", stopping)
    for turn in range(1, 40):
        left[0] = 2 * turn - 1
        try:
            out = _stream(spark, landing, str(tmp_path), bounds, "ledger-*.parquet", None)
        except Exception as stop:
            assert "stopped by the test" in str(stop)
            if turn == 3:
                _release(paths[2:])
                _add_runs(ledger, landing, "e")
        else:
            break
    assert turn > 3
    assert normalized(out.select(*COLUMNS).collect()) == _expected(feed, ledger.where("id in ('b', 'c', 'e')"), bounds)


def test_changed_bounds_apply_to_all_stored_scores(spark, landed, tmp_path):
    landing, paths, feed, ledger, bounds = landed
    wide = scoring.Bounds()
    _release(paths[:1])
    _add_runs(ledger, landing, "a")
    _stream(spark, landing, f"{tmp_path}/runs", bounds, "ledger-*.parquet")
    jobs.stream_incremental_scoring(spark, landing, f"{tmp_path}/one", bounds, "a", "part-*.parquet")
    _release(paths[1:])
    for used in (wide, bounds):
        out = _stream(spark, landing, f"{tmp_path}/runs", used, "ledger-*.parquet")
        expected = _expected(feed, ledger.where("id = 'a'"), used)
        assert normalized(out.select(*COLUMNS).collect()) == expected
        one = jobs.stream_incremental_scoring(spark, landing, f"{tmp_path}/one", used, "a", "part-*.parquet")
        assert normalized(one.select(*COLUMNS).collect()) == expected


def test_job_on_whole_tables(spark, sf_dir):
    out = streams.stream_score_across_runs(spark, sf_dir)
    feed, ledger = common.table(spark, sf_dir, "obs_feed"), common.table(spark, sf_dir, "score_runs")
    assert normalized(out.collect()) == _expected(feed, ledger, common.bounds(spark, sf_dir))
