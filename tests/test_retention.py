"""Retention of keyed-table versions. All rows are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fieldtally.operators import observations as O
from fieldtally.plans import common, feed
from fieldtally.sinks.bucketed import KeyedTable


def _rows(frame):
    return sorted(map(tuple, frame.collect()))


def _upserted(spark, table, rows):
    table.upsert(spark.createDataFrame(rows, "id long, v string"), [F.desc("v")])


def test_old_versions_end_and_free_their_files(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["id"], buckets=4)
    _upserted(spark, table, [(i, "a") for i in range(40)])
    for step in "bcd":
        _upserted(spark, table, [(1, step)])
    before = [_rows(table.read(version=v)) for v in (3, 4)]
    assert table.keep_newest(9) == [] and table.versions() == [1, 2, 3, 4]
    assert table.keep_newest(2) == []
    assert table.versions() == [3, 4]
    assert [_rows(table.read(version=v)) for v in (3, 4)] == before
    for gone in (1, 2):
        with pytest.raises(LookupError):
            table.read(version=gone)
    # Three buckets of the first version are still current; the second version's only one is not.
    assert len(list((tmp_path / "t/v000001").glob("key_bucket=*"))) == 3
    assert not (tmp_path / "t/v000002").exists()
    files = sorted(tmp_path.rglob("*"))
    assert table.keep_newest(2) == [] and sorted(tmp_path.rglob("*")) == files
    _upserted(spark, table, [(1, "e")])
    assert table.versions() == [3, 4, 5]


def test_files_of_earlier_runs_are_named_but_kept(spark, tmp_path):
    first = KeyedTable(spark, f"{tmp_path}/t", ["id"], buckets=1)
    _upserted(spark, first, [(1, "a")])
    _upserted(spark, first, [(1, "b")])
    later = KeyedTable(spark, f"{tmp_path}/t", ["id"])
    assert later.keep_newest(1) == [f"{tmp_path}/t/v000001/key_bucket=0"]
    assert (tmp_path / "t/v000001/key_bucket=0").exists()
    assert later.versions() == [2]
    with pytest.raises(ValueError):
        later.keep_newest(0)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_remaining_months_equal_a_fold_of_the_feed(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = feed.expire_old_versions(spark, tables)
    source = common.table(spark, tables, "obs_feed")
    months = [r[0] for r in source.select(F.date_format("fetched_at", "yyyy-MM")).distinct().collect()]
    for version, month in enumerate(sorted(months, reverse=True)[:2], start=1):
        want = O.current_observations(source.where(F.date_format("fetched_at", "yyyy-MM") <= month))
        mine = got.where(F.col("version") == version).drop("version")
        want = want.select(mine.columns)
        assert mine.count() == want.count() > 0
        assert mine.exceptAll(want).isEmpty()
    assert got.agg(F.max("version")).first()[0] == min(2, len(months))


def test_a_repeated_run_changes_nothing(spark, sf_dir, tmp_path):
    first = feed.expire_old_versions(spark, sf_dir, target=f"{tmp_path}/t")
    rows, versions = _rows(first), KeyedTable(spark, f"{tmp_path}/t", ["obs_id"]).versions()
    assert _rows(feed.expire_old_versions(spark, sf_dir, target=f"{tmp_path}/t")) == rows
    assert KeyedTable(spark, f"{tmp_path}/t", ["obs_id"]).versions() == versions
