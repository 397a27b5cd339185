"""Upserts that add change sets instead of rewriting buckets. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from fieldtally.sinks.bucketed import KeyedTable

ROW = "id long, v long, made long"


def _upsert(spark, table, rows, *rule, **more):
    return table.upsert(spark.createDataFrame(rows, ROW), [F.desc("v")], *rule, **more)


def _stored(table, **which):
    return sorted(tuple(r) for r in table.read(**which).select("id", "v", "made").collect())


def _bytes(folder):
    return sum(f.stat().st_size for f in folder.rglob("*.parquet"))


def test_bytes_written_follow_the_batch_for_scattered_ids(spark, tmp_path):
    written = {}
    for size in (20_000, 400_000):
        table = KeyedTable(spark, f"{tmp_path}/t{size}", ["id"], buckets=8)
        base = spark.range(size).select("id", F.xxhash64("id").alias("v"), F.lit(0).cast("long").alias("made"))
        table.upsert(base, [F.desc("v")])
        version = _upsert(spark, table, [(i * (size // 50), 1, 1) for i in range(50)])
        assert len(table.manifest()["changes"][0]["buckets"]) == 8
        written[size] = _bytes(tmp_path / f"t{size}" / f"v{version:06d}")
        assert table.read().count() == size and table.read().where("made = 1").count() == 50
    assert written[400_000] < 1.5 * written[20_000]


@pytest.mark.parametrize("rule", ["last wins", "greater wins", "insert only", "keep made"])
def test_many_small_batches_equal_a_dictionary(spark, tmp_path, rule):
    rnd = random.Random(rule)
    table = KeyedTable(spark, f"{tmp_path}/t", ["id"], buckets=4)
    model = {i: (0, 0) for i in range(3000)}
    _upsert(spark, table, [(i, *x) for i, x in model.items()])
    past, most = {}, 0
    for step in range(1, 9):
        batch = {rnd.randrange(3100): (rnd.randrange(-5, 5), step) for _ in range(rnd.choice([3, 20, 60]))}
        rows = [(i, *x) for i, x in batch.items()]
        if rule == "greater wins":
            version = _upsert(spark, table, rows, lambda t, b: F.col("b.v") > F.col("t.v"))
            model |= {i: x for i, x in batch.items() if i not in model or x[0] > model[i][0]}
        elif rule == "insert only":
            version = _upsert(spark, table, rows, lambda t, b: F.lit(False))
            model = batch | model
        elif rule == "keep made":
            version = _upsert(spark, table, rows, keep=["made"])
            model |= {i: (x[0], model[i][1] if i in model else x[1]) for i, x in batch.items()}
        else:
            version = _upsert(spark, table, rows)
            model |= batch
        past[version] = sorted((i, *x) for i, x in model.items())
        assert _stored(table) == past[version]
        most = max(most, len(table.manifest()["changes"]))
    assert 1 <= most <= 5
    table.keep_newest(3)
    assert {v: _stored(table, version=v) for v in table.versions()} == {v: past[v] for v in sorted(past)[-3:]}


def test_changes_are_folded_in_once_enough_have_gathered(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["id"], buckets=4)
    _upsert(spark, table, [(i, 0, 0) for i in range(2000)])
    _upsert(spark, table, [(i, 1, 1) for i in range(0, 2000, 40)])
    assert table.manifest()["changes"] and set(table.manifest()["buckets"].values()) == {1}
    _upsert(spark, table, [(i, 2, 2) for i in range(1, 2000, 20)])
    assert not table.manifest()["changes"] and set(table.manifest()["buckets"].values()) == {3}
    assert table.read().groupBy("v").count().orderBy("v").collect() == [(0, 1850), (1, 50), (2, 100)]


def test_keys_and_new_columns_over_changes(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["id"], buckets=4)
    _upsert(spark, table, [(i, 0, 0) for i in range(2000)])
    table.upsert(spark.createDataFrame([(7, 5, "x")], "id long, v long, note string"), [F.desc("v")])
    keys = spark.createDataFrame([(7,), (8,), (9999,)], "id long")
    assert sorted(map(tuple, table.read_keys(keys).select("id", "v", "made", "note").collect())) == [(7, 5, 0, "x"), (8, 0, 0, None)]


def test_replaced_groups_drop_their_changes(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/t", ["id"], buckets=4)
    _upsert(spark, table, [(i, 0, 0) for i in range(2000)])
    _upsert(spark, table, [(i, 1, 1) for i in range(8)])
    ids = spark.createDataFrame([(1,), (2,)], "id long")
    table.replace_groups(ids, spark.createDataFrame([(2, 9, 9)], ROW))
    want = [(0, 1, 1), (2, 9, 9), *[(i, 1, 1) for i in range(3, 8)], *[(i, 0, 0) for i in range(8, 2000)]]
    assert _stored(table) == want
