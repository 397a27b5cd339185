"""Boards, page elements and upserts on rows small enough to work out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldtally.operators import boards, learn, ranking
from fieldtally.sinks import runs

D1, D2, D3 = dt.date(2025, 11, 10), dt.date(2025, 11, 11), dt.date(2025, 11, 12)


@pytest.fixture(scope="module")
def daily(spark):
    rows = [(D1, "a", "4.5"), (D1, "a", "0.25"), (D1, "b", "5"), (D1, "t", "9"), (D3, "b", "1"), (None, "a", "50")]
    return spark.createDataFrame(
        [(d, i, None, None, Decimal(p)) for d, i, p in rows],
        "score_date date, roster_id string, student_id string, person_id string, points decimal(18,4)",
    )


@pytest.fixture(scope="module")
def people(spark):
    rows = [("a", "Ana", False, "ana"), ("b", "Bo", False, "bo"), ("t", "Tea", True, "tea")]
    return spark.createDataFrame(rows, "roster_id string, display_name string, is_adult boolean, login string")


def test_day_board_ranks_by_points_then_name_and_leaves_adults_unranked(daily, people):
    board = boards.scoreboard_day(daily, people).where(F.col("score_date") == F.lit(D1)).collect()
    # 4.75 rounds to 5, so Ana and Bo tie on points and the name decides; the adult takes up rank 1.
    assert {r["display_name"]: (r["points"], r["student_rank"]) for r in board} == {"Ana": (5, 2), "Bo": (5, 3), "Tea": (9, None)}


def test_filled_board_has_a_row_for_an_empty_day(daily):
    board = boards.daily_scoreboard_filled(daily).collect()
    assert {(r["day"], r["user_id"], r["score"], r["daily_rank"]) for r in board} == {
        (D1, "t", 9, 1), (D1, "a", 5, 2), (D1, "b", 5, 2), (D2, None, 0, 1), (D3, "b", 1, 1),
    }


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_are_gapless_with_columns_outside_the_order(spark, reuse):
    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_000).alias("k"), F.repeat(F.lit("x"), 20).alias("other"))
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        found = ranking.global_index(rows, [F.col("k")], name="position")
        wrong = found.where(F.col("position") != F.col("k") + 1).count()
        assert (found.count(), wrong) == (200_000, 0)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


@pytest.mark.parametrize("partition", [[], ["g"]])
def test_dense_ranks_with_most_values_tied_equal_a_plain_window(spark, partition):
    # Made-up board: nine of ten rows hold 0 or no points, and one group holds most rows.
    k = F.xxhash64("id")
    points = F.when(k % 10 == 0, F.pmod(k, F.lit(1000)) + 1).when(k % 7 != 0, 0)
    rows = spark.range(200_000).select("id", F.when(k % 3 == 0, F.pmod(k, F.lit(50))).alias("g"), points.alias("v"), F.lit("n").alias("w"))
    order = [("v", F.desc_nulls_last("v")), ("w", F.asc("w"))]
    found = ranking.dense_rank_within(rows, partition, order, name="r")
    plain = F.dense_rank().over(Window.partitionBy(*partition).orderBy(*(e for _, e in order))).cast("long")
    assert found.exceptAll(rows.withColumn("r", plain)).isEmpty()
    assert found.count() == 200_000


def test_a_record_whose_current_grade_is_missing_is_not_learned_from(spark, odd_dir):
    feed = spark.read.parquet(f"{odd_dir}/obs_feed.parquet").limit(1).drop("id", "quality_grade", "fetched_at")
    versions = spark.createDataFrame([(1, "research", dt.datetime(2025, 1, 1)), (1, None, dt.datetime(2025, 1, 2))], "id long, quality_grade string, fetched_at timestamp")
    assert learn.grade_features(versions.join(F.broadcast(feed))).count() == 0


def test_a_failed_write_leaves_a_runs_rows_readable(spark, tmp_path):
    rows = spark.createDataFrame([("u", 1, 2, Decimal(1), dt.datetime(2025, 1, 1))], "user_login string, obs_id long, taxon_id long, points decimal(18,4), observed_at timestamp")
    path = str(tmp_path / "scores")
    runs.replace_run(path, "r", rows)
    with pytest.raises(Exception, match="broken"):
        runs.replace_run(path, "r", rows.withColumn("obs_id", F.raise_error(F.lit("broken")).cast("long")))
    assert runs.read_scores(spark, path).count() == 1
