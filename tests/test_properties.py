"""Properties that must hold on whole tables, and brute-force checks of small helpers."""

from __future__ import annotations

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldtally.functions import columns as X
from fieldtally.operators import boards, scoring
from fieldtally.plans import common
from fieldtally.plans import scoring as scoring_jobs


def test_points_are_one_to_three_and_totals_add_up(spark, sf_dir):
    scores = common.run_scores(spark, sf_dir)
    assert {float(r[0]) for r in scores.select("points").distinct().collect()} <= {1.0, 2.0, 3.0}
    eligible = common.eligible(spark, sf_dir)
    expected = eligible.groupBy("user_login").agg(
        (
            F.count(F.lit(1))
            + F.count_if(F.col("quality_grade") == "research")
            + F.count_distinct(F.coalesce(F.col("taxon_id").cast("string"), F.lit("none")))
        ).alias("want")
    )
    got = boards.user_points(scores).join(expected, "user_login")
    assert got.where(F.col("total_points") != F.col("want")).count() == 0
    assert got.count() == expected.count()


def test_daily_counts_add_up_to_overall(spark, sf_dir):
    scores = common.run_scores(spark, sf_dir)
    daily = boards.leaderboard_daily(scores).groupBy("user_login").agg(F.sum("obs_count").alias("d"))
    overall = boards.leaderboard_overall(scores)
    joined = overall.join(daily, "user_login", "full_outer")
    assert joined.where(~F.col("d").eqNullSafe(F.col("obs_count"))).count() == 0


def test_rescoring_is_idempotent(spark, sf_dir):
    path = tempfile.mkdtemp(prefix="rescore-") + "/scores"
    first = scoring_jobs.score_run_job(spark, sf_dir, scores_path=path)
    rows1 = sorted(tuple(r) for r in first.rows.drop("created_at").collect())
    second = scoring_jobs.score_run_job(spark, sf_dir, scores_path=path)
    rows2 = sorted(tuple(r) for r in second.rows.drop("created_at").collect())
    assert rows1 == rows2 and first.written == second.written == len(rows1)


def test_no_run_means_nothing_is_scored(spark, sf_dir):
    eligible = common.eligible(spark, sf_dir)
    assert scoring.empty_scores(eligible).count() == 0
    runs = common.table(spark, sf_dir, "score_runs").where(F.lit(False))
    assert scoring.latest_run_id(runs) is None


def _prefix_number(text: str):
    """Brute force: the longest prefix (after leading white space) that ``float`` reads."""
    s = text.lstrip()
    for k in range(len(s), 0, -1):
        head = s[:k]
        if head != head.rstrip():
            continue
        try:
            return float(head)
        except ValueError:
            continue
    return None


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.-+eE x", min_size=0, max_size=8), min_size=30, max_size=60))
def test_numeric_prefix_matches_brute_force(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(X.leading_number("t")).collect()]
    want = [_prefix_number(t) for t in texts]
    assert got == want


def test_roc_auc_matches_pairwise_count(spark):
    import random

    from fieldtally.operators.learn import roc_auc

    rnd = random.Random(3)
    # Made-up scores with ties and both labels.
    rows = [(i, rnd.choice([0.1, 0.2, 0.2, 0.5, 0.9]), rnd.random() < 0.4) for i in range(300)]
    df = spark.createDataFrame(rows, "obs_id long, p_research double, label boolean")
    pos = [s for _, s, y in rows if y]
    neg = [s for _, s, y in rows if not y]
    want = sum((1.0 if a > b else 0.5 if a == b else 0.0) for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(roc_auc(df) - want) < 1e-12
