"""The keyed observation table and the feed operators around it.

The feed repeats ids: later edits, exact repeats and versions that land out of
order. The table keeps, per id, the version that landed last (greatest
``fetched_at``), then the newest ``updated_at``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions import columns as X
from fieldtally.operators.normalize import slim_columns
from fieldtally.operators.ranking import global_index
from fieldtally.schemas import OBSERVATION_COLUMNS
from fieldtally.sources.tables import select_rows


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep one row per ``key``: the first in ``order``.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeats of a key are dropped map-side.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# Columns that break ties between versions landed at the same instant with the
# same update time: any of them is a right answer, so prefer present values in
# a fixed order to make the choice repeatable.
TIE_BREAK = ["created_at", "observed_at", "taxon_id", "user_id", "user_login", "latitude", "longitude", "quality_grade"]


def landing_order() -> list[Column]:
    """Last landed first, then newest update, then the fixed tie-break."""
    return [F.desc("fetched_at"), F.desc_nulls_last("updated_at"), *[F.desc_nulls_last(c) for c in TIE_BREAK]]


def slim_versions(feed: DataFrame) -> DataFrame:
    """Every feed row as an observation-table row, with ``fetched_at`` kept for ordering."""
    cols = slim_columns()
    return feed.select(*[cols[c].alias(c) for c in OBSERVATION_COLUMNS], "fetched_at")


def current_observations(feed: DataFrame) -> DataFrame:
    """One row per observation id, as left by upserting the feed in landing order."""
    return latest_per_key(slim_versions(feed), ["obs_id"], landing_order()).select(*OBSERVATION_COLUMNS)


def keyset_page(obs: DataFrame, cursor: int | None = None, n: int = 100) -> DataFrame:
    """The ``n`` largest ids strictly below ``cursor`` (all ids when it is None), newest first."""
    rows = obs if cursor is None else obs.where(F.col("obs_id") < F.lit(cursor))
    top = select_rows(rows, order=[F.desc("obs_id")], limit=n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("obs_id"))).cast("int").alias("position"),
        "obs_id",
        "user_login",
        "updated_at",
    )


def updated_page(obs: DataFrame, page: int = 1, n: int = 200) -> DataFrame:
    """One-based offset page in ascending ``updated_at`` order (NULLs last, then id).

    Positions come from a range-partitioned global numbering, so a deep page
    does not pull every earlier row through one task.
    """
    if page < 1:
        raise ValueError("page numbers start at 1")
    lo, hi = (page - 1) * n + 1, page * n
    indexed = global_index(
        obs.select("obs_id", "updated_at"), [F.asc_nulls_last("updated_at"), F.asc("obs_id")], name="position"
    )
    return indexed.where(F.col("position").between(lo, hi)).select("position", "obs_id", "updated_at")


def high_water_mark(obs: DataFrame, overlap_seconds: int = 30) -> DataFrame:
    """Greatest non-NULL ``updated_at`` and the resume point ``overlap_seconds`` before it."""
    return obs.agg(F.max("updated_at").alias("high_water")).select(
        "high_water",
        (F.col("high_water") - F.make_dt_interval(secs=F.lit(overlap_seconds))).alias("resume_from"),
    )


def ingest_summary(feed: DataFrame, since: dt.datetime | None = None) -> DataFrame:
    """Per landing day: rows written, newest ``updated_at`` seen from ``since``, rows with no payload.

    Exact repeats are one written row (distinct ids); a row with a NULL or
    unparseable ``updated_at`` still counts as written. One aggregate, combined
    map-side.
    """
    record = F.struct(*[F.col(f"`{c}`") for c in feed.columns if c != "fetched_at"])
    newest = F.max(X.to_instant("updated_at"))
    if since is not None:
        newest = F.greatest(newest, F.lit(since).cast("timestamp"))
    return feed.groupBy(X.utc_day("fetched_at").alias("batch_day")).agg(
        F.count_distinct("id").alias("rows_written"),
        newest.alias("newest_updated"),
        F.count_if(record.isNull()).cast("long").alias("missing_payload"),
    )


def not_older(t: DataFrame, b: DataFrame):
    """A stored row is replaced only by a version that landed at the same time or later."""
    return (F.col("b.fetched_at") > F.col("t.fetched_at")) | (
        (F.col("b.fetched_at") == F.col("t.fetched_at"))
        & (F.coalesce(F.col("b.updated_at") >= F.col("t.updated_at"), F.col("t.updated_at").isNull()))
    )
