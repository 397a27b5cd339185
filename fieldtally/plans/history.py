"""Jobs on what the stored observations were: their history, and taking back a faulty load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.operators import history
from fieldtally.operators import observations as O
from fieldtally.plans import common
from fieldtally.session import new_workspace, prepare
from fieldtally.sinks.bucketed import KeyedTable
from fieldtally.sinks.versioned import VersionedTable


def observation_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Who was named as observer, which taxon and which grade each observation had, from when until when.

    An existing ``target`` is extended by what has landed since its newest period began: only the open periods of the
    observations that landed are read. Records of one landing instant must arrive together.
    """
    prepare(spark)
    feed = common.table(spark, folder, "obs_feed")
    table = KeyedTable(spark, target or f"{new_workspace(spark, 'history')}/history", ["obs_id", "valid_from"], bucket_by=["obs_id"])
    held = table.read()
    newest = None if held is None else held.agg(F.max("valid_from")).first()[0]
    if newest is None:
        found = history.periods(history.states(feed))
    else:
        landed = history.states(feed.where(F.col("fetched_at") > F.lit(newest)))
        still_open = table.read_groups(landed).where(F.col("valid_to").isNull())
        found = history.periods(landed.unionByName(still_open.drop("valid_to")))
    table.upsert(found, [F.asc("valid_from")])
    return table.read().select(*history.HISTORY_COLUMNS)


def _on(day: str | dt.date) -> Column:
    """Whether a record landed on a UTC day."""
    start = dt.datetime.combine(dt.date.fromisoformat(str(day)), dt.time(), dt.timezone.utc)
    return (F.col("fetched_at") >= F.lit(start)) & (F.col("fetched_at") < F.lit(start + dt.timedelta(days=1)))


def _excluded(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/excluded_loads", ["day"], buckets=1)


def accepted_records(spark: SparkSession, root: str, feed: DataFrame) -> DataFrame:
    """The records of ``feed`` without the loads that were taken out of the tables under ``root``."""
    days = _excluded(spark, root).read()
    for (day,) in [] if days is None else days.select("day").collect():
        feed = feed.where(~_on(day))
    return feed


def undo_faulty_load(spark: SparkSession, folder: str, day: str = "2025-11-16", target: str | None = None) -> DataFrame:
    """Take everything that landed on one UTC day out of ``<target>/observations``, and return what that changed.

    Observations get back the version before the load; those that only the load brought go. Versions that landed
    later stay. The load's records are kept under ``<target>/set_aside``, and later syncs into ``target`` pass it over.
    A new target is first filled from the whole feed. Repeating the job changes nothing and returns no rows.
    """
    prepare(spark)
    root = target or new_workspace(spark, "undo")
    table = KeyedTable(spark, f"{root}/observations", ["obs_id"])
    feed = common.table(spark, folder, "obs_feed")
    if not table.exists():
        table.upsert(O.slim_versions(accepted_records(spark, root, feed)), O.landing_order())
    # Noted first: a sync between a stop and the repeated job doesn't load the records again.
    _excluded(spark, root).upsert(spark.createDataFrame([(str(day),)], "day string"), [F.asc("day")])
    VersionedTable(spark, f"{root}/set_aside/{day}").publish(feed.where(_on(day)))

    bad = table.read().where(_on(day)).select("obs_id", F.col("updated_at").alias("bad_updated_at"))
    others = O.slim_versions(accepted_records(spark, root, feed)).join(bad.select("obs_id"), "obs_id", "left_semi")
    before = O.latest_per_key(others, ["obs_id"], O.landing_order())
    status = F.when(F.col("fetched_at").isNull(), "removed").otherwise("restored").alias("status")
    report = VersionedTable(spark, f"{root}/undone/{day}")
    report.publish(bad.join(before, "obs_id", "left").select("*", status))
    undone = report.read()
    restored = undone.where("status = 'restored'").drop("bad_updated_at", "status")
    table.replace_groups(undone.select("obs_id"), restored)
    return undone.select("obs_id", "status", "bad_updated_at", "updated_at", "fetched_at")
