"""Streamed scoring that follows the run ledger.

The feed and the ledger are read as one stream. Every landed version of a record is kept, so a run can be scored as of
any time: an earlier run over what had landed when the next one started, the newest run over everything. A batch scores
again only what it can change:

- a run that the ledger names for the first time: all observers;
- a run that has ended by it: observers with records that landed since the next run's start;
- a run that new records fall into: the observers that hold these records, or held them before.

So the result does not depend on how the two inputs are cut into batches or which of them is ahead. The ledger is stored
last: a batch that is repeated after a stop finds the same changes again and leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.operators import observations as O
from fieldtally.operators import scoring
from fieldtally.schemas import OBSERVATION_COLUMNS, TABLES
from fieldtally.sinks.bucketed import KeyedTable
from fieldtally.streaming.jobs import file_stream, never, run_to_end


class Turn(NamedTuple):
    """The time in which a run is the newest; ``end`` is None for the run that still is."""

    run_id: str
    start: dt.datetime
    end: dt.datetime | None


def turns(ledger: DataFrame) -> DataFrame:
    """``run_id, start, end`` of every run that is or was the newest, by its start.

    Of runs with one start the greatest id counts; runs without a start never are the newest. The window orders the
    ledger only, which has one row per scoring run.
    """
    newest = ledger.where(F.col("started_at").isNotNull()).groupBy("started_at").agg(F.max("id").alias("run_id"))
    end = F.lead("started_at").over(Window.orderBy("started_at"))
    return newest.select("run_id", F.col("started_at").alias("start"), end.alias("end"))


class RunScores:
    """Stored versions, ledger and scores under one folder."""

    def __init__(self, spark: SparkSession, root: str, bounds: scoring.Bounds):
        self.spark, self.root, self.bounds = spark, root, bounds
        self.basis = hashlib.sha256(repr(bounds).encode()).hexdigest()[:16]
        self.versions = KeyedTable(spark, f"{root}/versions", ["obs_id", "version"], bucket_by=["obs_id"])
        self.holders = KeyedTable(spark, f"{root}/holders", ["user_login", "obs_id"], bucket_by=["user_login"])
        self.ledger = KeyedTable(spark, f"{root}/ledger", ["id"])

    def scores(self, run_id: str) -> KeyedTable:
        """One run's scores under the present bounds."""
        folder = hashlib.sha256(run_id.encode()).hexdigest()[:24]
        return KeyedTable(self.spark, f"{self.root}/scores-{self.basis}/{folder}", ["obs_id"], bucket_by=["user_login"])

    def _score(self, turn: Turn, observers: DataFrame | None) -> None:
        """Replace the run's scores of these observers, or of all."""
        if observers is None:
            everyone = self.holders.read()
            if everyone is None:
                return
            observers, history = everyone.select("user_login").distinct(), self.versions.read()
        else:
            ids = self.holders.read_groups(observers).select("obs_id").distinct()
            history = self.versions.read_groups(ids)
        if turn.end is not None:
            history = history.where(F.col("fetched_at") < F.lit(turn.end))
        current = O.latest_per_key(history, ["obs_id"], O.landing_order()).join(observers, "user_login", "left_semi")
        eligible = scoring.eligible_observations(current.select(*OBSERVATION_COLUMNS), self.bounds)
        self.scores(turn.run_id).replace_groups(observers, scoring.score_observations(eligible, turn.run_id))

    def _holders_of(self, ids: DataFrame) -> DataFrame:
        """Everyone who is or was named as the observer of these records (obs_id, since), with the earliest ``since``."""
        history = self.versions.read_groups(ids).join(ids, "obs_id").where(F.col("user_login").isNotNull())
        return history.groupBy("user_login").agg(F.min("since").alias("since"))

    def take(self, feed: DataFrame, runs: DataFrame) -> None:
        """Bring all stored scores up to date with one batch of records and ledger rows."""
        rows = O.slim_versions(feed)
        rows = rows.withColumn("version", F.xxhash64(*rows.columns))
        self.versions.upsert(rows, [F.asc("version")], never)
        named = rows.where(F.col("user_login").isNotNull()).select("user_login", "obs_id")
        self.holders.upsert(named, [F.asc("obs_id")], never)
        ids = rows.groupBy("obs_id").agg(F.min("fetched_at").alias("since"))
        first = ids.agg(F.min("since")).first()[0]
        changed = None if first is None else self._holders_of(ids).persist()

        stored = self.ledger.read()
        before = {} if stored is None else {t["run_id"]: t["end"] for t in turns(stored).collect()}
        ledger = runs if stored is None else stored.unionByName(runs)
        for turn in (Turn(*t) for t in turns(ledger.distinct()).orderBy("start").collect()):
            if turn.run_id not in before:
                self._score(turn, None)
                continue
            parts = []
            if before[turn.run_id] != turn.end:
                late = self.versions.read().where(F.col("fetched_at") >= F.lit(turn.end))
                parts.append(self._holders_of(late.groupBy("obs_id").agg(F.min("fetched_at").alias("since"))))
            if first is not None and (turn.end is None or first < turn.end):
                parts.append(changed if turn.end is None else changed.where(F.col("since") < F.lit(turn.end)))
            if parts:
                self._score(turn, reduce(DataFrame.union, parts).select("user_login").distinct())
        if changed is not None:
            changed.unpersist()
        self.ledger.upsert(runs, [F.desc_nulls_last("started_at")])

    def catch_up(self) -> None:
        """Score every run again that has no complete scores under the present bounds."""
        settings = KeyedTable(self.spark, f"{self.root}/settings", ["name"])
        used = settings.read()
        if used is not None and used.where(F.col("value") == self.basis).count():
            return
        ledger = self.ledger.read()
        for turn in [] if ledger is None else turns(ledger).collect():
            self._score(Turn(*turn), None)
        settings.upsert(self.spark.createDataFrame([("bounds", self.basis)], "name string, value string"), [F.asc("value")])

    def read(self) -> DataFrame:
        """The scores of all runs that are or were the newest."""
        ledger = self.ledger.read()
        found = [self.scores(t["run_id"]).read() for t in ([] if ledger is None else turns(ledger).collect())]
        found = [f for f in found if f is not None]
        if not found:
            nothing = O.current_observations(self.spark.createDataFrame([], TABLES["obs_feed"]))
            return scoring.empty_scores(scoring.eligible_observations(nothing, self.bounds))
        return reduce(DataFrame.unionByName, found)


def stream_score_across_runs(
    spark: SparkSession,
    source: str,
    root: str,
    bounds: scoring.Bounds,
    feed_glob: str = "obs_feed*.parquet",
    runs_glob: str = "score_runs*.parquet",
    max_files: int | None = None,
) -> DataFrame:
    """Keep the scores of every run in the ledger as the feed and the ledger under ``source`` grow."""
    state = RunScores(spark, root, bounds)
    state.catch_up()
    feed = file_stream(spark, source, "obs_feed", feed_glob, max_files)
    runs = file_stream(spark, source, "score_runs", runs_glob, max_files)
    record, run = F.struct(*feed.columns).alias("record"), F.struct(*runs.columns).alias("run")
    both = feed.select(record).unionByName(runs.select(run), allowMissingColumns=True)

    def handle(batch: DataFrame, epoch: int) -> None:
        state.take(batch.where("record is not null").select("record.*"), batch.where("run is not null").select("run.*"))

    run_to_end(both, handle, f"{root}/_checkpoints/run_scores")
    return state.read()
