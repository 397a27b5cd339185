"""Structured Streaming jobs: feed sync, incremental rescoring, page ingest, sign-up logins.

Every job reads files with a declared schema, handles each micro-batch in
``foreachBatch`` with a keyed upsert into a versioned table, and keeps its
progress in a checkpoint under the shared folder. The upserts are idempotent,
so a batch that is replayed after a failure (written but not yet committed in
the checkpoint) leaves the same table: the stream is effectively exactly-once.

State lives in the target tables, not in a state store: the first-of-taxon
bonus can move to an earlier record that arrives late, which an append-only
streaming aggregate cannot express, so each batch rescores the observers it
touched in batch mode.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.functions.columns import EMAIL_PLACEHOLDER
from fieldtally.operators import directory as D
from fieldtally.operators import normalize, scoring
from fieldtally.operators import observations as O
from fieldtally.operators.observations import latest_per_key
from fieldtally.schemas import OBSERVATION_COLUMNS, TABLES
from fieldtally.sinks.bucketed import KeyedTable
from fieldtally.sinks.keyed import merge
from fieldtally.sources import pages as P


def file_stream(
    spark: SparkSession, source: str, table: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """A file stream of one table's Parquet files, oldest files first."""
    reader = spark.readStream.schema(TABLES[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _empty(spark: SparkSession, schema_or_frame):
    """A typed empty frame, for a stream whose source had no rows."""
    if isinstance(schema_or_frame, DataFrame):
        return schema_or_frame.where(F.lit(False))
    return spark.createDataFrame([], schema_or_frame)


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source needs, then stop."""
    query = (
        stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- feed sync


def upsert_feed_batch(observations: KeyedTable, batch: DataFrame) -> None:
    """Upsert one batch of feed records; only the buckets the batch touches are rewritten."""
    observations.upsert(O.slim_versions(batch), O.landing_order(), O.not_older)


def stream_feed_sync(
    spark: SparkSession,
    source: str,
    root: str,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Keep ``<root>/observations`` equal to the fold of every feed file under ``source``."""
    observations = KeyedTable(spark, f"{root}/observations", ["obs_id"])

    def handle(batch: DataFrame, epoch: int) -> None:
        upsert_feed_batch(observations, batch)

    stream = file_stream(spark, source, "obs_feed", glob, max_files)
    run_to_end(stream, handle, f"{root}/_checkpoints/feed_sync")
    table = observations.read()
    if table is None:
        return _empty(spark, O.current_observations(_empty(spark, TABLES["obs_feed"])))
    return table.select(*OBSERVATION_COLUMNS)


# ---------------------------------------------------------------- incremental rescoring


def stream_incremental_scoring(
    spark: SparkSession,
    source: str,
    root: str,
    bounds: scoring.Bounds,
    run_id: str | None,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame | None:
    """Keep the run's stored scores equal to scoring the current observations, batch by batch.

    Three keyed tables are kept: the observations by id, the same rows bucketed
    by observer, and the run's scores bucketed by observer. A batch touches the
    observers whose records arrived and the observers who held those ids
    before; only their buckets are read and rewritten, and only they are
    rescored. The stored scores say which state of the observations they cover; where they
    are behind (a newer run, other bounds, or bounds used before), all stored observations
    are scored once at the start. A score depends on one observer's records alone, so this equals a
    full rescore, including a first-of-taxon bonus that moves to a late record.
    """
    observations = KeyedTable(spark, f"{root}/observations", ["obs_id"])
    by_observer = KeyedTable(spark, f"{root}/observations_by_observer", ["obs_id"], bucket_by=["user_login"])
    # Scores of another run or other bounds are another table.
    basis = hashlib.sha256(repr((run_id, bounds)).encode()).hexdigest()[:16]
    scores = KeyedTable(spark, f"{root}/run_scores-{basis}", ["obs_id"], bucket_by=["user_login"])

    def rescore(observers: DataFrame) -> None:
        current = by_observer.read_groups(observers)
        if current is not None:
            eligible = scoring.eligible_observations(current.select(*OBSERVATION_COLUMNS), bounds)
            scores.replace_groups(observers, scoring.score_observations(eligible, run_id), covers=by_observer.current_version())

    if run_id is not None and by_observer.exists():
        held = scores.manifest()
        if held is None or held["covers"] != by_observer.current_version():
            observers = by_observer.read().select("user_login")
            if held is not None:
                observers = observers.union(scores.read().select("user_login"))
            rescore(observers.distinct())

    def handle(batch: DataFrame, epoch: int) -> None:
        versions = latest_per_key(O.slim_versions(batch), ["obs_id"], O.landing_order())
        ids = versions.select("obs_id")
        before = observations.read_keys(ids)
        after = merge(before, versions, ["obs_id"], O.not_older)
        logins = after.select("user_login")
        if before is not None:
            logins = logins.unionByName(before.select("user_login"))
        affected = logins.where(F.col("user_login").isNotNull()).distinct()
        kept = by_observer.read_groups(affected)
        rows = after.join(affected, "user_login", "left_semi")
        if kept is not None:
            rows = kept.join(ids, "obs_id", "left_anti").unionByName(rows)
        by_observer.replace_groups(affected, rows)
        if run_id is not None:
            rescore(affected)
        # Written last: until then a repeated batch still finds who held each id before.
        upsert_feed_batch(observations, batch)

    run_to_end(file_stream(spark, source, "obs_feed", glob, max_files), handle, f"{root}/_checkpoints/scoring")
    stored = scores.read()
    if stored is None:
        empty_obs = O.current_observations(_empty(spark, TABLES["obs_feed"]))
        return scoring.empty_scores(scoring.eligible_observations(empty_obs, bounds))
    return stored


# ---------------------------------------------------------------- page ingest


PAGE_COLUMNS = [c for c in normalize.SLIM_COLUMNS if c != "raw_json"]


def page_wins(t: DataFrame, b: DataFrame):
    return (F.col("b._page_at") > F.col("t._page_at")) | (
        (F.col("b._page_at") == F.col("t._page_at")) & (F.col("b._page_id") >= F.col("t._page_id"))
    )


def never(t: DataFrame, b: DataFrame):
    """Insert-only upserts: a stored row is never replaced."""
    return F.lit(False)


def stream_pages_ingest(
    spark: SparkSession, source: str, root: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame | None:
    """Keep ``<root>/observations`` as the slim rows of every element of every parseable page."""
    observations = KeyedTable(spark, f"{root}/observations", ["obs_id"])
    quarantine = KeyedTable(spark, f"{root}/quarantine", ["page_id"])

    def handle(batch: DataFrame, epoch: int) -> None:
        quarantine.upsert(P.quarantined_pages(batch), [F.desc("fetched_at")], never)
        elements = P.page_elements(batch)
        rows = normalize.normalize_slim(elements, keep=("page_id", "fetched_at", "position")).select(
            *PAGE_COLUMNS,
            F.col("fetched_at").alias("_page_at"),
            F.col("page_id").alias("_page_id"),
            F.col("position").alias("_pos"),
        )
        order = [F.desc("_page_at"), F.desc("_page_id"), F.desc("_pos")]
        observations.upsert(rows, order, page_wins)

    run_to_end(file_stream(spark, source, "obs_pages", glob, max_files), handle, f"{root}/_checkpoints/pages")
    table = observations.read()
    if table is None:
        return normalize.normalize_slim(P.page_elements(_empty(spark, TABLES["obs_pages"]))).select(*PAGE_COLUMNS)
    return table.select(*PAGE_COLUMNS)


# ---------------------------------------------------------------- sign-up logins


def stream_signup_logins(
    spark: SparkSession,
    source: str,
    root: str,
    placeholder: str = EMAIL_PLACEHOLDER,
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame | None:
    """Insert each arriving sign-up into ``<root>/user_login``; a later address collision is rejected.

    Sign-ups only insert. Within a batch the earliest sign-up (then smallest id)
    keeps a contested address; an address already in the directory wins over
    the batch. ``<root>/user_login_addresses`` names the holder of each address
    in lower case, so a batch reads only the buckets of its own ids and addresses.
    """
    directory = KeyedTable(spark, f"{root}/user_login", ["user_id"])
    addresses = KeyedTable(spark, f"{root}/user_login_addresses", ["address"])
    rejects = KeyedTable(spark, f"{root}/user_login_rejects", ["user_id"])

    def held_addresses(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("email") != F.lit(placeholder))
        return rows.select(F.lower("email").alias("address"), F.col("user_id").alias("holder"))

    if directory.exists() and not addresses.exists():
        addresses.upsert(held_addresses(directory.read()), [F.asc("holder")])

    def handle(batch: DataFrame, epoch: int) -> None:
        cand = D.signup_logins(batch, placeholder)
        known = directory.read_keys(cand.select("user_id"))
        if known is not None:
            cand = cand.join(known.select("user_id"), "user_id", "left_anti")
        taken = addresses.read_keys(held_addresses(cand).select("address"))
        clash = None
        if taken is not None:
            # A batch that stopped half-way and is repeated finds its own addresses here: those are no clash.
            other = (F.lower("email") == F.col("address")) & (F.col("user_id") != F.col("holder"))
            clash = cand.join(taken, other, "left_semi")
            cand = cand.join(taken, other, "left_anti")
        kept, rejected = D.split_email_collisions(cand, placeholder)
        if clash is not None:
            rejected = rejected.unionByName(clash.withColumn("reason", F.lit("duplicate_email")))
        stamp = F.current_timestamp()
        rows = kept.select("user_id", "email", "provider", stamp.alias("created_at"), stamp.alias("updated_at"))
        rejects.upsert(rejected.select("user_id", "email", "provider", "reason"), [F.asc("reason")], never)
        # The directory comes last: until then a repeated batch still finds its sign-ups new.
        addresses.upsert(held_addresses(kept), [F.asc("holder")], never)
        directory.upsert(rows, [F.desc("created_at")], never)

    run_to_end(file_stream(spark, source, "signups", glob, max_files), handle, f"{root}/_checkpoints/signups")
    stored = directory.read()
    if stored is None:
        rows, _ = D.backfill_login_directory(_empty(spark, TABLES["signups"]), placeholder)
        return rows
    return stored
