"""Scoring: pick the run, admit observations, number taxa, award points.

Points per eligible observation are 1, plus 1 for research grade, plus 1 for
the observer's first eligible record of that taxon. The first record is the
one with the earliest ``observed_at``, then ``created_at`` (NULLs last), then
the smallest id; a NULL taxon is one group per observer and can earn the bonus.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions import columns as X
from fieldtally.operators import filters
from fieldtally.operators.ranking import row_number_within
from fieldtally.schemas import POINTS
from fieldtally.sources.tables import select_rows


@dataclass(frozen=True)
class Bounds:
    """Optional inclusive scoring bounds; ``None`` means no bound on that edge."""

    d1: dt.date | None = None
    d2: dt.date | None = None
    south: float | None = None
    west: float | None = None
    north: float | None = None
    east: float | None = None

    @classmethod
    def from_config(cls, config: DataFrame) -> Bounds:
        """Bounds of the active config row (``id`` true); no such row means no bounds.

        The config table holds at most one active row, so one row reaches the driver.
        """
        rows = config.where(F.col("id")).select("d1", "d2", "swlat", "swlng", "nelat", "nelng").limit(1).collect()
        if not rows:
            return cls()
        r = rows[0]

        def num(v):
            return None if v is None or v != v else float(v)

        return cls(r["d1"], r["d2"], num(r["swlat"]), num(r["swlng"]), num(r["nelat"]), num(r["nelng"]))

    def date_predicates(self, ts: Column) -> list[Column]:
        """Inclusive UTC-day bounds on an instant column (pushable comparisons)."""
        return filters.instant_date_predicates(ts, self.d1, self.d2)

    def box_predicates(self, lat: Column, lng: Column) -> list[Column]:
        return filters.box_predicates(lat, lng, self.south, self.west, self.north, self.east)


def apply_all(df: DataFrame, predicates: list[Column]) -> DataFrame:
    for p in predicates:
        df = df.where(p)
    return df


# ---------------------------------------------------------------- runs


def run_order() -> list[Column]:
    """Newest run first: greatest start (NULL starts last), then greatest id."""
    return [F.desc_nulls_last("started_at"), F.desc("id")]


def latest_run(runs: DataFrame) -> DataFrame:
    """The newest run, one row or none. It need not have ended."""
    return runs.orderBy(*run_order()).limit(1).select("id", "started_at", "ended_at")


def latest_run_id(runs: DataFrame) -> str | None:
    row = latest_run(runs).select("id").first()
    return None if row is None else row["id"]


def recent_runs(runs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest ledger rows with a 1-based position (a top-k: at most k rows are ranked)."""
    top = select_rows(runs, order=run_order(), limit=k)
    return top.select(
        F.row_number().over(Window.orderBy(*run_order())).cast("int").alias("position"),
        "id",
        "started_at",
        "ended_at",
        "ingested_count",
        "assignment_id",
    )


# ---------------------------------------------------------------- eligibility


ELIGIBLE_COLUMNS = [
    "obs_id",
    "user_login",
    "taxon_id",
    "observed_at",
    "created_at",
    "latitude",
    "longitude",
    "quality_grade",
]


def eligible_observations(obs: DataFrame, bounds: Bounds) -> DataFrame:
    """Observations the config admits: a login (empty text counts) and every set bound.

    Only the bounds that are set become predicates, so a NULL value fails only
    a bound that exists. Boxes do not wrap at the antimeridian.
    """
    kept = obs.where(F.col("user_login").isNotNull())
    kept = apply_all(kept, bounds.date_predicates(F.col("observed_at")))
    kept = apply_all(kept, bounds.box_predicates(F.col("latitude"), F.col("longitude")))
    return kept.select(*ELIGIBLE_COLUMNS)


def taxon_order() -> list[Column]:
    return [F.asc_nulls_last("observed_at"), F.asc_nulls_last("created_at"), F.asc("obs_id")]


def first_of_taxon(eligible: DataFrame) -> DataFrame:
    """``seq`` = 1, 2, ... of each observer's records of a taxon in time order."""
    numbered = row_number_within(eligible, ["user_login", "taxon_id"], taxon_order(), name="seq")
    return numbered.select("obs_id", "user_login", "taxon_id", F.col("seq").cast("int").alias("seq"))


def first_record_ids(eligible: DataFrame) -> DataFrame:
    """Id of the first record per (observer, taxon), as one aggregate.

    ``min`` over a struct ordered like :func:`taxon_order` combines map-side, so
    a very active observer never lands in one task.
    """
    key = F.struct(
        F.col("observed_at").isNull().alias("o_null"),
        F.col("observed_at").alias("o"),
        F.col("created_at").isNull().alias("c_null"),
        F.col("created_at").alias("c"),
        F.col("obs_id").alias("id"),
    )
    return eligible.groupBy("user_login", "taxon_id").agg(F.min(key)["id"].alias("obs_id"))


def with_points(eligible: DataFrame) -> DataFrame:
    """Eligible observations with their ``research`` and ``first`` bonus (0 or 1) and ``points``."""
    firsts = first_record_ids(eligible).select("obs_id", F.lit(1).alias("_first"))
    scored = eligible.join(firsts, "obs_id", "left").select(
        *eligible.columns,
        F.when(X.is_research("quality_grade"), 1).otherwise(0).alias("research"),
        F.coalesce("_first", F.lit(0)).alias("first"),
    )
    return scored.withColumn("points", (F.lit(1) + F.col("research") + F.col("first")).cast(POINTS))


def score_observations(eligible: DataFrame, run_id: str) -> DataFrame:
    """One score row per eligible observation for run ``run_id``."""
    return with_points(eligible).select(
        F.lit(run_id).alias("run_id"), "user_login", "obs_id", "taxon_id", "points", "observed_at"
    )


def empty_scores(eligible: DataFrame) -> DataFrame:
    """A typed empty score frame, for a ledger with no run."""
    return score_observations(eligible.where(F.lit(False)), "")


def filter_run(scores: DataFrame, run_id: str | None) -> DataFrame:
    """Rows of one run; empty when there is no run."""
    if run_id is None:
        return scores.where(F.lit(False))
    return scores.where(F.col("run_id") == F.lit(run_id))
