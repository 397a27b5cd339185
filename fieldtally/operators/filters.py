"""Scope filters for ingest: observer, project, date window, bounding box, changed-since.

Bounds are inclusive and each is optional; only the bounds that are set become
predicates, so a NULL value fails only a bound that exists. Boxes are given by
named edges and do not wrap at the antimeridian.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions import columns as X


@dataclass(frozen=True)
class Scope:
    """What an ingest run selects.

    ``mode`` is one of ``user``, ``project`` or ``trip``; None lets the fields
    choose (a login wins, then a project, then trip).
    """

    user_login: str | None = None
    project: str | None = None
    mode: str | None = None
    d1: dt.date | None = None
    d2: dt.date | None = None
    south: float | None = None
    west: float | None = None
    north: float | None = None
    east: float | None = None
    updated_since: dt.datetime | None = None

    def has_box(self) -> bool:
        return any(v is not None for v in (self.south, self.west, self.north, self.east))

    def has_dates(self) -> bool:
        return self.d1 is not None or self.d2 is not None

    def check(self) -> None:
        """Refuse a box whose edges are inverted or out of range, instead of ignoring it."""
        if self.south is not None and self.north is not None and self.south > self.north:
            raise ValueError("box south edge is north of its north edge")
        for name, v, lim in (("south", self.south, 90), ("north", self.north, 90), ("west", self.west, 180), ("east", self.east, 180)):
            if v is not None and not -lim <= v <= lim:
                raise ValueError(f"box {name} edge {v} is out of range")

    def resolved_mode(self) -> str:
        if self.user_login is not None:
            return "user"
        if self.mode is not None:
            if self.mode.lower() not in ("user", "project", "trip"):
                raise ValueError(f"unknown ingest mode {self.mode!r}")
            return self.mode.lower()
        if self.project is not None:
            return "project"
        return "trip"


def filter_user(obs: DataFrame, login: str, login_col: str = "user_login") -> DataFrame:
    return obs.where(F.col(login_col) == F.lit(login))


def project_ids(members: DataFrame, slug: str) -> DataFrame:
    """Distinct observation ids of one project (slug matched exactly)."""
    return members.where(F.col("project_slug") == F.lit(slug)).select("obs_id").distinct()


def filter_project(obs: DataFrame, members: DataFrame, slug: str, id_col: str = "obs_id") -> DataFrame:
    """Rows whose id is a member of the project; a repeated membership row does not repeat a row."""
    ids = project_ids(members, slug).withColumnRenamed("obs_id", "_pid")
    return obs.join(ids, obs[id_col] == ids["_pid"], "left_semi")


def date_predicates(day: Column, d1, d2) -> list[Column]:
    out = []
    if d1 is not None:
        out.append(day >= F.lit(d1))
    if d2 is not None:
        out.append(day <= F.lit(d2))
    return out


def _utc_midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def instant_date_predicates(ts: Column, d1, d2) -> list[Column]:
    """Inclusive UTC-day bounds on an instant, as plain comparisons of the column.

    ``utc_day(ts) >= d1`` is ``ts >= d1 00:00 UTC`` and ``utc_day(ts) <= d2`` is
    ``ts < (d2 + 1 day) 00:00 UTC``; written this way the bounds can reach a
    Parquet scan of a stored table.
    """
    out = []
    if d1 is not None:
        out.append(ts >= F.lit(_utc_midnight(d1)))
    if d2 is not None:
        out.append(ts < F.lit(_utc_midnight(d2 + dt.timedelta(days=1))))
    return out


def box_predicates(lat: Column, lng: Column, south=None, west=None, north=None, east=None) -> list[Column]:
    out = []
    if south is not None:
        out.append(lat >= F.lit(south))
    if north is not None:
        out.append(lat <= F.lit(north))
    if west is not None:
        out.append(lng >= F.lit(west))
    if east is not None:
        out.append(lng <= F.lit(east))
    return out


def _apply(df: DataFrame, preds: list[Column]) -> DataFrame:
    for p in preds:
        df = df.where(p)
    return df


def filter_date_window(obs: DataFrame, d1=None, d2=None, ts_col: str = "observed_at") -> DataFrame:
    return _apply(obs, instant_date_predicates(F.col(ts_col), d1, d2))


def filter_bbox(obs: DataFrame, south=None, west=None, north=None, east=None) -> DataFrame:
    return _apply(obs, box_predicates(F.col("latitude"), F.col("longitude"), south, west, north, east))


def filter_updated_since(obs: DataFrame, since, col: str = "updated_at") -> DataFrame:
    if since is None:
        return obs
    return obs.where(F.col(col) >= F.lit(since))


def select_scope(obs: DataFrame, members: DataFrame | None, scope: Scope, id_col: str = "obs_id") -> DataFrame:
    """The main ingest's scope: one mode at a time.

    User and project modes ignore the box and dates; the changed-since bound
    applies to every mode. Trip mode needs dates or a box and refuses to run
    unfiltered.
    """
    mode = scope.resolved_mode()
    scope.check()
    if mode == "user":
        if scope.user_login is None:
            raise ValueError("user mode needs a login")
        out = filter_user(obs, scope.user_login)
    elif mode == "project":
        if scope.project is None or members is None:
            raise ValueError("project mode needs a project slug and the membership table")
        out = filter_project(obs, members, scope.project, id_col)
    else:
        if not (scope.has_dates() or scope.has_box()):
            raise ValueError("trip mode needs a date window or a box")
        out = filter_bbox(filter_date_window(obs, scope.d1, scope.d2), scope.south, scope.west, scope.north, scope.east)
    return filter_updated_since(out, scope.updated_since)


def combined_scope(obs: DataFrame, members: DataFrame | None, scope: Scope, id_col: str = "obs_id") -> DataFrame:
    """The incremental sync's scope: project, dates and box always combined."""
    scope.check()
    out = obs
    if scope.project is not None:
        if members is None:
            raise ValueError("a project scope needs the membership table")
        out = filter_project(out, members, scope.project, id_col)
    out = filter_bbox(filter_date_window(out, scope.d1, scope.d2), scope.south, scope.west, scope.north, scope.east)
    return filter_updated_since(out, scope.updated_since)
