"""Flatten raw observation records to table rows.

Two mappings exist, and they differ on purpose:

* the **wide** row of the main ingest (31 columns): falsy values such as an id of
  0 or an empty login become NULL, counts default to 0, coordinates come from a
  two-element GeoJSON point or else the ``"lat,lng"`` location text;
* the **slim** row of the incremental sync (11 columns): values are kept as
  given, the observation time prefers the calendar date, and each coordinate
  falls back on its own to the top-level field.

Input frames carry the record fields of :data:`fieldtally.schemas.RECORD`; an
optional ``raw_json`` column holds the original text, otherwise the record is
serialised back to JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions import columns as X
from fieldtally.schemas import RECORD_FIELDS

SLIM_COLUMNS = [
    "obs_id",
    "user_id",
    "user_login",
    "taxon_id",
    "observed_at",
    "updated_at",
    "latitude",
    "longitude",
    "quality_grade",
    "created_at",
    "raw_json",
]

WIDE_COLUMNS = [
    "obs_id",
    "user_id",
    "user_login",
    "observed_on",
    "time_observed_at",
    "created_at",
    "updated_at",
    "latitude",
    "longitude",
    "taxon_id",
    "taxon_name",
    "taxon_rank",
    "taxon_rank_level",
    "taxon_kingdom",
    "taxon_phylum",
    "taxon_class",
    "taxon_order",
    "taxon_family",
    "taxon_genus",
    "quality_grade",
    "is_research",
    "votes",
    "faves",
    "ident_agreements",
    "ident_disagreements",
    "photo_url",
    "photo_count",
    "sound_count",
    "is_captive",
    "ofvs",
    "raw_json",
]


def raw_payload(records: DataFrame) -> Column:
    """The original record text, or the record serialised back to JSON (never NULL)."""
    if "raw_json" in records.columns:
        return F.coalesce(F.col("raw_json"), F.lit("{}"))
    fields = [f.name for f in RECORD_FIELDS if f.name in records.columns]
    return F.to_json(F.struct(*[F.col(f"`{n}`") for n in fields]))


# ---------------------------------------------------------------- slim mapping


def slim_columns() -> dict[str, Column]:
    lat, lng = X.slim_coordinates(F.col("geojson.coordinates"), F.col("latitude"), F.col("longitude"))
    return {
        "obs_id": F.col("id"),
        "user_id": F.col("user.id"),
        "user_login": F.col("user.login"),
        "taxon_id": F.col("taxon.id"),
        "observed_at": X.observed_instant(F.col("observed_on_details.date"), F.col("time_observed_at")),
        "updated_at": X.to_instant_ms("updated_at"),
        "latitude": lat,
        "longitude": lng,
        "quality_grade": F.col("quality_grade"),
        "created_at": X.to_instant_ms("created_at"),
    }


def normalize_slim(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One slim row per input record, repeats kept; ``keep`` passes extra columns through."""
    cols = slim_columns()
    out = [cols[c].alias(c) for c in SLIM_COLUMNS if c != "raw_json"]
    out.insert(SLIM_COLUMNS.index("raw_json"), raw_payload(records).alias("raw_json"))
    return records.select(*out, *[F.col(k) for k in keep])


# ---------------------------------------------------------------- wide mapping


def wide_time_columns() -> dict[str, Column]:
    created = X.to_instant("created_at")
    updated_text = F.col("updated_at")
    updated = F.when(F.coalesce(updated_text != "", F.lit(False)), X.to_instant(updated_text)).otherwise(created)
    return {
        "observed_on": X.to_local_date("observed_on"),
        "time_observed_at": X.to_instant("time_observed_at"),
        "created_at": created,
        "updated_at": updated,
        "observed_at": X.observed_instant(F.col("observed_on_details.date"), F.col("time_observed_at")),
    }


def wide_coordinate_columns() -> dict[str, Column]:
    lat, lng = X.wide_coordinates(F.col("geojson.coordinates"), F.col("location"))
    return {"latitude": lat, "longitude": lng}


def wide_taxon_columns() -> dict[str, Column]:
    cols = {
        "user_id": X.null_if_falsy(F.col("user.id"), 0),
        "user_login": X.null_if_falsy(F.col("user.login"), ""),
        "taxon_id": X.null_if_falsy(F.col("taxon.id"), 0),
        "taxon_name": X.null_if_falsy(F.col("taxon.name"), ""),
        "taxon_rank": X.null_if_falsy(F.col("taxon.rank"), ""),
        "taxon_rank_level": X.null_if_falsy(F.col("taxon.rank_level"), 0.0),
    }
    for rank in X.ANCESTOR_RANKS:
        cols[f"taxon_{rank}"] = X.ancestor_name(F.col("taxon.ancestors"), rank)
    return cols


def wide_media_columns() -> dict[str, Column]:
    ofvs = F.col("ofvs")
    return {
        "quality_grade": F.col("quality_grade"),
        "is_research": X.is_research("quality_grade"),
        "votes": F.coalesce(F.col("cached_votes_total"), F.lit(0)),
        "faves": F.coalesce(F.col("faves_count"), F.lit(0)),
        "ident_agreements": F.coalesce(F.col("num_identification_agreements"), F.lit(0)),
        "ident_disagreements": F.coalesce(F.col("num_identification_disagreements"), F.lit(0)),
        "photo_url": X.photo_url("photos"),
        "photo_count": X.media_count("photos"),
        "sound_count": X.json_array_count("sounds"),
        "is_captive": F.coalesce(F.col("captive"), F.lit(False)),
        "ofvs": F.when(ofvs.isNull() | (ofvs == ""), F.lit("[]")).otherwise(ofvs),
    }


def wide_columns() -> dict[str, Column]:
    cols: dict[str, Column] = {"obs_id": F.col("id")}
    cols.update(wide_time_columns())
    cols.update(wide_coordinate_columns())
    cols.update(wide_taxon_columns())
    cols.update(wide_media_columns())
    return cols


def normalize_wide(
    records: DataFrame, with_observed_at: bool = False, keep: tuple[str, ...] = (), prefer_instant: bool = False
) -> DataFrame:
    """The 31-column wide row of the main ingest, one per input record.

    ``with_observed_at`` appends the stored ``observed_at`` that scoring reads
    (calendar date first, as the incremental sync stores it; ``prefer_instant``
    takes the exact time first instead).
    """
    cols = wide_columns()
    out = [cols[c].alias(c) for c in WIDE_COLUMNS if c != "raw_json"]
    out.append(raw_payload(records).alias("raw_json"))
    if with_observed_at:
        observed = X.observed_instant(
            F.col("observed_on_details.date"), F.col("time_observed_at"), prefer_instant=prefer_instant
        )
        out.append(observed.alias("observed_at"))
    return records.select(*out, *[F.col(k) for k in keep])


def wide_part(records: DataFrame, part: dict[str, Column]) -> DataFrame:
    """``obs_id, fetched_at`` plus one group of wide columns, for checking a mapping alone."""
    return records.select(F.col("id").alias("obs_id"), "fetched_at", *[c.alias(n) for n, c in part.items()])


# ---------------------------------------------------------------- validation


def timestamp_rejects(records: DataFrame) -> DataFrame:
    """Records whose created or updated text is present but is not a valid instant.

    ``reason`` names the bad field, or ``both``. NULL texts are not errors.
    """
    bad_created = F.col("created_at").isNotNull() & ~X.is_iso_instant("created_at")
    bad_updated = F.col("updated_at").isNotNull() & ~X.is_iso_instant("updated_at")
    reason = (
        F.when(bad_created & bad_updated, "both").when(bad_created, "created_at").when(bad_updated, "updated_at")
    )
    return records.where(bad_created | bad_updated).select(
        F.col("id").alias("obs_id"), "fetched_at", reason.alias("reason")
    )


def valid_timestamps(records: DataFrame) -> DataFrame:
    """The complement of :func:`timestamp_rejects`: records that may go on to the upsert."""
    ok_created = F.col("created_at").isNull() | X.is_iso_instant("created_at")
    ok_updated = F.col("updated_at").isNull() | X.is_iso_instant("updated_at")
    return records.where(ok_created & ok_updated)
