"""Declared schemas of the input tables and of the observation payload.

Nothing is inferred: every read names its types, so a malformed file fails at
the scan instead of silently changing a column's type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

ANCESTOR = T.StructType([T.StructField("rank", T.StringType()), T.StructField("name", T.StringType())])

# One observation record as the API returns it (and as obs_feed stores it).
RECORD_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("observed_on", T.StringType()),
    T.StructField("time_observed_at", T.StringType()),
    T.StructField("observed_on_details", T.StructType([T.StructField("date", T.StringType())])),
    T.StructField("user", T.StructType([T.StructField("id", T.LongType()), T.StructField("login", T.StringType())])),
    T.StructField(
        "taxon",
        T.StructType(
            [
                T.StructField("id", T.LongType()),
                T.StructField("name", T.StringType()),
                T.StructField("rank", T.StringType()),
                T.StructField("rank_level", T.DoubleType()),
                T.StructField("ancestors", T.ArrayType(ANCESTOR)),
            ]
        ),
    ),
    T.StructField("quality_grade", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("geojson", T.StructType([T.StructField("coordinates", T.ArrayType(T.DoubleType()))])),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("cached_votes_total", T.IntegerType()),
    T.StructField("faves_count", T.IntegerType()),
    T.StructField("num_identification_agreements", T.IntegerType()),
    T.StructField("num_identification_disagreements", T.IntegerType()),
    T.StructField("captive", T.BooleanType()),
    T.StructField("photos", T.ArrayType(T.StructType([T.StructField("url", T.StringType())]))),
    T.StructField("sounds", T.StringType()),
    T.StructField("ofvs", T.StringType()),
]
RECORD = T.StructType(RECORD_FIELDS)

OBS_FEED = T.StructType(RECORD_FIELDS + [T.StructField("fetched_at", T.TimestampType())])

# A landed page body: the envelope keeps each result element as raw JSON text.
PAGE_ENVELOPE = T.StructType(
    [
        T.StructField("results", T.ArrayType(T.StringType())),
        T.StructField("_corrupt", T.StringType()),
    ]
)

TABLES: dict[str, T.StructType] = {
    "obs_feed": OBS_FEED,
    "obs_pages": T.StructType(
        [
            T.StructField("page_id", T.LongType()),
            T.StructField("fetched_at", T.TimestampType()),
            T.StructField("source", T.StringType()),
            T.StructField("body", T.StringType()),
        ]
    ),
    "project_members": T.StructType(
        [
            T.StructField("project_slug", T.StringType()),
            T.StructField("obs_id", T.LongType()),
            T.StructField("added_at", T.TimestampType()),
        ]
    ),
    "roster": T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("display_name", T.StringType()),
            T.StructField("login", T.StringType()),
            T.StructField("is_adult", T.BooleanType()),
            T.StructField("exclude_from_scoring", T.BooleanType()),
        ]
    ),
    "identities": T.StructType(
        [
            T.StructField("user_id", T.StringType()),
            T.StructField("provider", T.StringType()),
            T.StructField("provider_uid", T.StringType()),
            T.StructField("active", T.BooleanType()),
        ]
    ),
    "trip_windows": T.StructType(
        [
            T.StructField("trip_key", T.StringType()),
            T.StructField("start_date", T.DateType()),
            T.StructField("end_date", T.DateType()),
        ]
    ),
    "filter_config": T.StructType(
        [
            T.StructField("id", T.BooleanType()),
            T.StructField("mode", T.StringType()),
            T.StructField("d1", T.DateType()),
            T.StructField("d2", T.DateType()),
            T.StructField("swlat", T.DoubleType()),
            T.StructField("swlng", T.DoubleType()),
            T.StructField("nelat", T.DoubleType()),
            T.StructField("nelng", T.DoubleType()),
        ]
    ),
    "score_runs": T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("started_at", T.TimestampType()),
            T.StructField("ended_at", T.TimestampType()),
            T.StructField("ingested_count", T.LongType()),
            T.StructField("assignment_id", T.StringType()),
        ]
    ),
    "daily_scores": T.StructType(
        [
            T.StructField("score_date", T.DateType()),
            T.StructField("roster_id", T.StringType()),
            T.StructField("student_id", T.StringType()),
            T.StructField("person_id", T.StringType()),
            T.StructField("points", T.DecimalType(18, 4)),
        ]
    ),
    "score_entries": T.StructType(
        [
            T.StructField("score_run_id", T.StringType()),
            T.StructField("student_id", T.StringType()),
            T.StructField("total_points", T.DecimalType(18, 4)),
            T.StructField("breakdown_json", T.StringType()),
        ]
    ),
    "signups": T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("raw_user_meta_data", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
}

# The keyed observation table that scoring reads (one row per observation id).
OBSERVATION_COLUMNS = [
    "obs_id",
    "user_id",
    "user_login",
    "taxon_id",
    "observed_at",
    "created_at",
    "updated_at",
    "latitude",
    "longitude",
    "quality_grade",
]

# Stored per-observation scores, partitioned by run.
SCORE_COLUMNS = ["run_id", "user_login", "obs_id", "taxon_id", "points", "observed_at", "created_at"]

POINTS = T.DecimalType(18, 4)
