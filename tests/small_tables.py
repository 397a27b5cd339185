"""A complete set of small made-up tables, on which every board can be worked out by hand.

Scoring admits 10 to 12 November and latitudes 9 to 10. Ana's records 1, 2 and 3 and Bo's records 4 and 5 are eligible:

=== ===== ===== ======== ================ ======
id  who   taxon grade    observed         points
=== ===== ===== ======== ================ ======
1   ana   10    research 10 Nov 08:00     3: first of the taxon, research
2   ana   10    needs_id 10 Nov 09:00     1: research in an older version only
3   ana   10    research 11 Nov 08:00     2
4   bo    10    needs_id 12 Nov 23:59     2: first of the taxon
5   bo    none  casual   10 Nov 07:00     2: first without a taxon
=== ===== ===== ======== ================ ======

Record 6 (bo, taxon 20) is a day late, 7 (ana, taxon 30) too far north, and 8 has no observer.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from fieldtally.schemas import TABLES


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2025, 11, day, hour, minute, tzinfo=dt.timezone.utc)


def _record(obs_id, login, taxon, grade, observed, latitude=9.5, landed=15):
    given = {
        "id": obs_id,
        "created_at": observed.isoformat(),
        "updated_at": at(landed).isoformat(),
        "time_observed_at": observed.isoformat(),
        "user": (len(login), login) if login else None,
        "taxon": (taxon, f"taxon {taxon}", "species", 10.0, []) if taxon else None,
        "quality_grade": grade,
        "latitude": latitude,
        "longitude": -84.5,
        "fetched_at": at(landed),
    }
    return tuple(given.get(f.name) for f in TABLES["obs_feed"])


def _points(rows):
    return [(None if d is None else dt.date(2025, 11, d), a, b, c, None if p is None else Decimal(p)) for d, a, b, c, p in rows]


ROWS = {
    "obs_feed": [
        _record(1, "ana", 10, "research", at(10, 8)),
        _record(2, "ana", 10, "research", at(10, 9), landed=14),
        _record(2, "ana", 10, "needs_id", at(10, 9)),
        _record(3, "ana", 10, "research", at(11, 8)),
        _record(4, "bo", 10, "needs_id", at(12, 23, 59)),
        _record(5, "bo", None, "casual", at(10, 7)),
        _record(6, "bo", 20, "research", at(13)),
        _record(7, "ana", 30, "research", at(11), latitude=10.1),
        _record(8, None, 10, "research", at(11)),
    ],
    "filter_config": [
        (False, "old", None, None, None, None, None, None),
        (True, "trip", dt.date(2025, 11, 10), dt.date(2025, 11, 12), 9.0, None, 10.0, None),
    ],
    "score_runs": [
        ("r1", at(1), at(1, 1), 7, None),
        ("r2", at(9), None, None, None),
        ("r3", at(9), None, 8, "x"),
        ("r4", None, None, None, None),
    ],
    "roster": [
        ("a", "Ana", "ana", False, False),
        ("b", "Bo", "bo", None, None),
        ("t", "Tea", "tea", True, False),
        ("x", "Xi", "xi", False, True),
    ],
    "identities": [
        ("a", "inat", "ana", True),
        ("b", "inat", "bo", None),
        ("t", "inat", "tea", True),
        ("x", "inat", "xi", False),
        ("a", "google", "ana@example.org", True),
    ],
    "trip_windows": [
        ("cloudforest-nov-2025", dt.date(2025, 11, 10), dt.date(2025, 11, 12)),
        ("other", dt.date(2025, 11, 13), dt.date(2025, 11, 13)),
    ],
    "daily_scores": _points(
        [
            (10, "a", None, None, "4.5"),
            (10, "a", None, None, "0.25"),
            (10, "b", "a", None, "5"),
            (10, "t", None, None, "9"),
            (12, "b", None, "b", "1"),
            (13, "a", None, None, "20"),
            (None, "a", None, None, "50"),
        ]
    ),
    "score_entries": [
        ("r3", "a", Decimal("5.5"), '{"D":2,"O":3,"U":1,"RG":1,"assists_count":4,"novelty_sum":0.5,"rarity_sum":1.25}'),
        ("r3", "a", Decimal("1"), "{}"),
        ("r3", "b", Decimal("2"), None),
        ("r3", "t", Decimal("7"), '{"O":2}'),
        ("r3", "x", Decimal("9"), '{"O":9}'),
        ("r1", "b", Decimal("100"), '{"O":100}'),
    ],
    "signups": [
        ("a", "ana@example.org", '{"provider":"google"}', at(1)),
        ("b", None, '{"email":"bo@example.org"}', at(2)),
        ("c", "ANA@example.org", None, at(3)),
        ("t", "  ", None, at(4)),
    ],
    "project_members": [],
    "obs_pages": [],
}


def write_small_tables(spark: SparkSession, folder: str) -> str:
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
