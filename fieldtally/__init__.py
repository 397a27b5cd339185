"""Observation scoring and leaderboards on Spark.

Raw observation records (nested JSON, as an observation API returns them) are
flattened, upserted by key, filtered by observer, project, date and area, scored
in repeatable runs and turned into overall, daily and trip rankings, with
participant rosters, stored snapshots and data-integrity checks.

Layout:

- ``functions``: ``Column -> Column`` helpers (time parsing, coordinates, labels).
- ``sources``: table readers with declared schemas, landed API pages.
- ``operators``: ``DataFrame -> DataFrame`` building blocks (normalize, filter,
  score, rank, boards, directory, audit).
- ``sinks``: versioned and keyed tables, per-run score partitions, snapshots.
- ``streaming``: Structured Streaming jobs with ``foreachBatch`` upserts.
- ``plans``: runnable jobs of ``(spark, tables_dir)`` that read the input tables
  and compose the operators.
"""

__version__ = "0.1.0"
