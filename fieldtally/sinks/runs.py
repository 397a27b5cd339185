"""Stored scores, partitioned by run, and the board snapshots built from them.

Scores live in ``<scores>/run_id=<id>/``. Rescoring a run replaces that one
directory, so the run's old rows are cleared even when the new result is
empty, and other runs are untouched. Readers that need a consistent view read
the snapshots, which are versioned tables (see :mod:`fieldtally.sinks.versioned`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldtally.schemas import POINTS
from fieldtally.sinks.versioned import VersionedTable, move, path_exists, written_rows

STORED_SCORES = T.StructType(
    [
        T.StructField("user_login", T.StringType()),
        T.StructField("obs_id", T.LongType()),
        T.StructField("taxon_id", T.LongType()),
        T.StructField("points", POINTS),
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
    ]
)


def run_dir(scores_path: str, run_id: str) -> str:
    safe = run_id.replace("%", "%25").replace("/", "%2F").replace("=", "%3D")
    return f"{scores_path.rstrip('/')}/run_id={safe}"


def replace_run(scores_path: str, run_id: str, rows: DataFrame, written_at=None) -> int:
    """Replace one run's stored rows with ``rows`` and return how many were written.

    The old rows stay readable until the new ones are complete; then the folders are
    renamed. Readers skip folders whose name begins with an underscore. The count comes
    from the written files' footers, not from a second scan.
    """
    stamp = F.current_timestamp() if written_at is None else F.lit(written_at).cast("timestamp")
    out = rows.select("user_login", "obs_id", "taxon_id", "points", "observed_at", stamp.alias("created_at"))
    target = run_dir(scores_path, run_id)
    spark, base, name = rows.sparkSession, scores_path.rstrip("/"), uuid.uuid4().hex[:12]
    out.write.parquet(f"{base}/_new-{name}")
    if path_exists(spark, target):
        move(spark, target, f"{base}/_replaced-{name}")
    move(spark, f"{base}/_new-{name}", target)
    return written_rows(spark, target)


def read_scores(spark: SparkSession, scores_path: str) -> DataFrame:
    """Every stored run; ``run_id`` comes from the directory names."""
    return spark.read.schema(STORED_SCORES).option("basePath", scores_path).parquet(scores_path).select(
        "run_id", "user_login", "obs_id", "taxon_id", "points", "observed_at", "created_at"
    )


class Snapshots:
    """The stored overall and daily boards, each a versioned table."""

    def __init__(self, spark: SparkSession, root: str):
        self.overall = VersionedTable(spark, f"{root.rstrip('/')}/overall")
        self.daily = VersionedTable(spark, f"{root.rstrip('/')}/daily")


def duplicate_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Key values that occur more than once (NULLs compare equal, as ``groupBy`` groups them)."""
    return df.groupBy(*key).count().where(F.col("count") > 1)


def refresh_overall(snapshots: Snapshots, board: DataFrame) -> int:
    """Publish a new overall snapshot; readers switch only after the write commits."""
    return snapshots.overall.publish(board)


def refresh_daily(snapshots: Snapshots, board: DataFrame) -> int | None:
    """Publish a new daily snapshot only when (login, day) is unique; otherwise keep the old one.

    The board is computed once: it is written as an unpublished version, the
    check reads the written files, and readers switch only when it passes.
    Returns the new version, or None when the check failed.
    """
    version = snapshots.daily.write(board)
    written = snapshots.daily.read_unpublished(version)
    if duplicate_keys(written, ["user_login", "day_utc"]).limit(1).count() > 0:
        return None
    snapshots.daily.commit(version)
    return version
