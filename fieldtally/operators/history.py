"""Periods in which an observation's stored observer, taxon and grade stayed the same."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.functions import columns as X
from fieldtally.operators.normalize import slim_columns
from fieldtally.operators.observations import latest_per_key

STATE = ["user_login", "taxon_id", "quality_grade"]
HISTORY_COLUMNS = ["obs_id", "valid_from", "valid_to", *STATE]


def states(feed: DataFrame) -> DataFrame:
    """``obs_id, valid_from`` and the state that each landing gave an observation.

    Of several records of one observation that landed at the same instant, the last updated counts, then the one with the
    greatest values.
    """
    slim = slim_columns()
    rows = feed.select(
        slim["obs_id"].alias("obs_id"),
        F.col("fetched_at").alias("valid_from"),
        *[slim[c].alias(c) for c in STATE],
        X.to_instant("updated_at").alias("_updated"),
    )
    order = [F.desc_nulls_last(c) for c in ("_updated", *STATE)]
    return latest_per_key(rows, ["obs_id", "valid_from"], order).drop("_updated")


def periods(landed: DataFrame) -> DataFrame:
    """Join states (one row per obs_id and valid_from) that don't differ from the one before into periods.

    A null equals a null. The last period of an observation is open: its ``valid_to`` is null.
    """
    by_time = Window.partitionBy("obs_id").orderBy("valid_from")
    state = F.struct(*STATE)
    begins = landed.withColumn("_before", F.lag(state).over(by_time)).where(~state.eqNullSafe(F.col("_before")))
    return begins.withColumn("valid_to", F.lead("valid_from").over(by_time)).select(*HISTORY_COLUMNS)
