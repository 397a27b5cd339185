"""Intermediate tables of the training-data operators, kept on shared storage."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.session import new_workspace, prepare


def text_session(spark: SparkSession, batch_rows: int = 1000) -> SparkSession:
    """Session settings for jobs that hand whole texts to Python workers.

    Texts can be long, so an Arrow batch sent to Python holds few of them.
    """
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    return spark


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` as Parquet under the shared folder and read it back.

    Later steps then start from files that survive a lost executor instead of computing the frame again.
    """
    spark = frame.sparkSession
    path = new_workspace(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a public vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def most_frequent(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys (ascending) and counts of the most frequent rows of ``counts`` (key long, n long), at most ``limit`` of them.

    Whole levels of frequency are taken while they fit, so only a histogram and the chosen rows reach the driver.
    """
    level = F.floor(F.log2("n") * 16)
    room, least = limit, None
    for r in counts.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= r["count"]
        if room < 0:
            break
        least = r["level"]
    if least is None:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    table = counts.where(level >= least).select("key", "n").toArrow()
    keys = table["key"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy()[order]


def looked_up(keys: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key stands in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys
