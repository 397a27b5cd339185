"""Read the input tables from a folder of Parquet files, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtally.schemas import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table with its declared schema.

    Parquet column pruning and filter pushdown apply to whatever the caller
    selects and filters later; nothing is read eagerly here.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def select_rows(df: DataFrame, columns=None, order=None, limit: int | None = None) -> DataFrame:
    """A table, view or snapshot read with a column list, an order and a limit.

    Give ``order`` a unique last key when a limit is used, so the rows kept are
    repeatable; the limit is planned as a take-ordered (a top-k per task).
    """
    out = df if not columns else df.select(*columns)
    if order:
        out = out.orderBy(*order)
    if limit is not None:
        out = out.limit(limit)
    return out
