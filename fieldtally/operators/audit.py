"""Data-integrity checks and load counts.

Declared constraints (NOT NULL, unique keys, unique emails ignoring case) are
checked against the data rather than enforced by a database. All checks of a table
are one aggregate over it; failing checks become rows of
``check, severity, table, column, message, n_rows`` and a healthy check gives
no row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.functions import columns as X

AUDIT_COLUMNS = ["check", "severity", "table", "column", "message", "n_rows"]


@dataclass(frozen=True)
class Check:
    """Rows to report for one column: those where ``wrong`` holds, or those that share a ``key`` with another row.

    Each reported row counts ``times``; a null key is not compared.
    """

    check: str
    table: str
    column: str
    message: str
    wrong: Column | None = None
    key: Column | None = None
    times: int = 1

    def found(self) -> Column:
        """The key under which a row is counted; null if the check does not concern it."""
        return F.when(self.wrong, F.lit("")) if self.key is None else self.key


def not_null(table: str, columns: Sequence[str], times: int = 1) -> list[Check]:
    return [Check("not_null", table, c, f"{c} is null", wrong=F.col(c).isNull(), times=times) for c in columns]


def unique(table: str, key: Sequence[str], times: int = 1) -> Check:
    """Null is a value like any other here."""
    name = ",".join(key)
    return Check("duplicate_key", table, name, f"{name} repeats", key=F.to_json(F.struct(*key)), times=times)


def blank_email(table: str = "user_login") -> Check:
    return Check("blank_email", table, "email", "email is null or blank", wrong=X.is_blank("email"))


def unique_email(placeholder: str = X.EMAIL_PLACEHOLDER, table: str = "user_login") -> Check:
    """Addresses are compared without case; the placeholder may repeat."""
    key = F.when(F.col("email") != F.lit(placeholder), F.lower("email"))
    return Check("duplicate_email", table, "email", "lower(email) repeats", key=key)


def unique_snapshot_key(table: str = "leaderboard_daily") -> Check:
    key = ["user_login", "day_utc"]
    return Check("duplicate_snapshot_key", table, ",".join(key), "snapshot key repeats", key=F.to_json(F.struct(*key)))


def table_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """All checks of a table in one pass: every row gives its key for each check, and the keys are counted together.

    Counts combine before the shuffle, and rows that no check concerns take no part in it.
    """
    marks = [F.when(c.found().isNotNull(), F.struct(F.lit(i).alias("at"), c.found().alias("key"))) for i, c in enumerate(checks)]
    counts = df.select(F.explode(F.array_compact(F.array(*marks))).alias("m")).groupBy("m.at", "m.key").count()
    by_key = F.array(*[F.lit(c.key is not None) for c in checks])
    counted = counts.where((F.col("count") > 1) | ~by_key[F.col("at")]).groupBy("at").agg(F.sum("count").alias("n"))
    label = F.array(*[F.struct(*_row(c.check, "error", c.table, c.column, c.message, F.lit(c.times))) for c in checks])
    found = counted.select("n", label[F.col("at")].alias("c")).select("n", "c.*")
    return found.withColumn("n_rows", F.col("n") * F.col("n_rows")).select(*AUDIT_COLUMNS)


def _row(check: str, severity: str, table: str, column: str, message: str, n: Column) -> list[Column]:
    return [
        F.lit(check).alias("check"),
        F.lit(severity).alias("severity"),
        F.lit(table).alias("table"),
        F.lit(column).alias("column"),
        F.lit(message).alias("message"),
        n.cast("long").alias("n_rows"),
    ]


def multiple_active_accounts(identities: DataFrame, provider: str = "inat") -> DataFrame:
    active = identities.where((F.col("provider") == F.lit(provider)) & F.coalesce(F.col("active"), F.lit(True)))
    people = active.groupBy("user_id").count().where(F.col("count") >= 2)
    total = people.agg(F.count(F.lit(1)).alias("n"))
    return total.select(
        *_row(
            "multiple_active_accounts",
            "warning",
            "identities",
            "user_id",
            f"roster ids with two or more active {provider} accounts",
            F.col("n"),
        )
    )


def combine(checks: list[DataFrame]) -> DataFrame:
    """Only the failing checks: ``n_rows > 0``."""
    return reduce(DataFrame.unionByName, checks).where(F.col("n_rows") > 0).select(*AUDIT_COLUMNS)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per table, repeats included."""
    counts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(n).alias("table_name"), "n_rows") for n, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)
