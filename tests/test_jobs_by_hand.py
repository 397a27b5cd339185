"""Every board over the small made-up tables, worked out by hand (see ``small_tables``)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fieldtally.operators import audit
from tests.small_tables import write_small_tables


def day(n: int) -> dt.date:
    return dt.date(2025, 11, n)


def time(d: int, *clock: int) -> str:
    return dt.datetime(2025, 11, d, *clock).isoformat(" ")


ANA, BO = (time(10, 8), time(11, 8)), (time(10, 7), time(12, 23, 59))
SCORES = [("ana", 1, 10, 3, time(10, 8)), ("ana", 2, 10, 1, time(10, 9)), ("ana", 3, 10, 2, time(11, 8))]
SCORES += [("bo", 4, 10, 2, time(12, 23, 59)), ("bo", 5, None, 2, time(10, 7))]
OVERALL = [("ana", 3, 1, *ANA), ("bo", 2, 1, *BO)]
DAILY = [("ana", day(10), 2, 1), ("ana", day(11), 1, 1), ("bo", day(10), 1, 0), ("bo", day(12), 1, 1)]
HISTORY = [("ana", 4, 2, *ANA), ("bo", 3, 2, time(10, 7), time(13, 0))]
IN_TRIP = [(day(10), "a", None, None, 4.5), (day(10), "a", None, None, 0.25), (day(10), "b", "a", None, 5), (day(10), "t", None, None, 9)]
IN_TRIP += [(day(12), "b", None, "b", 1)]
# Ana's 4.75 points of the 10th round to 5 and tie with Bo's; the name decides.
BOARD = [(day(10), "a", "Ana", 5, 2, False), (day(10), "b", "Bo", 5, 3, False), (day(10), "t", "Tea", 9, None, True)]
BOARD += [(day(12), "b", "Bo", 1, 1, False), (day(13), "a", "Ana", 20, 1, False), (None, "a", "Ana", 50, 1, False)]
LOGINS = [("a", "ana@example.org", "google"), ("b", "bo@example.org", "email"), ("t", "unknown@example.invalid", "email")]
LEGACY = [("ana", "Ana", 6.5, 7, 0.5, 1.25, 4), ("bo", "Bo", 2, 0, 0, 0, 0), ("tea", "Tea", 7, 2, 0, 0, 0)]


@pytest.fixture(scope="module")
def small_dir(spark, tmp_path_factory):
    return write_small_tables(spark, str(tmp_path_factory.mktemp("tables")))


def _plain(value):
    if isinstance(value, dt.datetime):
        return value.isoformat(" ")
    return float(value) if isinstance(value, Decimal) else value


def test_audit_counts_each_kind_of_fault(spark):
    # Made-up faults: a repeated id, a repeated address in another case, a blank and a missing one.
    rows = [("a", "X@y", "p"), ("a", "x@Y", "p"), ("b", " ", None), (None, None, "p"), (None, "unknown@example.invalid", "p")]
    table = spark.createDataFrame(rows, "user_id string, email string, provider string")
    checks = [audit.blank_email(), *audit.not_null("t", ["user_id", "email", "provider"], 3), audit.unique("t", ["user_id"]), audit.unique_email()]
    found = {(r["check"], r["column"]): r["n_rows"] for r in audit.combine([audit.table_checks(table, checks)]).collect()}
    assert found == {
        ("blank_email", "email"): 2, ("not_null", "user_id"): 6, ("not_null", "email"): 3, ("not_null", "provider"): 3,
        ("duplicate_key", "user_id"): 4, ("duplicate_email", "email"): 2,
    }
