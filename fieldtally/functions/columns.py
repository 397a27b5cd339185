"""``Column -> Column`` helpers used across the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with Z or a UTC offset of at most 18 hours, the only instant text accepted.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))$"
# A calendar date as yyyy-MM-dd.
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
# The longest leading decimal number after leading white space: sign, digits,
# decimal point and exponent, as a numeric-prefix parse reads it.
LEADING_NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"

# Placeholder stored for a missing or blank email in the login directory.
EMAIL_PLACEHOLDER = "unknown@example.invalid"

# Ancestor ranks copied to the wide observation row, in column order.
ANCESTOR_RANKS = ("kingdom", "phylum", "class", "order", "family", "genus")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_iso_instant(text) -> Column:
    """True when the text is an ISO date-time with an offset or Z that denotes a real instant."""
    t = _col(text)
    return t.rlike(ISO_INSTANT) & F.try_to_timestamp(t).isNotNull()


def to_instant(text) -> Column:
    """ISO text with an offset or Z as a UTC instant; anything else is NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT), F.try_to_timestamp(t))


def to_instant_ms(text) -> Column:
    """As :func:`to_instant`, truncated to whole milliseconds."""
    return F.date_trunc("millisecond", to_instant(text))


def to_local_date(text) -> Column:
    """A ``yyyy-MM-dd`` text as a date; empty, other shapes and impossible dates are NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def date_at_utc_midnight(text) -> Column:
    return F.to_timestamp(to_local_date(text))


def observed_instant(details_date, time_observed_at, prefer_instant: bool = False) -> Column:
    """The stored ``observed_at``: the calendar date at UTC midnight when present, else the exact time.

    ``prefer_instant`` reverses the preference: the exact time when it parses, else the date.
    """
    day, exact = date_at_utc_midnight(details_date), to_instant(time_observed_at)
    return F.coalesce(exact, day) if prefer_instant else F.coalesce(day, exact)


def utc_day(ts) -> Column:
    """Calendar day of an instant in UTC, independent of the session zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), _col(ts)))


def finite_or_null(x) -> Column:
    c = _col(x)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def leading_number(text) -> Column:
    """Numeric prefix of a text (``'9.5abc'`` gives 9.5, ``'x'`` gives NULL)."""
    t = _col(text)
    return F.when(t.rlike(LEADING_NUMBER), F.regexp_extract(t, LEADING_NUMBER, 1).try_cast("double"))


def wide_coordinates(coordinates, location) -> tuple[Column, Column]:
    """(latitude, longitude) of the main ingest.

    A two-element ``[lng, lat]`` point wins, NULL elements included. Otherwise a
    ``"lat,lng"`` text of exactly two comma parts is read by numeric prefix.
    Values that are not finite become NULL.
    """
    coords = _col(coordinates)
    loc = _col(location)
    parts = F.split(loc, ",")
    use_point = F.coalesce(F.size(coords) == 2, F.lit(False))
    use_text = ~use_point & loc.isNotNull() & (loc != "") & (F.size(parts) == 2)
    lat = F.when(use_point, F.get(coords, 1)).when(use_text, leading_number(F.get(parts, 0)))
    lng = F.when(use_point, F.get(coords, 0)).when(use_text, leading_number(F.get(parts, 1)))
    return finite_or_null(lat), finite_or_null(lng)


def slim_coordinates(coordinates, latitude, longitude) -> tuple[Column, Column]:
    """(latitude, longitude) of the incremental sync: each point element falls back on its own."""
    coords = _col(coordinates)
    return (
        F.coalesce(F.get(coords, 1), _col(latitude)),
        F.coalesce(F.get(coords, 0), _col(longitude)),
    )


def ancestor_name(ancestors, rank: str) -> Column:
    """Name of the first ancestor whose rank equals ``rank`` exactly."""
    return F.get(F.filter(_col(ancestors), lambda a: a["rank"] == F.lit(rank)), 0)["name"]


def photo_url(photos) -> Column:
    """First photo URL with its first ``/square.`` turned into ``/medium.``."""
    url = F.get(_col(photos), 0)["url"]
    pos = F.instr(url, "/square.")
    return F.when(
        pos > 0,
        F.concat(F.substring(url, F.lit(1), pos - 1), F.lit("/medium."), F.substring(url, pos + 8, F.length(url))),
    ).otherwise(url)


def media_count(items) -> Column:
    return F.coalesce(F.size(_col(items)), F.lit(0))


def json_array_count(text) -> Column:
    """Elements of a JSON array held as text; 0 when absent or not an array."""
    return F.coalesce(F.json_array_length(_col(text)), F.lit(0))


def null_if_falsy(c, zero) -> Column:
    """NULL for a value that a falsy test rejects (0, empty text)."""
    col = _col(c)
    return F.when(col != F.lit(zero), col)


def is_research(grade) -> Column:
    return F.coalesce(_col(grade) == F.lit("research"), F.lit(False))


def round_to_int(x) -> Column:
    """Round half away from zero to an integer (``round`` on decimals is HALF_UP)."""
    return F.round(_col(x), 0).cast("int")


def footnote_label(name, points) -> Column:
    """``'<name> — <points> pts'`` with an em dash; NULL parts print as empty text."""
    return F.concat(
        F.coalesce(_col(name), F.lit("")),
        F.lit(" — "),
        F.coalesce(_col(points).cast("string"), F.lit("")),
        F.lit(" pts"),
    )


def is_blank(text) -> Column:
    t = _col(text)
    return t.isNull() | (F.length(F.trim(t)) == 0)


def clean_email(email, placeholder: str = EMAIL_PLACEHOLDER) -> Column:
    """NULL or all-space email becomes the placeholder; other values are kept untrimmed."""
    return F.when(is_blank(email), F.lit(placeholder)).otherwise(_col(email))


def date_spine(lo, hi) -> Column:
    """Array of every date from ``lo`` to ``hi`` inclusive; empty when either is NULL."""
    return F.coalesce(F.sequence(_col(lo), _col(hi), F.expr("INTERVAL 1 DAY")), F.array().cast("array<date>"))


def login_key(text) -> Column:
    """Login or account id compared without case and surrounding spaces."""
    return F.lower(F.trim(_col(text)))
