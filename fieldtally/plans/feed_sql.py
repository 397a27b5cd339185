"""Reference SQL (DuckDB dialect) for the feed jobs, over the input tables as views.

Each constant states what one job returns, written independently of the Spark
code so the two can be compared. Timestamps are returned as UTC wall-clock
``TIMESTAMP`` values; every sort states its NULL placement.
"""

# ISO date-time with an offset or Z; other texts are not instants.
ISO_INSTANT = r"'^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))$'"
ISO_DATE = r"'^\d{4}-\d{2}-\d{2}$'"


def instant(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, {ISO_INSTANT}) THEN (try_cast({col} AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END)"


def instant_ms(col: str) -> str:
    return f"date_trunc('millisecond', {instant(col)})"


def local_date(col: str) -> str:
    return f"(CASE WHEN regexp_matches({col}, {ISO_DATE}) THEN try_cast({col} AS DATE) END)"


OBSERVED_AT = f"coalesce(CAST({local_date('observed_on_details.date')} AS TIMESTAMP), {instant('time_observed_at')})"

SLIM_SELECT = f"""
    id AS obs_id, "user".id AS user_id, "user".login AS user_login, taxon.id AS taxon_id,
    {OBSERVED_AT} AS observed_at,
    {instant_ms('updated_at')} AS updated_at,
    coalesce(geojson.coordinates[2], latitude) AS latitude,
    coalesce(geojson.coordinates[1], longitude) AS longitude,
    quality_grade,
    {instant_ms('created_at')} AS created_at"""

LANDING_ORDER = """_f DESC, updated_at DESC NULLS LAST,
      created_at DESC NULLS LAST, observed_at DESC NULLS LAST, taxon_id DESC NULLS LAST, user_id DESC NULLS LAST,
      user_login DESC NULLS LAST, latitude DESC NULLS LAST, longitude DESC NULLS LAST,
      quality_grade DESC NULLS LAST"""

OBSERVATION_COLUMNS = "obs_id, user_id, user_login, taxon_id, observed_at, created_at, updated_at, latitude, longitude, quality_grade"


def fold_cte(name: str, source: str) -> str:
    """Per id the version landed last, then newest updated_at (then present values of the
    other columns, so that tied versions resolve the same way), over feed rows ``source``."""
    return f"""
{name} AS (
  SELECT {OBSERVATION_COLUMNS}
  FROM (SELECT {SLIM_SELECT}, fetched_at AS _f FROM {source})
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY {LANDING_ORDER}) = 1
)"""


# The keyed observation table over the whole feed.
CURRENT_OBSERVATIONS_CTE = fold_cte("current_observations", "obs_feed")

CURRENT_OBSERVATIONS_SQL = f"WITH {CURRENT_OBSERVATIONS_CTE} SELECT * FROM current_observations"

NORMALIZE_SLIM_SQL = f"""
SELECT obs_id, user_id, user_login, taxon_id, observed_at, updated_at, latitude, longitude, quality_grade, created_at
FROM (SELECT {SLIM_SELECT} FROM obs_feed)
"""

LEADING_NUMBER = r"'^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)'"


def _lead(part: str) -> str:
    return f"try_cast(regexp_extract({part}, {LEADING_NUMBER}, 1) AS DOUBLE)"


def _finite(x: str) -> str:
    return f"(CASE WHEN NOT isnan({x}) AND NOT isinf({x}) THEN {x} END)"


WIDE_COORDINATES_SQL = f"""
WITH c AS (
  SELECT id, fetched_at, geojson.coordinates AS coords, location, string_split(location, ',') AS parts FROM obs_feed
), v AS (
  SELECT id, fetched_at,
    CASE WHEN len(coords) = 2 THEN coords[2]
         WHEN location IS NOT NULL AND location <> '' AND len(parts) = 2 THEN {_lead('parts[1]')} END AS lat,
    CASE WHEN len(coords) = 2 THEN coords[1]
         WHEN location IS NOT NULL AND location <> '' AND len(parts) = 2 THEN {_lead('parts[2]')} END AS lng
  FROM c
)
SELECT id AS obs_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, {_finite('lat')} AS latitude, {_finite('lng')} AS longitude FROM v
"""


def _ancestor(rank: str) -> str:
    return f"list_filter(taxon.ancestors, lambda a: a.rank = '{rank}')[1].name AS taxon_{rank}"


WIDE_TAXON_COLUMNS_SQL = f"""
SELECT id AS obs_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
  nullif("user".id, 0) AS user_id, nullif("user".login, '') AS user_login,
  nullif(taxon.id, 0) AS taxon_id, nullif(taxon.name, '') AS taxon_name, nullif(taxon.rank, '') AS taxon_rank,
  nullif(taxon.rank_level, 0) AS taxon_rank_level,
  {_ancestor('kingdom')}, {_ancestor('phylum')}, {_ancestor('class')},
  {_ancestor('order')}, {_ancestor('family')}, {_ancestor('genus')}
FROM obs_feed
"""

WIDE_MEDIA_AND_COUNTS_SQL = """
SELECT id AS obs_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, quality_grade,
  coalesce(quality_grade = 'research', false) AS is_research,
  coalesce(cached_votes_total, 0) AS votes, coalesce(faves_count, 0) AS faves,
  coalesce(num_identification_agreements, 0) AS ident_agreements,
  coalesce(num_identification_disagreements, 0) AS ident_disagreements,
  CASE WHEN strpos(photos[1].url, '/square.') > 0
       THEN substr(photos[1].url, 1, strpos(photos[1].url, '/square.') - 1) || '/medium.'
            || substr(photos[1].url, strpos(photos[1].url, '/square.') + 8)
       ELSE photos[1].url END AS photo_url,
  CAST(coalesce(len(photos), 0) AS INTEGER) AS photo_count,
  CAST(coalesce(CASE WHEN json_valid(sounds) THEN json_array_length(sounds) END, 0) AS INTEGER) AS sound_count,
  coalesce(captive, false) AS is_captive,
  CASE WHEN ofvs IS NULL OR ofvs = '' THEN '[]' ELSE ofvs END AS ofvs
FROM obs_feed
"""

WIDE_TIMES_SQL = f"""
SELECT id AS obs_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
  {local_date('observed_on')} AS observed_on,
  {instant('time_observed_at')} AS time_observed_at,
  {instant('created_at')} AS created_at,
  CASE WHEN coalesce(updated_at <> '', false) THEN {instant('updated_at')} ELSE {instant('created_at')} END AS updated_at,
  {OBSERVED_AT} AS observed_at
FROM obs_feed
"""


def _bad(col: str) -> str:
    return f"({col} IS NOT NULL AND {instant(col)} IS NULL)"


REJECT_BAD_TIMESTAMPS_SQL = f"""
SELECT id AS obs_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
  CASE WHEN {_bad('created_at')} AND {_bad('updated_at')} THEN 'both'
       WHEN {_bad('created_at')} THEN 'created_at' ELSE 'updated_at' END AS reason
FROM obs_feed WHERE {_bad('created_at')} OR {_bad('updated_at')}
"""

KEYSET_PAGE_SQL = f"""
WITH {CURRENT_OBSERVATIONS_CTE}
SELECT CAST(row_number() OVER (ORDER BY obs_id DESC) AS INTEGER) AS position, obs_id, user_login, updated_at
FROM (SELECT * FROM current_observations ORDER BY obs_id DESC LIMIT 100)
"""

UPDATED_PAGE_SQL = f"""
WITH {CURRENT_OBSERVATIONS_CTE}
SELECT position, obs_id, updated_at FROM (
  SELECT row_number() OVER (ORDER BY updated_at ASC NULLS LAST, obs_id ASC) AS position, obs_id, updated_at
  FROM current_observations
) WHERE position BETWEEN 1 AND 200
"""

FEED_HIGH_WATER_MARK_SQL = f"""
WITH {CURRENT_OBSERVATIONS_CTE}
SELECT max(updated_at) AS high_water, max(updated_at) - INTERVAL 30 SECOND AS resume_from FROM current_observations
"""

INGEST_SUMMARY_SQL = f"""
SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS batch_day,
  count(DISTINCT id) AS rows_written,
  max({instant('updated_at')}) AS newest_updated,
  CAST(0 AS BIGINT) AS missing_payload
FROM obs_feed GROUP BY 1
"""

FLATTEN_PAGES_SQL = f"""
WITH parsed AS (
  SELECT page_id, CAST(body AS JSON) AS j FROM obs_pages WHERE json_valid(body)
), el AS (
  SELECT page_id, unnest(range(CAST(json_array_length(j, '$.results') AS BIGINT))) AS position, j FROM parsed
  WHERE json_type(j, '$.results') = 'ARRAY'
), rec AS (
  SELECT page_id, position, json_extract(j, '$.results[' || position || ']') AS r FROM el
)
SELECT page_id, CAST(position AS INTEGER) AS position,
  CAST(json_extract(r, '$.id') AS BIGINT) AS obs_id,
  json_extract_string(r, '$.user.login') AS user_login,
  CAST(json_extract(r, '$.taxon.id') AS BIGINT) AS taxon_id,
  {instant("json_extract_string(r, '$.updated_at')")} AS updated_at
FROM rec
"""

SYNC_SCOPE_FILTER_SQL = f"""
WITH cfg AS (SELECT * FROM filter_config WHERE id LIMIT 1),
slim AS (SELECT {SLIM_SELECT} FROM obs_feed),
members AS (SELECT DISTINCT obs_id FROM project_members WHERE project_slug = 'cloudforest-survey-2025')
SELECT s.obs_id, s.user_id, s.user_login, s.taxon_id, s.observed_at, s.updated_at, s.latitude, s.longitude,
  s.quality_grade, s.created_at
FROM slim s LEFT JOIN cfg c ON true
WHERE s.obs_id IN (SELECT obs_id FROM members)
  AND (c.d1 IS NULL OR CAST(s.observed_at AS DATE) >= c.d1)
  AND (c.d2 IS NULL OR CAST(s.observed_at AS DATE) <= c.d2)
  AND (c.swlat IS NULL OR s.latitude >= c.swlat) AND (c.nelat IS NULL OR s.latitude <= c.nelat)
  AND (c.swlng IS NULL OR s.longitude >= c.swlng) AND (c.nelng IS NULL OR s.longitude <= c.nelng)
"""

TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows FROM {t}"
    for t in (
        "obs_feed",
        "obs_pages",
        "project_members",
        "roster",
        "identities",
        "trip_windows",
        "filter_config",
        "score_runs",
        "daily_scores",
        "score_entries",
        "signups",
    )
)


def _valid(col: str) -> str:
    return f"({col} IS NULL OR {instant(col)} IS NOT NULL)"


# Target: the fold of the rows landed before the midpoint of the landing times;
# batch: valid rows landed at or after it, updated at or after the target's mark
# minus 30 seconds, one per id; the batch replaces target rows.
SYNC_FEED_INCREMENTAL_SQL = f"""
WITH span AS (SELECT min(fetched_at) AS lo, max(fetched_at) AS hi FROM obs_feed),
cut AS (SELECT lo + (hi - lo) / 2 AS t FROM span),
before_rows AS (SELECT f.* FROM obs_feed f, cut WHERE f.fetched_at < cut.t),
after_rows AS (SELECT f.* FROM obs_feed f, cut WHERE f.fetched_at >= cut.t),
{fold_cte("target", "before_rows").strip()},
mark AS (SELECT max(updated_at) - INTERVAL 30 SECOND AS m FROM target),
batch AS (
  SELECT {OBSERVATION_COLUMNS} FROM (
    SELECT {SLIM_SELECT}, fetched_at AS _f FROM after_rows
    WHERE {_valid('created_at')} AND {_valid('updated_at')}
  ) b, mark
  WHERE mark.m IS NULL OR b.updated_at >= mark.m
  QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY {LANDING_ORDER}) = 1
)
SELECT * FROM batch
UNION ALL
SELECT * FROM target WHERE obs_id NOT IN (SELECT obs_id FROM batch)
"""


def _page_field(path: str) -> str:
    return f"json_extract_string(r, '$.{path}')"


# Slim rows of every element of every parseable page; the later page (then the
# greater page id, then the later position) wins per id.
STREAM_PAGES_INGEST_SQL = f"""
WITH parsed AS (SELECT page_id, fetched_at, CAST(body AS JSON) AS j FROM obs_pages WHERE json_valid(body)),
el AS (
  SELECT page_id, fetched_at, unnest(range(CAST(json_array_length(j, '$.results') AS BIGINT))) AS position, j
  FROM parsed WHERE json_type(j, '$.results') = 'ARRAY'
),
rec AS (SELECT page_id, fetched_at, position, json_extract(j, '$.results[' || position || ']') AS r FROM el),
slim AS (
  SELECT
    CAST(json_extract(r, '$.id') AS BIGINT) AS obs_id,
    CAST(json_extract(r, '$.user.id') AS BIGINT) AS user_id,
    {_page_field('user.login')} AS user_login,
    CAST(json_extract(r, '$.taxon.id') AS BIGINT) AS taxon_id,
    coalesce(CAST({local_date(_page_field('observed_on_details.date'))} AS TIMESTAMP),
             {instant(_page_field('time_observed_at'))}) AS observed_at,
    {instant_ms(_page_field('updated_at'))} AS updated_at,
    coalesce(CAST(json_extract(r, '$.geojson.coordinates[1]') AS DOUBLE), CAST(json_extract(r, '$.latitude') AS DOUBLE)) AS latitude,
    coalesce(CAST(json_extract(r, '$.geojson.coordinates[0]') AS DOUBLE), CAST(json_extract(r, '$.longitude') AS DOUBLE)) AS longitude,
    {_page_field('quality_grade')} AS quality_grade,
    {instant_ms(_page_field('created_at'))} AS created_at,
    fetched_at, page_id, position
  FROM rec
)
SELECT obs_id, user_id, user_login, taxon_id, observed_at, updated_at, latitude, longitude, quality_grade, created_at
FROM slim
QUALIFY row_number() OVER (PARTITION BY obs_id ORDER BY fetched_at DESC, page_id DESC, position DESC) = 1
"""
