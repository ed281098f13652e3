"""DuckDB SQL equivalents of the exact (non-approximate) reports in ``history_reports``."""

from trackledger.plans.backfill_sql import ARTIST_NAME_HISTORY
from trackledger.plans.common_sql import (
    ATTRIBUTES,
    END,
    HASHED_ATTRIBUTES,
    HISTORY_WINDOW,
    START,
    rows_as_of,
    latest_per_key,
)

_CHANGED_ATTRIBUTES = ", ".join(
    f"if(o.{name} IS DISTINCT FROM n.{name}, '{name}', NULL)"
    for name in ATTRIBUTES.replace(",", " ").split()
)
SNAPSHOT_DIFF = f"""
SELECT coalesce(o.track_id, n.track_id) AS track_id,
    CASE WHEN o.track_sk IS NULL THEN 'added' WHEN n.track_sk IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    o.track_sk AS old_track_sk, n.track_sk AS new_track_sk,
    if(change_type = 'changed', concat_ws(',', {_CHANGED_ATTRIBUTES}), NULL) AS changed_attributes
FROM {rows_as_of("2024-04-01")} o FULL JOIN {rows_as_of("2024-06-01")} n ON o.track_id = n.track_id
WHERE changed_attributes IS DISTINCT FROM ''"""

ATTRIBUTE_CHANGE_LOG = " UNION ALL".join(
    f"""
SELECT track_sk, '{name}' AS attribute, track_id, {START} AS changed_at,
    lag({name}::VARCHAR) OVER ({HISTORY_WINDOW}) AS old_value, {name}::VARCHAR AS new_value
FROM track_dim
QUALIFY row_number() OVER ({HISTORY_WINDOW}) > 1 AND old_value IS DISTINCT FROM new_value"""
    for name in HASHED_ATTRIBUTES
)

REVERTED_CHANGES = f"""
WITH placed AS (
    SELECT *, row_number() OVER history AS place, lead({START}) OVER history AS next_start,
        lag(row_hash) OVER history AS hash_before
    FROM track_dim
    WINDOW history AS ({HISTORY_WINDOW})
)
SELECT r.track_sk, r.track_id, e.track_sk AS earlier_track_sk, r.place - e.place - 1 AS rows_between,
    e.next_start AS left_at, r.{START} AS returned_at
FROM placed r JOIN placed e ON e.track_id = r.track_id AND e.row_hash = r.row_hash AND e.place < r.place
WHERE r.row_hash <> r.hash_before
QUALIFY row_number() OVER (PARTITION BY r.track_sk ORDER BY e.place DESC) = 1"""

TIME_WEIGHTED_POPULARITY = f"""
SELECT track_id, sum(micros) / 1e6 AS covered_seconds,
    sum(micros::HUGEINT * popularity) / sum(micros) AS mean_popularity,
    max(popularity) AS peak_popularity, first({START} ORDER BY popularity DESC, {START}) AS peak_from
FROM (
    SELECT *, epoch_us(least({END}, lead({START}) OVER ({HISTORY_WINDOW}), TIMESTAMP '2024-07-01'))
        - epoch_us({START}) AS micros
    FROM track_dim
)
WHERE popularity IS NOT NULL AND micros > 0
GROUP BY track_id"""


def _periods(unit: str) -> str:
    """Build a subquery of each day or month from the earliest to the latest start, with its last microsecond."""
    return f"""(
    SELECT first_day::DATE AS first_day, first_day + INTERVAL 1 {unit} - INTERVAL 1 MICROSECOND AS last_instant
    FROM (
        SELECT unnest(generate_series(date_trunc('{unit}', min({START})), max({START}), INTERVAL 1 {unit})) AS first_day
        FROM track_dim
    ))"""


_EFFECTIVE_AT_PERIOD_END = (
    f"{START} <= last_instant AND coalesce({END}, 'infinity') > last_instant"
)

DAILY_VERSION_ACTIVITY = f"""
SELECT first_day AS activity_date,
    (SELECT count(*) FROM track_dim WHERE {START}::DATE = first_day) AS opened,
    (SELECT count(*) FROM track_dim WHERE {END}::DATE = first_day) AS closed,
    (SELECT count(*) FROM (SELECT min({START})::DATE AS born FROM track_dim GROUP BY track_id) WHERE born = first_day)
        AS new_tracks,
    (SELECT count(DISTINCT track_id) FROM track_dim WHERE {_EFFECTIVE_AT_PERIOD_END}) AS active_tracks
FROM {_periods("day")}"""

MONTH_END_ARTIST_SNAPSHOTS = f"""
SELECT first_day AS month_start, primary_artist_id, count(*) AS track_count, count(DISTINCT album_id) AS album_count,
    sum(duration_ms)::BIGINT AS total_duration_ms, avg(popularity) AS mean_popularity
FROM {latest_per_key(f"(FROM {_periods('month')} JOIN track_dim ON {_EFFECTIVE_AT_PERIOD_END})", "first_day, track_id", START, "track_sk")}
GROUP BY ALL"""

TRACK_VERSIONS_BY_ARTIST_PERIOD = f"""
SELECT track_sk, greatest(t.{START}, a.{START}) AS valid_from, least(t.{END}, a.{END}) AS valid_to,
    track_id, artist_id, artist_name
FROM track_dim t JOIN ({ARTIST_NAME_HISTORY}) a ON artist_id = primary_artist_id
WHERE valid_from < coalesce(valid_to, 'infinity')"""
