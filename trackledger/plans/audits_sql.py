"""DuckDB reference queries for ``audits``."""

from trackledger.plans.common_sql import (
    CURRENT_ROWS,
    END,
    HISTORY_WINDOW,
    RECORDS,
    START,
    latest_per_key,
    row_hash,
)

DIMENSION_INTEGRITY_AUDIT = f"""
WITH placed AS (
    SELECT *, row_number() OVER history AS place, lead({START}) OVER history AS next_start,
        lag(row_hash) OVER history AS hash_before, sum(is_current_flag::INTEGER) OVER (PARTITION BY track_id) AS flagged
    FROM track_dim
    WINDOW history AS ({HISTORY_WINDOW})
)
SELECT track_id, rule_name, count(*) AS violations
FROM (
    SELECT track_id, unnest([
        if(flagged = 0 AND place = 1, 'no_current', NULL),
        if(flagged > 1 AND is_current_flag, 'many_current', NULL),
        if(is_current_flag <> ({END} IS NULL), 'flag_mismatch', NULL),
        if({END} <= {START}, 'empty_interval', NULL),
        if({END} < next_start, 'gap', NULL),
        if(coalesce({END}, 'infinity') > next_start, 'overlap', NULL),
        if(version_number IS DISTINCT FROM place, 'wrong_version', NULL),
        if(row_hash = hash_before, 'repeated_hash', NULL)
    ]) AS rule_name
    FROM placed
)
WHERE rule_name IS NOT NULL
GROUP BY ALL"""

ROW_HASH_AUDIT = f"""
SELECT track_sk, track_id, is_current_flag, row_hash AS stored_hash, {row_hash()} AS computed_hash
FROM track_dim
WHERE stored_hash <> computed_hash"""

_RECORDS_UP_TO_LAST_LOAD = f"(FROM {RECORDS} WHERE is_valid AND run_at <= (SELECT max({START}) FROM track_dim))"
RECONCILE_DIMENSION_WITH_FEED = f"""
SELECT track_id,
    CASE WHEN track_sk IS NULL THEN 'only_feed' WHEN run_at IS NULL THEN 'only_dimension' ELSE 'differs' END AS status,
    f.row_hash AS feed_hash, run_at AS feed_run_at, d.row_hash AS dim_hash, track_sk
FROM {latest_per_key(_RECORDS_UP_TO_LAST_LOAD, "track_id", "run_at", "record_no")} f FULL JOIN {CURRENT_ROWS} d USING (track_id)
WHERE f.row_hash IS DISTINCT FROM d.row_hash"""

ALBUM_ATTRIBUTE_CONFLICTS = " UNION ALL".join(
    f"""
SELECT album_id, '{name}' AS attribute, count(DISTINCT [value]) AS value_count, newest_value,
    count(*) FILTER (value IS DISTINCT FROM newest_value) AS outdated_tracks
FROM (
    SELECT album_id, {name}::VARCHAR AS value,
        first_value({name}::VARCHAR) OVER (PARTITION BY album_id ORDER BY {START} DESC, track_sk DESC) AS newest_value
    FROM {CURRENT_ROWS}
    WHERE album_id IS NOT NULL
)
GROUP BY album_id, newest_value
HAVING value_count > 1"""
    for name in ("album_name", "album_release_date", "album_type", "popularity")
)
