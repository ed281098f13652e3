"""DuckDB SQL equivalents of the ``recovery`` jobs."""

from trackledger.plans.common_sql import (
    FETCHED_ALBUMS,
    HISTORY,
    MAX_LENGTHS,
    LISTED_ALBUMS,
    STAGED,
    latest_per_key,
    valid_responses,
)
from trackledger.plans.extraction_sql import DAILY_RUN_END_TO_END
from trackledger.plans.merging_sql import merged

_WITHIN_WIDER_LIMITS = " AND ".join(
    f"coalesce(length({name}), 0) <= {1024 if limit == 255 else limit}"
    for name, limit in MAX_LENGTHS.items()
)
_RELEASED = f"""(
    FROM {STAGED}
    WHERE NOT is_valid AND track_id IS NOT NULL AND list_has_all(['album_release_date'], bad_casts)
        AND {_WITHIN_WIDER_LIMITS})"""
REPLAY_QUARANTINE = f"""
SELECT {HISTORY} FROM {merged(latest_per_key(_RELEASED, "track_id, loaded_at", "file_path", "raw_track_data"))}"""

RUN_FAILURE_JOURNAL = f"""
WITH runs AS (
    SELECT run_at, coalesce(found, 0) AS albums_found, albums_found - coalesce(fetched, 0) AS albums_unfetched,
        coalesce(records, 0)::BIGINT AS record_count
    FROM (SELECT DISTINCT run_at FROM release_pages)
    LEFT JOIN (SELECT run_at, count(*) AS found FROM {LISTED_ALBUMS} GROUP BY run_at) USING (run_at)
    LEFT JOIN (
        SELECT run_at, count(*) AS fetched, sum(len([t FOR t IN tracks IF json_type(t) = 'OBJECT'])) AS records
        FROM {FETCHED_ALBUMS} GROUP BY run_at
    ) USING (run_at)
)
SELECT attempt, runs.*,
    CASE WHEN run_at NOT IN (SELECT run_at FROM {valid_responses("release_pages")}) THEN 'fetch_failed'
         WHEN record_count = 0 THEN 'no_records'
         ELSE ['land_failed', 'merge_failed', 'merged'][attempt] END AS outcome,
    if(record_count = 0, 0, least(attempt, 2))::BIGINT AS failures_logged,
    if(attempt < 3, (SELECT count(DISTINCT track_id) FROM track_dim),
        (SELECT count(DISTINCT track_id) FROM ({DAILY_RUN_END_TO_END}))) AS dimension_tracks
FROM runs, (VALUES (1), (2), (3)) attempts(attempt)"""
