"""DuckDB SQL equivalents of the plans in ``rewriting``."""

from trackledger.plans.common_sql import (
    ATTRIBUTES,
    END,
    HASHED_ATTRIBUTES,
    HISTORY,
    HISTORY_WINDOW,
    RECORDS,
    START,
    VALIDITY,
    latest_per_key,
    row_hash,
    build_scd2_versions,
)

_STORED_OBSERVATIONS = (
    f"(SELECT track_sk, {ATTRIBUTES}, row_hash, {START} AS seen_at FROM track_dim)"
)
REPAIR_DIMENSION = f"""
SELECT track_sk, {HISTORY}
FROM {build_scd2_versions(latest_per_key(_STORED_OBSERVATIONS, "track_id, seen_at", "track_sk"), "track_id", "seen_at", "row_hash")}"""

_ALL_OBSERVATIONS = f"""(
    SELECT *, true AS is_stored, track_sk AS serial FROM {_STORED_OBSERVATIONS}
    UNION ALL BY NAME
    SELECT {ATTRIBUTES}, row_hash, run_at AS seen_at, false AS is_stored, record_no AS serial
    FROM {RECORDS} WHERE is_valid)"""
_DEDUPLICATED_OBSERVATIONS = latest_per_key(
    _ALL_OBSERVATIONS, "track_id, seen_at", "is_stored", "serial"
)
RESTATE_HISTORY_WITH_LATE_RECORDS = f"""
SELECT track_id, track_sk AS old_track_sk, track_name, popularity, row_hash, {VALIDITY}
FROM {build_scd2_versions(_DEDUPLICATED_OBSERVATIONS, "track_id", "seen_at", "row_hash")}"""

ROLLBACK_DIMENSION = f"""
SELECT track_sk, track_id, row_hash, {START}, if(reopened, NULL, {END}) AS {END},
    is_current_flag OR reopened AS is_current_flag, version_number, reopened
FROM (SELECT *, coalesce({END} > TIMESTAMP '2024-06-01', false) AS reopened FROM track_dim)
WHERE {START} <= TIMESTAMP '2024-06-01'"""

RETRACK_WITHOUT_POPULARITY = f"""
WITH hashed AS (
    SELECT * REPLACE ({row_hash(tuple(name for name in HASHED_ATTRIBUTES if name != "popularity"))} AS row_hash) FROM track_dim
),
marked AS (SELECT *, row_hash IS DISTINCT FROM lag(row_hash) OVER ({HISTORY_WINDOW}) AS opens FROM hashed),
grouped AS (
    SELECT *, sum(opens::INTEGER) OVER ({HISTORY_WINDOW}) AS stretch, row_number() OVER ({HISTORY_WINDOW}) AS place
    FROM marked
)
SELECT first(track_sk ORDER BY place) AS track_sk, track_id, last(popularity ORDER BY place) AS popularity, row_hash,
    min({START}) AS {START}, last({END} ORDER BY place) AS {END},
    last(is_current_flag ORDER BY place) AS is_current_flag, stretch::SMALLINT AS version_number,
    count(*) AS merged_rows
FROM grouped
GROUP BY track_id, row_hash, stretch"""
