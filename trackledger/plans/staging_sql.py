"""DuckDB SQL equivalents of the plans in ``staging``."""

from trackledger.plans.common_sql import (
    ATTRIBUTES,
    CURRENT_ROWS,
    MAX_LENGTHS,
    LATEST_STAGED,
    STAGED,
    START,
    parse,
)

FLATTEN_STAGED_TRACKS = (
    f"SELECT file_path, loaded_at, {ATTRIBUTES}, row_hash, is_valid FROM {STAGED}"
)

QUARANTINE_INVALID_RECORDS = f"""
SELECT file_path, loaded_at, raw_track_data,
    CASE WHEN track_id IS NULL THEN 'missing_id' WHEN len(bad_casts) > 0 THEN 'bad_cast' ELSE 'too_long' END AS reason,
    if(track_id IS NULL, 'track_id', coalesce(bad_casts[1], too_long)) AS attribute
FROM {STAGED}
WHERE NOT is_valid"""

LATEST_STAGED_PER_TRACK = f"""
SELECT n.track_id, n.file_path, n.loaded_at, n.track_name, n.popularity, n.row_hash, count(*) AS staged_rows,
    count(DISTINCT s.row_hash) FILTER (s.loaded_at = n.loaded_at) AS tied_hashes
FROM {LATEST_STAGED} n JOIN {STAGED} s ON s.track_id = n.track_id AND s.is_valid
GROUP BY ALL"""

CLASSIFY_STAGED_CHANGES = f"""
SELECT track_id,
    CASE WHEN highest IS NULL THEN 'new'
         WHEN c.track_sk IS NULL THEN 'orphan'
         WHEN c.row_hash = s.row_hash THEN 'unchanged'
         WHEN loaded_at <= {START} THEN 'stale'
         ELSE 'changed' END AS change_type,
    loaded_at, s.row_hash AS staged_hash, c.track_sk AS current_track_sk, c.row_hash AS current_hash,
    CASE WHEN change_type IN ('new', 'orphan', 'changed') THEN coalesce(highest, 0)::INTEGER + 1 END AS next_version
FROM {LATEST_STAGED} s
LEFT JOIN {CURRENT_ROWS} c USING (track_id)
LEFT JOIN (SELECT track_id, coalesce(max(version_number), 0) AS highest FROM track_dim GROUP BY ALL) USING (track_id)"""

UPSERT_LATEST_TRACKS = f"""
WITH held AS (SELECT {ATTRIBUTES}, {START} AS as_of FROM {CURRENT_ROWS}),
staged AS (SELECT {ATTRIBUTES}, loaded_at AS as_of FROM {LATEST_STAGED}),
applied AS (
    SELECT staged.*, if(held.as_of IS NULL, 'inserted', 'updated') AS action
    FROM staged LEFT JOIN held ON held.track_id = staged.track_id
    WHERE held.as_of IS NULL OR staged.as_of > held.as_of
)
SELECT * FROM applied
UNION ALL
SELECT *, 'kept' FROM held WHERE track_id NOT IN (SELECT track_id FROM applied)"""

PAYLOAD_SCHEMA_DRIFT = f"""
WITH RECURSIVE found(row_no, loaded_at, member_path, value) AS (
    SELECT row_number() OVER (), loaded_at, '$', {parse("raw_track_data")} AS doc
    FROM tracks_staging
    WHERE json_type(doc) = 'OBJECT'
    UNION ALL
    SELECT row_no, loaded_at,
        member_path || if(json_type(value) = 'OBJECT', '.' || unnest(json_keys(value)), '[]'),
        unnest(if(json_type(value) = 'OBJECT', json_extract(value, '$.*'), json_extract(value, '$[*]')))
    FROM found
)
SELECT member_path,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(DISTINCT row_no) AS record_count, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT *, coalesce(json_type(value), 'NULL') AS kind FROM found)
WHERE member_path <> '$'
GROUP BY ALL"""


def _attribute_profile_sql(name: str) -> str:
    length_metrics_sql = "NULL::INTEGER AS max_length, NULL::BIGINT AS too_long_count"
    if name in MAX_LENGTHS:
        length_metrics_sql = f"""max(length({name}))::INTEGER AS max_length,
            count(*) FILTER (length({name}) > {MAX_LENGTHS[name]}) AS too_long_count"""
    return f"""
SELECT '{name}' AS attribute, count(*) AS row_count, count(*) - count({name}) AS null_count,
    count(*) FILTER (list_contains(bad_casts, '{name}')) AS bad_cast_count, count(DISTINCT {name}) AS distinct_count,
    {length_metrics_sql}
FROM staged"""


STAGED_ATTRIBUTE_PROFILE = f"WITH staged AS MATERIALIZED {STAGED}" + " UNION ALL".join(
    _attribute_profile_sql(name.strip()) for name in ATTRIBUTES.split(",")[:12]
)
