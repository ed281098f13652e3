"""DuckDB SQL equivalents of the ``maintenance`` jobs."""

from trackledger.plans.common_sql import (
    CURRENT_ROWS,
    END,
    HISTORY_WINDOW,
    LATEST_STAGED,
    START,
    VALIDITY,
    integer,
)

_UNTRACKED = """{0}.album_name, {0}.album_release_date, {0}.album_type, {0}.primary_artist_name,
    {0}.all_artist_ids, {0}.all_artist_names"""

OVERWRITE_UNTRACKED_ATTRIBUTES = f"""
SELECT track_sk, track_id, {_UNTRACKED.format("s")}
FROM {CURRENT_ROWS} c JOIN {LATEST_STAGED} s USING (track_id, row_hash)
WHERE loaded_at > {START} AND json_array({_UNTRACKED.format("s")}) <> json_array({_UNTRACKED.format("c")})"""

ADD_DIMENSION_COLUMNS = f"""
SELECT track_sk, track_id, row_hash, is_current_flag,
    {integer("doc", "disc_number")} AS disc_number, {integer("doc", "track_number")} AS track_number
FROM track_dim
LEFT JOIN (SELECT track_sk, doc FROM {CURRENT_ROWS} JOIN {LATEST_STAGED} USING (track_id)) USING (track_sk)"""

ARCHIVE_CLOSED_VERSIONS = f"""
SELECT track_sk, track_id, row_hash, {VALIDITY}, if(is_archived, 'archive', 'live') AS stored_in,
    if(is_archived, date_trunc('month', {END})::DATE, NULL) AS archive_month
FROM (
    SELECT *, NOT is_current_flag AND {END} < TIMESTAMP '2024-04-01'
        AND lead(track_sk) OVER ({HISTORY_WINDOW}) IS NOT NULL AS is_archived
    FROM track_dim
)"""

RENUMBER_SURROGATE_KEYS = f"""
SELECT track_sk, row_number() OVER (ORDER BY {START}, track_id, track_sk) AS new_track_sk, track_id, {START}
FROM track_dim"""
