"""DuckDB SQL equivalent of the ``recordings`` job."""

from trackledger.plans.common_sql import CURRENT_ROWS

SAME_RECORDING_CLUSTERS = f"""
WITH RECURSIVE tracks AS (SELECT *, lower(trim(track_name, ' ')) AS title FROM {CURRENT_ROWS}),
links AS MATERIALIZED (
    SELECT x.track_id AS a, y.track_id AS b FROM tracks x JOIN tracks y USING (preview_url) WHERE preview_url <> ''
    UNION
    SELECT x.track_id, y.track_id FROM tracks x JOIN tracks y USING (primary_artist_id, title)
    WHERE title <> '' AND abs(x.duration_ms::BIGINT - y.duration_ms) <= 2000
),
reach(track_id, origin) AS (
    SELECT track_id, track_id FROM tracks
    UNION
    SELECT b, origin FROM reach JOIN links ON a = track_id WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT track_id, min(origin) AS cluster_id FROM reach GROUP BY track_id)"""
