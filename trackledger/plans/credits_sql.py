"""DuckDB reference queries for ``credits``."""

from trackledger.plans.common_sql import latest_per_key

_NEWEST = latest_per_key(
    "(FROM track_records WHERE id IS NOT NULL)", "id", "run_at", "record_no"
)

TRACK_ARTIST_BRIDGE = f"""
SELECT *, credit_pos = 0 AS is_primary, 1 / count(*) OVER (PARTITION BY track_id) AS share
FROM (
    SELECT id AS track_id, artist.id AS artist_id, (place - 1)::INTEGER AS credit_pos, artist.name AS artist_name
    FROM (SELECT id, unnest(artists) AS artist, generate_subscripts(artists, 1) AS place FROM {_NEWEST})
    WHERE artist_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY track_id, artist_id ORDER BY place) = 1
)"""

ARTIST_LIST_LOSSES = f"""
FROM (
    SELECT * EXCLUDE (artists),
        list_unique([a.id FOR a IN artists IF NOT list_contains(all_artist_ids, a.id)])::INTEGER AS lost_artists,
        len([a FOR a IN artists[1:3] IF (a.id IS NULL) <> (a.name IS NULL)]) > 0 AS misaligned
    FROM (
        SELECT id AS track_id, artists, len(artists)::INTEGER AS artist_count,
            [a.id FOR a IN artists[1:3] IF a.id IS NOT NULL] AS all_artist_ids,
            [a.name FOR a IN artists[1:3] IF a.name IS NOT NULL] AS all_artist_names
        FROM {_NEWEST}
    )
)
WHERE lost_artists > 0 OR misaligned"""

_LINKS = """
credits AS (
    FROM (SELECT record_no, id, unnest(artists).id AS artist_id FROM track_records)
    WHERE id IS NOT NULL AND artist_id IS NOT NULL
),
links AS MATERIALIZED (
    SELECT x.artist_id AS a, y.artist_id AS b, count(DISTINCT x.id) AS weight
    FROM credits x JOIN credits y ON x.record_no = y.record_no AND x.artist_id <> y.artist_id
    GROUP BY ALL
)"""

ARTIST_COLLABORATION_GROUPS = f"""
WITH RECURSIVE {_LINKS},
reach(artist_id, origin) AS (
    SELECT DISTINCT artist_id, artist_id FROM credits
    UNION
    SELECT b, origin FROM reach JOIN links ON a = artist_id WHERE origin < b
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size,
    (SELECT count(*) FROM links WHERE a = artist_id) AS partner_count
FROM (SELECT artist_id, min(origin) AS group_id FROM reach GROUP BY artist_id)"""

ARTIST_COLLABORATION_RANK = f"""
WITH RECURSIVE {_LINKS},
ranks(step, artist_id, link_weight, n, score) AS (
    SELECT 0, a, sum(weight)::BIGINT, count(*) OVER (), 1 / count(*) OVER () FROM links GROUP BY a
    UNION ALL
    SELECT step + 1, b, sum(weight)::BIGINT, n, 0.15::DOUBLE / n + 0.85 * sum(score * weight / link_weight)
    FROM ranks JOIN links ON a = artist_id
    WHERE step < 20
    GROUP BY step, b, n
)
SELECT artist_id, link_weight, score FROM ranks WHERE step = 20"""
