"""DuckDB SQL equivalents of the exact (non-approximate) ``feed_reports`` queries."""

DAILY_FEED_VOLUME_CHECK = """
WITH calendar AS (
    SELECT unnest(generate_series(min(run_at)::DATE, max(run_at)::DATE, INTERVAL 1 DAY))::DATE AS run_date
    FROM track_records
),
days AS (
    SELECT run_date, count(DISTINCT run_at) AS run_count, count(run_at) AS record_count,
        count(DISTINCT id) AS track_count
    FROM calendar LEFT JOIN track_records ON run_at::DATE = run_date
    GROUP BY run_date
)
SELECT *, CASE run_count WHEN 0 THEN 'missed' WHEN 1 THEN 'ok' ELSE 'repeated' END AS status,
    median(record_count) OVER (ORDER BY run_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual_count,
    record_count / nullif(usual_count, 0) AS volume_ratio
FROM days"""

LATE_RECORD_REPORT = """
SELECT run_at, count(*) AS record_count, count(*) FILTER (front > run_at) AS late_count,
    count(DISTINCT id) FILTER (front > run_at) AS late_tracks,
    max((epoch_us(front) - epoch_us(run_at)) // 1000000) FILTER (front > run_at) AS max_delay_seconds
FROM (SELECT id, run_at, max(run_at) OVER (ORDER BY record_no) AS front FROM track_records)
GROUP BY run_at"""

WEEKLY_POPULARITY_MOVERS = """
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, album_id))::INTEGER AS place,
    album_id, first_popularity, last_popularity, gain
FROM (
    SELECT date_trunc('week', run_at)::DATE AS week_start, album.id AS album_id,
        first(popularity ORDER BY run_at, record_no) AS first_popularity,
        last(popularity ORDER BY run_at, record_no) AS last_popularity,
        last_popularity::BIGINT - first_popularity AS gain
    FROM track_records
    WHERE album.id IS NOT NULL AND popularity IS NOT NULL
    GROUP BY 1, 2
)
WHERE gain > 0
QUALIFY place <= 10"""
