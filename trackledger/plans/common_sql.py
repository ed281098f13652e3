"""Shared SQL fragments for the DuckDB reference queries that tests compare the Spark jobs against.

The SQL favors clear correctness over performance and shares no code or constants with the Spark jobs. Upper-case
names hold reusable fragments such as subqueries; the functions compose SQL expressions and subqueries.
"""

ATTRIBUTES = """track_id, track_name, duration_ms, is_explicit, popularity, preview_url, album_id, album_name,
    album_release_date, album_type, primary_artist_id, primary_artist_name, all_artist_ids, all_artist_names"""
START = "effective_start_timestamp"
END = "effective_end_timestamp"
VALIDITY = f"{START}, {END}, is_current_flag, version_number"
HISTORY = f"{ATTRIBUTES}, row_hash, {VALIDITY}"
HISTORY_WINDOW = f"PARTITION BY track_id ORDER BY {START}, track_sk"

HASHED_ATTRIBUTES = (
    "track_name",
    "duration_ms",
    "is_explicit",
    "popularity",
    "preview_url",
    "album_id",
    "primary_artist_id",
)
MAX_LENGTHS = {
    "track_id": 32,
    "track_name": 255,
    "preview_url": 1024,
    "album_id": 32,
    "album_name": 255,
    "album_type": 50,
    "primary_artist_id": 32,
    "primary_artist_name": 255,
}


def parse(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN {expr}::JSON END"


def is_blank(line: str) -> str:
    return rf"regexp_full_match({line}, '[ \t\r\n]*')"


def text(document: str, path: str) -> str:
    type_check = f"json_type({document}, '$.{path}') IN ('VARCHAR', 'BOOLEAN', 'BIGINT', 'UBIGINT')"
    return (
        f"CASE WHEN {type_check} THEN json_extract_string({document}, '$.{path}') END"
    )


def integer(document: str, path: str) -> str:
    value = f"json_extract_string({document}, '$.{path}')"
    return f"CASE WHEN regexp_full_match({value}, '-?[0-9]+') THEN TRY_CAST({value} AS INTEGER) END"


def boolean(document: str, path: str) -> str:
    return f"CASE json_extract_string({document}, '$.{path}') WHEN 'true' THEN true WHEN 'false' THEN false END"


def release_date(value: str) -> str:
    return f"""CASE WHEN regexp_full_match({value}, '[0-9]{{4}}(-[0-9]{{2}}){{0,2}}') AND {value} >= '0001'
        THEN TRY_CAST(left({value} || '-01-01', 10) AS DATE) END"""


def date(document: str, path: str) -> str:
    return release_date(f"json_extract_string({document}, '$.{path}')")


def items(document: str, path: str) -> str:
    return f"if(json_type({document}, '$.{path}') = 'ARRAY', json_extract({document}, '$.{path}[*]'), [])"


def album_popularity(details: str) -> str:
    return f"CASE WHEN json_type({details}, '$.popularity') IS NULL THEN 0 ELSE {integer(details, 'popularity')} END"


def row_hash(columns: tuple[str, ...] = HASHED_ATTRIBUTES) -> str:
    return (
        "md5("
        + " || '||' || ".join(f"coalesce({name}::VARCHAR, '')" for name in columns)
        + ")"
    )


def latest_per_key(source: str, key: str, *order_columns: str) -> str:
    """Return a subquery that keeps the latest row per key, ranked by ``order_columns`` descending."""
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in order_columns)
    return f"(SELECT * FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def build_scd2_versions(
    observations: str,
    key: str,
    time_column: str,
    tracked_columns: str,
    version_type: str = "SMALLINT",
) -> str:
    """Return a subquery of SCD Type 2 versions, with validity columns, based on changes in ``tracked_columns``."""
    return f"""(
    SELECT *, {time_column} AS {START}, lead({time_column}) OVER chain AS {END}, lead({time_column}) OVER chain IS NULL AS is_current_flag,
        (row_number() OVER chain)::{version_type} AS version_number
    FROM (
        SELECT * FROM {observations}
        QUALIFY json_array({tracked_columns})::VARCHAR
            IS DISTINCT FROM lag(json_array({tracked_columns})::VARCHAR) OVER (PARTITION BY {key} ORDER BY {time_column})
    )
    WINDOW chain AS (PARTITION BY {key} ORDER BY {time_column}))"""


def _with_validation(source: str) -> str:
    length_checks = " ".join(
        f"WHEN length({name}) > {limit} THEN '{name}'"
        for name, limit in MAX_LENGTHS.items()
    )
    return f"""(
    SELECT *, {row_hash()} AS row_hash, CASE {length_checks} END AS too_long,
        track_id IS NOT NULL AND len(bad_casts) = 0 AND too_long IS NULL AS is_valid
    FROM {source})"""


def flatten_json(source: str, payload: str) -> str:
    """Extend ``source`` with its JSON attributes, ``row_hash``, ``bad_casts``, ``too_long`` and ``is_valid``."""
    field_specs = [
        ("track_id", text, ["id"]),
        ("track_name", text, ["name"]),
        ("duration_ms", integer, ["duration_ms"]),
        ("is_explicit", boolean, ["explicit"]),
        ("popularity", integer, ["popularity"]),
        ("preview_url", text, ["preview_url"]),
        ("album_id", text, ["album.id"]),
        ("album_name", text, ["album.name"]),
        ("album_release_date", date, ["album.release_date"]),
        ("album_type", text, ["album.album_type"]),
        ("primary_artist_id", text, ["artists[0].id"]),
        ("primary_artist_name", text, ["artists[0].name"]),
        ("all_artist_ids", text, [f"artists[{index}].id" for index in range(3)]),
        ("all_artist_names", text, [f"artists[{index}].name" for index in range(3)]),
    ]
    columns, bad_casts = [], []
    for name, extract, paths in field_specs:
        values = ", ".join(extract("doc", path) for path in paths)
        value = (
            f"list_filter([{values}], lambda v: v IS NOT NULL)"
            if len(paths) > 1
            else values
        )
        columns.append(f"{value} AS {name}")
        cast_failure_checks = (
            f"(json_type(doc, '$.{path}') <> 'NULL' AND {extract('doc', path)} IS NULL)"
            for path in paths
        )
        bad_casts.append(
            f"CASE WHEN {' OR '.join(cast_failure_checks)} THEN '{name}' END"
        )
    return _with_validation(f"""(
        SELECT *, {", ".join(columns)}, list_filter([{", ".join(bad_casts)}], lambda v: v IS NOT NULL) AS bad_casts
        FROM (SELECT *, {parse(payload)} AS doc FROM {source}))""")


def filter_valid(source: str) -> str:
    return f"(SELECT * FROM {source} WHERE is_valid)"


def rows_as_of(timestamp: str) -> str:
    effective_rows = f"(SELECT * FROM track_dim WHERE {START} <= '{timestamp}' AND ({END} IS NULL OR {END} > '{timestamp}'))"
    return latest_per_key(effective_rows, "track_id", START, "track_sk")


def valid_responses(table: str) -> str:
    return f"(SELECT *, {parse('body')} AS doc FROM {table} WHERE http_status = 200 AND json_type(doc) = 'OBJECT')"


def latest_valid_responses(table: str) -> str:
    return latest_per_key(valid_responses(table), "run_at, album_id", "response_id")


RECORDS = _with_validation(f"""(
    SELECT record_no, run_at, id AS track_id, name AS track_name, duration_ms, explicit AS is_explicit, popularity,
        preview_url, album.id AS album_id, album.name AS album_name,
        {release_date("album.release_date")} AS album_release_date, album.album_type AS album_type,
        artists[1].id AS primary_artist_id, artists[1].name AS primary_artist_name,
        [a.id FOR a IN coalesce(artists, [])[1:3] IF a.id IS NOT NULL] AS all_artist_ids,
        [a.name FOR a IN coalesce(artists, [])[1:3] IF a.name IS NOT NULL] AS all_artist_names,
        CASE WHEN album.release_date IS NOT NULL AND album_release_date IS NULL
            THEN ['album_release_date'] ELSE [] END AS bad_casts
    FROM track_records)""")
OBSERVATIONS = latest_per_key(filter_valid(RECORDS), "track_id, run_at", "record_no")

STAGED = flatten_json("tracks_staging", "raw_track_data")
LATEST_STAGED = latest_per_key(
    filter_valid(STAGED), "track_id", "loaded_at", "file_path", "raw_track_data"
)

CURRENT_ROWS = latest_per_key(
    "(SELECT * FROM track_dim WHERE is_current_flag)", "track_id", START, "track_sk"
)

LINES = f"""(
    SELECT *, {is_blank("line_text")} AS is_blank, NOT is_blank AND NOT json_valid(line_text) AS is_broken,
        max(landed_at) OVER (PARTITION BY file_path) AS loaded_at
    FROM landed_lines)"""
LOADED_LINES = f"""(
    SELECT line_text AS raw_track_data, file_path, loaded_at FROM {LINES}
    WHERE NOT is_blank AND file_path NOT IN (SELECT file_path FROM {LINES} WHERE is_broken))"""
MERGED_FILES = (
    "(SELECT file_path FROM load_log WHERE step_name = 'merge' AND outcome = 'ok')"
)

LISTED_ITEMS = f"""(
    SELECT run_at, item, {text("item", "id")} AS album_id
    FROM (SELECT run_at, unnest({items("doc", "albums.items")}) AS item FROM {valid_responses("release_pages")})
    WHERE album_id IS NOT NULL)"""
LISTED_ALBUMS = f"(SELECT DISTINCT run_at, album_id FROM {LISTED_ITEMS})"
FETCHED_ALBUMS = f"""(
    SELECT run_at, album_id AS requested_album_id, d.doc AS details, {items("p.doc", "items")} AS tracks
    FROM {LISTED_ALBUMS}
    JOIN {latest_valid_responses("album_details")} d USING (run_at, album_id)
    JOIN {latest_valid_responses("album_track_pages")} p USING (run_at, album_id))"""
