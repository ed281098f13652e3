"""Transform the catalog service's raw responses into enriched track records.

A run pages through new albums, then requests each album's details and tracks. Failed requests are
retried, so a run may contain any number of responses for one album.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackledger.functions.json_values import (
    may_contain_float,
    extract_objects_sql,
    looks_like_json_object,
    escape_numbers,
    typed,
    unescape_numbers,
    with_json_variant,
    with_json_struct,
)
from trackledger.operators.ranking import newest
from trackledger.operators.spreading import repartition_if_few_files

REQUEST_KEY = ["run_at", "album_id"]

# Album detail fields nested under "album" in each track record.
ALBUM_FIELDS = ("id", "name", "release_date", "album_type")

# Fields a track inherits from its album, overriding any track fields with the same names.
_INHERITED_FIELDS = ("album", "popularity")


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Parse the body into ``document``, which is null unless the response is valid: status 200 and one JSON object."""
    return _parse_body(responses_df, F.col("body"))


def parse_valid_responses(responses_df: DataFrame) -> DataFrame:
    """Parse the responses and keep only the valid ones."""
    return parse_responses(responses_df).filter("document IS NOT NULL")


def parse_valid_responses_verbatim(responses_df: DataFrame) -> DataFrame:
    """Parse valid responses with numbers escaped. Apply ``unescape_numbers`` when reserializing ``document``."""
    return _parse_body(responses_df, escape_numbers(F.col("body"))).filter(
        "document IS NOT NULL"
    )


def extract_items_as_json(without: Sequence[str] = ()) -> Column:
    """Serialize each page item as JSON, excluding the fields in ``without``. Non-object items become null.

    Expects a page parsed by ``parse_valid_responses_verbatim``.
    """

    def serialize_item(item: Column) -> Column:
        return unescape_numbers(
            F.to_json(F.map_filter(item, lambda name, _: ~name.isin(*without)))
        )

    return F.transform(
        F.expr(
            "coalesce(try_cast(document:items AS ARRAY<MAP<STRING, VARIANT>>), array())"
        ),
        serialize_item,
    )


def track_lists(track_pages_df: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Return the valid pages with a ``tracks`` column equivalent to ``extract_items_as_json``.

    The fast path copies a page's items in one streaming parse, which is several times faster than parsing and
    reserializing a variant. It cannot exclude fields, preserve float formatting, or distinguish an object from a
    string that looks like one. Only pages where that may matter, or that it cannot read, fall back to variant parsing.
    """
    parsed_df = with_json_struct(
        _with_candidate_body(track_pages_df, F.col("body")),
        "body",
        "items: ARRAY<STRING>",
        "_page",
    )
    needs_fallback = F.isnull("_page") | may_contain_float("body")
    for prefix in ('"{', r'"\u007'):
        needs_fallback |= F.col("body").contains(prefix)
    for name in without:
        needs_fallback |= F.concat_ws("", "_page.items").contains(f'"{name}":')
    flagged_df = parsed_df.withColumn(
        "_doubtful", escape_numbers(F.when(needs_fallback, F.col("body")))
    )
    fast_path_items = F.expr(
        "transform(coalesce(_page.items, array()), item -> IF(startswith(item, '{'), item, NULL))"
    )
    return (
        with_json_variant(flagged_df, "_doubtful")
        .filter("document IS NOT NULL OR _doubtful IS NULL AND _page IS NOT NULL")
        .select(
            *track_pages_df.columns,
            F.nvl2("document", extract_items_as_json(without), fast_path_items).alias(
                "tracks"
            ),
        )
    )


def explode_release_items(release_pages_df: DataFrame) -> DataFrame:
    """Explode parsed release pages to one row per ``item``, with its ``album_id``. Both are null for an empty page."""
    albums_sql = extract_objects_sql("document", "albums.items", "id", "release_date")
    items_df = release_pages_df.withColumn("item", F.explode_outer(F.expr(albums_sql)))
    return items_df.withColumn("album_id", typed("item.id", "string"))


def album_popularity(details_col: str) -> Column:
    """Extract the popularity from album details: 0 if the field is missing, null if it is explicitly null."""
    return typed(_popularity_sql(details_col), "int")


def join_album_responses(
    release_pages_df: DataFrame, album_details_df: DataFrame, track_pages_df: DataFrame
) -> DataFrame:
    """Return one row per run and listed album, left-joined to the latest valid response of each type.

    ``inherited`` is a JSON object of the fields that each track inherits from the album details, and ``tracks``
    holds the track page's items as JSON strings, with null for non-object items.

    All three inputs are deduplicated by request key before the shuffle, and the joins reuse that
    partitioning. An album that is repeatedly listed and fetched therefore does not skew the joins.
    """
    albums_df = (
        explode_release_items(parse_valid_responses(release_pages_df))
        .filter("album_id IS NOT NULL")
        .select(*REQUEST_KEY)
        .distinct()
    )
    details_df = parse_valid_responses_verbatim(album_details_df).withColumn(
        "inherited", _build_inherited_json()
    )
    pages_df = track_lists(track_pages_df, without=_INHERITED_FIELDS)
    for responses_df, name in ((details_df, "inherited"), (pages_df, "tracks")):
        albums_df = albums_df.join(
            newest(responses_df, REQUEST_KEY, ["response_id"]).select(
                *REQUEST_KEY, name
            ),
            REQUEST_KEY,
            "left",
        )
    return albums_df


def enriched_records(albums_df: DataFrame) -> DataFrame:
    """Build one JSON record per track of the fetched albums, with its own fields, its album and the album's popularity.

    Values pass through as the service sent them; they are validated against the dimension schema after landing.
    """
    has_fields = """contains(track, '"')"""
    merged_json_sql = f"IF({has_fields}, concat(left(track, length(track) - 1), ',', substr(inherited, 2)), inherited)"
    return (
        albums_df.filter("inherited IS NOT NULL")
        .selectExpr(
            *REQUEST_KEY, "inherited", "posexplode(tracks) AS (item_pos, track)"
        )
        .filter("track IS NOT NULL")
        .selectExpr(
            "run_at",
            "album_id AS requested_album_id",
            "item_pos",
            f"{merged_json_sql} AS raw_track_data",
        )
    )


def _build_inherited_json() -> Column:
    album_fields_sql = ", ".join(f"document:{name} AS {name}" for name in ALBUM_FIELDS)
    inherited_fields = F.expr(
        f"struct(struct({album_fields_sql}) AS album, {_popularity_sql('document')} AS popularity)"
    )
    return unescape_numbers(F.to_json(inherited_fields, {"ignoreNullFields": "false"}))


def _parse_body(responses_df: DataFrame, body: Column) -> DataFrame:
    return with_json_variant(_with_candidate_body(responses_df, body), "body")


def _with_candidate_body(responses_df: DataFrame, body: Column) -> DataFrame:
    candidate_body = F.when(
        (F.col("http_status") == 200) & looks_like_json_object("body"), body
    )
    return repartition_if_few_files(responses_df).withColumn("body", candidate_body)


def _popularity_sql(details_col: str) -> str:
    return f"coalesce({details_col}:popularity, CAST(0 AS VARIANT))"
