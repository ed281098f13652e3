"""Streaming enrichment of tracks with album details as both response types arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackledger.functions.json_values import (
    extract_objects_sql,
    typed,
    cast_variant_sql,
)
from trackledger.operators.ranking import newest
from trackledger.operators.responses import (
    REQUEST_KEY,
    album_popularity,
    parse_valid_responses,
)
from trackledger.sources.exports import create_scratch_warehouse, stream_table
from trackledger.sources.scratch import cached
from trackledger.sources.warehouse import Change, Warehouse
from trackledger.streaming.sink import process_available_batches, upsert
from trackledger.tables import ALBUM_DETAILS, ALBUM_TRACK_PAGES, Table

_REQUEST_COLUMNS = {"run_at": "timestamp_ntz", "album_id": "string"}

ALBUM_RESPONSES = Table(
    "streams",
    "album_responses",
    {
        **_REQUEST_COLUMNS,
        "details": "struct<response_id:bigint,album_name:string,popularity:int>",
        "page": "struct<response_id:bigint,tracks:array<struct<track_id:string,track_name:string,duration_ms:int>>>",
        "run_day": "date",
    },
    partition_by="run_day",
)
ENRICHED_TRACKS = Table(
    "streams",
    "enriched_tracks",
    {
        **_REQUEST_COLUMNS,
        "track_id": "string",
        "track_name": "string",
        "duration_ms": "int",
        "album_name": "string",
        "popularity": "int",
        "run_day": "date",
    },
    partition_by="run_day",
)


def enrich_tracks(
    warehouse: Warehouse, album_details_df: DataFrame, track_pages_df: DataFrame
) -> None:
    """Upsert enriched tracks for every request that has a valid response in both streams.

    The latest response of each type is stored per request so it can be matched when the other type arrives. A
    stream-stream join would emit every combination of retries and could not retract rows from superseded responses.
    """
    album_columns = (
        typed("document:name", "string").alias("album_name"),
        album_popularity("document").alias("popularity"),
    )
    details_df = parse_valid_responses(album_details_df).select(
        *REQUEST_KEY, F.struct("response_id", *album_columns).alias("details")
    )
    track_struct_sql = f"""struct({cast_variant_sql("item.id", "string")} AS track_id,
                       {cast_variant_sql("item.name", "string")} AS track_name,
                       {cast_variant_sql("item.duration_ms", "int")} AS duration_ms)"""
    pages_df = (
        parse_valid_responses(track_pages_df)
        .withColumn(
            "items",
            F.expr(
                extract_objects_sql("document", "items", "id", "name", "duration_ms")
            ),
        )
        .selectExpr(
            *REQUEST_KEY,
            f"struct(response_id, transform(items, item -> {track_struct_sql}) AS tracks) AS page",
        )
    )

    def process_batch(change: Change, batch_df: DataFrame) -> None:
        with cached(_get_latest_responses(batch_df)) as updates_df:
            request_keys_df = updates_df.select(*REQUEST_KEY, "run_day")

            def apply_updates(existing_df: DataFrame) -> DataFrame:
                responses_df = _get_latest_responses(
                    updates_df.unionByName(existing_df)
                )
                upsert(
                    change,
                    ENRICHED_TRACKS,
                    request_keys_df,
                    lambda _: _tracks(responses_df),
                )
                return responses_df

            upsert(change, ALBUM_RESPONSES, request_keys_df, apply_updates)

    process_available_batches(
        details_df.unionByName(pages_df, allowMissingColumns=True),
        warehouse,
        "enrich_tracks",
        process_batch,
    )


def _get_latest_responses(responses_df: DataFrame) -> DataFrame:
    latest_df = responses_df.groupBy(*REQUEST_KEY).agg(
        F.max("details").alias("details"), F.max("page").alias("page")
    )
    return latest_df.withColumn("run_day", F.to_date("run_at"))


def _tracks(responses_df: DataFrame) -> DataFrame:
    """Explode each request that has both responses into one row per track ID, keeping the last of any duplicates."""
    items_df = (
        responses_df.filter("details IS NOT NULL")
        .selectExpr(
            *REQUEST_KEY,
            "run_day",
            "details.*",
            "posexplode(page.tracks) AS (item_pos, track)",
        )
        .select("*", "track.*")
        .filter("track_id IS NOT NULL")
    )
    return newest(items_df, [*REQUEST_KEY, "track_id"], ["item_pos"]).select(
        *ENRICHED_TRACKS.columns
    )


def stream_enrich_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream an export's album details and track pages, and return the enriched tracks."""
    warehouse = create_scratch_warehouse(spark)
    enrich_tracks(
        warehouse,
        *(
            stream_table(spark, data_dir, table)
            for table in (ALBUM_DETAILS, ALBUM_TRACK_PAGES)
        ),
    )
    return warehouse.read(ENRICHED_TRACKS).drop("run_day")
