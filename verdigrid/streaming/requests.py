"""Streaming jobs for polygon requests, tile requests and weather responses.

Each job writes its tables to the store at ``output`` and resumes from its checkpoint when rerun with that folder.
``every`` sets the trigger interval for continuous runs, and ``files_per_batch`` limits the micro-batch size.

Deduplication by id and running aggregates use Spark's state store. There is no watermark, since a row may arrive
arbitrarily late. Daily tables are partitioned by day, and each batch rewrites only the affected partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from verdigrid.functions.dates import utc_day
from verdigrid.functions.sql import aliased_exprs, union_all, with_exprs
from verdigrid.operators.demand import (
    REQUEST_KEY,
    aggregate_daily_demand,
    count_daily_requests,
    get_stored_keys,
    with_stored_flag,
)
from verdigrid.operators.totals import TotalsTree
from verdigrid.operators.zonal import summarise_requests
from verdigrid.sources.tables import read_tiles, stream_table
from verdigrid.sources.weather import READING_PATHS, parse_weather
from verdigrid.storage.catalog import Catalog
from verdigrid.storage.scratch import checkpoint, resolve_output_folder
from verdigrid.storage.store import Draft, Store
from verdigrid.streaming.batches import apply_stream


def stream_zonal_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
    timed_catalog: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute zonal summaries for polygon requests, with or without a timestamp, and append them to ``responses``.

    Rejected requests are also appended to ``quarantine``.
    If a catalog has no precomputed totals, they are aggregated once when the stream starts.
    """
    totals_trees = []
    for path, timed in ((catalog or source, False), (timed_catalog or source, True)):
        tiles = read_tiles(spark, path, timed=timed)
        totals_trees.append(
            TotalsTree.stored(Catalog(spark, path), tiles) or TotalsTree.of(tiles)
        )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        responses_df = checkpoint(
            with_exprs(
                summarise_requests(batch_df, *totals_trees), timed="time_ms IS NOT NULL"
            )
        )
        draft.log(
            "responses",
            responses_df.select(
                "request_id", "timed", "status", "cells", "score", "hist", "total"
            ),
        )
        draft.log(
            "quarantine",
            responses_df.where("reason IS NOT NULL").select(
                "request_id", "reason", "polygon"
            ),
        )

    store = Store(spark, resolve_output_folder(spark, output))
    requests_df = stream_table(
        spark, source, "summary_requests", files_per_batch
    ).dropDuplicates(["request_id"])
    apply_stream(requests_df, store, process_batch, every)
    return store.added("responses")


def stream_tile_demand(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    catalog: str | None = None,
    timed_catalog: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert daily request counts per map tile into ``demand``, to identify missing tiles and tiles to pre-render.

    The table has one row per day, tile and requested timestamp; the returned DataFrame aggregates across timestamps.
    """
    spatial_tiles = read_tiles(spark, catalog or source)
    timed_tiles = read_tiles(spark, timed_catalog or source, timed=True)
    stored_keys_df = checkpoint(get_stored_keys(spatial_tiles, timed_tiles))

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.upsert(
            "demand",
            with_stored_flag(batch_df, stored_keys_df),
            ["request_day", *REQUEST_KEY],
            ["request_day"],
        )

    store = Store(spark, resolve_output_folder(spark, output))
    requests_df = stream_table(
        spark, source, "tile_requests", files_per_batch
    ).dropDuplicates(["request_id"])
    apply_stream(count_daily_requests(requests_df), store, process_batch, every)
    return aggregate_daily_demand(store.read("demand"))


def stream_weather_daily(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert daily weather aggregates per field into ``days``; also append invalid responses to ``quarantine``."""
    keys = ("weather_day", "field_id")
    parsed_df = parse_weather(
        stream_table(spark, source, "weather_responses", files_per_batch)
    )
    invalid_df = (
        parsed_df.where("NOT ok")
        .select("response_id", "field_id", "reason", "body")
        .dropDuplicates(["response_id"])
    )
    readings_df = with_exprs(
        parsed_df.where("field_id IS NOT NULL"), weather_day=utc_day("fetched_at")
    )
    readings_df = readings_df.select(
        "response_id", *keys, "ok", *READING_PATHS
    ).dropDuplicates(["response_id"])
    daily_df = readings_df.groupBy(*keys).agg(
        *aliased_exprs(
            good="count_if(ok)",
            bad="count_if(NOT ok)",
            min_temp="min(temperature)",
            max_temp="max(temperature)",
        ),
        *aliased_exprs(
            **{
                f"mean_{name.replace('temperature', 'temp')}": f"avg({name})"
                for name in READING_PATHS
            }
        ),
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        draft.upsert(
            "days",
            batch_df.where("good IS NOT NULL").select(*daily_df.columns),
            keys,
            ["weather_day"],
        )
        draft.log(
            "quarantine", batch_df.where("good IS NULL").select(*invalid_df.columns)
        )

    store = Store(spark, resolve_output_folder(spark, output))
    apply_stream(union_all([daily_df, invalid_df]), store, process_batch, every)
    return store.read("days").select(*keys[::-1], *daily_df.columns[2:])
