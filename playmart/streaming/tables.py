"""Streaming jobs that maintain staging, the fact table, users and hourly play counts using the batch transformations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import MS_PER_HOUR
from playmart.operators.ranking import top_per_group
from playmart.operators.skew import skew_join
from playmart.plans import star
from playmart.plans.build import append_matched_plays
from playmart.plans.incremental import update_star
from playmart.plans.staging import (
    BadLinePolicy,
    get_lines_to_load,
    load_feed,
    get_unread_file_outcomes,
)
from playmart.schemas import SONGPLAY, USER_RECORDS, WAREHOUSE_TABLES, Table
from playmart.sources.feeds import Feed, read_event_mapping
from playmart.sources.lines import stream_lines, with_split_positions
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse
from playmart.streaming.batches import Schedule
from playmart.streaming.totals import RunningTotals

LIVE_USERS = RunningTotals(
    Table(
        "live_users",
        USER_RECORDS.columns | {"event_count": "bigint"},
        required=USER_RECORDS.required,
    ),
    star.latest_records,
)
HOURLY_PLAYS = RunningTotals(
    Table(
        "hourly_plays",
        {
            "hour_start": "timestamp_ntz",
            "s_title": "string",
            "play_count": "bigint",
            "play_date": "date",
        },
    ),
    lambda counts: counts.groupBy("play_date", "hour_start", "s_title").agg(
        F.expr("sum(play_count) AS play_count")
    ),
)


def stream_staging(
    warehouse: Warehouse,
    feed: Feed,
    lines: DataFrame,
    schedule: Schedule,
    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE,
) -> StreamingQuery:
    """Append a stream's valid lines to staging and its invalid lines to quarantine, exactly once."""
    warehouse.create_missing(feed.table)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        load_feed(
            warehouse,
            feed,
            with_split_positions(batch_df),
            load_id,
            on_bad_line=on_bad_line,
        )

    return schedule.start(lines, process_batch)


def stream_star(
    warehouse: Warehouse,
    event_folder: str,
    mapping_file: str,
    schedule: Schedule,
    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE,
) -> StreamingQuery:
    """Stage new log files from a folder, and load each micro-batch into the plays, time and user tables.

    Files already loaded by a batch job are skipped, so the stream can take over from a full load. A stream reads each
    path only once: resubmit a rejected file under a new name, or load it with an incremental update.
    """
    feed = read_event_mapping(warehouse.spark, mapping_file)
    warehouse.create_missing(*WAREHOUSE_TABLES)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        exclude_files = partial(
            skew_join, with_split_positions(batch_df), on=["file_path"], how="left_anti"
        )
        lines = get_lines_to_load(warehouse, feed, exclude_files, load_id)
        unread = get_unread_file_outcomes(warehouse, feed, event_folder)
        load_feed(
            warehouse, feed, lines, load_id, on_bad_line=on_bad_line, unread=unread
        )
        update_star(warehouse, load_id)

    return schedule.start(stream_lines(warehouse.spark, event_folder), process_batch)


def stream_plays(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Append plays from an event stream to the fact table, exactly once and with stable IDs."""
    warehouse.create_missing(SONGPLAY)
    return schedule.start(
        events,
        lambda batch_df, load_id: append_matched_plays(
            warehouse, batch_df, catalogue, load_id
        ),
    )


def stream_users(
    warehouse: Warehouse, events: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Maintain each user's latest record and event count in ``LIVE_USERS``, regardless of arrival order."""
    warehouse.create_missing(LIVE_USERS.table)
    return schedule.start(
        events,
        lambda batch_df, load_id: LIVE_USERS.add(
            warehouse, star.extract_user_records(batch_df), load_id
        ),
    )


def stream_hourly_plays(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame, schedule: Schedule
) -> StreamingQuery:
    """Maintain play counts per hour and title in ``HOURLY_PLAYS``. Late plays append rows instead of rewriting them."""
    warehouse.create_missing(HOURLY_PLAYS.table)
    titles = materialize(
        star.songs(catalogue).selectExpr("s_song_id AS p_song_id", "s_title")
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        counts = (
            star.aggregate_plays(batch_df, catalogue, MS_PER_HOUR)
            .join(titles, "p_song_id")
            .selectExpr(
                "p_start_time AS hour_start", "s_title", "p_copies AS play_count"
            )
            .withColumn("play_date", F.expr("CAST(hour_start AS date)"))
        )
        HOURLY_PLAYS.add(warehouse, counts, load_id)

    return schedule.start(events, process_batch)


def get_hourly_top_titles(warehouse: Warehouse, limit: int = 3) -> DataFrame:
    """Return the most played titles per hour from the current counts."""
    order_by = [F.desc("play_count"), "s_title"]
    top_titles = top_per_group(
        HOURLY_PLAYS.read(warehouse), ["hour_start"], order_by, limit, "title_rank"
    )
    return top_titles.select("hour_start", "title_rank", "s_title", "play_count")
