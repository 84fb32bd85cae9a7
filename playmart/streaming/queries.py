"""Queries that run each streaming job on a replayed dataset and return its final stored output.

The data is replayed in several increments. The stream is stopped after each one and restarted from
its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.times import epoch_micros, event_date, event_time
from playmart.functions.values import all_not_null
from playmart.operators.merging import union_all, exclude_existing_keys
from playmart.plans import star
from playmart.schemas import (
    EVENT_LINES,
    SONGPLAY,
    STAGE_EVENTS,
    STAGE_SONGS,
    TIME_TABLE,
    USERS,
)
from playmart.sources.dataset import (
    read_catalogue,
    read_event_lines,
    read_events,
    read_song_lines,
    read_staging,
)
from playmart.sources.feeds import EVENT_FEED
from playmart.sources.lines import stream_lines
from playmart.sources.replay import Replay, write_mapping_file
from playmart.sources.scratch import materialize, create_scratch_folder
from playmart.sources.warehouse import Warehouse
from playmart.streaming import matches, tables, visits
from playmart.streaming.batches import Schedule, stream_table


def stream_load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON event logs into staging exactly once, and count the stored rows and users per day."""
    replay = Replay.of_lines(read_event_lines(spark, data_dir))
    warehouse = _run_stream(
        spark,
        [replay],
        tables.stream_staging,
        EVENT_FEED,
        stream_lines(spark, replay.inbox),
    )
    return (
        warehouse.read(STAGE_EVENTS)
        .groupBy(event_date("se_ts").alias("event_date"))
        .agg(
            F.expr("count(*) AS row_count"),
            F.count_if(all_not_null(*star.SONG_JOIN_KEYS)).alias("listen_count"),
            F.expr("count(DISTINCT se_userid) AS user_count"),
        )
    )


def stream_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON event logs through staging into the fact table and the time and user dimensions.

    Returns one row per play with its user and time attributes, plus one row per user with no plays. ``staged_events``
    counts the user's staging rows, so the result shows that all four tables processed every line exactly once.
    """
    warehouse = Warehouse.scratch(spark)
    schedule = Schedule(str(create_scratch_folder(spark)))
    warehouse.append(STAGE_SONGS, read_catalogue(spark, data_dir))
    replay = Replay.of_lines(read_event_lines(spark, data_dir))
    mapping_file = write_mapping_file(spark)
    for _ in replay:
        tables.stream_star(
            warehouse, replay.inbox, mapping_file, schedule
        ).awaitTermination()

    staged_counts = (
        warehouse.read(STAGE_EVENTS)
        .groupBy("se_userid")
        .count()
        .toDF("u_user_id", "staged_events")
    )
    plays = warehouse.read(SONGPLAY)
    users = materialize(warehouse.read(USERS).join(staged_counts, "u_user_id"))
    enriched_plays = star.join_dimensions(
        plays, {USERS: users, TIME_TABLE: warehouse.read(TIME_TABLE)}
    )
    users_without_plays = exclude_existing_keys(
        users, plays.selectExpr("p_user_id AS u_user_id").distinct(), USERS.key
    )
    play_columns = [name for name in SONGPLAY.columns if name != "p_user_id"]
    result_df = union_all(
        [
            enriched_plays.withColumnRenamed("p_user_id", "u_user_id"),
            users_without_plays,
        ]
    )
    return result_df.select(*users.columns, *play_columns, *TIME_TABLE.values)


def stream_songplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from an event stream. The result matches a batch run except for the order of its IDs."""
    events, catalogue = read_staging(spark, data_dir)
    return _run_event_stream(
        events.select(*star.PLAY_SOURCE_COLUMNS), tables.stream_plays, catalogue
    ).read(SONGPLAY)


def stream_hourly_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played titles per hour, from stored counts that include late-arriving events."""
    events, catalogue = read_staging(spark, data_dir)
    listens = events.select(*star.SONG_JOIN_KEYS, "se_ts", "se_userid", "se_sessionid")
    return tables.get_hourly_top_titles(
        _run_event_stream(listens, tables.stream_hourly_plays, catalogue)
    )


def stream_users_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension from an event stream, with each user's last-seen time and event count."""
    events = read_events(spark, data_dir).select(*star.USER_SOURCE_COLUMNS)
    users = tables.LIVE_USERS.read(_run_event_stream(events, tables.stream_users))
    return users.select(
        *USERS.columns, event_time("se_ts").alias("last_seen"), "event_count"
    )


def stream_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize an event stream into per-user visits, using a 30-minute inactivity gap.

    Logged session IDs span much longer gaps, so they overstate visit duration.
    """
    events = read_events(spark, data_dir).select(
        *star.SONG_JOIN_KEYS, "se_ts", "se_userid"
    )
    return (
        _run_event_stream(events, visits.stream_visits)
        .read(visits.VISITS)
        .drop("first_day", "last_day")
    )


def stream_match_both_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return play counts and wait times per song. An event waits up to a week for its song."""
    feeds = (read_event_lines(spark, data_dir), read_song_lines(spark, data_dir))
    replays = [Replay.of_rows(lines, epoch_micros("arrived_at")) for lines in feeds]
    streams = [stream_table(spark, replay.inbox, EVENT_LINES) for replay in replays]
    return matches.build_wait_time_report(
        _run_stream(spark, replays, matches.stream_matches, *streams)
    )


def _run_event_stream(
    events: DataFrame, job: Callable[..., StreamingQuery], *static_dfs: DataFrame
) -> Warehouse:
    """Replay staged events through ``job`` in stored order, which is their arrival order, including late events."""
    spark = events.sparkSession
    replay = Replay.of_rows(events, F.col("_metadata.row_index"))
    return _run_stream(
        spark,
        [replay],
        job,
        stream_table(spark, replay.inbox, STAGE_EVENTS),
        *static_dfs,
    )


def _run_stream(
    spark: SparkSession,
    replays: list[Replay],
    job: Callable[..., StreamingQuery],
    *inputs,
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    schedule = Schedule(str(create_scratch_folder(spark)))
    for _ in zip(*replays):
        job(warehouse, *inputs, schedule).awaitTermination()
    return warehouse
