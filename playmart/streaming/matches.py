"""Match events to songs when both feeds are streaming.

Matches depend only on arrival times, not on the order in which files are read. A watermarked
stream-stream join would drop records that are read late, and would keep all events for a popular song in one
task's state. Instead, both sides are appended to tables, and each micro-batch joins new rows to stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.concurrency import run_concurrently
from playmart.functions.times import epoch_micros
from playmart.functions.values import all_not_null
from playmart.operators.merging import union_all
from playmart.operators.skew import skew_join
from playmart.plans import star
from playmart.schemas import STAGE_EVENTS, STAGE_SONGS, Table
from playmart.sources.feeds import EVENT_FEED, SONG_FEED, parse_valid_records
from playmart.sources.warehouse import Warehouse
from playmart.streaming.batches import Schedule

_MICROS_PER_SECOND = 1_000_000

# Arrival time is stored as epoch microseconds so that Parquet statistics can skip files of expired events.
ARRIVED_EVENTS = STAGE_EVENTS.narrowed(
    "arrived_events",
    (*star.SONG_JOIN_KEYS, "se_ts", "se_userid", "se_sessionid"),
    arrival="bigint",
)
ARRIVED_SONGS = STAGE_SONGS.narrowed(
    "arrived_songs", star.RECORDING_COLUMNS, arrival="bigint"
)
# Marker table with no rows. Each load ID is a batch's load ID followed by that batch's latest event arrival time.
_LAST_ARRIVALS = Table("last_arrivals", {"arrival": "bigint"})
_UNTIL = ".until."
MATCHES = Table(
    "matches",
    {
        "se_ts": "bigint",
        "se_userid": "bigint",
        "se_sessionid": "bigint",
        "ss_song_id": "string",
        "ss_artist_id": "string",
        "wait_micros": "bigint",
    },
)


def stream_matches(
    warehouse: Warehouse,
    event_lines: DataFrame,
    song_lines: DataFrame,
    schedule: Schedule,
    wait_hours: int = 168,
) -> StreamingQuery:
    """Append each match once both sides have arrived. Events expire after ``wait_hours``; songs never expire."""
    warehouse.create_missing(ARRIVED_EVENTS, ARRIVED_SONGS, MATCHES)
    lines = event_lines.selectExpr("*", "true AS is_event").union(
        song_lines.selectExpr("*", "false")
    )
    max_wait_micros = wait_hours * 3600 * _MICROS_PER_SECOND

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        events = star.filter_playable_events(
            parse_valid_records(batch_df.where("is_event"), EVENT_FEED)
        )
        songs = star.filter_songs_with_ids(
            parse_valid_records(batch_df.where("NOT is_event"), SONG_FEED)
        )
        run_concurrently(
            warehouse.spark,
            lambda: _append_arrivals(warehouse, ARRIVED_EVENTS, events, load_id),
            lambda: _append_arrivals(warehouse, ARRIVED_SONGS, songs, load_id),
        )
        if (
            max_arrival := warehouse.snapshot(ARRIVED_EVENTS, load_id)
            .selectExpr("max(arrival)")
            .first()[0]
        ) is not None:
            warehouse.mark(_LAST_ARRIVALS, f"{load_id}{_UNTIL}{max_arrival}")
        warehouse.append(
            MATCHES, _find_new_matches(warehouse, load_id, max_wait_micros), load_id
        )

    return schedule.start(lines, process_batch)


def build_wait_time_report(warehouse: Warehouse) -> DataFrame:
    """Report per song the play count, the plays that arrived before the song, and the longest wait in whole seconds."""
    return (
        warehouse.read(MATCHES)
        .groupBy(F.expr("ss_song_id AS song_id"))
        .agg(
            F.expr("count(*) AS play_count"),
            F.expr("count_if(wait_micros > 0) AS waited_plays"),
            F.expr(
                f"max(wait_micros) div {_MICROS_PER_SECOND} AS longest_wait_seconds"
            ),
        )
    )


def _append_arrivals(
    warehouse: Warehouse, table: Table, records: DataFrame, load_id: str
) -> None:
    warehouse.append(
        table,
        records.withColumn("arrival", epoch_micros("arrived_at")).select(
            *table.columns
        ),
        load_id,
    )


def _find_new_matches(
    warehouse: Warehouse, load_id: str, max_wait_micros: int
) -> DataFrame:
    """Join the batch's events to all stored songs, and the batch's songs to unexpired events from earlier batches."""

    def join_within_wait_limit(events: DataFrame, songs: DataFrame) -> DataFrame:
        joined_df = star.match_events(
            events, songs.withColumnRenamed("arrival", "song_arrival")
        )
        with_wait_df = joined_df.withColumn(
            "wait_micros", F.expr("greatest(song_arrival - arrival, 0)")
        )
        return with_wait_df.where(f"wait_micros <= {max_wait_micros}").select(
            *MATCHES.columns
        )

    new_events, new_songs = (
        warehouse.snapshot(table, load_id) for table in (ARRIVED_EVENTS, ARRIVED_SONGS)
    )
    join_keys_df = (
        new_events.select(*star.SONG_JOIN_KEYS)
        .distinct()
        .toDF("ss_artist_name", "ss_title")
    )
    songs = warehouse.read(ARRIVED_SONGS).where(all_not_null(*join_keys_df.columns))
    matches = [
        join_within_wait_limit(
            new_events,
            skew_join(songs, join_keys_df, join_keys_df.columns, "left_semi"),
        )
    ]
    if (min_arrival := new_songs.selectExpr("min(arrival)").first()[0]) is not None:
        cutoff = min_arrival - max_wait_micros
        markers = (marker.split(_UNTIL) for marker in warehouse.loads(_LAST_ARRIVALS))
        unexpired_loads = {
            event_load_id
            for event_load_id, max_arrival in markers
            if int(max_arrival) >= cutoff
        } - {load_id}
        matches.append(
            join_within_wait_limit(
                warehouse.snapshot_of(ARRIVED_EVENTS, unexpired_loads).where(
                    f"arrival >= {cutoff}"
                ),
                new_songs,
            )
        )
    return union_all(matches)
