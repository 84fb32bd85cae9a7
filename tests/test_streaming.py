"""Tests for streaming jobs under crashes, restarts and out-of-order data."""

from __future__ import annotations

import dataclasses
import itertools
import os
import time
from datetime import datetime, timedelta

import pytest

from playmart.errors import IncompleteBatchError
from playmart.plans import star
from playmart.plans.backfill import PENDING_EVENTS
from playmart.plans.compaction import compact_star
from playmart.plans.etl import rebuild_star
from playmart.plans.staging import BadLinePolicy, quarantine_table
from playmart.schemas import (
    EVENT_LINES,
    SONGPLAY,
    STAGE_EVENTS,
    STAGE_SONGS,
    TIME_TABLE,
    USERS,
)
from playmart.sources.feeds import EVENT_FEED
from playmart.sources.lines import stream_lines
from playmart.sources.replay import write_mapping_file
from playmart.streaming import matches, queries, tables, visits
from playmart.streaming.batches import Schedule, stream_table
from tests import made_up
from tests.compare import run_sql, assert_same_rows, get_operator_row_counts
from tests.failures import stopping_before
from tests.made_up import (
    ARRIVAL_TIME,
    DAY,
    HOUR,
    MINUTE,
    make_event,
    to_epoch_millis,
    make_song,
)

MIDNIGHT = datetime(2021, 1, 4)


class CrashingSchedule(Schedule):
    """Schedule that fails after writing a micro-batch but before Spark checkpoints it, forcing a replay."""

    def start(self, stream, commit):
        def commit_and_crash(batch_df, load_id):
            commit(batch_df, load_id)
            raise InterruptedError("stopped for the test")

        return super().start(stream, commit_and_crash)


def at(offset_ms: int, **overrides) -> dict:
    return make_event(ts=to_epoch_millis(MIDNIGHT.isoformat()) + offset_ms, **overrides)


def run_star_stream(warehouse, base_dir, on_bad_line=BadLinePolicy.SKIP_LINE) -> None:
    inputs = (
        str(base_dir / "inbox"),
        write_mapping_file(warehouse.spark),
        Schedule(base_dir / "checkpoint"),
    )
    tables.stream_star(warehouse, *inputs, on_bad_line).awaitTermination()


@pytest.fixture
def feed(spark, warehouse, tmp_path):
    """Return a function that runs a streaming job on new events, with one forced crash and restart."""
    file_counter = itertools.count()

    def run_with_restart(job, rows, *static_dfs):
        made_up.write_parquet(
            tmp_path / "inbox" / f"{next(file_counter)}.parquet", STAGE_EVENTS, rows
        )
        events_df = stream_table(spark, tmp_path / "inbox", STAGE_EVENTS)
        checkpoint_dir = tmp_path / "checkpoint"
        with pytest.raises(Exception, match="stopped for the test"):
            job(
                warehouse, events_df, *static_dfs, CrashingSchedule(checkpoint_dir)
            ).awaitTermination()
        job(
            warehouse, events_df, *static_dfs, Schedule(checkpoint_dir)
        ).awaitTermination()

    return run_with_restart


def test_lines_are_staged_and_quarantined_exactly_once_after_crash(
    spark, warehouse, tmp_path
):
    def run_staging(target_warehouse):
        lines_df = stream_lines(spark, tmp_path / "inbox", files_per_batch=1)
        tables.stream_staging(
            target_warehouse, EVENT_FEED, lines_df, Schedule(tmp_path / "checkpoint")
        ).awaitTermination()

    made_up.write_feed_file(
        tmp_path / "inbox" / "a.json",
        [make_event(userid=1), make_event(userid=1), "not a record"],
    )
    with stopping_before(warehouse, STAGE_EVENTS) as failing_warehouse:
        run_staging(failing_warehouse)
    made_up.write_feed_file(
        tmp_path / "inbox" / "later" / "b.json", [make_event(userid=2), ""]
    )
    run_staging(warehouse)
    assert_same_rows(warehouse.read(STAGE_EVENTS).select("se_userid"), zip([1, 1, 2]))
    assert_same_rows(
        warehouse.read(quarantine_table(EVENT_FEED)).select("file_path", "line_no"),
        [("a.json", 3)],
    )


def test_rebuild_between_crash_and_restart_does_not_duplicate_plays(
    spark, warehouse, tmp_path
):
    warehouse.append(STAGE_SONGS, made_up.make_songs_df(spark))
    warehouse.create(PENDING_EVENTS)
    made_up.write_feed_file(
        tmp_path / "inbox" / "a.json", [make_event(), make_event(song="Unlisted")]
    )
    with stopping_before(warehouse, SONGPLAY) as failing_warehouse:
        run_star_stream(failing_warehouse, tmp_path)
    rebuild_star(warehouse)
    run_star_stream(warehouse, tmp_path)
    assert [warehouse.read(table).count() for table in (SONGPLAY, PENDING_EVENTS)] == [
        1,
        1,
    ]


@pytest.mark.parametrize("reader", ["lines", "table"])
def test_file_with_old_mtime_is_ingested_exactly_once_after_restart(
    spark, warehouse, tmp_path, reader
):
    inbox = tmp_path / "inbox"
    schedule = Schedule(tmp_path / "checkpoint")
    for user_id, age_days in [(1, 0), (2, 90), (3, 0)]:
        if reader == "lines":
            made_up.write_feed_file(inbox / str(user_id), [make_event(userid=user_id)])
            lines_df = stream_lines(spark, inbox)
        else:
            made_up.write_parquet(
                inbox / str(user_id),
                EVENT_LINES,
                made_up.make_raw_line_rows(str(user_id), [make_event(userid=user_id)]),
            )
            lines_df = stream_table(spark, inbox, EVENT_LINES)
        os.utime(inbox / str(user_id), (0, time.time() - age_days * 86_400))
        tables.stream_staging(
            warehouse, EVENT_FEED, lines_df, schedule
        ).awaitTermination()
    assert_same_rows(warehouse.read(STAGE_EVENTS).select("se_userid"), zip([1, 2, 3]))


@pytest.mark.parametrize("table", [TIME_TABLE, USERS], ids=lambda table: table.name)
def test_strict_stream_loads_valid_files_exactly_once_after_crash_between_commits(
    spark, warehouse, tmp_path, table
):
    warehouse.append(STAGE_SONGS, made_up.make_songs_df(spark))
    made_up.write_feed_file(
        tmp_path / "inbox" / "clean.json", [at(0, userid=1), at(1, userid=2)]
    )
    made_up.write_feed_file(
        tmp_path / "inbox" / "damaged.json", [at(2, userid=3), "cut off"]
    )
    with stopping_before(warehouse, table) as failing_warehouse:
        run_star_stream(failing_warehouse, tmp_path, BadLinePolicy.REFUSE_FILE)
    with pytest.raises(IncompleteBatchError):
        compact_star(warehouse)
    run_star_stream(warehouse, tmp_path, BadLinePolicy.REFUSE_FILE)
    assert [
        warehouse.read(target).count()
        for target in (STAGE_EVENTS, SONGPLAY, TIME_TABLE, USERS)
    ] == [2] * 4


def test_streaming_star_schema_matches_batch_except_for_surrogate_keys(any_data):
    spark, data_dir = any_data
    expected_sql = """
        SELECT u.se_userid, u.se_firstname, u.se_lastname, u.se_gender, u.se_level, staged_events, start_time,
               p.se_level, ss_song_id, ss_artist_id, p.se_sessionid, p.se_location, p.se_useragent, hour(start_time),
               day(start_time), week(start_time), month(start_time), year(start_time), dayofweek(start_time)
        FROM (SELECT *, count(*) OVER (PARTITION BY se_userid) AS staged_events
              FROM delivered_events WHERE se_userid IS NOT NULL
              QUALIFY row_number() OVER (
                  PARTITION BY se_userid ORDER BY se_ts DESC, se_sessionid DESC, se_iteminsession DESC,
                  se_firstname DESC, se_lastname DESC, se_gender DESC, se_level DESC) = 1) u
        LEFT JOIN new_plays p USING (se_userid)"""
    rows = queries.stream_star(spark, data_dir).collect()
    assert_same_rows(
        [row[:6] + row[7:] for row in rows], run_sql(data_dir, expected_sql)
    )
    songplay_ids = sorted(row.p_songplay_id for row in rows if row.p_start_time)
    assert songplay_ids == list(range(1, len(songplay_ids) + 1))


def test_late_play_does_not_change_existing_songplay_ids(spark, warehouse, feed):
    feed(
        tables.stream_plays,
        [at(HOUR, userid=1), at(HOUR, userid=None)],
        made_up.make_songs_df(spark),
    )
    feed(tables.stream_plays, [at(0, userid=2)], made_up.make_songs_df(spark))
    assert_same_rows(
        warehouse.read(SONGPLAY).select("p_songplay_id", "p_user_id"), [(1, 1), (2, 2)]
    )


def test_late_record_is_counted_without_overwriting_user_attributes(warehouse, feed):
    feed(tables.stream_users, [at(HOUR, level="paid")])
    feed(tables.stream_users, [at(0, level="free"), make_event(ts=None, level="free")])
    assert_same_rows(
        tables.LIVE_USERS.read(warehouse).select("u_level", "event_count"),
        [("paid", 3)],
    )


def test_batches_write_only_changed_users_until_compaction(spark, warehouse):
    users = dataclasses.replace(tables.LIVE_USERS, fold_every=2)
    for load_id, num_users in [
        ("large", 500),
        ("small", 1),
        ("other", 1),
        ("larger", 900),
        ("fold", 1),
        ("fold", 1),
    ]:
        users.add(
            warehouse,
            star.extract_user_records(
                made_up.events(spark, [at(i, userid=i) for i in range(num_users)])
            ),
            load_id,
        )
        assert warehouse.snapshot(users.table, load_id).count() == (
            900 if load_id == "fold" else num_users
        )
    assert warehouse.loads(users.table) == ["fold"]
    assert users.read(warehouse).where("u_user_id = 0").first().event_count == 5


def test_late_plays_update_earlier_hourly_window(spark, warehouse, feed):
    feed(tables.stream_hourly_plays, [at(-1), at(0)], made_up.make_songs_df(spark))
    feed(
        tables.stream_hourly_plays,
        [at(-HOUR, song="South")] * 2,
        made_up.make_songs_df(spark),
    )
    previous_hour = MIDNIGHT - timedelta(hours=1)
    expected = [
        (previous_hour, 1, "South", 2),
        (previous_hour, 2, "North", 1),
        (MIDNIGHT, 1, "North", 1),
    ]
    assert_same_rows(tables.get_hourly_top_titles(warehouse), expected)


def test_late_event_merges_two_visits_across_midnight(warehouse, feed):
    feed(visits.stream_visits, [at(-30 * MINUTE), at(30 * MINUTE), at(60 * MINUTE + 1)])
    assert warehouse.read(visits.VISITS).count() == 3
    feed(visits.stream_visits, [at(0, song=None)])
    gap = timedelta(minutes=30)
    isolated_event_time = MIDNIGHT + timedelta(hours=1, milliseconds=1)
    assert_same_rows(
        warehouse.read(visits.VISITS).drop("first_day", "last_day"),
        [
            (1, MIDNIGHT - gap, MIDNIGHT + gap, 3, 2),
            (1, isolated_event_time, isolated_event_time, 1, 1),
        ],
    )


def test_late_event_lookup_scans_one_day_and_matches_only_same_user(spark, warehouse):
    history = [
        at(day * DAY + 12 * HOUR, userid=user_id)
        for day in range(10)
        for user_id in range(20)
    ]
    visits.merge_visits(warehouse, made_up.events(spark, history), "history")
    noon = MIDNIGHT + timedelta(days=1, hours=12)
    late_df = made_up.make_df(
        spark, visits.VISITS, [{"user_id": 7, "first_event": noon, "last_event": noon}]
    )
    nearby_df = visits.find_nearby_visits(
        warehouse.read(visits.VISITS), late_df, "INTERVAL 30 MINUTES"
    )
    assert_same_rows(nearby_df.select("user_id", "first_event"), [(7, noon)])
    assert [
        count
        for operator, count in get_operator_row_counts(nearby_df)
        if operator.startswith("Scan parquet")
    ] == [20]


@pytest.mark.parametrize(
    "order", [("events", "songs"), ("songs", "events")], ids="-then-".join
)
def test_pending_events_expire_by_arrival_time_regardless_of_processing_order(
    spark, warehouse, tmp_path, order
):
    week = timedelta(days=7)
    rows_by_feed = {
        "events": made_up.make_raw_line_rows("log.json", [make_event(), make_event()]),
        "songs": [
            *made_up.make_raw_line_rows(
                "early.json", [make_song("EARLY")], ARRIVAL_TIME - 9 * week
            ),
            *made_up.make_raw_line_rows(
                "just.json", [make_song("JUST")], ARRIVAL_TIME + week
            ),
            *made_up.make_raw_line_rows(
                "late.json",
                [make_song("LATE")],
                ARRIVAL_TIME + week + timedelta(microseconds=1),
            ),
        ],
    }
    for name in rows_by_feed:
        (tmp_path / name).mkdir()
    inputs = [
        *(stream_table(spark, tmp_path / name, EVENT_LINES) for name in rows_by_feed),
        Schedule(tmp_path / "state"),
    ]
    for name in order:
        made_up.write_parquet(
            tmp_path / name / "lines.parquet", EVENT_LINES, rows_by_feed[name]
        )
        with stopping_before(warehouse, matches.MATCHES) as failing_warehouse:
            matches.stream_matches(failing_warehouse, *inputs).awaitTermination()
        matches.stream_matches(warehouse, *inputs).awaitTermination()
    assert_same_rows(
        matches.build_wait_time_report(warehouse),
        [("EARLY", 2, 0, 0), ("JUST", 2, 2, week.total_seconds())],
    )
