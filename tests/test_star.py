"""Test the star schema built from a small event log and song catalogue against hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from playmart.errors import ConstraintError
from playmart.plans import build, setup, star
from playmart.quality.keys import verify_star
from playmart.reports.titles import plays_by_title, top_titles
from playmart.schemas import ARTISTS, SONGPLAY, SONGS, TIME_TABLE, USERS
from playmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, get_physical_plan, get_operator_row_counts
from tests.made_up import (
    DAY,
    SAMPLE_EVENTS,
    make_songs_df,
    make_event,
    events,
    to_epoch_millis,
)


@pytest.fixture(scope="module")
def built(strained) -> Warehouse:
    warehouse = Warehouse.scratch(strained)
    build.build_star(warehouse, events(strained), make_songs_df(strained))
    return warehouse


def test_songplay_ids_are_assigned_in_timestamp_order(built):
    expected = enumerate(["SO1", "SO3", "SO1", "SO4", "SO5", "SO2"], 1)
    assert_same_rows(
        built.read(SONGPLAY).select("p_songplay_id", "p_song_id"), expected
    )


def test_user_dim_uses_level_from_latest_event(built):
    assert_same_rows(
        built.read(USERS).select("u_user_id", "u_level"),
        [(1, "paid"), (2, "free"), (3, "free")],
    )


def test_artist_dim_prefers_non_null_location(built):
    expected = [("AR1", "Oslo"), ("AR2", None), ("AR3", "Lima")]
    assert_same_rows(built.read(ARTISTS).select("a_artist_id", "a_location"), expected)


def test_time_dim_uses_utc_and_iso_weeks(built):
    assert_same_rows(
        built.read(TIME_TABLE),
        [
            (datetime(2021, 1, 3), 0, 3, 53, 1, 2021, 0),
            (datetime(2021, 1, 3, 23, 59, 59, 999_000), 23, 3, 53, 1, 2021, 0),
            (datetime(2021, 1, 4), 0, 4, 1, 1, 2021, 1),
            (datetime(2024, 2, 29, 12), 12, 29, 9, 2, 2024, 4),
            (datetime(2024, 12, 30), 0, 30, 1, 12, 2024, 1),
        ],
    )


def test_songs_with_same_title_are_aggregated_together(built):
    counts = plays_by_title(built.read(SONGPLAY), built.read(SONGS))
    assert_same_rows(counts, [("North", 3, 2), ("Tide", 2, 2), ("South", 1, 1)])


def test_top_titles_breaks_ties_by_ascending_title(spark):
    plays = star.aggregate_plays(
        events(spark, SAMPLE_EVENTS[:1] + SAMPLE_EVENTS[2:]), make_songs_df(spark)
    )
    assert_same_rows(
        top_titles(plays, star.songs(make_songs_df(spark))), [("North", 2)]
    )


def test_dropped_rows_are_counted_and_constraint_violations_raise(spark, warehouse):
    dropped_counts = build.build_star(
        warehouse, events(spark), make_songs_df(spark)
    ).select("table_name", "dropped_rows")
    assert dict(dropped_counts.collect()) == {
        "songplay": 2,
        "users": 2,
        "songs": 0,
        "artists": 0,
        "time_table": 0,
    }

    warehouse.replace(ARTISTS, warehouse.read(ARTISTS).where("a_artist_id != 'AR2'"))
    warehouse.append(USERS, warehouse.snapshot(USERS))
    with pytest.raises(ConstraintError, match="users.*artists"):
        verify_star(warehouse)


def test_append_plays_continues_id_sequence_and_preserves_existing_files(
    spark, warehouse
):
    def append_and_get_ids(event_rows, load_id):
        appended_df = build.append_plays(
            warehouse,
            star.project_plays(events(spark, event_rows), make_songs_df(spark)),
            load_id,
        )
        return sorted(row.p_songplay_id for row in appended_df.collect())

    assert append_and_get_ids(SAMPLE_EVENTS[:3], "first") == [1, 2, 3]
    existing_files = set(warehouse.read(SONGPLAY).inputFiles())
    assert append_and_get_ids([], "quiet") == []
    with pytest.raises(ConstraintError, match="p_user_id"):
        append_and_get_ids(SAMPLE_EVENTS, "refused")
    assert (
        append_and_get_ids(SAMPLE_EVENTS[:2], "second")
        == append_and_get_ids(SAMPLE_EVENTS[:2], "second")
        == [4, 5]
    )
    assert existing_files < set(warehouse.read(SONGPLAY).inputFiles())
    assert warehouse.read(SONGPLAY).count() == 5


def test_fact_table_bucketing_is_preserved_across_builds_and_appends(spark, warehouse):
    setup.reset_tables(warehouse, fact_buckets=4)
    build.write_star(warehouse, events(spark), make_songs_df(spark))
    reopened = Warehouse(spark, f"{warehouse.namespace}_again", str(warehouse.root))
    build.append_matched_plays(reopened, events(spark), make_songs_df(spark))
    for handle in (warehouse, reopened):
        counts = handle.read(SONGPLAY).groupBy("p_songplay_id").count()
        assert "Exchange" not in get_physical_plan(counts)
        assert_same_rows(counts, [(songplay_id, 1) for songplay_id in range(1, 13)])


def test_single_day_read_uses_data_skipping(strained):
    warehouse = Warehouse.scratch(strained)
    start = to_epoch_millis("2021-03-01")
    event_rows = [make_event(ts=start + i * DAY // 20) for i in range(400)]
    build.append_matched_plays(
        warehouse, events(strained, event_rows), make_songs_df(strained)
    )
    plays = build.read_plays_between(warehouse, date(2021, 3, 14), date(2021, 3, 14))
    assert plays.columns == list(SONGPLAY.columns)
    assert_same_rows(plays.select("p_songplay_id"), zip(range(261, 281)))
    assert (
        sum(
            row_count
            for operator, row_count in get_operator_row_counts(plays)
            if operator.startswith("Scan")
        )
        <= 100
    )


def test_id_assignment_does_not_recompute_matched_plays(strained):
    events_df = events(strained, [make_event(ts=ts) for ts in range(400)])
    match_count = strained.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda _: match_count.add(1) or True, "boolean"
    ).asNondeterministic()
    numbered = star.number_plays(
        star.build_plays(events_df, make_songs_df(strained)).where(
            counting_udf("p_song_id")
        ),
        events=events_df,
    )
    assert numbered.rdd.getNumPartitions() > 1
    assert numbered.count() == match_count.value == 400


def test_append_uncleaned_keeps_duplicates_and_uses_load_time(spark, warehouse):
    load_time = datetime(
        2021, 3, 1, 1, 2, 3, 900_000, tzinfo=timezone(timedelta(hours=2))
    )
    expected_ts = datetime(2021, 2, 28, 23, 2, 3)
    assert_same_rows(
        build.append_uncleaned(
            warehouse, events(spark, SAMPLE_EVENTS[:6]), make_songs_df(spark), load_time
        ),
        [
            ("songplay", 6, 0, 6, expected_ts),
            ("users", 6, 0, 6, None),
            ("songs", 5, 0, 5, None),
            ("artists", 5, 0, 5, None),
            ("time_table", 1, 0, 1, expected_ts),
        ],
    )
    expected = [(songplay_id, expected_ts) for songplay_id in range(1, 7)]
    assert_same_rows(
        warehouse.read(SONGPLAY).select("p_songplay_id", "p_start_time"), expected
    )


def test_load_time_defaults_to_current_time(spark, warehouse):
    started_at = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    build.append_uncleaned(warehouse, events(spark), make_songs_df(spark))
    load_time = warehouse.read(TIME_TABLE).first().t_start_time
    assert started_at <= load_time <= datetime.now(timezone.utc).replace(tzinfo=None)
    assert warehouse.read(SONGPLAY).isEmpty()
