"""Test reports on small inputs against hand-computed results rather than a reference query."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from playmart.plans import star
from playmart.quality.deliveries import build_song_history
from playmart.quality.matching import fact_drift
from playmart.reports import artists, audience, periods, sessions, titles
from playmart.schemas import SONG_LINES
from playmart.sources.feeds import SONG_FEED, parse_valid_records
from tests.compare import assert_same_rows
from tests.made_up import (
    ARRIVAL_TIME,
    SAMPLE_SONGS,
    make_songs_df,
    make_event,
    events,
    make_df,
    make_raw_line_rows,
    to_epoch_millis,
    make_song,
)

LEVEL_CHANGE_EVENTS = [
    make_event(userid=1, ts=to_epoch_millis("2021-01-01"), level="free"),
    make_event(
        userid=1, ts=to_epoch_millis("2021-01-02"), level="free", iteminsession=0
    ),
    make_event(
        userid=1, ts=to_epoch_millis("2021-01-02"), level="paid", iteminsession=1
    ),
    make_event(userid=1, ts=to_epoch_millis("2021-01-03"), level="paid"),
    make_event(userid=1, ts=to_epoch_millis("2021-01-04"), level=None),
    make_event(userid=1, ts=to_epoch_millis("2021-01-05"), level="free"),
    make_event(userid=2, ts=to_epoch_millis("2021-01-02T12:00"), level="paid"),
    make_event(userid=2, ts=None, level="free"),
]


def build_plays_df(spark, event_rows):
    return star.build_plays(events(spark, event_rows), make_songs_df(spark))


def test_level_history_uses_last_event_per_timestamp(spark):
    assert_same_rows(
        audience.level_history(events(spark, LEVEL_CHANGE_EVENTS * 2)),
        [
            (1, 1, "free", datetime(2021, 1, 1), datetime(2021, 1, 2), False),
            (1, 2, "paid", datetime(2021, 1, 2), datetime(2021, 1, 5), False),
            (1, 3, "free", datetime(2021, 1, 5), None, True),
            (2, 1, "paid", datetime(2021, 1, 2, 12), None, True),
        ],
    )


def test_subscriber_count_tracks_new_subscribers_upgrades_and_downgrades(spark):
    expected = [(date(2021, 1, 2), 1, 1, 0, 2), (date(2021, 1, 5), 0, 0, 1, 1)]
    assert_same_rows(
        audience.subscriber_movements(events(spark, LEVEL_CHANGE_EVENTS)), expected
    )


def test_royalty_shares_weight_pro_rata_by_play_and_user_centric_by_subscriber(spark):
    event_rows = [make_event(userid=1, level="paid")] * 6 + [
        make_event(name, userid=2, level="paid") for name in ("Ada Band", "Écho")
    ]
    shares = artists.royalty_shares(
        build_plays_df(spark, [*event_rows, make_event("Écho", userid=3, level="free")])
    )
    january = date(2021, 1, 1)
    assert_same_rows(
        shares,
        [(january, "AR1", 7, 2, 7 / 8, 3 / 4), (january, "AR2", 1, 1, 1 / 8, 1 / 4)],
    )


def test_fact_drift_detects_renamed_song(spark):
    event_rows = [
        make_event(song="North"),
        make_event(song="West"),
        make_event(song="West"),
        make_event(song="South"),
    ]
    renamed_songs = make_songs_df(spark, [make_song("SO1", "West"), *SAMPLE_SONGS[1:]])
    assert_same_rows(
        fact_drift(
            build_plays_df(spark, event_rows), events(spark, event_rows), renamed_songs
        ),
        [("SO1", 1, 2)],
    )


def test_song_history_adds_version_only_when_record_changes(spark):
    days = [ARRIVAL_TIME + timedelta(day) for day in range(4)]
    raw_lines = [
        make_raw_line_rows(f"{day}.json", [make_song(title=title)], day)[0]
        for day, title in zip(days, "AABA")
    ]
    versions = build_song_history(
        parse_valid_records(make_df(spark, SONG_LINES, raw_lines), SONG_FEED)
    )
    expected = [
        (1, "A", days[0], days[2]),
        (2, "B", days[2], days[3]),
        (3, "A", days[3], None),
    ]
    assert_same_rows(
        versions.select("version_no", "ss_title", "valid_from", "valid_to"), expected
    )


def test_peak_concurrency_treats_end_time_as_exclusive(spark):
    durations = {
        "10:00:00": 60.0,
        "10:01:00": 59.5,
        "10:58:00": 300.0,
        "10:59:00": 60.0,
        "10:59:30": 0.0,
    }
    event_rows = [
        make_event(ts=to_epoch_millis(f"2021-01-04T{start}"), length=duration)
        for start, duration in durations.items()
    ]
    ten_am = datetime(2021, 1, 4, 10)
    eleven_am = datetime(2021, 1, 4, 11)
    expected = [(ten_am, 4, 2, ten_am.replace(minute=59)), (eleven_am, 0, 1, eleven_am)]
    assert_same_rows(periods.peak_concurrency(events(spark, event_rows)), expected)


def test_weekly_chart_reports_previous_rank_outside_top_n(spark):
    plays_by_day = {
        "2021-01-10T23:59:59": "North South",
        "2021-01-11": "South North South",
        "2021-01-25": "North",
    }
    event_rows = [
        make_event(song=title, ts=to_epoch_millis(day))
        for day, plays in plays_by_day.items()
        for title in plays.split()
    ]
    assert_same_rows(
        titles.weekly_chart(build_plays_df(spark, event_rows), size=1),
        [
            (date(2021, 1, 4), 1, "SO1", 1, None, 1),
            (date(2021, 1, 11), 1, "SO2", 2, 2, 1),
            (date(2021, 1, 25), 1, "SO1", 1, None, 2),
        ],
    )


def test_funnel_counts_ordered_steps_in_week_of_first_step(spark):
    page_sequences = [
        "Plans Home Checkout Upgrade",
        "Plans Upgrade Checkout",
        "Checkout Plans",
        "Plans Plans",
        "Checkout",
    ]
    sunday_night = to_epoch_millis("2021-01-10T23:59:59.998")
    event_rows = [
        make_event(sessionid=session_id, page=page, ts=sunday_night + step)
        for session_id, pages in enumerate(page_sequences)
        for step, page in enumerate(pages.split())
    ]
    expected_steps = [
        (1, "Plans", 4, 1.0),
        (2, "Checkout", 2, 0.5),
        (3, "Upgrade", 1, 0.25),
    ]
    assert_same_rows(
        sessions.funnel(events(spark, event_rows)),
        [(date(2021, 1, 4), *step) for step in expected_steps],
    )
