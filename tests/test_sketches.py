"""Check that approximate reports stay within their error bounds relative to exact counts."""

from __future__ import annotations

import math

import pytest

from playmart.sketches import estimates, queries
from tests import brute_force
from tests.compare import run_sql

_LISTENS_FROM_CLAUSE = (
    "stage_events WHERE se_artist IS NOT NULL AND se_song IS NOT NULL"
)


def test_listener_estimates_per_period_are_within_tolerance(any_data):
    spark, data_dir = any_data
    exact_counts = run_sql(
        data_dir,
        f"""SELECT se_artist, coalesce(strftime(epoch_ms(se_ts), '%Y-%m'), 'total'), count(DISTINCT se_userid)
            FROM {_LISTENS_FROM_CLAUSE} AND se_userid IS NOT NULL AND se_ts IS NOT NULL
            GROUP BY se_artist, ROLLUP (strftime(epoch_ms(se_ts), '%Y-%m'))""",
    )
    approx_counts = {
        row[:2]: row.listeners
        for row in queries.approx_artist_listeners(spark, data_dir).collect()
    }
    assert approx_counts == pytest.approx(
        {row[:2]: row[2] for row in exact_counts}, rel=0.05, abs=2
    )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    events = spark.range(600_000).selectExpr(
        "'Cove' AS se_artist",
        "'Tide' AS se_song",
        "id % 400000 AS se_userid",
        "id * 500 AS se_ts",
    )
    sketches = estimates.build_daily_listener_sketches(events)
    assert sketches.selectExpr("max(length(listeners))").first()[0] < 9000
    assert estimates.estimate_listeners_by_period(
        sketches
    ).first().listeners == pytest.approx(400_000, rel=0.05)


def assert_frequent_titles(rows: list, exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    approx_counts = {row.se_song: row.estimated_listens for row in rows}
    assert {
        title for title, count in exact_counts.items() if count >= 0.002 * total
    } <= approx_counts.keys()
    assert all(
        exact_counts[title] >= 0.001 * total >= abs(exact_counts[title] - count)
        for title, count in approx_counts.items()
    )
    assert all(row.total_listens == total for row in rows)


def test_frequent_titles_include_heavy_hitters_and_exclude_rare_titles(any_data):
    spark, data_dir = any_data
    exact_counts = dict(
        run_sql(
            data_dir,
            f"SELECT se_song, count(*) FROM {_LISTENS_FROM_CLAUSE} GROUP BY ALL",
        )
    )
    assert_frequent_titles(
        queries.approx_frequent_titles(spark, data_dir).collect(), exact_counts
    )


def test_frequent_titles_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    events = spark.range(400_000, numPartitions=3).selectExpr(
        "'Cove' AS se_artist",
        "if(id % 10 = 0, concat('hit ', int(sqrt(id * 7919 % 3001))), string(id)) AS se_song",
    )
    exact_counts = events.groupBy("se_song").count().toPandas()
    assert_frequent_titles(
        estimates.frequent_titles(events).collect(),
        dict(zip(exact_counts["se_song"], exact_counts["count"])),
    )


def test_session_percentiles_are_within_rank_error_bound(any_data):
    spark, data_dir = any_data
    durations_by_week = dict(
        run_sql(
            data_dir,
            """SELECT date_trunc('week', started)::DATE, list(duration ORDER BY duration)
               FROM (SELECT min(event_time) AS started, max(se_ts) - min(se_ts) AS duration
                     FROM session_events GROUP BY se_userid, se_sessionid)
               GROUP BY ALL""",
        )
    )
    rows = queries.approx_session_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (week, pct) for week in sorted(durations_by_week) for pct in (50, 90, 99)
    ]
    for week, percentile, count, duration in rows:
        min_rank = math.floor((percentile - 0.5) / 100 * count)
        max_rank = math.ceil((percentile + 0.5) / 100 * count)
        assert count == len(durations_by_week[week])
        assert duration in durations_by_week[week][max(min_rank - 1, 0) : max_rank]


def test_similar_listeners_have_no_false_positives_and_high_recall(any_data):
    spark, data_dir = any_data
    user_artists = run_sql(
        data_dir,
        f"SELECT se_userid, list(se_artist) FROM {_LISTENS_FROM_CLAUSE} AND se_userid IS NOT NULL GROUP BY ALL",
    )
    expected = brute_force.find_similar_pairs(
        {user: set(artists) for user, artists in user_artists}, 0.4, 10
    )
    actual = set(
        map(tuple, queries.approx_similar_listeners(spark, data_dir).collect())
    )
    assert actual <= expected
    assert len(expected - actual) <= math.ceil(0.1 * len(expected))
