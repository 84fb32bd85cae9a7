"""Check the physical plan properties that queries need to scale on a large cluster."""

from __future__ import annotations

import re

import pytest

from playmart.analyses import ANALYSES
from playmart.operators.merging import exclude_existing_keys
from playmart.plans import star, steps
from playmart.reports import queries as reports
from playmart.schemas import ARTISTS, SONGPLAY, SONGS, STAGE_EVENTS, STAGE_SONGS, USERS
from playmart.sources.dataset import read_staging
from tests.compare import get_physical_plan

# These queries materialize no intermediate results, so a single plan covers all of their work.
SINGLE_PLAN_QUERIES = [
    "most_played_song",
    "artist_origin_map",
    "plays_calendar_rollup",
    "plays_by_weekday_hour",
    "peak_concurrent_listens",
    "user_listening_summary",
    "audience_cube",
    "user_level_history",
    "session_summary",
    "song_skip_rate",
    "check_primary_key",
    "staging_profile",
    "event_fact_reconciliation",
    "unmatched_songs",
    "approx_session_quantiles",
]


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize("name", SINGLE_PLAN_QUERIES)
def test_plan_has_no_broadcast_cartesian_single_partition_or_python_udf(
    large, small_dir, name
):
    events, catalogue = read_staging(large, small_dir)
    input_builders = {
        STAGE_EVENTS: lambda: events,
        STAGE_SONGS: lambda: catalogue,
        SONGPLAY: lambda: star.build_weighted_plays(events, catalogue),
        USERS: lambda: star.users(events),
        SONGS: lambda: star.songs(catalogue),
        ARTISTS: lambda: star.build_artist_dim(catalogue),
    }
    analysis, tables = ANALYSES[name]
    plan = get_physical_plan(analysis(*[input_builders[table]() for table in tables]))
    assert not re.findall("Broadcast|Cartesian|SinglePartition|Python", plan)


def test_most_played_song_prunes_columns_and_aggregates_before_shuffle(
    large, small_dir
):
    plan = get_physical_plan(reports.most_played_song(large, small_dir))
    (scan,) = [line for line in plan.splitlines() if "stage_events" in line]
    assert set(re.findall(r"se_[a-z]+", scan)) == {
        "se_artist",
        "se_song",
        "se_ts",
        "se_userid",
        "se_sessionid",
    }
    assert "IsNotNull(se_userid)" in scan
    assert "partial_count" in plan[: plan.index(scan)].rpartition("Exchange")[2]
    assert "TakeOrderedAndProject" in plan


def test_existing_keys_are_excluded_after_aggregation(spark, small_dir):
    events, catalogue = read_staging(spark, small_dir)
    existing_keys = catalogue.selectExpr("ss_title AS se_song").distinct()
    plan = get_physical_plan(
        exclude_existing_keys(
            events.groupBy("se_song").count(), existing_keys, ["se_song"]
        )
    )
    assert plan.index("Join") < plan.index("partial_count")


def test_json_is_parsed_once_for_all_column_checks(spark, small_dir):
    assert (
        get_physical_plan(steps.json_coerce(spark, small_dir)).count("from_json") == 1
    )


def test_songs_are_deduplicated_before_shuffle(spark, small_dir):
    plan = get_physical_plan(star.songs(read_staging(spark, small_dir)[1]))
    assert "WindowGroupLimit" in plan.rpartition("Exchange")[2]
