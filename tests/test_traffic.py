"""Tests for shuffle and write volume when the catalogue is too large to broadcast. All data is synthetic."""

from __future__ import annotations

import random

import pytest

from playmart.models.embeddings import song_embeddings
from playmart.plans import build, staging, star
from playmart.plans.backfill import PENDING_EVENTS, store_unmatched_events
from playmart.plans.compaction import compact_star
from playmart.plans.steps import join_replicated_dims
from playmart.schemas import SONGPLAY
from playmart.session import HOT_KEY_ROWS_CONF
from playmart.sources.dataset import read_staging
from playmart.sources.feeds import EVENT_FEED
from playmart.sources.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_same_rows, traffic

EVENTS, SONGS, UNKNOWN = 20_000, 400, 200


@pytest.fixture(scope="module")
def large(spark):
    """Return a session whose broadcast threshold fits a few file paths but not the catalogue."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    session.conf.set(HOT_KEY_ROWS_CONF, "4000")
    return session


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    rng = random.Random(0)
    titles = [rng.randbytes(16).hex() for _ in range(SONGS)]
    songs = [made_up.make_song(f"SO{title}", title, f"AR{title}") for title in titles]
    played_titles = rng.choices(titles, k=EVENTS - UNKNOWN) + [
        f"unknown {i}" for i in range(UNKNOWN)
    ]
    events = [
        made_up.make_event(song=title, ts=i // 10, userid=i % 50)
        for i, title in enumerate(played_titles)
    ]
    return made_up.write_data_set(tmp_path_factory.mktemp("traffic"), events, songs)


def test_fact_load_shuffles_events_once(large, data_dir):
    events_df, songs_df = read_staging(large, data_dir)
    with traffic(large) as metrics:
        plays_df = build.append_matched_plays(
            Warehouse.scratch(large), events_df, songs_df
        )
    assert EVENTS <= metrics["shuffled_rows"] < 1.5 * EVENTS
    assert_same_rows(plays_df, star.number_plays(star.build_plays(events_df, songs_df)))


def test_rejecting_file_does_not_shuffle_accepted_lines(large):
    warehouse = Warehouse.scratch(large)
    events = [made_up.make_event(ts=i**2) for i in range(EVENTS)]
    lines_df = made_up.lines(large, events, "clean.json").union(
        made_up.lines(large, [events[0], '{"cut'], "damaged.json")
    )
    with traffic(large) as metrics:
        staging.load_feed(
            warehouse,
            EVENT_FEED,
            lines_df,
            on_bad_line=staging.BadLinePolicy.REFUSE_FILE,
        )
    assert warehouse.read(EVENT_FEED.table).count() == EVENTS
    assert metrics["shuffled_rows"] < EVENTS / 10


def test_write_and_compaction_with_few_buckets_add_no_shuffle(large, data_dir):
    warehouse = Warehouse.scratch(large)
    staging_dfs = read_staging(large, data_dir)
    with traffic(large) as write_metrics:
        build.write_star(warehouse, *staging_dfs, tables=[SONGPLAY], fact_buckets=8)
    expected = warehouse.read(SONGPLAY).collect()
    with traffic(large) as compaction_metrics:
        report = compact_star(warehouse).first()
    assert write_metrics["shuffled_rows"] < 1.5 * EVENTS
    assert compaction_metrics["shuffled_rows"] < EVENTS / 10
    assert (report.rewritten, report.files_after) == (True, 8)
    assert_same_rows(warehouse.read(SONGPLAY), expected)


def test_extra_embedding_iterations_shuffle_vectors_but_not_pairs(large, data_dir):
    def count_shuffled_rows(num_iterations: int) -> int:
        with traffic(large) as metrics:
            assert (
                song_embeddings(
                    *read_staging(large, data_dir), steps=num_iterations
                ).count()
                == SONGS
            )
        return metrics["shuffled_rows"]

    rows_per_iteration = (count_shuffled_rows(4) - count_shuffled_rows(2)) / 2
    # Each vector is shuffled to its adjacency lists, then to every block. Partial aggregates add a few more rows.
    assert (
        round(rows_per_iteration / SONGS) == 1 + large.sparkContext.defaultParallelism
    )


def test_finding_unmatched_events_does_not_shuffle_matched_events(large, data_dir):
    warehouse = Warehouse.scratch(large)
    with traffic(large) as metrics:
        store_unmatched_events(warehouse, *read_staging(large, data_dir))
    expected = [(f"unknown {i}",) for i in range(UNKNOWN)]
    assert_same_rows(warehouse.read(PENDING_EVENTS).select("se_song"), expected)
    assert metrics["shuffled_rows"] < EVENTS / 4


def test_song_and_artist_joins_do_not_shuffle_plays(large, data_dir):
    with traffic(large) as metrics:
        assert len(join_replicated_dims(large, data_dir).collect()) == EVENTS - UNKNOWN
    assert metrics["shuffled_rows"] < 3 * EVENTS
