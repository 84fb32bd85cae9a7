"""End-to-end CLI tests, from an empty namespace to a report."""

from __future__ import annotations

import inspect
import json

import pytest

from playmart.analyses import ANALYSES
from playmart.cli import main
from playmart.plans.backfill import PENDING_EVENTS
from playmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAGE_EVENTS,
    STAGE_SONGS,
    STAR_TABLES,
    USERS,
)
from playmart.sources.replay import write_mapping_file
from tests.compare import assert_same_rows, to_multiset
from tests.made_up import (
    SAMPLE_SONGS,
    SAMPLE_EVENTS,
    make_event,
    to_epoch_millis,
    write_feed_file,
)


@pytest.fixture
def run(spark, warehouse, tmp_path):
    write_feed_file(tmp_path / "events" / "first.json", SAMPLE_EVENTS)
    write_feed_file(tmp_path / "songs" / "first.json", SAMPLE_SONGS)
    paths = {
        name: tmp_path / name
        for name in ("events", "songs", "checkpoint", "output", "song-keys", "requests")
    }
    paths["mapping"] = write_mapping_file(spark)

    def run_command(command: str, *path_options: str) -> int:
        options = [f"--{name}={paths[name]}" for name in path_options]
        return main([*command.split(), f"--namespace={warehouse.namespace}", *options])

    return run_command


def test_reset_load_update_and_report_end_to_end(spark, run, tmp_path, capsys):
    assert run("reset") == 0
    assert run("etl --run=monday", "events", "songs", "mapping") == 0
    assert "|North  |3" in capsys.readouterr().out
    assert run("status --run=monday") == 0
    write_feed_file(tmp_path / "events" / "second.json", [make_event("Cove", "Tide")])
    assert run("update", "events", "songs", "mapping") == 0
    assert run("verify") == 0
    assert run("report most_played_song", "output") == 0
    assert_same_rows(spark.read.parquet(str(tmp_path / "output")), [("Tide", 4)])


def test_streaming_after_full_load_matches_rebuild(run, warehouse, tmp_path):
    assert run("etl --keep-unmatched", "events", "songs", "mapping") == 0
    new_events = [
        make_event(song=title, ts=to_epoch_millis("2025-01-01"), userid=9)
        for title in ("North", "Unlisted")
    ]
    write_feed_file(tmp_path / "events" / "second.json", new_events)
    for _ in range(2):
        assert run("stream", "events", "mapping", "checkpoint") == 0
    assert warehouse.read(STAGE_EVENTS).count() == len(SAMPLE_EVENTS + new_events)

    streamed_rows = [
        to_multiset(warehouse.read(table)) for table in (*STAR_TABLES, PENDING_EVENTS)
    ]
    assert run("build") == 0
    assert [
        to_multiset(warehouse.read(table)) for table in (*STAR_TABLES, PENDING_EVENTS)
    ] == streamed_rows
    assert run("superseded") == 0


def test_songs_keyed_by_column_name_load_and_append_without_deduplication(
    run, warehouse, tmp_path
):
    write_feed_file(tmp_path / "songs" / "first.json", map(json.dumps, SAMPLE_SONGS))
    write_feed_file(tmp_path / "events" / "first.json", SAMPLE_EVENTS[:6])
    (tmp_path / "song-keys").write_text("{}")
    assert run("etl", "events", "songs", "mapping", "song-keys") == 0
    assert run("append-plain") == 0
    assert [warehouse.read(table).count() for table in (SONGPLAY, SONGS)] == [12, 10]


def test_bucketed_star_supports_compaction_erasure_and_date_range_report(
    spark, run, tmp_path
):
    assert run("reset --buckets=2") == run("etl", "events", "songs", "mapping") == 0
    write_feed_file(
        tmp_path / "events" / "second.json", [make_event(song="South", userid=5)]
    )
    write_feed_file(
        tmp_path / "events" / "third.json", [*[make_event(userid=6)] * 3, "cut off"]
    )
    assert run("update --on-bad-line=refuse-file", "events", "songs", "mapping") == 0
    spark.range(1, 3).toDF("user_id").write.parquet(str(tmp_path / "requests"))
    assert run("compact") == run("erase", "requests") == 0
    assert run("report most_played_song --days 2021-01-01 2021-01-31", "output") == 0
    assert_same_rows(spark.read.parquet(str(tmp_path / "output")), [("South", 1)])


def test_rejected_or_missing_data_logs_error_and_exits_nonzero(run, tmp_path, caplog):
    write_feed_file(tmp_path / "events" / "second.json", ["not a record"])
    assert run("etl --on-bad-line=fail-load", "events", "songs", "mapping") == 1
    assert "second.json" in caplog.text
    assert run("report most_played_song") == 1
    assert "TABLE_OR_VIEW_NOT_FOUND" in caplog.text


@pytest.mark.parametrize("name", ANALYSES)
def test_analysis_input_tables_match_required_parameters(name):
    table_by_param = {
        "events": STAGE_EVENTS,
        "catalogue": STAGE_SONGS,
        "plays": SONGPLAY,
        "users": USERS,
        "songs": SONGS,
        "artists": ARTISTS,
    }
    analysis, tables = ANALYSES[name]
    parameters = inspect.signature(analysis).parameters.values()
    assert [
        table_by_param[param.name]
        for param in parameters
        if param.default is param.empty
    ] == tables
