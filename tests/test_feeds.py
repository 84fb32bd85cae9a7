"""Tests for parsing JSON lines into typed records. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from playmart.sources.feeds import (
    EVENT_FEED,
    EVENT_PATHS,
    SONG_FEED,
    build_event_feed,
    parse_lines,
    read_event_mapping,
    build_song_feed,
)
from tests import made_up

VALID_EVENT_CASES = [
    ('{"userId": "39"}', "se_userid", 39),
    ('{"userId": 39}', "se_userid", 39),
    ('{"userId": " +39 "}', "se_userid", 39),
    ('{"userId": ""}', "se_userid", None),
    ('{"userId": "  "}', "se_userid", None),
    ('{"userId": null}', "se_userid", None),
    ("{}", "se_userid", None),
    ('{"sessionId": 9223372036854775807}', "se_sessionid", 2**63 - 1),
    ('{"status": -2147483648}', "se_status", -(2**31)),
    ('{"registration": 1540919166796.0}', "se_registration", 1540919166796.0),
    ('{"length": "2e2"}', "se_length", 200.0),
    ('{"firstname": "Kim"}', "se_firstname", None),
    ('{"artist": ""}', "se_artist", ""),
    (r'{"artist": " Écho \"\\\n🌙"}', "se_artist", ' Écho "\\\n🌙'),
    (
        ' \t{"extra": {"song": "inner", "list": [1]}, "song": "outer"} ',
        "se_song",
        "outer",
    ),
]
INVALID_NUMBER_CASES = [
    ('{"userId": "guest"}', "se_userid"),
    ('{"userId": 9223372036854775808}', "se_userid"),
    ('{"userId": true}', "se_userid"),
    ('{"userId": [1]}', "se_userid"),
    (r'{"userId": "1\n"}', "se_userid"),
    ('{"status": 4294967296}', "se_status"),
    ('{"status": 1.5}', "se_status"),
    ('{"length": "3:41"}', "se_length"),
    ('{"length": "NaN"}', "se_length"),
    ('{"length": "1d"}', "se_length"),
    ('{"length": 1e999}', "se_length"),
    ('{"userId": "x", "itemInSession": "y"}', "se_iteminsession"),
]
NON_OBJECT_LINES = [
    '{"a":',
    '{"song": "x"',
    "[]",
    '[{"song": "x"}]',
    "null",
    "17",
    '"text"',
    "timeout",
    "{'song': 'x'}",
]
BLANK_LINES = ["", " ", "\t \t"]


def parse(spark, feed, lines) -> dict:
    return {
        row.raw_line: row
        for row in parse_lines(made_up.lines(spark, lines), feed).collect()
    }


@pytest.fixture(scope="module")
def parsed(spark) -> dict:
    return parse(
        spark,
        EVENT_FEED,
        [case[0] for case in VALID_EVENT_CASES + INVALID_NUMBER_CASES]
        + NON_OBJECT_LINES
        + BLANK_LINES,
    )


@pytest.mark.parametrize(("line", "column", "value"), VALID_EVENT_CASES)
def test_valid_line_parses_to_expected_value(parsed, line, column, value):
    assert (parsed[line].verdict, parsed[line].reason, parsed[line][column]) == (
        "good",
        None,
        value,
    )


@pytest.mark.parametrize(("line", "column"), INVALID_NUMBER_CASES)
def test_invalid_number_reports_first_failing_column(parsed, line, column):
    assert (parsed[line].verdict, parsed[line].reason, parsed[line].column_name) == (
        "bad",
        "bad_number",
        column,
    )


@pytest.mark.parametrize("line", NON_OBJECT_LINES)
def test_malformed_or_non_object_line_is_classified_as_bad(parsed, line):
    assert (parsed[line].verdict, parsed[line].reason, parsed[line].column_name) == (
        "bad",
        "not_an_object",
        None,
    )


@pytest.mark.parametrize("line", BLANK_LINES)
def test_empty_or_whitespace_line_is_classified_as_blank(parsed, line):
    assert (parsed[line].verdict, parsed[line].reason) == ("blank", None)


def test_unquoted_numbers_in_song_string_columns_keep_original_text(spark):
    line = r'{"title": "a\":1.0 \\", "artist_latitude" : 35.14960, "artist_longitude":-1E2, "song_id": 7, "year": 0}'
    song = parse(spark, SONG_FEED, [line])[line]
    assert (song.ss_artist_latitude, song.ss_artist_longitude, song.ss_song_id) == (
        "35.14960",
        "-1E2",
        "7",
    )
    assert (song.ss_title, song.ss_year) == ('a":1.0 \\', 0)


def test_very_long_escaped_title_is_not_truncated(spark):
    title = 'é"\\:1' * 50_000
    line = json.dumps({"title": title, "artist_latitude": 1.5})
    song = parse(spark, SONG_FEED, [line])[line]
    assert (song.ss_title, song.ss_artist_latitude) == (title, "1.5")


def test_unmapped_song_columns_use_column_name_as_json_key(spark):
    line = '{"name": "North", "song_id": "SO1", "ss_year": 1999}'
    song = parse(spark, build_song_feed({"ss_title": "name"}), [line])[line]
    assert (song.ss_title, song.ss_song_id, song.ss_year) == ("North", None, 1999)


def test_key_map_rejects_unknown_columns():
    with pytest.raises(ValueError, match="ss_genre"):
        build_song_feed({"ss_genre": "genre"})


def test_json_paths_support_nested_objects_and_arrays(spark):
    feed = build_event_feed(
        ["$['track']['credits'][1]", "$.state", *EVENT_PATHS[2:-1], "$.user.id"]
    )
    valid_line = (
        '{"track": {"credits": ["x", "Cove"]}, "state": "in", "user": {"id": " 7"}}'
    )
    sparse_line = '{"track": {"credits": []}, "user": 3}'
    invalid_line = '{"user": {"id": "guest"}}'
    rows = parse(spark, feed, [valid_line, sparse_line, invalid_line])
    assert (
        rows[valid_line].se_artist,
        rows[valid_line].se_auth,
        rows[valid_line].se_userid,
    ) == ("Cove", "in", 7)
    assert (
        rows[sparse_line].verdict,
        rows[sparse_line].se_artist,
        rows[sparse_line].se_userid,
    ) == ("good", None, None)
    assert rows[invalid_line].column_name == "se_userid"


@pytest.mark.parametrize(
    "mapping", [{"jsonpaths": EVENT_PATHS[:17]}, {"jsonpaths": ["artist"] * 18}, [], {}]
)
def test_invalid_mapping_file_is_rejected(spark, tmp_path, mapping):
    (tmp_path / "paths.json").write_text(json.dumps(mapping))
    with pytest.raises(ValueError):
        read_event_mapping(spark, tmp_path / "paths.json")


def test_bundled_mapping_file_matches_default_feed(spark):
    feed = read_event_mapping(
        spark, Path(__file__).parents[1] / "conf" / "event_paths.json"
    )
    assert feed.keys == EVENT_FEED.keys
