"""Synthetic rows, feed lines and datasets for the tests, including malformed JSON."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import EVENT_LINES, SONG_LINES, STAGE_EVENTS, STAGE_SONGS, Table
from playmart.sources.feeds import EVENT_KEYS, SONG_KEYS

MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000
ARRIVAL_TIME = datetime(2021, 2, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_JSON_KEYS = dict(zip(STAGE_EVENTS.columns, EVENT_KEYS)) | SONG_KEYS


def to_epoch_millis(iso_timestamp: str) -> int:
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (
        datetime.fromisoformat(iso_timestamp).replace(tzinfo=timezone.utc) - epoch
    ) // timedelta(milliseconds=1)


def make_event(
    artist="Ada Band",
    song="North",
    *,
    ts=1_609_632_000_000,
    userid=1,
    sessionid=10,
    **extra_fields,
) -> dict:
    values = {
        "artist": artist,
        "song": song,
        "ts": ts,
        "userid": userid,
        "sessionid": sessionid,
        **extra_fields,
    }
    return {f"se_{name}": value for name, value in values.items()}


def make_song(
    song_id="SO1",
    title="North",
    artist_id="AR1",
    artist_name="Ada Band",
    **extra_fields,
) -> dict:
    values = {
        "song_id": song_id,
        "title": title,
        "artist_id": artist_id,
        "artist_name": artist_name,
        **extra_fields,
    }
    return {f"ss_{name}": value for name, value in values.items()}


# A small song catalogue and event log. The star schema tests use results calculated by hand from these rows.
SAMPLE_SONGS = [
    make_song(
        "SO1",
        "North",
        "AR1",
        "Ada Band",
        artist_location="Oslo",
        duration=200.5,
        year=2001,
    ),
    make_song("SO2", "South", "AR1", "Ada Band", duration=180.0, year=0),
    make_song("SO3", "North", "AR2", "Écho", duration=95.25, year=1999),
    make_song(
        "SO4", "Tide", "AR3", "Cove", artist_location="Lima", duration=240.0, year=2010
    ),
    make_song(
        "SO5", "Tide", "AR3", "Cove", artist_location="Lima", duration=301.0, year=2012
    ),
]
SAMPLE_EVENTS = [
    make_event(
        "Ada Band",
        "North",
        ts=to_epoch_millis("2021-01-03"),
        userid=1,
        level="free",
        iteminsession=0,
    ),
    make_event(
        "Écho",
        "North",
        ts=to_epoch_millis("2021-01-03T23:59:59.999"),
        userid=1,
        level="paid",
        iteminsession=1,
    ),
    make_event(
        "Ada Band",
        "North",
        ts=to_epoch_millis("2021-01-04"),
        userid=2,
        level="free",
        iteminsession=0,
    ),
    make_event(
        "Cove",
        "Tide",
        ts=to_epoch_millis("2024-02-29T12:00"),
        userid=2,
        level="free",
        iteminsession=0,
    ),
    make_event(
        "ada band",
        "South",
        ts=to_epoch_millis("2024-12-30"),
        userid=3,
        level="paid",
        iteminsession=0,
    ),
    make_event(
        "Ada Band",
        "South",
        ts=to_epoch_millis("2024-12-30"),
        userid=3,
        level="free",
        iteminsession=1,
    ),
    make_event(
        None,
        None,
        ts=to_epoch_millis("2024-12-30T00:00:01"),
        userid=None,
        level="free",
        iteminsession=0,
    ),
    make_event(
        "Cove",
        "Tide",
        ts=to_epoch_millis("2024-12-30T00:00:02"),
        userid=None,
        level="free",
        iteminsession=1,
    ),
]


def to_json_line(row: dict | str) -> str:
    """Serialize a staging row as a JSON feed line. Strings are returned unchanged."""
    return (
        row
        if isinstance(row, str)
        else json.dumps({_JSON_KEYS[name]: value for name, value in row.items()})
    )


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table, rows), Table(table.name, table.columns).ddl
    )


def events(spark: SparkSession, rows: Iterable[dict] = SAMPLE_EVENTS) -> DataFrame:
    return make_df(spark, STAGE_EVENTS, rows)


def make_songs_df(
    spark: SparkSession, rows: Iterable[dict] = SAMPLE_SONGS
) -> DataFrame:
    return make_df(spark, STAGE_SONGS, rows)


def make_df_from_tuples(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as 'id int, name string'."""
    table = Table("tuples", dict(column.split() for column in schema.split(",")))
    return make_df(spark, table, (dict(zip(table.columns, row)) for row in rows))


def make_raw_line_rows(
    file_path: str, rows: Iterable[dict | str], arrived_at: datetime = ARRIVAL_TIME
) -> list[dict]:
    return [
        {
            "file_path": file_path,
            "line_no": line_no,
            "arrived_at": arrived_at,
            "raw_line": to_json_line(row),
        }
        for line_no, row in enumerate(rows, 1)
    ]


def lines(
    spark: SparkSession, rows: Iterable[dict | str], file_path: str = "feed.json"
) -> DataFrame:
    return make_df(spark, EVENT_LINES, make_raw_line_rows(file_path, rows))


def write_feed_file(path: Path, rows: Iterable[dict | str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{to_json_line(row)}\n" for row in rows))


def write_parquet(path: Path, table: Table, rows: Iterable[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table, rows), path, row_group_size=500)


def write_data_set(
    data_dir: Path, events=(), songs=(), event_lines=(), song_lines=()
) -> str:
    rows_by_table = {
        STAGE_EVENTS: events,
        STAGE_SONGS: songs,
        EVENT_LINES: event_lines,
        SONG_LINES: song_lines,
    }
    for table, rows in rows_by_table.items():
        write_parquet(data_dir / f"{table.name}.parquet", table, rows)
    return str(data_dir)


# Low cardinality forces ties. The last two artists and titles sort differently by code point and in UTF-16.
_ARTISTS = [
    "Ada Band",
    "ada band",
    " Ada Band ",
    "Écho",
    "Écho",
    "Cove",
    "",
    "～",
    "🌙",
]
_TITLES = [
    "North",
    "north ",
    "Nort",
    "Tide",
    'A "b":1, \\',
    "",
    *(f"No. {n}" for n in range(9)),
    "～",
    "🌙",
]
_DURATIONS = [
    0.0,
    -0.0,
    -1.0,
    0.2,
    100.0,
    150.0,
    200.0,
    3600.0,
    86400.0,
    86400.5,
    math.nan,
    math.inf,
]
_COORDINATES = [
    "0",
    "-0.5",
    "90",
    "-90.0",
    "90.01",
    "180",
    "4.99",
    "1,5",
    " 5",
    "5\n",
    "1e1",
    "n/a",
    "",
]
# Covers an ISO year boundary, a gap with no activity, and the start of daylight saving time in Los Angeles.
_DAYS = [
    "2020-12-20",
    "2020-12-27",
    "2020-12-31",
    "2021-01-01",
    "2021-01-03",
    "2021-01-04",
    "2021-03-14",
]


def write_edge_case_data_set(data_dir: Path, seed: int = 0) -> str:
    """Write a dataset with nulls throughout, ties, extreme values, skewed session and song keys, and many duplicates."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.07 else rng.choice(values)

    def make_random_song() -> dict:
        return make_song(
            choice_or_null("", *(f"SO{n}" for n in range(120))),
            choice_or_null(*_TITLES),
            choice_or_null("", "～", "🌙", *(f"AR{n}" for n in range(40))),
            choice_or_null(*_ARTISTS[1:]),
            artist_latitude=choice_or_null(*_COORDINATES),
            artist_longitude=choice_or_null(*_COORDINATES),
            artist_location=choice_or_null("", "Oslo", "Lima"),
            duration=choice_or_null(*_DURATIONS),
            year=choice_or_null(0, -5, 1999, 2000, 2009),
            num_of_songs=choice_or_null(1),
        )

    def make_random_event() -> dict:
        offset_ms = rng.choice([0, 1, 2, 10, 23]) * HOUR + rng.choice(
            [0, 1, 50_000, 30 * MINUTE, 30 * MINUTE + 1]
        )
        return make_event(
            choice_or_null(*_ARTISTS, "Nobody"),
            choice_or_null(*_TITLES, "Nroth", "TIDE", "🌙🌙"),
            ts=choice_or_null(to_epoch_millis(rng.choice(_DAYS)) + offset_ms),
            userid=choice_or_null(-1, 0, 2**40, *range(1, 25)),
            sessionid=choice_or_null(1, 2, 3, 2**35),
            iteminsession=choice_or_null(-(2**31), 2**31 - 1, *range(8)),
            length=choice_or_null(*_DURATIONS, rng.randrange(90, 260) / 2),
            page=choice_or_null(
                "Play", "Home", "Plans", "Checkout", "Upgrade", "plans"
            ),
            level=choice_or_null("free", "paid", "Paid", ""),
            firstname=choice_or_null("Kim", "～", "🌙"),
            lastname=choice_or_null("Lee", ""),
            gender=choice_or_null("F", "M", "X"),
            location=choice_or_null("", "Oslo", "oslo", "Lima"),
            status=choice_or_null(200, 399, 400),
            auth=choice_or_null("Logged In"),
            method=choice_or_null("PUT"),
            registration=choice_or_null(1540919166796.0),
            useragent=choice_or_null("a", '"b"'),
        )

    def make_feed_lines(rows: list[dict], malformed_lines: list[str]) -> list[dict]:
        line_rows = []
        for file_index, delay_hours in enumerate([0, 0, 100, 168, 169, 400]):
            content = (
                rows[file_index::6]
                + ["", " \t"]
                + (malformed_lines if file_index % 3 == 1 else [])
            )
            rng.shuffle(content)
            line_rows += make_raw_line_rows(
                f"feed/{file_index % 2}/{file_index}.json",
                content,
                ARRIVAL_TIME + timedelta(hours=delay_hours),
            )
        return line_rows

    hot_song_key = {"se_artist": "Ada Band", "se_song": "North"}
    events = [make_random_event() for _ in range(1200)] + [
        make_random_event() | hot_song_key for _ in range(100)
    ]
    events += [
        make_random_event() | {"se_userid": 7, "se_sessionid": 1} for _ in range(900)
    ]
    events += [
        make_event("Cove", "Tide", length=200.0, level="paid", iteminsession=3)
    ] * 600
    songs = [make_random_song() for _ in range(200)] + [
        make_song("SOC", "No. 1", "AR2", "Cove")
    ] * 90
    songs += [make_song(f"HIT{n}", duration=50.0 + 3 * (n % 25)) for n in range(30)] + [
        make_song("SOT", "Tide", "AR2", "Cove")
    ]
    rng.shuffle(events)
    malformed_lines = [
        '{"artist":',
        "[]",
        "null",
        "17",
        "timeout",
        '{"ts": "3:41", "status": 4294967296, "year": 1.5}',
    ]
    event_lines = make_feed_lines(
        [make_random_event() for _ in range(500)] + events[:60], malformed_lines
    )
    resent_songs = [
        make_song("NEW", "Tide", "AR99", "Nobody", year=choice_or_null(2020))
        for _ in range(80)
    ]
    song_lines = make_feed_lines(
        [make_random_song() for _ in range(120)] + resent_songs, malformed_lines
    )
    for row in event_lines + song_lines:
        row["raw_line"] = (
            row["raw_line"].replace("NaN", '" 1.5 "').replace("Infinity", '""')
        )
    return write_data_set(data_dir, events, songs, event_lines, song_lines)
