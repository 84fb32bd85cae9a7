"""Build the star schema from the staging tables."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import job_pool, run_concurrently
from playmart.functions.times import load_timestamp
from playmart.functions.values import collection_literal
from playmart.operators.merging import union_all
from playmart.plans import star
from playmart.quality.keys import count_missing_values, verify_star
from playmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAR_TABLES,
    TIME_TABLE,
    USER_RECORDS,
    USERS,
    Table,
)
from playmart.sources.commits import generate_load_name
from playmart.sources.folders import Folder
from playmart.sources.layout import write_files
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_WIDE_COLUMNS = {
    SONGPLAY: (
        "p_start_time",
        "p_user_id",
        "p_session_id",
        "p_level",
        "p_song_id",
        "p_artist_id",
    ),
    SONGS: ("s_title", "s_year", "s_duration"),
    ARTISTS: ARTISTS.values,
    TIME_TABLE: TIME_TABLE.values,
}
SONGPLAY_WIDE = Table(
    "songplay_wide",
    {
        name: table.columns[name]
        for table, names in _WIDE_COLUMNS.items()
        for name in names
    },
)


def build_star(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    load_name: str | None = None,
    fact_buckets: int = 0,
) -> DataFrame:
    """Overwrite the five star schema tables, validate their keys, and return the audit report.

    The ``dropped_rows`` column counts the staged rows dropped from each table for missing a required value.
    """
    _, missing_counts = run_concurrently(
        warehouse.spark,
        lambda: write_star(
            warehouse, events, catalogue, load_name, fact_buckets=fact_buckets
        ),
        lambda: count_missing_values(events, catalogue).collect(),
    )
    dropped_counts = {row.table_name: row.violating_rows for row in missing_counts} | {
        TIME_TABLE.name: 0
    }
    log.info("rows dropped for lack of a required value: %s", dropped_counts)
    dropped_rows = collection_literal(dropped_counts, "map<string, bigint>")[
        F.col("table_name")
    ]
    return verify_star(warehouse).withColumn("dropped_rows", dropped_rows)


def write_star(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    load_name: str | None = None,
    tables: Sequence[Table] = STAR_TABLES,
    fact_buckets: int = 0,
) -> None:
    """Overwrite the given star schema tables, dropping rows that are missing a required value.

    Tables are written concurrently but committed sequentially, in the order given. The time dimension is built
    from the committed fact table. The fact table keeps its declared bucketing unless ``fact_buckets`` overrides it.
    """
    load_name = load_name or generate_load_name("star")
    builders = {
        SONGPLAY: lambda: star.numbered_matches(events, catalogue),
        USERS: lambda: star.latest_records(star.extract_user_records(events)).select(
            *USER_RECORDS.columns
        ),
        SONGS: lambda: star.songs(catalogue),
        ARTISTS: lambda: star.build_artist_dim(catalogue),
        TIME_TABLE: lambda: star.build_time_dim(warehouse.read(SONGPLAY)),
    }
    layouts = {
        SONGPLAY: warehouse.layout(replace(SONGPLAY, buckets=fact_buckets)),
        USERS: USER_RECORDS,
    }

    def write_table(table: Table, temp_dir: Folder) -> Folder:
        write_files(
            builders[table](),
            layouts.get(table, table),
            temp_dir / table.name,
            in_key_order=table is SONGPLAY,
        )
        return temp_dir / table.name

    with warehouse.draft() as temp_dir, job_pool(warehouse.spark) as submit:
        futures = {
            table: submit(write_table, table, temp_dir)
            for table in tables
            if table is not TIME_TABLE
        }
        for table in tables:
            output_dir = (
                futures[table].result()
                if table in futures
                else write_table(table, temp_dir)
            )
            warehouse.publish(
                layouts.get(table, table), output_dir, load_name, replace=True
            )


def append_matched_plays(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    load_name: str | None = None,
) -> DataFrame:
    """Join events to the catalogue, and append the resulting plays as :func:`append_plays` does."""
    return _append_with_ids(
        warehouse, partial(star.numbered_matches, events, catalogue), load_name
    )


def append_plays(
    warehouse: Warehouse, plays: DataFrame, load_name: str | None = None
) -> DataFrame:
    """Append plays to the fact table in its existing layout, and return them as stored.

    Ids continue from the current maximum. Nothing is appended if ``load_name`` is already committed to the table.
    """
    return _append_with_ids(warehouse, partial(star.number_plays, plays), load_name)


def read_plays_between(
    warehouse: Warehouse, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Read the plays in an inclusive UTC date range. Ids follow time, so Parquet statistics skip most other files."""
    date_range = f"BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
    # p_start_date is null for files written before the column was added.
    predicate = f"(p_start_date {date_range} OR p_start_date IS NULL) AND CAST(p_start_time AS date) {date_range}"
    return (
        warehouse.snapshot(SONGPLAY.with_derived)
        .where(predicate)
        .select(*SONGPLAY.columns)
    )


def append_uncleaned(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    load_time: datetime | None = None,
) -> DataFrame:
    """Append raw projections of the staging data to the star schema, using the load time as each play's start time.

    Duplicates are kept, and a null in a required column rejects that table's whole batch. Returns one row
    per table with its input, violating and stored row counts and its earliest start time.
    """
    load_ts = load_timestamp(load_time)
    warehouse.create_missing(*STAR_TABLES)
    checks = count_missing_values(events, catalogue, load_stamped=True).collect()
    counts = {row.table_name: (row.offered_rows, row.violating_rows) for row in checks}
    counts[TIME_TABLE.name] = (1, 0)
    appenders = {
        SONGPLAY: lambda: append_plays(
            warehouse, star.project_plays(events, catalogue, load_ts)
        ),
        USERS: lambda: warehouse.append(USERS, star.project_users(events)),
        SONGS: lambda: warehouse.append(SONGS, star.project_songs(catalogue)),
        ARTISTS: lambda: warehouse.append(ARTISTS, star.project_artists(catalogue)),
        TIME_TABLE: lambda: warehouse.append(
            TIME_TABLE,
            star.build_time_dim(
                warehouse.spark.range(1).withColumn("p_start_time", load_ts)
            ),
        ),
    }
    start_time_cols = {SONGPLAY: "p_start_time", TIME_TABLE: "t_start_time"}

    report = []
    for table, append in appenders.items():
        input_count, violation_count = counts[table.name]
        if violation_count:
            log.warning(
                "%s refuses all %d rows: %d lack a required value",
                table.name,
                input_count,
                violation_count,
            )
        else:
            append()
        report.append(
            warehouse.read(table).selectExpr(
                f"'{table.name}' AS table_name",
                f"{input_count}L AS offered_rows",
                f"{violation_count}L AS violating_rows",
                "count(*) AS stored_rows",
                f"min({start_time_cols.get(table, 'CAST(NULL AS timestamp_ntz)')}) AS start_time",
            )
        )
    return union_all(report)


def write_wide_plays(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame
) -> None:
    """Overwrite the denormalized analytics table of plays with their song, artist and calendar attributes."""
    warehouse.replace(
        SONGPLAY_WIDE,
        star.build_enriched_plays(events, catalogue).select(*SONGPLAY_WIDE.columns),
    )


def _append_with_ids(
    warehouse: Warehouse,
    build_plays_from_id: Callable[[int], DataFrame],
    load_name: str | None,
) -> DataFrame:
    load_name = load_name or generate_load_name("plays")
    if not warehouse.has_load(SONGPLAY, load_name):
        warehouse.append(
            SONGPLAY,
            build_plays_from_id(_get_max_play_id(warehouse) + 1),
            load_name,
            in_key_order=True,
        )
    return warehouse.snapshot(SONGPLAY, load_name)


def _get_max_play_id(warehouse: Warehouse) -> int:
    """Return the maximum play id, or 0 if none. Ids increase across loads, so the scan stops at the latest non-empty load."""
    for load_name in reversed(warehouse.loads(SONGPLAY)):
        max_id = (
            warehouse.snapshot(SONGPLAY, load_name)
            .selectExpr("max(p_songplay_id)")
            .first()[0]
        )
        if max_id is not None:
            return max_id
    return 0
