"""Warehouse job entry points. Each runs on a dataset in a scratch namespace and returns its stored output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.operators.merging import (
    get_affected_partitions,
    union_all,
    with_change_type,
)
from playmart.plans import (
    backfill,
    build,
    compaction,
    daily,
    etl,
    incremental,
    setup,
    staging,
    star,
)
from playmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAGE_EVENTS,
    STAGE_SONGS,
    TIME_TABLE,
    USERS,
)
from playmart.sources.dataset import (
    read_delivered_events,
    read_delivered_songs,
    read_catalogue,
    read_event_lines,
    read_events,
    read_song_lines,
    read_staging,
)
from playmart.sources.feeds import SONG_FEED, read_event_mapping
from playmart.sources.replay import restore_feed, write_mapping_file
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse, materialize_as_table

# A fixed load time keeps the report for the uncleaned transform deterministic.
PLAIN_LOAD_TIME = datetime(2021, 2, 28, 23, 59, 58, 750_000)


def run_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all seven tables from both JSON feeds and return the most played title.

    This is the end-to-end nightly job. The input files are restored from the dataset's archived lines.
    """
    return etl.run_etl(
        Warehouse.scratch(spark), *_restore_delivery_files(spark, data_dir)
    )


def etl_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash after the fact table is written, then resume from persisted state alone.

    Returns one row per table with the attempt that committed it, showing that no completed step was rerun.
    """
    initial_warehouse = Warehouse.scratch(spark)
    input_paths = _restore_delivery_files(spark, data_dir)
    etl.load_warehouse(
        initial_warehouse, *input_paths, run="nightly", stop_after=SONGPLAY
    )
    resumed_warehouse = Warehouse(
        spark, initial_warehouse.namespace, str(initial_warehouse.root)
    )
    etl.load_warehouse(resumed_warehouse, *input_paths, run="nightly")
    return etl.get_run_status(resumed_warehouse, "nightly")


def warehouse_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a namespace containing staged data and describe the seven resulting empty tables."""
    warehouse = Warehouse.scratch(spark)
    staging.import_staging(warehouse, *read_staging(spark, data_dir))
    setup.reset_tables(warehouse)
    return setup.describe_tables(warehouse)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event feed, then the song feed, and reconcile their line counts.

    Returns one row per staging table. Blank, bad and loaded lines add up to the input line count, so no
    line is dropped silently.
    """
    warehouse = Warehouse.scratch(spark)
    event_folder, song_folder, mapping_file = _restore_delivery_files(spark, data_dir)
    feed_folders = {
        read_event_mapping(spark, mapping_file): event_folder,
        SONG_FEED: song_folder,
    }
    for feed, folder in feed_folders.items():
        staging.load_folder(warehouse, feed, folder)
    return union_all(
        staging.reconcile_line_counts(warehouse, feed) for feed in feed_folders
    )


def load_stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log's JSON files using a path-mapping file and return the staging table."""
    warehouse = Warehouse.scratch(spark)
    feed = read_event_mapping(spark, write_mapping_file(spark))
    staging.load_folder(
        warehouse, feed, restore_feed(read_event_lines(spark, data_dir))
    )
    return warehouse.read(STAGE_EVENTS)


def load_stage_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalogue's JSON files, mapping fields by key name, and return the staging table."""
    warehouse = Warehouse.scratch(spark)
    staging.load_folder(
        warehouse, SONG_FEED, restore_feed(read_song_lines(spark, data_dir))
    )
    return warehouse.read(STAGE_SONGS)


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and count the rows, distinct keys and referenced keys of each table.

    The job fails on a duplicate key or a play with no matching dimension row.
    """
    audit = build.build_star(Warehouse.scratch(spark), *read_staging(spark, data_dir))
    return audit.select("table_name", "row_count", "distinct_keys", "used_keys")


def build_star_plain(
    spark: SparkSession, data_dir: str, load_time: datetime = PLAIN_LOAD_TIME
) -> DataFrame:
    """Try to load uncleaned staging data into the star schema and report which tables accept it.

    This shows why :func:`build_star` cleans the data: a single anonymous event fails an entire table's load.
    """
    return build.append_uncleaned(
        Warehouse.scratch(spark), *read_staging(spark, data_dir), load_time
    )


def etl_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse from the staged data, ingest the next batch, and report the changes per table.

    This is the daily alternative to a full refresh, as it does not rejoin historical events.
    """
    warehouse = create_populated_warehouse(spark, data_dir)
    return incremental.ingest_new_lines(
        warehouse, read_event_lines(spark, data_dir), read_song_lines(spark, data_dir)
    )


def fact_songplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table: one row per play, with ids assigned in time order."""
    return build.append_matched_plays(
        Warehouse.scratch(spark), *read_staging(spark, data_dir)
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the user dimension: each user's latest name, gender and level."""
    return materialize_as_table(star.users(read_events(spark, data_dir)), USERS)


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the song dimension: one row per song id."""
    return materialize_as_table(star.songs(read_catalogue(spark, data_dir)), SONGS)


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the artist dimension: one row per artist id."""
    return materialize_as_table(
        star.build_artist_dim(read_catalogue(spark, data_dir)), ARTISTS
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the time dimension: one row per distinct play start time."""
    return materialize_as_table(
        star.build_time_dim(star.build_weighted_plays(*read_staging(spark, data_dir))),
        TIME_TABLE,
    )


def songplay_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return plays denormalized with song, artist and calendar attributes, so analysts need no joins."""
    warehouse = Warehouse.scratch(spark)
    build.write_wide_plays(warehouse, *read_staging(spark, data_dir))
    return warehouse.read(build.SONGPLAY_WIDE)


def songplay_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the plays from the next event batch to the fact table and return the new rows.

    New ids continue from the current maximum, so previously assigned ids stay valid.
    """
    warehouse = Warehouse.scratch(spark)
    events, catalogue = read_staging(spark, data_dir)
    _, new_events = run_concurrently(
        spark,
        lambda: build.append_matched_plays(warehouse, events, catalogue),
        lambda: _read_new_events(spark, data_dir),
    )
    return build.append_matched_plays(warehouse, new_events, catalogue)


def warehouse_compact(
    spark: SparkSession, data_dir: str, num_buckets: int = 8
) -> DataFrame:
    """Append the next batch week by week to a bucketed fact table, then compact it and the time dimension.

    Returns daily counts and id statistics, which show that neither the appends nor the compaction changed a row.
    """
    warehouse = Warehouse.scratch(spark)
    events, catalogue = read_staging(spark, data_dir)
    _, new_events = run_concurrently(
        spark,
        lambda: build.write_star(
            warehouse,
            events,
            catalogue,
            tables=(SONGPLAY, TIME_TABLE),
            fact_buckets=num_buckets,
        ),
        lambda: _read_new_events(spark, data_dir).selectExpr(
            "*", "trunc(CAST(arrived_at AS date), 'week') AS week"
        ),
    )
    for week in get_affected_partitions(new_events, "week"):
        new_plays = build.append_matched_plays(
            warehouse, new_events.where(F.col("week") == week), catalogue
        )
        incremental.append_missing_times(warehouse, new_plays)
    compaction.compact_star(warehouse)
    plays = warehouse.read(SONGPLAY).selectExpr(
        "p_start_time AS instant", "p_songplay_id AS id"
    )
    return (
        union_all(
            [plays, warehouse.read(TIME_TABLE).selectExpr("t_start_time AS instant")]
        )
        .groupBy(F.expr("CAST(instant AS date) AS play_date"))
        .agg(
            F.expr("count(id) AS play_count"),
            F.expr("min(id) AS least_id"),
            F.expr("max(id) AS greatest_id"),
            F.expr("sum(id) AS id_sum"),
            F.expr("count_if(id IS NULL) AS time_rows"),
        )
    )


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the next event batch and return all users, marked inserted, updated or unchanged.

    Records are compared by event time, so a late-arriving record never overwrites a newer one.
    """
    warehouse = Warehouse.scratch(spark)
    incremental.merge_users(warehouse, read_events(spark, data_dir), "staged")
    before = warehouse.snapshot(USERS)
    incremental.merge_users(
        warehouse, read_delivered_events(spark, data_dir), "delivered"
    )
    return with_change_type(before, warehouse.read(USERS), USERS)


def catalogue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the next song batch and return all songs, marked inserted, updated or unchanged.

    The last record to arrive for a song replaces its entire row.
    """
    warehouse = Warehouse.scratch(spark)
    _, revisions = run_concurrently(
        spark,
        lambda: warehouse.replace(SONGS, star.songs(read_catalogue(spark, data_dir))),
        lambda: _read_song_revisions(spark, data_dir),
    )
    before = warehouse.snapshot(SONGS)
    incremental.merge_songs(warehouse, revisions)
    return with_change_type(before, warehouse.read(SONGS), SONGS)


def late_song_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the plays for unmatched staged events whose songs arrive in the next batch.

    Without the backfill, plays that occur before their song is in the catalogue would be lost permanently.
    """
    warehouse = Warehouse.scratch(spark)
    events, catalogue = read_staging(spark, data_dir)
    *_, late_songs = run_concurrently(
        spark,
        lambda: build.append_matched_plays(warehouse, events, catalogue),
        lambda: backfill.store_unmatched_events(warehouse, events, catalogue),
        lambda: _read_song_revisions(spark, data_dir),
    )
    return backfill.backfill_plays(warehouse, late_songs, "backfill")


def daily_plays_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the daily play and listener counts with the next event batch and return them.

    Each day is marked created, rewritten or kept. Only the days affected by the batch are recomputed.
    """
    warehouse = Warehouse.scratch(spark)
    events, catalogue = read_staging(spark, data_dir)
    _, new_events = run_concurrently(
        spark,
        lambda: daily.refresh_daily_plays(
            warehouse, star.build_weighted_plays(events, catalogue), "staged"
        ),
        lambda: _read_new_events(spark, data_dir),
    )
    daily.refresh_daily_plays(
        warehouse, star.build_weighted_plays(new_events, catalogue), "delivered"
    )
    return daily.build_refresh_report(warehouse, "delivered")


def create_populated_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse with the dataset's staging tables and the star schema built from them."""
    warehouse = Warehouse.scratch(spark)
    staging_dfs = read_staging(spark, data_dir)
    run_concurrently(
        spark,
        lambda: staging.import_staging(warehouse, *staging_dfs),
        lambda: build.write_star(warehouse, *staging_dfs),
    )
    return warehouse


def _restore_delivery_files(spark: SparkSession, data_dir: str) -> list[str]:
    """Restore the next batch as input for a full run, returning the event folder, song folder and mapping file."""
    return run_concurrently(
        spark,
        lambda: restore_feed(read_event_lines(spark, data_dir)),
        lambda: restore_feed(read_song_lines(spark, data_dir)),
        lambda: write_mapping_file(spark),
    )


def _read_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and materialize the next batch's playable events, since the join and id assignment scan them repeatedly."""
    return materialize(
        star.filter_playable_events(read_delivered_events(spark, data_dir)).select(
            *star.PLAY_SOURCE_COLUMNS, "arrived_at"
        )
    )


def _read_song_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(star.get_latest_revisions(read_delivered_songs(spark, data_dir)))
