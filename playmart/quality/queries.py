"""Entry points that run each data quality check on a dataset."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.concurrency import run_concurrently
from playmart.operators.merging import union_all
from playmart.plans import staging, star
from playmart.quality import deliveries, keys, matching, profile
from playmart.sources.dataset import (
    read_delivered_events,
    read_delivered_songs,
    read_event_lines,
    read_events,
    read_song_lines,
    read_staging,
)
from playmart.sources.feeds import EVENT_FEED, SONG_FEED, Feed, parse_lines
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse, materialize_as_table


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that staging would load into each required column of the star schema.

    Run this before a build to see how many rows will be dropped and which values they are missing.
    """
    return keys.null_report(*read_staging(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate dimension keys in staging.

    One variant indicates harmless exact duplicates. With more, the build must choose between conflicting rows.
    """
    return keys.duplicate_report(*read_staging(spark, data_dir))


def load_files_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each delivered file on an all-or-nothing basis and return its recorded load status.

    A rejected file loads no rows, so it can be fixed and redelivered without creating duplicates.
    """
    warehouse = Warehouse.scratch(spark)

    def load_files(lines: DataFrame, feed: Feed) -> DataFrame:
        staging.load_feed(
            warehouse, feed, lines, on_bad_line=staging.BadLinePolicy.REFUSE_FILE
        )
        return warehouse.read(staging.file_table(feed)).drop("blank_lines")

    return _run_on_both_feeds(spark, data_dir, load_files)


def load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from both feeds and return them with their source location and error reason."""
    warehouse = Warehouse.scratch(spark)

    def quarantine_bad_lines(lines: DataFrame, feed: Feed) -> DataFrame:
        table = staging.quarantine_table(feed)
        warehouse.append(
            table, staging.get_quarantine_rows(parse_lines(lines, feed), feed)
        )
        return warehouse.read(table)

    return _run_on_both_feeds(spark, data_dir, quarantine_bad_lines)


def feed_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types found in each feed.

    The loaders ignore unknown keys, so this surfaces new or renamed keys before they cause unnoticed data loss.
    """
    return _run_on_both_feeds(spark, data_dir, deliveries.key_drift)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's events by days late, to determine when a day can be considered complete."""
    return deliveries.summarize_lateness(read_delivered_events(spark, data_dir))


def song_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each song in the next delivery."""
    return deliveries.build_song_history(read_delivered_songs(spark, data_dir))


def events_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events from staging and the next delivery to a table, removing duplicates from redelivered files."""
    distinct_events = deliveries.deduplicate_events(
        read_events(spark, data_dir), read_delivered_events(spark, data_dir)
    )
    return materialize_as_table(distinct_events, deliveries.DISTINCT_EVENTS)


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, cardinality, skew and length of every staging column to detect bad loads."""
    return profile.profile_staging(*read_staging(spark, data_dir))


def session_item_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events from gaps in each session's item numbers."""
    return profile.item_gaps(read_events(spark, data_dir))


def event_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily play counts with daily event counts.

    Each event falls into one of five categories, based on whether it matches the catalogue and how many plays result.
    """
    return matching.reconcile(*read_staging(spark, data_dir))


def fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs whose play counts would change in a rebuild after the next song delivery."""
    events, catalogue = read_staging(spark, data_dir)
    revised_catalogue = star.apply_revisions(
        catalogue,
        materialize(star.get_latest_revisions(read_delivered_songs(spark, data_dir))),
    )
    return matching.fact_drift(
        star.aggregate_plays(events, catalogue), events, revised_catalogue
    )


def unmatched_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs with no catalogue match, with event and listener counts to prioritize fixes."""
    return matching.unmatched_songs(*read_staging(spark, data_dir))


def match_near_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each unmatched title to a catalogue song by the same artist, within an edit distance of two."""
    return matching.near_titles(*read_staging(spark, data_dir))


def match_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each event to its most likely recording, based on the reported length.

    The fact table has a row for every recording with the same artist and title, so it can count an event repeatedly.
    """
    return matching.nearest_recordings(*read_staging(spark, data_dir))


def _run_on_both_feeds(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, Feed], DataFrame]
) -> DataFrame:
    """Run ``job`` on each feed's delivered lines and union the results, with the feed name in column ``feed``."""
    event_result, song_result = run_concurrently(
        spark,
        lambda: job(read_event_lines(spark, data_dir), EVENT_FEED),
        lambda: job(read_song_lines(spark, data_dir), SONG_FEED),
    )
    results = {EVENT_FEED.name: event_result, SONG_FEED.name: song_result}
    return union_all(
        df.selectExpr(f"'{name}' AS feed", "*") for name, df in results.items()
    )
