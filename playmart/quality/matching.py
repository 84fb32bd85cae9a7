"""Diagnose plays dropped or duplicated by the exact event-to-catalogue join, and suggest better matches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normalize_text
from playmart.functions.times import event_date
from playmart.functions.values import all_not_null
from playmart.operators.merging import exclude_existing_keys
from playmart.operators.nearest import edit_distance_join, with_nearest_points
from playmart.operators.ranking import first_per_key, top_per_group
from playmart.operators.skew import skew_join
from playmart.plans.star import (
    SONG_JOIN_KEYS,
    aggregate_plays,
    with_copies,
    with_song_join_keys,
)
from playmart.sources.scratch import materialize

_JOIN_KEYS = list(SONG_JOIN_KEYS)
_MATCH_CATEGORIES = ("no_song", "unmatched", "incomplete", "one_play", "several_plays")


def reconcile(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count each day's events by match category: no song, unmatched, incomplete, one play or several plays."""
    recording_counts = (
        with_song_join_keys(catalogue)
        .groupBy(*_JOIN_KEYS)
        .agg(
            F.expr(
                "count_if(ss_song_id IS NOT NULL AND ss_artist_id IS NOT NULL) AS recordings"
            )
        )
    )
    has_join_keys = all_not_null(*_JOIN_KEYS)
    dated_events = events.select(
        *_JOIN_KEYS,
        event_date("se_ts").alias("event_date"),
        all_not_null("se_ts", "se_userid", "se_sessionid").alias("is_complete"),
    )
    return (
        skew_join(
            dated_events.where(has_join_keys), recording_counts, _JOIN_KEYS, "left"
        )
        .unionByName(dated_events.where(~has_join_keys), allowMissingColumns=True)
        .selectExpr(
            "event_date",
            "if(is_complete, coalesce(recordings, 0), 0) AS plays",
            """CASE WHEN se_artist IS NULL OR se_song IS NULL THEN 'no_song'
                    WHEN recordings IS NULL THEN 'unmatched'
                    WHEN recordings = 0 OR NOT is_complete THEN 'incomplete'
                    WHEN recordings = 1 THEN 'one_play'
                    ELSE 'several_plays' END AS class""",
        )
        .groupBy("event_date")
        .agg(
            F.expr("count(*) AS event_count"),
            *[
                F.expr(f"count_if(class = '{category}') AS {category}")
                for category in _MATCH_CATEGORIES
            ],
            F.expr("sum(plays) AS play_count"),
        )
    )


def fact_drift(plays: DataFrame, events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return songs whose counts in the stored ``plays`` differ from a rebuild from current staging data.

    Incremental loads never rematch old events, so new and renamed songs make the fact table drift from its sources.
    Use this report to decide when a full rebuild is worth the cost.
    """
    stored_counts = with_copies(plays).selectExpr(
        "p_song_id AS song_id", "p_copies AS stored", "0L AS rebuilt"
    )
    return (
        stored_counts.union(
            aggregate_plays(events, catalogue).selectExpr("p_song_id", "0L", "p_copies")
        )
        .groupBy("song_id")
        .agg(
            F.expr("sum(stored) AS stored_plays"),
            F.expr("sum(rebuilt) AS rebuilt_plays"),
        )
        .where("stored_plays != rebuilt_plays")
    )


def unmatched_songs(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return played songs missing from the catalogue, with event and listener counts and the likely reason.

    The reason is 'spelling' if only case or surrounding spaces differ, else 'unknown_title' or 'unknown_artist'.
    """
    unmatched = _aggregate_unmatched_songs(
        events, catalogue, "count(DISTINCT se_userid) AS listeners"
    )
    normalized = catalogue.select(
        normalize_text("ss_artist_name").alias("artist"),
        normalize_text("ss_title").alias("title"),
    )
    known_titles = (
        normalized.where(all_not_null("artist", "title"))
        .distinct()
        .selectExpr("*", "true AS has_title")
    )
    known_artists = (
        normalized.select("artist").distinct().selectExpr("*", "true AS has_artist")
    )
    with_artist_flag = skew_join(
        unmatched,
        known_artists,
        ["artist"],
        "left",
        probe=events.select(normalize_text("se_artist").alias("artist")),
    )
    return with_artist_flag.join(known_titles, ["artist", "title"], "left").selectExpr(
        *_JOIN_KEYS,
        "event_count",
        "listeners",
        """CASE WHEN has_title THEN 'spelling'
                WHEN has_artist THEN 'unknown_title'
                ELSE 'unknown_artist' END AS reason""",
    )


def near_titles(
    events: DataFrame, catalogue: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each unmatched song to the same artist's closest catalogue title within ``max_edits`` edits."""
    unmatched = materialize(_aggregate_unmatched_songs(events, catalogue))
    catalogue_titles = catalogue.where(
        all_not_null("ss_artist_name", "ss_title", "ss_song_id")
    ).select(
        normalize_text("ss_artist_name").alias("artist"),
        normalize_text("ss_title").alias("listed_title"),
        F.expr("ss_song_id AS song_id"),
        F.expr("ss_title AS catalogue_title"),
    )
    catalogue_titles = first_per_key(
        catalogue_titles, ["artist", "listed_title"], ["song_id", "catalogue_title"]
    )
    unmatched_titles = unmatched.select("artist", "title").distinct()
    candidates = edit_distance_join(
        unmatched_titles,
        catalogue_titles,
        ["artist"],
        ("title", "listed_title"),
        max_edits,
    )
    best_matches = first_per_key(
        candidates, ["artist", "title"], ["edit_distance", "song_id", "catalogue_title"]
    )
    return unmatched.join(best_matches, ["artist", "title"]).select(
        *_JOIN_KEYS, "song_id", "catalogue_title", "edit_distance", "event_count"
    )


def nearest_recordings(
    events: DataFrame, catalogue: DataFrame, few: int = 16
) -> DataFrame:
    """Match each event to the recording of its song whose duration is closest to the reported length.

    Ties and null or non-finite lengths resolve to the lowest song ID. Songs with at most ``few`` distinct
    durations have them joined as an array. For other songs, reported lengths and durations are sorted
    together to find the nearest neighbours, which avoids join fan-out.
    """

    def build_finite_seconds_sql(column: str) -> str:
        return f"if(abs({column}) < double('inf'), {column}, NULL) AS seconds"

    songs_with_ids = with_song_join_keys(catalogue).where(all_not_null("ss_song_id"))
    recordings = songs_with_ids.selectExpr(
        *_JOIN_KEYS, "ss_song_id AS song_id", build_finite_seconds_sql("ss_duration")
    )
    recordings_with_duration = recordings.where(all_not_null("seconds"))
    durations = recordings_with_duration.groupBy(*_JOIN_KEYS, "seconds").agg(
        F.expr("min(song_id) AS song_id")
    )
    candidates = (
        top_per_group(durations, _JOIN_KEYS, ["seconds"], few + 1, "option_no")
        .groupBy(*_JOIN_KEYS)
        .agg(F.expr("collect_list(struct(seconds, song_id)) AS options"))
    )
    songs = materialize(
        recordings.groupBy(*_JOIN_KEYS)
        .agg(
            F.expr("count(DISTINCT song_id) AS candidate_songs"),
            F.expr("min(song_id) AS least_id"),
        )
        .join(candidates, _JOIN_KEYS, "left")
        .withColumn(
            "is_crowded", F.expr(f"coalesce(array_size(options) > {few}, false)")
        )
    )

    event_keys = ("se_userid", "se_sessionid", "se_iteminsession", "se_ts")
    song_events = events.where(all_not_null(*_JOIN_KEYS)).selectExpr(
        *_JOIN_KEYS, *event_keys, build_finite_seconds_sql("se_length")
    )
    matched = skew_join(song_events, songs, _JOIN_KEYS)
    if not songs.where("is_crowded").isEmpty():
        needs_search = F.expr("is_crowded AND seconds IS NOT NULL")
        events_to_search = matched.where(needs_search).drop("options")
        search_results = with_nearest_points(
            events_to_search, durations, _JOIN_KEYS, "seconds", "options"
        )
        matched = matched.where(~needs_search).unionByName(search_results)

    duration_gaps_sql = "transform(options, option -> struct(abs(option.seconds - seconds) AS gap, option.song_id AS id))"
    return matched.withColumn(
        "best", F.expr(f"if(seconds IS NULL, NULL, array_min({duration_gaps_sql}))")
    ).selectExpr(
        *event_keys,
        "coalesce(best.id, least_id) AS song_id",
        "best.gap AS duration_gap",
        "candidate_songs",
    )


def _aggregate_unmatched_songs(
    events: DataFrame, catalogue: DataFrame, *agg_exprs: str
) -> DataFrame:
    """Return one row per played song missing from the catalogue, with normalized ``artist`` and ``title``."""
    played_songs = (
        events.where(all_not_null(*_JOIN_KEYS))
        .groupBy(*_JOIN_KEYS)
        .agg(*map(F.expr, ["count(*) AS event_count", *agg_exprs]))
    )
    unmatched = exclude_existing_keys(
        played_songs,
        with_song_join_keys(catalogue).select(*_JOIN_KEYS).distinct(),
        _JOIN_KEYS,
    )
    return unmatched.withColumns(
        {"artist": normalize_text("se_artist"), "title": normalize_text("se_song")}
    )
