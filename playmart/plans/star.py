"""Transform the staged events and catalogue into star schema rows. Nothing here writes a warehouse table.

The ``project_*`` functions are plain projections that retain the duplicates and nulls in staging. The others
clean them into tables with unique, non-null keys. Rows are always selected by a total ordering, so
results are deterministic regardless of input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import (
    FIRST_MONDAY_MS,
    calendar_fields,
    epoch_micros,
    event_time,
)
from playmart.functions.values import nulls_last, all_not_null
from playmart.operators.constraints import drop_incomplete
from playmart.operators.ranking import first_per_key
from playmart.operators.sequences import (
    RangeBounds,
    compute_split_points,
    number_sorted_rows,
    with_row_number,
)
from playmart.operators.skew import fits_broadcast, many_to_many_join, skew_join
from playmart.schemas import (
    ARTISTS,
    FOREIGN_KEYS,
    SONGPLAY,
    SONGS,
    STAGE_SONGS,
    USERS,
    Table,
)
from playmart.sources.scratch import materialize

SONG_JOIN_KEYS = ("se_artist", "se_song")
RECORDING_COLUMNS = ("ss_artist_name", "ss_title", "ss_song_id", "ss_artist_id")

# Event columns needed to build plays and users.
PLAY_SOURCE_COLUMNS = (
    *SONG_JOIN_KEYS,
    "se_ts",
    "se_userid",
    "se_sessionid",
    "se_iteminsession",
    "se_level",
    "se_location",
    "se_useragent",
)
USER_SOURCE_COLUMNS = (
    "se_userid",
    "se_firstname",
    "se_lastname",
    "se_gender",
    "se_level",
    "se_ts",
    "se_sessionid",
    "se_iteminsession",
)

# Sort order for assigning play ids. It covers every stored column, so tied rows are interchangeable.
PLAY_ORDER = (
    "p_start_time",
    "p_user_id",
    "p_session_id",
    "p_item_no",
    "p_song_id",
    "p_level",
    "p_artist_id",
    "p_location",
    "p_user_agent",
)

# Incoming records are applied in this order.
ARRIVAL_ORDER = ("arrived_at", "file_path", "line_no")

# A user's latest record is the maximum by these columns, with nulls sorting lowest.
USER_RECENCY_ORDER = ("se_ts", "se_sessionid", "se_iteminsession", *USERS.values)


def with_song_join_keys(catalogue: DataFrame) -> DataFrame:
    """Add artist name and title as join keys under the event column names, dropping rows where either is null."""
    joinable_songs = catalogue.where(all_not_null("ss_artist_name", "ss_title"))
    return joinable_songs.selectExpr(
        "*", "ss_artist_name AS se_artist", "ss_title AS se_song"
    )


def match_events(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Join each event to every catalogue row with exactly the same artist name and title."""
    return many_to_many_join(
        events.where(all_not_null(*SONG_JOIN_KEYS)),
        with_song_join_keys(catalogue),
        SONG_JOIN_KEYS,
    )


def filter_playable_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null artist, song, timestamp, user id and session id."""
    return events.where(
        all_not_null(*SONG_JOIN_KEYS, "se_ts", "se_userid", "se_sessionid")
    )


def filter_songs_with_ids(catalogue: DataFrame) -> DataFrame:
    """Keep catalogue rows that have both a song id and an artist id."""
    return catalogue.where(all_not_null("ss_song_id", "ss_artist_id"))


def project_plays(
    events: DataFrame,
    catalogue: DataFrame,
    start_time: Column | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Join events to the catalogue and select the fact table columns, excluding the play id.

    ``start_time`` defaults to the event time. ``carried`` lists extra catalogue columns to pass through.
    """
    return _select_play_columns(
        match_events(events, catalogue.select(*RECORDING_COLUMNS, *carried)),
        start_time,
        carried,
    )


def build_plays(
    events: DataFrame, catalogue: DataFrame, carried: Sequence[str] = ()
) -> DataFrame:
    """Return one row per play: an event-song match with a timestamp and user, session, song and artist ids."""
    return project_plays(
        filter_playable_events(events),
        filter_songs_with_ids(catalogue),
        carried=carried,
    )


def build_weighted_plays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build plays for aggregation, collapsing duplicate catalogue rows into one row weighted by ``p_copies``.

    This avoids join fan-out when a song is staged many times.
    """
    return build_plays(events, _count_recordings(catalogue), ["p_copies"])


def build_enriched_plays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build plays enriched with all song, artist and time dimension attributes.

    Songs and artists are joined to the catalogue rather than to the plays, so the events go through one
    join instead of three. Time attributes depend only on the start time, so they are derived without a join.
    """
    enriched_recordings = enrich_recordings(catalogue)
    return build_plays(
        events, enriched_recordings, SONGS.values + ARTISTS.values
    ).select("*", *calendar_fields("p_start_time"))


def enrich_recordings(
    catalogue: DataFrame, carried: Sequence[str] = (*SONGS.values, *ARTISTS.values)
) -> DataFrame:
    """Add the song and artist dimension attributes listed in ``carried`` to the catalogue rows that have both ids."""
    recordings = filter_songs_with_ids(catalogue).selectExpr(
        *RECORDING_COLUMNS, "ss_song_id AS p_song_id", "ss_artist_id AS p_artist_id"
    )
    enriched_recordings = join_dimensions(
        recordings, {SONGS: songs(catalogue), ARTISTS: build_artist_dim(catalogue)}
    )
    return materialize(enriched_recordings.select(*RECORDING_COLUMNS, *carried))


def aggregate_plays(
    events: DataFrame, catalogue: DataFrame, period_millis: int | None = None
) -> DataFrame:
    """Count plays per song, and optionally per UTC hour, day or week, for reports that only need counts.

    When grouped by period, ``p_start_time`` is the start of the period.
    """
    period_exprs = (
        {"p_start_time": f"se_ts - pmod(se_ts - {FIRST_MONDAY_MS}, {period_millis})"}
        if period_millis
        else {}
    )
    play_counts = count_matched_pairs(
        filter_playable_events(events), filter_songs_with_ids(catalogue), period_exprs
    )
    return play_counts.withColumns({name: event_time(name) for name in period_exprs})


def count_matched_pairs(
    events: DataFrame, catalogue: DataFrame, group_exprs: Mapping[str, str]
) -> DataFrame:
    """Count event-song matches as ``p_copies``, grouped by song, artist and the named event expressions.

    Both sides are pre-aggregated before the join. ``group_exprs`` should have low cardinality, so that a
    popular song contributes only a few rows to the join and the raw events are never shuffled.
    """
    event_counts = (
        events.where(all_not_null(*SONG_JOIN_KEYS))
        .groupBy(
            *SONG_JOIN_KEYS,
            *[F.expr(f"{expr} AS {name}") for name, expr in group_exprs.items()],
        )
        .agg(F.expr("count(*) AS events"))
    )
    recording_counts = with_song_join_keys(_count_recordings(catalogue))
    return skew_join(
        recording_counts,
        event_counts,
        SONG_JOIN_KEYS,
        probe=with_song_join_keys(catalogue),
    ).selectExpr(
        *group_exprs,
        "ss_song_id AS p_song_id",
        "ss_artist_id AS p_artist_id",
        "events * p_copies AS p_copies",
    )


def with_copies(rows: DataFrame) -> DataFrame:
    """Add ``p_copies``, the number of plays each row represents, with a value of 1 if the column is missing."""
    return (
        rows if "p_copies" in rows.columns else rows.selectExpr("*", "1L AS p_copies")
    )


def number_plays(
    rows: DataFrame, first_id: int = 1, events: DataFrame | None = None
) -> DataFrame:
    """Assign deterministic, gapless surrogate keys in time order and return the fact rows sorted by id.

    If the source ``events`` are given, range partition bounds come from their timestamps, so the join runs only once.
    Events heavily skewed to one timestamp cannot be partitioned by time, so the join output is sampled instead.
    """
    split_points = (
        None
        if events is None
        else compute_split_points(filter_playable_events(events), "se_ts * 1000D")
    )
    bounds = (
        None
        if split_points is None
        else RangeBounds(epoch_micros("p_start_time"), split_points)
    )
    numbered_plays = with_row_number(
        rows, nulls_last(*PLAY_ORDER), "p_songplay_id", first_id, borders=bounds
    )
    return numbered_plays.select(*SONGPLAY.columns)


def numbered_matches(
    events: DataFrame, catalogue: DataFrame, first_id: int = 1
) -> DataFrame:
    """Combine :func:`build_plays` and :func:`number_plays`, shuffling the events only once.

    A catalogue that is too large to broadcast is joined within the time range partitions used to assign ids.
    """
    playable_events = filter_playable_events(events).select(*PLAY_SOURCE_COLUMNS)
    recordings = with_song_join_keys(filter_songs_with_ids(catalogue)).select(
        *SONG_JOIN_KEYS, "ss_song_id", "ss_artist_id"
    )
    split_points = (
        None
        if fits_broadcast(with_song_join_keys(catalogue.select(*RECORDING_COLUMNS)))
        else compute_split_points(playable_events, "se_ts")
    )
    if split_points is None:
        return number_plays(build_plays(events, catalogue), first_id, events)
    matched_events = RangeBounds(F.col("se_ts"), split_points).joined_ranges(
        playable_events, recordings, SONG_JOIN_KEYS, alike="se_userid"
    )
    sorted_plays = _select_play_columns(matched_events).sortWithinPartitions(
        *nulls_last(*PLAY_ORDER)
    )
    return number_sorted_rows(sorted_plays, "p_songplay_id", first_id).select(
        *SONGPLAY.columns
    )


def extract_user_records(events: DataFrame) -> DataFrame:
    """Extract one user record per event, including the columns used to order records by recency."""
    return events.selectExpr(
        "se_userid AS u_user_id",
        "se_firstname AS u_first_name",
        "se_lastname AS u_last_name",
        "se_gender AS u_gender",
        "se_level AS u_level",
        "se_ts",
        "se_sessionid",
        "se_iteminsession",
        "1L AS event_count",
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Return each user's latest record and total ``event_count``. The result can be re-aggregated with new records."""
    return (
        records.where(all_not_null("u_user_id"))
        .groupBy("u_user_id")
        .agg(
            F.expr(f"max(struct({', '.join(USER_RECENCY_ORDER)})) AS latest"),
            F.expr("sum(event_count) AS total"),
        )
        .selectExpr("u_user_id", "latest.*", "total AS event_count")
    )


def project_users(events: DataFrame) -> DataFrame:
    return extract_user_records(events).select(*USERS.columns)


def users(events: DataFrame) -> DataFrame:
    """Return one row per user, taking all attributes from their latest event."""
    return latest_records(extract_user_records(events)).select(*USERS.columns)


def project_songs(catalogue: DataFrame) -> DataFrame:
    columns = ("ss_song_id", "ss_title", "ss_artist_id", "ss_year", "ss_duration")
    return catalogue.select(*columns).toDF(*SONGS.columns)


def songs(catalogue: DataFrame) -> DataFrame:
    """Deduplicate songs that have an artist id by song id, keeping the first by title, artist id, year and duration."""
    return _deduplicate_by_key(project_songs(catalogue), SONGS)


def project_artists(catalogue: DataFrame) -> DataFrame:
    columns = [
        f"ss_artist_{name}"
        for name in ("id", "name", "location", "latitude", "longitude")
    ]
    return catalogue.select(*columns).toDF(*ARTISTS.columns)


def build_artist_dim(catalogue: DataFrame) -> DataFrame:
    """Deduplicate artists by artist id, keeping the first by name, location, latitude and longitude."""
    return _deduplicate_by_key(project_artists(catalogue), ARTISTS)


def build_time_dim(rows: DataFrame) -> DataFrame:
    """Return one row per distinct play start time, with its calendar fields."""
    start_times = rows.selectExpr("p_start_time AS t_start_time").distinct()
    return start_times.select("t_start_time", *calendar_fields("t_start_time"))


def get_latest_revisions(song_records: DataFrame) -> DataFrame:
    """Return the latest record per song id by arrival order, ignoring records with a null song or artist id."""
    valid_records = filter_songs_with_ids(song_records).select(
        *STAGE_SONGS.columns, *ARRIVAL_ORDER
    )
    return first_per_key(
        valid_records, ["ss_song_id"], [F.desc(name) for name in ARRIVAL_ORDER]
    ).drop(*ARRIVAL_ORDER)


def apply_revisions(catalogue: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert ``revisions`` into the catalogue, replacing all existing rows with the same song id.

    Rows with a null song id bypass the join to avoid skew, as they would all hash to one partition.
    """
    unchanged_songs = skew_join(
        catalogue.where(all_not_null("ss_song_id")),
        revisions,
        ["ss_song_id"],
        "left_anti",
    )
    return (
        catalogue.where("ss_song_id IS NULL")
        .unionByName(unchanged_songs)
        .unionByName(revisions)
    )


def join_dimensions(rows: DataFrame, dimensions: dict[Table, DataFrame]) -> DataFrame:
    """Join dimension attributes onto plays, broadcasting each dimension only if it is small enough."""
    joined = rows
    for table, dimension in dimensions.items():
        foreign_key = FOREIGN_KEYS[table]
        joined = skew_join(
            joined,
            dimension.withColumnRenamed(table.key[0], foreign_key),
            [foreign_key],
            probe=rows,
        )
    return joined


def _select_play_columns(
    matched_events: DataFrame,
    start_time: Column | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    return matched_events.withColumn(
        "p_start_time", event_time("se_ts") if start_time is None else start_time
    ).selectExpr(
        "p_start_time",
        "se_userid AS p_user_id",
        "se_level AS p_level",
        "ss_song_id AS p_song_id",
        "ss_artist_id AS p_artist_id",
        "se_sessionid AS p_session_id",
        "se_location AS p_location",
        "se_useragent AS p_user_agent",
        "se_iteminsession AS p_item_no",
        *carried,
    )


def _count_recordings(catalogue: DataFrame) -> DataFrame:
    return catalogue.groupBy(*RECORDING_COLUMNS).agg(F.expr("count(*) AS p_copies"))


def _deduplicate_by_key(df: DataFrame, table: Table) -> DataFrame:
    return first_per_key(
        drop_incomplete(df, table), table.key, nulls_last(*table.values)
    )
