"""Entry points that run each report on a dataset. The star schema is derived on the fly and not persisted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.functions.times import MS_PER_WEEK
from playmart.plans import star
from playmart.reports import artists, audience, periods, sessions, titles
from playmart.sources.dataset import read_catalogue, read_events, read_staging


def most_played_song(spark: SparkSession, data_dir: str, limit: int = 1) -> DataFrame:
    """Return the most played title. Songs that share a title are combined; ties are broken by ascending title."""
    return titles.top_titles(
        _read_play_totals(spark, data_dir), _read_songs(spark, data_dir), limit
    )


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most played titles."""
    return most_played_song(spark, data_dir, limit=10)


def plays_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and distinct played songs for each title with at least one play."""
    return titles.plays_by_title(
        _read_play_totals(spark, data_dir), _read_songs(spark, data_dir)
    )


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's 40 most played songs, with their previous week's rank and weeks on the chart."""
    return titles.weekly_chart(_read_play_totals(spark, data_dir, MS_PER_WEEK))


def trending_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect breakouts: days on which a song had at least three times its trailing average plays."""
    return titles.trending_songs(_read_weighted_plays(spark, data_dir))


def catalogue_long_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the whole catalogue by plays to show how concentrated listening is and which songs are unplayed."""
    return titles.long_tail(
        _read_play_totals(spark, data_dir), _read_songs(spark, data_dir)
    )


def artist_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly plays, paid plays, listeners, new listeners and share of all plays."""
    return artists.monthly_report(
        _read_weighted_plays(spark, data_dir), _read_artists(spark, data_dir)
    )


def artist_royalty_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's monthly share of subscription fees under the pro-rata and user-centric models."""
    return artists.royalty_shares(_read_weighted_plays(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five artists by listeners in each location, with the lift over their overall play share."""
    return artists.top_by_location(_read_weighted_plays(spark, data_dir))


def artist_origin_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count artists, plays and listeners by artist location, binned into a five-degree grid for mapping."""
    return artists.origin_map(
        _read_weighted_plays(spark, data_dir), _read_artists(spark, data_dir)
    )


def plays_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays, listeners and songs by hour, day, month and year, with a grand total.

    Distinct counts are not additive, so each grain has its own rows.
    """
    return periods.calendar_rollup(_read_weighted_plays(spark, data_dir))


def plays_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count free and paid plays for each of the 168 hours of the week, including hours with no plays."""
    return periods.weekday_hours(_read_weighted_plays(spark, data_dir))


def peak_concurrent_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent listens per hour for capacity planning."""
    return periods.peak_concurrency(read_events(spark, data_dir))


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's listening, including plays, distinct songs, longest streak and top artist."""
    return audience.listening_summary(
        _read_weighted_plays(spark, data_dir), _read_users(spark, data_dir)
    )


def audience_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and listeners by gender, level and song decade, with all subtotals for use in dashboards."""
    return audience.audience_cube(
        _read_weighted_plays(spark, data_dir),
        _read_users(spark, data_dir),
        _read_songs(spark, data_dir),
    )


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's subscription level history. The user dimension stores only the current level."""
    return audience.level_history(read_events(spark, data_dir))


def subscriber_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily upgrades, downgrades and end-of-day paying users."""
    return audience.subscriber_movements(read_events(spark, data_dir))


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact active user counts for each day over rolling 1-, 7- and 28-day windows."""
    return audience.rolling_active_users(read_events(spark, data_dir))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of users grouped by their first active week."""
    return audience.retention_cohorts(read_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events to one row per session, with duration, activity and error counts, and entry and exit pages."""
    return sessions.session_summary(read_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reach each step of the ordered free-to-paid funnel, by week."""
    return sessions.funnel(read_events(spark, data_dir))


def song_skip_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's skip rate, inferred from the time until the session's next song starts."""
    return sessions.skip_rates(read_events(spark, data_dir))


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five songs most often played right after each song, as autoplay candidates."""
    return sessions.song_transitions(read_events(spark, data_dir))


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's ten most similar songs by session co-occurrence, normalized for popularity."""
    return sessions.similar_songs(_read_weighted_plays(spark, data_dir))


def _read_weighted_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_weighted_plays(*read_staging(spark, data_dir))


def _read_play_totals(
    spark: SparkSession, data_dir: str, period_millis: int | None = None
) -> DataFrame:
    return star.aggregate_plays(*read_staging(spark, data_dir), period_millis)


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.users(read_events(spark, data_dir))


def _read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.songs(read_catalogue(spark, data_dir))


def _read_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_artist_dim(read_catalogue(spark, data_dir))
