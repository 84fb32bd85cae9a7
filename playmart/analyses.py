"""Registry of the reports, checks and models that run on a loaded warehouse, with their input tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from playmart.errors import PlaymartError
from playmart.graphs import artists as graphs
from playmart.models import churn, embeddings, forecast, recommend, segments
from playmart.plans.build import read_plays_between
from playmart.quality import keys, matching, profile
from playmart.reports import artists, audience, periods, sessions, titles
from playmart.schemas import (
    ARTISTS,
    SONGPLAY,
    SONGS,
    STAGE_EVENTS,
    STAGE_SONGS,
    USERS,
    Table,
)
from playmart.sketches import estimates
from playmart.sources.warehouse import Warehouse

ANALYSES: dict[str, tuple[Callable[..., DataFrame], list[Table]]] = {
    "most_played_song": (titles.top_titles, [SONGPLAY, SONGS]),
    "plays_by_title": (titles.plays_by_title, [SONGPLAY, SONGS]),
    "weekly_song_chart": (titles.weekly_chart, [SONGPLAY]),
    "trending_songs": (titles.trending_songs, [SONGPLAY]),
    "catalogue_long_tail": (titles.long_tail, [SONGPLAY, SONGS]),
    "artist_monthly_report": (artists.monthly_report, [SONGPLAY, ARTISTS]),
    "artist_royalty_shares": (artists.royalty_shares, [SONGPLAY]),
    "top_artists_by_location": (artists.top_by_location, [SONGPLAY]),
    "artist_origin_map": (artists.origin_map, [SONGPLAY, ARTISTS]),
    "plays_calendar_rollup": (periods.calendar_rollup, [SONGPLAY]),
    "plays_by_weekday_hour": (periods.weekday_hours, [SONGPLAY]),
    "peak_concurrent_listens": (periods.peak_concurrency, [STAGE_EVENTS]),
    "user_listening_summary": (audience.listening_summary, [SONGPLAY, USERS]),
    "audience_cube": (audience.audience_cube, [SONGPLAY, USERS, SONGS]),
    "user_level_history": (audience.level_history, [STAGE_EVENTS]),
    "subscriber_movements": (audience.subscriber_movements, [STAGE_EVENTS]),
    "active_users_rolling": (audience.rolling_active_users, [STAGE_EVENTS]),
    "retention_cohorts": (audience.retention_cohorts, [STAGE_EVENTS]),
    "session_summary": (sessions.session_summary, [STAGE_EVENTS]),
    "upgrade_funnel": (sessions.funnel, [STAGE_EVENTS]),
    "song_skip_rate": (sessions.skip_rates, [STAGE_EVENTS]),
    "song_transitions": (sessions.song_transitions, [STAGE_EVENTS]),
    "similar_songs": (sessions.similar_songs, [SONGPLAY]),
    "check_not_null": (keys.null_report, [STAGE_EVENTS, STAGE_SONGS]),
    "check_primary_key": (keys.duplicate_report, [STAGE_EVENTS, STAGE_SONGS]),
    "staging_profile": (profile.profile_staging, [STAGE_EVENTS, STAGE_SONGS]),
    "session_item_gaps": (profile.item_gaps, [STAGE_EVENTS]),
    "event_fact_reconciliation": (matching.reconcile, [STAGE_EVENTS, STAGE_SONGS]),
    "fact_drift": (matching.fact_drift, [SONGPLAY, STAGE_EVENTS, STAGE_SONGS]),
    "unmatched_songs": (matching.unmatched_songs, [STAGE_EVENTS, STAGE_SONGS]),
    "match_near_titles": (matching.near_titles, [STAGE_EVENTS, STAGE_SONGS]),
    "match_by_duration": (matching.nearest_recordings, [STAGE_EVENTS, STAGE_SONGS]),
    "approx_frequent_titles": (estimates.frequent_titles, [STAGE_EVENTS]),
    "approx_session_quantiles": (estimates.session_quantiles, [STAGE_EVENTS]),
    "approx_similar_listeners": (estimates.similar_listeners, [STAGE_EVENTS]),
    "artist_identity_clusters": (graphs.identity_clusters, [STAGE_SONGS]),
    "artist_pagerank": (graphs.listening_rank, [STAGE_EVENTS]),
    "artist_communities": (graphs.scenes, [SONGPLAY, ARTISTS]),
    "recommend_songs": (recommend.recommend, [SONGPLAY]),
    "churn_scores": (churn.churn_scores, [STAGE_EVENTS]),
    "listener_segments": (segments.listener_segments, [STAGE_EVENTS]),
    "hourly_listens_forecast": (forecast.hourly_forecast, [STAGE_EVENTS]),
    "song_embeddings": (embeddings.song_embeddings, [STAGE_EVENTS, STAGE_SONGS]),
}


def run_analysis(
    warehouse: Warehouse, name: str, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Run one of the ``ANALYSES`` on the current warehouse tables, optionally filtering plays to a date range."""
    analysis, tables = ANALYSES[name]
    if date_range and SONGPLAY not in tables:
        raise PlaymartError(f"{name} does not read the plays, and so takes no period")

    def read(table: Table) -> DataFrame:
        return (
            read_plays_between(warehouse, *date_range)
            if date_range and table is SONGPLAY
            else warehouse.read(table)
        )

    return analysis(*map(read, tables))


def get_analysis_description(name: str) -> str:
    """Return the first line of the analysis function's docstring."""
    analysis, _ = ANALYSES[name]
    return analysis.__doc__.splitlines()[0]
