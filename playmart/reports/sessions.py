"""Session reports. A session is identified by user ID and session ID, with no inactivity timeout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import event_time, event_week
from playmart.functions.values import (
    collection_literal,
    nulls_last,
    nulls_last_struct,
    all_not_null,
)
from playmart.operators.cooccurrence import cosine_neighbours
from playmart.operators.merging import union_all
from playmart.operators.ranking import top_per_group
from playmart.operators.sequences import SkewAwareGroups
from playmart.operators.skew import skew_join
from playmart.plans.star import SONG_JOIN_KEYS, filter_playable_events
from playmart.sources.scratch import materialize

SESSION_KEYS = ("se_userid", "se_sessionid")
UPGRADE_PAGES = ("Plans", "Checkout", "Upgrade")


def filter_session_events(events: DataFrame) -> DataFrame:
    """Keep events with non-null session keys and timestamp."""
    return events.where(all_not_null(*SESSION_KEYS, "se_ts"))


def with_next_listen(events: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return listens with a ``next`` struct holding the next listen in the session, or null if there is none.

    A duplicated log record may have its own duplicate as ``next``; callers must filter out those rows.
    """
    order_cols = ("se_ts", "se_iteminsession", *SONG_JOIN_KEYS, *tie_breakers)
    listens = filter_playable_events(events).select(*SESSION_KEYS, *order_cols)
    sessions = SkewAwareGroups.of(listens, SESSION_KEYS, copies_matter=False)
    return sessions.with_next(
        nulls_last(*order_cols), F.struct(*order_cols), "next"
    ).rows()


def session_summary(events: DataFrame) -> DataFrame:
    """Summarize each session's time range, event, listen and error counts, and entry and exit pages."""
    return (
        filter_session_events(events)
        .withColumn("step", nulls_last_struct("se_ts", "se_iteminsession", "se_page"))
        .groupBy(F.expr("se_userid AS user_id"), F.expr("se_sessionid AS session_id"))
        .agg(
            event_time("min(se_ts)").alias("started_at"),
            event_time("max(se_ts)").alias("ended_at"),
            F.expr("max(se_ts) - min(se_ts) AS duration_ms"),
            F.expr("count(*) AS event_count"),
            F.count_if(all_not_null(*SONG_JOIN_KEYS)).alias("listen_count"),
            F.expr("count_if(se_status >= 400) AS error_count"),
            F.expr("min(step).se_page AS entry_page"),
            F.expr("max(step).se_page AS exit_page"),
        )
    )


def funnel(events: DataFrame, pages: Sequence[str] = UPGRADE_PAGES) -> DataFrame:
    """Count the sessions that reach each funnel page in order, by the week they entered the funnel."""
    session_keys = list(SESSION_KEYS)
    page_views = filter_session_events(events).where(F.col("se_page").isin(*pages))
    page_views = materialize(
        page_views.select(*session_keys, "se_page", "se_ts").distinct()
    )

    def get_page_views(page: str) -> DataFrame:
        return page_views.where(F.col("se_page") == page)

    first_step = (
        get_page_views(pages[0])
        .groupBy(*session_keys)
        .agg(F.expr("min(se_ts) AS reached_at"))
    )
    steps = [first_step.withColumn("week_start", event_week("reached_at"))]
    for page in pages[1:]:
        subsequent_views = skew_join(
            get_page_views(page), steps[-1], session_keys
        ).where("se_ts >= reached_at")
        steps.append(
            subsequent_views.groupBy(*session_keys, "week_start").agg(
                F.expr("min(se_ts) AS reached_at")
            )
        )

    counts_sql = ", ".join(f"count_if(step = {step})" for step in range(len(pages)))
    return (
        union_all(
            sessions.selectExpr("week_start", f"{step} AS step")
            for step, sessions in enumerate(steps)
        )
        .groupBy("week_start")
        .agg(F.expr(f"array({counts_sql}) AS sessions"))
        .select(
            "*",
            F.posexplode(collection_literal(list(pages), "array<string>")).alias(
                "step", "step_page"
            ),
        )
        .selectExpr(
            "week_start",
            "step + 1 AS step_no",
            "step_page",
            "sessions[step] AS session_count",
            "sessions[step] / sessions[0] AS conversion",
        )
    )


def skip_rates(events: DataFrame) -> DataFrame:
    """Compute each song's skip rate: how often the session's next song started before the halfway point.

    Duplicate log records sort next to each other, so only the last one is counted.
    """
    is_skip = "next.se_ts - se_ts < 500 * se_length"
    return (
        with_next_listen(events, "se_length")
        .where("se_length > 0 AND se_length < double('inf') AND next IS NOT NULL")
        .where(
            "next IS DISTINCT FROM struct(se_ts, se_iteminsession, se_artist, se_song, se_length)"
        )
        .groupBy(*SONG_JOIN_KEYS)
        .agg(
            F.expr("count(*) AS judged_listens"),
            F.expr(f"count_if({is_skip}) AS skipped_listens"),
        )
        .withColumn("skip_rate", F.expr("skipped_listens / judged_listens"))
    )


def song_transitions(events: DataFrame, limit: int = 5) -> DataFrame:
    """Return each song's most frequent next songs and their transition probabilities, excluding self-transitions."""
    from_cols = ["from_artist", "from_song"]
    to_cols = ["to_artist", "to_song"]
    counts = materialize(
        with_next_listen(events)
        .select(*SONG_JOIN_KEYS, "next.se_artist", "next.se_song")
        .toDF(*from_cols, *to_cols)
        .where("from_artist != to_artist OR from_song != to_song")
        .groupBy(*from_cols, *to_cols)
        .agg(F.expr("count(*) AS transition_count"))
    )
    return (
        top_per_group(
            counts,
            from_cols,
            [F.desc("transition_count"), *to_cols],
            limit,
            "next_rank",
        )
        .join(
            counts.groupBy(*from_cols).agg(F.expr("sum(transition_count) AS total")),
            from_cols,
        )
        .selectExpr(
            *from_cols,
            "next_rank",
            *to_cols,
            "transition_count",
            "transition_count / total AS probability",
        )
    )


def similar_songs(plays: DataFrame, limit: int = 10) -> DataFrame:
    """Return each song's nearest neighbours by cosine similarity of their session sets."""
    session_songs = plays.selectExpr(
        "struct(p_user_id, p_session_id) AS group", "p_song_id AS item"
    )
    return cosine_neighbours(session_songs, limit).toDF(
        "song_id", "neighbour_rank", "neighbour_id", "shared_sessions", "similarity"
    )
