"""Sketch-based estimates of distinct listeners, frequent titles, session percentiles and similar listeners."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import event_date, event_week
from playmart.functions.values import all_not_null
from playmart.operators.minhash import similar_sets
from playmart.plans.star import SONG_JOIN_KEYS
from playmart.reports.sessions import SESSION_KEYS, filter_session_events
from playmart.schemas import Table

ARTIST_SKETCHES = Table(
    "artist_day_sketches",
    {"event_date": "date", "se_artist": "string", "listeners": "binary"},
    key=("event_date", "se_artist"),
)

# 2^13 HyperLogLog registers: at most 8 KiB per sketch, and a standard error of about 1.1%.
_REGISTER_BITS = 13
# The frequent-items sketch's maximum count error is this factor * total rows / items tracked.
_FREQUENCY_ERROR = 3.5
_MERGE_GROUPS = 64


def build_daily_listener_sketches(events: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of listeners for each day and artist."""
    return (
        events.where(all_not_null(*SONG_JOIN_KEYS, "se_userid", "se_ts"))
        .groupBy(event_date("se_ts").alias("event_date"), "se_artist")
        .agg(F.expr(f"hll_sketch_agg(se_userid, {_REGISTER_BITS}) AS listeners"))
    )


def estimate_listeners_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate each artist's distinct listeners per month and in total. For other periods, filter the sketches first."""
    month_expr = "format_string('%04d-%02d', year(event_date), month(event_date))"
    return (
        sketches.selectExpr(
            "*", f"explode(array({month_expr}, 'total')) AS period_label"
        )
        .groupBy("se_artist", "period_label")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(listeners)) AS listeners"))
    )


def frequent_titles(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy hitters: all titles with at least ``share`` of listens, and none with less than ``share / 2``.

    Individual listens are not shuffled. Each task builds one fixed-size sketch, and the sketches are merged in
    two stages. The error is below ``share / 8``, so a cutoff of ``0.75 * share`` satisfies both guarantees.
    """
    max_tracked = math.ceil(8 * _FREQUENCY_ERROR / share)
    top_k = math.ceil(2 / share)
    return (
        events.where(all_not_null(*SONG_JOIN_KEYS))
        .selectExpr("se_song", f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group")
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(se_song, {max_tracked}) AS sketch"),
            F.expr("count(*) AS listens"),
        )
        .groupBy(
            F.lit("all")
        )  # Without a grouping key, approx_top_k_combine fails on an empty partition.
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
            F.expr("sum(listens) AS total"),
        )
        .selectExpr(f"inline(approx_top_k_estimate(sketch, {top_k}))", "total")
        .toDF("se_song", "estimated_listens", "total_listens")
        .where(f"estimated_listens >= {0.75 * share}D * total_listens")
    )


def session_quantiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate weekly session duration percentiles, with a relative rank error of at most 1/10,000."""
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        filter_session_events(events)
        .groupBy(*SESSION_KEYS)
        .agg(
            event_week("min(se_ts)").alias("week_start"),
            F.expr("max(se_ts) - min(se_ts) AS duration"),
        )
        .groupBy("week_start")
        .agg(
            F.expr("count(*) AS session_count"),
            F.percentile_approx("duration", fractions).alias("found"),
        )
        .selectExpr("*", "posexplode(found) AS (position, duration_ms)")
        .selectExpr(
            "week_start",
            f"{percentiles_expr}[position] AS percentile_no",
            "session_count",
            "duration_ms",
        )
    )


def similar_listeners(
    events: DataFrame, threshold: float = 0.4, min_artists: int = 10
) -> DataFrame:
    """Find pairs of users whose artist sets have a Jaccard similarity of at least ``threshold``."""
    user_artists = events.where(all_not_null(*SONG_JOIN_KEYS, "se_userid")).selectExpr(
        "se_userid AS set", "se_artist AS member"
    )
    return similar_sets(user_artists, threshold, min_artists).toDF(
        "user_a", "user_b", "shared_artists", "similarity"
    )
