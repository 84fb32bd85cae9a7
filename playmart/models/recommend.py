"""Song recommendations from a mixture model over scenes (artist communities).

Scenes are learned from user-artist interactions. ``taste`` is a user's share of listening in a scene, and
``appeal`` is a song's share of its scene's listeners. The score is their product: the probability that the
song is the user's next new song. A small catalogue-wide weight provides a fallback for users of tiny scenes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.graphs.artists import scene_labels
from playmart.models.holdout import first_held_out_day
from playmart.operators.ranking import top_per_group
from playmart.operators.sequences import SkewAwareGroups
from playmart.operators.skew import skew_join
from playmart.plans.star import with_copies
from playmart.session import get_shuffle_partitions
from playmart.sources.scratch import materialize

_CATALOGUE_WEIGHT = 0.01
_RANKS_PER_BLOCK = 10_000
# A candidate pool contains either one scene's songs or the whole catalogue's.
_POOL_KEYS = ["is_scene", "scene"]
_PLAY_DAY = "unix_date(CAST(p_start_time AS date))"


def training_plays(plays: DataFrame, holdout_days: int = 14) -> DataFrame:
    """Return the plays before the last ``holdout_days``."""
    return plays.where(
        f"{_PLAY_DAY} < {first_held_out_day(plays, _PLAY_DAY, holdout_days)}"
    )


def recommend(plays: DataFrame, limit: int = 10) -> DataFrame:
    """Return each user's ``limit`` highest-scoring songs among those that only other users have played.

    This avoids a user-song cross join. Songs in a candidate pool rank the same for every user, so for a user
    who has played h of them, only the top h + ``limit`` need scoring. The result is exact, and the cost stays
    proportional to the listening history.
    """
    interactions = materialize(
        with_copies(plays)
        .groupBy("p_user_id", "p_song_id")
        .agg(
            F.expr("min(p_artist_id) AS p_artist_id"),
            F.expr("ceil(log2(1 + sum(p_copies))) AS liking"),
        )
    )
    pools = _build_candidate_pools(interactions)
    candidate_ranks = materialize(
        _explode_top_ranks(
            _compute_pool_affinities(interactions, pools), f"songs_heard + {limit}"
        )
    )
    scored_candidates = (
        skew_join(candidate_ranks, pools, [*_POOL_KEYS, "place"])
        .groupBy("p_user_id", "p_song_id")
        .agg(F.expr("max(taste * appeal) AS score"))
        .join(interactions, ["p_user_id", "p_song_id"], "left_anti")
    )
    top_songs = top_per_group(
        scored_candidates,
        ["p_user_id"],
        [F.desc("score"), "p_song_id"],
        limit,
        "song_rank",
    )
    return top_songs.selectExpr(
        "p_user_id AS user_id", "song_rank", "p_song_id AS song_id", "score"
    )


def _explode_top_ranks(affinities: DataFrame, max_rank_expr: str) -> DataFrame:
    """Explode to one row per ``place`` from 1 to ``max_rank_expr``, repartitioning long histories in blocks."""
    return (
        affinities.selectExpr(
            "*",
            f"explode(sequence(1L, {max_rank_expr}, {_RANKS_PER_BLOCK}L)) AS first_place",
        )
        .repartition(
            get_shuffle_partitions(affinities.sparkSession), "p_user_id", "first_place"
        )
        .withColumn(
            "last_place",
            F.expr(f"least({max_rank_expr}, first_place + {_RANKS_PER_BLOCK - 1})"),
        )
        .selectExpr(
            *affinities.columns, "explode(sequence(first_place, last_place)) AS place"
        )
    )


def _build_candidate_pools(interactions: DataFrame) -> DataFrame:
    """Return each song's listener share (``appeal``) and rank (``place``) in its scene and catalogue pools."""
    songs = interactions.groupBy("p_song_id").agg(
        F.expr("min(p_artist_id) AS artist_id"), F.expr("count(*) AS listeners")
    )
    pool_songs = materialize(
        skew_join(songs, scene_labels(interactions), ["artist_id"]).selectExpr(
            "p_song_id",
            "listeners",
            "stack(2, true, scene, false, 0L) AS (is_scene, scene)",
        )
    )
    ranked_songs = (
        SkewAwareGroups.of(pool_songs, _POOL_KEYS)
        .with_row_number([F.desc("listeners"), "p_song_id"], "place")
        .rows()
    )
    pool_totals = pool_songs.groupBy(*_POOL_KEYS).agg(F.expr("sum(listeners) AS total"))
    return materialize(
        skew_join(ranked_songs, pool_totals, _POOL_KEYS).selectExpr(
            *_POOL_KEYS, "place", "p_song_id", "listeners / total AS appeal"
        )
    )


def _compute_pool_affinities(interactions: DataFrame, pools: DataFrame) -> DataFrame:
    """Compute each user's affinity (``taste``) for every candidate pool they have played songs from."""
    user_pool_stats = (
        skew_join(interactions, pools.select("p_song_id", *_POOL_KEYS), ["p_song_id"])
        .groupBy("p_user_id", *_POOL_KEYS)
        .agg(F.expr("sum(liking) AS liking"), F.expr("count(*) AS songs_heard"))
    )
    user_totals = interactions.groupBy("p_user_id").agg(F.expr("sum(liking) AS total"))
    return skew_join(user_pool_stats, user_totals, ["p_user_id"]).selectExpr(
        "p_user_id",
        *_POOL_KEYS,
        "songs_heard",
        f"if(is_scene, liking / total, {_CATALOGUE_WEIGHT}D) AS taste",
    )
