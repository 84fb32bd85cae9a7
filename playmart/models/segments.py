"""User segmentation by time-of-day listening pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import MS_PER_DAY
from playmart.functions.values import collection_literal, all_not_null
from playmart.plans.star import SONG_JOIN_KEYS
from playmart.sources.scratch import checkpoint

SHARE_COLUMNS = ("night_share", "morning_share", "afternoon_share", "evening_share")

Centres = list[list[float]]


def listener_segments(events: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return each user's share of listens per quarter of the UTC day and their k-means segment.

    Lloyd's algorithm is initialised with one centre per quarter, which MLlib's DataFrame k-means does not
    support. This makes segments deterministic, consistently labelled (0 night to 3 evening), and never worse
    than grouping by the largest share. It converges when the fraction of users that would be reassigned is
    at most ``tolerance``.
    """
    quarter_expr = f"pmod(se_ts, {MS_PER_DAY}) div {MS_PER_DAY // len(SHARE_COLUMNS)}"
    user_shares = checkpoint(
        events.where(all_not_null("se_userid", "se_ts", *SONG_JOIN_KEYS))
        .groupBy(F.expr("se_userid AS user_id"))
        .agg(
            *[
                F.expr(f"count_if({quarter_expr} = {index}) / count(*) AS {column}")
                for index, column in enumerate(SHARE_COLUMNS)
            ]
        )
    )
    initial_centres = [
        [float(column == segment_column) for column in SHARE_COLUMNS]
        for segment_column in SHARE_COLUMNS
    ]
    centres, (means, _) = initial_centres, _reassign(
        user_shares, initial_centres, initial_centres
    )
    while True:
        next_means, reassigned_fraction = _reassign(user_shares, centres, means)
        if reassigned_fraction <= tolerance:
            return _with_nearest_centre(user_shares, centres, "segment_no")
        centres, means = means, next_means


def _reassign(
    user_shares: DataFrame, old_centres: Centres, new_centres: Centres
) -> tuple[Centres, float]:
    """Assign users to ``new_centres`` and return the segment means and the fraction of users reassigned."""
    segment_stats = (
        _with_nearest_centre(
            _with_nearest_centre(user_shares, old_centres, "old_no"),
            new_centres,
            "new_no",
        )
        .groupBy("new_no")
        .agg(
            F.expr(
                f"array({', '.join(f'avg({column})' for column in SHARE_COLUMNS)}) AS mean"
            ),
            F.expr("count(*) AS users"),
            F.expr("count_if(old_no != new_no) AS moved"),
        )
        .collect()
    )
    means = {row.new_no: row.mean for row in segment_stats}
    reassigned_fraction = sum(row.moved for row in segment_stats) / max(
        sum(row.users for row in segment_stats), 1
    )
    return [
        means.get(index, centre) for index, centre in enumerate(new_centres)
    ], reassigned_fraction


def _with_nearest_centre(
    user_shares: DataFrame, centres: Centres, output_column: str
) -> DataFrame:
    distances_sql = ", ".join(
        " + ".join(
            f"pow({column} - centres[{index}][{axis}], 2)"
            for axis, column in enumerate(SHARE_COLUMNS)
        )
        for index in range(len(centres))
    )
    return (
        user_shares.withColumn(
            "centres", collection_literal(centres, "array<array<double>>")
        )
        .selectExpr("*", f"array({distances_sql}) AS distances")
        .selectExpr(
            *user_shares.columns,
            f"int(array_position(distances, array_min(distances)) - 1) AS {output_column}",
        )
    )
