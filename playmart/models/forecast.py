"""One-week forecast of hourly load, based on historical daily and weekly seasonality."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import MS_PER_HOUR, event_time
from playmart.functions.values import collection_literal, all_not_null
from playmart.models.holdout import first_held_out_day
from playmart.plans.star import SONG_JOIN_KEYS
from playmart.sources.scratch import checkpoint

_WEEK = 7 * 24


def hourly_forecast(events: DataFrame, half_life_weeks: float = 6.0) -> DataFrame:
    """Return the actual, previous-week and forecast listen counts for each hour of the last seven days.

    Those seven days are held out. Earlier weeks are exponentially weighted with a half-life of ``half_life_weeks``.
    """
    hourly_counts = checkpoint(
        events.where(all_not_null(*SONG_JOIN_KEYS, "se_ts"))
        .groupBy(F.expr(f"floor(se_ts / {MS_PER_HOUR}) AS hour"))
        .agg(F.expr("count(*) AS listens"))
    )
    cutoff_hour = 24 * first_held_out_day(hourly_counts, "floor(hour / 24)", 7)
    hourly_counts = hourly_counts.selectExpr(
        "listens",
        f"int(pmod(hour - {cutoff_hour}, {_WEEK})) AS slot",
        f"-floor((hour - {cutoff_hour}) / {_WEEK}) AS weeks_ago",
    )
    forecast = _weekly_profile(
        hourly_counts.where("weeks_ago > 0"), decay=0.5 ** (1 / half_life_weeks)
    )
    all_slots = events.sparkSession.range(
        0 if hourly_counts.isEmpty() else _WEEK, numPartitions=1
    )
    return (
        hourly_counts.union(all_slots.selectExpr("0L", "int(id)", "0L"))
        .groupBy("slot")
        .agg(
            event_time(f"({cutoff_hour}L + slot) * {MS_PER_HOUR}").alias("hour_start"),
            F.expr("sum(if(weeks_ago = 0, listens, 0)) AS actual_listens"),
            F.expr("sum(if(weeks_ago = 1, listens, 0)) AS last_week_listens"),
            F.get(collection_literal(forecast, "array<double>"), "slot").alias(
                "forecast_listens"
            ),
        )
        .drop("slot")
    )


def _weekly_profile(history: DataFrame, decay: float) -> list[float]:
    """Estimate the listens for each of the week's 168 hours from weighted sums and sums of squares.

    Per-hour means are noisy. The baseline (the day's total times the hour's share across all days) is
    smooth, but misses day-hour interactions such as late Saturdays. Each mean is shrunk towards the
    baseline, keeping residuals only to the extent that their variance exceeds the week-to-week noise.
    """
    weight_expr = f"pow({decay}D, weeks_ago - 1)"
    slot_stats = (
        history.groupBy("slot")
        .agg(
            F.expr(f"sum({weight_expr} * listens)"),
            F.expr(f"sum({weight_expr} * listens * listens)"),
            F.max("weeks_ago"),
        )
        .collect()
    )
    sums, sums_of_squares, max_weeks_ago = np.zeros((3, _WEEK))
    for slot, *values in slot_stats:
        sums[slot], sums_of_squares[slot], max_weeks_ago[slot] = values
    if not sums.any():
        return [0.0] * _WEEK

    # Hours with no listens count as zero, but only after the first recorded listen.
    num_weeks = np.maximum(
        max_weeks_ago.max() - (np.arange(_WEEK) < max_weeks_ago.argmax()), 1
    )
    weight_sums, squared_weight_sums = (
        (1 - rate**num_weeks) / (1 - rate) for rate in (decay, decay**2)
    )
    means = sums / weight_sums
    means_by_day = means.reshape(7, 24)
    baseline = np.outer(
        means_by_day.sum(axis=1), means_by_day.sum(axis=0) / means_by_day.sum()
    ).ravel()

    effective_weeks = weight_sums**2 / squared_weight_sums
    noise_variance = np.mean(
        (sums_of_squares / weight_sums - means**2) / np.maximum(effective_weeks - 1, 1)
    )
    residual_variance = np.mean((means - baseline) ** 2)
    residual_weight = (
        np.clip(1 - noise_variance / residual_variance, 0, 1)
        if residual_variance and max_weeks_ago.max() > 1
        else 0.0
    )
    return (baseline + residual_weight * (means - baseline)).tolist()
