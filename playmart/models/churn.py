"""User churn prediction."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.times import event_date
from playmart.functions.values import all_not_null
from playmart.models.holdout import first_held_out_day
from playmart.sources.scratch import materialize

# Each feature aggregates a user's active days before the cutoff. ``age`` is the number of days before the cutoff.
_FEATURES = {
    "silence": "ln(min(age))",
    "tenure": "ln(max(age))",
    "active_days": "ln(count(age))",
    "active_days_last_week": "log1p(count_if(age <= 7))",
    "active_days_last_month": "log1p(count_if(age <= 28))",
    "events_last_month": "log1p(sum(if(age <= 28, events, 0)))",
    "visits_missed": "log1p((min(age) - 1) * count(age) / (max(age) - min(age) + 7))",
    "is_paying": "double(min_by(is_paying, age))",
}
_TRAINING_CUTOFFS = 3


def churn_scores(events: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Return each user's predicted churn probability and actual outcome for the last ``horizon_days``.

    Churn means no activity during that holdout period. A logistic regression is trained on examples from
    three earlier cutoffs, one week apart, whose labels are all known before the holdout period starts.
    """
    daily_activity = materialize(
        events.where(all_not_null("se_userid", "se_ts"))
        .groupBy(
            F.expr("se_userid AS user_id"),
            F.unix_date(event_date("se_ts")).alias("day"),
        )
        .agg(
            F.expr("count(*) AS events"),
            F.expr("any(se_level <=> 'paid') AS is_paying"),
        )
    )
    cutoff = first_held_out_day(daily_activity, "day", horizon_days)
    training_cutoffs = [
        cutoff - horizon_days - 7 * week for week in range(_TRAINING_CUTOFFS)
    ]
    examples = materialize(
        _build_examples(daily_activity, [cutoff, *training_cutoffs], horizon_days)
    )
    examples = examples.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    training_df = examples.where(f"cutoff < {cutoff}").withColumn(
        "label", F.expr("double(churned)")
    )
    holdout_df = examples.where(f"cutoff = {cutoff}")

    num_churned, num_retained = training_df.selectExpr(
        "count_if(churned)", "count_if(NOT churned)"
    ).first()
    if num_churned and num_retained:
        model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-4).fit(training_df)
        holdout_df = model.transform(holdout_df)
        score = vector_to_array(F.col("probability"))[1]
    else:
        score = F.lit((num_churned + 1) / (num_churned + num_retained + 2))
    return holdout_df.select("user_id", score.alias("churn_score"), "churned")


def _build_examples(
    daily_activity: DataFrame, cutoffs: list[int], horizon_days: int
) -> DataFrame:
    """Build one example per cutoff and previously seen user, with pre-cutoff features and a post-cutoff label."""
    return (
        daily_activity.selectExpr(
            "*", f"explode(array({', '.join(map(str, cutoffs))})) AS cutoff"
        )
        .where(f"day < cutoff + {horizon_days}")
        .withColumn("age", F.expr("if(day < cutoff, cutoff - day, NULL)"))
        .groupBy("user_id", "cutoff")
        .agg(
            F.expr("max(day) < cutoff AS churned"),
            *[F.expr(f"{v} AS {k}") for k, v in _FEATURES.items()],
        )
        .where(all_not_null("tenure"))
    )
