"""Entry points that train each model on a dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.models import churn, embeddings, forecast, recommend, segments
from playmart.plans import star
from playmart.sources.dataset import read_events, read_staging


def recommend_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed songs per user, holding out the last two weeks for evaluation."""
    return recommend.recommend(
        recommend.training_plays(
            star.build_weighted_plays(*read_staging(spark, data_dir))
        )
    )


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted churn probability and actual outcome for the held-out last two weeks."""
    return churn.churn_scores(read_events(spark, data_dir))


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of four segments based on the time of day they listen."""
    return segments.listener_segments(read_events(spark, data_dir))


def hourly_listens_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week's hourly listens from earlier weeks and return them alongside the actual counts."""
    return forecast.hourly_forecast(read_events(spark, data_dir))


def song_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an embedding for each played song, for use in radio and similarity search."""
    return embeddings.song_embeddings(*read_staging(spark, data_dir))
