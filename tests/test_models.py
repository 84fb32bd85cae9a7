"""Evaluate the models against holdout data and simple baselines."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from playmart.models import churn, embeddings, forecast, queries, segments
from playmart.sources.dataset import read_events, read_staging
from tests import made_up
from tests.brute_force import roc_auc
from tests.compare import run_sql, assert_same_rows
from tests.made_up import DAY, HOUR


def split_user_songs_by_time(data_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    """Return each user's played songs for the training period and the final two-week holdout."""
    plays = run_sql(
        data_dir, f"SELECT se_userid, ss_song_id, se_ts // {DAY} FROM plays"
    )
    cutoff = max((day for *_, day in plays), default=0) - 13
    train_songs = defaultdict(set)
    holdout_songs = defaultdict(set)
    for user, song, day in plays:
        (train_songs if day < cutoff else holdout_songs)[user].add(song)
    return train_songs, holdout_songs


def test_recommends_ten_unplayed_songs_per_user_ranked_by_score(any_data):
    spark, data_dir = any_data
    train_songs, _ = split_user_songs_by_time(data_dir)
    candidate_songs = set().union(*train_songs.values())
    recommendations = defaultdict(list)
    for row in queries.recommend_songs(spark, data_dir).orderBy("song_rank").collect():
        recommendations[row.user_id].append(row)
    assert recommendations.keys() <= train_songs.keys()
    for user, user_songs in train_songs.items():
        songs = {row.song_id for row in recommendations[user]}
        scores = [row.score for row in recommendations[user]]
        assert songs <= candidate_songs - user_songs and len(songs) == min(
            10, len(candidate_songs - user_songs)
        )
        assert [row.song_rank for row in recommendations[user]] == list(
            range(1, len(songs) + 1)
        )
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    train_songs, holdout_songs = split_user_songs_by_time(sample_dir)
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )
    baseline_hits = sum(
        len(
            holdout_songs[user].intersection(
                [song for song in popular_songs if song not in user_songs][:10]
            )
        )
        for user, user_songs in train_songs.items()
    )
    hits = sum(
        row.song_id in holdout_songs[row.user_id]
        for row in queries.recommend_songs(spark, sample_dir).collect()
    )
    assert hits > 1.2 * baseline_hits


def test_every_known_user_has_churn_score_and_label(any_data):
    spark, data_dir = any_data
    expected_labels = run_sql(
        data_dir,
        f"""SELECT se_userid, max(day) < min(cutoff)
            FROM (SELECT se_userid, se_ts // {DAY} AS day, max(day) OVER () - 13 AS cutoff
                  FROM stage_events WHERE se_userid IS NOT NULL AND se_ts IS NOT NULL)
            GROUP BY se_userid HAVING min(day) < min(cutoff)""",
    )
    rows = queries.churn_scores(spark, data_dir).collect()
    assert_same_rows([(row.user_id, row.churned) for row in rows], expected_labels)
    assert all(0 <= row.churn_score <= 1 for row in rows)


def test_churn_scores_meet_auc_threshold_without_data_leakage(spark, sample_dir):
    events = read_events(spark, sample_dir).where("se_userid IS NOT NULL")
    rows = churn.churn_scores(events).collect()
    churned_scores, retained_scores = (
        [row.churn_score for row in rows if row.churned is label]
        for label in (True, False)
    )
    assert roc_auc(churned_scores, retained_scores) >= 0.75

    max_ts = events.selectExpr("max(se_ts)").first()[0]
    no_holdout_df = churn.churn_scores(
        events.where(f"se_ts < {(max_ts // DAY - 13) * DAY} OR se_ts = {max_ts}")
    )
    assert dict(no_holdout_df.drop("churned").collect()) == pytest.approx(
        {row[0]: row[1] for row in rows}, abs=1e-6
    )


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(any_data):
    spark, data_dir = any_data
    share_exprs = ", ".join(
        f"count(*) FILTER (hour(epoch_ms(se_ts)) // 6 = {daypart}) / count(*)"
        for daypart in range(4)
    )
    from_clause = "stage_events WHERE se_userid + se_ts IS NOT NULL AND se_artist || se_song IS NOT NULL"
    users = queries.listener_segments(spark, data_dir).toPandas()
    expected = run_sql(
        data_dir,
        f"SELECT se_userid, {share_exprs} FROM {from_clause} GROUP BY se_userid",
    )
    assert_same_rows(users.drop(columns="segment_no").itertuples(index=False), expected)
    if len(users) < 100:
        return

    features = users[list(segments.SHARE_COLUMNS)]

    def compute_inertia(labels) -> float:
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(users.segment_no).mean()
    nearest = centroids.index[
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    ]
    assert (nearest == users.segment_no).mean() >= 0.98
    assert compute_inertia(users.segment_no) <= compute_inertia(features.idxmax(axis=1))


def test_forecast_covers_last_week_with_actual_counts(any_data):
    spark, data_dir = any_data
    hourly_sql = (
        "SELECT date_trunc('hour', epoch_ms(se_ts)), count(*) FROM stage_events"
    )
    counts = Counter(
        dict(
            run_sql(
                data_dir,
                f"{hourly_sql} WHERE se_ts || se_artist || se_song IS NOT NULL GROUP BY ALL",
            )
        )
    )
    hours = [
        max(counts).replace(hour=23) - timedelta(hours=offset)
        for offset in range(168 if counts else 0)
    ]
    rows = queries.hourly_listens_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(hour, counts[hour], counts[hour - timedelta(7)]) for hour in hours],
    )
    assert all(0 <= row.forecast_listens < np.inf for row in rows)


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    forecast_pdf = queries.hourly_listens_forecast(spark, sample_dir).toPandas()
    mse = (
        forecast_pdf[["forecast_listens", "last_week_listens"]].sub(
            forecast_pdf.actual_listens, axis=0
        )
        ** 2
    ).mean()
    assert mse.forecast_listens < mse.last_week_listens


def test_forecast_learns_weekly_seasonality_and_ignores_holdout(spark):
    listens_by_hour = {9: 1, 5 * 24 + 22: 3}
    start = made_up.to_epoch_millis("2021-01-04")
    offsets = [
        week * 7 * DAY + hour * HOUR
        for week in range(4)
        for hour in Counter(listens_by_hour).elements()
    ]
    events = made_up.events(
        spark,
        [made_up.make_event(ts=start + offset) for offset in offsets + [34 * DAY] * 50],
    )
    forecast_df = (
        forecast.hourly_forecast(events)
        .where("forecast_listens > 1e-6")
        .select("hour_start", "forecast_listens")
    )
    expected = {
        datetime(2021, 2, 1) + timedelta(hours=hour): listens
        for hour, listens in listens_by_hour.items()
    }
    assert dict(forecast_df.collect()) == pytest.approx(expected)


def test_every_played_song_has_unit_norm_embedding(any_data):
    spark, data_dir = any_data
    rows = queries.song_embeddings(spark, data_dir).collect()
    assert_same_rows(
        [(row.song_id,) for row in rows],
        run_sql(data_dir, "SELECT DISTINCT ss_song_id FROM plays"),
    )
    assert [np.linalg.norm(row.embedding) for row in rows] == pytest.approx(
        [1] * len(rows), abs=1e-5
    )


def test_context_pairs_break_timestamp_ties_by_item_in_session(spark):
    listens = made_up.events(
        spark,
        [
            made_up.make_event(song=name, iteminsession=i)
            for i, name in enumerate("bca")
        ],
    )
    actual = embeddings.build_context_pairs(
        listens.withColumnRenamed("se_song", "name"), window=1
    ).where("name < context")
    assert_same_rows(actual, [("b", "c", 1), ("a", "c", 1)])


def test_embeddings_are_stable_when_songs_have_multiple_ids(spark):
    events = made_up.events(
        spark,
        [made_up.make_event(song=title, ts=ts) for ts, title in enumerate("abcabdcd")],
    )
    unique_songs = [made_up.make_song(title, title) for title in "abcd"]
    duplicated_songs = unique_songs + [
        made_up.make_song(title.upper(), title) for title in "abcd"
    ]
    catalogues = [
        made_up.make_songs_df(spark, songs)
        for songs in (unique_songs, duplicated_songs)
    ]
    baseline, actual = (
        dict(embeddings.song_embeddings(events, songs, steps=1).collect())
        for songs in catalogues
    )
    assert all(actual[title] == actual[title.upper()] for title in "abcd")
    assert all(np.dot(baseline[title], actual[title]) > 0.95 for title in "abcd")


def test_embeddings_predict_next_song_in_holdout_sessions(spark, sample_dir):
    events, catalogue = read_staging(spark, sample_dir)
    vectors = dict(
        embeddings.song_embeddings(
            events.where("se_sessionid % 5 != 0"), catalogue
        ).collect()
    )
    holdout_pairs = run_sql(
        sample_dir,
        """SELECT song_id, lead(song_id) OVER (PARTITION BY se_userid, se_sessionid ORDER BY se_ts, se_iteminsession)
           FROM (SELECT se_userid, se_sessionid, se_ts, se_iteminsession, min(ss_song_id) AS song_id
                 FROM plays WHERE se_sessionid % 5 = 0 GROUP BY ALL)
           ORDER BY ALL""",
    )
    pairs = np.array(
        [
            [vectors[a], vectors[b]]
            for a, b in holdout_pairs
            if a != b and a in vectors and b in vectors
        ]
    )
    anchors, positives = pairs[:, 0], pairs[:, 1]
    negatives = np.random.default_rng(0).permutation(positives)
    assert (
        roc_auc((anchors * positives).sum(axis=1), (anchors * negatives).sum(axis=1))
        > 0.65
    )
