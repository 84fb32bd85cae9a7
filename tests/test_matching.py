"""Tests for fuzzy matching of misspelt song titles against a brute-force pairwise comparison."""

from __future__ import annotations

from playmart.quality.queries import match_near_titles
from tests.brute_force import edit_distance, normalize_text
from tests.compare import run_sql, assert_same_rows


def test_unmatched_song_maps_to_closest_title_by_same_artist(any_data):
    spark, data_dir = any_data
    catalogue = run_sql(
        data_dir, "SELECT ss_artist_name, ss_song_id, ss_title FROM stage_songs"
    )
    catalogue = [
        (normalize_text(row[0]), *row[1:]) for row in catalogue if None not in row
    ]
    expected = []
    for artist, song, event_count in run_sql(
        data_dir, "SELECT se_artist, se_song, event_count FROM missed_songs"
    ):
        candidates = [
            (edit_distance(normalize_text(song), normalize_text(title)), song_id, title)
            for artist_name, song_id, title in catalogue
            if artist_name == normalize_text(artist)
            and abs(len(normalize_text(song)) - len(normalize_text(title))) <= 2
        ]
        distance, song_id, title = min(candidates, default=(3, None, None))
        if distance <= 2:
            expected.append((artist, song, song_id, title, distance, event_count))
    assert_same_rows(match_near_titles(spark, data_dir), expected)
