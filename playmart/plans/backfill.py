"""Backfill plays for late-arriving songs, which reach the catalogue after their events.

Unmatched events are stored in a pending table. A backfill reads only that table, never the full event
log, and removes an event once its plays are written, so plays are not duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.merging import exclude_existing_keys
from playmart.operators.sieve import split_by_key_filter
from playmart.operators.skew import fits_broadcast, skew_join
from playmart.plans import star
from playmart.plans.build import append_matched_plays
from playmart.schemas import STAGE_EVENTS
from playmart.sources.scratch import materialize
from playmart.sources.warehouse import Warehouse

PENDING_EVENTS = STAGE_EVENTS.narrowed("waiting_events", star.PLAY_SOURCE_COLUMNS)


def store_unmatched_events(
    warehouse: Warehouse,
    events: DataFrame,
    catalogue: DataFrame,
    load_name: str | None = None,
) -> None:
    """Append otherwise valid play events with no matching song in ``catalogue`` to the pending table."""
    warehouse.append(
        PENDING_EVENTS,
        _filter_unmatched_events(star.filter_playable_events(events), catalogue),
        load_name,
    )


def backfill_plays(
    warehouse: Warehouse, late_songs: DataFrame, load_name: str
) -> DataFrame:
    """Append plays for the pending events that match ``late_songs``, and return them as stored.

    An interrupted backfill must be retried with the same ``load_name`` before running another.
    """
    pending_events = warehouse.snapshot(PENDING_EVENTS)
    backfilled_plays = append_matched_plays(
        warehouse, pending_events, late_songs, load_name
    )
    warehouse.replace(
        PENDING_EVENTS, _filter_unmatched_events(pending_events, late_songs), load_name
    )
    return backfilled_plays


def _filter_unmatched_events(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the events with no matching song in ``catalogue``.

    For a large catalogue, the missing join keys are found first to keep matched events out of the shuffle.
    """
    events = events.select(*PENDING_EVENTS.columns)
    song_keys = (
        star.with_song_join_keys(star.filter_songs_with_ids(catalogue))
        .select(*star.SONG_JOIN_KEYS)
        .distinct()
    )
    if fits_broadcast(song_keys):
        return skew_join(events, song_keys, star.SONG_JOIN_KEYS, "left_anti")
    missing_keys = materialize(
        exclude_existing_keys(
            events.select(*star.SONG_JOIN_KEYS).distinct(),
            song_keys,
            star.SONG_JOIN_KEYS,
        )
    )
    key_hash = F.xxhash64(*star.SONG_JOIN_KEYS).alias("_hash")
    candidates, _ = split_by_key_filter(
        events.select("*", key_hash), missing_keys.select(key_hash), "_hash"
    )
    return skew_join(
        candidates.drop("_hash"), missing_keys, star.SONG_JOIN_KEYS, "left_semi"
    )
