"""Test loading a feed into staging. The malformed lines are synthetic test data."""

from __future__ import annotations

import pytest

from playmart.errors import BadLineError
from playmart.plans.staging import (
    BadLinePolicy,
    file_table,
    reconcile_line_counts,
    load_feed,
    quarantine_table,
)
from playmart.schemas import STAGE_EVENTS
from playmart.sources.feeds import EVENT_FEED
from playmart.sources.lines import read_lines
from tests import made_up
from tests.compare import assert_same_rows
from tests.failures import stopping_before
from tests.made_up import make_event


@pytest.fixture
def lines(spark, tmp_path):
    made_up.write_feed_file(
        tmp_path / "clean.json", [make_event(userid=1), "", make_event(userid=1)]
    )
    made_up.write_feed_file(
        tmp_path / "day" / "dirty.json",
        [make_event(userid=2), '{"a":', '{"userId": "guest"}'],
    )
    return read_lines(spark, tmp_path)


def get_staged_user_ids(warehouse) -> list[int]:
    return sorted(row.se_userid for row in warehouse.read(STAGE_EVENTS).collect())


def test_load_stages_valid_lines_and_quarantines_bad_lines(warehouse, lines):
    load_feed(warehouse, EVENT_FEED, lines)
    assert get_staged_user_ids(warehouse) == [1, 1, 2]
    assert_same_rows(
        warehouse.read(quarantine_table(EVENT_FEED)),
        [
            ("day/dirty.json", 2, "not_an_object", None, '{"a":'),
            ("day/dirty.json", 3, "bad_number", "se_userid", '{"userId": "guest"}'),
        ],
    )
    assert_same_rows(
        reconcile_line_counts(warehouse, EVENT_FEED), [("stage_events", 6, 1, 2, 3)]
    )


def test_refuse_file_policy_rejects_files_with_bad_lines(warehouse, lines):
    load_feed(warehouse, EVENT_FEED, lines, on_bad_line=BadLinePolicy.REFUSE_FILE)
    assert get_staged_user_ids(warehouse) == [1, 1]
    assert_same_rows(
        warehouse.read(file_table(EVENT_FEED)),
        [
            ("clean.json", 3, 1, 0, None, "loaded", 2),
            ("day/dirty.json", 3, 0, 2, 2, "refused", 0),
        ],
    )


def test_fail_load_policy_raises_on_bad_line_and_writes_nothing(warehouse, lines):
    load_feed(
        warehouse,
        EVENT_FEED,
        lines.where("file_path = 'clean.json'"),
        on_bad_line=BadLinePolicy.FAIL_LOAD,
    )
    with pytest.raises(BadLineError, match="dirty.json"):
        load_feed(warehouse, EVENT_FEED, lines, on_bad_line=BadLinePolicy.FAIL_LOAD)
    assert_same_rows(
        reconcile_line_counts(warehouse, EVENT_FEED), [("stage_events", 3, 1, 0, 2)]
    )


def test_retrying_interrupted_load_is_idempotent(warehouse, lines):
    with stopping_before(warehouse, STAGE_EVENTS) as failing_warehouse:
        load_feed(failing_warehouse, EVENT_FEED, lines, "monday")
    for _ in range(2):
        load_feed(warehouse, EVENT_FEED, lines, "monday")
    assert_same_rows(
        reconcile_line_counts(warehouse, EVENT_FEED), [("stage_events", 6, 1, 2, 3)]
    )
    assert warehouse.read(quarantine_table(EVENT_FEED)).count() == 2
