"""Tests for reading source files as numbered lines."""

from __future__ import annotations

import gzip
import os
from datetime import datetime

from playmart.sources.lines import find_new_paths, read_lines, read_new_lines
from tests import made_up
from tests.compare import assert_same_rows


def test_reads_nested_compressed_and_special_character_paths(strained, tmp_path):
    feed_dir = tmp_path / "feed [1]"
    made_up.write_feed_file(feed_dir / "A" / "B" / "ü 1+1%.json", ["one", "", "three"])
    (feed_dir / "windows.json").write_bytes(b"one\r\n\r\nthr\ree")
    (feed_dir / "packed.json.gz").write_bytes(gzip.compress(b"one\n"))
    assert_same_rows(
        read_lines(strained, feed_dir, numbered=True).drop("arrived_at"),
        [
            *[
                ("A/B/ü 1+1%.json", *line)
                for line in enumerate(["one", "", "three"], 1)
            ],
            *[("windows.json", *line) for line in enumerate(["one", "", "thr\ree"], 1)],
            ("packed.json.gz", 1, "one"),
        ],
    )


def test_lines_are_numbered_across_file_splits(strained, tmp_path):
    lines = [f"line {line_no}" * (line_no % 7) for line_no in range(1, 5001)]
    made_up.write_feed_file(tmp_path / "large.json", lines)
    assert read_lines(strained, tmp_path).rdd.getNumPartitions() > 5
    assert_same_rows(
        read_lines(strained, tmp_path, numbered=True).select("line_no", "raw_line"),
        enumerate(lines, 1),
    )


def test_arrived_at_is_file_modification_time_in_utc(strained, tmp_path):
    made_up.write_feed_file(tmp_path / "one.json", ["line"])
    os.utime(
        tmp_path / "one.json",
        (0, made_up.to_epoch_millis("2021-03-14T02:30:00") / 1000),
    )
    assert read_lines(strained, tmp_path).first().arrived_at == datetime(
        2021, 3, 14, 2, 30
    )


def test_only_new_files_are_read(spark, tmp_path):
    file_paths = ["old.json", "day {1}/new [*] 100%.json"]
    for file_path in file_paths:
        made_up.write_feed_file(tmp_path / file_path, [file_path])

    def read_excluding(known_paths):
        return read_new_lines(
            spark,
            tmp_path,
            made_up.make_df_from_tuples(spark, "file_path string", zip(known_paths)),
        )

    assert len(read_excluding(file_paths[:1]).inputFiles()) == 1
    assert_same_rows(
        read_excluding(file_paths[:1]).select("file_path", "raw_line"),
        [(file_paths[1], file_paths[1])],
    )
    assert read_excluding(file_paths).isEmpty()


def test_directory_with_only_new_files_collapses_to_single_path(spark):
    def get_new_paths(*known_paths):
        all_paths = ["a/1/x", "a/1/y", "a/2/x", "a/2/y", "b/1/x", "c"]
        return find_new_paths(
            *[
                made_up.make_df_from_tuples(spark, "file_path string", zip(paths))
                for paths in (all_paths, known_paths)
            ]
        )

    assert get_new_paths() == [""]
    assert get_new_paths("a/1/x", "gone/x") == ["a/1/y", "a/2", "b", "c"]
