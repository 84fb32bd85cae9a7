"""Read delivered text files as a DataFrame of lines: file_path, line_no, arrived_at and raw_line.

Large files are read in splits, so a line's number is only known once the earlier splits are counted. Until then
``line_no`` is null, and each line has the ``split_start`` and ``place`` columns needed to compute it.
"""

from __future__ import annotations

import itertools
import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from playmart.functions.times import event_time
from playmart.operators.merging import empty_dataframe
from playmart.operators.skew import skew_join
from playmart.schemas import EVENT_LINES
from playmart.sources.folders import Folder, escape_glob
from playmart.sources.scratch import materialize

_READ_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
# By default, a file stream silently skips files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "3650000d"
# Paths that Spark treats as hidden, and the hidden artifacts that writers create alongside their data.
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)(\.|_[^=/]*(/|$))")
_WRITER_ARTIFACT_PATTERN = re.compile(
    r"(^|/)(_SUCCESS$|_temporary/|_spark_metadata/|\.[^/]*\.crc$)"
)


def read_lines(
    spark: SparkSession, folder: str, *, numbered: bool = False
) -> DataFrame:
    """Recursively read the lines of all files under ``folder``, including compressed files.

    File paths are relative to the folder, and arrival time is the file's modification time. Setting
    ``numbered`` materializes all lines to number them. See :func:`list_hidden_files` for skipped files.
    """
    return _read_files(spark, [str(folder)], Folder.at(spark, folder), numbered)


def read_new_lines(
    spark: SparkSession, folder: str, known: DataFrame, *, numbered: bool = False
) -> DataFrame:
    """Read the lines of files whose ``file_path`` is not in ``known``. No other file is opened."""
    root = Folder.at(spark, folder)
    paths = [
        str(root / path) for path in find_new_paths(list_files(spark, folder), known)
    ]
    return (
        _read_files(spark, paths, root, numbered)
        if paths
        else empty_dataframe(spark, EVENT_LINES)
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream lines from files of any age under ``folder``. Apply :func:`with_split_positions` to each batch."""
    text_df = (
        create_file_stream_reader(spark, files_per_batch)
        .options(**_READ_OPTIONS)
        .text(str(folder))
    )
    return _with_file_metadata(text_df, Folder.at(spark, folder))


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a recursive stream reader that processes each file exactly once by tracking every path seen."""
    return spark.readStream.options(
        recursiveFileLookup="true",
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_path`` of each non-empty, non-hidden file under ``folder``."""
    files_df = spark.read.option("recursiveFileLookup", "true").load(
        escape_glob(folder), "binaryFile"
    )
    return files_df.select(_relative_path(Folder.at(spark, folder)))


def find_new_paths(files_df: DataFrame, known: DataFrame) -> list[str]:
    """Return the fewest paths covering the files not in ``known``. An entirely new folder collapses to one path."""

    def with_ancestors(df: DataFrame) -> DataFrame:
        depths_df = df.selectExpr(
            "file_path", "explode(sequence(0, size(split(file_path, '/')))) AS depth"
        )
        return depths_df.selectExpr(
            "file_path", "substring_index(file_path, '/', depth) AS path"
        )

    new_paths_df = skew_join(
        with_ancestors(files_df),
        with_ancestors(known).select("path").distinct(),
        ["path"],
        "left_anti",
    )
    topmost_paths_df = new_paths_df.groupBy("file_path").agg(
        F.min("path").alias("path")
    )
    return sorted(
        row.path for row in topmost_paths_df.select("path").distinct().collect()
    )


def list_hidden_files(spark: SparkSession, folder: str) -> list[str]:
    """List the files Spark skips because a path component starts with '_' or '.', excluding writer artifacts."""
    root = Folder.at(spark, folder)
    candidate_paths = set()
    for depth in itertools.count():
        if not root.count("*/" * depth + "*"):
            return sorted(
                path
                for path in candidate_paths
                if _HIDDEN_PATH_PATTERN.search(path)
                and not _WRITER_ARTIFACT_PATTERN.search(path)
            )
        candidate_paths.update(root.files("*/" * depth + "[_.]*"))


def with_split_positions(lines_df: DataFrame) -> DataFrame:
    """Record the read order of the lines within each split. Must be applied before any filter or join."""
    return (
        lines_df.withColumn("place", F.monotonically_increasing_id())
        if "split_start" in lines_df.columns
        else lines_df
    )


def with_line_numbers(lines_df: DataFrame, among: DataFrame) -> DataFrame:
    """Populate ``line_no`` for ``lines_df``, a subset of ``among``, unless it is already numbered.

    ``among`` must be materialized, since a second scan may be split differently if executors are added or removed.
    """
    if "place" not in lines_df.columns:
        return lines_df
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets_df = (
        among.groupBy("file_path", "split_start")
        .agg(F.expr("count(*) AS lines"), F.expr("max(place) AS last_place"))
        .withColumn("lines", F.sum("lines").over(cumulative_window))
        .selectExpr("file_path", "split_start", "lines - last_place AS offset")
    )
    return lines_df.join(offsets_df, ["file_path", "split_start"]).withColumn(
        "line_no", F.expr("place + offset")
    )


def _read_files(
    spark: SparkSession, paths: list[str], root: Folder, numbered: bool
) -> DataFrame:
    lines_df = with_split_positions(
        _with_file_metadata(
            spark.read.options(**_READ_OPTIONS).text(
                [escape_glob(path) for path in paths]
            ),
            root,
        )
    )
    if not numbered:
        return lines_df
    materialized_df = materialize(lines_df)
    return with_line_numbers(materialized_df, materialized_df).select(
        *EVENT_LINES.columns
    )


def _relative_path(folder: Folder) -> Column:
    """Return the file path relative to ``folder``. Spark reports a percent-encoded URI whose slash count varies."""
    uri = urlsplit(folder.uri)
    path = F.col("_metadata.file_path")
    prefix = uri.path.rstrip("/") + "/"
    prefix_position = F.locate(prefix, path, len(folder.uri) - len(uri.path) + 1)
    encoded = F.substr(
        path, F.when(prefix_position > 0, prefix_position + len(prefix)).otherwise(1)
    )
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(path.contains("%"), decoded).otherwise(encoded).alias("file_path")


def _with_file_metadata(text_df: DataFrame, folder: Folder) -> DataFrame:
    return text_df.select(
        _relative_path(folder),
        F.expr("CAST(NULL AS bigint) AS line_no"),
        event_time("unix_millis(_metadata.file_modification_time)").alias("arrived_at"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS raw_line"
        ),
        F.expr("_metadata.file_block_start AS split_start"),
    )
