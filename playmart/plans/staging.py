"""Bulk-load a JSON feed into its staging table, with an audit trail that accounts for every line."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.errors import BadLineError
from playmart.operators.merging import local_dataframe, union_all
from playmart.operators.skew import skew_join
from playmart.schemas import STAGE_EVENTS, STAGE_SONGS, Table
from playmart.sources.commits import generate_load_name
from playmart.sources.feeds import Feed, parse_lines
from playmart.sources.folders import Folder
from playmart.sources.layout import write_files
from playmart.sources.lines import (
    list_hidden_files,
    list_files,
    read_lines,
    with_line_numbers,
)
from playmart.sources.warehouse import Warehouse

# Takes a DataFrame of known ``file_path`` values and returns the lines of all other files.
NewLinesReader = Callable[[DataFrame], DataFrame]


class BadLinePolicy(Enum):
    """How to handle a bad line: skip the line, reject its file, or fail the load."""

    SKIP_LINE = "skip-line"
    REFUSE_FILE = "refuse-file"
    FAIL_LOAD = "fail-load"


def quarantine_table(feed: Feed) -> Table:
    """Define the feed's quarantine table, which holds raw bad lines with their location and failure reason."""
    columns = {
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "column_name": "string",
        "raw_line": "string",
    }
    return Table(f"{feed.name}_quarantine", columns)


def file_table(feed: Feed) -> Table:
    """Define the feed's file audit table: one row each time a file is loaded or rejected, and one per ignored file."""
    columns = {
        "file_path": "string",
        "line_count": "bigint",
        "blank_lines": "bigint",
        "bad_lines": "bigint",
        "first_bad_line": "bigint",
        "outcome": "string",
        "loaded_rows": "bigint",
    }
    return Table(f"{feed.name}_files", columns)


def load_folder(
    warehouse: Warehouse,
    feed: Feed,
    folder: str,
    load: str | None = None,
    *,
    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE,
    replace: bool = False,
) -> None:
    """Load all files under a folder with :func:`load_feed`, recording hidden files as ignored."""
    lines = read_lines(warehouse.spark, folder)
    ignored_files = dict.fromkeys(list_hidden_files(warehouse.spark, folder), "ignored")
    load_feed(
        warehouse,
        feed,
        lines,
        load,
        on_bad_line=on_bad_line,
        replace=replace,
        unread=ignored_files,
    )


def load_feed(
    warehouse: Warehouse,
    feed: Feed,
    lines: DataFrame,
    load: str | None = None,
    *,
    on_bad_line: BadLinePolicy = BadLinePolicy.SKIP_LINE,
    replace: bool = False,
    unread: Mapping[str, str] | None = None,
) -> None:
    """Load valid lines into the feed's table, quarantine bad lines, and record the outcome of each file.

    Every line is parsed and written once, without a shuffle, and the partition of valid lines is published
    as is. The staging table is committed last, which makes the load idempotent: rerunning it under the same
    name completes an interrupted load and skips a completed one.

    A previously rejected file stays rejected until it has no bad lines, regardless of ``on_bad_line``. ``unread``
    maps the paths of files that contribute no rows to ``lines`` to their outcomes.
    """
    load = load or generate_load_name()
    if warehouse.has_load(feed.table, load):
        return
    parsed_lines = parse_lines(lines, feed).selectExpr(
        "* EXCEPT (raw_line)",
        "if(verdict = 'bad', raw_line, NULL) AS raw_line",
        "verdict = 'good' AS is_good",
    )
    with warehouse.draft() as temp_dir:
        parsed_lines.write.partitionBy("is_good").parquet(str(temp_dir / "lines"))
        materialized_lines = warehouse.spark.read.schema(parsed_lines.schema).parquet(
            str(temp_dir / "lines")
        )
        bad_lines, valid_dir = (
            materialized_lines.where("NOT is_good AND verdict = 'bad'"),
            temp_dir / "lines/is_good=true",
        )
        quarantine_rows = get_quarantine_rows(
            with_line_numbers(bad_lines, among=materialized_lines), feed
        )
        if on_bad_line is BadLinePolicy.FAIL_LOAD and not bad_lines.isEmpty():
            raise BadLineError(
                f"the {feed.name} feed has a bad line: {quarantine_rows.drop('raw_line').first().asDict()}"
            )

        prior_rejections = get_rejected_files(warehouse, feed, except_load=load)
        has_prior_rejections = not replace and not prior_rejections.isEmpty()
        rejected_files = bad_lines.select("file_path").distinct()
        if on_bad_line is not BadLinePolicy.REFUSE_FILE:
            rejected_files = (
                rejected_files.intersect(prior_rejections)
                if has_prior_rejections
                else None
            )
        outcomes = _summarize_file_outcomes(
            materialized_lines, quarantine_rows, rejected_files, unread
        )
        if rejected_files is not None and not rejected_files.isEmpty():
            # Materialize the paths for accurate size statistics. Otherwise Spark estimates them to be as large as the lines.
            rejected_files.write.parquet(str(temp_dir / "refused"))
            rejected_paths = warehouse.spark.read.schema(rejected_files.schema).parquet(
                str(temp_dir / "refused")
            )
            accepted_lines = skew_join(
                materialized_lines.where("is_good"),
                rejected_paths,
                ["file_path"],
                "left_anti",
            )
            valid_dir = temp_dir / "accepted"
            write_files(
                accepted_lines.select(*feed.table.columns), feed.table, valid_dir
            )
        if has_prior_rejections:
            quarantine_rows = quarantine_rows.subtract(
                warehouse.snapshot(quarantine_table(feed), without=load)
            )

        audit_tables = {
            file_table(feed): outcomes,
            quarantine_table(feed): quarantine_rows.hint("rebalance"),
        }
        writes = [
            partial(write_files, df, table, temp_dir / table.name)
            for table, df in audit_tables.items()
        ]
        run_concurrently(warehouse.spark, *writes)
        for table in audit_tables:
            warehouse.publish(table, temp_dir / table.name, load, replace=replace)
        warehouse.publish(feed.table, valid_dir.make(), load, replace=replace)


def get_quarantine_rows(parsed_lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the bad lines, projected to the quarantine table's schema."""
    return parsed_lines.where("verdict = 'bad'").select(*quarantine_table(feed).columns)


def get_loaded_files(
    warehouse: Warehouse, feed: Feed, except_load: str | None = None
) -> DataFrame:
    """Return the ``file_path`` of every successfully loaded file in the feed."""
    return _get_files_by_outcome(warehouse, feed, "loaded", except_load)


def get_rejected_files(
    warehouse: Warehouse, feed: Feed, except_load: str | None = None
) -> DataFrame:
    """Return the ``file_path`` of every file in the feed that was rejected and has not been loaded since."""
    return _get_files_by_outcome(warehouse, feed, "refused", except_load).subtract(
        get_loaded_files(warehouse, feed, except_load)
    )


def get_lines_to_load(
    warehouse: Warehouse, feed: Feed, reader: NewLinesReader, load: str
) -> DataFrame:
    """Return the lines of files no other load has ingested. A resumed load is limited to the files it recorded as loaded."""
    lines = reader(get_loaded_files(warehouse, feed, except_load=load))
    if not warehouse.has_load(file_table(feed), load):
        return lines
    recorded_files = (
        warehouse.snapshot(file_table(feed), load)
        .where("outcome = 'loaded'")
        .select("file_path")
    )
    return skew_join(lines, recorded_files, ["file_path"], "left_semi")


def get_unread_file_outcomes(
    warehouse: Warehouse, feed: Feed, folder: str
) -> dict[str, str]:
    """Return outcomes for files that yield no lines: unrecorded hidden files and rejected files that are now empty."""
    spark, outcomes = warehouse.spark, {}
    if hidden_files := list_hidden_files(spark, folder):
        unrecorded_files = local_dataframe(
            spark, zip(hidden_files), "file_path string"
        ).subtract(_get_files_by_outcome(warehouse, feed, "ignored"))
        outcomes |= {row.file_path: "ignored" for row in unrecorded_files.collect()}
    if not (rejected_files := get_rejected_files(warehouse, feed)).isEmpty():
        root = Folder.at(spark, folder)
        empty_or_missing_files = rejected_files.subtract(
            list_files(spark, folder)
        ).toLocalIterator()
        outcomes |= {
            row.file_path: "loaded"
            for row in empty_or_missing_files
            if (root / row.file_path).exists()
        }
    return outcomes


def reconcile_line_counts(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return one row with the feed's total, blank and bad line counts and its number of loaded rows."""
    count_columns = ("line_count", "blank_lines", "bad_lines", "loaded_rows")
    source_counts = warehouse.snapshot(file_table(feed)).select(*count_columns[:-1])
    target_counts = warehouse.read(feed.table).selectExpr("count(*) AS loaded_rows")
    return source_counts.unionByName(
        target_counts, allowMissingColumns=True
    ).selectExpr(
        f"'{feed.table.name}' AS table_name",
        *[f"coalesce(sum({name}), 0) AS {name}" for name in count_columns],
    )


def import_staging(
    warehouse: Warehouse, events: DataFrame, catalogue: DataFrame
) -> None:
    """Append already typed rows, such as an export from another warehouse, to the staging tables."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append(STAGE_EVENTS, events),
        lambda: warehouse.append(STAGE_SONGS, catalogue),
    )


def _get_files_by_outcome(
    warehouse: Warehouse, feed: Feed, outcome: str, except_load: str | None = None
) -> DataFrame:
    return (
        warehouse.snapshot(file_table(feed), without=except_load)
        .where(f"outcome = '{outcome}'")
        .select("file_path")
    )


def _summarize_file_outcomes(
    parsed_lines: DataFrame,
    bad_lines: DataFrame,
    rejected_files: DataFrame | None,
    unread: Mapping[str, str] | None,
) -> DataFrame:
    audit_dfs = [
        parsed_lines.selectExpr("file_path", "verdict", "string(NULL) AS outcome"),
        bad_lines.select("file_path", "line_no"),
    ]
    if rejected_files is not None:
        audit_dfs.append(rejected_files.selectExpr("file_path", "'refused' AS outcome"))
    if unread:
        audit_dfs.append(
            local_dataframe(
                parsed_lines.sparkSession,
                unread.items(),
                "file_path string, outcome string",
            )
        )
    return (
        union_all(audit_dfs)
        .groupBy("file_path")
        .agg(
            F.expr("count(verdict) AS line_count"),
            F.expr("count_if(verdict = 'blank') AS blank_lines"),
            F.expr("count_if(verdict = 'bad') AS bad_lines"),
            F.expr("min(line_no) AS first_bad_line"),
            F.expr("any(outcome = 'refused') AS is_refused"),
            F.expr("any(outcome = 'ignored') AS is_ignored"),
        )
        .selectExpr(
            "* EXCEPT (is_refused, is_ignored)",
            "CASE WHEN is_refused THEN 'refused' WHEN is_ignored THEN 'ignored' ELSE 'loaded' END AS outcome",
            "if(is_refused, 0, line_count - blank_lines - bad_lines) AS loaded_rows",
        )
    )
