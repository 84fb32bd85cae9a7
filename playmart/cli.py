"""Command-line interface to create, load, update and query the warehouse."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from playmart.analyses import ANALYSES, run_analysis, get_analysis_description
from playmart.errors import PlaymartError
from playmart.operators.merging import local_dataframe
from playmart.plans import build, compaction, erasure, etl, incremental, setup
from playmart.plans.staging import BadLinePolicy, reconcile_line_counts
from playmart.quality.keys import verify_star
from playmart.schemas import STAGE_EVENTS, STAGE_SONGS
from playmart.session import build_session
from playmart.sources.feeds import SONG_KEYS, read_event_mapping, read_key_map
from playmart.sources.warehouse import Warehouse
from playmart.streaming.batches import Schedule
from playmart.streaming.tables import stream_star

log = logging.getLogger(__name__)

Command = Callable[[Warehouse, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show or write its result. Return 1 if its input is missing or rejected."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    warehouse = Warehouse(
        build_session(settings=dict(options.conf)), options.namespace, options.location
    )
    try:
        result = options.command(warehouse, options)
    except (AnalysisException, PlaymartError) as exc:
        log.error("%s", exc)
        return 1
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)
    return 0


def _reset(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    setup.reset_tables(warehouse, options.buckets)
    return setup.describe_tables(warehouse)


def _etl(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return etl.run_etl(
        warehouse,
        options.events,
        options.songs,
        options.mapping,
        options.run,
        on_bad_line=BadLinePolicy(options.on_bad_line),
        key_map=_load_key_map(warehouse, options),
        keep_unmatched=options.keep_unmatched,
    )


def _build(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return etl.rebuild_star(warehouse, options.buckets)


def _append_uncleaned(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return build.append_uncleaned(
        warehouse, warehouse.read(STAGE_EVENTS), warehouse.read(STAGE_SONGS)
    )


def _status(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return etl.get_run_status(warehouse, options.run)


def _update(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    feed = read_event_mapping(warehouse.spark, options.mapping)
    ingest_kwargs = {
        "on_bad_line": BadLinePolicy(options.on_bad_line),
        "key_map": _load_key_map(warehouse, options),
    }
    return incremental.ingest_new_files(
        warehouse, options.events, options.songs, feed, **ingest_kwargs
    )


def _stream(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    schedule = Schedule(options.checkpoint, options.interval)
    stream_star(
        warehouse,
        options.events,
        options.mapping,
        schedule,
        BadLinePolicy(options.on_bad_line),
    ).awaitTermination()
    return reconcile_line_counts(
        warehouse, read_event_mapping(warehouse.spark, options.mapping)
    )


def _compact(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return compaction.compact_star(warehouse, options.file_mb << 20)


def _erase(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return erasure.erase_users(
        warehouse, warehouse.spark.read.parquet(options.requests)
    )


def _verify(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return verify_star(warehouse)


def _list_superseded(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return local_dataframe(
        warehouse.spark, zip(warehouse.superseded_folders()), "folder string"
    )


def _report(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return run_analysis(warehouse, options.name, options.days)


def _load_key_map(warehouse: Warehouse, options: argparse.Namespace) -> dict[str, str]:
    return (
        read_key_map(warehouse.spark, options.song_keys)
        if options.song_keys
        else SONG_KEYS
    )


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="playmart", description="A warehouse for a music service's listening data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    option_help = {
        "events": "folder of the listening log's JSON Lines files",
        "songs": "folder of the catalogue's JSON Lines files",
        "mapping": "JSON file with the path of each column of the log",
        "checkpoint": "shared folder in which the stream keeps its progress",
        "run": "name of the run",
        "requests": "Parquet table whose column user_id names the users to erase",
    }

    def add_command(
        name: str, command: Command, description: str, *required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--namespace", required=True, help="catalog database of the tables"
        )
        subparser.add_argument(
            "--location", help="folder of the tables (default: the namespace's own)"
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet (default: show its first rows)",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_setting,
            help="a Spark setting, as KEY=VALUE",
        )
        for option in required:
            subparser.add_argument(
                f"--{option}", required=True, help=option_help[option]
            )
        return subparser

    reset = add_command("reset", _reset, "leave the seven tables empty")
    full_load = add_command(
        "etl",
        _etl,
        "rebuild all tables and name the most played title",
        "events",
        "songs",
        "mapping",
    )
    full_load.add_argument(
        "--run", help="name under which the run can be resumed (default: a new one)"
    )
    full_load.add_argument(
        "--keep-unmatched",
        action="store_true",
        help="let events wait for songs that come later",
    )
    rebuild = add_command(
        "build", _build, "rebuild the star from staging, and audit it"
    )
    add_command(
        "append-plain",
        _append_uncleaned,
        "append staging to the star unrepaired, stamped with the load time",
    )
    add_command("status", _status, "list the tables that a run has committed", "run")
    update = add_command(
        "update",
        _update,
        "take in the files that were not loaded before",
        "events",
        "songs",
        "mapping",
    )
    stream = add_command(
        "stream",
        _stream,
        "take in log files as they arrive",
        "events",
        "mapping",
        "checkpoint",
    )
    stream.add_argument(
        "--interval", help="such as '5 minutes' (default: take what is there and stop)"
    )
    for subparser in (reset, rebuild):
        subparser.add_argument(
            "--buckets",
            type=int,
            default=0,
            help="spread the plays by id over so many buckets",
        )
    for subparser in (full_load, update):
        subparser.add_argument(
            "--song-keys",
            help="JSON file with each catalogue column's key; {} for the column names",
        )
    for subparser in (full_load, update, stream):
        subparser.add_argument(
            "--on-bad-line",
            choices=[policy.value for policy in BadLinePolicy],
            default=BadLinePolicy.SKIP_LINE.value,
            help="what a bad line takes down with it (default: %(default)s)",
        )
    compact = add_command(
        "compact", _compact, "merge the small files that appends have left in the star"
    )
    compact.add_argument(
        "--file-mb",
        type=int,
        default=256,
        help="size to merge files up to (default: %(default)s)",
    )
    add_command("erase", _erase, "remove all rows of some users", "requests")
    add_command(
        "verify",
        _verify,
        "check that keys are unique and that every play finds its dimensions",
    )
    add_command(
        "superseded", _list_superseded, "list the folders that no table uses any more"
    )
    report = add_command(
        "report", _report, "run a report, check or model on the stored tables"
    )
    report.add_argument(
        "name", choices=ANALYSES, metavar="NAME", help="one of those below"
    )
    report.add_argument(
        "--days",
        nargs=2,
        type=date.fromisoformat,
        metavar="DAY",
        help="first and last day of plays",
    )
    report.formatter_class = argparse.RawDescriptionHelpFormatter
    report.epilog = "\n".join(
        f"{name}\n    {get_analysis_description(name)}" for name in ANALYSES
    )
    return parser
