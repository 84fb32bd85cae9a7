"""Define the event and song JSON feeds and parse their lines into typed records.

A line is *blank* if it contains only spaces and tabs, *good* if it is a complete JSON object whose numbers
are all valid for their column types, and *bad* otherwise. Keys are case-sensitive, unknown keys are ignored,
and missing keys yield null. Numbers may be quoted; an empty string in a numeric field yields null.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from playmart.functions.text import to_number
from playmart.schemas import LINE_METADATA_COLUMNS, STAGE_EVENTS, STAGE_SONGS, Table

# JSON keys of an event record, in the column order of stage_events.
EVENT_KEYS = (
    "artist",
    "auth",
    "firstName",
    "gender",
    "itemInSession",
    "lastName",
    "length",
    "level",
    "location",
    "method",
    "page",
    "registration",
    "sessionId",
    "song",
    "status",
    "ts",
    "userAgent",
    "userId",
)
EVENT_PATHS = tuple(f"$['{key}']" for key in EVENT_KEYS)
SONG_KEYS = {column: column.removeprefix("ss_") for column in STAGE_SONGS.columns}

_TOP_LEVEL_PATH_PATTERN = re.compile(r"""\$(?:\['([^']*)'\]|\["([^"]*)"\]|\.(\w+))""")
_CORRUPT_RECORD_COLUMN = "_malformed_line"
_IS_BLANK_SQL = r"raw_line RLIKE r'\A[ \t]*\z'"
_STARTS_WITH_BRACE_SQL = r"startswith(raw_line, '{') OR raw_line RLIKE r'\A\s*\{'"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
# From the end of the previous match, skip string literals and match the next number that follows a colon.
_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:[^":]++|"(?:[^"\\]++|\\.)*+"|:(?!\s*+-?\d))*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)


@dataclass(frozen=True, eq=False)
class Feed:
    """Mapping from a staging table's columns to their source JSON fields.

    Attributes:
        keys: The JSON key of each column read from a top-level field.
        nested_paths: The JSON path of each remaining column.
        verbatim_numbers: Whether unquoted numbers in string columns keep their original formatting (35.14960).
    """

    name: str
    table: Table
    keys: Mapping[str, str]
    nested_paths: Mapping[str, str]
    verbatim_numbers: bool = False

    @property
    def columns(self) -> dict[str, str]:
        """The data types of the mapped columns, in table order."""
        mapped_columns = {*self.keys, *self.nested_paths}
        return {
            name: data_type
            for name, data_type in self.table.columns.items()
            if name in mapped_columns
        }

    @property
    def read_keys(self) -> list[str]:
        """The top-level keys mapped to a column, directly or through a nested path."""
        root_matches = filter(
            None, map(_TOP_LEVEL_PATH_PATTERN.match, self.nested_paths.values())
        )
        return [
            *self.keys.values(),
            *(match.group(match.lastindex) for match in root_matches),
        ]


def build_event_feed(paths: Sequence[str] = EVENT_PATHS) -> Feed:
    """Build the event feed. JSON paths, such as ``$['client']['tags'][0]``, map to columns by position."""
    if len(paths) != len(STAGE_EVENTS.columns):
        raise ValueError(
            f"the mapping needs {len(STAGE_EVENTS.columns)} paths but has {len(paths)}"
        )
    keys, nested_paths = {}, {}
    for column, path in zip(STAGE_EVENTS.columns, paths):
        if not isinstance(path, str) or not path.startswith("$"):
            raise ValueError(f"the path of {column} must start with '$': {path!r}")
        if top_level_match := _TOP_LEVEL_PATH_PATTERN.fullmatch(path):
            keys[column] = top_level_match.group(top_level_match.lastindex)
        else:
            nested_paths[column] = path
    return Feed("events", STAGE_EVENTS, keys, nested_paths)


def read_event_mapping(spark: SparkSession, mapping_file: str) -> Feed:
    """Build the event feed from a mapping file of the form ``{"jsonpaths": ["$['artist']", ...]}``."""
    mapping = _read_json(spark, mapping_file)
    if not isinstance(mapping, dict) or not isinstance(mapping.get("jsonpaths"), list):
        raise ValueError(
            f"{mapping_file} must be a JSON object with a list named jsonpaths"
        )
    return build_event_feed(mapping["jsonpaths"])


def build_song_feed(key_map: Mapping[str, str] = SONG_KEYS) -> Feed:
    """Build the song feed. Columns missing from ``key_map`` use their own name as the JSON key."""
    if unknown_columns := sorted(key_map.keys() - STAGE_SONGS.columns.keys()):
        raise ValueError(
            f"{STAGE_SONGS.name} has no column {', '.join(unknown_columns)}"
        )
    keys = {column: key_map.get(column, column) for column in STAGE_SONGS.columns}
    return Feed("songs", STAGE_SONGS, keys, {}, verbatim_numbers=True)


def read_key_map(spark: SparkSession, key_file: str) -> dict[str, str]:
    """Read the song key map from a file such as ``{"ss_title": "name"}``. With ``{}``, keys are column names."""
    key_map = _read_json(spark, key_file)
    if not isinstance(key_map, dict) or not all(
        isinstance(key, str) for key in key_map.values()
    ):
        raise ValueError(
            f"{key_file} must be a JSON object that gives columns their keys"
        )
    return key_map


EVENT_FEED = build_event_feed()
SONG_FEED = build_song_feed()


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's typed columns and a ``verdict`` ('good', 'blank' or 'bad') to every line.

    Bad lines have a ``reason``: 'not_an_object', or 'bad_number' with the first invalid column in ``column_name``.
    """
    text_df = _with_text_columns(lines_df, feed)
    numeric_columns = {
        name: data_type
        for name, data_type in feed.columns.items()
        if data_type != "string"
    }
    numeric_struct = F.struct(
        *[
            to_number(f"{name}_text", data_type)
            for name, data_type in numeric_columns.items()
        ]
    )
    invalid_number_cases = " ".join(
        f"WHEN {name} IS NULL AND trim({name}_text) != '' THEN '{name}'"
        for name in numeric_columns
    )
    return (
        text_df.select("*", _inline_struct(numeric_struct).alias(*numeric_columns))
        .selectExpr(
            *lines_df.columns,
            *[
                name if name in numeric_columns else f"{name}_text AS {name}"
                for name in feed.columns
            ],
            f"{_CORRUPT_RECORD_COLUMN} IS NULL AND ({_STARTS_WITH_BRACE_SQL}) AS is_object",
            f"CASE WHEN {_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN NULL {invalid_number_cases} END AS column_name",
        )
        .selectExpr(
            "* EXCEPT (is_object)",
            f"""CASE WHEN is_object THEN nvl2(column_name, 'bad_number', NULL)
                     WHEN NOT {_IS_BLANK_SQL} THEN 'not_an_object' END AS reason""",
            f"""CASE WHEN is_object AND column_name IS NULL THEN 'good'
                     WHEN {_IS_BLANK_SQL} THEN 'blank'
                     ELSE 'bad' END AS verdict""",
        )
    )


def parse_valid_records(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the valid lines as typed records, with their source location and arrival time."""
    return (
        parse_lines(lines_df, feed)
        .where("verdict = 'good'")
        .selectExpr(*feed.columns, *LINE_METADATA_COLUMNS)
    )


def _read_json(spark: SparkSession, path: str) -> object:
    document = spark.read.text(str(path), wholetext=True).first()
    return json.loads(document.value) if document else None


def _with_text_columns(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Add each column's JSON value as a string named ``<column>_text``, plus the corrupt record column.

    Top-level keys are parsed in a single pass. The slower variant type is only used for feeds
    with nested paths.
    """
    line = F.col("raw_line")
    if feed.verbatim_numbers:
        line = F.regexp_replace(line, _UNQUOTED_NUMBER_PATTERN, '$1"$2"')
    key_aliases = {
        key: f"_member_{index}" for index, key in enumerate(feed.keys.values())
    }
    schema = StructType(
        [
            StructField(key, StringType())
            for key in [*key_aliases, _CORRUPT_RECORD_COLUMN]
        ]
    )
    parsed_fields = _inline_struct(
        F.from_json(line, schema, _STRICT_JSON_OPTIONS)
    ).alias(*key_aliases.values(), _CORRUPT_RECORD_COLUMN)
    text_df = lines_df.select("*", parsed_fields).selectExpr(
        *lines_df.columns,
        _CORRUPT_RECORD_COLUMN,
        *[f"{key_aliases[key]} AS {name}_text" for name, key in feed.keys.items()],
    )
    if not feed.nested_paths:
        return text_df
    nested_columns = {
        f"{name}_text": F.try_variant_get("_document", path, "string")
        for name, path in feed.nested_paths.items()
    }
    return text_df.withColumn("_document", F.try_parse_json(line)).withColumns(
        nested_columns
    )


def _inline_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns using a single-row generator.

    Predicate pushdown copies a regular column's expression into every filter on it, which would parse each
    line repeatedly. Filters on a generator's output are not pushed down.
    """
    return F.inline_outer(F.array(struct))
