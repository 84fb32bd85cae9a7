"""Schemas of the seven warehouse tables: two staging tables, one fact table and four dimensions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition used for table creation, validation and file layout.

    Attributes:
        columns: Mapping of column name to Spark SQL type, in table order.
        key: Primary key columns.
        required: Non-nullable columns. A null in any of them fails the entire write.
        sort_by: Columns to sort files by. Defaults to the key.
        partition_by: Date or integer partition column. Partitions can be overwritten individually.
        buckets: If positive, rows are hashed by key into this many buckets instead of being range-partitioned.
        unlisted: Internal columns that are stored in the files for the jobs but hidden from the catalog.
        derived: Additional internal columns computed on every write, as name -> (type, SQL expression).
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    partition_by: str | None = None
    buckets: int = 0
    unlisted: tuple[str, ...] = ()
    derived: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {dtype}{' NOT NULL' if name in self.required else ''}"
            for name, dtype in self.columns.items()
        )

    @property
    def order(self) -> tuple[str, ...]:
        return self.sort_by or self.key

    @property
    def values(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.columns if name not in self.key]

    @property
    def listed(self) -> Table:
        """The table definition exposed in the catalog, without the ``unlisted`` columns."""
        columns = {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.unlisted
        }
        return replace(self, columns=columns, unlisted=())

    @property
    def with_derived(self) -> Table:
        """The table definition with derived columns included as regular columns, so they can be read."""
        derived_types = {name: dtype for name, (dtype, _) in self.derived.items()}
        return replace(self, columns=self.columns | derived_types, derived={})

    def narrowed(
        self, name: str, columns: Iterable[str], **extra_columns: str
    ) -> Table:
        """Return a table without constraints, with the selected columns plus ``extra_columns`` (name=type)."""
        return Table(
            name, {column: self.columns[column] for column in columns} | extra_columns
        )


STAGE_EVENTS = Table(
    "stage_events",
    {
        "se_artist": "string",
        "se_auth": "string",
        "se_firstname": "string",
        "se_gender": "string",
        "se_iteminsession": "int",
        "se_lastname": "string",
        "se_length": "double",
        "se_level": "string",
        "se_location": "string",
        "se_method": "string",
        "se_page": "string",
        "se_registration": "double",
        "se_sessionid": "bigint",
        "se_song": "string",
        "se_status": "int",
        "se_ts": "bigint",
        "se_useragent": "string",
        "se_userid": "bigint",
    },
)

STAGE_SONGS = Table(
    "stage_songs",
    {
        "ss_num_of_songs": "int",
        "ss_artist_id": "string",
        "ss_artist_latitude": "string",
        "ss_artist_longitude": "string",
        "ss_artist_location": "string",
        "ss_artist_name": "string",
        "ss_song_id": "string",
        "ss_title": "string",
        "ss_duration": "double",
        "ss_year": "int",
    },
)

SONGPLAY = Table(
    "songplay",
    {
        "p_songplay_id": "bigint",
        "p_start_time": "timestamp_ntz",
        "p_user_id": "bigint",
        "p_level": "string",
        "p_song_id": "string",
        "p_artist_id": "string",
        "p_session_id": "bigint",
        "p_location": "string",
        "p_user_agent": "string",
    },
    key=("p_songplay_id",),
    required=(
        "p_songplay_id",
        "p_start_time",
        "p_user_id",
        "p_song_id",
        "p_artist_id",
        "p_session_id",
    ),
    # Spark supports Parquet predicate pushdown on dates, but not on timestamp_ntz.
    derived={"p_start_date": ("date", "CAST(p_start_time AS date)")},
)

USERS = Table(
    "users",
    {
        "u_user_id": "bigint",
        "u_first_name": "string",
        "u_last_name": "string",
        "u_gender": "string",
        "u_level": "string",
    },
    key=("u_user_id",),
    required=("u_user_id",),
)
# Physical schema of USERS. The recency columns allow merging late-arriving records without rereading old events.
_RECENCY_COLUMNS = {
    "se_ts": "bigint",
    "se_sessionid": "bigint",
    "se_iteminsession": "int",
}
USER_RECORDS = replace(
    USERS, columns=USERS.columns | _RECENCY_COLUMNS, unlisted=tuple(_RECENCY_COLUMNS)
)

SONGS = Table(
    "songs",
    {
        "s_song_id": "string",
        "s_title": "string",
        "s_artist_id": "string",
        "s_year": "int",
        "s_duration": "double",
    },
    key=("s_song_id",),
    required=("s_song_id", "s_artist_id"),
)

ARTISTS = Table(
    "artists",
    {
        "a_artist_id": "string",
        "a_name": "string",
        "a_location": "string",
        "a_latitude": "string",
        "a_longitude": "string",
    },
    key=("a_artist_id",),
    required=("a_artist_id",),
)

TIME_TABLE = Table(
    "time_table",
    {
        "t_start_time": "timestamp_ntz",
        "t_hour": "int",
        "t_day": "int",
        "t_week": "int",
        "t_month": "int",
        "t_year": "int",
        "t_weekday": "int",
    },
    key=("t_start_time",),
    required=(
        "t_start_time",
        "t_hour",
        "t_day",
        "t_week",
        "t_month",
        "t_year",
        "t_weekday",
    ),
)

# Listed in the commit order of a full run.
STAGING_TABLES = (STAGE_EVENTS, STAGE_SONGS)
STAR_TABLES = (SONGPLAY, USERS, SONGS, ARTISTS, TIME_TABLE)
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES

# The fact table's foreign key column for each dimension.
FOREIGN_KEYS = {
    USERS: "p_user_id",
    SONGS: "p_song_id",
    ARTISTS: "p_artist_id",
    TIME_TABLE: "p_start_time",
}

# Ingestion metadata for each raw feed line: source file, line number and arrival time.
LINE_METADATA_COLUMNS = {
    "file_path": "string",
    "line_no": "bigint",
    "arrived_at": "timestamp_ntz",
}
EVENT_LINES = Table("event_lines", {**LINE_METADATA_COLUMNS, "raw_line": "string"})
SONG_LINES = Table("song_lines", EVENT_LINES.columns)
