"""Replay archived tables as file deliveries, to run the file loaders and streaming jobs on historical data."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.times import epoch_micros
from playmart.sources.feeds import EVENT_PATHS
from playmart.sources.folders import Folder
from playmart.sources.scratch import create_scratch_folder

DEFAULT_DELIVERY_COUNT = 3


def restore_feed(lines_df: DataFrame) -> str:
    """Write archived lines as JSON Lines files, and return their folder."""
    folder = str(create_scratch_folder(lines_df.sparkSession))
    lines_df.select("raw_line").write.text(f"{folder}/restored")
    return folder


def write_mapping_file(spark: SparkSession, paths: Sequence[str] = EVENT_PATHS) -> str:
    """Write a JSONPath mapping file for the event feed, and return its path."""
    return create_scratch_folder(spark).write_file(
        "event_paths.json", json.dumps({"jsonpaths": list(paths)})
    )


@dataclass(frozen=True)
class Replay:
    """A table split into deliveries. Iterating moves them into ``inbox`` one at a time."""

    _folder: Folder
    _deliveries: int

    @classmethod
    def of_lines(
        cls, lines_df: DataFrame, num_deliveries: int = DEFAULT_DELIVERY_COUNT
    ) -> Replay:
        """Create a replay of archived lines as JSON Lines files, in arrival order."""
        deliveries_df = _split_into_deliveries(
            lines_df, epoch_micros("arrived_at"), num_deliveries
        ).select("raw_line", "delivery")
        return cls._write(deliveries_df, "text", num_deliveries)

    @classmethod
    def of_rows(
        cls,
        df: DataFrame,
        arrival_column: Column,
        num_deliveries: int = DEFAULT_DELIVERY_COUNT,
    ) -> Replay:
        """Create a replay of rows as Parquet files, ordered by the non-null numeric ``arrival_column``."""
        return cls._write(
            _split_into_deliveries(df, arrival_column, num_deliveries),
            "parquet",
            num_deliveries,
        )

    @classmethod
    def _write(
        cls, deliveries_df: DataFrame, file_format: str, num_deliveries: int
    ) -> Replay:
        folder = create_scratch_folder(deliveries_df.sparkSession)
        deliveries_df.write.partitionBy("delivery").save(
            str(folder / "waiting"), file_format
        )
        return cls(folder, num_deliveries)

    @property
    def inbox(self) -> str:
        return str((self._folder / "inbox").make())

    def __iter__(self) -> Iterator[int]:
        for delivery_id in range(self._deliveries):
            (self._folder / f"waiting/delivery={delivery_id}").make().move_to(
                self._folder / f"inbox/{delivery_id}"
            )
            yield delivery_id


def _split_into_deliveries(
    df: DataFrame, arrival_column: Column, num_deliveries: int
) -> DataFrame:
    min_arrival, max_arrival = (
        df.select(arrival_column.alias("arrival"))
        .selectExpr("min(arrival)", "max(arrival)")
        .first()
    )
    bin_width = ((max_arrival or 0) - (min_arrival or 0)) // num_deliveries + 1
    offset_df = df.withColumn("delivery", arrival_column - (min_arrival or 0))
    return offset_df.withColumn("delivery", F.expr(f"delivery div {bin_width}"))
