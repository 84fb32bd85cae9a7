"""Run a streaming query that commits each micro-batch as a named load."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.schemas import Table
from playmart.sources.commits import STREAM_LOAD_PREFIX
from playmart.sources.lines import create_file_stream_reader


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming query.

    Attributes:
        checkpoint: A shared checkpoint folder. Restarting with the same folder resumes the query.
        interval: The trigger interval, such as '5 minutes'. If None, the query processes available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream_df: DataFrame, commit: Callable[[DataFrame, str], object]
    ) -> StreamingQuery:
        """Start a query that calls ``commit(batch_df, load_name)`` for every micro-batch.

        After a failure, Spark replays the last batch with the same batch ID. The load name combines that ID
        with the persistent query ID, so a table that has already committed the batch skips it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            commit(batch_df, f"{STREAM_LOAD_PREFIX}{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", str(self.checkpoint)).start()


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files under ``folder``, regardless of file age, using the schema of ``table``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(table.ddl)
        .parquet(str(folder))
    )
