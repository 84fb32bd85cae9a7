"""Store intermediate results in the shared checkpoint folder so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playmart.session import is_local_master
from playmart.sources.folders import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder (``spark.checkpoint.dir``). Only local mode falls back to a temporary one."""
    folder = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_master(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder that is deleted when the application exits."""
    return Folder.at(spark, get_shared_folder(spark)).session_child()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage, preserving partitioning and order within partitions."""
    spark_context = rows.sparkSession.sparkContext
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet and reading them back.

    Unlike a checkpoint, the result supports column pruning and has size statistics for join planning.
    Prefer it for wide rows and iterative algorithms.
    """
    return _write_and_read_back(
        rows, create_scratch_folder(rows.sparkSession), compression
    )


@contextmanager
def materialized(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on exit so that streams do not accumulate files from every batch."""
    spark = rows.sparkSession
    with Folder.at(spark, get_shared_folder(spark)).temporary_child() as folder:
        yield _write_and_read_back(rows, folder, compression)


def _write_and_read_back(
    rows: DataFrame, folder: Folder, compression: str | None
) -> DataFrame:
    rows.write.mode("append").parquet(str(folder), compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(str(folder))
