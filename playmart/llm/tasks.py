"""Utilities for running this package's Python code in Spark tasks."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from playmart.sources.scratch import create_scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_ARCHIVE = "playmart-code.zip"
_CHUNK_BYTES = 1 << 20
_ship_code_lock = threading.Lock()


def ship_code(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    sc = spark.sparkContext
    with _ship_code_lock:
        loaded_from_archive = not _PACKAGE_DIR.is_dir()
        if loaded_from_archive or any(file.endswith(_ARCHIVE) for file in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(file, file.relative_to(_PACKAGE_DIR.parent))
        sc.addPyFile(
            create_scratch_folder(spark).write_file(_ARCHIVE, buffer.getvalue())
        )


def utf8(column: str) -> Column:
    """Cast a text column to binary, treating null as empty. Tasks receive bytes so malformed UTF-8 cannot fail them."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def as_text(data: bytes) -> str:
    return data.decode("utf-8", "replace")


def text_bytes(df: DataFrame) -> int:
    """Compute the total size of the ``text`` column in bytes. Jobs use this to choose a partition count."""
    return df.agg(F.sum(F.octet_length(utf8("text")))).first()[0] or 0


def make_scalar_udf(
    spark: SparkSession, func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each value of a binary or array column."""
    return make_chunked_udf(
        spark,
        lambda chunks: ([func(value) for value in chunk] for chunk in chunks),
        return_type,
    )


def make_chunked_udf(
    spark: SparkSession,
    func: Callable[[Iterator[list]], Iterator[list]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Like :func:`make_scalar_udf`, but pass ``func`` a task's values in ~1 MB chunks. Values must be non-null."""
    ship_code(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def iter_chunks(batches: Iterator[pa.Array]) -> Iterator[list]:
        for values in batches:
            sizes = (
                pc.list_value_length(values)
                if pa.types.is_nested(values.type)
                else pc.binary_length(values)
            )
            yield from (
                values[row_slice].to_pylist()
                for row_slice in even_slices(sizes.to_numpy(), _CHUNK_BYTES)
            )

    @F.arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for results in func(iter_chunks(batches)):
            yield pa.array(results, arrow_type)
            release_memory()
        release_memory()

    return apply


def release_memory() -> None:
    """Release unused memory to the OS. Workers are reused, so each allocator would otherwise retain its peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_chunks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``size`` bytes of ``text``, to limit task memory."""
    for batch in batches:
        for row_slice in even_slices(pc.binary_length(batch["text"]).to_numpy(), size):
            yield batch[row_slice]
            release_memory()


def even_slices(weights: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices of roughly equal weight. A slice exceeds ``limit`` by at most its last item."""
    total = int(weights.sum()) + 1
    target_weight = total / -(-total // limit)
    _, starts = np.unique(
        (np.cumsum(weights) - weights) // target_weight, return_index=True
    )
    return [
        slice(start, end)
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(weights)])
    ]
