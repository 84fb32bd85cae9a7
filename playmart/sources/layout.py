"""Write a table's Parquet files with its declared partitioning, bucketing and sort order."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from playmart.operators.constraints import conform_to_schema, refusing_nulls
from playmart.operators.sequences import sorted_ranges
from playmart.schemas import Table
from playmart.sources.folders import Folder

# Up to this bucket count, writing one file per task and bucket is cheaper than another full shuffle.
_FEW_BUCKETS = 16


def write_files(
    rows: DataFrame,
    table: Table,
    folder: Folder,
    *,
    in_key_order: bool = False,
    rows_per_file: int = 0,
) -> None:
    """Validate ``rows`` against ``table`` and write them to a folder that does not exist yet.

    Keyed tables are written as sorted files with disjoint key ranges, which enables data skipping based on
    file statistics. Pass ``in_key_order`` to skip the shuffle if the rows already have this layout.
    For small bucket counts, each task then writes one sorted file per bucket present in its data.
    A positive ``rows_per_file`` splits larger ranges or buckets into multiple files.
    """
    rows = conform_to_schema(rows, table)
    partition_columns = [table.partition_by] if table.partition_by else []
    if table.buckets:
        if not in_key_order or table.buckets > _FEW_BUCKETS:
            rows = rows.repartition(table.buckets, *table.key)
    elif (partition_columns or table.order) and not in_key_order:
        rows = sorted_ranges(rows, [*partition_columns, *table.order])
    rows = rows.selectExpr(
        "*",
        *[f"{expression} AS {name}" for name, (_, expression) in table.derived.items()],
    )
    writer = rows.write.partitionBy(*partition_columns).option(
        "maxRecordsPerFile", rows_per_file
    )
    with refusing_nulls():
        if table.buckets:
            # Spark only supports bucketed writes through the catalog, so use a temporary external table.
            temp_table_name = f"playmart_draft_{uuid.uuid4().hex}"
            bucketed_writer = writer.bucketBy(table.buckets, *table.key).sortBy(
                *table.order
            )
            bucketed_writer.saveAsTable(
                temp_table_name, format="parquet", path=str(folder)
            )
            rows.sparkSession.sql(f"DROP TABLE {temp_table_name}")
        else:
            writer.parquet(str(folder))
