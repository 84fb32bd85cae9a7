"""Incremental streaming aggregates whose update cost scales with the batch size rather than the full history."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from playmart.schemas import Table
from playmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RunningTotals:
    """A table of per-batch partial aggregates, combined with ``merge`` on read and during periodic compaction.

    Every ``fold_every`` batches, the table is compacted if the appended data is at least as large as the previously
    compacted data. This bounds write amplification: compaction writes stay proportional to the bytes appended.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]
    fold_every: int = 16

    def add(self, warehouse: Warehouse, batch_df: DataFrame, load_id: str) -> None:
        """Add a batch in a single commit. Does nothing if ``load_id`` is already committed to the table."""
        if self._is_due(warehouse):
            warehouse.replace(
                self.table,
                self.merge(batch_df.unionByName(warehouse.snapshot(self.table))),
                load_id,
            )
        else:
            warehouse.append(self.table, self.merge(batch_df), load_id)

    def read(self, warehouse: Warehouse) -> DataFrame:
        return self.merge(warehouse.read(self.table))

    def _is_due(self, warehouse: Warehouse) -> bool:
        folders = list(warehouse.load_folders(self.table).values())
        if not folders or len(folders) % self.fold_every:
            return False
        return sum(folder.size() for folder in folders[1:]) >= folders[0].size()
