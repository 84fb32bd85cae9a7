"""Fault injection that simulates a job crashing at a chosen commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from playmart.schemas import Table
from playmart.sources.warehouse import Warehouse

_INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopping_before(warehouse: Warehouse, doomed: Table) -> Iterator[Warehouse]:
    """Yield a warehouse handle that fails before committing to ``doomed``, and assert that the failure is raised."""

    class FailingWarehouse(Warehouse):
        def publish(self, table, *args, **kwargs):
            if table.name == doomed.name:
                raise InterruptedError(_INJECTED_FAILURE_MESSAGE)
            super().publish(table, *args, **kwargs)

    with pytest.raises(Exception, match=_INJECTED_FAILURE_MESSAGE):
        yield FailingWarehouse(
            warehouse.spark, warehouse.namespace, str(warehouse.root)
        )
