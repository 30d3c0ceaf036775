"""Fault injection for simulating a failure partway through a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from cohortlake.warehouse.table import Table, TableSpec


@contextmanager
def stopped_before_writing(spec: TableSpec) -> Iterator[None]:
    """Inject a failure just before the given table is written and assert that the block raises."""
    original_write = Table._write

    def write_or_fail(table: Table, *args) -> int:
        if table.spec == spec:
            raise RuntimeError("stopped by the test")
        return original_write(table, *args)

    with patch.object(Table, "_write", write_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
