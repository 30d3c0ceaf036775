"""Comparing results as unordered rows."""

from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from cohortlake.sources.landing import SCHEMAS

Row = dict[str, Any]


def _normalise_value(value: Any) -> Any:
    """Instants become UTC wall clocks, so that both engines spell them alike."""
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def rows(result: DataFrame | pa.Table) -> list[Row]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalise_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def values(frame: DataFrame, *columns: str) -> list[tuple]:
    """The named columns as sorted tuples, nulls last."""
    found = [
        tuple(row.values())
        for row in rows(frame.select(*columns) if columns else frame)
    ]
    return sorted(found, key=lambda row: [(value is None, value) for value in row])


def read_landed_rows(folder: str, name: str) -> list[Row]:
    return rows(pq.read_table(f"{folder}/{name}.parquet"))


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as database:
        for name in SCHEMAS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                database.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return database.sql(sql).to_arrow_table()


def _comparison_key(row: Row) -> str:
    """Sums of doubles depend on their order, so the last digits are left out."""
    return repr(
        [(k, f"{v + 0.0:.11g}" if isinstance(v, float) else v) for k, v in row.items()]
    )


def assert_same_rows(actual: list[Row], expected: list[Row]) -> None:
    got, wanted = (sorted(map(_comparison_key, side)) for side in (actual, expected))
    surplus = sorted(set(got) - set(wanted))
    missing = sorted(set(wanted) - set(got))
    assert not surplus and not missing, (
        f"{len(surplus)} surplus rows, such as {surplus[:2]}\n"
        f"{len(missing)} missing rows, such as {missing[:2]}"
    )
    assert got == wanted
