"""Test helpers for comparing results, overriding Spark config and injecting job failures."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from playmart.schemas.spec import TableSpec
from playmart.sources import writes

SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def sort_rows(records: Iterable[tuple]) -> list[tuple]:
    """Sort rows by all columns, nulls last, ignoring floating-point noise."""

    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 7) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, records), key=sort_key)


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows((frame.select(*columns) if columns else frame).collect())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def dying_at(spec: TableSpec) -> Iterator[None]:
    """Inject and expect a failure after this table's files are written but not marked complete."""
    mark_complete = writes.mark_complete

    def fail_or_mark_complete(folder) -> None:
        if Path(str(folder)).parent.name == spec.name:
            raise RuntimeError("killed by the test")
        mark_complete(folder)

    with patch.object(writes, "mark_complete", fail_or_mark_complete):
        with pytest.raises(Exception, match="killed by the test"):
            yield


def run_sql(archive_dir: str, query: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query an archive with DuckDB and return the schema, as Spark types, and the sorted rows."""
    with duckdb.connect() as connection:
        for table_path in Path(archive_dir).glob("*.parquet"):
            if table_path.stem in query:
                connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(query)
        spark_types = [
            SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types
        ]
        return list(zip(result.columns, spark_types)), sort_rows(result.fetchall())


def assert_matches_sql(actual_df: DataFrame, archive_dir: str, query: str) -> None:
    expected_dtypes, expected_rows = run_sql(archive_dir, query)
    assert actual_df.dtypes == expected_dtypes
    expected_approx = [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected_rows
    ]
    assert rows(actual_df) == expected_approx
