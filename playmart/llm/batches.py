"""Arrow helpers for mapping Python functions in bounded memory and handling ragged arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_MAX_CHUNK_BYTES = 2**20


def map_column(
    df: DataFrame, column: str, func: Callable[[Any], tuple], result_ddl: str
) -> DataFrame:
    """Replace ``column`` with the columns that ``func`` returns, as declared in ``result_ddl``.

    To bound memory use, batches are processed in chunks of at most 1 MiB or a single row.
    """
    passthrough_fields = [field for field in df.schema if field.name != column]
    result_schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(result_schema).types
    output_schema = StructType(passthrough_fields + result_schema.fields)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _split_batch(batch):
                results = zip(*map(func, chunk[column].to_pylist()))
                arrays = [chunk[field.name] for field in passthrough_fields]
                arrays += [
                    pa.array(values, dtype)
                    for values, dtype in zip(results, result_types)
                ]
                yield pa.record_batch(arrays, output_schema.names)

    return df.mapInArrow(map_batches, output_schema)


def flatten_list_array(list_array: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list column's flattened values and its zero-based row offsets."""
    combined = list_array.combine_chunks()
    offsets = combined.offsets.to_numpy()
    return combined.flatten().to_numpy(), offsets - offsets[0]


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Run sort-based ``np.unique``, which is much faster on hashes than its hash table path."""
    return np.unique(values, return_counts=True)[0]


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > _MAX_CHUNK_BYTES:
        midpoint = batch.num_rows // 2
        yield from _split_batch(batch.slice(0, midpoint))
        yield from _split_batch(batch.slice(midpoint))
    elif batch.num_rows:
        yield batch
