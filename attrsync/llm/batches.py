"""Apply Python functions to partitions via Arrow, materializing only a few megabytes as Python objects at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from attrsync.llm.expressions import quoted_col

_SLICE_BYTES = 4 << 20
_MAX_BATCH_ROWS = 8192


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each slice's string and binary data exceeds 4 MiB by at most one row."""
    for batch in batches:
        row_sizes = np.ones(batch.num_rows, np.int64)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        starts = np.flatnonzero(
            np.diff((row_sizes.cumsum() - row_sizes) // _SLICE_BYTES, prepend=-1)
        ).tolist()
        for start, stop in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, stop - start)


def _values(column: pa.Array) -> list:
    """Convert an Arrow column to Python values. Integer lists are returned as NumPy views."""
    if pa.types.is_list(column.type) and pa.types.is_integer(column.type.value_type):
        offsets = column.offsets.to_numpy()
        return np.split(column.flatten().to_numpy(), offsets[1:-1] - offsets[0])
    return column.to_pylist()


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)],
        schema=schema,
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    variable_width_indices = [
        i for i, field in enumerate(schema) if not pa.types.is_primitive(field.type)
    ]
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        for i in variable_width_indices:
            if row[i] is not None:
                buffer_size += len(row[i])
        if buffer_size >= _SLICE_BYTES or len(buffer) == _MAX_BATCH_ROWS:
            yield _to_record_batch(buffer, schema)
            buffer, buffer_size = [], 0
    if buffer:
        yield _to_record_batch(buffer, schema)


def _copy_function_name(function: Callable, wrapper: Callable) -> Callable:
    """Name ``wrapper`` after ``function`` and return it, so that query plans show the wrapped function's name."""
    wrapper.__name__ = getattr(function, "func", function).__name__.lstrip("_")
    return wrapper


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``function`` to each partition, passing its rows as a single iterator of tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        rows = (
            row
            for batch in slice_batches(batches)
            for row in zip(*map(_values, batch.columns))
        )
        return _to_record_batches(function(rows), arrow_schema)

    return df.mapInArrow(_copy_function_name(function, process_partition), schema)


def map_groups(
    df: DataFrame,
    num_keys: int,
    function: Callable[[tuple, Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Call ``function(key, group)`` for each group of consecutive rows whose first ``num_keys`` columns are equal.

    The caller must partition and sort ``df``. Unlike ``applyInArrow``, this streams each group instead of loading it
    into memory, and has negligible per-group overhead.
    """

    def process_partition(rows):
        for key, group in groupby(rows, lambda row: row[:num_keys]):
            yield from function(key, (row[num_keys:] for row in group))

    return map_rows(df, _copy_function_name(function, process_partition), schema)


def replace_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    function: Callable[..., tuple],
    schema: str,
) -> DataFrame:
    """Replace ``input_cols`` with the columns in ``schema``, computed by applying ``function`` to them row by row.

    Other columns pass through unchanged, unless ``schema`` contains a column of the same name.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    other_cols = df.drop(*input_cols, *added_schema.names).columns
    aliased = df.select(
        *(
            quoted_col(name).alias(f"_{i}")
            for i, name in enumerate([*other_cols, *input_cols])
        )
    )
    output_schema = StructType(
        [*aliased.schema.fields[: len(other_cols)], *added_schema.fields]
    ).toNullable()

    def process_partition(batches):
        for batch in slice_batches(batches):
            computed = _to_record_batch(
                list(map(function, *map(_values, batch.columns[len(other_cols) :]))),
                arrow_schema,
            )
            yield pa.record_batch(
                [*batch.columns[: len(other_cols)], *computed.columns],
                names=output_schema.names,
            )

    return aliased.mapInArrow(
        _copy_function_name(function, process_partition), output_schema
    ).toDF(*other_cols, *added_schema.names)
