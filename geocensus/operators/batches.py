"""Stream a partition's rows through a Python generator using Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Python objects use many times more memory than Arrow values, so batches are converted in small slices.
_MAX_SLICE_BYTES = 128 * 1024


def map_rows(
    rows: DataFrame,
    walk: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
    batch_rows: int = 4096,
) -> DataFrame:
    """Call `walk` once per partition with its rows as tuples; it must yield tuples matching `schema`.

    Use this for stateful logic that depends on earlier rows in the partition and cannot be a column expression.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch_slice for batch in batches for batch_slice in _slice_batch(batch)
        )
        input_rows = (
            row
            for batch_slice in slices
            for row in zip(*map(_to_python, batch_slice.columns))
        )
        output_rows = iter(walk(input_rows))
        while chunk := list(islice(output_rows, batch_rows)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk)], schema=arrow_schema
            )

    return rows.mapInArrow(process_partition, schema)


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    rows_per_slice = max(1, batch.num_rows * _MAX_SLICE_BYTES // max(1, batch.nbytes))
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, batch.num_rows, rows_per_slice)
    )


def _to_python(column: pa.Array) -> list:
    """Convert to a Python list like `to_pylist`, but many times faster for numbers and nested numeric lists."""
    if column.null_count:
        return column.to_pylist()
    if pa.types.is_list(column.type):
        items = _to_python(column.flatten())
        ends = column.value_lengths().to_numpy().cumsum().tolist()
        return [items[start:end] for start, end in zip([0, *ends], ends)]
    is_numeric = pa.types.is_integer(column.type) or pa.types.is_floating(column.type)
    return column.to_numpy().tolist() if is_numeric else column.to_pylist()
