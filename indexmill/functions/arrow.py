"""Arrow-batched wrappers for decoders that have no built-in Spark equivalent."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

_BATCH_BYTES = 32 << 20


def map_values(
    column: Column | str, func: Callable[[Any], Any], result_type: str
) -> Column:
    """Apply ``func`` to every non-null value in ``column``."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batch: pa.Array) -> pa.Array:
        is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
        results = pa.array(
            [func(value.as_py()) for value in batch.drop_null()], arrow_type
        )
        return results.take(pa.array(is_valid.cumsum() - 1, mask=~is_valid))

    # Mark the UDF nondeterministic so the optimizer does not inline and re-evaluate it in each downstream filter.
    return arrow_udf(apply, spark_type).asNondeterministic()(column)


def flat_map_values(
    df: DataFrame,
    column: str,
    func: Callable[[Any], Iterable[tuple]],
    result_schema: str,
) -> DataFrame:
    """Replace ``column`` with the fields of ``result_schema``, emitting one row per tuple yielded by ``func``.

    Output is flushed when it reaches ``_BATCH_BYTES``, so a task does not have to buffer the
    full expansion of a batch of archives or paths.
    """
    result_fields = StructType.fromDDL(result_schema).fields
    arrow_types = [to_arrow_type(field.dataType) for field in result_fields]
    output_schema = StructType(
        [field for field in df.schema if field.name != column] + result_fields
    )
    column_names = output_schema.names

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_columns = [
            values.take(row_indices) for values in batch.drop_columns(column).columns
        ]
        result_columns = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*results), arrow_types)
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_columns + result_columns, column_names
        )

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffered_size = [], [], 0
            for row_idx, value in enumerate(batch[column]):
                for result in func(value.as_py()):
                    row_indices.append(row_idx)
                    results.append(result)
                    buffered_size += sum(
                        len(cell) for cell in result if isinstance(cell, (bytes, str))
                    )
                    if buffered_size >= _BATCH_BYTES:
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, buffered_size = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    return df.mapInArrow(flat_map_batches, output_schema)
