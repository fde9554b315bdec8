"""Helpers for running NumPy inside Spark tasks on Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railtally.llm import ragged
from railtally.sources.scratch import ship_library, generate_unique_name

MAX_SLICE_BYTES = 3 << 20
# Fixed overhead added to each row's size, so that a byte budget also limits the row count.
ROW_BYTES = 200
# A batch is held in both JVM off-heap memory and the Python worker, and Spark tracks neither.
MAX_BATCH_BYTES = 8 << 20
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[np.ndarray | pa.Array | list]


def sanitize_utf8(col_name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def iter_value_slices(values: pa.Array) -> Iterator[slice]:
    """Batch strings or id lists into slices of a few megabytes, never splitting a value."""
    if pa.types.is_list(values.type):
        sizes = pc.fill_null(pc.list_value_length(values), 0).to_numpy() * np.int64(4)
    else:
        sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy()
    return ragged.slice_by_budget(sizes + ROW_BYTES, MAX_SLICE_BYTES)


def with_computed_columns(
    df: DataFrame, input_col: Column, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add or replace the columns in `schema` by applying `func` to slices of `input_col`.

    Only `input_col` is serialized to Python. There is no shuffle, and all rows are preserved.
    """
    spark_schema, arrow_schema = _prepare_arrow_execution(df, schema)

    @F.arrow_udf(spark_schema)
    def compute_columns(values: pa.Array) -> pa.Array:
        results = (
            func(values[value_slice]) for value_slice in iter_value_slices(values)
        )
        return pa.concat_batches(
            list(_to_record_batches(results, arrow_schema))
        ).to_struct_array()

    tmp_col = generate_unique_name()
    new_cols = {name: F.col(tmp_col)[name] for name in spark_schema.names}
    return (
        df.withColumn(tmp_col, compute_columns(input_col))
        .withColumns(new_cols)
        .drop(tmp_col)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields plain columns in `schema` order."""
    spark_schema, arrow_schema = _prepare_arrow_execution(df, schema)
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), spark_schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Call `func` with batches of complete, sorted groups and their group offsets.

    Unlike `applyInArrow`, this incurs Python overhead per batch rather than per group. Keys must
    be numeric and non-null, and the caller must ensure that each group fits in a task's memory.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, keys):
            yield from func(batch, find_group_offsets(batch, keys))

    sorted_df = df.repartition(get_shuffle_partitions(df), *keys).sortWithinPartitions(
        *keys, *order
    )
    return map_batches(sorted_df, process_batches, schema)


def find_group_offsets(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the batch length."""
    is_boundary = np.zeros(len(batch) + 1, bool)
    is_boundary[[0, -1]] = True
    for values in columns_to_numpy(batch, *keys):
        is_boundary[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        last_start = find_group_offsets(batch, keys)[-2]
        if last_start or (
            pending and pending[0].select(keys)[:1] != batch.select(keys)[:1]
        ):
            complete_groups = pa.concat_batches([*pending, batch[:last_start]])
            pending = []
            yield complete_groups
        pending.append(batch[last_start:])
    if pending:
        complete_groups = pa.concat_batches(pending)
        pending = []
        yield complete_groups


def _prepare_arrow_execution(
    df: DataFrame, schema: str
) -> tuple[StructType, pa.Schema]:
    """Configure the session for Python tasks and return the Spark and Arrow schemas.

    A user-configured batch size is not overridden.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, MAX_BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _to_record_batches(
    results: Iterable[Columns], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for columns in results:
        yield _to_record_batch(columns, schema)
        # Python workers are reused and would otherwise each retain their peak memory allocation.
        pa.default_memory_pool().release_unused()


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
