"""Utilities for applying vectorised Python functions to a column in bounded-size batches."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SLICE_BYTES = 2**18
_ROW_BYTES = 16
_BATCH_BYTES = 2**22
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _release_worker_memory() -> None:
    """Free memory left over from earlier stages and switch Arrow to the system allocator, which NumPy also uses.

    Spark reuses workers, so each allocator would otherwise retain its own peak allocation.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())


class WorkerSingleton(Generic[T]):
    """A model built lazily once per Python worker and reused, along with its caches, by all tasks of a stage.

    ``factory`` is broadcast with everything it references, so its closure must be bounded in size.
    """

    def __init__(self, spark: SparkSession, factory: Callable[[], T]):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(factory)}
        )

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            _release_worker_memory()
            state["built"] = pickle.loads(state["recipe"])()
        return state["built"]


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column cast to string, with nulls replaced by the empty string."""
    return coalesce(col(col_name).cast("string"), lit(""))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list array, treating null lists as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return pc.list_flatten(list_array).to_numpy(
        zero_copy_only=False
    ), lengths_to_offsets(lengths)


def slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_size`` text bytes or list elements, never splitting a value."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    slice_ids = (
        lengths_to_offsets(sizes.fill_null(0).to_numpy() + _ROW_BYTES)[:-1]
        // target_size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def batched(
    items: Iterable[T], size_fn: Callable[[T], int], target_bytes: int = _BATCH_BYTES
) -> Iterator[list[T]]:
    """Group consecutive items into batches of about ``target_bytes`` bytes."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        batch_bytes += size_fn(item) + _ROW_BYTES
        if batch_bytes >= target_bytes:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as the JVM and Python each hold several copies of a batch."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a bounded batch size."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema_ddl)


def annotate(
    df: DataFrame,
    input_col: Column,
    schema_ddl: str,
    factory: Callable[[], Callable[[pa.Array], Sequence]] | WorkerSingleton,
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` without a shuffle.

    ``factory`` returns a function that maps a slice of ``input_col`` to one array per output column. Only
    ``input_col`` is sent to Python, where memory use scales with ``slice_size`` or the longest value, whichever is
    larger. Steps that need the same model share one ``WorkerSingleton``.
    """
    spark_schema = StructType.fromDDL(schema_ddl)
    pa_schema = arrow_schema(schema_ddl)
    model = (
        factory
        if isinstance(factory, WorkerSingleton)
        else WorkerSingleton(df.sparkSession, factory)
    )
    _limit_batch_size(df.sparkSession)

    @arrow_udf(spark_schema)
    def compute_annotations(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices(batch, slice_size):
                yield pa.record_batch(
                    list(model.get()(batch[row_slice])), schema=pa_schema
                ).to_struct_array()
        pa.default_memory_pool().release_unused()

    # The generator blocks predicate pushdown, which would otherwise evaluate the UDF a second time.
    temp_cols = [f"_new_{name}" for name in spark_schema.names]
    annotated_df = df.drop(*temp_cols).select(
        "*", inline(array(compute_annotations(input_col))).alias(*temp_cols)
    )
    return annotated_df.drop(*spark_schema.names).withColumnsRenamed(
        dict(zip(temp_cols, spark_schema.names, strict=True))
    )
