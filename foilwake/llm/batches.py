"""Helpers for running NumPy and other library code in Spark tasks on size-limited slices of Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from foilwake.functions.columns import ColumnOrName
from foilwake.session import is_local_session

SLICE_SIZE = 1 << 20
MAX_BATCH_BYTES = 4 * SLICE_SIZE
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
PARQUET_BATCH_ROWS = 256
PARQUET_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield contiguous slices of about ``size`` bytes (strings) or elements (lists), never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_func(values).fill_null(0).to_numpy() + 1, dtype=np.int64)
        // size
    )
    start_offsets = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*start_offsets, len(values)]))


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, slicing each batch to about 1 MB of ``column`` data."""
    configure_workers(df.sparkSession)

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch[column])
        )

    return df.mapInArrow(apply_to_slices, schema)


def map_texts(
    text: ColumnOrName, func: Callable[[list[str]], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to about 1 MB of text at a time, producing one value per row."""
    configure_workers(SparkSession.active())

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(to_python_strings(texts[row_slice]))
                for row_slice in iter_slices(texts)
            ]
        )

    return arrow_udf(apply_to_slices, return_type)(text)


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert one or more NumPy arrays of the same dtype to an Arrow list array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))


@contextmanager
def short_scan_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the Parquet reader batch size, unless it is already set on the session.

    By default, each task buffers 4,096 full texts in a single array, which is copied whenever it grows.
    """
    if spark.conf.get(PARQUET_BATCH_SIZE_KEY, None) is not None:
        yield
        return
    spark.conf.set(PARQUET_BATCH_SIZE_KEY, PARQUET_BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.unset(PARQUET_BATCH_SIZE_KEY)


def configure_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size if unset, and add the repository root to the workers' PYTHONPATH in local mode.

    Each task holds its batch both in JVM off-heap memory and in Python, and Spark's default allows 64 MB per copy.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, MAX_BATCH_BYTES)
    worker_env = spark.sparkContext.environment
    python_paths = [
        path for path in worker_env.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    repo_root = str(Path(__file__).resolve().parents[2])
    if is_local_session(spark) and repo_root not in python_paths:
        worker_env["PYTHONPATH"] = os.pathsep.join([*python_paths, repo_root])
