"""Helpers for processing Arrow batches in Python with bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

from freshtable.llm.rows import text_or_empty
from freshtable.session import scoped_settings
from freshtable.sources.scratch import materialize
from freshtable.workers import ship_library

_SLICE_BYTES = 2 * 1024 * 1024
# Spark closes a batch only after it exceeds the limit, so leave headroom to fit in two slices.
_BATCH_BYTES = 3_800_000


def sanitize_utf8(column: str = "text") -> Column:
    """Sanitize text for Python UDFs: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def split_large_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    """Recursively split batches in half until each is at most 2 MiB or a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > _SLICE_BYTES:
            midpoint = len(batch) // 2
            yield from split_large_batches([batch[:midpoint], batch[midpoint:]])
        elif len(batch):
            yield batch


def materialize_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Run ``materialize`` with small Arrow batches to avoid large JVM and Python buffers."""
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}
    with scoped_settings(df.sparkSession, arrow_conf):
        return materialize(df, label)


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    return_type: pa.StructType,
    compute: Callable[[pa.Array], pa.StructArray],
) -> DataFrame:
    """Apply ``compute`` to ``input_col`` and add the resulting struct fields as columns.

    Existing columns with the same names are replaced. Only ``input_col`` is sent to Python workers.
    """
    ship_library(df.sparkSession)

    @arrow_udf(from_arrow_type(return_type))
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(compute, split_large_batches(batches))

    result_struct = compute_udf(input_col)
    return df.withColumns(
        {field.name: result_struct[field.name] for field in return_type}
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(sorted_values), dtype=bool)
    is_run_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_run_start)
