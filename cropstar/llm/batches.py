"""Helpers for running NumPy code over text columns in bounded slices and broadcasting models to executors."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cropstar.storage import materialize

# Small enough that the arrays derived from one slice fit in the CPU cache.
SLICE_BYTES = 1 << 18
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[str]]]:
    """Yield (row slice, whole texts) chunks of about ``slice_bytes``. Nulls become "" and invalid UTF-8 U+FFFD."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"")
    slice_ids = np.cumsum(pc.binary_length(encoded).to_numpy()) // slice_bytes
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    ):
        yield slice(start, end), [
            text.decode(errors="replace") for text in encoded[start:end].to_pylist()
        ]


def make_text_udf(
    func: Callable[[list[str]], pa.Array | Sequence],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from ``func``, which maps a list of texts to one value of SQL type ``return_type`` each."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(func(chunk), arrow_type)
                for _, chunk in iter_text_slices(texts, slice_bytes)
            ]
        )

    return process_batch


def materialize_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Materialize a DataFrame using 4 MB Arrow batches, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, which add up to hundreds of MB at Spark's default size.
    """
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is not None:
        return materialize(df, label)
    conf.set(_MAX_BATCH_BYTES_CONF, "4m")
    try:
        return materialize(df, label)
    finally:
        conf.unset(_MAX_BATCH_BYTES_CONF)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size, using cloudpickle to include the code that a plain broadcast omits."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into an Arrow array of consecutive lists with the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
