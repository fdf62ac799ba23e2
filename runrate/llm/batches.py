"""Apply Python functions to a text column in batches of bounded byte size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_BYTES = 2**21


class _PickledByValue:
    """Wrapper that pickles a value with its class definition and unpickles as the bare value."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_with_code(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a fixed-size model or vocabulary. Executors do not need this package installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of ``texts``, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(texts)]
    ):
        yield texts[start:end]


def make_batch_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps an array of texts to one result per text.

    Invalid UTF-8 bytes are converted to the replacement character before ``func`` is called.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_slices(texts, max_bytes))

    return lambda text: arrow_udf(process_batches, return_type)(make_valid_utf8(text))


def make_text_udf(
    func: Callable[[str | None], Any], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a string or None to a ``return_type`` value."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return make_batch_udf(
        lambda texts: pa.array(list(map(func, texts.to_pylist())), arrow_type),
        return_type,
    )
