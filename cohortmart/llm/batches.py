"""Running task code over Arrow batches in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain, groupby, islice, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2**20
READ_BATCH_ROWS = 64
WRITE_BATCH_ROWS = 4096
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Jobs in this block hand Python about `size` bytes at a time, and buffer no more than that."""
    before = spark.conf.get(BATCH_BYTES_SETTING)
    spark.conf.set(BATCH_BYTES_SETTING, size)
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_SETTING, before)


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut texts into consecutive slices of about `size` bytes. No text is divided."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    return starmap(slice, pairwise([0, *cuts.tolist(), len(texts)]))


def map_texts(
    texts: Column,
    function: Callable[[pa.Array], pa.Array],
    result: str,
    size: int = SLICE_BYTES,
) -> Column:
    """A column computed by a function that gives one value for each text of a slice."""

    def by_slice(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(batch[part]) for part in slices(batch, size)])

    by_slice.__name__ = function.__name__
    return arrow_udf(by_slice, result)(texts)


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through a generator of tuples, for rows that are units of work."""
    layout = to_arrow_schema(StructType.fromDDL(schema))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), READ_BATCH_ROWS):
                part = batch.slice(start, READ_BATCH_ROWS)
                yield from zip(*[column.to_pylist() for column in part.columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(function(read(batches)))
        while rows := list(islice(results, WRITE_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=layout
            )

    run.__name__ = function.__name__
    return df.mapInArrow(run, schema)


def flat_map(
    df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """The tuples that a generator yields for each row, whose columns are its arguments."""

    def each(rows: Iterator[tuple]) -> Iterator[tuple]:
        return chain.from_iterable(starmap(function, rows))

    each.__name__ = function.__name__
    return map_rows(df, each, schema)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Each value of an integer key that the rows are sorted by, with a stream of its rows.

    Unlike a grouped function's table, a run never has to fit in memory.
    """

    def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        cuts = np.flatnonzero(np.diff(batch[key].to_numpy())) + 1
        return (
            batch[start:end] for start, end in pairwise([0, *cuts.tolist(), len(batch)])
        )

    all_parts = chain.from_iterable(map(parts, filter(len, batches)))
    return groupby(all_parts, key=lambda part: part[key][0].as_py())


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_array(
    lengths: Sequence[int] | np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Consecutive values as lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack_numbers(lengths: np.ndarray, numbers: np.ndarray) -> pa.BinaryArray:
    """Consecutive numbers as byte strings that hold so many of them each."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * numbers.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(numbers)]
    )


def unpack_numbers(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The lengths and the numbers that `pack_numbers` was given."""
    joined = pc.binary_join(list_array([len(packed)], packed), b"")[0].as_py()
    return pc.binary_length(packed).to_numpy() // dtype.itemsize, np.frombuffer(
        joined, dtype
    )
