"""Helpers for running Arrow and NumPy code in Spark tasks with bounded memory."""

import functools
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

import starloom
from starloom.sources.filesystem import FileSystem
from starloom.sources.scratch import get_checkpoint_folder

BatchTransform = Callable[[pa.Array], pa.Array]

SLICE_BYTES = 4 << 20


def make_batch_udf(
    spark: SparkSession, prepare: Callable[[], BatchTransform], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies a transform to each batch from ``slice_batches``.

    Each task calls ``prepare`` once to build the transform.
    """
    distribute_library(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(prepare(), slice_batches(batches))

    return arrow_udf(apply, result_type)


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on all executors, including those added later."""
    _add_py_file_once(spark.sparkContext, get_checkpoint_folder(spark))


@functools.cache
def _add_py_file_once(context: SparkContext, folder: str) -> None:
    package = Path(starloom.__file__).parent
    if not package.is_dir():
        return  # Running from an archive that spark-submit has already distributed.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    fs = FileSystem(context, folder)
    temp_folder = fs.make_temporary_folder(folder)
    path = f"{temp_folder}/{temp_folder.rpartition('/')[2]}.zip"
    fs.write_bytes(path, archive.getvalue())
    context.addPyFile(path)


def slice_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    """Split batches into slices of at most ``SLICE_BYTES``. An oversized row is yielded alone."""
    for batch in batches:
        if batch.nbytes > SLICE_BYTES and len(batch) > 1:
            yield from slice_batches(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
            )
        elif len(batch):
            yield batch


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts on ASCII whitespace and drop empty strings. Texts must not be null."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    return filter_lists(parts, lambda words: pc.not_equal(pc.binary_length(words), 0))


def filter_lists(lists: pa.ListArray, predicate: BatchTransform) -> pa.ListArray:
    """Keep the elements of each list that satisfy ``predicate``."""
    elements = lists.flatten()
    offsets = lists.offsets.to_numpy()
    offsets = offsets - offsets[0]
    mask = predicate(elements)
    dropped = pc.indices_nonzero(pc.invert(mask)).to_numpy().astype(np.int64)
    offsets = (offsets - np.searchsorted(dropped, offsets)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, elements.filter(mask) if len(dropped) else elements
    )


def flat_map(lists: pa.ListArray, transform: BatchTransform) -> pa.ListArray:
    """Map each element to a list with ``transform`` and flatten the results within each row."""
    expanded = transform(lists.values)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(lists.offsets), expanded.values
    )


class WordCache:
    """Memoizes ``compute`` per word, calling it only with cache misses.

    Frequent words make up most of a text, so misses are rare. Once over capacity, the cache is
    truncated to its oldest ``capacity // 2`` entries, since frequent words tend to be seen first.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 1_000_000
    ):
        self._compute, self._capacity = compute, capacity
        self._words = pa.array([], pa.string())
        self._values = compute([])

    def __len__(self) -> int:
        return len(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        if len(self) > self._capacity:
            new_size = self._capacity // 2
            self._words, self._values = self._words[:new_size], self._values[:new_size]
        encoded = words.dictionary_encode()
        matches = pc.index_in(self._words, value_set=encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1, np.int32)
        slots[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        new_values = self._compute(new_words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, new_values])
        return self._values.take(slots[encoded.indices.to_numpy()])
