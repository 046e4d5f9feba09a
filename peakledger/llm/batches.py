"""Vectorized NumPy processing of Arrow text batches, in chunks that limit worker memory usage.

A batch holds many short lists, such as the words of each text. They are flattened into one array to avoid creating
a Python object per word.
"""

import ctypes
import io
import string
import sys
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cached_property, wraps
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from numpy.typing import ArrayLike
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from peakledger.llm.texts import sanitize_text
from peakledger.sources.files import resolve_hadoop_path
from peakledger.sources.scratch import new_persistent_path

# The arrays built from a chunk take about 20 times its size. A text longer than this limit is not split.
CHUNK_BYTES = 2 << 20
# Both the JVM and the worker hold an Arrow batch and its result. Spark's default limit is intended for narrow rows.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "6m"
WHITESPACE = string.whitespace.encode()
# This byte never occurs in valid UTF-8.
SEPARATOR = b"\xff"
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Two tokenization schemes, as ``bytes.translate`` tables that map every delimiter to a space. Only A to Z are ever
# lowercased, and all non-ASCII characters are treated as letters.
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
WHITESPACE_TRANSLATION = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))
ALPHANUMERIC_TRANSLATION = bytes.maketrans(
    _NOT_ALPHANUMERIC, b" " * len(_NOT_ALPHANUMERIC)
).lower()

Columns = Mapping[str, ArrayLike]

_initialized_contexts = weakref.WeakSet()
_WORKER_INIT_LOCK = threading.Lock()


def offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate non-negative integers. Sorting is much faster here than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def chunk_slices(sizes: ArrayLike, limit: int) -> Iterator[slice]:
    """Split all items into consecutive slices. Each slice's total size, excluding its last item, is below ``limit``."""
    item_offsets = offsets(sizes)[:-1]
    chunk_starts = np.flatnonzero(np.diff(item_offsets // limit, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(item_offsets)])
    )


def split_words(text: str, spelling: bytes) -> list[bytes]:
    """Split a single text into words using the ``spelling`` translation table."""
    return text.encode().translate(spelling).split()


def strings_from_offsets(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data``, using ``bounds`` as offsets."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(bounds), pa.py_buffer(data)],
    )


def dictionary_encode_strings(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[list[bytes], np.ndarray]:
    """Split ``data`` at ``bounds`` and return the dictionary of distinct strings and each string's index into it."""
    encoded = strings_from_offsets(data, bounds).dictionary_encode()
    return (
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
    )


def pack_strings(strings: pa.Array) -> bytes:
    """Concatenate and compress a binary array of UTF-8 strings, terminating each with ``SEPARATOR``."""
    list_array = pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.binary()))
    return zstandard.compress(
        pc.binary_join(list_array, SEPARATOR)[0].as_py()
        + SEPARATOR * bool(len(strings)),
        1,
    )


def split_on_separator(data: bytes) -> pa.Array:
    """Split a buffer of ``SEPARATOR``-terminated strings into an Arrow binary array."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(SEPARATOR))
    bounds = np.concatenate([[0], ends - np.arange(len(ends))])
    buffers = [
        None,
        pa.py_buffer(bounds),
        pa.py_buffer(data.translate(None, SEPARATOR)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(ends), buffers)


class TokenizedTexts:
    """The words of multiple texts, flattened and dictionary-encoded.

    Word ``i`` is ``vocabulary[ids[i]]`` and spans bytes ``starts[i]`` to ``ends[i]`` of the texts joined by single
    spaces. Text ``t`` begins at byte ``text_starts[t]`` and has ``counts[t]`` words, starting at index ``bounds[t]``.
    """

    def __init__(self, texts: Sequence[bytes], spelling: bytes):
        data = np.frombuffer(
            b" ".join([b"", *texts, b""]).translate(spelling), np.uint8
        )
        in_word = data != ord(" ")
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts = word_boundaries[0::2].copy()
        self.ends = word_boundaries[1::2]
        self.text_starts = offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)
        self.vocabulary, self.ids = dictionary_encode_strings(
            data[in_word], offsets(self.ends - self.starts)
        )

    @cached_property
    def texts(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across processes."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary),
            np.uint64,
            len(self.vocabulary),
        )[self.ids]

    def looked_up(self, word_to_id: Mapping[bytes, int]) -> np.ndarray:
        """Return each word's id in ``word_to_id``, or -1 if it is absent."""
        return np.array(
            [word_to_id.get(word, -1) for word in self.vocabulary], np.int32
        )[self.ids]

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and 64-bit hash of each word n-gram. N-grams never cross text boundaries."""
        count = max(len(self.ids) - n + 1, 0)
        hashes = self.hashes[:count].copy()
        for step in range(1, n):
            hashes *= HASH_MULTIPLIER
            hashes += self.hashes[step : step + count]
        start_indices = np.flatnonzero(self.texts[:count] == self.texts[n - 1 :])
        return start_indices, hashes[start_indices]

    def count_per_text(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected words in each text. ``selection`` is a boolean mask or an index array."""
        return np.bincount(self.texts[selection], minlength=len(self.counts))


def initialize_workers(spark: SparkSession) -> None:
    """Distribute this package to the Python workers once per SparkContext, so executors need not have it installed.

    Also limits Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with _WORKER_INIT_LOCK:
        if spark.sparkContext in _initialized_contexts:
            return
        package_dir = Path(__file__).parents[1]
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        file_system, zip_path = resolve_hadoop_path(
            spark, new_persistent_path(spark, "code") + ".zip"
        )
        stream = file_system.create(zip_path)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        spark.sparkContext.addPyFile(file_system.makeQualified(zip_path).toString())
        _initialized_contexts.add(spark.sparkContext)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused, so each would otherwise retain its peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def releasing_memory(step: Callable) -> Callable:
    """Wrap ``step`` to call :func:`release_memory` after it returns and its local arrays have been freed."""

    @wraps(step)
    def run_and_release(*args):
        result = step(*args)
        release_memory()
        return result

    return run_and_release


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield the texts as UTF-8 bytes, in chunks of about ``CHUNK_BYTES``. The array must not contain nulls."""
    for chunk_slice in chunk_slices(pc.binary_length(texts).to_numpy(), CHUNK_BYTES):
        yield texts[chunk_slice].cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        ).tolist()


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield chunks of rows, each with its texts as UTF-8 bytes. The ``text`` column must not contain nulls."""
    for batch in batches:
        start = 0
        for texts in iter_text_chunks(batch["text"]):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def apply_text_udf(
    text: Column | str, func: Callable[[list[bytes]], Columns], schema_ddl: str
) -> Column:
    """Compute a ``schema_ddl`` struct per text in an Arrow UDF. ``func`` maps UTF-8 texts to one column per field."""
    initialize_workers(SparkSession.active())
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(dict(func(chunk)), schema=schema)
            for chunk in iter_text_chunks(texts)
        ]
        release_memory()
        return (
            pa.concat_batches(results).to_struct_array()
            if results
            else pa.array([], pa.struct(schema))
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it twice when its result is both filtered on and selected.
    return F.arrow_udf(process_batch, schema_ddl).asNondeterministic()(
        sanitize_text(text)
    )
