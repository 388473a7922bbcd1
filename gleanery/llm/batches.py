"""Arrow and NumPy helpers for vectorized, memory-bounded text processing within a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from gleanery.llm.columns import text_or_empty

SLICE_BYTES = 3 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size to just under ``SLICE_BYTES``, unless the session already configures it.

    With Spark's default of 64 MB, each task uses several times that much off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, SLICE_BYTES * 7 // 8)


def iter_text_slices(
    texts: pa.Array, max_texts: int = 4096
) -> Iterator[tuple[slice, pa.LargeStringArray]]:
    """Yield consecutive row ranges and their texts: at most ``max_texts`` each, all starting within ``SLICE_BYTES``."""
    texts = texts.cast(pa.large_string())
    slice_ids = (
        get_utf8_buffers(texts)[1][:-1] // SLICE_BYTES
        + np.arange(len(texts)) // max_texts
    )
    for start, end in pairwise([*find_run_starts(slice_ids), len(texts)]):
        yield slice(start, end), texts[start:end]
        # Python workers are reused across tasks, and Arrow would otherwise hold on to its peak allocation.
        pa.default_memory_pool().release_unused()


def map_texts(
    func: Callable[[pa.Array], object], result_type: pa.DataType, max_texts: int = 4096
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It takes a slice of non-null texts and returns one value per text."""

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_slices(batch, max_texts):
                yield pa.array(func(texts), result_type)

    configure_arrow_batch_size(SparkSession.active())
    # The result is deterministic. The flag only stops Spark from duplicating the UDF call in downstream filters.
    return F.arrow_udf(
        apply_to_batches, from_arrow_type(result_type)
    ).asNondeterministic()(text_or_empty())


def get_utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the ``len(texts) + 1`` offsets that delimit them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit consecutive segments of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between each pair of adjacent offsets. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


class EncodedSegments(NamedTuple):
    """Dictionary-encoded text segments: text ``i`` consists of ``distinct[codes[borders[i]:borders[i + 1]]]``."""

    distinct: pa.LargeStringArray
    codes: np.ndarray
    borders: np.ndarray

    def text_numbers(self) -> np.ndarray:
        """Return the index of the source text for each segment."""
        return np.repeat(np.arange(len(self.borders) - 1), np.diff(self.borders))

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash for each segment."""
        as_bytes = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_bytes), np.uint64, len(as_bytes)
        )[self.codes]


def split_words(texts: pa.LargeStringArray) -> EncodedSegments:
    """Split texts into words on ASCII whitespace."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = np.diff(get_utf8_buffers(tokens.values)[1]) > 0
    words = tokens.values.filter(is_word).dictionary_encode()
    return EncodedSegments(
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def split_before_spaces(
    texts: pa.LargeStringArray, word_terminators: str = ""
) -> EncodedSegments:
    """Split before each space that follows a visible character, a boundary that BPE tokens never cross.

    The ASCII characters in ``word_terminators`` also start a new segment when they follow an ASCII letter.
    """
    data, offsets = get_utf8_buffers(texts)
    spaces = np.flatnonzero(data == 0x20)
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # Non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    may_follow_whitespace = (
        (prev1 <= 0x20) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~may_follow_whitespace]] = is_boundary[offsets] = True
    for char in word_terminators:
        positions = np.flatnonzero(data == ord(char))
        prev_lower = data.take(positions - 1, mode="clip") | 0x20
        is_boundary[positions[(prev_lower >= ord("a")) & (prev_lower <= ord("z"))]] = (
            True
        )
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    return EncodedSegments(
        segments.dictionary,
        segments.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def pack_segments(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack each consecutive segment of ``values`` into one binary value."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * values.itemsize),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def unpack_segments(
    segments: pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and segment lengths packed by :func:`pack_segments`."""
    data, offsets = get_utf8_buffers(segments.cast(pa.large_binary()).combine_chunks())
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize
