"""Vectorised operations on the texts of one Arrow batch.

Values for multiple texts are stored in one flat array, and `offsets` has one more entry than there are texts:
the segment for text i is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Approximate amount of text a task processes at a time, to bound memory use. A single text is never split.
SLICE_BYTES = 2**20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices ``start, start + 1, ...`` of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def sorted_unique_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct values in ascending order, and their offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return values[unique_indices], np.searchsorted(unique_indices, offsets)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned 64-bit values, so each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic pseudo-random odd numbers. Multiplying by one of them permutes the hash values."""
    return mix_bits(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte buffer and offsets of a string or binary array without nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, about ten times as fast as ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive segments into slices of about `size` values each."""
    boundaries = np.flatnonzero(np.diff(offsets[:-1] // size, prepend=-1))
    return (
        slice(start, end)
        for start, end in pairwise([*boundaries.tolist(), len(offsets) - 1])
    )


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    return slices(lengths_to_offsets(pc.binary_length(texts).to_numpy()), size)


def split_batches_by_size(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `size` bytes of `text`."""
    return (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"], size)
    )


def map_texts(
    function: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply `function` to a non-null text column one slice at a time, producing one value per text."""

    @arrow_udf(result_type)
    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(texts[chunk]) for chunk in text_slices(texts)]
        )

    return apply_to_texts(text)


def is_not_space(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def hash_words(
    texts: pa.Array, is_word_byte: Callable[[np.ndarray], np.ndarray] = is_not_space
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the offsets. Words are runs of `is_word_byte` bytes."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    word_mask = is_word_byte(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    lengths = np.flatnonzero(word_mask & ~continues_word[1:]) + 1 - starts
    return _hash_spans(data, starts, lengths), np.searchsorted(starts, offsets)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in 8-byte blocks: the first block of every span, then the remaining blocks of longer spans."""
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining, 0) * 8).view(np.uint64)
        return mix_bits(
            (blocks[positions] << excess_bits)
            + remaining.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        counts = (lengths[long_spans] - 1) // 8
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_hashes = hash_blocks(
            np.repeat(starts[long_spans], counts) + offsets,
            np.repeat(lengths[long_spans], counts) - offsets,
        )
        hashes[long_spans] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(counts)[:-1]
        )
    return hashes
