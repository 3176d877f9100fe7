"""A byte-level BPE tokenizer for Spark tasks that caches the encoding of each distinct pre-token.

Byte-level BPE first splits text into pre-tokens (a word with its leading space, a number, a run of punctuation)
and encodes each independently. Most pre-tokens repeat, so this module pre-tokenizes texts in batches and calls the
`tokenizers` library only for pre-tokens missing from the worker's cache. The token IDs match those of
``Tokenizer.encode(text, add_special_tokens=False)``.
"""

import json
import os
import re
from array import array
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from landfall.llm.arrays import (
    to_python_list,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    split_batches_by_size,
)

DEFAULT_FILE = "byte_bpe_50k.json"

# Per-worker cache limits: number of entries and pre-token length in bytes. A full cache uses about 70 MB.
MAX_REMEMBERED = 600_000
MAX_REMEMBERED_BYTES = 64
# Batch size in bytes. Larger batches have a smaller fraction of distinct pre-tokens.
ENCODED_AT_ONCE = 2**22

LETTER, NUMBER, OTHER, SPACE, UNKNOWN = range(5)
# Suffixes that form a pre-token with a leading apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# The vocabulary maps printable Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_SPELLING = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    spec = json.loads(tokenizer.to_str())
    config = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and (
            config.get("type"),
            config.get("use_regex"),
            config.get("add_prefix_space"),
        )
        == ("ByteLevel", True, False)
        and not any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )


class ByteTokenizer:
    """A tokenizer loaded from a `tokenizers` file on the driver and broadcast. Its size scales with the vocabulary.

    :param path: defaults to `DEFAULT_FILE` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    :raises ValueError: unless the file describes a byte-level tokenizer without normalization or a prefix space.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
        tokenizer = Tokenizer.from_file(path)
        if not _is_plain_byte_level(tokenizer):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        self.vocabulary_size = tokenizer.get_vocab_size()
        self._special = {
            token.content.encode(): id_
            for id_, token in tokenizer.get_added_tokens_decoder().items()
        }
        # Workers reuse their copy of a broadcast variable, so both caches persist across tasks.
        self._shared = spark.sparkContext.broadcast(
            {
                "tokenizer": tokenizer,
                "ids": {},
                "kinds": np.full(0x110000, UNKNOWN, np.uint8),
            }
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with `end_id` after each text, and the per-text offsets."""
        pre_tokens, offsets = self.split(texts)
        encoded = self._remembered_ids(to_python_list(pre_tokens.dictionary))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        indices = pre_tokens.indices.to_numpy()
        ids = np.frombuffer(b"".join(encoded), np.uint32)[
            concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])
        ]
        offsets = lengths_to_offsets(lengths[indices])[offsets]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_documents(
        self, batches: Iterator[pa.RecordBatch], end_id: int
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Encode the `text` column in batches of a few megabytes, yielding (document IDs, token IDs, offsets)."""
        for batch in split_batches_by_size(batches, ENCODED_AT_ONCE):
            yield batch["doc_id"], *self.encode(batch["text"], end_id)

    def pieces(self, pre_token: bytes) -> list[int]:
        """Return the token IDs of a single pre-token."""
        if pre_token in self._special:
            return [self._special[pre_token]]
        model = self._shared.value["tokenizer"].model
        return [
            token.id
            for token in model.tokenize(
                pre_token.decode("latin-1").translate(BYTE_SPELLING)
            )
        ]

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pre-tokens of all texts as bytes, and the per-text offsets. Special tokens are never split."""
        data, offsets = flatten_bytes(texts)
        special_spans = self._special_spans(data, offsets)
        hard_boundaries = np.zeros(len(data) + 1, bool)
        hard_boundaries[offsets] = hard_boundaries[special_spans.ravel()] = True
        is_boundary = _pre_token_boundaries(data, self._kinds(data), hard_boundaries)
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False
        pre_token_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(pre_token_offsets), pa.py_buffer(data)]
        pre_tokens = pa.Array.from_buffers(
            pa.large_binary(), len(pre_token_offsets) - 1, buffers
        )
        return pre_tokens.dictionary_encode(), np.searchsorted(
            pre_token_offsets, offsets
        )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._special, key=len, reverse=True)))
        )
        text_spans = pairwise(offsets.tolist()) if self._special else ()
        return np.array(
            [
                match.span()
                for span in text_spans
                for match in pattern.finditer(data.data, *span)
            ],
            np.int64,
        )

    def _remembered_ids(self, pre_tokens: list[bytes]) -> list[bytes]:
        cache = self._shared.value["ids"]
        if len(cache) > MAX_REMEMBERED:
            # Frequent pre-tokens are cached early, so evict the newest entries.
            for pre_token in list(islice(cache, MAX_REMEMBERED * 3 // 4, None)):
                del cache[pre_token]
        encoded = list(map(cache.get, pre_tokens))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            pre_token = pre_tokens[index]
            encoded[index] = array("I", self.pieces(pre_token)).tobytes()
            if len(pre_token) <= MAX_REMEMBERED_BYTES:
                cache[pre_token] = encoded[index]
        return encoded

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        class_table = self._kind_table(np.append(np.arange(0x80), code_points))
        kinds = np.frombuffer(
            bytearray(data).translate(class_table[:256].tobytes()), np.uint8
        )
        kinds[non_ascii] = np.repeat(
            class_table[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return kinds

    def _kind_table(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class lookup table, populated for `code_points`.

        Classes are determined by probing the library's pre-tokenizer, so they match its Unicode version.
        """
        table = self._shared.value["kinds"]
        split = self._shared.value["tokenizer"].pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(
            code_points[table[code_points] == UNKNOWN]
        ).tolist():
            probes = {LETTER: "a", NUMBER: "1", OTHER: "!"}
            table[code_point] = next(
                (
                    kind
                    for kind in probes
                    if len(split(probes[kind] + chr(code_point))) == 1
                ),
                SPACE,
            )
        return table


def _pre_token_boundaries(
    data: np.ndarray, kinds: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the byte offsets where pre-tokens start. No pre-token crosses any of the `hard_boundaries`."""
    is_boundary = hard_boundaries.copy()
    is_boundary[1:-1] |= kinds[1:] != kinds[:-1]

    # Split off the last character of a whitespace run. If it is a space, it becomes part of the next pre-token.
    run_ends = np.flatnonzero(is_boundary[1:] & ~hard_boundaries[1:] & (kinds == SPACE))
    is_space = data[run_ends] == 0x20
    is_boundary[run_ends[is_space] + 1] = False
    is_boundary[run_ends[is_space]] = True
    last_char_offsets = run_ends[~is_space]
    for _ in range(3):
        last_char_offsets -= data[last_char_offsets] & 0xC0 == 0x80
    is_boundary[last_char_offsets] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary


def token_ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split `ids` at `offsets` into binary values of little-endian uint32, the format that data loaders map."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * 4),
        pa.py_buffer(np.ascontiguousarray(ids, "<u4")),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
