"""Batch word tokenization, and helpers for the resulting variable-length runs (ragged arrays)."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multiplier must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
# UTF-8 prefixes of the General Punctuation and the CJK Symbols and Punctuation blocks.
_WIDE_PUNCTUATION = (0xE280, 0xE281, 0xE380)
_LATIN_1_SIGNS = 0xC2


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words in text order: `codes` index `distinct`; `counts` is per text."""

    distinct: pa.StringArray
    codes: np.ndarray
    counts: np.ndarray

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, which has one entry per distinct word, over each text's words."""
        return run_sums(word_values.take(self.codes, axis=0), self.counts)


def split_word_lists(texts: pa.StringArray) -> pa.ListArray:
    """Split each text on ASCII whitespace, returning null for texts with no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))


def split_words(texts: pa.StringArray) -> EncodedWords:
    """Split texts into dictionary-encoded words, so expensive work runs once per distinct word."""
    lists = split_word_lists(texts)
    encoded = lists.flatten().dictionary_encode()
    counts = lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), counts)


def split_normalized_words(texts: pa.StringArray, digits: bool) -> EncodedWords:
    """Lowercase texts and split on whitespace, punctuation and, unless `digits` is set, digits."""
    content, offsets = utf8_bytes(pc.utf8_lower(texts))
    word_bytes = (string.ascii_lowercase + string.digits * digits).encode()
    table = bytes(
        byte if byte in word_bytes or byte > 127 else 32 for byte in range(256)
    )
    data = np.frombuffer(bytearray(content.translate(table)), np.uint8)
    latin1 = np.flatnonzero(data == _LATIN_1_SIGNS)
    wide = np.flatnonzero(data >= 0xE2)
    wide = wide[
        np.isin(data[wide].astype(int) << 8 | data[wide + 1], _WIDE_PUNCTUATION)
    ]
    data[np.concatenate([latin1, latin1 + 1, wide, wide + 1, wide + 2])] = 32
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return split_words(pa.StringArray.from_buffers(len(texts), *buffers))


def utf8_bytes(texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the text offsets, including the final end offset."""
    if not len(texts):
        return b"", np.zeros(1, np.int32)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def run_starts(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run in the flattened array."""
    return np.cumsum(sizes) - sizes


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the run index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the rows in each run. Empty runs sum to zero."""
    sums = np.zeros((len(sizes), *values.shape[1:]))
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(values, run_starts(sizes)[non_empty], dtype=float)
    return sums


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    return np.repeat(starts - run_starts(sizes), sizes) + np.arange(sizes.sum())


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per run."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def as_runs(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list sizes of a numeric list array."""
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the Karp-Rabin rolling hash, modulo 2**64, of each window of `width` int64 values."""
    n_windows = len(values) - width + 1
    if n_windows <= 0:
        return np.zeros(0, np.int64)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    powers = np.full(len(values), _HASH_BASE, np.uint64).cumprod()
    np.cumsum(values.view(np.uint64) * powers, out=prefix_sums[1:])
    inverse_powers = np.full(n_windows, pow(_HASH_BASE, -1, 2**64), np.uint64).cumprod()
    return ((prefix_sums[width:] - prefix_sums[:n_windows]) * inverse_powers).view(
        np.int64
    )
