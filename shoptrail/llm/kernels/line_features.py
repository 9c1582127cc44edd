"""Extract language-independent structural features for each line of a text."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.kernels.words import (
    EncodedWords,
    run_ids,
    run_sums,
    split_words,
    utf8_bytes,
    window_hashes,
)

# Each class yields one frequency feature per line. A byte belongs to the first matching class.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    string.punctuation,
)
_CLASS_OF_BYTE = bytes(
    next((k for k, members in enumerate(_BYTE_CLASSES, 1) if chr(byte) in members), 0)
    for byte in range(256)
)
N_FEATURES = 16


class LineFeatures(NamedTuple):
    """The `features` and `lengths` of non-blank lines, with line `counts` per text."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def describe_lines(texts: pa.StringArray) -> LineFeatures:
    """Split texts on line feeds and compute features for every non-blank line."""
    line_lists = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_trim_whitespace(line_lists.flatten())
    non_blank = pc.not_equal(trimmed, "")
    lines = trimmed.filter(non_blank)
    text_ids = (
        pc.list_parent_indices(line_lists).filter(non_blank).to_numpy().astype(np.int64)
    )
    words = split_words(lines)
    features = np.column_stack(
        [
            np.log1p(words.counts) / 5,
            np.asarray(pc.utf8_is_upper(pc.utf8_slice_codeunits(lines, 0, 1))),
            _is_duplicate(
                text_ids << 32 | lines.dictionary_encode().indices.to_numpy()
            ),
            *_extract_character_features(lines),
            *_extract_word_features(words, text_ids),
        ]
    )
    counts = np.bincount(text_ids, minlength=len(texts))
    return LineFeatures(
        features.astype(np.float32), pc.utf8_length(lines).to_numpy(), counts
    )


def _extract_character_features(lines: pa.StringArray) -> list[np.ndarray]:
    """Return each line's end-of-sentence flag and the square roots of its byte class ratios."""
    content, offsets = utf8_bytes(lines)
    sizes = np.diff(offsets)
    n_classes = len(_BYTE_CLASSES) + 1
    bins = np.repeat(np.arange(len(sizes)) * n_classes, sizes)
    bins += np.frombuffer(content.translate(_CLASS_OF_BYTE), np.uint8)
    counts = np.bincount(bins, minlength=len(sizes) * n_classes).reshape(-1, n_classes)
    last_bytes = np.frombuffer(content, np.uint8)[offsets[1:] - 1]
    return [np.isin(last_bytes, list(b'.!?"')), *np.sqrt(counts[:, 1:].T / sizes)]


def _extract_word_features(
    words: EncodedWords, text_ids: np.ndarray
) -> list[np.ndarray]:
    """Return per-line means of the word length, punctuation and repetition features."""
    lengths = pc.utf8_length(words.distinct).to_numpy()
    is_punct = pc.equal(pc.ascii_ltrim(words.distinct, string.punctuation), "")
    features = [
        np.minimum(lengths, 30) / 10,
        lengths <= 3,
        lengths <= 5,
        np.asarray(is_punct),
    ]

    line_ids = run_ids(words.counts)
    codes = words.codes.astype(np.int64)
    line_word_keys = line_ids << 32 | codes
    text_word_keys = np.append([-1, -1], text_ids[line_ids] << 32 | codes)
    repeats = [
        np.diff(line_word_keys, prepend=-1) == 0,
        _is_duplicate(line_word_keys),
        _is_duplicate(window_hashes(text_word_keys, 3)),
    ]
    sums = [
        *map(words.total, features),
        *(run_sums(flags, words.counts) for flags in repeats),
    ]
    return [column / words.counts for column in sums]


def _is_duplicate(keys: np.ndarray) -> np.ndarray:
    # Codes are assigned in order of first occurrence, so only a new key raises the running maximum.
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
