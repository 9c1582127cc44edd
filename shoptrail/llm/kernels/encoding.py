"""Encode batches of texts with a tokenizer from the `tokenizers` library."""

import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptrail.llm.kernels.words import (
    concat_ranges,
    run_starts,
    split_words,
    utf8_bytes,
)

# The concatenated token IDs of a batch of texts, and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]

_REMEMBERED_BYTES = 40 * 2**20
_TEXTS_PER_CALL = 128
_LETTER, _PUNCTUATION = 1, 2
_KIND_OF_BYTE = bytes(
    _LETTER * (chr(byte) in string.ascii_letters)
    + _PUNCTUATION * (chr(byte) in string.punctuation)
    for byte in range(256)
)
# Covers every kind of word, every kind of ASCII whitespace, and every punctuation mark after a word.
_PROBE_TEXT = " One two,\tIT'S  3 45\n\n(é) ́x -- .\r\nΣ\x0bend\x0c字 字 " + " ".join(
    f"a{mark}b é{mark}{mark}" for mark in string.punctuation
)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> "Encoder":
    """Return the fastest exact encoder for a tokenizer's JSON, cached per worker across tasks."""
    # Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    base_encoder = Encoder(tokenizer)
    probe = pa.array([_PROBE_TEXT])
    if getattr(tokenizer.model, "end_of_word_suffix", None):
        word_encoder = WordEncoder(tokenizer)
        if np.array_equal(word_encoder.encode(probe)[0], base_encoder.encode(probe)[0]):
            return word_encoder
    return base_encoder


class Encoder:
    """Passes whole texts to the tokenizer without adding special tokens."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.StringArray) -> Encoded:
        """Return the concatenated token IDs and the token count of each text."""
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        ids = []
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(
            map(len, ids), np.int64
        )


class WordEncoder(Encoder):
    """A caching encoder for tokenizers that mark word ends and discard case and whitespace.

    Such tokenizers produce the same IDs for a whole text as for its individual words, so each
    distinct word is encoded once. When the cache is full, the least recently used half is evicted.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        pieces = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self._ends_word = np.array(
            [p.endswith(tokenizer.model.end_of_word_suffix) for p in pieces]
        )
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._words = pa.array([], pa.string())
        self._batches = 0
        self._ids = self._sizes = self._last_used = np.zeros(0, np.int32)

    def encode(self, texts: pa.StringArray) -> Encoded:
        content, offsets = utf8_bytes(pc.ascii_lower(texts))
        # Added tokens are matched before lowercasing or splitting, so they need the full text.
        if any(token.encode().lower() in content for token in self._added):
            return super().encode(texts)
        words = split_words(_detach_punctuation(content, offsets))
        cache_idx = self._recall(words.distinct)
        starts = run_starts(self._sizes)[cache_idx]
        sizes = self._sizes[cache_idx]
        ids = self._ids.take(
            concat_ranges(starts.take(words.codes), sizes.take(words.codes))
        )
        return ids, words.total(sizes).astype(np.int64)

    def _recall(self, words: pa.StringArray) -> np.ndarray:
        """Return the cache indices of distinct `words`, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        input_idx = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx.drop_null().to_numpy()] = np.flatnonzero(
            input_idx.is_valid()
        )
        is_miss = cache_idx < 0
        is_alpha = np.asarray(pc.utf8_is_alpha(words))
        for mask, encode in (
            (is_miss & is_alpha, self._joined),
            (is_miss & ~is_alpha, super().encode),
        ):
            ids, sizes = encode(new_words := words.filter(mask))
            cache_idx[mask] = len(self._words) + np.arange(len(new_words))
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids, self._sizes = np.append(self._ids, ids), np.append(
                self._sizes, sizes
            )
        self._batches += 1
        self._last_used = np.pad(self._last_used, (0, is_miss.sum()))
        self._last_used[cache_idx] = self._batches
        return cache_idx

    def _joined(self, words: pa.StringArray) -> Encoded:
        """Encode alphabetic words in space-joined chunks for speed, then split at word ends."""
        offsets = np.append(
            np.arange(0, len(words), _TEXTS_PER_CALL), len(words)
        ).astype(np.int32)
        ids, _ = super().encode(
            pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")
        )
        sizes = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return (ids, sizes) if len(sizes) == len(words) else super().encode(words)

    def _forget(self) -> None:
        recent_idx = np.sort(
            np.argsort(-self._last_used, kind="stable")[: len(self._words) // 2]
        )
        self._ids = self._ids[
            concat_ranges(run_starts(self._sizes)[recent_idx], self._sizes[recent_idx])
        ]
        self._words, self._sizes = self._words.take(recent_idx), self._sizes[recent_idx]
        self._last_used = self._last_used[recent_idx]


def _detach_punctuation(content: bytes, offsets: np.ndarray) -> pa.StringArray:
    """Insert a space between a Latin-1 letter and punctuation to reduce the distinct word count."""
    data = np.frombuffer(content, np.uint8)
    kinds = np.frombuffer(content.translate(_KIND_OF_BYTE), np.uint8)
    punct_idx = 2 + np.flatnonzero(kinds[2:] == _PUNCTUATION)
    # All characters with lead byte 0xC3 are letters, except the multiplication and division signs.
    follows_accented = (data[punct_idx - 2] == 0xC3) & (
        data[punct_idx - 1] | 0x20 != 0xB7
    )
    insert_idx = punct_idx[follows_accented | (kinds[punct_idx - 1] == _LETTER)]
    new_offsets = (offsets + np.searchsorted(insert_idx, offsets)).astype(np.int32)
    new_data = np.insert(data, insert_idx, ord(" "))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(new_offsets), pa.py_buffer(new_data)
    )
