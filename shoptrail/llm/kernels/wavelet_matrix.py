"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015): a sequence stored as searchable bit planes.

Each plane stores one bit of every symbol, stably sorted by the planes above it with zeros first.
Symbols are the frequency ranks of the ids, so the upper planes are mostly zero and compress well,
and a sequence with few distinct ids needs few planes.
"""

from functools import cached_property

import numpy as np


class BitPlane:
    """A packed bit vector with constant-time rank and logarithmic-time select."""

    def __init__(self, words: np.ndarray, size: int):
        self._words, self._size = words, size
        self._ones_before = np.append(
            0, np.cumsum(np.bitwise_count(words), dtype=np.int64)
        )
        self.zeros = size - int(self._ones_before[-1])

    def unpack(self) -> np.ndarray:
        """Return all bits as a boolean array."""
        bits = np.unpackbits(
            self._words.view(np.uint8), count=self._size, bitorder="little"
        )
        return bits.view(bool)

    def get(self, indices: np.ndarray) -> np.ndarray:
        """Return the bits at the given indices."""
        return self._words.view("<i8")[indices >> 6] >> (indices & 63) & 1

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the set bits before each index."""
        mask = (np.uint64(1) << (indices & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[indices >> 6] + np.bitwise_count(
            self._words[indices >> 6] & mask
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the index of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        prefix = self._ones_before
        if not bit:
            prefix = 64 * np.arange(len(prefix)) - prefix
        word = np.searchsorted(prefix, ranks, "right") - 1
        bits = np.unpackbits(
            self._words[word].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
        counts = np.cumsum(bits == bit, axis=1, dtype=np.uint8)
        return 64 * word + (
            counts <= (ranks - prefix[word]).astype(np.uint8)[:, None]
        ).sum(axis=1)

    def follow(self, indices: np.ndarray, bits: np.ndarray | int) -> np.ndarray:
        """Map indices with the given bit values to their indices in the next plane."""
        ones = self.rank(indices)
        return np.where(bits, self.zeros + ones, indices - ones)


class WaveletMatrix:
    """A sequence of `size` ids that supports access, rank and occurrence queries.

    `alphabet` maps symbols to ids, and `content` stores the planes, most significant first. Each
    plane is size // 64 + 1 little-endian 64-bit words, filled from the least significant bit.
    """

    def __init__(self, size: int, alphabet: np.ndarray, content: bytes):
        self.size = size
        self.alphabet = alphabet
        self.content = content

    @classmethod
    def build(cls, ids: np.ndarray) -> "WaveletMatrix":
        """Build a wavelet matrix from a sequence of non-negative ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_symbol = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_symbol[alphabet] = np.arange(len(alphabet))
        symbols, planes = id_to_symbol[ids], []
        for level in reversed(range(max(len(alphabet) - 1, 1).bit_length())):
            is_set = symbols & (1 << level) != 0
            packed = np.packbits(is_set, bitorder="little").tobytes()
            planes.append(packed.ljust(8 * (len(ids) // 64 + 1), b"\0"))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )
        return cls(len(ids), alphabet.astype(np.int32), b"".join(planes))

    @cached_property
    def _planes(self) -> list[BitPlane]:
        words = np.frombuffer(self.content, "<u8").reshape(-1, self.size // 64 + 1)
        return [BitPlane(plane, self.size) for plane in words]

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting the sorts from the lowest plane up."""
        symbols = np.zeros(self.size, np.min_scalar_type(len(self.alphabet)))
        for level, plane in enumerate(reversed(self._planes)):
            is_set = plane.unpack()
            restored = np.empty_like(symbols)
            restored[np.flatnonzero(~is_set)] = symbols[: plane.zeros]
            restored[np.flatnonzero(is_set)] = symbols[plane.zeros :] | 1 << level
            symbols = restored
        return self.alphabet[symbols]

    def access(self, indices: np.ndarray) -> np.ndarray:
        """Return the ids at the given indices."""
        symbols = np.zeros(len(indices), np.int64)
        for plane in self._planes:
            bits = plane.get(indices)
            symbols = symbols << 1 | bits
            indices = plane.follow(indices, bits)
        return self.alphabet[symbols]

    def rank(self, token_id: int, end: int) -> int:
        """Count the occurrences of `token_id` before index `end`."""
        if token_id not in self.alphabet:
            return 0
        start, stop = self._descend(token_id, end)
        return int(stop - start)

    def occurrences(self, token_id: int) -> np.ndarray:
        """Return the indices of `token_id` in ascending order."""
        if token_id not in self.alphabet:
            return np.zeros(0, np.int64)
        indices = np.arange(*self._descend(token_id, self.size))
        for plane, bit in reversed(self._path(token_id)):
            indices = plane.select(bit, indices - bit * plane.zeros)
        return indices

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        symbol = int(np.argmax(self.alphabet == token_id))
        msb = len(self._planes) - 1
        return [
            (plane, symbol >> (msb - depth) & 1)
            for depth, plane in enumerate(self._planes)
        ]

    def _descend(self, token_id: int, end: int) -> np.ndarray:
        """Return the leaf-level index range of the occurrences of `token_id` before `end`."""
        bounds = np.array([0, end])
        for plane, bit in self._path(token_id):
            bounds = plane.follow(bounds, bit)
        return bounds
