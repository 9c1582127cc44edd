"""Sum over all segmentations of words into vocabulary pieces with the forward algorithm.

Each word is represented as a space followed by its UTF-8 bytes. A long word, such as a sentence in
a script without spaces, is split into runs at positions that no piece spans, so its probability is
the product of the run probabilities. Runs of up to `MAX_RUN` bytes are processed in vectorized
batches. Longer runs would underflow or overflow, so they are processed one at a time in log space.
No segmentation is pruned.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.kernels.words import concat_ranges, utf8_bytes

MAX_RUN = 40
_RUNS_PER_BATCH = 2**15
# Per-byte scale factor that centres path probabilities in the floating-point range.
_BYTE_SCALE = 1e6


class PieceTrie:
    """A byte trie of pieces. Each node's children are stored as a 256-bit set, indexed by rank."""

    def __init__(self, pieces: Sequence[bytes]):
        if len({piece for piece in pieces if len(piece) == 1}) < 256:
            raise ValueError("the vocabulary must hold every single byte")
        self.lengths = np.array([len(piece) for piece in pieces])
        prefixes = {piece[:n] for piece in pieces for n in range(len(piece) + 1)}
        ordered = sorted(sorted(prefixes), key=len)
        node_ids = {prefix: node for node, prefix in enumerate(ordered)}
        edges = np.array(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in ordered[1:]]
        )
        self._children = np.zeros(4 * len(ordered), np.uint64)
        np.bitwise_or.at(
            self._children, edges >> 6, np.uint64(1) << (edges & 63).astype(np.uint64)
        )
        counts = np.bitwise_count(self._children)
        self._nodes_before = (np.cumsum(counts) - counts).astype(np.int64)
        self.piece_at = np.full(len(ordered), -1)
        self.piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def descend(
        self, nodes: np.ndarray, data: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the `nodes` with a child for their byte, and those children."""
        slots = 4 * nodes + (data >> 6)
        rank_bits = self._children.take(slots) << (63 - (data & 63))
        hits = np.flatnonzero(rank_bits.view(np.int64) < 0)
        return hits, self._nodes_before.take(slots[hits]) + np.bitwise_count(
            rank_bits[hits]
        )

    def matches(
        self, data: np.ndarray, positions: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Find the pieces that start at `positions` and fit within `max_lengths`.

        Yields (indices into `positions`, piece IDs) for each piece length, shortest first.
        """
        active = np.arange(len(positions))
        nodes = np.zeros(len(positions), np.int64)
        length = 0
        while len(active):
            hits, nodes = self.descend(
                nodes, data.take(positions.take(active) + length)
            )
            active = active[hits]
            length = length + 1
            pieces = self.piece_at.take(nodes)
            yield active[pieces >= 0], pieces[pieces >= 0]
            can_extend = max_lengths.take(active) > length
            active = active[can_extend]
            nodes = nodes[can_extend]


def log_likelihoods(
    words: pa.StringArray, trie: PieceTrie, chances: np.ndarray
) -> np.ndarray:
    """Return each word's natural log probability under each piece distribution (`chances` column)."""
    scores = np.zeros((len(words), chances.shape[1]))
    weights = _scale_probabilities(chances, trie)
    word_runs = _WordRuns(words, trie)
    for word_ids, lattice in word_runs.lattices(
        max(_RUNS_PER_BATCH // chances.shape[1], 1)
    ):
        sums = lattice.at_ends(lattice.forward(weights))
        np.add.at(
            scores,
            word_ids,
            np.log(sums) - np.log(_BYTE_SCALE) * lattice.sizes[:, None],
        )
    for word_id, long_run in word_runs.chains():
        scores[word_id] += long_run.log_likelihoods(chances)
    return scores


def expected_uses(
    words: pa.StringArray, counts: np.ndarray, trie: PieceTrie, chances: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count over all segmentations, weighted by word `counts`."""
    piece_counts = np.zeros(len(chances))
    weights = _scale_probabilities(chances[:, None], trie)[:, 0]
    word_runs = _WordRuns(words, trie)
    for word_ids, lattice in word_runs.lattices(_RUNS_PER_BATCH):
        alpha = lattice.forward(weights)
        beta = np.zeros_like(alpha)
        beta[lattice.sizes, np.arange(len(word_ids))] = counts[
            word_ids
        ] / lattice.at_ends(alpha)
        for start, end, runs, pieces in reversed(lattice.arcs):
            arc_beta = weights[pieces] * beta[end, runs]
            beta[start, runs] += arc_beta
            np.add.at(piece_counts, pieces, alpha[start, runs] * arc_beta)
    for word_id, long_run in word_runs.chains():
        piece_counts[long_run.pieces] += counts[word_id] * long_run.expected_uses(
            chances
        )
    return piece_counts


def _scale_probabilities(chances: np.ndarray, trie: PieceTrie) -> np.ndarray:
    return chances * (_BYTE_SCALE ** np.minimum(trie.lengths, MAX_RUN))[:, None]


class _Lattice:
    """Segmentation lattice for runs sorted longest first, with `arcs` grouped by start and end."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, trie: PieceTrie
    ):
        self.sizes, self.arcs = sizes, []
        n_longer_than = np.searchsorted(-sizes, -np.arange(sizes[0] + 1))
        for start in range(sizes[0]):
            runs, end = np.arange(n_longer_than[start]), start
            nodes = np.zeros_like(runs)
            while len(runs):
                hits, nodes = trie.descend(nodes, data.take(starts.take(runs) + end))
                runs = runs[hits]
                end = end + 1
                pieces = trie.piece_at.take(nodes)
                if len(terminal_idx := np.flatnonzero(pieces >= 0)):
                    self.arcs.append(
                        (start, end, runs[terminal_idx], pieces[terminal_idx])
                    )
                n_active = np.searchsorted(runs, n_longer_than[end])
                runs, nodes = runs[:n_active], nodes[:n_active]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of all segmentations of each prefix, by position and run."""
        sums = np.zeros((self.sizes[0] + 1, len(self.sizes), *weights.shape[1:]))
        sums[0] = 1
        for start, end, runs, pieces in self.arcs:
            paths = sums[start].take(runs, axis=0) * weights.take(pieces, axis=0)
            sums[end, runs] = sums[end].take(runs, axis=0) + paths
        return sums

    def at_ends(self, sums: np.ndarray) -> np.ndarray:
        return sums[self.sizes, np.arange(len(self.sizes))]


class _LongRunLattice:
    """Segmentation lattice for one long run. Each arc's code indexes the distinct `pieces`."""

    def __init__(self, data: np.ndarray, trie: PieceTrie):
        self._size = len(data)
        positions = np.arange(len(data))
        self._starts, piece_ids = map(
            np.concatenate, zip(*trie.matches(data, positions, positions[::-1] + 1))
        )
        self._ends = self._starts + trie.lengths[piece_ids]
        self.pieces, self._codes = np.unique(piece_ids, return_inverse=True)

    def log_likelihoods(self, chances: np.ndarray) -> np.ndarray:
        """Return the run's log probability under each column of `chances`."""
        buffer_size = (self._ends - self._starts).max() + 1
        return self._log_sums(self._starts, self._ends, chances, buffer_size)[
            self._size % buffer_size
        ]

    def expected_uses(self, chances: np.ndarray) -> np.ndarray:
        """Return the expected count of each of `pieces` over the run's segmentations."""
        starts = self._starts
        ends = self._ends
        size = self._size
        log_alpha = self._log_sums(starts, ends, chances, size + 1)
        log_beta = self._log_sums(size - ends, size - starts, chances, size + 1)[::-1]
        outside_weights = np.exp(log_alpha[starts] + log_beta[ends] - log_alpha[size])
        return chances[self.pieces] * np.bincount(self._codes, outside_weights)

    def _log_sums(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        chances: np.ndarray,
        buffer_size: int,
    ) -> np.ndarray:
        """Return log forward sums in a ring buffer indexed by position modulo `buffer_size`."""
        order = np.argsort(ends, kind="stable")
        log_probs = np.log(chances[self.pieces])
        start_slots = starts[order] % buffer_size
        codes = self._codes[order]
        sums = np.zeros((buffer_size, *chances.shape[1:]))
        for position, (lo, hi) in enumerate(
            pairwise(np.cumsum(np.bincount(ends)).data), 1
        ):
            paths = sums.take(start_slots[lo:hi], axis=0) + log_probs.take(
                codes[lo:hi], axis=0
            )
            sums[position % buffer_size] = np.logaddexp.reduce(paths)
        return sums


class _WordRuns:
    """Words split into runs at boundaries that no piece spans. Only long words are split."""

    def __init__(self, words: pa.StringArray, trie: PieceTrie):
        content, offsets = utf8_bytes(pc.binary_join_element_wise("", words, " "))
        self._data = np.frombuffer(content, np.uint8)
        self._trie = trie
        boundaries = np.sort(np.append(offsets, self._inner_borders(offsets)))
        self._starts = boundaries[:-1]
        self._sizes = np.diff(boundaries)
        self._owners = np.searchsorted(offsets, self._starts, "right") - 1

    def lattices(self, batch_size: int) -> Iterator[tuple[np.ndarray, _Lattice]]:
        """Yield (word indices, lattice) for each batch of at most `batch_size` short runs."""
        order = np.argsort(-self._sizes, kind="stable")[(self._sizes > MAX_RUN).sum() :]
        for start in range(0, len(order), batch_size):
            runs = order[start : start + batch_size]
            lattice = _Lattice(
                self._data, self._starts[runs], self._sizes[runs], self._trie
            )
            yield self._owners[runs], lattice

    def chains(self) -> Iterator[tuple[int, _LongRunLattice]]:
        """Yield (word index, lattice) for each long run."""
        for run in np.flatnonzero(self._sizes > MAX_RUN):
            data = self._data[self._starts[run] :][: self._sizes[run]]
            yield self._owners[run], _LongRunLattice(data, self._trie)

    def _inner_borders(self, offsets: np.ndarray) -> np.ndarray:
        long_words = np.flatnonzero(np.diff(offsets) > MAX_RUN)
        starts = offsets[long_words]
        ends = offsets[long_words + 1]
        positions = concat_ranges(starts, ends - starts)
        max_lengths = np.repeat(ends, ends - starts) - positions
        match_ends = positions + 1
        for idx, pieces in self._trie.matches(self._data, positions, max_lengths):
            match_ends[idx] = positions[idx] + self._trie.lengths[pieces]
        return match_ends[
            (np.maximum.accumulate(match_ends) == positions + 1) & (max_lengths > 1)
        ]
