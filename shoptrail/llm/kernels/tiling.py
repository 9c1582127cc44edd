"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shoptrail.llm.kernels.words import window_hashes


class Tile(NamedTuple):
    """A match of `length` tokens, with its start offsets in the item and the document."""

    item_start: int
    doc_start: int
    length: int


def find_greedy_tiles(item: np.ndarray, doc: np.ndarray, min_match: int) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to length `min_match`.

    Ties are broken by earliest position in the item, then in the document. Match pairs are never
    materialized, so memory stays linear even if both texts repeat a single token.
    """
    query = _TokenSequence(item)
    other = _TokenSequence(doc)
    tiles, max_len = [], len(item)
    while max_len >= min_match and (
        longest := _find_longest_matches(query, other, min_match, max_len)
    ):
        tiles += _mark_tiles(query, other, longest)
        max_len = min(longest.width - 1, len(item) - int(query.marked.sum()))
    return tiles


class _TokenSequence:
    """A token sequence with a mask of the tokens already covered by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.marked = np.zeros(len(tokens), bool)

    def free_windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of each window with no marked tokens."""
        hashes = window_hashes(self.tokens, width)
        n_marked = np.append(0, np.cumsum(self.marked))
        starts = np.flatnonzero(n_marked[width:] == n_marked[: len(hashes)])
        return starts, hashes[starts]

    def free_content(self, start: int, width: int) -> bytes | None:
        """Return a window's tokens as bytes, or None if it overlaps a tile.

        Existing tiles are at least as long as the window, so checking its endpoints is enough.
        """
        if self.marked[start] or self.marked[start + width - 1]:
            return None
        return self.tokens[start : start + width].tobytes()


class _Matches(NamedTuple):
    """Unmarked item windows, each with the slice of document offsets (`places`) sharing its hash."""

    width: int
    starts: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray
    places: np.ndarray


def _find_matches(
    query: _TokenSequence, other: _TokenSequence, width: int
) -> _Matches | None:
    (starts, hashes), (doc_starts, doc_hashes) = query.free_windows(
        width
    ), other.free_windows(width)
    order = doc_hashes.argsort(kind="stable")
    lo, hi = (
        doc_hashes.searchsorted(hashes, side, order) for side in ("left", "right")
    )
    if not (has_match := lo < hi).any():
        return None
    return _Matches(
        width, starts[has_match], lo[has_match], hi[has_match], doc_starts[order]
    )


def _find_longest_matches(
    query: _TokenSequence, other: _TokenSequence, min_len: int, max_len: int
) -> _Matches | None:
    """Binary search for the longest matches with a length between `min_len` and `max_len`."""
    if not (best := _find_matches(query, other, min_len)):
        return None
    # The longest run of consecutive short matches gives an upper bound, which is usually tight.
    longest_run = int(np.bincount(best.starts - np.arange(len(best.starts))).max())
    width = max_len = min(max_len, min_len + longest_run - 1)
    while best.width < max_len:
        best, max_len = (
            (found, max_len)
            if (found := _find_matches(query, other, width))
            else (best, width - 1)
        )
        width = (best.width + max_len + 1) // 2
    return best


def _mark_tiles(
    query: _TokenSequence, other: _TokenSequence, matches: _Matches
) -> Iterator[Tile]:
    """Pair each unmarked `query` window with its first unmarked match in `other`, marking both."""
    (width, starts, lower_bounds, upper_bounds, doc_starts), candidates = matches, {}
    for i, lo, hi in zip(starts.data, lower_bounds.data, upper_bounds.data):
        if (content := query.free_content(i, width)) is None:
            continue
        for j in candidates.setdefault(content, iter(doc_starts[lo:hi].data)):
            if other.free_content(j, width) == content:
                query.marked[i : i + width] = other.marked[j : j + width] = True
                yield Tile(i, j, width)
                break
