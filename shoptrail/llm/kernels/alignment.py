"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

import numpy as np

# Each block of the DP table holds one bitmask of this width per distinct value, so 8 MB at most.
_BLOCK_COLUMNS = 8_192


def find_lcs_indices(source: list[int], other: list[int]) -> list[int]:
    """Return the indices in `source` of a longest common subsequence with `other`."""
    common = set(source).intersection(other)
    indices = [i for i, value in enumerate(source) if value in common]
    left = [source[i] for i in indices]
    right = [value for value in other if value in common]
    if left == right:
        return indices
    return [indices[k] for k in _align(np.array(left), np.array(right), 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    min_len = min(len(left), len(right))
    if np.array_equal(left[:min_len], right[:min_len]):
        return list(range(offset, offset + min_len))
    if len(left) == 1:
        return [offset] if left[0] in right else []
    mid = len(left) // 2
    prefix_lcs = _compute_lcs_lengths(left[:mid], right)
    suffix_lcs = _compute_lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    split = np.argmax(prefix_lcs + suffix_lcs)
    prefix_indices = _align(left[:mid], right[:split], offset)
    return prefix_indices + _align(left[mid:], right[split:], offset + mid)


def _compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of `left` with each prefix of `right`."""
    rows = left.tolist()
    carries = [0] * len(left)
    increments = np.zeros(len(right) + 1, np.int64)
    for start in range(0, len(right), _BLOCK_COLUMNS):
        columns = right[start : start + _BLOCK_COLUMNS].tolist()
        increments[start + 1 :][: len(columns)] = _compute_lcs_increments(
            rows, columns, carries
        )
    return increments.cumsum()


def _compute_lcs_increments(
    rows: list[int], columns: list[int], carries: list[int]
) -> np.ndarray:
    """Return 1 for each column where the last row of the DP table increases, and 0 elsewhere.

    Uses bit-parallel LCS (Hyyro, 2004): each row is an integer with one bit per column, and an
    addition yields the next row. `carries` is updated in place for the next block.
    """
    masks: dict[int, int] = {}
    for j, value in enumerate(columns):
        masks[value] = masks.get(value, 0) | 1 << j
    row_bits = full_mask = (1 << len(columns)) - 1
    for i, value in enumerate(rows):
        if value in masks or carries[i]:
            matched = row_bits & masks.get(value, 0)
            total = row_bits + matched + carries[i]
            carries[i], row_bits = (
                total >> len(columns),
                (total | (row_bits - matched)) & full_mask,
            )
    packed = (row_bits ^ full_mask).to_bytes(len(columns) // 8 + 1, "little")
    return np.unpackbits(
        np.frombuffer(packed, np.uint8), count=len(columns), bitorder="little"
    )
