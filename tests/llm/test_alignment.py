"""Test line alignment on pages that span multiple blocks of the LCS table."""

import random

import pytest

from shoptrail.llm.kernels import alignment
from shoptrail.llm.kernels.alignment import find_lcs_indices


@pytest.mark.parametrize("columns", [1, 3, 8])
def test_alignment_is_independent_of_block_width(monkeypatch, columns):
    rng = random.Random(columns)
    pairs = [
        [rng.choices(range(5), k=rng.randrange(40)) for _ in range(2)]
        for _ in range(100)
    ]
    expected = [find_lcs_indices(*pair) for pair in pairs]
    monkeypatch.setattr(alignment, "_BLOCK_COLUMNS", columns)
    assert [find_lcs_indices(*pair) for pair in pairs] == expected


def test_finds_full_lcs_of_long_low_cardinality_sequences():
    left, right = [1, 2] * 6_000, [2, 1, 1] * 4_000
    indices = find_lcs_indices(left, right)
    right_iter = iter(right)
    assert len(indices) == 9_999
    assert indices == sorted(set(indices))
    assert all(left[index] in right_iter for index in indices)
