"""Tests for greedy string tiling with repetitive texts and hash collisions."""

import numpy as np
import pytest

from shoptrail.llm.kernels import tiling
from shoptrail.llm.kernels.tiling import find_greedy_tiles
from shoptrail.llm.kernels.words import window_hashes


def test_single_repeated_token_yields_one_tile():
    assert find_greedy_tiles(np.ones(200, np.int64), np.ones(500_000, np.int64), 4) == [
        (0, 0, 200)
    ]


def test_repeated_phrase_matches_next_unmatched_occurrence():
    item = np.tile([1, 1, 1, 1, 1, 2], 60)
    doc = np.tile([1, 1, 1, 1, 1, 1, 3], 70_000)
    assert find_greedy_tiles(item, doc, 4) == [(6 * i, 7 * i, 5) for i in range(60)]


@pytest.mark.parametrize("seed", range(20))
def test_hash_collisions_do_not_change_tiles(monkeypatch, seed):
    item, doc = np.random.default_rng(seed).integers(1, 4, (2, 60))
    expected = find_greedy_tiles(item, doc, 2)
    monkeypatch.setattr(tiling, "window_hashes", lambda *args: window_hashes(*args) % 5)
    assert find_greedy_tiles(item, doc, 2) == expected != []
