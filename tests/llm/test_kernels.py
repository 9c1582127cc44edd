"""Test the array kernels against brute-force reference implementations."""

import math
import random
from functools import cache
from itertools import combinations, pairwise, product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm.kernels import chain_crf, lattice, words
from shoptrail.llm.kernels.alignment import find_lcs_indices
from shoptrail.llm.kernels.bk_trees import (
    BKForest,
    build_bk_trees,
    compute_spanning_edges,
)
from shoptrail.llm.kernels.exchange import count_class_bigrams, exchange_classes
from shoptrail.llm.kernels.line_features import N_FEATURES, describe_lines
from shoptrail.llm.kernels.tiling import find_greedy_tiles
from shoptrail.llm.kernels.wavelet_matrix import WaveletMatrix
from tests.llm.corpora import junk, generate_text

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
symbol_lists = st.lists(st.integers(1, 3), max_size=25)


@hypothesis_settings
@given(st.lists(st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aé", max_size=8), max_size=5))
def test_splits_words_on_ascii_whitespace_only(texts):
    result = words.split_words(pa.array(["skipped", *texts])[1:])
    expected = [[word.decode() for word in text.encode().split()] for text in texts]
    assert (
        words.to_list_array(
            result.distinct.take(result.codes), result.counts
        ).to_pylist()
        == expected
    )


def test_normalization_lowercases_and_strips_punctuation():
    texts = pa.array(["«Ça» va—“WELL”, 2b\xa0台灯。", ""])
    assert words.split_normalized_words(texts, True).distinct.to_pylist() == [
        "ça",
        "va",
        "well",
        "2b",
        "台灯",
    ]
    assert words.split_normalized_words(texts, False).distinct[3].as_py() == "b"


def random_crf(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).normal(0, 0.4, 3 * (N_FEATURES + 1) + 1)


def test_crf_marginals_match_brute_force_enumeration():
    texts = [generate_text(1, 90) + "\n\n" + junk(3, 30), "", "one line", junk(1, 50)]
    model = chain_crf._model_from_params(random_crf(0))
    expected = []
    for text in texts:
        rows = [np.append(row, 1) for row in describe_lines(pa.array([text])).features]
        padded = np.array([np.zeros(N_FEATURES + 1), *rows, np.zeros(N_FEATURES + 1)])
        current_weights, prev_weights, next_weights = model.weights.T
        emissions = (
            padded[1:-1] @ current_weights
            + padded[:-2] @ prev_weights
            + padded[2:] @ next_weights
        )
        paths = np.array(list(product((0, 1), repeat=len(rows))))
        self_transitions = (np.diff(paths) == 0).sum(axis=1)
        path_weights = np.exp(paths @ emissions + model.stickiness * self_transitions)
        expected.extend(path_weights @ paths / path_weights.sum())
    assert model.marginals(describe_lines(pa.array(texts))) == pytest.approx(expected)


def test_crf_gradient_matches_finite_differences():
    chains = chain_crf._ChainBatch(
        describe_lines(
            pa.array([generate_text(1), junk(3), "one line", generate_text(2)])
        )
    )
    labels = np.array([1, 0, 0, 1])
    params = random_crf(1)

    def loss(theta):
        return chains.log_loss(chain_crf._model_from_params(theta), labels)

    numerical_grad = [
        (loss(params + h)[0] - loss(params - h)[0]) / 2e-6
        for h in 1e-6 * np.eye(len(params))
    ]
    assert loss(params)[1] == pytest.approx(numerical_grad, abs=1e-5)


@pytest.mark.parametrize("radius", [0, 1, 3, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = random.Random(radius)
    trees = [rng.sample(range(-600, 600), size) for size in (1, 150, 2, 40)]
    nodes = np.concatenate(trees)
    sizes = np.array([len(tree) for tree in trees])
    parents = build_bk_trees(nodes, sizes)
    actual = BKForest(nodes, parents, sizes).search(nodes, words.run_ids(sizes), radius)

    def hamming_distance(a, b):
        return ((a ^ b) % 2**64).bit_count()

    pairs = [pair for tree in trees for pair in product(tree, tree)]
    expected = [[a, b] for a, b in pairs if 0 < hamming_distance(a, b) <= radius]
    assert sorted(actual.tolist()) == sorted(expected)
    keys = [
        (parent, hamming_distance(node, trees[1][parent]))
        for node, parent in zip(trees[1], parents[1:])
    ]
    assert len(set(keys)) == len(keys)


def test_spanning_edges_preserve_connected_components():
    chain = random.Random(0).sample(range(100, 200), 100)
    edges = np.array([*combinations(range(-5, 30), 2), *pairwise(chain)])
    expected = [[n, -5] for n in range(-4, 30)] + [[n, 100] for n in range(101, 200)]
    assert compute_spanning_edges(edges).tolist() == expected


@hypothesis_settings
@given(symbol_lists, symbol_lists)
def test_alignment_is_longest_common_subsequence(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        if left[i] == right[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    indices = find_lcs_indices(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[index] in right_iter for index in indices)


def test_exchange_clustering_reaches_local_optimum():
    rng = np.random.default_rng(0)
    true_classes = [0, *(class_id for _ in range(300) for class_id in (1, 2, 3, 0))]
    tokens = [class_id and 4 * class_id - rng.integers(4) for class_id in true_classes]
    bigrams = np.diag(rng.integers(0, 3, 13)).astype(float)
    np.add.at(bigrams, (tokens[:-1], tokens[1:]), 1)

    def log_likelihood(classes):
        counts = count_class_bigrams(bigrams, classes, 4)
        class_totals = counts.sum(axis=1)
        cells = np.ndenumerate(counts)
        return sum(
            n * math.log(n / class_totals[a] / class_totals[b])
            for (a, b), n in cells
            if n
        )

    classes = exchange_classes(bigrams, 4, tolerance=1e-12)
    assert sorted(classes[1:].reshape(3, 4).tolist()) == [[k] * 4 for k in (1, 2, 3)]
    for unit, new_class in product(range(1, 13), range(1, 4)):
        assert log_likelihood(
            np.where(np.arange(13) == unit, new_class, classes)
        ) <= log_likelihood(classes)


PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"aba",
    b" bab",
    "bé".encode(),
]


def segmentations(data: bytes) -> list[list[int]]:
    if not data:
        return [[]]
    prefix_ids = [n for n, piece in enumerate(PIECES) if data.startswith(piece)]
    return [
        [n, *rest] for n in prefix_ids for rest in segmentations(data[len(PIECES[n]) :])
    ]


@hypothesis_settings
@given(st.lists(st.text("abé", min_size=1, max_size=7), max_size=4))
@pytest.mark.parametrize("max_run", [lattice.MAX_RUN, 3, 1])
def test_lattice_sums_over_all_segmentations(max_run, texts):
    probs = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)), 2).T
    expected_scores = np.zeros((len(texts), 2))
    expected_counts = np.zeros(len(PIECES))
    for n, text in enumerate(texts):
        paths = segmentations(f" {text}".encode())
        weights = np.array([probs[path].prod(axis=0) for path in paths])
        expected_scores[n] = np.log(weights.sum(axis=0))
        for path, posterior in zip(paths, weights[:, 0] / weights[:, 0].sum()):
            np.add.at(expected_counts, path, (n + 1) * posterior)
    trie = lattice.PieceTrie(PIECES)
    word_array = pa.array(texts, pa.string())
    word_counts = np.arange(len(texts)) + 1
    with mock.patch.object(lattice, "MAX_RUN", max_run):
        assert np.allclose(
            lattice.log_likelihoods(word_array, trie, probs), expected_scores
        )
        assert np.allclose(
            lattice.expected_uses(word_array, word_counts, trie, probs[:, 0]),
            expected_counts,
        )


@pytest.mark.parametrize("syllable", ["x", "xxz", "台灯", "z" + "x" * 60])
def test_lattice_covers_all_segmentations_of_long_word(syllable):
    word = syllable * 300
    pieces = [*PIECES[:256], b"xx", b"x" * 50, "台".encode(), "台灯".encode()]
    probs = np.random.default_rng(0).dirichlet(np.ones(len(pieces)), 2).T
    data = f" {word}".encode()
    log_alpha = [np.zeros(2)]
    for end in range(1, len(data) + 1):
        suffix_ids = [
            n
            for n in (data[end - 1], 256, 257, 258, 259)
            if data.endswith(pieces[n], 0, end)
        ]
        log_alpha.append(
            np.logaddexp.reduce(
                [log_alpha[-len(pieces[n])] + np.log(probs[n]) for n in suffix_ids]
            )
        )
    trie = lattice.PieceTrie(pieces)
    word_array = pa.array([word])
    assert lattice.log_likelihoods(word_array, trie, probs)[0] == pytest.approx(
        log_alpha[-1], rel=1e-9
    )
    piece_counts = lattice.expected_uses(word_array, np.array([3]), trie, probs[:, 0])
    assert piece_counts @ trie.lengths == pytest.approx(3 * len(data))


@pytest.mark.parametrize("chance", [1e-9, 0.9])
def test_long_word_likelihood_does_not_underflow_or_overflow(chance):
    probs = np.full((len(PIECES), 1), chance)
    scores = lattice.log_likelihoods(
        pa.array(["z" * 9_999]), lattice.PieceTrie(PIECES), probs
    )
    assert scores[0, 0] == pytest.approx(10_000 * math.log(chance))


@hypothesis_settings
@given(symbol_lists, symbol_lists, st.integers(1, 4))
def test_greedy_tiling_matches_brute_force(item, doc, min_match):
    left = [*item, "end"]
    right = [*doc, "stop"]
    expected = []

    def match_length(i, j):
        return 1 + match_length(i + 1, j + 1) if left[i] == right[j] else 0

    while True:
        i, j = max(
            product(range(len(left)), range(len(right))),
            key=lambda starts: match_length(*starts),
        )
        if (length := match_length(i, j)) < min_match:
            break
        expected.append((i, j, length))
        left[i : i + length], right[j : j + length] = ["end"] * length, [
            "stop"
        ] * length
    assert (
        find_greedy_tiles(np.array(item, np.int64), np.array(doc, np.int64), min_match)
        == expected
    )


@pytest.mark.parametrize(
    ("size", "distinct"),
    [(1, 1), (64, 2), (130, 5), (3_000, 256), (3_000, 257), (80_000, 70_000)],
)
def test_wavelet_matrix_queries_match_source_array(size, distinct):
    rng = np.random.default_rng(size)
    repeats = rng.zipf(2, size - distinct) % distinct
    ids = 3 * rng.permutation(np.append(np.arange(distinct), repeats))
    original = WaveletMatrix.build(ids)
    matrix = WaveletMatrix(size, original.alphabet, original.content)
    assert np.array_equal(matrix.decode(), ids)
    assert np.array_equal(matrix.access(np.arange(size)), ids)
    for token_id in [*ids[:8], ids.max(), 1]:
        assert np.array_equal(
            matrix.occurrences(token_id), np.flatnonzero(ids == token_id)
        )
        for end in (0, size // 2, size):
            assert matrix.rank(token_id, end) == (ids[:end] == token_id).sum()
