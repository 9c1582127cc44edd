"""Exchange clustering for class bigram models (Kneser and Ney, 1993)."""

import numpy as np


def count_class_bigrams(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Aggregate unit bigram counts into class bigram counts."""
    membership = np.eye(n_classes)[classes]
    return membership.T @ bigrams @ membership


def exchange_classes(
    bigrams: np.ndarray, n_classes: int, tolerance: float = 1e-4
) -> np.ndarray:
    """Assign a class to each unit of a square bigram count matrix. Class 0 is reserved for unit 0.

    Each unit in turn moves to the class that maximizes the likelihood, until a sweep gains at most
    `tolerance` nats per token. Each unit's row sum in `bigrams` must equal its column sum.
    """
    unit_counts = bigrams.sum(axis=1)
    movable_units = 1 + np.argsort(-unit_counts[1:], kind="stable")
    classes = np.zeros(len(bigrams), np.int32)
    classes[movable_units] = 1 + np.arange(len(movable_units)) % (n_classes - 1)
    class_bigrams = count_class_bigrams(bigrams, classes, n_classes)
    observed_units = movable_units[unit_counts[movable_units] > 0]
    while True:
        gain = sum(
            _reassign_unit(unit, bigrams, classes, class_bigrams)
            for unit in observed_units
        )
        if gain <= tolerance * unit_counts.sum():
            return classes


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Return the part of a text's log likelihood, in nats, that depends on class bigram counts."""
    return _x_log_x(class_bigrams).sum() - 2 * _x_log_x(class_bigrams.sum(axis=1)).sum()


def find_best_classes(contexts: np.ndarray, class_bigrams: np.ndarray) -> np.ndarray:
    """Return the nonzero class with the highest likelihood gain for each unit in a batch.

    Each row of `contexts` counts the classes preceding a unit, then those following it. The gain is
    a first-order approximation, suitable for units that are a small fraction of any class.
    """
    smoothed = class_bigrams + 0.5
    affinity = np.log(
        smoothed / smoothed.sum(axis=0) / smoothed.sum(axis=1, keepdims=True)
    )
    return 1 + (contexts @ np.vstack([affinity, affinity.T]))[:, 1:].argmax(axis=1)


def _reassign_unit(
    unit: int, bigrams: np.ndarray, classes: np.ndarray, class_bigrams: np.ndarray
) -> float:
    """Move `unit` to its best class and return the gain. Mutates `classes` and `class_bigrams`."""
    old_class = classes[unit]
    self_loops = bigrams[unit, unit]
    outgoing = np.bincount(classes, bigrams[unit], len(class_bigrams))
    incoming = np.bincount(classes, bigrams[:, unit], len(class_bigrams))
    outgoing[old_class] -= self_loops
    incoming[old_class] -= self_loops

    def update_counts(class_id: int, sign: int) -> None:
        class_bigrams[class_id] += sign * outgoing
        class_bigrams[:, class_id] += sign * incoming
        class_bigrams[class_id, class_id] += sign * self_loops

    update_counts(old_class, -1)
    diagonal = class_bigrams.diagonal()
    deltas = _x_log_x(class_bigrams + outgoing) + _x_log_x(class_bigrams.T + incoming)
    deltas -= (baseline := _x_log_x(class_bigrams)) + baseline.T
    np.fill_diagonal(
        deltas,
        _x_log_x(diagonal + outgoing + incoming + self_loops) - _x_log_x(diagonal),
    )
    class_counts = class_bigrams.sum(axis=1) + incoming
    gains = deltas.sum(axis=1) - 2 * (
        _x_log_x(class_counts + outgoing.sum() + self_loops) - _x_log_x(class_counts)
    )
    classes[unit] = new_class = 1 + np.argmax(gains[1:])
    update_counts(new_class, 1)
    return gains[new_class] - gains[old_class]


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))
