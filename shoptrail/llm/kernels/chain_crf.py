"""A linear-chain conditional random field (CRF) that labels lines as bad or good.

The score of a label sequence is the sum of the emissions of its good lines, plus `stickiness` for
each pair of adjacent lines with the same label. A line's emission is a weighted sum of its own
features and those of both neighbours. With two labels, each forward or backward message is a single
log-odds value. Message passing is vectorized across documents.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from shoptrail.llm.kernels.line_features import N_FEATURES, LineFeatures
from shoptrail.llm.kernels.words import run_starts, run_sums

_WEIGHT_SHAPE = (N_FEATURES + 1, 3)


@dataclass(frozen=True)
class LineCrf:
    """A CRF model of line quality.

    `weights` has one row per feature plus a bias row, and columns for the current, previous and
    next line. `stickiness` is the transition score for adjacent lines with the same label.
    """

    weights: np.ndarray
    stickiness: float

    def marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return each line's marginal probability of being good."""
        chains = _ChainBatch(lines)
        return chains.forward_backward(chains.emissions(self.weights), self.stickiness)[
            0
        ]


def compute_document_quality(lines: LineFeatures, marginals: np.ndarray) -> np.ndarray:
    """Return each document's mean marginal weighted by line length, or 0 if it has no lines."""
    doc_lengths = np.maximum(run_sums(lines.lengths, lines.counts), 1)
    return np.minimum(
        run_sums(marginals * lines.lengths, lines.counts) / doc_lengths, 1
    )


def fit_crf(lines: LineFeatures, labels: np.ndarray, l2_penalty: float) -> LineCrf:
    """Fit a CRF by minimizing the L2-regularized log loss of `compute_document_quality`.

    Only documents are labelled. Line labels stay latent, so that a good heading on a low-quality
    page does not become a negative training example.
    """
    chains = _ChainBatch(lines)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = chains.log_loss(_model_from_params(params), labels)
        return loss + l2_penalty * params @ params / 2, gradient + l2_penalty * params

    return _model_from_params(
        _minimize_lbfgs(objective, np.zeros(np.prod(_WEIGHT_SHAPE) + 1))
    )


def _model_from_params(params: np.ndarray) -> LineCrf:
    return LineCrf(params[:-1].reshape(_WEIGHT_SHAPE), float(params[-1]))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


class _ChainBatch:
    """The lines of a batch of documents, with their forward and backward message schedules."""

    def __init__(self, lines: LineFeatures):
        self._lines = lines
        self._design = np.column_stack([lines.features, np.ones(len(lines.features))])
        longest_first = np.argsort(-lines.counts)
        counts = lines.counts[longest_first]
        first_lines = run_starts(lines.counts)[longest_first]
        last_lines = first_lines + counts - 1
        n_active = np.searchsorted(-counts, -np.arange(1, counts.max(initial=0)))
        # Maps the sender's offset (-1 forward, 1 backward) to the receiving lines at each step.
        self._steps = {
            -1: [first_lines[:n] + step for step, n in enumerate(n_active, 1)],
            1: [last_lines[:n] - step for step, n in enumerate(n_active, 1)],
        }
        self._later = np.setdiff1d(
            np.arange(len(self._design)), first_lines[counts > 0]
        )

    def emissions(self, weights: np.ndarray) -> np.ndarray:
        scores, prev_scores, next_scores = (self._design @ weights).T.copy()
        scores[self._later] += prev_scores[self._later - 1]
        scores[self._later - 1] += next_scores[self._later]
        return scores

    def forward_backward(
        self, emissions: np.ndarray, transition: float
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Return the marginals and each line's forward-only and backward-only log odds."""
        beliefs = {offset: emissions.copy() for offset in self._steps}
        for offset, belief in beliefs.items():
            for receivers in self._steps[offset]:
                sender_belief = belief[receivers + offset]
                good_score = np.logaddexp(sender_belief + transition, 0)
                belief[receivers] += good_score - np.logaddexp(
                    sender_belief, transition
                )
        return _sigmoid(beliefs[-1] + beliefs[1] - emissions), beliefs

    def log_loss(self, model: LineCrf, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the loss and its gradient, backpropagating through both message passes."""
        lines, transition = self._lines, model.stickiness
        marginals, beliefs = self.forward_backward(
            self.emissions(model.weights), transition
        )
        quality = compute_document_quality(lines, marginals)
        likelihood = np.where(labels == 1, quality, 1 - quality) + 1e-9
        grad_doc = (1 - 2 * labels) / likelihood / run_sums(lines.lengths, lines.counts)
        grad_log_odds = (
            np.repeat(grad_doc, lines.counts)
            * lines.lengths
            * marginals
            * (1 - marginals)
        )

        grad_emission = -grad_log_odds
        grad_transition = 0.0
        for offset, belief in beliefs.items():
            p_given_good = _sigmoid(belief + transition)
            p_given_bad = _sigmoid(belief - transition)
            grad_belief = grad_log_odds.copy()
            for receivers in reversed(self._steps[offset]):
                senders = receivers + offset
                grad_belief[senders] += grad_belief[receivers] * (
                    p_given_good[senders] - p_given_bad[senders]
                )
                grad_transition += grad_belief[receivers] @ (
                    p_given_good[senders] + p_given_bad[senders] - 1
                )
            grad_emission = grad_emission + grad_belief

        grad_scores = np.zeros((len(grad_emission), 3))
        grad_scores[:, 0] = grad_emission
        grad_scores[self._later - 1, 1] = grad_emission[self._later]
        grad_scores[self._later, 2] = grad_emission[self._later - 1]
        return -np.log(likelihood).sum(), np.append(
            self._design.T @ grad_scores, grad_transition
        )


def _minimize_lbfgs(
    objective: Callable, params: np.ndarray, tolerance: float = 1e-4
) -> np.ndarray:
    """Run L-BFGS with backtracking until the relative improvement is at most `tolerance`."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    while True:
        step = -_compute_lbfgs_direction(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= tolerance * max(loss, 1):
            return params + step
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial


def _compute_lbfgs_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += step * (alphas.pop() - grad_diff @ direction / (step @ grad_diff))
    return direction
