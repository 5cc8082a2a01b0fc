"""A linear-chain conditional random field with two labels, for many chains at once.

Label 1 is "good".  A chain's scores are the log-odds of each place by its own
features, and a 2 x 2 table of transition scores.  Messages are kept as
log-odds, so one number per place is enough in each direction.
"""

from __future__ import annotations

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def _pass_on(odds: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """Log-odds that reach the neighbour, where ``stay[i, j]`` scores label i here and j there."""
    return np.logaddexp(odds + stay[1, 1], stay[0, 1]) - np.logaddexp(odds + stay[1, 0], stay[0, 0])


def messages(odds: np.ndarray, sizes: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward log-odds (own score included) and backward log-odds (own score left out) of every place.

    ``odds`` holds the chains one after another, with ``sizes`` places each.
    """
    order = np.argsort(-sizes, kind="stable")
    first = (np.cumsum(sizes) - sizes)[order]
    last = first + sizes[order] - 1
    forward, backward = odds.copy(), np.zeros_like(odds)
    # Chains with more than ``step`` places come first in the order.
    active = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(1, int(sizes.max(initial=0)) + 1), side="left")
    for step in range(1, len(active)):
        at = first[: active[step]] + step
        forward[at] += _pass_on(forward[at - 1], turns)
        at = last[: active[step]] - step
        backward[at] = _pass_on(odds[at + 1] + backward[at + 1], turns.T)
    return forward, backward


def likelihood_gradient(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, weights: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the mean log-likelihood of labels ``y`` for the feature weights and the transition scores."""
    odds = x @ weights
    forward, backward = messages(odds, sizes, turns)
    by_feature = x.T @ (y - sigmoid(forward + backward))
    inner = np.ones(len(y), dtype=bool)
    inner[np.cumsum(sizes)[sizes > 0] - 1] = False
    here = np.flatnonzero(inner)
    ahead = odds[here + 1] + backward[here + 1]
    joint = np.stack([np.full(len(here), turns[0, 0]), turns[0, 1] + ahead, turns[1, 0] + forward[here], turns[1, 1] + forward[here] + ahead])
    joint = np.exp(joint - joint.max(axis=0, initial=-np.inf))
    expected = (joint / joint.sum(axis=0)).sum(axis=1).reshape(2, 2)
    seen = np.bincount((2 * y[here] + y[here + 1]).astype(np.int64), minlength=4).reshape(2, 2)
    return by_feature / len(y), (seen - expected) / len(y)


def fit(x: np.ndarray, y: np.ndarray, sizes: np.ndarray, steps: int = 120, rate: float = 0.2, decay: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and transition scores by Adam on the penalised log-likelihood."""
    params = np.zeros(x.shape[1] + 4)
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        a, b = likelihood_gradient(x, y, sizes, params[:-4], params[-4:].reshape(2, 2))
        slope = np.concatenate([a, b.ravel()]) - decay * params
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        params += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return params[:-4], params[-4:].reshape(2, 2)
