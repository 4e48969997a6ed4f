"""A linear-chain conditional random field with two labels, over many sequences at once.

Sequences lie end to end in one chain that forgets its past at each start.
The chain is folded into about sqrt(n) rows; forward and backward messages move
through all rows side by side, after a short pass that joins the rows, so no
Python code runs per element.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Chain(NamedTuple):
    """Log potentials: label 1 gains ``x @ weights``; ``moves`` is indexed by label before and after."""

    weights: np.ndarray
    moves: np.ndarray
    start: np.ndarray


def _messages(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Normalised forward and backward messages of a chain of 2 x 2 steps."""
    n = len(steps)
    width = int(np.sqrt(n)) + 1
    rows = -(-n // width)
    folded = np.tile(np.eye(2), (rows * width, 1, 1))
    folded[:n] = steps
    folded = np.ascontiguousarray(folded.reshape(rows, width, 4).transpose(1, 2, 0))
    a, b, c, d = np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)
    for p, q, r, s in folded:  # each row as one step
        a, b, c, d = a * p + b * r, a * q + b * s, c * p + d * r, c * q + d * s
        scale = 1 / (a + b + c + d)
        a, b, c, d = a * scale, b * scale, c * scale, d * scale
    whole = list(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist(), strict=True))
    into, back = [0.5], [0.5]  # the share of label 1 in the message that enters each row
    for a, b, c, d in whole[:-1]:
        x = into[-1]
        zero, one = (1 - x) * a + x * c, (1 - x) * b + x * d
        into.append(one / (zero + one))
    for a, b, c, d in whole[:0:-1]:
        x = back[-1]
        zero, one = a * (1 - x) + b * x, c * (1 - x) + d * x
        back.append(one / (zero + one))
    forward, backward = np.empty((width, rows)), np.empty((width, rows))
    x, y = np.array(into), np.array(back[::-1])
    for t in range(width):
        p, q, r, s = folded[t]
        zero, one = (1 - x) * p + x * r, (1 - x) * q + x * s
        forward[t] = x = one / (zero + one)
        p, q, r, s = folded[width - 1 - t]
        backward[width - 1 - t] = y
        zero, one = p * (1 - y) + q * y, r * (1 - y) + s * y
        y = one / (zero + one)
    forward, backward = forward.T.ravel()[:n], backward.T.ravel()[:n]
    return np.column_stack([1 - forward, forward]), np.column_stack([1 - backward, backward])


def _steps(chain: Chain, x: np.ndarray, first: np.ndarray) -> np.ndarray:
    score = np.clip(x @ chain.weights, -30, 30)
    steps = np.where(first[:, None, None], np.exp(chain.start), np.exp(chain.moves))
    steps[:, :, 1] *= np.exp(np.minimum(score, 0))[:, None]
    steps[:, :, 0] *= np.exp(-np.maximum(score, 0))[:, None]
    return steps


def marginals(chain: Chain, x: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The probability of label 1 at each element. ``first`` marks the start of each sequence."""
    if not len(x):
        return np.zeros(0)
    forward, backward = _messages(_steps(chain, x, first))
    both = forward * backward
    return both[:, 1] / both.sum(1)


def fit(x: np.ndarray, y: np.ndarray, first: np.ndarray, rounds: int = 80, penalty: float = 1e-3, rate: float = 0.25) -> Chain:
    """Maximise the penalised likelihood of the labels ``y`` by gradient steps (Adam)."""
    size = x.shape[1]
    theta, mean, square = np.zeros(size + 6), np.zeros(size + 6), np.zeros(size + 6)
    if not len(x):
        return Chain(theta[:size], np.zeros((2, 2)), np.zeros(2))
    later = np.flatnonzero(~first)
    seen = np.zeros((2, 2))
    np.add.at(seen, (y[later - 1], y[later]), 1)
    begun = np.bincount(y[first], minlength=2)
    for turn in range(1, rounds + 1):
        chain = Chain(theta[:size], theta[size : size + 4].reshape(2, 2), theta[size + 4 :])
        steps = _steps(chain, x, first)
        forward, backward = _messages(steps)
        both = forward * backward
        both /= both.sum(1, keepdims=True)
        pairs = forward[later - 1][:, :, None] * steps[later] * backward[later][:, None, :]
        expected = (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)
        gradient = np.concatenate([x.T @ (y - both[:, 1]), (seen - expected).ravel(), begun - both[first].sum(0)]) / len(x)
        gradient -= penalty * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta + rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    return Chain(theta[:size], theta[size : size + 4].reshape(2, 2), theta[size + 4 :])


def fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 50, penalty: float = 1.0) -> np.ndarray:
    """Weights of a penalised logistic regression, by Newton steps; the last belongs to the constant."""
    x = np.column_stack([x, np.ones(len(x))])
    w, keep = np.zeros(x.shape[1]), np.eye(x.shape[1]) * penalty
    keep[-1, -1] = 1e-3
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + keep, x.T @ (y - p) - keep @ w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(w: np.ndarray, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))
