"""A small bidirectional LSTM in numpy: forward pass, gradients and Adam.

Inputs arrive as gate pre-activations (time, sequence, 4 x units), so callers
choose how to turn characters or blocks into vectors. Gates are ordered input,
forget, output, candidate.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def step(x: np.ndarray, h: np.ndarray, c: np.ndarray, recurrent: np.ndarray
         ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One time step: ``(gates, cell, hidden)``. The recurrent weights of the
    three sigmoid gates and their inputs come halved (see ``halved``), so that one
    tanh serves all gates."""
    units = h.shape[1]
    gates = h @ recurrent
    gates += x
    np.tanh(gates, out=gates)
    gates[:, :3 * units] *= 0.5
    gates[:, :3 * units] += 0.5
    c = gates[:, units:2 * units] * c
    c += gates[:, :units] * gates[:, 3 * units:]
    return gates, c, gates[:, 2 * units:3 * units] * np.tanh(c)


def halved(weights: np.ndarray) -> np.ndarray:
    """Gate weights for ``step``: sigmoid(x) is 0.5 tanh(x / 2) + 0.5."""
    out = weights.copy()
    out[..., :3 * weights.shape[-1] // 4] *= 0.5
    return out


def forward(x: np.ndarray, recurrent: np.ndarray, real: np.ndarray | None = None
            ) -> tuple[np.ndarray, tuple]:
    """Hidden states of all steps and what ``backward`` needs. ``x`` holds plain
    pre-activations; where ``real`` (time, sequence) is false, the state is zero."""
    steps, batch, width = x.shape
    units = width // 4
    hidden = np.zeros((steps + 1, batch, units), x.dtype)
    cells, gates = np.zeros_like(hidden), np.zeros_like(x)
    x, inner = halved(x), halved(recurrent)
    for t in range(steps):
        gates[t], cells[t + 1], hidden[t + 1] = step(x[t], hidden[t], cells[t], inner)
        if real is not None:
            cells[t + 1] *= real[t][:, None]
            hidden[t + 1] *= real[t][:, None]
    return hidden[1:], (hidden, cells, gates, recurrent, real)


def backward(grad: np.ndarray, kept: tuple) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the pre-activations and of the recurrent weights."""
    hidden, cells, gates, recurrent, real = kept
    units = hidden.shape[2]
    dx, dw = np.zeros_like(gates), np.zeros_like(recurrent)
    dh, dc = np.zeros_like(hidden[0]), np.zeros_like(hidden[0])
    for t in range(len(grad) - 1, -1, -1):
        i, f, o, g = (gates[t][:, k * units:(k + 1) * units] for k in range(4))
        dh = dh + grad[t]
        if real is not None:
            dh, dc = dh * real[t][:, None], dc * real[t][:, None]
        squashed = np.tanh(cells[t + 1])
        dc = dc + dh * o * (1 - squashed ** 2)
        dx[t] = np.hstack([dc * g * i * (1 - i), dc * cells[t] * f * (1 - f),
                           dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)])
        dw += hidden[t].T @ dx[t]
        dh, dc = dx[t] @ recurrent.T, dc * f
    return dx, dw


def read(codes: np.ndarray, table: np.ndarray, recurrent: np.ndarray, out: np.ndarray,
         scores: np.ndarray, backwards: bool = False) -> None:
    """Run one direction over ``codes`` (time, sequence), whose pre-activations are
    rows of ``table``, and add hidden state x ``out`` to ``scores`` (time, score,
    sequence). Works in place on one step's arrays, for long inputs."""
    units, many = len(recurrent), codes.shape[1]
    table, inner = (np.ascontiguousarray(halved(w).T) for w in (table, recurrent))
    out = np.ascontiguousarray(out.T)
    gates, pre = (np.empty((4 * units, many), np.float32) for _ in range(2))
    hidden, cell = (np.zeros((units, many), np.float32) for _ in range(2))
    new, part = np.empty_like(cell), np.empty((len(out), many), np.float32)
    open_, fresh = gates[:3 * units], gates[3 * units:]
    for t in range(len(codes) - 1, -1, -1) if backwards else range(len(codes)):
        np.take(table, codes[t], axis=1, out=pre, mode="clip")
        np.matmul(inner, hidden, out=gates)
        gates += pre
        np.tanh(gates, out=gates)
        open_ *= 0.5
        open_ += 0.5
        cell *= gates[units:2 * units]
        np.multiply(gates[:units], fresh, out=new)
        cell += new
        np.tanh(cell, out=hidden)
        hidden *= gates[2 * units:3 * units]
        np.matmul(out, hidden, out=part)
        scores[t] += part


class Adam:
    """Adam updates of a dictionary of arrays, in place."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float):
        self.weights, self.rate, self.turn = weights, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in weights.items()}
        self.square = {k: np.zeros_like(v) for k, v in weights.items()}

    def update(self, grads: dict[str, np.ndarray]) -> None:
        self.turn += 1
        for k, g in grads.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g ** 2 - self.square[k])
            mean = self.mean[k] / (1 - 0.9 ** self.turn)
            square = self.square[k] / (1 - 0.99 ** self.turn)
            self.weights[k] -= self.rate * mean / (np.sqrt(square) + 1e-8)
