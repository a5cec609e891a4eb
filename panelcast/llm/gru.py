"""A bidirectional gated recurrent network over bytes that labels every position, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _cell(x: np.ndarray, h: np.ndarray, u: np.ndarray, size: int):
    """One step: gates z and r, candidate c, the recurrent part m of c, and the new state."""
    a = h @ u
    gates = np.tanh((x[:, :2 * size] + a[:, :2 * size]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
    z, r, m = gates[:, :size], gates[:, size:], a[:, 2 * size:]
    c = np.tanh(x[:, 2 * size:] + r * m)
    return z, r, c, m, c + z * (h - c)


@dataclass
class ByteTagger:
    """Weights by direction: inputs (256, 3 size), recurrent (size, 3 size), and outputs (2 size, classes)."""

    weights: list[np.ndarray]
    size: int

    def position_scores(self, windows: np.ndarray) -> np.ndarray:
        """Class probabilities of each byte: (steps, windows, classes)."""
        steps, size = windows.shape[1], self.size
        out = np.tile(self.weights[5], (steps, len(windows), 1))
        for d in (0, 1):
            inputs, recurrent = self.weights[2 * d], self.weights[2 * d + 1]
            h = np.zeros((len(windows), size), np.float32)
            for t in range(steps)[::1 - 2 * d]:
                h = _cell(inputs[windows[:, t]], h, recurrent, size)[-1]
                out[t] += h @ self.weights[4][d * size:(d + 1) * size]
        out -= out.max(2, keepdims=True)
        np.exp(out, out=out)
        out /= out.sum(2, keepdims=True)
        return out

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all positions, by backpropagation through time."""
        (count, steps), size, kept = windows.shape, self.size, ([], [])
        logits = np.tile(self.weights[5], (steps, count, 1))
        for d in (0, 1):
            h = np.zeros((count, size), np.float32)
            for t in range(steps)[::1 - 2 * d]:
                z, r, c, m, new = _cell(self.weights[2 * d][windows[:, t]], h, self.weights[2 * d + 1], size)
                kept[d].append((t, h, z, r, c, m, new))
                h = new
                logits[t] += h @ self.weights[4][d * size:(d + 1) * size]
        p = np.exp(logits - logits.max(2, keepdims=True))
        p /= p.sum(2, keepdims=True)
        p[:, np.arange(count), labels] -= 1
        p /= count * steps
        grads = [np.zeros_like(w) for w in self.weights]
        grads[5] = p.sum((0, 1))
        for d in (0, 1):
            out, u = self.weights[4][d * size:(d + 1) * size], self.weights[2 * d + 1]
            dh, dx = np.zeros((count, size), np.float32), np.zeros((steps, count, 3 * size), np.float32)
            for t, h, z, r, c, m, new in reversed(kept[d]):
                grads[4][d * size:(d + 1) * size] += new.T @ p[t]
                dh = dh + p[t] @ out.T
                dc = dh * (1 - z) * (1 - c * c)
                dz, dr = dh * (h - c) * z * (1 - z), dc * m * r * (1 - r)
                dx[t] = np.concatenate([dz, dr, dc], 1)
                da = np.concatenate([dz, dr, dc * r], 1)
                grads[2 * d + 1] += h.T @ da
                dh = dh * z + da @ u.T
            seen = windows.T.ravel()
            grads[2 * d] = np.stack([np.bincount(seen, x, 256) for x in dx.reshape(-1, 3 * size).T], 1).astype(np.float32)
        return grads


def train(windows: np.ndarray, labels: np.ndarray, classes: int, size: int = 8, epochs: int = 6, batch: int = 128, rate: float = 0.02) -> ByteTagger:
    """Fit a tagger to windows of bytes (windows, steps) with a class each, by Adam. Equal input gives an equal tagger."""
    rng = np.random.default_rng(7)
    shapes = [(256, 3 * size), (size, 3 * size)] * 2 + [(2 * size, classes), (classes,)]
    weights = [(rng.standard_normal(s) * 0.3 * (len(s) > 1)).astype(np.float32) for s in shapes]
    tagger = ByteTagger(weights, size)
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for epoch in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            step += 1
            some = order[at:at + batch]
            for w, g, m, v in zip(weights, tagger.gradients(windows[some], labels[some]), first, second):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return tagger
