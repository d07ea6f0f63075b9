"""Adam updates for models held as dictionaries of numpy arrays."""

from __future__ import annotations

import numpy as np


class Adam:
    def __init__(self, weights: dict[str, np.ndarray], rate: float, clip: float = 1.0):
        self.weights, self.rate, self.clip, self.steps = weights, rate, clip, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def update(self, slopes: dict[str, np.ndarray]) -> None:
        """One step against the slopes, whose overall length is cut to ``clip``."""
        self.steps += 1
        length = float(np.sqrt(sum((s * s).sum() for s in slopes.values())))
        scale = min(1.0, self.clip / (length + 1e-9))
        step = self.rate * np.sqrt(1 - 0.999**self.steps) / (1 - 0.9**self.steps)
        for k, slope in slopes.items():
            slope = slope * scale
            self.mean[k] += 0.1 * (slope - self.mean[k])
            self.square[k] += 0.001 * (slope * slope - self.square[k])
            self.weights[k] -= (step * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(self.weights[k].dtype)
