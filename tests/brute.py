"""Plain numpy versions of the scaler, the gradient descent and the hold-out error, one product at a time."""

from __future__ import annotations

import numpy as np


def features(days) -> np.ndarray:
    return np.array([[d.year, d.month, d.day] for d in days], dtype=float)


def scaler(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = x.mean(axis=0)
    std = x.std(axis=0, ddof=1) if len(x) > 1 else np.zeros(3)
    return mean, std


def standardise(x: np.ndarray, mean: np.ndarray, std: np.ndarray) -> np.ndarray:
    safe = np.where(std > 0, std, 1.0)
    return np.where(std > 0, (x - mean) / safe, 0.0)


def descend(z: np.ndarray, y: np.ndarray, iterations=100, step=1.0, reg_type="l2", reg=0.01) -> np.ndarray:
    n = len(y)
    w = np.zeros(3)
    for t in range(1, iterations + 1):
        e = step / np.sqrt(t)
        g = (2.0 / n) * ((z @ w - y)[:, None] * z).sum(axis=0)
        if reg_type == "none":
            w = w - e * g
        elif reg_type == "l2":
            w = w * (1 - e * reg) - e * g
        else:
            v = w - e * g
            w = np.sign(v) * np.maximum(0.0, np.abs(v) - e * reg)
    return w


def fit(days, y, **params) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """mean, std and weights of one product and target."""
    x = features(days)
    mean, std = scaler(x)
    return mean, std, descend(standardise(x, mean, std), np.asarray(y, dtype=float), **params)


def test_mse(train_days, train_y, test_days, test_y, **params) -> float:
    mean, std, w = fit(train_days, train_y, **params)
    z = standardise(features(test_days), mean, std)
    return float(np.mean((np.asarray(test_y, dtype=float) - z @ w) ** 2))
