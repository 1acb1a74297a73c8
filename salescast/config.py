"""Training settings and the constants that fix the model's arithmetic."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# The loss is (z.w - y)^2 without the 1/2 factor, so the full-batch gradient
# is GRADIENT_FACTOR / n * sum((z.w - y) * z).
GRADIENT_FACTOR = 2.0

# Feature order of every weight, mean and deviation array.
FEATURES = ("year", "month", "day")

# Measures a model can be trained on; each is a column of the daily table.
TARGETS = ("volume", "sale")

# Penalties the gradient descent supports.
REG_TYPES = ("none", "l1", "l2")

# The default forecast horizon [start, end): the end day is excluded, so the
# default covers 364 days of 2015.
DEFAULT_HORIZON = (dt.date(2015, 1, 1), dt.date(2015, 12, 31))


@dataclass(frozen=True)
class TrainParams:
    """Settings of the full-batch gradient descent.

    iterations: number of steps, at least 1.
    step_size: initial step; step t uses step_size / sqrt(t).
    reg_type: 'none', 'l1' or 'l2'.
    reg_param: penalty strength.
    """

    iterations: int = 100
    step_size: float = 1.0
    reg_type: str = "l2"
    reg_param: float = 0.01

    def __post_init__(self) -> None:
        if int(self.iterations) < 1:
            raise ValueError("iterations must be at least 1")
        if self.reg_type not in REG_TYPES:
            raise ValueError(f"reg_type must be one of {REG_TYPES}, got {self.reg_type!r}")


DEFAULT_PARAMS = TrainParams()
