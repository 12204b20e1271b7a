"""Adam optimizer for the small models that are fitted on a bounded sample."""

from collections.abc import Sequence

import numpy as np

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates weights in place, with a learning rate decaying linearly to zero over `n_steps`."""

    def __init__(
        self, weights: Sequence[np.ndarray], n_steps: int, rate: float
    ) -> None:
        self._slots = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in weights
        ]
        self._n_steps = n_steps
        self._rate = rate
        self._taken = 0

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step_size = self._rate * (1 - self._taken / self._n_steps)
        self._taken += 1
        step_size *= (1 - _SQUARE_DECAY**self._taken) ** 0.5 / (
            1 - _MEAN_DECAY**self._taken
        )
        for (weights, first_moment, second_moment), gradient in zip(
            self._slots, gradients
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
