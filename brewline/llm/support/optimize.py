"""L-BFGS optimisation for fitting small models to a bounded sample."""

from collections import deque
from collections.abc import Callable

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_STEP_LENGTHS = 0.5 ** np.arange(30)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int,
):
    """Run L-BFGS from ``x0`` and return the final iterate. ``objective`` must return its value and gradient."""
    x, history = x0, deque(maxlen=_HISTORY_SIZE)
    value, gradient = objective(x)
    for _ in range(max_iter):
        direction = -_newton_step(gradient, history)
        for step_length in _STEP_LENGTHS:
            next_value, next_gradient = objective(x + step_length * direction)
            if next_value < value + _SUFFICIENT_DECREASE * step_length * (
                gradient @ direction
            ):
                break
        else:
            return x
        step = step_length * direction
        grad_diff = next_gradient - gradient
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
        x = x + step
        value = next_value
        gradient = next_gradient
    return x


def _newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        result += step * (alpha - grad_diff @ result / (step @ grad_diff))
    return result
