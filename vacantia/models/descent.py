"""L-BFGS minimisation of a smooth function, using the steps and convergence criteria of Spark ML's linear models."""

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

# Returns the objective value and gradient at a point.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_REMEMBERED_STEPS = 10
_REMEMBERED_VALUES = 20
_TRIALS = 20

# Constants for the strong Wolfe conditions: sufficient decrease (c1) and curvature (c2).
_DECREASE, _CURVATURE = 1e-4, 0.9


class _LineSearchTrial(NamedTuple):
    step: float
    value: float
    slope: float
    gradient: np.ndarray


def _lbfgs_direction(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the search direction by two-loop recursion over recent position (s) and gradient (y) deltas."""
    direction, alphas = -gradient, []
    for s, y in reversed(history):
        alphas.append(np.sum(s * direction) / np.sum(s * y))
        direction -= alphas[-1] * y
    if history:
        s, y = history[-1]
        direction *= np.sum(s * y) / np.sum(y * y)
    for (s, y), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - np.sum(y * direction) / np.sum(s * y)) * s
    return direction


def _interpolate_step(left: _LineSearchTrial, right: _LineSearchTrial) -> float:
    """Return the step that minimises the cubic through both trials, clipped away from the endpoints."""
    width = right.step - left.step
    d1 = left.slope + right.slope - 3 * (right.value - left.value) / width
    d2 = np.sqrt(max(d1 * d1 - left.slope * right.slope, 0.0))
    return right.step - width * np.clip(
        (right.slope + d2 - d1) / (right.slope - left.slope + 2 * d2), 0.1, 0.9
    )


def _line_search(
    objective: Objective,
    point: np.ndarray,
    direction: np.ndarray,
    initial: _LineSearchTrial,
    step: float,
) -> _LineSearchTrial | None:
    """Return a step along ``direction`` that meets the Wolfe conditions, or None if rounding errors prevent it."""
    best, bracket_end = initial, None
    for _ in range(_TRIALS):
        value, gradient = objective(point + step * direction)
        trial = _LineSearchTrial(step, value, np.sum(gradient * direction), gradient)
        if not value < min(
            best.value, initial.value + _DECREASE * step * initial.slope
        ):
            bracket_end = trial
        elif abs(trial.slope) <= _CURVATURE * abs(initial.slope):
            return trial
        else:
            if trial.slope * (bracket_end.step - best.step if bracket_end else 1) >= 0:
                bracket_end = best
            best = trial
        step = (
            _interpolate_step(*sorted((best, bracket_end), key=lambda t: t.step))
            if bracket_end
            else 1.5 * step
        )
    return None


def minimize(
    objective: Objective,
    initial_point: np.ndarray,
    max_iterations: int,
    tolerance: float,
) -> np.ndarray:
    """Return the point where the relative gradient norm, or improvement over 20 steps, falls below ``tolerance``."""
    point, (value, gradient) = initial_point, objective(initial_point)
    history = deque(maxlen=_REMEMBERED_STEPS)
    recent_values = deque([np.inf], _REMEMBERED_VALUES)
    min_improvement = tolerance * value
    for _ in range(max_iterations):
        gradient_norm = np.sqrt(np.sum(gradient * gradient))
        if max(recent_values) - value <= min_improvement or gradient_norm <= max(
            tolerance * value, 1e-8
        ):
            break
        direction = _lbfgs_direction(gradient, history)
        initial = _LineSearchTrial(0.0, value, np.sum(gradient * direction), gradient)
        accepted = _line_search(
            objective, point, direction, initial, 1.0 if history else 1 / gradient_norm
        )
        if accepted:
            history.append((accepted.step * direction, accepted.gradient - gradient))
            point = point + accepted.step * direction
            value = accepted.value
            gradient = accepted.gradient
            recent_values.append(value)
        elif history:
            history.clear()
        else:
            break
    return point
