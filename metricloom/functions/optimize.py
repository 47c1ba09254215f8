"""Limited-memory BFGS (L-BFGS) for smooth convex losses that are expensive to evaluate."""

from collections import deque
from collections.abc import Callable

import numpy as np

Preconditioner = Callable[[np.ndarray], np.ndarray]

_HISTORY_SIZE = 30
_SUFFICIENT_DECREASE = 1e-4
_ROUNDING_TOLERANCE = 1e-12
_MAX_BACKTRACKS = 50


def minimize(
    loss_and_grad: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    tolerance: float,
    max_steps: int,
    preconditioner: Preconditioner | None = None,
    strict: bool = False,
) -> np.ndarray:
    """Minimize the loss until the predicted decrease is at most ``tolerance * max(loss, 1)``.

    ``preconditioner`` applies an approximate inverse Hessian to a gradient. After ``max_steps``
    without convergence, return the last iterate, or raise ``ArithmeticError`` if ``strict``.
    """
    x, (loss, grad) = x0, loss_and_grad(x0)
    history = deque(maxlen=_HISTORY_SIZE)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(grad, history, preconditioner)
        if -(grad @ step) <= tolerance * max(loss, 1.0):
            return x + step
        for _ in range(_MAX_BACKTRACKS):
            new_loss, new_grad = loss_and_grad(x + step)
            if new_loss <= loss * (1 + _ROUNDING_TOLERANCE) + _SUFFICIENT_DECREASE * (
                grad @ step
            ):
                break
            step /= 2
        else:
            raise ArithmeticError("no step lowers the loss; are all inputs finite?")
        if step @ (new_grad - grad) > 0:
            history.append((step, new_grad - grad))
        x, loss, grad = x + step, new_loss, new_grad
    if strict:
        raise ArithmeticError(f"the fit did not converge in {max_steps} steps")
    return x


def _apply_inverse_hessian(
    grad: np.ndarray, history: deque, preconditioner: Preconditioner | None
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the two-loop recursion."""
    direction, alphas = grad.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    if preconditioner:
        direction = preconditioner(direction)
    elif history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
    else:
        direction /= max(np.linalg.norm(grad), 1.0)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
