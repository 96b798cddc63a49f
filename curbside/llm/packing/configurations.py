"""Configuration linear program (LP) for bin packing with few distinct item sizes.

A *configuration* specifies how many items of each size go into one sequence. The LP chooses how
many times to use each configuration to pack all items into the fewest sequences. There are too
many configurations to enumerate, so the simplex method uses column generation, solving a knapsack
problem to find each entering column (Gilmore and Gomory, 1961).
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-9
# Stop once the solution is provably within this relative gap of the optimum.
_OPTIMALITY_GAP = 2e-4
_PIVOTS_PER_SIZE = 50


def choose_configurations(
    sizes: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chosen configurations, one per row, and the fractional sequence count of each.

    The solution packs exactly ``counts`` items. Every pivot preserves this invariant, so hitting
    the iteration limit that guards against cycling may use extra sequences but never drops an item.
    ``sizes`` must be sorted in ascending order.
    """
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / np.diag(basis))
    solution = counts / np.diag(basis)
    lower_bound = sizes @ counts / capacity
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        configuration, knapsack_value = _solve_knapsack(
            sizes, inverse.sum(axis=0), capacity
        )
        lower_bound = max(lower_bound, solution.sum() / knapsack_value)
        if solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        size_indices = np.flatnonzero(configuration)
        direction = inverse[:, size_indices] @ configuration[size_indices]
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[np.argmin(solution[candidates] / direction[candidates])]
        step = solution[leaving] / direction[leaving]
        row = inverse[leaving] / direction[leaving]
        solution = np.maximum(solution - step * direction, 0)
        inverse -= np.outer(direction, row)
        basis[leaving], solution[leaving], inverse[leaving] = configuration, step, row
    return basis, solution


def _solve_knapsack(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, float]:
    """Solve the unbounded knapsack problem and return the best configuration and its value.

    Only sizes priced above all smaller sizes are considered, since the rest are dominated.
    """
    candidates = np.flatnonzero(
        prices > np.maximum.accumulate(np.append(0, prices[:-1])) + _TOLERANCE
    )
    best_values = np.zeros(capacity + 1)
    for size, price in zip(sizes[candidates].tolist(), prices[candidates].tolist()):
        while size <= capacity:
            np.maximum(
                best_values[size:], best_values[:-size] + price, out=best_values[size:]
            )
            size, price = 2 * size, 2 * price
    configuration = np.zeros(len(sizes), np.int64)
    remaining = capacity
    while len(feasible := candidates[sizes[candidates] <= remaining]):
        selected = feasible[
            np.argmax(best_values[remaining - sizes[feasible]] + prices[feasible])
        ]
        configuration[selected] += 1
        remaining -= sizes[selected]
    return configuration, best_values[capacity]
