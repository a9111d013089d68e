"""Plain numpy versions of the iterative algorithms, for checking the Spark plans."""

from __future__ import annotations

import numpy as np


def lloyd(points: np.ndarray, seeds: np.ndarray, max_iter: int = 100, tol: float = 1e-4) -> np.ndarray:
    c = np.array(seeds, dtype="float64")
    for _ in range(max_iter):
        d = ((points[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        new = c.copy()
        for j in range(len(c)):
            if (lab == j).any():
                new[j] = points[lab == j].mean(axis=0)
        moved = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if moved <= tol:
            break
    return c


def first_distinct(rows: list[tuple], k: int) -> list[tuple]:
    """rows: (order, *features) sorted by the caller; first k distinct feature tuples."""
    seen: list[tuple] = []
    for r in rows:
        f = tuple(r[1:])
        if f not in seen:
            seen.append(f)
        if len(seen) == k:
            break
    return seen


def online(batches: list[np.ndarray], start: list[list[float]], decay: float, step) -> list[list[float]]:
    """Sequential online k-means; ``step`` is the state update on (state, stats, decay)."""
    state = [list(c) for c in start]
    for x in batches:
        c = np.array([s[:2] for s in state])
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        lab = d.argmin(axis=1)
        stats = {}
        for j in range(len(state)):
            sel = lab == j
            if sel.any():
                stats[j + 1] = (int(sel.sum()), float(x[sel, 0].sum()), float(x[sel, 1].sum()))
        state, _ = step(state, stats, decay)
    return state
