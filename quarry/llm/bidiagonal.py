"""Singular values and right singular vectors of a small square matrix, through its bidiagonal form.

Householder reflections bring the matrix to an upper bidiagonal one. The differential
qd algorithm with shifts finds all its singular values without subtracting large
numbers, so small ones are as accurate as large ones. A twisted factorisation then gives
the vector of a value: it joins the factorisation from the top with the one from the
bottom at the row where they agree best.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: A squared entry above the diagonal counts as zero below this part of its value.
NEGLIGIBLE = (100 * EPS) ** 2


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal``, ``above`` and ``right``: the matrix is U B right' for some orthogonal U and the bidiagonal B."""
    a, size = np.array(matrix, float), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else v

    for i in range(size - 1):
        v = reflector(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        v = reflector(a[i, i + 1 :])
        a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
        right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), right


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]]:
    """One transform of the squared entries; the last result holds a negative number if ``shift`` was too large."""
    d, new_q, new_e, all_d = q[0] - shift, [], [], [q[0] - shift]
    for following, coupling in zip(q[1:], e):
        pivot = d + coupling
        ratio = following / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(coupling * ratio)
        d = (d * ratio if pivot else following) - shift
        all_d.append(d)
    return [*new_q, d], new_e, all_d


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """The squares of the singular values of an upper bidiagonal matrix, largest first."""
    scale = float(max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0)))
    if not scale:
        return np.zeros(len(diagonal))
    q, e = list(map(float, (diagonal / scale) ** 2)), list(map(float, (above / scale) ** 2))
    found, shifted = [], 0.0
    while q:
        if len(q) > 1 and q[0] < q[-1]:
            q, e = q[::-1], e[::-1]
        for _ in range(1000):
            if not e or e[-1] <= NEGLIGIBLE * (q[-1] + shifted):
                break
            q, e, d = _qd_step(q, e, 0.0)
            # The sum of 1/d is the trace of the inverse, so this never exceeds the smallest value.
            shift = 0.0 if min(d) <= 0 else (1 - 8 * EPS) / sum(1 / x for x in d)
            if shift > EPS * shifted and min((step := _qd_step(q, e, shift))[2]) >= 0:
                (q, e, _), shifted = step, shifted + shift
        else:
            raise ArithmeticError("singular values did not converge")
        found.append(max(q.pop(), 0.0) + shifted)
        if e:
            e.pop()
    return np.sort(found)[::-1] * scale**2


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float, found: list[np.ndarray]) -> np.ndarray:
    """A unit vector for an eigenvalue of B'B, orthogonal to those in ``found``."""
    size, tiny = len(diagonal), np.finfo(float).tiny
    floor = max(EPS * np.abs(diagonal).max(), tiny)
    a = np.where(np.abs(diagonal) < floor * EPS, floor * EPS, diagonal)
    # An entry no larger than the reflections' rounding splits the matrix into parts with vectors of their own.
    pivots, ratios = a**2, np.where(np.abs(above) <= 16 * floor, 0, above) / a[:-1]
    down, up, s, p = np.zeros(size - 1), np.zeros(size - 1), np.zeros(size), np.zeros(size)
    s[0], p[-1] = -value, pivots[-1] - value
    for i in range(size - 1):
        top = (s[i] + pivots[i]) or tiny
        down[i] = ratios[i] * pivots[i] / top
        s[i + 1] = down[i] * ratios[i] * s[i] - value
    for i in reversed(range(size - 1)):
        bottom = (pivots[i] * ratios[i] ** 2 + p[i + 1]) or tiny
        up[i] = ratios[i] * pivots[i] / bottom
        p[i] = p[i + 1] * pivots[i] / bottom - value
    best, least = None, np.inf
    for twist in np.argsort(np.abs(s + p + value)):
        z = np.zeros(size)
        z[twist] = 1
        for i in reversed(range(twist)):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, size - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in found:
                z -= (other @ z) * other
        if (length := np.linalg.norm(z)) < 0.01:
            continue  # an equal value's vector was found again: twist elsewhere
        z /= length
        image = diagonal * z + np.append(above * z[1:], 0)
        error = np.linalg.norm(diagonal * image + np.append(0, above * image[:-1]) - value * z)
        if error < least:
            best, least = z, error
        if least <= size * EPS * np.abs(diagonal).max() ** 2:
            break
    if best is None:
        raise ArithmeticError("no vector was found for a singular value")
    for other in found:  # after the division above
        best -= (other @ best) * other
    return best / np.linalg.norm(best)


def right_singular_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, largest first, and the right vectors of up to ``most`` that are not zero, as columns."""
    diagonal, above, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, above)
    rank = int((values > values[0] * (len(values) * EPS) ** 2).sum()) if len(values) else 0
    vectors: list[np.ndarray] = []
    for value in values[: min(most, rank)]:
        vectors.append(_twisted(diagonal, above, value, vectors))
    return values, right @ np.array(vectors).reshape(-1, len(right)).T
