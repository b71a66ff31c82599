"""Eigenvalues and eigenvectors of an integer covariance, as exactly as wanted.

The characteristic polynomial is found without rounding: modulo many primes by Hessenberg reduction, then joined by
the Chinese remainder theorem. All its roots are real, so the sign changes of its coefficients, taken around a
point, are exactly the roots above that point, and bisection isolates each root to any precision. With so
exact an eigenvalue, inverse iteration in long integers gives its vector in one or two steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import comb, prod

import numpy as np

#: Roots are found to this many bits relative to the sum of all.
PRECISION = 224


def _is_prime(n: int) -> bool:
    """Exact for n below 3.2 * 10^9."""
    odd = (n - 1) // ((n - 1) & (1 - n))
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        steps = (n - 1) // odd
        if x != 1 and not any(pow(x, 1 << k, n) == n - 1 for k in range(steps.bit_length() - 1)):
            return False
    return True


def primes_beyond(bound: int) -> list[int]:
    """Primes just below 2^31 whose product is larger than ``bound``."""
    found, product, n = [], 1, (1 << 31) - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def coefficient_bound(trace: int, size: int) -> int:
    """No coefficient of a covariance with this trace is larger: equal eigenvalues are the worst case."""
    return max(comb(size, k) * trace**k // size**k + 1 for k in range(size + 1))


def polynomial_modulo(matrix: list[list[int]], primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo each prime, highest power last; one row for each prime."""
    size, p = len(matrix), primes[:, None]
    h = np.array([[[value % q for value in row] for row in matrix] for q in primes.tolist()], np.int64)
    each = np.arange(len(primes))
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(axis=1)
        h[each, pivot], h[each, k + 1] = h[each, k + 1].copy(), h[each, pivot].copy()
        h[each, :, pivot], h[each, :, k + 1] = h[each, :, k + 1].copy(), h[each, :, pivot].copy()
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(h[:, k + 1, k], primes)])
        factor = h[:, k + 2 :, k] * inverse[:, None] % p
        h[:, k + 2 :] = (h[:, k + 2 :] - factor[:, :, None] * h[:, k + 1, None, :] % p[:, None]) % p[:, None]
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None, :] % p[:, None]).sum(axis=2)) % p
    minors = np.zeros((len(primes), size + 1, size + 1), np.int64)  # the polynomial of each leading block
    minors[:, 0, 0] = 1
    below = np.ones((len(primes), 0), np.int64)  # products of the subdiagonal down to the current row
    for k in range(size):
        if k:
            below = np.concatenate([below, np.ones((len(primes), 1), np.int64)], axis=1) * h[:, k, k - 1, None] % p
        parts = np.concatenate([below, np.ones((len(primes), 1), np.int64)], axis=1) * h[:, : k + 1, k] % p
        minors[:, k + 1, 1:] = minors[:, k, :-1]
        minors[:, k + 1] -= (parts[:, :, None] * minors[:, : k + 1] % p[:, None]).sum(axis=1)
        minors[:, k + 1] %= p
    return minors[:, size]


def joined(primes: list[int], residues: list[list[int]]) -> list[int]:
    """The integers nearest to zero with these residues, by the Chinese remainder theorem."""
    whole = prod(primes)
    weights = [whole // q * pow(whole // q, -1, q) for q in primes]
    values = [sum(w * r for w, r in zip(weights, column)) % whole for column in zip(*residues)]
    return [v - whole if 2 * v > whole else v for v in values]


class Roots:
    """The real roots of a polynomial that has no others, in units of 2^-``bits``."""

    def __init__(self, coefficients: list[int], bits: int) -> None:
        degree = len(coefficients) - 1
        self.polynomial = [c << (bits * (degree - k)) for k, c in enumerate(coefficients)]

    def above(self, point: int) -> int:
        """How many roots are above ``point``: the sign changes of the coefficients around it."""
        shifted = list(self.polynomial)
        for done in range(len(shifted) - 1):
            for k in range(len(shifted) - 2, done - 1, -1):
                shifted[k] += point * shifted[k + 1]
        signs = [c > 0 for c in shifted if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def _sign(self, point: int) -> int:
        value = 0
        for c in reversed(self.polynomial):
            value = value * point + c
        return (value > 0) - (value < 0)

    def largest(self, number: int, top: int) -> tuple[int, int, int]:
        """The ``number``-th largest root of those up to ``top``, and the first and last number of the roots equal to it."""
        low, high, more, fewer = -1, top, len(self.polynomial) - 1, 0
        while high - low > 1:
            middle = (low + high) // 2
            if more - fewer == 1:  # a single root between them: the sign at the middle tells its side
                sign = self._sign(middle)
                above = more if sign and (sign > 0) == (more % 2 == 0) else fewer
            else:
                above = self.above(middle)
            if above >= number:
                low, more = middle, above
            else:
                high, fewer = middle, above
        return high, fewer + 1, more


def _solved(matrix: np.ndarray, right: np.ndarray, bits: int) -> np.ndarray:
    """The solution of ``matrix @ x = right * 2^bits`` in long integers, by elimination."""
    rows = np.concatenate([matrix, right], axis=1)
    size = len(matrix)
    for k in range(size):
        pivot = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, pivot]] = rows[[pivot, k]]
        rows[k, k] = rows[k, k] or 1
        factor = (rows[k + 1 :, k] << bits) // rows[k, k]
        rows[k + 1 :, k:] -= factor[:, None] * rows[k, None, k:] >> bits
    found = np.zeros_like(right)
    for k in reversed(range(size)):
        found[k] = ((rows[k, size:] << bits) - rows[k, k + 1 : size] @ found[k + 1 :]) // rows[k, k]
    return found


def _directions(columns: np.ndarray) -> np.ndarray:
    """Orthonormal columns that span the same space."""
    scale = np.abs(columns).max(axis=0).tolist()
    return np.linalg.qr(np.array([[float(Fraction(x, s or 1)) for x, s in zip(row, scale)] for row in columns.tolist()]))[0]


def components(matrix: list[list[int]], coefficients: list[int], numbers: Iterator[int]) -> Iterator[tuple[int, Fraction, np.ndarray]]:
    """``number, eigenvalue, unit eigenvector`` of an integer covariance, numbered from 1 by falling eigenvalue.

    Components without variance are left out. Equal eigenvalues share one orthonormal set of vectors.
    """
    size, trace = len(matrix), sum(row[k] for k, row in enumerate(matrix))
    variances = size - next((k for k, c in enumerate(coefficients) if c), size)  # the rank: a root 0 leaves the lowest coefficients 0
    bits = max(0, PRECISION - trace.bit_length())
    roots = Roots(coefficients, bits)
    for number in numbers:
        if number > min(variances, size):
            continue
        root, first, last = roots.largest(number, trace << bits)
        near = root + (1 << 40)  # equally far from all equal roots, and still very close
        shifted = np.array([[(value << bits) - (near if i == j else 0) for j, value in enumerate(row)] for i, row in enumerate(matrix)], object)
        start = np.random.default_rng(size).integers(-(1 << 30), 1 << 30, (size, last - first + 1))
        for _ in range(2):
            vectors = _directions(_solved(shifted, np.array(start.tolist(), object), PRECISION + 64))
            start = np.rint(vectors * (1 << 53)).astype(np.int64)
        yield number, Fraction(root, 1 << bits), vectors[:, number - first]
