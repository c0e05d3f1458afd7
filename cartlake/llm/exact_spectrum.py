"""Largest eigenvalues and eigenvectors of an integer matrix, from its characteristic polynomial.

The matrix is symmetric and has no negative eigenvalue.  Its polynomial is computed exactly: a
reduction to Hessenberg form modulo each of many primes gives the coefficients' remainders, and
the Chinese remainder theorem the coefficients.  All roots are real, so the sign changes of the
shifted polynomial count the roots above any point; bisection by these counts isolates each root
to hundreds of bits.  Inverse iteration in fixed-point integers then finds the null space of the
matrix less the root.

The work depends on the matrix's size only.  The remainders, which take most of it, can be
computed prime by prime in different places.
"""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np

# Bits of a root behind the binary point, and of the numbers in the elimination.
ROOT_BITS = 160
SOLVE_BITS = 320


def primes(count: int) -> list[int]:
    """The largest primes below 2**31; products of two remainders then fit into 63 bits."""
    span = 64 * count + 1024
    first = (1 << 31) - span
    prime = np.ones(span, dtype=bool)
    for q in range(2, 46341):
        prime[-first % q:: q] = False
    return (first + np.flatnonzero(prime)[::-1][:count]).tolist()


def needed_primes(matrix: np.ndarray) -> list[int]:
    """Primes whose product exceeds the range of every coefficient.

    Coefficients are elementary symmetric functions of the eigenvalues, which are not negative
    and sum up to the trace.
    """
    d = len(matrix)
    bound = (2 + int(np.trace(matrix)) // d) ** d * 2
    chosen = primes(bound.bit_length() // 30 + 1)
    if math.prod(chosen) <= bound:
        raise AssertionError("too few primes")
    return chosen


def remainders(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo ``p``, from the highest power down."""
    h = (matrix % p).astype(np.int64)
    d = len(h)
    for m in range(1, d - 1):
        filled = np.flatnonzero(h[m:, m - 1])
        if not len(filled):
            continue
        i = m + int(filled[0])
        h[[m, i]] = h[[i, m]]
        h[:, [m, i]] = h[:, [i, m]]
        factors = h[m + 1:, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1:] = (h[m + 1:] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1:] * factors % p).sum(axis=1)) % p
    # Row k holds the polynomial of the leading k x k block, from the lowest power up.
    poly = np.zeros((d + 1, d + 1), dtype=np.int64)
    poly[0, 0] = 1
    for m in range(d):
        poly[m + 1, 1:] = poly[m, :-1]
        weights = np.zeros(m + 1, dtype=np.int64)
        product = 1
        for k in range(m, -1, -1):
            weights[k] = int(h[k, m]) * product % p
            product = product * int(h[k, k - 1]) % p if k else 0
        poly[m + 1] = (poly[m + 1] - (weights[:, None] * poly[: m + 1] % p).sum(axis=0)) % p
    return poly[d, ::-1]


def coefficients(found: dict[int, np.ndarray]) -> list[int]:
    """The signed coefficients from their remainders modulo each prime."""
    product = math.prod(found)
    terms = [(values.tolist(), product // p * pow(product // p, -1, p))
             for p, values in found.items()]
    out = []
    for k in range(len(terms[0][0])):
        value = sum(values[k] * unit for values, unit in terms) % product
        out.append(value - product if 2 * value > product else value)
    return out


def _roots_above(poly: list[int], point: int) -> int:
    """How many roots lie above ``point``, counted with multiplicity."""
    shifted = list(poly)
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += point * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _positive_at(poly: list[int], point: int) -> bool:
    value = 0
    for c in poly:
        value = value * point + c
    return value > 0


def largest_roots(poly: list[int], count: int) -> list[Fraction]:
    """The largest positive roots with their multiplicity, each to ``ROOT_BITS`` binary places."""
    scaled = [c << (ROOT_BITS * k) for k, c in enumerate(poly)]
    top = -scaled[1]  # the sum of the roots
    out = []
    for k in range(min(count, _roots_above(scaled, 0))):
        low, high, above_low, above_high = 0, top, len(poly), 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:  # isolated: the polynomial changes its sign there
                above = above_high + (_positive_at(scaled, middle) == (above_high % 2 == 1))
            else:
                above = _roots_above(scaled, middle)
            if above > k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        out.append(Fraction(high, 1 << ROOT_BITS))
    return out


def null_vectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """Orthonormal eigenvectors of the roots, one a row."""
    trace, d = int(np.trace(matrix)), len(matrix)
    rng, found = random.Random(1), []
    for root in roots:
        system = np.array([[(int(v) << SOLVE_BITS) // trace for v in row] for row in matrix],
                          dtype=object)
        system[range(d), range(d)] -= int(root / trace * (1 << SOLVE_BITS))
        start = [rng.randrange(1 << 64) << (SOLVE_BITS - 64) for _ in range(d)]
        vector = np.array(start, dtype=object)
        for _ in range(2):
            vector = _unit(_solve(system, _apart(vector, found)), found)
        found.append(vector)
    return np.array([[float(Fraction(int(v), 1 << SOLVE_BITS)) for v in row] for row in found]
                    ).reshape(len(found), d)


def _apart(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for other in others:
        vector = vector - (other * ((vector * other).sum() >> SOLVE_BITS) >> SOLVE_BITS)
    return vector


def _unit(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """The vector at right angles to the others, with length 1."""
    vector = _scaled(_apart(_scaled(vector), others))
    return _scaled(_apart(vector, others))


def _scaled(vector: np.ndarray) -> np.ndarray:
    return (vector << SOLVE_BITS) // max(1, math.isqrt(int((vector * vector).sum())))


def _solve(system: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Elimination with pivots; a vanishing pivot counts as the smallest number there is."""
    rows = np.column_stack([system, right])
    d = len(right)
    for k in range(d):
        i = max(range(k, d), key=lambda r: abs(rows[r, k]))
        rows[[k, i]] = rows[[i, k]]
        rows[k, k] = rows[k, k] or 1
        factors = (rows[k + 1:, k] << SOLVE_BITS) // rows[k, k]
        rows[k + 1:, k:] -= factors[:, None] * rows[k, k:] >> SOLVE_BITS
    out = np.zeros(d, dtype=object)
    for k in range(d - 1, -1, -1):
        rest = (rows[k, k + 1: d] * out[k + 1:]).sum() >> SOLVE_BITS if k + 1 < d else 0
        out[k] = ((rows[k, d] - rest) << SOLVE_BITS) // rows[k, k]
    return out
