"""Exact integer matrix products out of fast float32 ones.

A residue number system stands for an integer by its remainders modulo several
small primes.  Remainders are small enough for float32 products to be exact, and
the products' remainders give back the exact signed integer.
"""

from __future__ import annotations

import math

import numpy as np

# Columns multiplied before remainders are taken anew; float32 is exact up to 2**24.
INNER, EXACT = 1024, 1 << 24


def _is_prime(n: int) -> bool:
    return n > 2 and all(n % k for k in range(2, math.isqrt(n) + 1))


def chosen_primes(width: int, largest: int) -> list[int]:
    """The fewest odd primes for products of ``width`` columns whose values lie within ``largest`` of 0."""
    most = 2 * math.isqrt((EXACT - 1) // max(1, min(width, INNER))) + 1
    primes, product = [], 1
    for prime in filter(_is_prime, range(most, 2, -1)):
        if product > 2 * largest:
            break
        primes.append(prime)
        product *= prime
    return primes


def _centred(values: np.ndarray, prime: int) -> np.ndarray:
    """Remainders between ``-prime / 2`` and ``prime / 2``."""
    return (values + prime // 2) % prime - prime // 2


def residues(values: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """Component matrices of an integer matrix, one for each prime."""
    return [_centred(values, prime).astype(np.float32) for prime in primes]


def multiply(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Exact ``int64`` products of the rows of two matrices, each given by its residues."""
    total, weight, digits = None, 1, []
    for k, prime in enumerate(primes):
        rest = np.zeros((len(a[k]), len(b[k])), np.int32)
        for i in range(0, a[k].shape[1], INNER):
            rest = _centred(rest + (a[k][:, i : i + INNER] @ b[k][:, i : i + INNER].T).astype(np.int32), prime)
        # The remainder less what earlier digits account for, over the product of earlier primes.
        for earlier, digit in zip(primes, digits):
            rest = _centred((rest - digit) * pow(earlier, -1, prime), prime)
        digits.append(rest)
        part = rest.astype(np.int64) * weight
        total = part if total is None else total + part
        weight *= prime
    return total
