"""Exact integer matrix products from float32 ones, by residues of small primes.

Modulo a prime small enough, all sums of a product stay below 2^24, where float32
is exact, so a fast float product gives exact residues.  The residues of several
primes determine the signed result by the Chinese remainder theorem.
"""

from __future__ import annotations

import numpy as np

#: Columns multiplied at once; more of them would need smaller primes.
COLUMNS = 4096


def primes_for(columns: int, bound: int) -> list[int]:
    """The largest primes whose residues sum exactly over ``columns``, as many as numbers up to ``bound`` need."""
    half = int((((1 << 24) - 1) / max(1, columns)) ** 0.5)
    out, product, candidate = [], 1, 2 * half + 1
    while product <= 2 * bound:
        if all(candidate % d for d in range(3, int(candidate ** 0.5) + 1, 2)):
            out.append(candidate)
            product *= candidate
        candidate -= 2
    return out


def _balanced(numbers: np.ndarray, prime: int) -> np.ndarray:
    """Residues between -prime/2 and prime/2."""
    rest = numbers % prime
    return np.where(rest > prime // 2, rest - prime, rest)


def _residue_product(a: np.ndarray, b: np.ndarray, prime: int) -> np.ndarray:
    out = None
    for at in range(0, max(1, a.shape[1]), COLUMNS):
        left, right = (_balanced(x[:, at: at + COLUMNS], prime).astype(np.float32) for x in (a, b))
        part = (left @ right.T).astype(np.int32)
        out = part if out is None else (out + part) % prime
    return out


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of ``a`` and ``b`` transposed, for 64-bit integers; OverflowError if it may not fit in those."""
    lengths = [np.sqrt(np.square(x.astype(float)).sum(axis=1)).max(initial=0) for x in (a, b)]
    bound = int(lengths[0] * lengths[1] * (1 + 1e-9)) + 1
    if bound >= 1 << 63:
        raise OverflowError("inner products of these vectors don't fit in 64 bits")
    known: list[tuple[int, np.ndarray]] = []
    for prime in primes_for(min(a.shape[1], COLUMNS), bound):
        # The next digit of the result in the mixed base of the primes, given those before it.
        rest, base = _residue_product(a, b, prime), 1
        for earlier, digit in known:
            rest, base = rest - digit * base % prime, base * earlier % prime
        known.append((prime, _balanced(rest % prime * pow(base, -1, prime), prime)))
    out, base = np.zeros((len(a), len(b)), np.int64), 1
    for prime, digit in known:
        # Only the last 64 bits count: the result fits in them, parts of it may not.
        out, base = out + digit * np.array(base, np.uint64).view(np.int64), base * prime % (1 << 64)
    return out
