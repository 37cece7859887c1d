"""Keyed randomness: draws from a hash of (seed, salt, key).

Draws depend only on the seed and the row's key, never on row order or
partitioning, so reruns and retried tasks reproduce them exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_32 = 4294967296.0


def _digest(seed: int, salt: str, *keys: Column) -> Column:
    parts = [F.lit(str(seed)), F.lit(salt)] + [k.cast("string") for k in keys]
    return F.md5(F.concat_ws("|", *parts))


def order_key(seed: int, salt: str, *keys: Column) -> Column:
    """A hex string whose ascending order is a seeded pseudo-random permutation."""
    return F.substring(_digest(seed, salt, *keys), 1, 16)


def uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A uniform draw in (0, 1) from the first 32 bits of the digest."""
    h = F.conv(F.substring(_digest(seed, salt, *keys), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(_TWO_32)


def normal(seed: int, salt: str, *keys: Column) -> Column:
    """A standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, salt + ":u1", *keys)
    u2 = uniform(seed, salt + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


_TWO_53 = float(2**53)


def fast_uniform(seed: int, salt: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) from 53 bits of xxhash64; for bulk draws (bootstrap weights)."""
    h = F.xxhash64(F.lit(seed), F.lit(salt), *keys)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_TWO_53)


def poisson_from_uniform(u: Column, max_k: int = 14) -> Column:
    """Invert the Poisson(1) CDF at a uniform ``u`` (pass a column reference, not an
    expression, so the draw is computed once per row)."""
    cdf, term, acc = [], math.exp(-1.0), 0.0
    for k in range(max_k):
        acc += term
        cdf.append(acc)
        term /= k + 1
    return sum((u > F.lit(p)).cast("int") for p in cdf)


def poisson_one(seed: int, salt: str, *keys: Column, max_k: int = 14) -> Column:
    """A Poisson(1) draw by inverting its CDF at a keyed uniform."""
    return poisson_from_uniform(uniform(seed, salt, *keys), max_k)
