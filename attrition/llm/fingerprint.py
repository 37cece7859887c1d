"""Fingerprints that stay alike when a document is edited: context-triggered piecewise hashing.

A text is cut into pieces wherever the hash of the last seven bytes ends in enough zeros, so
an edit only moves the cuts around it. Each piece adds one symbol to the fingerprint. The
number of zeros, hence the block size, doubles until at most 64 pieces are left; a second
signature with twice that block size makes neighbouring sizes comparable. Two fingerprints
are as alike as the edit distance of their signatures says.

A fingerprint reads ``block size:signature:signature at twice the size``, with two letters
for each piece.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from attrition.llm import text as T

#: Bytes of context that decide on a cut.
CONTEXT = 7
#: The smallest block size is 2 ** 2 bytes; smaller pieces would make all short texts alike.
LEAST_LEVEL = 2
#: Pieces of a signature; comparing them uses one 64-bit word a text.
MAX_PIECES = 64
#: Texts are hashed about so many bytes at a time; every byte takes a few 64-bit numbers.
SLICE_BYTES = 1 << 19

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2 ** 64
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``, modulo 2 ** 64."""
    steps = np.full(size, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def possible_cuts(raw: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position after it, zeros) of the bytes whose last seven bytes hash to a number ending in zeros.

    A text starts after zeros. Hashes with fewer than ``LEAST_LEVEL`` zeros are left out.
    """
    padded = np.concatenate([np.zeros(CONTEXT - 1, np.uint8), raw, np.zeros(8, np.uint8)])
    context = np.ndarray(len(raw), dtype="<u8", buffer=padded, strides=(1,)) & np.uint64((1 << 8 * CONTEXT) - 1)
    # The first bytes of a text must not see the text before it.
    starts, ends = edges[:-1], edges[1:]
    for k in range(CONTEXT - 1):
        at = (starts + k)[starts + k < ends]
        context[at] &= np.uint64(-(1 << 8 * (CONTEXT - 1 - k)) & 0xFFFFFFFFFFFFFFFF)
    hashed = T.mix(context)
    at = np.flatnonzero(hashed & np.uint64((1 << LEAST_LEVEL) - 1) == 0)
    hashed = hashed[at]
    return at + 1, np.bitwise_count(~hashed & (hashed - np.uint64(1)))


def _signatures(sums: np.ndarray, cuts: np.ndarray, edges: np.ndarray) -> list[str]:
    """One string per text: two letters for each piece between its ``cuts`` (positions after a piece).

    ``sums`` are running sums of byte times power of the position, so that a difference of
    two, moved to the start, is the piece's own polynomial.
    """
    # The end of a text ends its last piece, unless a cut does already.
    ends = np.union1d(cuts, edges[1:][edges[1:] > edges[:-1]])
    starts = np.append(0, ends[:-1])
    piece = T.mix((sums[ends] - sums[starts]) * _powers(_INVERSE, _room(len(sums)))[starts], 13)
    letters = np.empty((len(ends), 2), np.uint8)
    letters[:, 0], letters[:, 1] = _LETTERS[piece >> np.uint64(58)], _LETTERS[(piece >> np.uint64(52)) & np.uint64(63)]
    data = letters.tobytes().decode("ascii")
    place = 2 * np.searchsorted(ends, edges, side="right")
    return [data[a:b] for a, b in zip(place[:-1].tolist(), place[1:].tolist())]


def _room(size: int) -> int:
    """The next power of two, so that slices of nearly equal size share their powers."""
    return 1 << max(size - 1, 1).bit_length()


def _fingerprints(part: pa.Array) -> pa.Array:
    raw, edges = T.utf8(part)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((raw + np.uint64(1)) * _powers(_BASE, _room(len(sums)))[: len(raw)], out=sums[1:])
    cuts, zeros = possible_cuts(raw, edges)
    # Each text's level is the first that leaves room for the piece after the last cut.
    level, left, k = np.full(len(part), -1), cuts, LEAST_LEVEL
    kept = zeros
    while (level < 0).any():
        count = np.diff(np.searchsorted(left, edges, side="right"))
        level[(level < 0) & (count < MAX_PIECES)] = k
        left, kept, k = left[kept > k], kept[kept > k], k + 1
    own = np.repeat(level, np.diff(np.searchsorted(cuts, edges, side="right")))
    fine, coarse = _signatures(sums, cuts[zeros >= own], edges), _signatures(sums, cuts[zeros > own], edges)
    return pa.array([f"{1 << k}:{a}:{b}" for k, a, b in zip(level.tolist(), fine, coarse)], pa.string())


def fingerprints(part: pa.Array) -> pa.Array:
    """The fingerprint of each text; see the module's description."""
    made = [_fingerprints(part.slice(a, n)) for a, n in T.slices(part, SLICE_BYTES)]
    return pa.concat_arrays(made) if made else pa.array([], pa.string())


def fingerprint(text: str | Column = "text") -> Column:
    """The fingerprint of a text. A null text is an empty one; equal texts have equal fingerprints."""
    return F.arrow_udf(fingerprints, "string")(text)


def _symbols(signatures: list[str], fill: int) -> tuple[np.ndarray, np.ndarray]:
    """(number of pieces, a line of their symbols) of each signature, filled up with ``fill``."""
    n = np.array([len(s) // 2 for s in signatures], dtype=np.int64)
    lines = np.full((len(n), MAX_PIECES), fill, np.uint16)
    lines[np.arange(MAX_PIECES) < n[:, None]] = np.frombuffer("".join(signatures).encode("ascii"), "<u2")
    return n, lines


def signature_likeness(a: list[str], b: list[str]) -> np.ndarray:
    """1 - edit distance / total length of paired signatures, with insertions and deletions.

    The distance follows from the longest common subsequence, which is found for all pairs
    at once: one bit per piece of ``a``, one step per piece of ``b``.
    """
    (n, x), (m, y) = _symbols(a, 0), _symbols(b, 1)
    free = np.full(len(n), 0xFFFFFFFFFFFFFFFF, np.uint64)
    for k in range(m.max(initial=0)):
        match = np.packbits(x == y[:, k : k + 1], axis=1, bitorder="little").view("<u8")[:, 0]
        used = free & match
        free = (free + used) | (free - used)
    common = np.bitwise_count(~free).astype(float)
    return np.where(n + m == 0, 1.0, 2 * common / np.maximum(n + m, 1))


def compare(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of paired fingerprints, from 0 to 1; null if one is missing."""
    known = np.asarray(pc.and_(pc.is_valid(a), pc.is_valid(b)))
    sides = [[s.split(":") for s in x.filter(pa.array(known)).to_pylist()] for x in (a, b)]
    left, right = ([(int(s[0]), s[1], s[2]) for s in side] for side in sides)
    found = np.zeros(len(left))
    # Block sizes that are equal, or twice the other's, have a signature of the same size.
    for which, pick in ((1.0, (1, 1)), (1.0, (2, 2)), (2.0, (1, 2)), (0.5, (2, 1))):
        at = [i for i, (x, y) in enumerate(zip(left, right)) if x[0] == which * y[0]]
        if at:
            alike = signature_likeness([left[i][pick[0]] for i in at], [right[i][pick[1]] for i in at])
            found[at] = np.maximum(found[at], alike)
    out = np.full(len(known), np.nan)
    out[known] = found
    return pa.array(out, mask=~known)


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two fingerprints are: 1 for the same pieces, 0 for none in common or for
    block sizes too far apart to compare. Null if one of them is null."""
    return F.arrow_udf(compare, "double")(a, b)
