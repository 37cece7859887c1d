"""Words, lines and character counts of whole texts, computed on Arrow batches.

Words are maximal runs of characters other than the ASCII white space
``\\x20 \\x09-\\x0D``. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A slice of a batch holds about this many bytes of text, so memory does not grow with row length.
#: Counting words takes some twenty times as much.
SLICE_BYTES = 1 << 20

_MIX = np.uint64(0x9E3779B97F4A7C15)


def slices(text: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive row ranges holding about ``limit`` bytes each; no row is split."""
    if not len(text):
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(text), 0), dtype=np.int64)
    block = np.cumsum(sizes) // limit
    edges = np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(text)]])
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(a), int(b - a)


def by_slices(function: Callable[[pa.Array], pa.Array]) -> Callable[[pa.Array], pa.Array]:
    """Apply ``function`` to slices of a batch and join the results."""

    def run(text: pa.Array) -> pa.Array:
        parts = [function(text.slice(a, n)) for a, n in slices(text)]
        return pa.concat_arrays(parts) if parts else function(text)

    return run


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit finalising hash of integers (two multiply-xorshift steps)."""
    seeded = np.uint64((seed * int(_MIX) + 0x1234567) & 0xFFFFFFFFFFFFFFFF)
    x = values.astype(np.uint64, copy=True) + seeded
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a slice and the row boundaries in them; null texts are empty."""
    text = pc.fill_null(text, "")
    width = np.int64 if pa.types.is_large_string(text.type) else np.int32
    edges = np.frombuffer(text.buffers()[1], dtype=width)[text.offset : text.offset + len(text) + 1].astype(np.int64)
    data = text.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[edges[0] : edges[-1]], edges - edges[0]


def byte_table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SPACE = byte_table(b" \t\n\x0b\x0c\r")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def hash_spans(raw: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Stable 64-bit hashes of byte spans, eight bytes at a time."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(raw) + 1, dtype="<u8", buffer=padded, strides=(1,))
    hashed = mix(length)
    active, at = np.arange(len(start)), 0
    while len(active):
        left = np.minimum(length[active] - at, 8)
        keep = np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - left) * 8).astype(np.uint64)
        hashed[active] = mix(hashed[active] ^ (lanes[start[active] + at] & keep), 3)
        at += 8
        active = active[length[active] > at]
    return hashed


@dataclass
class Words:
    """The words of a slice of texts in order: row, byte span and hash of each."""

    rows: int
    raw: np.ndarray
    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    hashed: np.ndarray

    def per_row(self, marks: np.ndarray) -> np.ndarray:
        """How many marked words each row has."""
        return np.bincount(self.row[marks], minlength=self.rows)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(positions, hashes) of the windows of ``size`` words that stay inside one text."""
        n = len(self.row) - size + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        total = self.hashed[:n].copy()
        for k in range(1, size):
            total *= _MIX
            total ^= total >> np.uint64(29)
            total += self.hashed[k : n + k]
        at = np.flatnonzero(self.row[:n] == self.row[size - 1 :])
        return at, mix(total[at])


def words(text: pa.Array, lower: bool = False) -> Words:
    """Split a slice of texts into hashed words; ``lower`` maps only A-Z to a-z."""
    raw, edges = utf8(text)
    if lower:
        raw = _LOWER[raw]
    space = _SPACE[raw]
    before, after = np.ones(len(raw) + 1, bool), np.ones(len(raw) + 1, bool)
    before[1:], after[:-1] = np.append(space[:-1], True) if len(raw) else True, np.append(space[1:], True) if len(raw) else True
    before[edges[:-1]] = True
    after[np.maximum(edges[1:] - 1, 0)] |= edges[1:] > 0
    start = np.flatnonzero(~space & before[: len(raw)])
    length = np.flatnonzero(~space & after[: len(raw)]) + 1 - start
    row = np.repeat(np.arange(len(text)), np.diff(np.searchsorted(start, edges)))
    return Words(len(text), raw, row, start, length, hash_spans(raw, start, length))


def _distinct(row: np.ndarray, key: np.ndarray, rows: int) -> np.ndarray:
    """How many different keys each row has."""
    tagged = np.sort((mix(key) & np.uint64(0xFFFFFFFFFFF)) | (row.astype(np.uint64) << np.uint64(44)))
    first = np.ones(len(tagged), bool)
    first[1:] = tagged[1:] != tagged[:-1]
    return np.bincount((tagged[first] >> np.uint64(44)).astype(np.int64), minlength=rows)


#: What :func:`signals` returns, in order.
SIGNALS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_echo", "n_lines",
    "n_upper", "n_exclaim", "n_digits", "n_stops", "n_bytes",
)

_CLASSES = {
    "n_symbols": byte_table(b"#*$%&|<>"),
    "n_upper": byte_table(bytes(range(65, 91))),
    "n_exclaim": byte_table(b"!"),
    "n_digits": byte_table(b"0123456789"),
    "n_stops": byte_table(b".,;:?"),
}


def signals(text: pa.Array) -> dict[str, np.ndarray]:
    """Counts over whole texts, as int64 arrays by the names of ``SIGNALS``.

    ``word_chars``: code points in words; ``n_symbols``: characters of ``#*$%&|<>``;
    ``n_dup_lines``: lines with a word that equal an earlier line; ``n_repeat_words``:
    words inside a 3-word window that the text has twice or more; ``n_echo``: words
    equal to the word before.
    """
    w = words(text)
    raw, edges = utf8(text)
    per_row = lambda table: np.diff(np.searchsorted(np.flatnonzero(table[raw]), edges))
    out = {name: per_row(table) for name, table in _CLASSES.items()}
    out["n_words"] = np.bincount(w.row, minlength=w.rows)
    out["n_bytes"] = np.diff(edges)
    out["word_chars"] = np.asarray(pc.fill_null(pc.utf8_length(text), 0), dtype=np.int64) - per_row(_SPACE)

    at, key = w.windows(3)
    key ^= mix(w.row[at], 7)
    ordered = np.sort(key)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    covered = np.zeros(len(w.row), bool)
    if len(twice):
        again = at[twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key]
        for k in range(3):
            covered[again + k] = True
    out["n_repeat_words"] = w.per_row(covered)

    echo = np.zeros(len(w.row), bool)
    echo[1:] = (w.hashed[1:] == w.hashed[:-1]) & (w.row[1:] == w.row[:-1])
    out["n_echo"] = w.per_row(echo)
    out["n_distinct"] = _distinct(w.row, w.hashed, w.rows)

    lists = pc.split_pattern(pc.fill_null(text, ""), "\n")
    line, row = lists.flatten(), np.asarray(pc.list_parent_indices(lists), dtype=np.int64)
    filled = pc.not_equal(pc.ascii_trim_whitespace(line), "")
    codes, row = np.asarray(line.filter(filled).dictionary_encode().indices), row[np.asarray(filled)]
    out["n_lines"] = np.bincount(row, minlength=w.rows)
    out["n_dup_lines"] = out["n_lines"] - _distinct(row, codes, w.rows)
    return {name: out[name].astype(np.int64) for name in SIGNALS}
