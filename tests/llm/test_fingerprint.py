"""Piecewise hashing against a plain byte-by-byte version, and on edited texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from attrition.llm import fingerprint as P
from attrition.llm import text as T

from tests.llm.test_text_operators import ODD, make_words


def plain_pieces(data: bytes, level: int) -> list[bytes]:
    """Cut after every byte whose last seven bytes hash to a number ending in ``level`` zeros."""
    out, start = [], 0
    for i in range(len(data)):
        seen = (b"\0" * 6 + data)[i : i + 7]
        hashed = int(T.mix(np.array([int.from_bytes(seen, "little")], np.uint64))[0])
        if hashed % (1 << level) == 0:
            out.append(data[start : i + 1])
            start = i + 1
    return out + [data[start:]] * (start < len(data))


def plain_distance(a: list, b: list) -> int:
    """Edit distance with insertions and deletions, by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], last if x == y else 1 + min(row[j], row[j - 1])
    return row[-1]


def symbols(signature: str) -> list[str]:
    return [signature[i : i + 2] for i in range(0, len(signature), 2)]


def test_pieces_equal_a_plain_cut():
    texts = ODD + [make_words(i, n) for i, n in enumerate((3, 12, 60, 300, 2500))]
    known = {}
    for t, found in zip(texts, P.fingerprints(pa.array(texts)).to_pylist()):
        data = (t or "").encode()
        size, fine, coarse = found.split(":")
        level = int(size).bit_length() - 1
        assert level == P.LEAST_LEVEL or len(plain_pieces(data, level - 1)) > P.MAX_PIECES - 1
        for pieces, signature in ((plain_pieces(data, level), fine), (plain_pieces(data, level + 1), coarse)):
            assert len(symbols(signature)) == len(pieces) <= P.MAX_PIECES
            for piece, symbol in zip(pieces, symbols(signature)):
                assert known.setdefault(piece, symbol) == symbol  # a piece has the same symbol wherever it stands


def test_likeness_equals_edit_distance():
    rng = np.random.default_rng(5)
    made = ["".join(rng.choice(["AA", "AB", "BA", "zz"], n)) for n in (0, 1, 5, 30, 63, 64, 64)]
    a, b = zip(*[(x, y) for x in made for y in made])
    for x, y, found in zip(a, b, P.signature_likeness(list(a), list(b))):
        total = len(x + y) // 2
        assert np.isclose(found, 1 - plain_distance(symbols(x), symbols(y)) / total if total else 1)


def test_edited_texts_stay_alike(spark):
    base = [make_words(i, 400, 5000) for i in range(30)]
    edited = [t[:600] + " a new passage " + t[650:] for t in base]
    rows = [(i, t, e, base[i - 1]) for i, (t, e) in enumerate(zip(base, edited))] + [(99, None, "", "x"), (100, "x", "x", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, edited string, other string")
    prints = frame.select("doc_id", *[P.fingerprint(c).alias(c) for c in ("text", "edited", "other")])
    got = {r.doc_id: r for r in prints.select("doc_id", P.likeness("text", "edited").alias("near"), P.likeness("text", "other").alias("far")).collect()}
    assert all(got[i].near > 0.8 and got[i].far < 0.1 for i in range(30))
    assert got[99].near == 1 and got[100].near == 1 and got[99].far == 0 == got[100].far
    assert prints.limit(0).select(P.likeness("text", "other")).count() == 0


def test_missing_fingerprints_have_no_likeness():
    assert P.compare(pa.array(["4:AA:AA", None, "4::"]), pa.array([None, None, "4::"], pa.string())).to_pylist() == [None, None, 1.0]
    assert P.compare(pa.array(["4:AA:BB", "4:AA:BB", "4:AA:BB"]), pa.array(["8:BB:CC", "16:BB:CC", "2:ZZ:AA"])).to_pylist() == [1, 0, 1]
