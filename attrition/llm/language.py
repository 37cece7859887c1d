"""Language identification by cross-parsing.

For each language, a suffix automaton knows every substring of some labelled text. A new
text is cut greedily into the longest pieces that this text contains; the better two
texts share a language, the longer the pieces and the fewer of them. The language that
needs the fewest pieces, weighed by the cost of naming one, wins.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import text as T
from attrition.llm.quality import held_out

#: Labelled excerpts per language, at most, and characters of each. They bound the model's size.
EXCERPTS, EXCERPT_CHARS = 64, 400
UNDETERMINED = "und"

#: Letters a-z have symbols 0-25, other letters share 27-62 by a hash; everything else is a gap.
_GAP, _END, _SYMBOLS = 26, 63, 64
#: No letter of any script has a code point beyond.
_LETTER_CODES = 1 << 18
#: Texts are parsed in pieces of this many characters, all pieces of a slice at once.
_PIECE = 256


def _symbol_table() -> np.ndarray:
    table = np.full(_LETTER_CODES, _GAP, np.uint8)
    for code in range(_LETTER_CODES):
        letter = chr(code).lower()[0]
        if letter.isalpha():
            table[code] = ord(letter) - 97 if "a" <= letter <= "z" else 27 + ord(letter) % 36
    return table


def symbols(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' symbols without repeated gaps, and the row of each."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "replace"), dtype=np.uint32)
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    out = np.where(points < len(table), table[np.minimum(points, len(table) - 1)], _GAP).astype(np.uint8)
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != _GAP) | (out[:-1] != _GAP) | (row[1:] != row[:-1])
    return out[keep], row[keep]


def automaton(known: np.ndarray) -> np.ndarray:
    """The suffix automaton of ``known`` as a flat table of steps.

    A step from state s over symbol c is at ``s * 64 + c``. It holds the next state's
    offset, doubled, plus 1 if the current piece had to end before c.
    """
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in known.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = link[new] = copy
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
        last = new
    restart = np.ones(_SYMBOLS, np.int32)
    for c, to in step[0].items():
        restart[c] = to * _SYMBOLS * 2 + 1
    table = np.tile(restart, (len(step), 1))
    for s, steps in enumerate(step):
        for c, to in steps.items():
            table[s, c] = to * _SYMBOLS * 2
    table[:, _END] = 0
    return table.ravel()


def count_pieces(codes: np.ndarray, row: np.ndarray, rows: int, tables: list[np.ndarray]) -> np.ndarray:
    """How many pieces each text needs per language.

    Texts are laid out in columns of ``_PIECE`` symbols, so one array step advances all
    columns; a text's result doesn't depend on its neighbours.
    """
    sizes = np.bincount(row, minlength=rows)
    columns = -(-sizes // _PIECE)
    first = np.concatenate([[0], np.cumsum(columns)])
    begin = np.cumsum(sizes) - sizes
    grid = np.full((first[-1], _PIECE), _END, np.uint8)
    grid.ravel()[np.arange(len(codes)) + np.repeat(first[:-1] * _PIECE - begin, sizes)] = codes
    grid = np.ascontiguousarray(grid.T)
    owner = np.repeat(np.arange(rows), columns)
    out = np.zeros((rows, len(tables)))
    for k, table in enumerate(tables):
        state, pieces = np.zeros(first[-1], np.int32), np.ones(first[-1], np.int32)
        for symbol in grid:
            state = table[state + symbol]
            pieces += state & 1
            state >>= 1
        out[:, k] = np.bincount(owner, pieces, rows)
    return out


def learn(excerpts: dict[str, list[str]]) -> dict:
    """A model from text per language: an automaton each, and the bits that naming a piece of it costs."""
    table, names = _symbol_table(), sorted(excerpts)
    known = [symbols([t + " " for t in excerpts[n]], table)[0] for n in names]
    return {
        "symbols": table, "names": names, "tables": [automaton(k) for k in known], "cost": np.log2([len(k) + 2 for k in known]),
    }


def predict(model: dict, text: pa.Array) -> pa.Array:
    """(language, score) per text; null texts, texts without letters and an empty model give ``und``."""
    codes, row = symbols([t or "" for t in text.to_pylist()], model["symbols"])
    letters = np.bincount(row[codes != _GAP], minlength=len(text)) > 0
    if not model["names"]:
        names, score = [UNDETERMINED] * len(text), np.zeros(len(text))
    else:
        bits = count_pieces(codes, row, len(text), model["tables"]) * model["cost"]
        share = np.exp2(-np.minimum((bits - bits.min(axis=1, keepdims=True)) / 4, 60))
        names = [model["names"][b] if ok else UNDETERMINED for b, ok in zip(bits.argmin(axis=1), letters)]
        score = np.where(letters, 1 / share.sum(axis=1), 0.0)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score)], names=["lang_pred", "score"])


def fit_languages(docs: DataFrame, excerpts: int = EXCERPTS, chars: int = EXCERPT_CHARS) -> dict:
    """Learn from labelled documents outside the held-out third.

    Each language gives at most ``excerpts`` pieces of ``chars`` characters, from
    documents and places chosen by a hash of the id. Rows without a language are ignored.
    """
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"), 3, 1)).withColumn("_hash", F.xxhash64("doc_id"))
    chosen = labelled.groupBy("lang", F.pmod("_hash", F.lit(excerpts)).alias("_part")).agg(F.min("_hash").alias("_hash"))
    start = F.pmod(F.col("_hash"), F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    rows = (
        labelled.join(F.broadcast(chosen.select("lang", "_hash")), ["lang", "_hash"]).where("text is not null")
        .select("lang", F.substring("text", start, F.lit(chars)).alias("excerpt")).orderBy("lang", "_hash", "excerpt").collect()
    )
    found: dict[str, list[str]] = {}
    for r in rows:
        found.setdefault(r["lang"], []).append(r["excerpt"])
    return learn(found)


def predicted_language(model: dict, text: str | Column = "text") -> Column:
    """A struct of the predicted language and its score between 0 and 1."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)
    run = T.by_slices(lambda part: predict(shared.value, part))
    return F.arrow_udf(run, "lang_pred string, score double")(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all documents."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    found = predicted_language(fit_languages(docs)).alias("found")
    return docs.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), found).select("doc_id", "held_out", "found.*")
