"""Text probability from a hashed maximum-entropy model.

A word's probability is that of its class given the words before it, times its share in
the class. The class softmax adds up weights of n-gram and skip features, hashed into
small tables; frequent words are classes of their own, the others are classed by their
ending. Shares come from counts over the whole training text. Training runs wherever
the text is: each task makes gradient updates to its own copy, and copies are averaged.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import text as T
from attrition.llm.quality import held_out
from attrition.session import cut_lineage

#: Words that are classes of their own, and classes of the other words.
SINGLE, SHARED = 48, 16
CLASSES = SINGLE + SHARED
#: Rows of each feature table: the start of a text, frequent words, then word endings.
KNOWN_CONTEXTS, ENDINGS = 3071, 1024
CONTEXTS = 1 + KNOWN_CONTEXTS + ENDINGS
#: Features: the word before, the two before, and skips to the second and third word before.
FEATURES = 4
#: Counts of this many most frequent words go to every task; the others are joined.
FREQUENT = 1 << 19
BATCH, RATE = 4096, 0.5

_END = np.uint64(0x5E4D)


def tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, ending) of each word in lower case (A-Z only) and of one end per text."""
    w = T.words(text, lower=True)
    last = w.start + w.length - 1
    ending = w.raw[last].astype(np.int64) * 256 + np.where(w.length > 1, w.raw[last - 1], 0)
    at = np.arange(len(w.row)) + w.row
    n = len(w.row) + w.rows
    row, hashed, tail = np.empty(n, np.int64), np.full(n, _END, np.uint64), np.zeros(n, np.int64)
    row[at], hashed[at], tail[at] = w.row, w.hashed, (T.mix(ending) % np.uint64(ENDINGS)).astype(np.int64)
    is_end = np.ones(n, bool)
    is_end[at] = False
    row[is_end] = np.arange(w.rows)
    return row, hashed, tail


def count_words(docs: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts; words are known by their 64-bit hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            for a, n in T.slices(text):
                _, hashed, ending = tokens(text.slice(a, n))
                order = np.argsort(hashed)
                hashed, ending = hashed[order], ending[order]
                first = np.flatnonzero(np.diff(hashed, prepend=hashed[0] + np.uint64(1)))
                columns = [hashed[first].view(np.int64), ending[first].astype(np.int32), np.diff(first, append=len(hashed))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "ending", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, ending int, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT):
    """The words with the highest counts by falling count: all above some count, and at most ``most``."""
    sizes = counts.groupBy("n").agg(F.count("*").alias("words")).toArrow().to_pandas().sort_values("n", ascending=False)
    above = sizes["n"][sizes["words"].cumsum() <= most]
    chosen = counts.where(F.col("n") >= (int(above.min()) if len(above) else 1 << 62)).toArrow().to_pandas()
    return chosen.sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def lexicon_of(frequent, by_ending) -> SimpleNamespace:
    """Counts and ranks of the frequent words, and how much text each class covers.

    ``frequent``: word, ending, n by falling n. ``by_ending``: ending, n, distinct of all words.
    """
    words = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    mass = np.zeros(SHARED)
    np.add.at(mass, by_ending["ending"].to_numpy() % SHARED, by_ending["n"] + 0.5 * by_ending["distinct"])
    top = frequent[:SINGLE]
    np.subtract.at(mass, top["ending"].to_numpy() % SHARED, top["n"] + 0.5)
    single = np.ones(SINGLE)
    single[: len(top)] = top["n"] + 0.5
    return SimpleNamespace(
        words=words[order], counts=frequent["n"].to_numpy()[order], rank=order,
        mass=np.log10(np.concatenate([single, np.maximum(mass, 0) + 0.5])),
    )


def look_up(lexicon: SimpleNamespace, hashed: np.ndarray, ending: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(count or -1 if not frequent, class, context code) of each token."""
    rank, count = np.full(len(hashed), FREQUENT), np.full(len(hashed), -1)
    if len(lexicon.words):
        at = np.minimum(np.searchsorted(lexicon.words, hashed), len(lexicon.words) - 1)
        known = lexicon.words[at] == hashed
        rank, count = np.where(known, lexicon.rank[at], rank), np.where(known, lexicon.counts[at], count)
    group = np.where(rank < SINGLE, rank, SINGLE + ending % SHARED)
    return count, group, np.where(rank < KNOWN_CONTEXTS, 1 + rank, 1 + KNOWN_CONTEXTS + ending)


def contexts(row: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The feature rows of each token, from the words before it in the same text."""
    before = np.zeros((3, len(row)), np.int64)
    for k in range(3):
        same = row[k + 1 :] == row[: len(row) - k - 1]
        before[k, k + 1 :] = np.where(same, code[: len(row) - k - 1], 0)
    pair = (before[0] * 31 + before[1] * 1021) % CONTEXTS
    return np.stack([before[0], pair, before[1], before[2]])


def class_logits(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    total = weights[0, features[0]]
    for f in range(1, FEATURES):
        total += weights[f, features[f]]
    return total


def log_softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def update(weights: np.ndarray, energy: np.ndarray, seen: np.ndarray, features: np.ndarray, group: np.ndarray) -> None:
    """One gradient step on a batch, in place; step sizes shrink with the gradients a row has had."""
    slope = np.exp(log_softmax(class_logits(weights, features)))
    slope[np.arange(len(group)), group] -= 1
    for f in range(FEATURES):
        order = np.argsort(features[f].astype(np.uint16), kind="stable")
        rows = features[f][order]
        first = np.flatnonzero(np.diff(rows, prepend=-1))
        total = np.add.reduceat(slope[order], first, axis=0)
        rows, times = rows[first], np.diff(first, append=len(order))
        energy[f, rows] += (total * total).mean(axis=1)
        seen[f, rows] += times
        weights[f, rows] -= (RATE / np.sqrt(energy[f, rows] + 1e-6))[:, None] * total / np.sqrt(CLASSES)


def train(docs: DataFrame, lexicon, weights: np.ndarray | None = None) -> np.ndarray:
    """One round of distributed training over all texts, from ``weights`` or zero.

    Every task goes through its texts once. A table row's average weighs the copies by
    how often they met it. Copies are added up in a tree, two at a time.
    """
    shape = (FEATURES, CONTEXTS, CLASSES)
    start = np.zeros(shape, np.float32) if weights is None else weights

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, energy, seen = start.copy(), np.zeros(shape[:2], np.float32), np.zeros(shape[:2], np.float32)
        for batch in batches:
            text = batch.column("text")
            for a, n in T.slices(text):
                row, hashed, ending = tokens(text.slice(a, n))
                _, group, code = look_up(lexicon.value, hashed, ending)
                features = contexts(row, code)
                for at in range(0, len(row), BATCH):
                    update(own, energy, seen, features[:, at : at + BATCH], group[at : at + BATCH])
        if seen.any():
            yield pa.RecordBatch.from_pydict({"sums": [(own * seen[:, :, None]).tobytes()], "seen": [seen.tobytes()]})

    def load(r) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(r["sums"], np.float32), np.frombuffer(r["seen"], np.float32)

    none = (np.zeros(1, np.float32), np.zeros(1, np.float32))
    add = lambda x, y: (x[0] + y[0], x[1] + y[1])
    sums, seen = docs.select("text").mapInArrow(run, "sums binary, seen binary").rdd.map(load).treeAggregate(none, add, add)
    if seen.size == 1:
        return start
    seen = seen.reshape(shape[:2])[:, :, None]
    return np.where(seen > 0, sums.reshape(shape) / np.maximum(seen, 1), start).astype(np.float32)


def score(docs: DataFrame, rounds: int = 1) -> DataFrame:
    """Log10 probabilities of all texts: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Learns from the documents outside the held-out fifth. ``base_score`` ignores context:
    (count + 0.5) / (N + 0.5 (V + 1)) per token. A null text is empty, but still ends.
    """
    context = docs.sparkSession.sparkContext
    out = held_out(F.col("doc_id"), 5, 1)
    training = docs.where(~out)
    counts = cut_lineage(count_words(training))
    frequent = frequent_words(counts)
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).toPandas()
    total, distinct = int(by_ending["n"].sum()), int(by_ending["distinct"].sum())
    lexicon = context.broadcast(lexicon_of(frequent, by_ending))
    weights = None
    for _ in range(rounds):
        weights = train(training, lexicon, weights)
    shared = context.broadcast(weights)

    def run(text: pa.Array) -> pa.Array:
        row, hashed, ending = tokens(text)
        count, group, code = look_up(lexicon.value, hashed, ending)
        features, chance = contexts(row, code), np.empty(len(row))
        for at in range(0, len(row), BATCH):
            part = slice(at, at + BATCH)
            chosen = log_softmax(class_logits(shared.value, features[:, part]))
            chance[part] = np.take_along_axis(chosen, group[part, None], 1)[:, 0]
        add = lambda v: np.bincount(row, v, len(text))
        common = count >= 0
        rare = np.flatnonzero(~common)
        edges = np.searchsorted(row[rare], np.arange(len(text) + 1))
        columns = {
            "n_tokens": np.bincount(row, minlength=len(text)),
            "n_common": add(common).astype(np.int64),
            "common": add(np.where(common, np.log10(np.maximum(count, 0) + 0.5), 0.0)),
            "classes": add(chance / np.log(10) - lexicon.value.mass[group]),
            "rare": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(hashed[rare].view(np.int64))),
        }
        return pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))

    kind = "n_tokens long, n_common long, common double, classes double, rare array<long>"
    scored = cut_lineage(docs.select(
        "doc_id", out.alias("held_out"), F.monotonically_increasing_id().alias("_row"), F.arrow_udf(T.by_slices(run), kind)("text").alias("s")
    ).select("doc_id", "held_out", "_row", "s.*"))
    found = (
        scored.select("_row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
        .groupBy("_row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_logs"), F.count("n").alias("_known"))
    )
    logs = F.col("common") + F.coalesce("_logs", F.lit(0.0))
    return scored.join(found, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_common") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (logs + F.col("classes")).alias("score"),
    )


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of all documents' texts."""
    return score(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
