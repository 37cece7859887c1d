"""Document quality from an additive model with pairwise interactions.

Each feature is cut into bins. Boosting cycles over the features; every step fits a
shallow tree to the log-loss gradients over one feature's bins (or one pair's grid)
and adds it to that feature's lookup table. A score is then a sum of table entries,
so whole batches are scored with a few array additions and every effect can be read
off its table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import text as T

#: Labelled documents used for fitting, at most; chosen by a hash of their id.
MAX_TRAINING_ROWS = 20_000
REJECT_BELOW = 0.3

FEATURES = (
    "log_words", "word_length", "symbols", "upper", "exclaim", "digits", "stops", "repeats", "distinct", "echo",
    "dup_lines", "line_words",
)


def features(text: pa.Array) -> np.ndarray:
    """The model's inputs per text, all from the text alone; an empty or null text gives zeros."""
    s = {k: v.astype(float) for k, v in T.signals(text).items()}
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["n_bytes"], 1)
    return np.stack([
        np.log1p(s["n_words"]), s["word_chars"] / words, s["n_symbols"] / chars, s["n_upper"] / chars,
        s["n_exclaim"] / words, s["n_digits"] / chars, s["n_stops"] / words, s["n_repeat_words"] / words,
        s["n_distinct"] / words, s["n_echo"] / words, s["n_dup_lines"] / np.maximum(s["n_lines"], 1),
        s["n_words"] / np.maximum(s["n_lines"], 1),
    ], axis=1)


@dataclass
class AdditiveModel:
    """Cut points per feature, a lookup table per feature and a grid per interacting pair."""

    cuts: list[np.ndarray]
    base: float
    tables: list[np.ndarray]
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def margin(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        bins = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(self.cuts)]
        for b, table in zip(bins, self.tables):
            total += table[b]
        for i, j, grid in self.pairs:
            total += grid[self.coarse[i][bins[i]], self.coarse[j][bins[j]]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.margin(x), -30, 30)))


def _best_cut(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[float, int]:
    """The gain and place of the best split of binned gradients."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    right_g, right_h = g.sum() - left_g, h.sum() - left_h
    gain = left_g**2 / (left_h + smooth) + right_g**2 / (right_h + smooth) - g.sum() ** 2 / (h.sum() + smooth)
    return (float(gain.max()), int(gain.argmax()) + 1) if len(gain) else (0.0, 0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int, smooth: float) -> np.ndarray:
    """A shallow regression tree over ordered bins, as one value per bin."""
    gain, cut = _best_cut(g, h, smooth) if depth else (0.0, 0)
    if gain <= 1e-9:
        return np.full(len(g), g.sum() / (h.sum() + smooth))
    return np.concatenate([_tree(g[:cut], h[:cut], depth - 1, smooth), _tree(g[cut:], h[cut:], depth - 1, smooth)])


def _grid_tree(g: np.ndarray, h: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """Two-level tree over a grid: cut one axis, then the other axis on each side."""
    best, out = -1.0, np.zeros_like(g)
    for axis in (0, 1):
        a, b = (g, h) if axis == 0 else (g.T, h.T)
        cut = _best_cut(a.sum(1), b.sum(1), smooth)[1]
        halves = [_tree(a[s].sum(0), b[s].sum(0), 1, smooth) for s in (slice(0, cut), slice(cut, None))]
        full = np.concatenate([np.tile(halves[0], (cut, 1)), np.tile(halves[1], (len(a) - cut, 1))])
        gain = float((full * a).sum() - 0.5 * (full**2 * b).sum())
        if gain > best:
            best, out = gain, full if axis == 0 else full.T
    return best, out


def fit_additive(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.1, bins: int = 32, n_pairs: int = 6,
    coarse_bins: int = 8, smooth: float = 5.0,
) -> AdditiveModel:
    """Fit by cyclic boosting: first every feature in turn, then the strongest pairs.

    Without rows the model always answers 0.5; with one class, that class's smoothed rate.
    """
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    levels = np.linspace(0, 1, bins + 1)[1:-1]
    cuts = [np.unique(np.quantile(x[:, j], levels)) if len(x) else np.empty(0) for j in range(x.shape[1])]
    model = AdditiveModel(cuts, float(np.log(share / (1 - share))), [np.zeros(len(c) + 1) for c in cuts])
    if len(np.unique(y)) < 2:
        return model
    binned = [np.searchsorted(c, x[:, j], side="right") for j, c in enumerate(cuts)]
    margin = np.full(len(y), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1.0 / (1.0 + np.exp(-margin))
        return y - p, p * (1 - p)

    for _ in range(rounds):
        for j, b in enumerate(binned):
            g, h = slopes()
            size = len(model.tables[j])
            step = rate * _tree(np.bincount(b, g, size), np.bincount(b, h, size), 2, smooth)
            model.tables[j] += step
            margin += step[b]

    model.coarse = [np.arange(len(t)) * coarse_bins // len(t) for t in model.tables]
    rough = [c[b] for c, b in zip(model.coarse, binned)]
    total = lambda i, j, v: np.bincount(rough[i] * coarse_bins + rough[j], v, coarse_bins**2).reshape(coarse_bins, -1)
    g, h = slopes()
    ranked = sorted(
        ((_grid_tree(total(i, j, g), total(i, j, h), smooth)[0], i, j) for i in range(len(cuts)) for j in range(i)),
        reverse=True,
    )
    model.pairs = [(i, j, np.zeros((coarse_bins, coarse_bins))) for _, i, j in ranked[:n_pairs]]
    for _ in range(rounds // 3):
        for i, j, grid in model.pairs:
            g, h = slopes()
            step = rate * _grid_tree(total(i, j, g), total(i, j, h), smooth)[1]
            grid += step
            margin += step[rough[i], rough[j]]
    return model


def held_out(key: Column, parts: int, part: int) -> Column:
    """Whether crc32 of the key as text falls into ``part`` of ``parts``; false for a null key."""
    return F.coalesce(F.crc32(key.cast("string")) % parts == part, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Learn quality (1 good, 0 bad) from labelled documents outside the held-out fifth.

    At most ``max_rows`` labelled documents are used, those with the smallest hash of
    their id, so the choice doesn't depend on partitioning. Null labels are ignored.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"), 5, 0))
        .select("doc_id", F.col("quality").cast("double").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)
    )
    inputs = F.arrow_udf(lambda text: _as_lists(features, text), "array<double>")
    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", inputs("text").alias("x")).orderBy("doc_id", "quality").toPandas()
    )
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), len(FEATURES))
    return fit_additive(x, rows["quality"].to_numpy(dtype=float))


def _as_lists(function, text: pa.Array) -> pa.Array:
    def run(part: pa.Array) -> pa.Array:
        x = function(part)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()), pa.array(x.ravel()))

    return T.by_slices(run)(text)


def quality_score(model: AdditiveModel, text: str | Column = "text") -> Column:
    """The model's probability that a text is good; null and empty texts are scored as texts without words."""
    score = T.by_slices(lambda part: pa.array(model.score(features(part))))
    return F.arrow_udf(score, "double")(text)


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = REJECT_BELOW) -> DataFrame:
    """Every document with ``held_out``, ``score`` in [0, 1] and ``predicted`` (1 from ``threshold`` up)."""
    model = fit_quality(docs, labels)
    return docs.select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), quality_score(model).alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = REJECT_BELOW) -> DataFrame:
    """The documents that the classifier doesn't reject, with their columns unchanged."""
    model = fit_quality(docs, labels)
    return docs.where(quality_score(model) >= threshold)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents."""
    read = lambda name: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    return score_documents(read("documents"), read("labels"))
