"""Quality rules as weak supervision.

Each rule looks at one trait of a text and votes good or bad, or abstains. No rule is
trusted outright: expectation-maximisation estimates how often each is right from how
they agree over the whole corpus, and a document is kept by its posterior probability
of being good. Only the counts of distinct vote patterns leave the executors; their
number depends on the rules, not on the documents.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import text as T

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Rule: (counted trait, what it is divided by, votes good up to, votes bad from).
#: Between the two limits, and on texts without words, a rule abstains.
RULES = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.1),
    "few letters": ("n_marks", "word_chars", 0.1, 0.2),
    "shouting": ("n_upper", "n_bytes", 0.06, 0.2),
    "exclamations": ("n_exclaim", "n_words", 0.05, 0.2),
    "repeated phrases": ("n_repeat_words", "n_words", 0.1, 0.3),
    "repeated lines": ("n_dup_lines", "n_lines", 0.1, 0.3),
    "stuttering": ("n_echo", "n_words", 0.05, 0.2),
}

#: The chance that a rule that votes calls a text bad, for good and for bad texts, before any data.
BELIEF = (0.01, 0.27)


def vote_patterns(signals: dict[str, np.ndarray]) -> np.ndarray:
    """All rules' votes per text as one number: a base-3 digit per rule (0 bad, 1 abstains, 2 good)."""
    marks = sum(signals[n] for n in ("n_symbols", "n_digits", "n_stops", "n_exclaim"))
    signals = signals | {"n_marks": marks}
    code = np.zeros(len(signals["n_words"]), dtype=np.int64)
    for k, (trait, unit, good, bad) in enumerate(RULES.values()):
        share = signals[trait] / np.maximum(signals[unit], 1)
        vote = np.where(share <= good, 2, np.where(share >= bad, 0, 1))
        code += np.where(signals["n_words"] == 0, 1, vote) * 3**k
    return code


def digits(patterns: np.ndarray) -> np.ndarray:
    """The votes in each pattern, one column per rule."""
    return patterns[:, None] // 3 ** np.arange(len(RULES)) % 3


def estimate_accuracies(counts: np.ndarray, iterations: int = 200, strength: float = 50.0) -> tuple[np.ndarray, np.ndarray]:
    """Fit the rules' reliability to the number of texts with each vote pattern.

    Given the class, rules vote independently, and abstaining says nothing. Estimation
    starts from ``BELIEF`` and keeps it as ``strength`` pseudo-texts, so a small or
    one-sided corpus can't swap the classes. Returns the posterior of "good" for every
    possible pattern, and the chance of a bad vote per class (good, bad) and rule.
    """
    votes = digits(np.arange(3 ** len(RULES)))
    bad, good = votes == 0, votes == 2
    chance, share = np.repeat(np.array(BELIEF)[:, None], len(RULES), axis=1), 0.8
    for _ in range(iterations):
        fit = bad @ np.log(chance).T + good @ np.log(1 - chance).T
        odds = fit[:, 0] - fit[:, 1] + np.log(share / (1 - share))
        posterior = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        for c, weight in enumerate((posterior * counts, (1 - posterior) * counts)):
            chance[c] = (weight @ bad + strength * BELIEF[c]) / (weight @ (bad | good) + strength)
        share = (posterior @ counts + 0.8 * strength) / (counts.sum() + strength)
    return posterior, chance


def base_failed(signals: dict[str, np.ndarray]) -> np.ndarray:
    """Fewer than 50 words, or over half of the words in 3-word windows that the text repeats."""
    n = signals["n_words"]
    return (n < MIN_WORDS) | (100 * signals["n_repeat_words"] > MAX_REPEAT_PERCENT * n)


def fit_rules(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The posterior of "good" per vote pattern, estimated from all documents that
    pass the base test; those that fail it are decided, and their votes would only
    teach the rules to find them again."""

    def run(part: pa.Array) -> pa.Array:
        s = T.signals(part)
        return pa.array(np.where(base_failed(s), -1, vote_patterns(s)))

    pattern = F.arrow_udf(T.by_slices(run), "long")
    found = docs.select(pattern(text).alias("pattern")).groupBy("pattern").count().where("pattern >= 0").collect()
    counts = np.zeros(3 ** len(RULES))
    for row in found:
        counts[row["pattern"]] = row["count"]
    return estimate_accuracies(counts)[0]


def verdict(posterior: np.ndarray, text: str | Column = "text", keep_from: float = 0.5) -> Column:
    """A struct per text: its exact counts, ``posterior``, ``base_failed`` and ``kept``.

    ``posterior``: probability of a good text. ``kept``:
    not ``base_failed`` and ``posterior`` at least ``keep_from``. A null text has no words.
    """
    counted = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def run(part: pa.Array) -> pa.Array:
        s = T.signals(part)
        quality = posterior[vote_patterns(s)]
        failed = base_failed(s)
        columns = {n: s[n] for n in counted} | {
            "posterior": quality, "base_failed": failed, "kept": ~failed & (quality >= keep_from)
        }
        return pa.StructArray.from_arrays([pa.array(v) for v in columns.values()], names=list(columns))

    kind = ", ".join(f"{n} long" for n in counted) + ", posterior double, base_failed boolean, kept boolean"
    return F.arrow_udf(T.by_slices(run), kind)(text)


def judge(docs: DataFrame) -> DataFrame:
    """One row per document with its counts and verdict; see :func:`verdict`."""
    return docs.select("doc_id", verdict(fit_rules(docs)).alias("rules")).select("doc_id", "rules.*")


def keep_judged_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their columns unchanged."""
    return docs.where(verdict(fit_rules(docs)).getField("kept"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of all documents."""
    return judge(spark.read.parquet(os.path.join(data_dir, "documents.parquet")))
