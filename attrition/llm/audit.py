"""How document filters overlap: what each removes at each place in a filtering order.

Which filter gets the credit for a removed document depends on the order in which filters
run. Every document's failures form a mask, one bit per filter. The masks of each part of
the corpus are counted in Spark, which leaves at most ``2 ** filters`` rows per part, and
become a decision diagram: a level per filter, a low edge for passing it, a high edge for
failing it, and counts at the ends. Following the low edges from the root is what filtering
does: the weight below each high edge is what that step removes. Two neighbouring levels
can be swapped without touching the others, so one diagram walks through all orders.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrition.llm import text as T
from attrition.session import cut_lineage

MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_UPPER_PERCENT = 10
SYMBOLS = b"#$%&*|"

#: Seven filters have 5,040 orders; the result grows with their factorial.
MAX_FILTERS = 7


class Diagram:
    """A decision diagram over failure masks whose ends hold counts.

    ``order`` lists the filters from the root down. A node is (low child, high child);
    equal nodes are stored once, and every path visits every level.
    """

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int, width: int):
        self.order = list(range(filters))
        self.nodes: list[tuple[int, int] | None] = []
        self.weights: list[np.ndarray] = []
        self._known: dict = {}
        self._nothing = (0,) * width
        self.root = self._build(counts, 0, 0)

    def _build(self, counts: dict[int, tuple[int, ...]], level: int, mask: int) -> int:
        if level == len(self.order):
            return self._end(counts.get(mask, self._nothing))
        return self._node(self._build(counts, level + 1, mask), self._build(counts, level + 1, mask | 1 << level))

    def _end(self, weight: tuple[int, ...]) -> int:
        if weight not in self._known:
            self._known[weight] = self._add(None, np.array(weight, dtype=np.int64))
        return self._known[weight]

    def _node(self, low: int, high: int) -> int:
        key = ("node", low, high)
        if key not in self._known:
            self._known[key] = self._add((low, high), self.weights[low] + self.weights[high])
        return self._known[key]

    def _add(self, node: tuple[int, int] | None, weight: np.ndarray) -> int:
        self.nodes.append(node)
        self.weights.append(weight)
        return len(self.nodes) - 1

    def swap(self, level: int) -> None:
        """Exchange the filters of ``level`` and the level below it."""

        def rebuilt(node: int, above: int) -> int:
            low, high = self.nodes[node]
            if above:
                return self._node(rebuilt(low, above - 1), rebuilt(high, above - 1))
            (both_pass, upper_passes), (lower_passes, both_fail) = self.nodes[low], self.nodes[high]
            return self._node(self._node(both_pass, lower_passes), self._node(upper_passes, both_fail))

        self.root = rebuilt(self.root, level)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(filter, weight removed, weight kept) along the path that passes every filter."""
        node = self.root
        for name in self.order:
            node, failed = self.nodes[node]
            yield name, self.weights[failed], self.weights[node]


def swaps_through_all_orders(n: int) -> Iterator[int]:
    """Positions whose swaps with the next one, done in turn, visit every order of ``n`` things once."""
    if n < 2:
        return
    leftwards = True
    for inner in [*swaps_through_all_orders(n - 1), None]:
        yield from range(n - 2, -1, -1) if leftwards else range(n - 1)
        if inner is not None:
            yield inner + leftwards
        leftwards = not leftwards


def _audit_part(filters: Sequence[str], marks: Sequence[str]):
    """The function that turns one part's mask counts into its steps in all orders."""
    size, names = len(filters), ["n", *marks]

    def run(counted: pa.Table) -> pa.Table:
        rows = counted.to_pylist()
        counts = {r["mask"]: tuple(r[n] for n in names) for r in rows}
        diagram = Diagram(counts, size, len(names))
        orders = [(list(diagram.order), list(diagram.steps()))]
        for level in swaps_through_all_orders(size):
            diagram.swap(level)
            orders.append((list(diagram.order), list(diagram.steps())))
        fails = [sum(c[0] for m, c in counts.items() if m >> f & 1) for f in range(size)]
        credit = [0] * size
        for _, steps in orders:
            for f, removed, _ in steps:
                credit[f] += int(removed[0])
        out = []
        for order, steps in orders:
            named = "".join(filters[f] for f in order)
            for step, (f, removed, kept) in enumerate(steps, 1):
                lost = {f"{mark}_lost": int(removed[k]) for k, mark in enumerate(marks, 1)}
                out.append({
                    "part": rows[0]["part"], "filter_order": named, "step": step, "filter": filters[f], "kept": int(kept[0]),
                    "removed": int(removed[0]), "redundant": fails[f] - int(removed[0]),
                    "unique_fails": counts.get(1 << f, (0,))[0], **lost, "shapley": credit[f],
                })
        kinds = {"part": pa.string(), "filter_order": pa.string(), "step": pa.int32(), "filter": pa.string()}
        return pa.Table.from_pylist(out, pa.schema([(c, kinds.get(c, pa.int64())) for c in out[0]]))

    return run


def audit_filters(failures: DataFrame, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """What each filter does in each order, per part.

    ``failures`` has a column ``part``, a boolean per name in ``filters`` (true: the row
    fails it) and a boolean per name in ``marks`` for rows whose loss matters. Null flags
    count as false and a null part as the empty string; other columns are ignored.

    Returns a row per part, order of the filters (``filter_order``, their names joined)
    and ``step``, with the step's ``filter`` and these row counts: ``kept`` after it,
    ``removed`` by it, ``redundant`` (fail it, but were removed earlier), ``unique_fails``
    (fail this filter only), ``<mark>_lost`` (marked rows among the removed), and
    ``shapley``: what the filter removes, summed over all orders. Without rows there are
    no parts and the result is empty.
    """
    if len(filters) > MAX_FILTERS:
        raise ValueError(f"at most {MAX_FILTERS} filters can be put in all orders")
    flag = lambda name: F.coalesce(F.col(name), F.lit(False)).cast("long")
    mask = sum((flag(name) * (1 << k) for k, name in enumerate(filters)), F.lit(0))
    counted = failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), mask.cast("long").alias("mask")).agg(
        F.count("*").alias("n"), *[F.sum(flag(m)).alias(m) for m in marks]
    )
    lost = "".join(f", {m}_lost long" for m in marks)
    schema = (
        "part string, filter_order string, step int, filter string, kept long, removed long, redundant long, "
        f"unique_fails long{lost}, shapley long"
    )
    return counted.groupBy("part").applyInArrow(_audit_part(filters, marks), schema)


def text_failures(part: pa.Array) -> pa.Array:
    """The filters a text fails by itself: few words, repeated words, many capitals, symbols."""
    w = T.words(part)
    raw, edges = T.utf8(part)
    has = lambda members: np.diff(np.searchsorted(np.flatnonzero(T.byte_table(members)[raw]), edges))
    n = np.bincount(w.row, minlength=w.rows)
    chars = np.asarray(pc.fill_null(pc.utf8_length(part), 0), dtype=np.int64)
    failed = {
        "short": n < MIN_WORDS,
        "repetitive": 100 * _distinct_words(w) < MIN_DISTINCT_PERCENT * n,
        "shouting": 100 * has(bytes(range(65, 91))) > MAX_UPPER_PERCENT * chars,
        "symbols": has(SYMBOLS) > 0,
    }
    return pa.StructArray.from_arrays([pa.array(v) for v in failed.values()], names=list(failed))


def _distinct_words(w: T.Words) -> np.ndarray:
    """How many different words each row has; a row number takes only the bits that it needs."""
    bits = np.uint64(max(w.rows - 1, 1).bit_length())
    key = np.sort((w.row.astype(np.uint64) << (np.uint64(64) - bits)) | (w.hashed >> bits))
    first = np.ones(len(key), bool)
    first[1:] = key[1:] != key[:-1]
    return np.bincount((key[first] >> (np.uint64(64) - bits)).astype(np.int64), minlength=w.rows)


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A row per document: its language as ``part``, the filters it fails and its labels.

    Filters: ``A`` under 100 words, ``B`` under 80% distinct words, ``C`` over 10%
    capitals, ``D`` any of ``#$%&*|``, ``E`` the same text as a document with a smaller
    id. A null text is an empty one. A document without an id is no copy, and rows that
    repeat an id aren't copies of each other. Marks: ``good`` and ``toxic``, as any label
    row of the document says.
    """
    key = F.unhex(F.md5(F.coalesce("text", F.lit(""))))
    judged = F.arrow_udf(T.by_slices(text_failures), "short boolean, repetitive boolean, shouting boolean, symbols boolean")
    # Few bytes a document, kept so that texts are read once.
    rows = cut_lineage(docs.select("doc_id", F.col("lang").alias("part"), key.alias("key"), judged("text").alias("f")))
    # A text's first document is found without gathering its copies, and joined by its own id.
    first = rows.groupBy("key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return rows.join(first, ["doc_id", "key"], "left").join(marks, "doc_id", "left").select(
        "doc_id", "part", F.col("f.short").alias("A"), F.col("f.repetitive").alias("B"), F.col("f.shouting").alias("C"),
        F.col("f.symbols").alias("D"), (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"), "good", "toxic",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove from all documents in each of their 120 orders, per language."""
    docs, labels = (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")) for name in ("documents", "labels"))
    return audit_filters(document_failures(docs, labels), "ABCDE", ["good", "toxic"])
