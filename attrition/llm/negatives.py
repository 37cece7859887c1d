"""Hard negatives for contrastive training, found by scanning embeddings dimension by dimension.

For an anchor and each of its nearest rows of the same label, a hard negative is a row of
another label whose score comes close to the positive's without reaching it. Rows lie in
blocks, stored by dimension. An anchor reads a block's dimensions in descending order of
its own magnitudes. What the unread ones can still add is bounded by their smallest and
largest values in the block, so rows that can't reach the wanted range any more drop out of
the candidate bitmap before all dimensions are read. Scores of the rest are exact.

Anchors are dealt in groups and rows in blocks; every pair of a group and a block is one
small task, whatever the size of the table or of a label.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attrition.session import cut_lineage

#: Rows in a block and anchors in a group, on average.
BLOCK_ROWS, GROUP_ANCHORS = 8192, 1024
#: Components are multiplied by this and rounded down, so that scores are whole numbers.
SCALE = 256
#: Dimensions read between two looks at the bounds.
STRIDE = 8


class Block:
    """Vectors stored by dimension, with each dimension's smallest and largest value."""

    def __init__(self, vectors: pa.ChunkedArray, width: int):
        self.columns = np.ascontiguousarray(whole_numbers(vectors, width).T)
        self.low, self.high = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(
        self, query: np.ndarray, bitmap: np.ndarray, needed: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """(positions, scores) of the rows in ``bitmap`` that ``needed`` keeps to the end.

        ``needed`` gets the least and the most that each candidate's score can be and
        marks those that may still matter.
        """
        order = np.argsort(-np.abs(query), kind="stable")
        ends = np.stack([query * self.low, query * self.high])[:, order]
        # What the dimensions from each place on can add at least and at most.
        least, most = (np.append(np.cumsum(e[::-1])[::-1], 0.0) for e in (ends.min(axis=0), ends.max(axis=0)))
        at = np.flatnonzero(bitmap)
        score = np.zeros(len(at))
        for k, d in enumerate(order, 1):
            score += query[d] * self.columns[d].take(at)
            if k % STRIDE == 0 or k == len(order):
                keep = needed(score + least[k], score + most[k])
                if not keep.all():
                    at, score = at[keep], score[keep]
        return at, score


def whole_numbers(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Scaled components rounded down, a line per vector; shorter vectors are filled with zeros."""
    vectors = vectors.combine_chunks()
    length = np.asarray(pc.list_value_length(vectors), dtype=np.int64)
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < length[:, None]] = np.asarray(pc.list_flatten(vectors), dtype=np.float64)
    return np.floor(SCALE * out)


def _highest(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps what can be among the ``k`` highest scores."""

    def needed(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        return most >= np.partition(least, -k)[-k] if len(least) > k else np.ones(len(least), bool)

    return needed


def _highest_within(k: int, low: np.ndarray, high: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps what can be among the ``k`` highest scores of any window from ``low`` to ``high``.

    The windows rise together. So ``k`` scores that surely lie in the lowest window lie in
    every other one too, or else above all rows that they beat there.
    """

    def needed(least: np.ndarray, most: np.ndarray) -> np.ndarray:
        sure = least[(least >= low[0]) & (most <= high[0])]
        bar = max(low[0], np.partition(sure, -k)[-k]) if len(sure) >= k else low[0]
        return (most >= bar) & (least <= high[-1])

    return needed


def _width(*tables: pa.Table) -> int:
    return max(pc.max(pc.list_value_length(t["embedding"])).as_py() or 0 for t in tables)


def _first(score: np.ndarray, name: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores; ties go to the smaller id."""
    return np.lexsort((row, name, -score))[:k]


FOUND = "anchor long, target long, id long, row long, score long"


def _table(parts: list[tuple]) -> pa.Table:
    """Search results (anchor, target, ids, rows, scores) as one table."""
    sizes = [len(p[2]) for p in parts]
    whole = lambda k: np.concatenate([np.asarray(p[k], dtype=np.int64) for p in parts]) if parts else np.zeros(0, np.int64)
    heads = [np.repeat(np.array([p[k] for p in parts], dtype=np.int64), sizes) for k in (0, 1)]
    return pa.table([*heads, whole(2), whole(3), whole(4)], names=["anchor", "target", "id", "row", "score"])


def _search_positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each anchor's ``k`` best other rows of its label within a block."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return _table([])
        width = _width(rows, anchors)
        block, queries = Block(rows["embedding"], width), whole_numbers(anchors["embedding"], width)
        label, name, row = (rows[c].to_numpy() for c in ("label", "vec_id", "row"))
        found = []
        for query, own, own_label in zip(queries, anchors["row"].to_pylist(), anchors["label"].to_pylist()):
            at, score = block.scan(query, (label == own_label) & (row != own), _highest(k))
            best = _first(score, name[at], row[at], k)
            found.append((own, -1, name[at[best]], row[at[best]], score[best]))
        return _table(found)

    return run


def _search_negatives(k: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The ``k`` best rows of other labels within a block, for each anchor and target score."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        if not len(rows) or not len(anchors):
            return _table([])
        width = _width(rows, anchors)
        block, queries = Block(rows["embedding"], width), whole_numbers(anchors["embedding"], width)
        label, name, row = (rows[c].to_numpy() for c in ("label", "vec_id", "row"))
        found = []
        columns = (anchors[c].to_pylist() for c in ("row", "label", "targets"))
        for query, own, own_label, targets in zip(queries, *columns):
            # A score s is wanted if low% of the target <= s <= high% of it; below zero that leaves nothing.
            targets = np.array(sorted({t for t in targets if t >= 0}), dtype=np.int64)
            if not len(targets):
                continue
            start, end = -(-low * targets // 100), high * targets // 100
            at, score = block.scan(query, label != own_label, _highest_within(k, start, end))
            for target, a, b in zip(targets, start, end):
                inside = np.flatnonzero((score >= a) & (score <= b))
                best = inside[_first(score[inside], name[at[inside]], row[at[inside]], k)]
                found.append((own, target, name[at[best]], row[at[best]], score[best]))
        return _table(found)

    return run


def _search(rows: DataFrame, anchors: DataFrame, blocks: int, groups: int, function: Callable) -> DataFrame:
    """Run ``function`` on every pair of a block of ``rows`` and a group of ``anchors``."""
    dealt = lambda n: F.pmod(F.xxhash64("row"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("block", dealt(blocks)).withColumn("group", every(groups))
    # Anchors are rows too; new names for their columns tell the two sides apart.
    renamed = anchors.select([F.col(c).alias(c) for c in anchors.columns])
    right = renamed.withColumn("group", dealt(groups)).withColumn("block", every(blocks))
    return left.groupBy("block", "group").cogroup(right.groupBy("block", "group")).applyInArrow(function, FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest scores over all blocks for each anchor and target, with their ``rank``."""
    order = Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchor: Column | str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """The hardest allowed negatives of every anchor and positive.

    ``vectors``: ``vec_id``, ``embedding`` and ``label``; other columns are ignored. Rows
    with a null label, a null vector, or a component that is null or not finite take no
    part. ``anchor`` is the condition that makes a row an anchor. A score is the inner
    product of two vectors of whole numbers, exact up to 2**53; missing components count
    as zero. Repeated rows are rows of their own. Ties go to the smaller ``vec_id``.

    An anchor's positives are its ``positives`` highest scores among other rows of its
    label. For each, the result has the ``negatives`` highest scores among rows of other
    labels from ``low`` to ``high`` percent of the positive's score: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = cut_lineage(
        vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(whole).select(
            F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("vec_id"),
            F.col("label").cast("long").alias("label"), "embedding",
            F.coalesce(F.expr(anchor) if isinstance(anchor, str) else anchor, F.lit(False)).alias("anchor"),
        )
    )
    size = rows.agg(F.count("*").alias("rows"), F.count_if("anchor").alias("anchors")).first()
    blocks, groups = max(1, -(-size["rows"] // BLOCK_ROWS)), max(1, -(-size["anchors"] // GROUP_ANCHORS))
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    near = cut_lineage(_best(_search(rows, anchors, blocks, groups, _search_positives(positives)), positives))
    targets = near.groupBy(F.col("anchor").alias("row")).agg(F.collect_set("score").alias("targets"))
    hard = _best(_search(rows, anchors.join(targets, "row"), blocks, groups, _search_negatives(negatives, low, high)), negatives)
    positive = near.select("anchor", F.col("score").alias("target"), F.col("id").alias("positive_id"))
    return (
        hard.join(positive, ["anchor", "target"])
        .join(anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id")), "anchor")
        .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), F.col("target").alias("positive_score"),
                F.col("score").alias("negative_score"))
    )
