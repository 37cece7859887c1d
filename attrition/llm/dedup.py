"""Near-duplicate documents by dart-throwing MinHash.

A text is the set of its five-word shingles. Every shingle throws darts at a wall: they
arrive one after another, each into one coordinate of the signature, at times that only
depend on the shingle. The earliest dart of a coordinate is the same for two texts with
the probability of their (weighted) Jaccard similarity. A text throws a fixed number of
darts in all, however long it is. Texts that agree in a band of coordinates are candidates,
their true similarity decides, and links join them into classes.

A bucket of texts that agree in a band may be large, so its members are first compared with
a few of them only. That joins nearly all that belong together. What is left apart within a
bucket is then compared exactly, by way of the rarest shingles.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.llm import text as T
from attrition.llm.columns import set_aside
from attrition.llm.graph import components
from attrition.session import cut_lineage

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: 24 bands of 5 coordinates find a pair of similarity 0.8 with probability 0.99993.
BANDS, BAND_SIZE = 24, 5
#: Members of a band's bucket are first compared with its most connected texts, so many of them.
PIVOTS = 3
#: Up to this many document ids are broadcast to pick their texts; more are joined.
BROADCAST_IDS = 2_000_000


def shingles(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of the distinct shingles; a text of fewer words, but some, is one shingle."""
    w = T.words(text)
    at, key = w.windows(SHINGLE_WORDS)
    n = np.bincount(w.row, minlength=w.rows)
    short = np.flatnonzero((n[w.row] < SHINGLE_WORDS) & (np.diff(w.row, prepend=-1) != 0))
    whole = np.array([T.mix(w.hashed[i : i + n[w.row[i]]], 11).sum() for i in short], dtype=np.uint64)
    row, key = np.concatenate([w.row[at], w.row[short]]), np.concatenate([key, whole])
    order = np.lexsort((key, row))
    row, key = row[order], key[order]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (key[1:] != key[:-1])
    return row[first], key[first]


def signatures(
    row: np.ndarray, element: np.ndarray, rows: int, size: int = BANDS * BAND_SIZE, weight: np.ndarray | None = None
) -> np.ndarray:
    """The arrival time of each coordinate's earliest dart, one line per row; infinite without elements.

    Darts at an element of weight w hit the wall at heights up to w. The wall is cut into
    layers [0, 1), [1, 2), [2, 4), ...; a layer's darts arrive as a Poisson process whose
    rate is the layer's height, and those above w miss.
    """
    weight = np.ones(len(row)) if weight is None else weight
    mass = np.bincount(row, weight, rows)
    best = np.full(rows * size, np.inf)
    until = size * (np.log(size) + 2) / np.maximum(mass, 1e-12)  # leaves a coordinate empty with probability e^-2 / size
    todo = mass > 0
    while todo.any():
        use = todo[row]
        low, high = 0.0, 1.0
        while len(live := np.flatnonzero(use & (weight > low))):
            r, seed, w = row[live], T.mix(element[live], int(high)), weight[live]
            time, throw = np.zeros(len(live)), 0
            while len(r):
                throw += 1
                drawn = T.mix(seed, throw)
                time = time - np.log(((drawn >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)) / (high - low)
                alive = time <= until[r]
                r, seed, w, time, drawn = r[alive], seed[alive], w[alive], time[alive], T.mix(drawn[alive], 5)
                height = low + (high - low) * (drawn >> np.uint64(32)).astype(float) / (1 << 32)
                hit = slice(None) if high == 1.0 and (w >= 1).all() else height < w
                place = r * size + ((drawn & np.uint64(0xFFFFFFFF)) % np.uint64(size)).astype(np.int64)
                np.minimum.at(best, place[hit], time[hit])
            low, high = high, high * 2
        todo &= np.isinf(best.reshape(rows, size)).any(axis=1)
        until[todo] *= 2
    return best.reshape(rows, size)


def _band_keys(part: pa.Array) -> pa.Array:
    """(number of shingles, a hash per band) of each text; no hashes for a text without words."""
    row, element = shingles(part)
    n = np.bincount(row, minlength=len(part))
    lines = signatures(row, element, len(part)).view(np.uint64).reshape(len(part), BANDS, BAND_SIZE)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(part), BANDS)).copy()
    for k in range(BAND_SIZE):
        keys = T.mix(keys ^ lines[:, :, k], k)
    edges = np.concatenate([[0], np.cumsum(np.where(n > 0, BANDS, 0))])
    bands = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(keys[n > 0].ravel().view(np.int64)))
    return pa.StructArray.from_arrays([pa.array(n, pa.int64()), bands], names=["n", "bands"])


def _shingle_sets(part: pa.Array) -> pa.Array:
    row, key = shingles(part)
    edges = np.searchsorted(row, np.arange(len(part) + 1))
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array((key >> np.uint64(32)).astype(np.uint32).view(np.int32)))


def bucket_members(texts: DataFrame) -> DataFrame:
    """(key, node, n, members): the buckets of ``texts`` (node, n, bands) that hold more than one text."""
    banded = texts.select("node", "n", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    return cut_lineage(banded.join(shared, "key"))


def alike(n: str, m: str) -> Column:
    """Whether sets of ``n`` and ``m`` elements can be similar enough at all."""
    return F.least(n, m) >= SIMILARITY * F.greatest(n, m)


def candidates(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of bucket members worth comparing first, without listing all pairs of a bucket.

    Every member of a bucket is paired with the bucket's ``PIVOTS`` members that share most
    buckets with others: copies drift apart, but stay near the text they come from.
    """
    ties = members.groupBy("node").agg(F.sum("members").alias("ties"))
    ranked = members.join(ties, "node").withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("ties"), "node"))
    )
    pivots = ranked.where(F.col("rank") <= PIVOTS).select("key", F.col("node").alias("pivot"), F.col("n").alias("pivot_n"))
    return (
        members.join(pivots, "key").where((F.col("node") != F.col("pivot")) & alike("n", "pivot_n"))
        .select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct()
    )


def missed(docs: DataFrame, members: DataFrame, found: DataFrame) -> DataFrame:
    """Pairs (a, b) that may link components (node, component) which still share a bucket.

    Two sets of similarity 0.8 have more than four fifths of the larger one's elements in
    common, so they meet within the rarest fifth of each. Shingles that only one component
    uses come first in that order and lead to no pair: a text with a fifth of its own
    words needs no comparison at all. The first shingle that two texts share in this order
    must also leave enough behind it in both, so texts of equal length meet within a ninth.
    """
    placed = members.join(found, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    split = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    loose = cut_lineage(placed.join(split, "key", "left_semi").select("node", "component").distinct())
    sets = shingle_sets(docs, loose.select("node")).join(loose, "node")
    used = cut_lineage(sets.select("node", "component", F.size("set").alias("n"), F.explode("set").alias("shingle")))
    shared = (
        used.groupBy("shingle").agg(F.count("*").alias("uses"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high").select("shingle", "uses")
    )
    text = Window.partitionBy("node")
    own = F.col("n") - F.count("*").over(text)
    rank = own + F.row_number().over(text.orderBy("uses", "shingle"))
    rare = cut_lineage(
        used.join(shared, "shingle").withColumn("rank", rank)
        .where(F.col("rank") <= F.col("n") - F.ceil(SIMILARITY * F.col("n")) + 1)
        .select("shingle", "node", "component", "n", (F.col("n") - F.col("rank") + 1).alias("left"))
    )
    other = rare.select("shingle", F.col("node").alias("b"), F.col("component").alias("other"), F.col("n").alias("m"), F.col("left").alias("left_b"))
    enough = F.least("left", "left_b") * (1 + SIMILARITY) >= SIMILARITY * (F.col("n") + F.col("m")) - 1e-6
    return (
        rare.join(other, "shingle")
        .where((F.col("node") > F.col("b")) & (F.col("component") != F.col("other")) & alike("n", "m") & enough)
        .select(F.col("node").alias("a"), "b").distinct()
    )


def shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, set) of the documents whose id is among the distinct ``nodes``."""
    side = F.broadcast(nodes) if nodes.count() <= BROADCAST_IDS else nodes
    found = docs.select(F.col("doc_id").alias("node"), "text").join(side, "node", "left_semi")
    return found.select("node", F.arrow_udf(T.by_slices(_shingle_sets), "array<int>")("text").alias("set")).dropDuplicates(["node"])


def similar(docs: DataFrame, pairs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """The ``pairs`` (a, b) of document ids whose shingle sets have a Jaccard similarity of ``least`` or more."""
    pairs = cut_lineage(pairs)
    sets = cut_lineage(shingle_sets(docs, cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct())))
    common = F.size(F.array_intersect("x", "y"))
    return (
        pairs.join(sets.select(F.col("node").alias("b"), F.col("set").alias("y")), "b")
        .join(sets.select(F.col("node").alias("a"), F.col("set").alias("x")), "a")
        .where(common >= least * (F.size("x") + F.size("y") - common)).select("a", "b")
    )


def text_key() -> Column:
    """A hash that tells texts apart; null for a null text."""
    return F.when(F.col("text").isNotNull(), F.xxhash64("text"))


def classes(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, class_key, class_id, kept) per row: its near-duplicate class, and whether it stands for it.

    Equal texts share a class; so do texts linked by a similarity of 0.8 or more, directly
    or through others. Texts without words are only equal to each other; a null text is
    equal to none. ``class_id`` is the smallest id of the class, null if it has no id, and
    ``class_key`` tells classes apart even where different texts share an id. One row of a
    class is ``kept``: one with that id.
    """
    marked = cut_lineage(docs.select(
        "doc_id", text_key().alias("text_key"), F.monotonically_increasing_id().alias("row"),
        F.arrow_udf(T.by_slices(_band_keys), "n long, bands array<long>")("text").alias("s"),
    ).select("doc_id", "text_key", "row", "s.*"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "row")
    texts = cut_lineage(
        marked.where("text_key is not null").groupBy(F.col("text_key").alias("node"))
        .agg(F.min(order).alias("first"), F.first("n").alias("n"), F.first("bands").alias("bands"))
    )
    keyed = docs.where("text is not null").select(text_key().alias("doc_id"), "text")
    members = bucket_members(texts.select("node", "n", "bands"))
    found = cut_lineage(components(similar(keyed, candidates(members))))
    component = texts.select("node", "first").join(found, "node", "left").select(
        "node", "first", F.coalesce("component", "node").alias("component")
    )
    late = similar(keyed, missed(keyed, members, found))
    for end in ("a", "b"):
        late = late.join(component.select(F.col("node").alias(end), F.col("component").alias(f"{end}_in")), end)
    joined = components(late.select(F.col("a_in").alias("a"), F.col("b_in").alias("b")))
    named = component.join(joined.select(F.col("node").alias("component"), F.col("component").alias("larger")), "component", "left")
    named = cut_lineage(named.select(F.col("node").alias("text_key"), "first", F.coalesce("larger", "component").alias("class_key")))
    chosen = named.groupBy("class_key").agg(F.min("first").alias("first"))
    named = named.drop("first").join(chosen, "class_key")
    return marked.select("doc_id", "text_key", "row").join(named, "text_key", "left").select(
        "doc_id", "text_key", "class_key", F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("class_id"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
    )


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate class, the one with the smallest id, with its columns unchanged.

    Documents are told apart by id and text. Of rows that repeat both, one stays.
    """
    rows = classes(docs).where("text_key is not null").groupBy("doc_id", "text_key")
    found = cut_lineage(rows.agg(F.max("kept").alias("kept"), F.count("*").alias("rows")).where("not kept or rows > 1"))
    plain, own = set_aside(docs, ("doc_id", "text"))

    def pick(chosen: DataFrame, how: str) -> DataFrame:
        side = chosen.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        side = F.broadcast(side) if chosen.count() <= BROADCAST_IDS else side
        return plain.join(side, F.col("doc_id").eqNullSafe(F.col("_id")) & (text_key() == F.col("_key")), how)

    single, again = pick(found, "left_anti"), found.where("kept")
    rest = single if again.isEmpty() else single.unionByName(pick(again, "left_semi").dropDuplicates(["doc_id", "text"]))
    return rest.select(*own)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of all documents."""
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    return classes(docs).select("doc_id", "class_id", "kept")
