"""Find benchmark passages in training documents with a positional inverted index.

The index lists where the benchmark's terms stand in the documents. A passage is looked
up by its rarest term: each of that term's postings, moved back by the term's offset in
the passage, is a possible start. A posting carries the words around it, so the other
terms are intersected at their offsets right there, without another shuffle and without
ever listing the postings of frequent terms.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.session import cut_lineage

#: Words per window.
WINDOW = 13
#: Benchmark terms looked up in one scan of the documents; more terms take more scans.
TERMS_PER_SCAN = 200_000

_BREAKS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def words(text: str | Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, in their original case; null has none."""
    column = F.col(text) if isinstance(text, str) else text
    return F.array_remove(F.split(F.coalesce(column, F.lit("")), _BREAKS), "")


def _lower(column: Column) -> Column:
    """A-Z to a-z and nothing else."""
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The distinct windows of ``size`` words of each item: item_id, phrase, length.

    An item with fewer words, but not none, is one window.
    """
    split = items.select("item_id", F.split(_lower(F.array_join(words("text"), " ")), " ").alias("w")).where("w[0] != ''")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return (
        split.select("item_id", "w", F.explode(starts).alias("at"))
        .select("item_id", F.slice("w", F.col("at"), F.lit(size)).alias("terms")).distinct()
    )


def _occurrences(docs: DataFrame, terms: DataFrame, *keep: Column) -> DataFrame:
    """Where the documents have any of ``terms`` (a bounded table): the term, its place and ``keep``."""
    return (
        docs.select("*", F.posexplode_outer("_words").alias("_at", "_word"))
        .join(F.broadcast(terms), F.lower("_word") == F.col("term")).select("term", "_at", *keep)
    )


def rarest_terms(docs: DataFrame, searched: DataFrame, near: float | None = None) -> DataFrame:
    """Each window with its ``term`` that is rarest in the documents, and the term's ``offset``.

    With ``near``, one row for each of its rarest terms, so many that no place with that
    share of the window's distinct terms can lack them all.
    """
    terms = searched.select(F.explode("terms").alias("term")).select(F.lower("term").alias("term")).distinct()
    texts = docs.select(words("text").alias("_words"))
    counts = cut_lineage(
        terms.join(_in_scans(terms, lambda part: _occurrences(texts, part).groupBy("term").count()), "term", "left")
        .na.fill(0, ["count"])
    )
    each = searched.select("item_id", "terms", F.posexplode("terms").alias("offset", "_word"))
    each = each.join(counts, F.lower("_word") == F.col("term"))
    if near is None:
        rarest = each.groupBy("item_id", "terms").agg(F.min(F.struct("count", "term", "offset")).alias("rarest"))
    else:
        distinct = each.groupBy("item_id", "terms", "_word", "term", "count").agg(F.min("offset").alias("offset"))
        listed = distinct.groupBy("item_id", "terms").agg(F.array_sort(F.collect_list(F.struct("count", "term", "offset"))).alias("all"))
        enough = F.size("all") - F.ceil(near * F.size("all")).cast("int") + 1
        rarest = listed.select("item_id", "terms", F.explode(F.slice("all", 1, enough)).alias("rarest"))
    return rarest.select("item_id", "terms", "rarest.term", "rarest.offset")


def _in_scans(terms: DataFrame, scan) -> DataFrame:
    """Run ``scan`` on blocks of at most about ``TERMS_PER_SCAN`` terms and unite the results."""
    blocks = 1 + terms.count() // TERMS_PER_SCAN
    out = None
    for k in range(blocks):
        part = scan(terms.where(F.pmod(F.xxhash64("term"), F.lit(blocks)) == k) if blocks > 1 else terms)
        out = part if out is None else out.unionAll(part)
    return out


def postings(docs: DataFrame, terms: DataFrame, reach: int = WINDOW - 1) -> DataFrame:
    """The index of ``terms``: term, document, place, and the words up to ``reach`` away.

    A document is known by its id and a hash of its text, so rows that share an id stay apart.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words("text").alias("_words"))
    first = F.greatest(F.col("_at") - reach, F.lit(0))
    around = F.slice("_words", first + 1, F.col("_at") - first + reach + 1)
    return _in_scans(terms, lambda part: _occurrences(
        texts, part, F.col("doc_id"), F.col("text_key"), first.alias("first"), around.alias("around")
    ))


def _places(found: DataFrame) -> DataFrame:
    """Matches (start, exact) without those inexact ones that overlap another match of their window."""
    key, length = ["doc_id", "text_key", "item_id", "terms"], F.size("terms")
    listed = found.groupBy(*key).agg(
        F.collect_set(F.when(F.col("exact"), F.col("start"))).alias("same"),
        F.array_sort(F.collect_set(F.when(~F.col("exact"), F.col("start")))).alias("others"),
    )
    apart = F.filter("others", lambda s: ~F.exists("same", lambda e: F.abs(s - e) < length))
    is_next = lambda kept, s: F.coalesce(s - F.array_max(kept) >= length, F.lit(True))
    first = F.aggregate(apart, F.array().cast("array<int>"), lambda kept, s: F.when(is_next(kept, s), F.array_append(kept, s)).otherwise(kept))
    marked = lambda starts, exact: F.transform(starts, lambda s: F.struct(s.alias("start"), F.lit(exact).alias("exact")))
    return listed.select(*key, F.inline(F.concat(marked(F.col("same"), True), marked(first, False))))


def find(docs: DataFrame, items: DataFrame, near: float | None = None) -> DataFrame:
    """Where windows of ``items`` occur in ``docs``: doc_id, text_key, item_id, start, length, exact.

    With ``near``, also places where at least that share of a window's distinct terms
    stands around one of them in any order; those have ``exact`` false.
    """
    searched = cut_lineage(rarest_terms(docs, cut_lineage(windows(items)), near))
    index = cut_lineage(postings(docs, searched.select("term").distinct()))
    length, start = F.size("terms"), F.col("_at") - F.col("offset")
    phrase = _lower(F.array_join(F.slice("around", F.greatest(start - F.col("first") + 1, F.lit(1)), length), " "))
    exact = (start >= F.col("first")) & (phrase == F.array_join("terms", " "))
    found = index.join(searched, "term")
    if near is None:
        found = found.where(exact)
    else:
        around = F.split(_lower(F.array_join("around", " ")), " ")
        found = found.where(F.size(F.array_intersect("terms", around)) >= near * F.size(F.array_distinct("terms")))
        found = _places(found.select("doc_id", "text_key", "item_id", "terms", start.alias("start"), exact.alias("exact")))
        start, exact = F.col("start"), F.col("exact")
    return found.select("doc_id", "text_key", "item_id", start.alias("start"), length.alias("length"), exact.alias("exact"))


def measure(docs: DataFrame, items: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Contamination per document: doc_id, text_key, n_words, n_hit, items, contaminated.

    A word is hit when it lies inside any exact occurrence of a window. ``items`` are the
    ids of the items found, sorted as text. ``contaminated``: some word is hit and hit
    words are at least ``min_share`` of all. Documents without words have no hits.
    """
    key = ["doc_id", "text_key"]
    end = F.col("start") + F.col("length")
    earlier = Window.partitionBy(*key).orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    hits = (
        find(docs, items)
        .withColumn("fresh", F.greatest(end - F.greatest("start", F.coalesce(F.max(end).over(earlier), F.lit(0))), F.lit(0)))
        .groupBy(*key).agg(
            F.sum("fresh").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
        )
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "n_hit", "items")
    )
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(words("text")).cast("long").alias("n_words"))
    same = sizes["text_key"].eqNullSafe(hits["_key"]) & sizes["doc_id"].eqNullSafe(hits["_id"])
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return sizes.join(hits, same, "left").select(
        *key, "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (n_hit >= min_share * F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, min_share: float = 0.05) -> DataFrame:
    """The documents that aren't contaminated, with their columns unchanged."""
    found = measure(docs, items, min_share).where("contaminated").select("doc_id", "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_key"])
    return docs.join(found, same, "left_anti")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and from which items."""
    read = lambda name: spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
    found = measure(read("documents"), read("benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )
