"""Mix sources to target weights along a training curriculum.

Every source gets a target number of words from its weight, and a schedule that says
how fast training asks for them. Integrating the schedule gives the source's
cumulative demand; inverting that curve turns a document's place in its source into
the moment of training at which it is due. Sorting all sources by that moment gives
one stream whose mix changes over time as scheduled.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attrition.functions.ordered import running_sums
from attrition.llm.columns import set_aside
from attrition.session import cut_lineage

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: How demand moves over training for those weights: -1 falls to nothing, 0 is even, 1 grows from nothing.
TILTS = (-0.5, 0.0, 0.5)
#: Words asked for, as a multiple of the corpus, and how often a source may be repeated.
EPOCHS, MAX_PASSES = 1.5, 2
#: Running sums are taken in this many slots per source, so no source is summed in one task.
SLOTS = 4096

_WORD = "[^\\x20\\x09-\\x0D]+"


def _cycle(values: Sequence[float], number: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (number % len(values) + 1).cast("int"))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, tilts: Sequence[float] = TILTS,
    epochs: float = EPOCHS, max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Per row of ``sizes`` (key, source, source_size): ``target`` words and ``tilt``.

    Sources share ``epochs`` times all words by weight. None gets more than
    ``max_passes`` times its size; the excess goes to the others by weight. Filling
    sources in order of how soon they reach that limit finds the final level directly.
    """
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * float(max_passes)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy((F.col("_limit") / F.col("_weight")), "_number")
    level = (F.col("_all") - F.col("_full")) / F.col("_open")
    return (
        sizes.withColumn("_number", F.row_number().over(by_name) - 1)
        .withColumns({"_weight": _cycle(weights, F.col("_number")), "tilt": _cycle(tilts, F.col("_number")), "_limit": limit})
        .withColumns({
            "_all": F.sum("source_size").over(whole) * float(epochs),
            "_full": F.coalesce(F.sum("_limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
            "_open": F.sum("_weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        })
        .withColumn("_level", F.max(F.when(level * F.col("_weight") <= F.col("_limit"), level)).over(whole))
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
        .drop("_number", "_weight", "_limit", "_all", "_full", "_open", "_level")
    )


def due(share: Column, tilt: Column) -> Column:
    """The moment in [0, 1] at which ``share`` of a source's demand is used up.

    Demand runs at the rate 1 + tilt (2t - 1); its integral t + tilt (t^2 - t) is solved for t.
    """
    return 2 * share / ((1 - tilt) + F.sqrt((1 - tilt) * (1 - tilt) + 4 * tilt * share))


def place(docs: DataFrame, **options) -> DataFrame:
    """Add a struct ``mix`` to each document; an existing column of that name is replaced.

    ``size``: words of the text (null: 0). ``source_size``, ``target``: of its source.
    ``taken``: words the mix takes of the document, repeats counted. ``passes``: for each
    time it is used, the ``position`` in training (0 to 1) and the ``words`` taken; the
    last document of a source may be used in part. Documents without words are never used.
    A null source is a source of its own. Order within a source is a hash of ``doc_id``.
    """
    rows, own = set_aside(docs.drop("mix"), ("doc_id", "source", "text"))
    tagged = rows.withColumns({
        "_size": F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long"),
        "_key": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "_order": F.xxhash64("doc_id"),
    }).withColumn("_slot", F.pmod(F.shiftrightunsigned("_order", 40), F.lit(SLOTS)))

    slots = cut_lineage(tagged.groupBy("_key", "_slot").agg(F.sum("_size").alias("_words"), F.min("source").alias("source")))
    before = Window.partitionBy("_key").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    sources = source_targets(slots.groupBy("_key").agg(F.min("source").alias("source"), F.sum("_words").alias("source_size")), **options)
    offsets = (
        slots.withColumn("_offset", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        .join(sources.drop("source"), "_key")
        .select("_key", "_slot", "_offset", *[F.col(n).alias(f"_{n}") for n in ("source_size", "target", "tilt")])
    )

    inner = Window.partitionBy("_key", "_slot").orderBy("_order", "doc_id", "_size")
    upto = F.sum("_size").over(inner.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = tagged.withColumn("_upto", upto).join(offsets, ["_key", "_slot"])

    def one(k: int) -> Column:
        at = F.lit(k) * F.col("_source_size") + F.col("_offset") + F.col("_upto") - F.col("_size")
        words = F.greatest(F.lit(0), F.least(F.round("_target").cast("long") - at, F.col("_size")))
        share = (at + 0.5) / F.greatest(F.col("_target"), at + 0.5)
        return F.struct(due(share, F.col("_tilt")).alias("position"), words.alias("words"))

    passes = F.filter(F.array(*[one(k) for k in range(options.get("max_passes", MAX_PASSES))]), lambda p: p["words"] > 0)
    mix = F.struct(
        F.col("_size").alias("size"), F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
        F.aggregate("_passes", F.lit(0).cast("long"), lambda total, p: total + p["words"]).alias("taken"),
        F.col("_passes").alias("passes"),
    )
    return placed.withColumn("_passes", passes).select(*own, mix.alias("mix"))


def training_order(placed: DataFrame) -> DataFrame:
    """One row per use of a document, sorted by its ``position`` in training."""
    return (
        placed.select("*", F.explode("mix.passes").alias("_use"))
        .withColumns({"position": F.col("_use.position"), "words_taken": F.col("_use.words")})
        .drop("mix", "_use").orderBy("position", "doc_id")
    )


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents in training order; see :func:`place` and :func:`training_order`."""
    return training_order(place(docs))


def stream_places(docs: DataFrame) -> DataFrame:
    """Where each document comes in the training stream: one row per document, without its text.

    All sources are put into the order in which the schedule asks for them. Besides
    ``doc_id``, ``size``, ``source_size`` and ``target`` this gives ``taken``, the words that
    the stream holds of the document, and ``passes``: for each use its ``position`` in
    training, the number of words in the stream before it (``start``) and its ``words``.
    """
    placed = cut_lineage(place(docs).select("doc_id", "mix")).withColumn("row", F.monotonically_increasing_id())
    uses = placed.select("row", "doc_id", F.inline("mix.passes"))
    slot = F.floor(F.col("position") * SLOTS)
    stream = running_sums(uses, [], [("position", False), ("doc_id", False), ("row", False)], ["words"], [(slot, False)], prefix="upto_")
    use = F.struct("position", (F.col("upto_words") - F.col("words")).alias("start"), "words")
    found = stream.groupBy("row").agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list(use)).alias("passes"))
    return placed.join(found, "row", "left").select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"),
        F.coalesce("passes", F.array().cast(found.schema["passes"].dataType)).alias("passes"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document its size, its source's size and target, and its places in the training stream."""
    return stream_places(spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select("doc_id", "source", "text"))
