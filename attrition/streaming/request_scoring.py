"""Score the request log as a stream: validate, score, quarantine, exactly once.

The log is read with an explicit schema. Replayed deliveries repeat the whole row,
received time included. By default replays are dropped exactly: the state keeps
every request_id seen (in the RocksDB state store, so it lives on executor disk
rather than the JVM heap), and a request that arrives long after newer ones is
still scored once. Each output is a file sink with its own checkpoint, which
gives exactly-once output across restarts: a rerun on the same folders resumes
where the last one stopped.

:func:`run_current_risk` keeps only each customer's newest score and needs no state store.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from attrition.operators import requests as RQ
from attrition.operators import scoring as S
from attrition.sources.records import UNKNOWN_ID
from attrition.sources.tables import SCHEMAS, table_path

KEEP = ("received_at",)


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def request_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """The request log as a stream; ``path`` is a folder of Parquet files or one file."""
    reader = spark.readStream.schema(SCHEMAS["scoring_requests"])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def deduplicated(stream: DataFrame) -> DataFrame:
    """Each request_id once, however late a delivery comes: the state keeps every id."""
    return stream.dropDuplicates(["request_id"])


def _append_available(df: DataFrame, out_dir: str, name: str) -> StreamingQuery:
    """Start appending what is available now to ``out_dir``/``name``, exactly once across restarts."""
    return (
        df.writeStream.format("parquet")
        .option("path", os.path.join(out_dir, name))
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", name))
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def run_request_scoring(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Process every request available now into ``out_dir``/scored and ``out_dir``/quarantine.

    Replays are dropped and bodies read and checked once, into ``out_dir``/checked, from
    which both outputs are streamed.
    """
    if spark.conf.get(STATE_STORE, None) in (None, ""):
        spark.conf.set(STATE_STORE, ROCKSDB)
    model = S.load_model(spark, data_dir)
    requests = deduplicated(request_stream(spark, table_path(data_dir, "scoring_requests")))
    checked = RQ.checked_requests(requests, (*KEEP, "body")).withColumn("body", F.when(~F.col("accepted"), F.col("body")))
    _append_available(checked, out_dir, "checked").awaitTermination()
    records = spark.readStream.schema(checked.schema).parquet(os.path.join(out_dir, "checked"))
    outputs = {
        "scored": RQ.score_checked(records, model, KEEP),
        "quarantine": records.filter("NOT accepted").select("request_id", "record_index", "sent_customer_id", "errors", "body", *KEEP),
    }
    for q in [_append_available(df, out_dir, name) for name, df in outputs.items()]:
        q.awaitTermination()
    return {name: os.path.join(out_dir, name) for name in outputs}


#: A customer's scores in order of age: the greatest is the newest.
SCORES = (
    "received_at timestamp, request_id long, record_index int, churn_probability double, risk_tier string, model_version string"
)
SCORE_FIELDS = [field.split()[0] for field in SCORES.split(", ")]


def newest_scores(scored: DataFrame) -> DataFrame:
    """One row per customerID, from its latest request; replays and older requests change nothing."""
    newest = F.max(F.struct(*SCORE_FIELDS)).alias("newest")
    return scored.groupBy("customerID").agg(newest).select("customerID", "newest.*")


def run_current_risk(spark: SparkSession, data_dir: str, out_dir: str, max_files: int | None = None) -> str:
    """Bring each known customer's current score up to date with the request log.

    Every micro-batch appends the newest score of each customer in it to ``out_dir``/changes.
    The newest of those counts when reading, so neither the order of requests nor a batch
    that is written twice after a crash matters, and no request ids are kept. At the end the
    table with one row per customer is written to a new folder below ``out_dir``/current,
    whose path is returned.
    """
    model, changes = S.load_model(spark, data_dir), os.path.join(out_dir, "changes")

    def append(batch: DataFrame, _: int) -> None:
        scored = RQ.score_checked(RQ.checked_requests(batch.dropDuplicates(["request_id"]), KEEP), model, KEEP)
        newest_scores(scored.where(F.col("customerID") != UNKNOWN_ID)).write.mode("append").parquet(changes)

    # An empty log leaves an empty table.
    spark.createDataFrame([], f"customerID string, {SCORES}").write.mode("append").parquet(changes)
    (
        request_stream(spark, table_path(data_dir, "scoring_requests"), max_files).writeStream.foreachBatch(append)
        .option("checkpointLocation", os.path.join(out_dir, "_checkpoints", "current"))
        .trigger(availableNow=True).start().awaitTermination()
    )
    current = os.path.join(out_dir, "current", uuid.uuid4().hex[:12])
    newest_scores(spark.read.parquet(changes)).write.parquet(current)
    return current
