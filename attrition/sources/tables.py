"""Readers of the retention tables, each with an explicit schema (no inference)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from attrition import preset


def _fields(*pairs) -> list[StructField]:
    return [StructField(n, t, True) for n, t in pairs]


S, I, L, D = StringType(), IntegerType(), LongType(), DoubleType()

SCHEMAS: dict[str, StructType] = {
    "telco_customers": preset.RAW_SCHEMA,
    "customer_extracts": StructType(
        [StructField("extract_month", DateType(), True)]
        + [f for f in preset.RAW_SCHEMA.fields if f.name != preset.LABEL]
    ),
    "scoring_requests": StructType(_fields(
        ("request_id", L), ("sent_at", TimestampType()), ("received_at", TimestampType()),
        ("client", S), ("endpoint", S), ("customer_key", S), ("body", S),
    )),
    "scored_customers": StructType(_fields(
        ("customerID", S), ("split", S), ("fold", I), ("y_true", I), ("prob_uncal", D),
        ("prob_sigmoid", D), ("prob_isotonic", D), ("prob_selected", D), ("MonthlyCharges", D),
        ("gender", S), ("SeniorCitizen", I), ("Contract", S), ("InternetService", S),
        ("PaymentMethod", S), ("tenure", I),
    )),
    "model_terms": StructType(_fields(
        ("model_version", S), ("member", I), ("kind", S), ("feature", S), ("level", S), ("value", D),
    )),
    "model_versions": StructType(_fields(
        ("model_version", S), ("role", S), ("created_at", TimestampType()), ("threshold", D),
        ("medium_threshold", D), ("calibration", S), ("members", I),
        ("numeric_features", ArrayType(S)), ("categorical_features", ArrayType(S)),
        ("offer_cost", D), ("success_rate", D), ("value_months", I),
    )),
    "market_subscribers": StructType(_fields(
        ("market", S), ("date", DateType()), ("plan", S), ("subscriptions", L),
    )),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema; a missing file fails."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_by_suffix(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet when the path ends in ``.parquet``, otherwise a header CSV, both with ``schema``.

    CSV columns are found by their names in the header, in any order.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    names = spark.read.option("header", True).csv(path).columns
    typed = StructType([schema[n] if n in schema.names else StructField(n, StringType()) for n in names])
    found = spark.read.schema(typed).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return found.select([F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name) for f in schema])


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw labelled extract exactly as delivered: no trimming, TotalCharges as text."""
    return read_table(spark, data_dir, "telco_customers").select(*preset.RAW_COLUMNS)


def scan_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly market subscription series, blank measures as nulls."""
    return read_table(spark, data_dir, "market_subscribers").select("market", "date", "plan", "subscriptions")
