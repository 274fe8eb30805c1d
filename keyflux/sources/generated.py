"""Generated inputs: synthetic messages and integer sequences.

Values come from hashes of (seed, field, row number), so a row's values do not
depend on how Spark partitions the range, and a rerun with the same seed gives
the same table on any cluster size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.functions.payload import format_payload


def _draw(seed: int, field: str, modulus: int):
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(field), F.col("id")), F.lit(modulus))


def generate_messages(spark: SparkSession, n: int, seed: int = 0, keys: int = 9, max_quantity: int = 999) -> DataFrame:
    """`n` synthetic messages: Id uniform in 1..keys, Quantity uniform in 0..max_quantity.

    Columns: seq (row number), id, quantity and value, the message as a
    one-element payload string in the feed's wire format.
    """
    rows = spark.range(n).select(
        F.col("id").alias("seq"),
        (_draw(seed, "id", keys) + 1).cast("int").alias("id"),
        _draw(seed, "quantity", max_quantity + 1).cast("int").alias("quantity"),
    )
    return rows.withColumn("value", format_payload(F.col("id"), F.col("quantity")))


def sequence_events(spark: SparkSession, lo: int, hi: int, key: int = 1) -> DataFrame:
    """The integers lo..hi inclusive as (key, value) rows with one constant key."""
    return spark.range(lo, hi + 1).select(F.lit(key).cast("long").alias("key"), F.col("id").alias("value"))
