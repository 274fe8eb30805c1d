"""Serving maps, and outputs that are written by micro-batch.

A streaming job writes the rows of each micro-batch into their own `batch_id` partition of an
output folder, replacing that partition if the micro-batch is delivered again. Writes are
therefore idempotent and never add a row twice. Tables with one current row per key are in
`keyflux.sources.keyed_table`.

Snapshot maps exported from an external key-value store arrive as
(map_name, entry_key, entry_value, written_at) rows and are read and merged
with plain DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_serving_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition `batch_id`, replacing any earlier attempt."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def latest_per_key(df: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """Per key, the `values` of the row with the greatest `order` (a partial aggregate)."""
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order)).alias("_latest")
    return df.groupBy(key).agg(latest).select(key, *[F.col(f"_latest.{v}").alias(v) for v in values])


def map_lookup(snapshot: DataFrame, map_name: str = "totals", keys: Iterable[int] | None = None) -> DataFrame:
    """Entries of one map, optionally only for the given keys; the row count is the map's size."""
    entries = snapshot.where(F.col("map_name") == map_name)
    if keys is not None:
        entries = entries.where(F.col("entry_key").isin(list(keys)))
    return entries.select("entry_key", "entry_value", "written_at")


def merge_into_map(entries: DataFrame, updates: DataFrame, key: str = "id", value: str = "total") -> DataFrame:
    """Upsert `updates` into a map's entries: new values replace stored ones, other entries stay.

    Both sides hold one row per key, so the full outer join on the key moves
    each key once and has no hot key. Output: entry_key, entry_value, source
    (`feed` for updated or inserted entries, `snapshot` for untouched ones).
    """
    new = updates.select(F.col(key).alias("entry_key"), F.col(value).cast("long").alias("_new"))
    old = entries.select("entry_key", F.col("entry_value").alias("_old"))
    merged = old.join(new, "entry_key", "full_outer")
    return merged.select(
        "entry_key",
        F.coalesce(F.col("_new"), F.col("_old")).alias("entry_value"),
        F.when(F.col("_new").isNotNull(), F.lit("feed")).otherwise(F.lit("snapshot")).alias("source"),
    )
