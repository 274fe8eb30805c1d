"""Tumbling-window aggregates, batch forms.

Windows are epoch-aligned and half-open, `[start, start + size)`, computed with
integer arithmetic on epoch milliseconds (so times before 1970 bucket like any
other). Aggregates are partial on the map side: a hot key is reduced within
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflux.operators.keyed_scan import keyed_scan
from keyflux.session import write_out

DAY_MS = 86_400_000


def window_start_ms(ts: str, size_ms: int):
    return F.floor(F.unix_millis(F.col(ts)) / F.lit(size_ms)) * F.lit(size_ms)


def with_window(df: DataFrame, size_ms: int, ts: str = "ts") -> DataFrame:
    start = window_start_ms(ts, size_ms)
    return df.withColumn("window_start", F.timestamp_millis(start)).withColumn(
        "window_end", F.timestamp_millis(start + F.lit(size_ms))
    )


def tumbling_sum(
    df: DataFrame, key: str = "id", value: str = "quantity", size_ms: int = 60_000, ts: str = "ts"
) -> DataFrame:
    """64-bit sum of `value` per key per non-empty tumbling window."""
    return (
        with_window(df, size_ms, ts)
        .groupBy(key, "window_start", "window_end")
        .agg(F.sum(F.col(value).cast("long")).alias("total"))
    )


def cumulative_window_sum(
    df: DataFrame, key: str = "id", value: str = "quantity", size_ms: int = 60_000, ts: str = "ts"
) -> DataFrame:
    """Per key and non-empty window, the sum of all the key's values before the window's end.

    The windows are first reduced to one row each; the carried sum is a running
    sum over those rows.
    """
    sums = tumbling_sum(df, key, value, size_ms, ts)
    return keyed_scan(
        sums.withColumnRenamed("total", "_window_total"),
        [key],
        ["window_start"],
        sums={"total": F.col("_window_total")},
    ).drop("_window_total")


def closed_window_sums(
    df: DataFrame,
    key: str = "id",
    value: str = "quantity",
    size_ms: int = 30_000,
    delay_ms: int = 0,
    ts: str = "ts",
) -> DataFrame:
    """Tumbling sums of the windows the watermark has closed.

    The watermark is the greatest `ts` in the input minus `delay_ms`; a window
    is closed when its end is at or below it. The sums are written once, each with
    the greatest time in its window, from which the watermark is taken.
    """
    sums = with_window(df, size_ms, ts).groupBy(key, "window_start", "window_end").agg(
        F.sum(F.col(value).cast("long")).alias("total"), F.max(F.unix_millis(F.col(ts))).alias("_latest")
    )
    sums = write_out(sums)
    watermark = sums.agg(F.max("_latest")).scalar() - F.lit(delay_ms)
    return sums.where(F.unix_millis("window_end") <= watermark).drop("_latest")


def approx_active_keys_per_window(
    df: DataFrame, key: str = "id", size_ms: int = 3_600_000, ts: str = "ts", rsd: float = 0.01
) -> DataFrame:
    """Per non-empty window: exact message count and an approximate distinct key count.

    HyperLogLog++ sketches merge on the map side, so a window with billions of
    messages moves one sketch per task. `rsd` is the relative standard error.
    """
    return (
        with_window(df, size_ms, ts)
        .groupBy("window_start", "window_end")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.approx_count_distinct(key, rsd).cast("double").alias("active_ids"),
        )
    )


def top_keys_by_volume(
    df: DataFrame, key: str = "id", value: str = "quantity", k: int = 10, ts: str = "ts", salt_buckets: int = 64
) -> DataFrame:
    """Per UTC day, the `k` keys with the most rows (ties to the smaller key).

    Counting is a partial aggregate per (day, key). The ranking runs in two
    steps: the top `k` of each hash slice of a day's keys, then the top `k` of
    those candidates, so no task ranks all keys of a day. The ranking is exact.
    The day's total travels with the candidates, so the counts are computed once.
    """
    per_key = (
        df.withColumn("day", F.to_date(F.col(ts)))
        .groupBy("day", key)
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.col(value).cast("long")).alias("quantity_sum"),
        )
    )
    rank_order = [F.col("messages").desc(), F.col(key).asc()]
    sliced = per_key.withColumn("_slice", F.pmod(F.xxhash64(F.col(key)), F.lit(salt_buckets)))
    by_slice = Window.partitionBy("day", "_slice")
    candidates = (
        sliced.withColumn("_r", F.row_number().over(by_slice.orderBy(*rank_order)))
        .withColumn("_slice_messages", F.sum("messages").over(by_slice))
        .where(F.col("_r") <= k)
    )
    # Each slice's total rides on its candidates; counted once per slice it gives the day's total.
    by_day = Window.partitionBy("day")
    ranked = (
        candidates.withColumn("_day_messages", F.sum(F.when(F.col("_r") == 1, F.col("_slice_messages"))).over(by_day))
        .withColumn("rank", F.row_number().over(by_day.orderBy(*rank_order)))
        .where(F.col("rank") <= k)
    )
    return ranked.select(
        "day",
        F.col("rank").cast("int").alias("rank"),
        key,
        "messages",
        "quantity_sum",
        (F.col("messages") / F.col("_day_messages")).alias("share"),
    )
