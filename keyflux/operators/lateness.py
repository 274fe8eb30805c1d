"""Late-data audits: label each row against the watermark of its source partition.

Within a source partition, rows arrive in a known order. A row's watermark `wm`
is the greatest event time among rows that arrived before it. For a window or
session of `gap_ms` that the row opens, its last instant is `ts + gap - 1 ms`;
the row is on time while that instant is past `wm`, late (but kept) within a
further `lateness_ms`, and dropped beyond it.

The running maximum is a `keyed_scan`, so one hot partition is still spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.operators import messages as M
from keyflux.operators.keyed_scan import keyed_scan
from keyflux.operators.windows import with_window

ON_TIME, LATE, DROPPED = "on_time", "late", "dropped"


def late_status(ts_ms: Column, wm_ms: Column, gap_ms: int, lateness_ms: int) -> Column:
    last = ts_ms + F.lit(gap_ms - 1)
    return (
        F.when(wm_ms.isNull() | (last > wm_ms), F.lit(ON_TIME))
        .when(last + F.lit(lateness_ms) > wm_ms, F.lit(LATE))
        .otherwise(F.lit(DROPPED))
    )


def label_late_rows(
    df: DataFrame,
    partition_cols: Sequence[str],
    arrival_order: Sequence[str | Column],
    ts: str = "ts",
    gap_ms: int = 5,
    lateness_ms: int = 5,
) -> DataFrame:
    """Add `wm` (timestamp, null for a partition's first row) and `status`."""
    scanned = keyed_scan(
        df,
        list(partition_cols),
        list(arrival_order),
        maxes_before={"_wm_ms": F.unix_millis(F.col(ts))},
    )
    return scanned.withColumn("wm", F.timestamp_millis(F.col("_wm_ms"))).withColumn(
        "status", late_status(F.unix_millis(F.col(ts)), F.col("_wm_ms"), gap_ms, lateness_ms)
    ).drop("_wm_ms")


def late_window_corrections(records: DataFrame, size_ms: int = 60_000, delay_ms: int = 0) -> DataFrame:
    """Window sums that were published before late messages arrived, with the complete sum.

    A message is late when its window ends at or before the greatest ts of the earlier records of
    its partition, less `delay_ms`. `records` must hold one row per distinct record. Output, for
    windows with a late message: id, window_start, window_end, `published_total` (without the late
    ones, null if there were only late ones), `late_messages` and `corrected_total`.
    """
    seen = keyed_scan(
        records.select(*M.RECORD_KEY, "ts", "value"),
        ["topic", "src_partition"],
        ["src_offset"],
        maxes_before={"_wm_ms": F.unix_millis("ts")},
    )
    messages = with_window(M.explode_messages(M.decode_records(seen), "_wm_ms"), size_ms)
    late = F.coalesce(F.unix_millis("window_end") <= F.col("_wm_ms") - F.lit(delay_ms), F.lit(False))
    quantity = F.col("quantity").cast("long")
    return (
        messages.groupBy("id", "window_start", "window_end")
        .agg(
            F.sum(F.when(~late, quantity)).alias("published_total"),
            F.count_if(late).alias("late_messages"),
            F.sum(quantity).alias("corrected_total"),
        )
        .where("late_messages > 0")
    )


def late_row_summary(labelled: DataFrame, partition_cols: Sequence[str], ts: str = "ts") -> DataFrame:
    """Per partition and status: records, and the greatest `wm - ts` in milliseconds."""
    behind = F.unix_millis(F.col("wm")) - F.unix_millis(F.col(ts))
    return labelled.groupBy(*partition_cols, "status").agg(
        F.count(F.lit(1)).alias("records"), F.max(behind).alias("max_behind_ms")
    )
