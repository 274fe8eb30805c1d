"""Decoded messages as a stream, with event time and late-row handling.

The watermark is defined on records that carry at least one message (and on
end-of-input markers), so it follows the greatest message time of earlier
micro-batches. Replayed copies are dropped by a deduplication whose state is
bounded by the watermark.

Spark's streaming watermark starts at the epoch, which would make every time
before 1970 (such as unset producer times of -1 ms) late in the first
micro-batch. Stateful stream operators therefore run on `event_time`, the
message time shifted forward by a whole number of days: windows stay aligned
with the epoch, gaps are unchanged, and `from_event_time` shifts results back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.operators import messages as M
from keyflux.streaming.runner import END_OF_INPUT_TOPIC

EVENT_TIME_SHIFT_DAYS = 36_525
EVENT_TIME_SHIFT_MS = EVENT_TIME_SHIFT_DAYS * 86_400_000


def to_event_time(ts: str = "ts"):
    return F.timestamp_millis(F.unix_millis(F.col(ts)) + F.lit(EVENT_TIME_SHIFT_MS))


def from_event_time(col):
    """A shifted event time (column) back as the message time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_millis(F.unix_millis(c) - F.lit(EVENT_TIME_SHIFT_MS))


def with_event_time(df: DataFrame, ts: str = "ts", delay: str = "3 hours") -> DataFrame:
    """Add the shifted `event_time` of `ts` and declare a watermark `delay` behind its maximum."""
    return df.withColumn("event_time", to_event_time(ts)).withWatermark("event_time", delay)


def stream_messages(records: DataFrame, delay: str = "3 hours") -> DataFrame:
    """Decode a stream of topic records into the message frame.

    Messages whose time is below the watermark (the greatest
    message time of earlier micro-batches minus `delay`) are dropped by the
    stateful operators downstream. Each micro-batch reports how many messages it had and their
    quantity sum.
    """
    decoded = M.decode_records(records)
    carrying = (F.col("reason").isNull() & (F.size("elements") > 0)) | (F.col("topic") == END_OF_INPUT_TOPIC)
    kept = with_event_time(decoded.where(carrying), delay=delay)
    rows = kept.select(*M.RECORD_KEY, "ts", "event_time", F.posexplode_outer("elements").alias("pos", "element"))
    typed = rows.select(
        *M.RECORD_KEY,
        F.col("pos").cast("int").alias("pos"),
        "ts",
        "event_time",
        "element.id",
        "element.quantity",
    )
    # Deduplicated by message, so that the rows reported as late are messages. End-of-input
    # markers hold none; they must get as far as this to move the watermark.
    distinct = typed.dropDuplicatesWithinWatermark(M.MESSAGE_KEY)
    return M.observe_messages(distinct.where("pos IS NOT NULL"))
