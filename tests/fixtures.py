"""Small hand-built inputs shared by the tests."""

import datetime as dt

from pyspark.sql import types as T

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
    ]
)


def at_ms(ms: int) -> dt.datetime:
    return EPOCH + dt.timedelta(milliseconds=ms)


def ms_of(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return round((ts - EPOCH).total_seconds() * 1000)


def messages_df(spark, rows):
    """rows: (offset, ts_ms, id, quantity) in one topic partition, one message per record."""
    data = [("t", 0, off, 0, at_ms(ms), key, q) for off, ms, key, q in rows]
    return spark.createDataFrame(data, MESSAGE_SCHEMA)


# Keyed messages: (offset, ts in ms, id, quantity). Covers a filter boundary,
# a gap of exactly 10 s, a gap of 11 s, the last second of a window, a window
# boundary and a zero sum.
KEYED = [
    (1, 0, 1, 600),
    (2, 2000, 2, 500),
    (3, 4000, 1, 100),
    (4, 14000, 1, 501),
    (5, 25000, 1, 7),
    (6, 59000, 2, 3),
    (7, 60000, 1, 20),
    (8, 60000, 2, 0),
]
