"""Fixed-schema readers for the landed feed tables.

Every table is read with an explicit schema: nothing is inferred, and a reader on
a stream and a reader on files see the same columns. Tables are one Parquet file
or folder per name under a root folder, so Spark prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("src_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("ts_type", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

CONSUMER_OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("src_partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_ts", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

MARKER_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("marker", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

PLAYBACK_EVENTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("device_id", T.IntegerType()),
        T.StructField("event", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("position_ms", T.LongType()),
    ]
)

KV_SNAPSHOT = T.StructType(
    [
        T.StructField("map_name", T.StringType()),
        T.StructField("entry_key", T.IntegerType()),
        T.StructField("entry_value", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
)

# The shared events table stores wall-clock times without a zone; they are read
# as UTC instants, which keeps results independent of the session zone.
EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS = {
    "topic_records": TOPIC_RECORDS,
    "consumer_offsets": CONSUMER_OFFSETS,
    "marker_events": MARKER_EVENTS,
    "playback_events": PLAYBACK_EVENTS,
    "kv_snapshot": KV_SNAPSHOT,
    "events": EVENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table under `root` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder in the store it names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(place)
    return bool(found) and found[0].isDirectory()


def read_written(spark: SparkSession, path: str, schema: T.StructType | str, part: str | None = None) -> DataFrame:
    """Rows that a job wrote to a folder or to a part of it. A job that wrote none may have left no folder or no file."""
    path = f"{path}/{part}" if part else path
    if not is_folder(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def read_table_stream(
    spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None, glob: str | None = None
) -> DataFrame:
    """Read a folder of landed Parquet files of one table as a stream, oldest file first.

    Each new file becomes part of the next micro-batch; `max_files_per_trigger`
    bounds a micro-batch so state and shuffle sizes stay predictable. `glob`
    picks the files by name; if it is the name of a folder, such as a table in
    part files, the files in that folder are read.
    """
    if glob and is_folder(spark, f"{path.rstrip('/')}/{glob}"):
        path, glob = f"{path.rstrip('/')}/{glob}", None
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
