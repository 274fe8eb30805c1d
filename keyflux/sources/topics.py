"""Topic sources and sinks.

A topic is read either from a broker (`format("kafka")`, when the Kafka
connector is on the classpath) or from landed files with the same columns as
the `topic_records` table, which is how replays and backfills run. Published
records are written to a broker topic or to a folder of files standing for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflux.sources.tables import SCHEMAS, read_table_stream, read_written


def _kafka_records(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("ts"),
        F.col("timestampType").alias("ts_type"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic_stream(
    spark: SparkSession,
    source: str | Mapping[str, str],
    *,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Topic records as a stream.

    If `source` is a mapping, it holds Kafka options (for example `kafka.bootstrap.servers`,
    `subscribe` and `maxOffsetsPerTrigger`): the broker is read and its columns are renamed to
    the record frame. Otherwise it is a folder of landed Parquet files, optionally
    narrowed by a file-name `glob`; each new file joins the next micro-batch.
    """
    if not isinstance(source, str):
        return _kafka_records(spark.readStream.format("kafka").options(**source).load())
    return read_table_stream(spark, source, "topic_records", max_files_per_trigger, glob)


def read_topic(spark: SparkSession, path: str | None = None, *, kafka: Mapping[str, str] | None = None) -> DataFrame:
    """Topic records as a batch: a broker range or landed files."""
    if kafka:
        return _kafka_records(spark.read.format("kafka").options(**kafka).load())
    return spark.read.schema(SCHEMAS["topic_records"]).parquet(path)


def write_topic(df: DataFrame, target: str, *, kafka: Mapping[str, str] | None = None, batch_id: int | None = None) -> None:
    """Publish the `value` column (and identifying columns, for files) to a topic.

    Records carry no key. With a broker, `kafka` holds the producer options
    and `target` the topic name. Without one, `target` is a folder; when
    `batch_id` is given the micro-batch's files replace that batch's earlier
    attempt, so a redelivered micro-batch publishes the same records again
    instead of adding to them.
    """
    if kafka:
        df.select("value").write.format("kafka").options(**kafka).option("topic", target).save()
        return
    if batch_id is None:
        df.write.mode("append").parquet(target)
    else:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(target)


def read_published(spark: SparkSession, target: str, schema: StructType | str | None = None) -> DataFrame:
    """Records published to a topic folder, without the batch bookkeeping column.

    With a `schema`, a folder in which nothing was published gives no rows.
    """
    df = read_written(spark, target, schema) if schema else spark.read.parquet(target)
    return df.drop("batch_id") if "batch_id" in df.columns else df


def to_console(df: DataFrame, write: Callable[[str], object] = print) -> None:
    """Print every row of `df` as a line of JSON, on the executor that holds it."""

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for line in batch.column(0).to_pylist():
                write(line)
            yield batch.slice(0, 0)

    lines = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("line"))
    lines.mapInArrow(show, "line string").write.format("noop").mode("overwrite").save()
