"""Stream jobs as a fold over micro-batches: what a batch report computes, continued from stored rows.

For each micro-batch Spark hands over, a job reads the stored rows of the ids in it, puts them in
front of the new messages and runs the same operators as the batch reports. These cut ids with very
many messages into pieces, so no task gets all rows of one id. Then the job writes its output and
the new stored rows under the number of the micro-batch. If that is delivered again, it starts from
the same stored rows and replaces its earlier attempt.

Records count once, however long ago they came first. What is stored for that is the ranges of
offsets seen in each topic partition, so it grows with the gaps between them, not with the records.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflux.operators import messages as M
from keyflux.operators.serving import BATCH_COLUMN, write_serving_batch
from keyflux.session import write_out
from keyflux.sources import files
from keyflux.sources.keyed_table import KeyedTable
from keyflux.sources.tables import read_written
from keyflux.sources.topics import read_topic_stream
from keyflux.streaming.runner import StreamRun, refuse_finished, run_available, start_query

log = logging.getLogger(__name__)
BLOCK = 1 << 16  # offsets whose seen ranges are one stored row
BLOCK_KEY = ["topic", "src_partition", "block"]
LATE = "late"
LATE_SCHEMA = "topic string, src_partition int, src_offset long, pos int, ts timestamp, id int, quantity int, watermark timestamp, operator string"


def interval_ms(spark: SparkSession, interval: str) -> int:
    """The milliseconds of an interval such as "3 hours"."""
    return spark.sql(f"SELECT unix_millis(timestamp_millis(0) + INTERVAL '{interval}')").first()[0]


class MicroBatch(NamedTuple):
    """The messages of a micro-batch that are neither replays nor late, and what is known after it."""

    messages: DataFrame  # the message frame and `arrived`, when the job took it in
    rejected: DataFrame  # new records whose payload is no list of messages, with the reason
    number: int
    watermark_ms: int | None  # no message below it can count any more; null before the first message


class SeenOffsets:
    """Tells new records from replayed ones."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = "topic string, src_partition int, block long, ranges array<struct<first:long,last:long>>"
        self.table = KeyedTable(spark, path, schema, BLOCK_KEY)

    def _ranges(self, records: DataFrame, number: int) -> DataFrame:
        blocks = records.select(*BLOCK_KEY).distinct()
        return self.table.read(before=number).join(blocks, BLOCK_KEY, "left_semi").select(*BLOCK_KEY, F.inline("ranges"))

    def unseen(self, records: DataFrame, number: int) -> DataFrame:
        """One row for each record that no earlier micro-batch had."""
        records = M.dedupe_records(records)
        if self.table.version(before=number) is None:
            return records
        records = records.withColumn("block", F.floor(F.col("src_offset") / BLOCK))
        seen = self._ranges(records, number).withColumnsRenamed({c: f"_{c}" for c in BLOCK_KEY})
        same = [F.col(c) == F.col(f"_{c}") for c in BLOCK_KEY]
        return records.join(seen, [*same, F.col("src_offset").between(F.col("first"), F.col("last"))], "left_anti").drop("block")

    def add(self, records: DataFrame, number: int, note: Mapping[str, int]) -> None:
        """Note the offsets of a micro-batch, in which each record comes once: ranges that touch become one."""
        records = records.withColumn("block", F.floor(F.col("src_offset") / BLOCK))
        new = records.groupBy(*BLOCK_KEY).agg(F.collect_list("src_offset").alias("new"))  # a block has no more than BLOCK offsets
        seen = F.flatten(F.transform("ranges", lambda r: F.sequence(r["first"], r["last"])))
        both = new.join(self.table.read(before=number), BLOCK_KEY, "left").select(
            *BLOCK_KEY, F.array_sort(F.array_union("new", F.coalesce(seen, F.array().cast("array<long>")))).alias("offsets")
        )
        # A range starts where the offset before is missing, and ends where the next one is.
        first = F.array_except("offsets", F.transform("offsets", lambda x: x + 1)).alias("first")
        last = F.array_except("offsets", F.transform("offsets", lambda x: x - 1)).alias("last")
        self.table.upsert(both.select(*BLOCK_KEY, F.arrays_zip(first, last).alias("ranges")), number, note)


class Fold:
    """A stream job over topic records whose stored rows are keyed tables in its run folder.

    With a delay, a message is late if its time is below the greatest of all earlier micro-batches
    less the delay. Late messages go to an output of their own, with the name of the job.
    """

    def __init__(self, spark: SparkSession, run: StreamRun, name: str, delay_ms: int | None = None) -> None:
        self.spark, self.run, self.name, self.delay_ms = spark, run, name, delay_ms
        self.seen = SeenOffsets(spark, run.output("state/offsets"))

    def stored(self, name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, self.run.output(f"state/{name}"), schema, keys)

    def write(self, rows: DataFrame, output: str, number: int) -> DataFrame:
        """Write rows as a micro-batch's part of an output and return them as written."""
        path = self.run.output(output)
        write_serving_batch(rows, path, number)
        return read_written(self.spark, path, rows.schema, f"batch_id={number}")

    def output(self, name: str, schema: str) -> DataFrame:
        """All that the job has written to an output."""
        return read_written(self.spark, self.run.output(name), schema).drop(BATCH_COLUMN)

    def process(
        self,
        source: str | Mapping[str, str],
        step: Callable[[MicroBatch], None],
        finish: Callable[[int], None] | None = None,
        glob: str | None = None,
        max_files: int | None = None,
    ) -> None:
        """Run `step` on each micro-batch of the source and, at the end of the input, `finish`.

        `finish` gets the number of a micro-batch behind the last. It ends the run for good.
        """
        refuse_finished(self.spark, self.run)
        records = read_topic_stream(self.spark, source, glob=glob, max_files_per_trigger=max_files)

        def fold(batch: DataFrame, number: int) -> None:
            decoded = M.decode_records(self.seen.unseen(batch, number))
            unread = [F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in ("key", "value")]
            taken = self.run.output(f"taken/{number}-{uuid4().hex}")
            try:
                # Every later step reads these records, and from a table only the columns it needs.
                decoded = decoded.select(*M.RECORD_KEY, "ts", "arrived", *unread, "reason", "elements")
                decoded.write.option("compression", "zstd").parquet(taken)
                new = self.spark.read.schema(decoded.schema).parquet(taken)
                messages = M.explode_messages(new, "arrived").select(*M.MESSAGE_COLUMNS, "arrived")
                rejected = new.where("reason IS NOT NULL").select(*M.RECORD_KEY, "ts", "key", "value", "reason")
                count, total, greatest = messages.agg(F.count("*"), F.sum("quantity"), F.max(F.unix_millis("ts"))).first()
                log.info("%s, micro-batch %d: %d messages, quantity %s", self.name, number, count, total)
                before = self.seen.table.note(before=number).get("greatest_ms")
                greatest = max((x for x in (before, greatest) if x is not None), default=None)
                note = {} if greatest is None else {"greatest_ms": greatest}
                on_time, watermark = messages, None
                if self.delay_ms is not None and greatest is not None:
                    watermark = greatest - self.delay_ms
                    if before is not None:
                        on_time = self._on_time(messages, before - self.delay_ms, number)
                step(MicroBatch(on_time, rejected, number, watermark))
                self.seen.add(new, number, note)
            finally:
                files.delete(self.spark, taken)

        start = start_query(records.withColumn("arrived", F.current_timestamp()), self.run, self.name, foreach_batch=fold)
        run_available(start)
        if finish and not self.run.every:
            finish((self.seen.table.version() or 0) + 1)
            files.make_folder(self.spark, self.run.output("finished"))

    def _on_time(self, messages: DataFrame, watermark_ms: int, number: int) -> DataFrame:
        late = F.unix_millis("ts") < watermark_ms
        tagged = messages.where(late).select(
            *M.MESSAGE_COLUMNS, F.timestamp_millis(F.lit(watermark_ms)).alias("watermark"), F.lit(self.name).alias("operator")
        )
        self.write(tagged, LATE, number)
        return messages.where(~late)


def late_messages(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The messages that a run's job dropped as late, with the watermark, the job's name and the micro-batch."""
    return read_written(spark, run.output(LATE), f"{LATE_SCHEMA}, batch_id long")


def continued(messages: DataFrame, stored: KeyedTable, number: int, amount: str) -> DataFrame:
    """New rows with the stored row of each of their ids in front, as if it were an earlier message.

    `amount` is the column of `messages` that adds up, and of `stored` the total so far. `is_new`
    tells the rows apart and comes first in their order. If `messages` reads a written table, so does the result.
    """
    ids = messages.select("id").distinct()
    before = stored.read(before=number)
    if stored.version(before=number) is not None:
        before = write_out(before.join(ids, "id", "left_semi"))
    before = before.withColumn("is_new", F.lit(False))
    new = messages.withColumn("is_new", F.lit(True)).withColumn("amount", F.col(amount).cast("long"))
    return new.unionByName(before.withColumnRenamed("total", "amount"), allowMissingColumns=True)
