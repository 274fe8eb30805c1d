"""Running stream jobs to the end of their input, resumably.

A job owns a run folder under the shared checkpoint folder:

    <run>/checkpoint   offsets, commits and operator state
    <run>/control      end-of-input markers (see `drain`)
    <run>/<outputs>    the job's sinks

Starting a job again with the same run folder resumes it: Spark replays the
offset log, so a micro-batch cut short by a failure is run again with the same
input and state, and sinks that write per batch id replace their earlier
attempt.

Draining: a replay of landed files must end with every pending window,
session and timer emitted. A stream's watermark only moves with new data, so
`drain` writes one end-of-input record with a far-future time into the
control folder, which the job reads alongside its input. The record carries
no payload (it decodes to no messages) but moves the watermark past
everything, and the following no-data micro-batch fires all timers.
"""

from __future__ import annotations

import datetime as dt
import logging
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from keyflux.session import ROCKSDB_PROVIDER, ensure_checkpoint_dir, prepare_session, ship_package
from keyflux.sources import files
from keyflux.sources.tables import SCHEMAS, read_table_stream
from keyflux.sources.topics import read_topic_stream

log = logging.getLogger(__name__)
ALLOW_MULTIPLE = "spark.sql.streaming.statefulOperator.allowMultiple"
END_OF_INPUT_TOPIC = "__end_of_input__"
END_OF_INPUT_TIME = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class StreamRun:
    """The folders of one job run, and when it takes in new input.

    With `every`, an interval such as "10 seconds", the job runs until it is stopped. Without
    it, the job ends when the available input is consumed.
    """

    root: str
    every: str | None = None

    @property
    def trigger(self) -> dict[str, object]:
        return {"processingTime": self.every} if self.every else {"availableNow": True}

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def control(self) -> str:
        return f"{self.root}/control"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def new_run(spark: SparkSession, job: str, every: str | None = None) -> StreamRun:
    """A fresh run folder for `job` under the session's checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    run = StreamRun(f"{base}/keyflux-jobs/{job}/{uuid.uuid4().hex}", every)
    files.make_folder(spark, run.control)
    return run


def prepare_streaming(spark: SparkSession) -> None:
    """Settings stateful jobs need: UTC, the RocksDB state store, and the package on the workers."""
    prepare_session(spark)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    ship_package(spark)


def refuse_finished(spark: SparkSession, run: StreamRun) -> None:
    """A drained run has passed every event time, so it would drop whatever came later as late."""
    if files.exists(spark, run.output("finished")):
        raise RuntimeError(f"the run in {run.root} has been drained; start a new run for new input")


def records_with_control(
    spark: SparkSession,
    source: str | Mapping[str, str],
    run: StreamRun,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Landed topic records as a stream, together with the run's end-of-input markers."""
    refuse_finished(spark, run)
    data = read_topic_stream(spark, source, glob=glob, max_files_per_trigger=max_files_per_trigger)
    control = read_topic_stream(spark, run.control)
    return data.unionByName(control)


def table_with_control(
    spark: SparkSession,
    path: str,
    run: StreamRun,
    name: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A landed event table (marker or player events) as a stream, with the run's end-of-input markers.

    The marker row has a null key, so it moves the watermark and is then
    ignored by the keyed operators.
    """
    refuse_finished(spark, run)
    data = read_table_stream(spark, path, name, max_files_per_trigger, glob)
    control = read_table_stream(spark, run.control, name)
    return data.unionByName(control)


# End-of-input rows per input table: a far-future time and no key or payload.
END_OF_INPUT_ROWS = {
    "topic_records": (END_OF_INPUT_TOPIC, -1, -1, END_OF_INPUT_TIME, 0, None, None),
    "marker_events": (-1, None, None, END_OF_INPUT_TIME),
    "playback_events": (-1, None, None, END_OF_INPUT_TIME, None),
}


def write_end_of_input(spark: SparkSession, run: StreamRun, name: str = "topic_records") -> None:
    """Write the end-of-input record into the run's control folder."""
    marker = spark.createDataFrame([END_OF_INPUT_ROWS[name]], SCHEMAS[name]).coalesce(1)
    marker.write.mode("append").parquet(run.control)


class BatchReports(StreamingQueryListener):
    """Logs the metrics observed in each micro-batch, and adds up the rows dropped as late by run."""

    def __init__(self) -> None:
        self.dropped: Counter[str] = Counter()
        self.metrics: dict[str, list[dict]] = {}
        self._ended: set[str] = set()
        self._news = threading.Condition()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        self.dropped[str(progress.runId)] += sum(op.numRowsDroppedByWatermark for op in progress.stateOperators)
        for name, row in progress.observedMetrics.items():
            self.metrics.setdefault(str(progress.runId), []).append(row.asDict())
            log.info("%s, micro-batch %d: %s", name, progress.batchId, row.asDict())

    def onQueryTerminated(self, event) -> None:
        with self._news:
            self._ended.add(str(event.runId))
            self._news.notify_all()

    def wait_for(self, query: StreamingQuery, timeout_s: float = 30) -> None:
        """Reports arrive behind the query; wait for its last one."""
        with self._news:
            self._news.wait_for(lambda: str(query.runId) in self._ended, timeout_s)


def start_query(df: DataFrame, run: StreamRun, name: str, **options) -> Callable[[], StreamingQuery]:
    """A function that starts the stream job in `run`. It writes to `path` or calls `foreach_batch`."""
    writer = df.writeStream.queryName(f"{name}_{run.root.rsplit('/', 1)[-1][:8]}").option(
        "checkpointLocation", run.checkpoint
    )
    mode = options.pop("output_mode", "append")
    writer = writer.outputMode(mode)
    batch = options.pop("foreach_batch", None)
    if batch is not None:
        writer = writer.foreachBatch(batch)
    else:
        writer = writer.format("parquet").option("path", options.pop("path"))
    exact = options.pop("exact_lateness", False)

    def start() -> StreamingQuery:
        # With several stateful operators allowed, Spark judges late rows one micro-batch behind.
        conf, before = df.sparkSession.conf, df.sparkSession.conf.get(ALLOW_MULTIPLE)
        conf.set(ALLOW_MULTIPLE, "false" if exact else before)
        try:
            return writer.trigger(**run.trigger).start()
        finally:
            conf.set(ALLOW_MULTIPLE, before)

    return start


def await_query(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a query to end, without a limit unless one is given."""
    finished = query.awaitTermination(timeout_s)
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish within {timeout_s}s")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {error}")


def run_available(start: Callable[[], StreamingQuery], timeout_s: float | None = None) -> StreamingQuery:
    """Start a query, wait for its end and log what its micro-batches report.

    The query ends by itself when the available input is consumed, or when it is stopped.
    """
    reports, streams = BatchReports(), SparkSession.active().streams
    streams.addListener(reports)
    try:
        query = start()
        await_query(query, timeout_s)
        reports.wait_for(query)
    finally:
        streams.removeListener(reports)
    log.info("%s: %d rows dropped as late", query.name or query.id, reports.dropped[str(query.runId)])
    return query


def drain(
    spark: SparkSession,
    run: StreamRun,
    start: Callable[[], StreamingQuery],
    timeout_s: float | None = None,
    table: str = "topic_records",
    flush: bool = True,
) -> list[StreamingQuery]:
    """Consume the available input and, with `flush`, emit all pending state and end the run.

    Without `flush`, pending windows, sessions and timers stay in the state, and a later
    start of the same run goes on with new input. A run that has ended cannot be started again.

    `start` must start the job from `run.checkpoint` with `run.trigger`. It is called twice: once for the input, and once, resuming from
    the checkpoint, after the end-of-input record has been written.
    """
    first = run_available(start, timeout_s)
    if not flush or run.every:
        return [first]
    write_end_of_input(spark, run, table)
    last = run_available(start, timeout_s)
    files.make_folder(spark, run.output("finished"))
    return [first, last]


def fan_out(*sinks: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function that writes each micro-batch to several sinks.

    The micro-batch is persisted once and every sink reads the persisted rows,
    so the batch's upstream work runs once however many sinks there are.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return write
