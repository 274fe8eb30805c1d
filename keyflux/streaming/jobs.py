"""Stream jobs: ingestion, relays, windowed sums, sessions and serving tables.

Every job reads landed topic records as a stream, keeps its state and source
positions in the run's checkpoint, writes through sinks that are idempotent
per micro-batch, and can be resumed by starting it again with the same run.
Each function runs the job over the available input and returns its output
read back as a DataFrame. `source` is a folder of landed files or a mapping of
Kafka options. A run made with an interval goes on until its query is stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflux.functions import payload as P
from keyflux.operators import messages as M
from keyflux.operators import serving as SV
from keyflux.operators import sessions as S
from keyflux.session import prepare_session, write_out
from keyflux.sources.keyed_table import KeyedTable
from keyflux.sources.tables import read_written
from keyflux.sources.topics import read_published, write_topic
from keyflux.streaming import stateful as ST
from keyflux.streaming.folds import Fold, MicroBatch, interval_ms
from keyflux.streaming.messages import EVENT_TIME_SHIFT_MS, from_event_time, stream_messages, with_event_time
from keyflux.streaming.runner import (
    StreamRun,
    drain,
    prepare_streaming,
    records_with_control,
    run_available,
    start_query,
    table_with_control,
)

Source = str | Mapping[str, str]


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def ingest_validated_messages(
    spark: SparkSession, source: Source, run: StreamRun, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Validate a topic into a messages table and a quarantine table, both partitioned by UTC date.

    Each micro-batch writes its rows into (date, batch_id) partitions with
    dynamic overwrite, so a redelivered micro-batch replaces its own earlier
    attempt. A replayed record lands once, however late its copy comes. Returns the messages table.
    """
    prepare_session(spark)

    def write(batch: MicroBatch) -> None:
        bad = batch.rejected.select(*M.RECORD_KEY, "ts", "key", "value", "reason")
        for rows, table in ((batch.messages.drop("arrived"), "messages"), (bad, "quarantine")):
            (
                rows.withColumns({"date": F.to_date("ts"), "batch_id": F.lit(batch.number).cast("long")})
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("date", "batch_id")
                .parquet(run.output(table))
            )

    Fold(spark, run, "ingest").process(source, write, glob=glob, max_files=max_files)
    return read_ingested(spark, run)


def read_ingested(spark: SparkSession, run: StreamRun, table: str = "messages") -> DataFrame:
    """The messages (or `quarantine`) table of an ingest run, without bookkeeping columns."""
    schema = "topic string, src_partition int, src_offset bigint, ts timestamp, "
    schema += "pos int, id int, quantity int" if table == "messages" else "key string, value string, reason string"
    df = read_written(spark, run.output(table), StructType.fromDDL(schema))
    cols = M.MESSAGE_COLUMNS if table == "messages" else [*M.RECORD_KEY, "ts", "key", "value", "reason"]
    return df.select(*cols)


def replay_quarantine(spark: SparkSession, rejected: DataFrame, run: StreamRun) -> DataFrame:
    """Decode quarantined records with the lenient decoder and report which now pass.

    Recovered messages go to the run's `recovered` table and records that still fail to its
    `quarantine`. Both are replaced when the replay is repeated, so it adds nothing.
    """
    report, recovered = M.replay_rejected(rejected)
    failed = report.where("new_reason IS NOT NULL").select(*M.RECORD_KEY, "new_reason")
    recovered.write.mode("overwrite").parquet(run.output("recovered"))
    rejected.join(failed, M.RECORD_KEY).drop("reason").write.mode("overwrite").parquet(run.output("quarantine"))
    return report


def relay_filtered(records: DataFrame, threshold: int = 500) -> DataFrame:
    """Decoded messages above `threshold`, re-encoded as one-element payloads."""
    return M.format_messages(M.filter_quantity(M.parse_messages(records), threshold))


def stream_filter_relay(
    spark: SparkSession,
    source: Source,
    run: StreamRun,
    threshold: int = 500,
    glob: str | None = None,
    max_files: int | None = None,
    kafka: Mapping[str, str] | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Relay a topic continuously: keep quantity above `threshold`, publish the re-encoded messages.

    With `kafka` (producer options) and `topic`, they are also sent to a broker.
    """
    prepare_session(spark)
    target = run.output("published")

    def relay(batch: MicroBatch) -> None:
        payloads = M.format_messages(M.filter_quantity(batch.messages, threshold))
        write_topic(payloads, target, batch_id=batch.number)
        if kafka:
            write_topic(payloads, topic, kafka=kafka)

    Fold(spark, run, "relay").process(source, relay, glob=glob, max_files=max_files)
    return read_published(spark, target, "topic string, src_partition int, src_offset long, pos int, value string")


def _window_sums(messages: DataFrame, size_ms: int) -> DataFrame:
    sums = messages.groupBy("id", F.window("event_time", _interval(size_ms)).alias("w")).agg(
        F.sum(F.col("quantity").cast("long")).alias("total")
    )
    return sums.select(
        "id",
        from_event_time("w.start").alias("window_start"),
        from_event_time("w.end").alias("window_end"),
        "total",
    )


def stream_tumbling_sums(
    spark: SparkSession,
    source: Source,
    run: StreamRun,
    size_ms: int = 60_000,
    delay: str = "3 hours",
    glob: str | None = None,
    flush: bool = True,
    max_files: int | None = None,
) -> DataFrame:
    """Tumbling sums per id, each window appended once the watermark passes its end.

    With `flush` the run is drained at the end of the input, so every window
    is emitted; without it, windows still open under the final watermark stay
    in state.
    """
    prepare_streaming(spark)
    records = records_with_control(spark, source, run, glob=glob, max_files_per_trigger=max_files)
    msgs = stream_messages(records, delay)
    sums = _window_sums(msgs, size_ms)
    out = run.output("windows")
    start = start_query(sums, run, "windows", path=out, exact_lateness=True)
    drain(spark, run, start, flush=flush)
    return read_written(spark, out, sums.schema)


_OPEN_SESSION = "id int, start_ts timestamp, last_ts timestamp, topic string, src_partition int, src_offset long, pos int, quantity int"


def _is_over(last: str, gap_ms: int, watermark_ms: int | None) -> Column:
    """Whether no message can join a session any more."""
    return F.coalesce(F.unix_millis(last) + gap_ms < F.lit(watermark_ms), F.lit(False))


def stream_session_windows(
    spark: SparkSession,
    source: Source,
    run: StreamRun,
    gap_ms: int = 5,
    delay: str = "3 hours",
    glob: str | None = None,
    flush: bool = True,
    max_files: int | None = None,
) -> DataFrame:
    """Event-time sessions per id, each written once the watermark passes its end. Open ones are stored."""
    prepare_session(spark)
    fold = Fold(spark, run, "session_windows", interval_ms(spark, delay))
    stored = fold.stored("open", f"{_OPEN_SESSION}, messages long, total long", "id", "start_ts")

    def write(sessions: DataFrame, number: int) -> None:
        end = F.timestamp_millis(F.unix_millis("last_ts") + gap_ms).alias("session_end")
        rows = sessions.select("id", F.col("start_ts").alias("session_start"), end, "messages", "total", F.col("quantity").alias("last_quantity"))
        fold.write(rows, "sessions", number)

    def step(batch: MicroBatch) -> None:
        new = S.as_stretches(batch.messages).withColumns({"messages": F.lit(1).cast("long"), "total": F.col("quantity").cast("long")})
        sums = {f"all_{name}": F.col(name) for name in ("messages", "total")}
        ends = S.join_stretches(new.unionByName(stored.read(before=batch.number)), gap_ms, sums).where("ends")
        own = [F.col(name).alias(name.removeprefix("all_")) for name in sums]
        sessions = write_out(ends.select("id", F.col("session_start").alias("start_ts"), "latest.*", *own))
        over = _is_over("last_ts", gap_ms, batch.watermark_ms)
        write(sessions.where(over), batch.number)
        stored.upsert(sessions.where(~over), batch.number, whole=True)

    def finish(number: int) -> None:
        write(stored.read(before=number), number)

    fold.process(source, step, finish if flush else None, glob, max_files)
    return fold.output("sessions", "id int, session_start timestamp, session_end timestamp, messages long, total long, last_quantity int")


def stream_window_sums_to_map(
    spark: SparkSession, source: Source, run: StreamRun, size_ms: int = 60_000, delay: str = "3 hours", glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Serving table of each id's latest window sum, updated every micro-batch.

    A late update to an older window never replaces a newer one.
    """
    prepare_streaming(spark)
    msgs = stream_messages(records_with_control(spark, source, run, glob=glob, max_files_per_trigger=max_files), delay)
    table = KeyedTable(spark, run.output("table"), "id int, window_start timestamp, total long", ["id"])

    def write(batch: DataFrame, number: int) -> None:
        new = SV.latest_per_key(batch, "id", "window_start", ["window_start", "total"]).withColumn("is_new", F.lit(True))
        before = table.read(before=number).join(new.select("id"), "id", "left_semi").withColumn("is_new", F.lit(False))
        both = new.unionByName(before).withColumn("place", F.struct("window_start", "is_new"))
        table.upsert(SV.latest_per_key(both, "id", "place", ["window_start", "total"]), number)

    sums = _window_sums(msgs, size_ms)
    run_available(start_query(sums, run, "window_map", output_mode="update", foreach_batch=write, exact_lateness=True))
    return table.read()


def publish_payloads(df: DataFrame, key: str, value: str) -> DataFrame:
    """Add the one-element payload string for (key, value)."""
    return df.withColumn("value", P.format_payload(F.col(key), F.col(value)))


# Keyed stateful stream jobs (transformWithStateInPandas).

def _apply(df: DataFrame, key: str, processor, schema: str, time_mode: str) -> DataFrame:
    return df.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append", timeMode=time_mode
    )


def _event_rows(
    spark: SparkSession, source: str, run: StreamRun, table: str, key: str, delay: str, glob: str | None, max_files: int | None
) -> DataFrame:
    rows = table_with_control(spark, source, run, table, glob=glob, max_files_per_trigger=max_files)
    rows = with_event_time(rows, delay=delay).dropDuplicatesWithinWatermark(["seq"]).where(F.col(key).isNotNull())
    return rows.withColumn("ts_ms", F.unix_millis("ts"))


def stream_start_end_durations(
    spark: SparkSession,
    source: str,
    run: StreamRun,
    timeout_ms: int = 4 * 3_600_000,
    delay: str = "3 hours",
    glob: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """START/END matching per key with an event-time expiry of pending STARTs."""
    prepare_streaming(spark)
    rows = _event_rows(spark, source, run, "marker_events", "key", delay, glob, max_files)
    pairs = rows.where(F.col("marker").isin("START", "END")).select("key", "marker", "seq", "ts_ms", "event_time")
    out = _apply(pairs, "key", ST.MarkerPairing(timeout_ms, EVENT_TIME_SHIFT_MS), "key string, start_ms long, end_ms long", "EventTime")
    path = run.output("durations")
    run_available(start_query(out, run, "marker_pairs", path=path))
    return read_written(spark, path, out.schema).select(
        "key",
        F.timestamp_millis("start_ms").alias("start_ts"),
        F.timestamp_millis("end_ms").alias("end_ts"),
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
    )


def stream_terminated_sessions(
    spark: SparkSession,
    source: str,
    run: StreamRun,
    timeout_ms: int = 5_000,
    end_events: tuple[str, ...] = S.PLAYBACK_END_EVENTS,
    delay: str = "3 hours",
    glob: str | None = None,
    flush: bool = True,
    max_files: int | None = None,
) -> DataFrame:
    """Playback sessions per device: closed by an end event at once, or by event-time inactivity."""
    prepare_streaming(spark)
    rows = _event_rows(spark, source, run, "playback_events", "device_id", delay, glob, max_files)
    events = rows.select("device_id", "event", "seq", "ts_ms", "event_time")
    processor = ST.TerminatedSessions(timeout_ms, EVENT_TIME_SHIFT_MS, end_events)
    schema = "device_id int, start_ms long, end_ms long, events long, reason string"
    out = _apply(events, "device_id", processor, schema, "EventTime")
    path = run.output("sessions")
    drain(spark, run, start_query(out, run, "playback_sessions", path=path), table="playback_events", flush=flush)
    return read_written(spark, path, out.schema).select(
        "device_id",
        F.timestamp_millis("start_ms").alias("session_start"),
        F.timestamp_millis("end_ms").alias("session_end"),
        "events",
        "reason",
    )


# The session job and its changes: sessions that are still open are stored rows.

_EMISSION = "kind string, emitted_at timestamp, value int, topic string, src_partition int, src_offset long, pos int"


def _session_emissions(
    fold: Fold,
    emit: Callable[[DataFrame, int, int | None], None],
    source: Source,
    gap_ms: int,
    lateness_ms: int,
    glob: str | None,
    max_files: int | None,
    flush: bool,
) -> None:
    """Call `emit` with each micro-batch's emissions, its number and its watermark, which is null at the end of the input."""
    stored = fold.stored("open", _OPEN_SESSION, "id", "start_ts")
    columns = ["id", "session_start", "kind", "emitted_at", "value", *S.POSITION_COLUMNS]

    def ended(sessions: DataFrame) -> DataFrame:
        final_ms = F.unix_millis("last_ts") + gap_ms - 1
        nowhere = [F.lit(None).cast(t).alias(c) for c, t in zip(S.POSITION_COLUMNS, ("string", "int", "long", "int"))]

        def emission(kind: str, at_ms: Column, value: Column) -> Column:
            return F.struct(F.lit(kind).alias("kind"), F.timestamp_millis(at_ms).alias("emitted_at"), value.alias("value"), *nowhere)

        both = F.array(emission("final", final_ms, F.col("quantity")), emission("closed", final_ms + lateness_ms, F.lit(None).cast("int")))
        return sessions.select("id", F.col("start_ts").alias("session_start"), F.inline(both))

    def step(batch: MicroBatch) -> None:
        new = S.as_stretches(batch.messages).withColumn("is_new", F.lit(True))
        rows = new.unionByName(stored.read(before=batch.number).withColumn("is_new", F.lit(False)))
        joined = write_out(S.join_stretches(rows, gap_ms))
        updates = joined.where("is_new").withColumns({"kind": F.lit("update"), "emitted_at": F.col("start_ts"), "value": F.col("quantity")})
        sessions = joined.where("ends").select("id", F.col("session_start").alias("start_ts"), "latest.*")
        over = _is_over("last_ts", gap_ms, batch.watermark_ms)
        emit(updates.select(columns).unionByName(ended(sessions.where(over))), batch.number, batch.watermark_ms)
        stored.upsert(sessions.where(~over), batch.number, whole=True)

    def finish(number: int) -> None:
        emit(ended(stored.read(before=number)), number, None)

    fold.process(source, step, finish if flush else None, glob, max_files)


def stream_session_updates(
    spark: SparkSession,
    source: Source,
    run: StreamRun,
    gap_ms: int = 5,
    lateness_ms: int = 5,
    delay: str = "3 hours",
    glob: str | None = None,
    max_files: int | None = None,
    flush: bool = True,
) -> DataFrame:
    """Session job: each message's value at once, then final and closed rows per session as event time passes."""
    prepare_session(spark)
    fold = Fold(spark, run, "session_updates", interval_ms(spark, delay))

    def emit(rows: DataFrame, number: int, watermark_ms: int | None) -> None:
        fold.write(rows, "updates", number)

    _session_emissions(fold, emit, source, gap_ms, lateness_ms, glob, max_files, flush)
    return fold.output("updates", f"id int, session_start timestamp, {_EMISSION}")


def stream_emit_on_change(
    spark: SparkSession,
    source: Source,
    run: StreamRun,
    initial: int = 0,
    gap_ms: int = 5,
    lateness_ms: int = 5,
    delay: str = "3 hours",
    glob: str | None = None,
    max_files: int | None = None,
    flush: bool = True,
) -> DataFrame:
    """The session job's update and final values, passed on only when they differ from the id's last emitted one.

    Values wait in a table until no earlier one can come any more, and are then judged in the order of their times.
    """
    prepare_session(spark)
    fold = Fold(spark, run, "emit_on_change", interval_ms(spark, delay))
    waiting = fold.stored("waiting", f"id int, {_EMISSION}", "id", "emitted_at")
    remembered = fold.stored("remembered", "id int, value int", "id")

    def emit(rows: DataFrame, number: int, watermark_ms: int | None) -> None:
        values = rows.where("kind != 'closed'").drop("session_start").unionByName(waiting.read(before=number))
        # The next final value can come 1 ms before the watermark.
        ready = F.lit(True) if watermark_ms is None else F.unix_millis("emitted_at") < watermark_ms - 1
        # The remembered value has no time, so it comes first.
        first = remembered.read(before=number).withColumn("kind", F.lit("update"))
        changes = S.emit_on_change(values.where(ready).unionByName(first, allowMissingColumns=True), initial=initial)
        written = fold.write(changes.where("emitted_at IS NOT NULL"), "changes", number)
        place = F.struct("emitted_at", F.col("kind") == "final", *S.POSITION_COLUMNS)
        remembered.upsert(written.groupBy("id").agg(F.max_by("value", place).alias("value")), number)
        waiting.upsert(values.where(~ready), number, whole=True)

    _session_emissions(fold, emit, source, gap_ms, lateness_ms, glob, max_files, flush)
    return fold.output("changes", f"id int, {_EMISSION}").select("id", "emitted_at", "kind", "value", *S.POSITION_COLUMNS)
