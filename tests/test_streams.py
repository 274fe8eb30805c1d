"""Stream jobs over several micro-batches and across restarts, against the batch forms."""

import datetime as dt
import os
import threading
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyflux.operators import messages as M
from keyflux.operators import windows as W
from keyflux.plans import jobs
from keyflux.sources.tables import TOPIC_RECORDS
from keyflux.streaming import jobs as J
from keyflux.sources.topics import to_console
from keyflux.streaming.runner import BatchReports, new_run

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
T0 = dt.datetime(2025, 6, 2, tzinfo=dt.timezone.utc)
ARROW = pa.schema(
    [("topic", pa.string()), ("src_partition", pa.int32()), ("src_offset", pa.int64()),
     ("ts", pa.timestamp("us", tz="UTC")), ("ts_type", pa.int32()), ("key", pa.string()), ("value", pa.string())]
)


def record(offset, seconds, pairs, partition=0):
    value = "[" + ",".join(f'{{"Id": "{i}","Quantity": "{q}"}}' for i, q in pairs) + "]"
    return ("t", partition, offset, T0 + dt.timedelta(seconds=seconds), 0, None, value)


def land(folder, index, rows):
    """Write one landed file; later files get later modification times."""
    os.makedirs(folder, exist_ok=True)
    cols = list(zip(*rows))
    table = pa.table({f.name: list(c) for f, c in zip(ARROW, cols)}, schema=ARROW)
    path = os.path.join(folder, f"part-{index:03d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 10
    os.utime(path, (stamp, stamp))


# Three micro-batches of records made up for the test. Ids 1 and 2 have bursts split across batches; offset 4
# is replayed in the second batch; the last batch holds an invalid payload.
BATCHES = [
    [record(1, 0, [(1, 5), (2, 7)]), record(2, 3, [(1, 6)]), record(3, 30, [(1, 1)]), record(4, 31, [(2, 2)])],
    [record(4, 31, [(2, 2)]), record(5, 45, [(1, 4), (1, 9)]), record(6, 50, [(2, 3)]), record(7, 100, [(1, 2)])],
    [record(8, 101, [(2, 8)]), record(9, 140, [(1, 3)]),
     ("t", 0, 10, T0 + dt.timedelta(seconds=141), 0, None, "not json")],
]


def batch_messages(spark, batches):
    rows = [r for b in batches for r in b]
    return M.parse_messages(spark.createDataFrame(rows, TOPIC_RECORDS))


def test_tumbling_sums_drop_late_messages(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    late = [record(20, 1, [(1, 1000)])]
    land(source, 0, BATCHES[0])
    land(source, 1, BATCHES[1])
    land(source, 2, late)
    got = J.stream_tumbling_sums(spark, source, new_run(spark, "test_windows"), size_ms=10_000, delay="5 seconds", max_files=1)
    # The late message (1 s) is below the watermark (100 s - 5 s) of its micro-batch.
    expected = W.tumbling_sum(batch_messages(spark, BATCHES[:2]), size_ms=10_000)
    assert sorted(got.collect()) == sorted(expected.select("id", "window_start", "window_end", "total").collect())


def test_ingest_splits_records_into_messages_and_quarantine(spark, scratch_dir):
    source = os.path.join(scratch_dir, "in")
    for i, b in enumerate(BATCHES):
        land(source, i, b)
    run = new_run(spark, "test_ingest")
    msgs = J.ingest_validated_messages(spark, source, run)
    again = J.ingest_validated_messages(spark, source, run)
    records = spark.createDataFrame([r for b in BATCHES for r in b], TOPIC_RECORDS)
    assert sorted(msgs.collect()) == sorted(M.parse_messages(records).collect())
    assert sorted(again.collect()) == sorted(msgs.collect())
    quarantine = J.read_ingested(spark, run, "quarantine")
    assert sorted(quarantine.collect()) == sorted(M.rejected_payloads(records).collect())
    folders = sorted(os.listdir(run.output("messages").removeprefix("file:")))
    assert [f for f in folders if not f.startswith(("_", "."))] == ["date=2025-06-02"]


@pytest.mark.parametrize("job", [J.stream_tumbling_sums, J.stream_session_windows])
def test_late_rows_of_the_second_batch_are_dropped(spark, scratch_dir, job):
    source = os.path.join(scratch_dir, "in")
    land(source, 0, [record(1, 0, [(1, 5)]), record(2, 100, [(1, 6)])])
    expected = job(spark, source, new_run(spark, "test_on_time"), delay="5 seconds").collect()
    run = new_run(spark, "test_late")
    job(spark, source, run, delay="5 seconds", flush=False)
    land(source, 1, [record(3, 50, [(1, 1000)])])  # below the watermark of 95 s
    assert sorted(job(spark, source, run, delay="5 seconds").collect()) == sorted(expected)


def test_a_run_goes_on_with_new_input_until_it_is_drained(spark, scratch_dir):
    source, run = os.path.join(scratch_dir, "in"), new_run(spark, "test_resume")
    for index, batch in enumerate(BATCHES):
        land(source, index, batch)
        got = J.stream_tumbling_sums(spark, source, run, size_ms=10_000, flush=index == 2)
    expected = W.tumbling_sum(batch_messages(spark, BATCHES), size_ms=10_000)
    assert sorted(got.collect()) == sorted(expected.select("id", "window_start", "window_end", "total").collect())
    land(source, 3, [record(30, 150, [(1, 1)])])
    with pytest.raises(RuntimeError, match="drained"):
        J.stream_tumbling_sums(spark, source, run, size_ms=10_000)


def test_a_table_in_part_files_is_read_like_one_file(spark, scratch_dir):
    for index, batch in enumerate(BATCHES):
        land(os.path.join(scratch_dir, "topic_records.parquet"), index, batch)
    got = jobs.totals_to_map(spark, scratch_dir)
    expected = batch_messages(spark, BATCHES).groupBy("id").sum("quantity")
    assert sorted(got.collect()) == sorted(expected.collect())
    assert jobs.stream_filter_relay(spark, scratch_dir).count() == 0  # nothing is above 500
    assert jobs.stream_dropped_late_rows(spark, scratch_dir).count() == 0


def test_micro_batches_report_messages_and_late_drops(spark, scratch_dir):
    source, reports = os.path.join(scratch_dir, "in"), BatchReports()
    land(source, 0, BATCHES[0])
    land(source, 1, BATCHES[1])
    land(source, 2, [record(20, 1, [(1, 1000), (2, 1000)])])  # two messages, both late
    spark.streams.addListener(reports)
    try:
        J.stream_tumbling_sums(spark, source, new_run(spark, "test_reports"), delay="5 seconds", max_files=1, flush=False)
    finally:
        spark.streams.removeListener(reports)
    assert sum(reports.dropped.values()) == 2
    counts = [m["messages"] for run in reports.metrics.values() for m in run]
    assert counts[:2] == [5, 4] and sum(counts) == 9  # a replayed message counts once


def test_the_console_gets_every_row(spark, scratch_dir):
    path = os.path.join(scratch_dir, "console")
    to_console(spark.range(50), lambda line: open(path, "a").write(line + "\n"))
    assert len(open(path).readlines()) == 50
