"""Every stateful stream job over three micro-batches and a restart equals its batch form.

The input is made up for the test and in time order, so no message is late. Ids come back after
short and long silences, within a micro-batch and across two.
"""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from keyflux.functions.payload import format_payload
from keyflux.operators import markers as MK
from keyflux.operators import messages as M
from keyflux.operators import sessions as S
from keyflux.operators import windows as W
from keyflux.operators.keyed_scan import PIECE_ROWS_CONF
from keyflux.operators.serving import latest_per_key
from keyflux.sources.tables import MARKER_EVENTS, PLAYBACK_EVENTS, TOPIC_RECORDS
from keyflux.streaming import folds
from keyflux.streaming import jobs as J
from keyflux.streaming.runner import new_run

from .fixtures import at_ms

SHORT = "1 second"


def parts(make, n=90):
    """Three lists of rows; `make` gets a position, a time in ms and a source of random choices."""
    draw, t, rows = random.Random(5), 0, []
    for i in range(n):
        t += draw.choice([0, 1, 3, 5, 6, 40, 4000, 12_000])
        rows.append(make(i, t, draw))
    return [rows[: n // 3], rows[n // 3 : 2 * n // 3], rows[2 * n // 3 :]]


def a_record(i, t, draw):
    messages = ",".join(f'{{"Id": {draw.choice([1, 1, 2, 3])}, "Quantity": {draw.choice([-3, 5, 5, 7, 20])}}}' for _ in range(draw.choice([1, 1, 2])))
    return ("t", i % 2, i, at_ms(t), 0, None, f"[{messages}]")


RECORDS = parts(a_record)
RECORDS[1] += RECORDS[0][:4]  # replayed
MARKERS = parts(lambda i, t, draw: (i, draw.choice(["a", "a", "b", None]), draw.choice(["START", "END", "PING"]), at_ms(t)))
PLAYBACK = parts(lambda i, t, draw: (i, draw.randrange(2), draw.choice(["Play", "Pause", "Playback.Completed", None]), at_ms(t), None))


def land(folder, index, rows, schema):
    os.makedirs(folder, exist_ok=True)
    types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "timestamp": pa.timestamp("us", tz="UTC")}
    columns = {f.name: pa.array(c, types[f.dataType.simpleString()]) for f, c in zip(schema, zip(*rows))}
    path = os.path.join(folder, f"part-{index}.parquet")
    pq.write_table(pa.table(columns), path)
    os.utime(path, (1_700_000_000 + index * 10,) * 2)


def run_in_parts(spark, folder, job, rows, schema, **options):
    """Two micro-batches, then a new start with a third."""
    run = new_run(spark, "test_micro_batches")
    land(folder, 0, rows[0], schema)
    land(folder, 1, rows[1], schema)
    pause = {"flush": False} if "flush" in job.__code__.co_varnames else {}
    job(spark, folder, run, max_files=1, **options, **pause)
    land(folder, 2, rows[2], schema)
    return job(spark, folder, run, max_files=1, **options)


def messages(spark):
    return M.parse_messages(spark.createDataFrame([r for part in RECORDS for r in part], TOPIC_RECORDS))


def latest_windows(df):
    return latest_per_key(W.tumbling_sum(df), "id", "window_start", ["window_start", "total"])


def same_rows(got, expected):
    columns = got.columns
    assert sorted(got.collect(), key=str) == sorted(expected.select(*columns).collect(), key=str)


def test_marker_and_player_jobs(spark, scratch_dir):
    got = run_in_parts(spark, f"{scratch_dir}/m", J.stream_start_end_durations, MARKERS, MARKER_EVENTS, delay=SHORT, timeout_ms=6000)
    table = spark.createDataFrame([r for part in MARKERS for r in part], MARKER_EVENTS)
    same_rows(got, MK.start_end_durations(table.where("key IS NOT NULL"), timeout_ms=6000))
    got = run_in_parts(spark, f"{scratch_dir}/p", J.stream_terminated_sessions, PLAYBACK, PLAYBACK_EVENTS, delay=SHORT)
    table = spark.createDataFrame([r for part in PLAYBACK for r in part], PLAYBACK_EVENTS)
    same_rows(got, S.terminated_sessions(table))


def test_seen_offsets_are_kept_as_ranges(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(folds, "BLOCK", 50)
    seen = folds.SeenOffsets(spark, f"{scratch_dir}/seen")

    def records(*offsets):
        return spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, src_partition int, src_offset long")

    known = set()
    for number, offsets in enumerate([range(0, 100, 2), [*range(1, 60, 2), 4, 4], range(0, 100), [500, 7, 99]]):
        found = [r.src_offset for r in seen.unseen(records(*offsets), number).collect()]
        assert sorted(found) == sorted(set(offsets) - known)
        seen.add(records(*offsets), number, {})
        known |= set(offsets)
    assert sorted((r.block, [tuple(x) for x in r.ranges]) for r in seen.table.read().collect()) == [(0, [(0, 49)]), (1, [(50, 99)]), (10, [(500, 500)])]
