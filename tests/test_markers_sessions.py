"""START/END pairing, playback sessions and late-row labels on hand-built rows."""

from keyflux.operators import lateness as L
from keyflux.operators import markers as MK
from keyflux.operators import sessions as S
from keyflux.sources.tables import MARKER_EVENTS, PLAYBACK_EVENTS

from .fixtures import at_ms, ms_of

H = 3_600_000

MARKERS = {
    "a": [("START", 0), ("END", 1)],
    "b": [("END", 0)],
    "c": [("START", 0), ("START", 1), ("END", 2)],
    "d": [("START", 0), ("END", 5)],
    "e": [("START", 0), ("END", 1), ("END", 2)],
    "f": [("START", 0), ("END", 4)],
    "g": [("START", 0), ("START", 3), ("END", 5)],
    "h": [("START", 0), ("PING", 1), ("END", 2)],
    "i": [("start", 0), (" END", 1), (None, 2)],
}


def _markers(spark):
    rows, seq = [], 0
    for key, events in MARKERS.items():
        for marker, hour in events:
            rows.append((seq, key, marker, at_ms(hour * H)))
            seq += 1
    rows.append((seq, None, "START", at_ms(0)))
    return spark.createDataFrame(rows, MARKER_EVENTS)


def test_start_end_durations(spark):
    got = {r.key: r.duration_ms for r in MK.start_end_durations(_markers(spark)).collect()}
    assert got == {"a": H, "c": H, "e": H, "f": 4 * H, "g": 2 * H, "h": 2 * H}


def test_marker_pairing_audit(spark):
    got = {(r.key, r.marker, ms_of(r.ts) // H): r.status for r in MK.marker_pairing_audit(_markers(spark)).collect()}
    assert got[("c", "START", 0)] == "replaced"
    assert got[("c", "START", 1)] == "matched"
    assert got[("d", "START", 0)] == "expired"
    assert got[("d", "END", 5)] == "unmatched"
    assert got[("e", "END", 2)] == "unmatched"
    assert got[("h", "PING", 1)] == "ignored"
    assert got[("i", "start", 0)] == "ignored"
    assert got[(None, "START", 0)] == "ignored"
    assert len(got) == sum(len(v) for v in MARKERS.values()) + 1


def test_terminated_sessions(spark):
    s = 1000
    rows = [(1, 7, "Play", at_ms(0), None), (2, 7, "Playback.Completed", at_ms(2 * s), None),
            (3, 7, "Play", at_ms(3 * s), None), (4, 7, "Play", at_ms(20 * s), None),
            (5, 8, "playback.completed", at_ms(0), None), (6, 8, None, at_ms(5 * s), None)]
    df = spark.createDataFrame(rows, PLAYBACK_EVENTS)
    got = sorted(
        (r.device_id, ms_of(r.session_start), ms_of(r.session_end), r.events, r.reason)
        for r in S.terminated_sessions(df).collect()
    )
    assert got == [
        (7, 0, 2 * s, 2, "end_event"), (7, 3 * s, 8 * s, 1, "timeout"), (7, 20 * s, 25 * s, 1, "timeout"),
        (8, 0, 10 * s, 2, "timeout"),
    ]


def test_late_rows(spark):
    rows = [(off, t) for off, t in enumerate([20, 17, 16, 12, 11])]
    df = spark.createDataFrame([("t", 0, off, at_ms(t)) for off, t in rows], "topic string, src_partition int, src_offset long, ts timestamp")
    labelled = L.label_late_rows(df, ["topic", "src_partition"], ["src_offset"], gap_ms=5, lateness_ms=5)
    got = [r.status for r in labelled.orderBy("src_offset").collect()]
    assert got == ["on_time", "on_time", "late", "late", "dropped"]
