"""Cutting keys into pieces never changes results: pieces of a few rows equal whole keys."""

import random

import pytest

from pyspark.sql import functions as F

from keyflux.operators import markers as MK
from keyflux.operators import sessions as S
from keyflux.operators.keyed_scan import PIECE, PIECE_ROWS_CONF, cut_hot_keys, keyed_scan
from keyflux.sources.tables import MARKER_EVENTS, PLAYBACK_EVENTS

from .fixtures import at_ms, messages_df



@pytest.fixture
def same(spark):
    """Compare what a function gives with pieces of seven rows and with whole keys."""

    def check(make):
        whole = sorted(make().collect())
        spark.conf.set(PIECE_ROWS_CONF, "7")
        try:
            assert sorted(make().collect()) == whole
        finally:
            spark.conf.unset(PIECE_ROWS_CONF)

    return check


def _rows(seed, n=500, keys=3):
    rnd = random.Random(seed)
    out, t = [], 0
    for off in range(n):
        t += rnd.choice([0, 1, 3, 5, 6, 40, 400])
        out.append((off, t, rnd.randrange(keys), rnd.randint(-20, 900)))
    return out


def test_terminated_sessions_and_markers(spark, same):
    rnd = random.Random(2)
    events = ["Play", "Pause", "Playback.Completed", None, "playback.error"]
    playback, markers, t = [], [], 0
    for seq in range(400):
        t += rnd.choice([0, 2, 50, 3000, 9000])
        playback.append((seq, rnd.randrange(2), rnd.choice(events), at_ms(t), None))
        markers.append((seq, rnd.choice(["a", "b", None]), rnd.choice(["START", "END", "PING", "end"]), at_ms(t)))
    p = spark.createDataFrame(playback, PLAYBACK_EVENTS)
    m = spark.createDataFrame(markers, MARKER_EVENTS)
    same(lambda: S.terminated_sessions(p, timeout_ms=5000))
    same(lambda: MK.start_end_durations(m, timeout_ms=6000))
    same(lambda: MK.marker_pairing_audit(m, timeout_ms=6000))


def test_a_key_with_all_rows_at_one_time_is_cut(spark):
    rows = [(offset, 5, 1, 1) for offset in range(400)] + [(400, 5, 2, 1)]
    spark.conf.set(PIECE_ROWS_CONF, "20")
    try:
        cut = cut_hot_keys(messages_df(spark, rows), ["id"], ["ts", "src_offset"])
        sizes = [r["count"] for r in cut.where("id = 1").groupBy(PIECE).count().collect()]
    finally:
        spark.conf.unset(PIECE_ROWS_CONF)
    assert len(sizes) >= 20 and max(sizes) <= 20
    assert cut.where("id = 2").first()[PIECE] is None


def test_tasks_of_a_scan_grow_with_its_rows(spark):
    rows = messages_df(spark, [(i, i, i % 40, 1) for i in range(400)])
    spark.conf.set(PIECE_ROWS_CONF, "20")
    try:
        scanned = keyed_scan(rows, ["id"], ["ts", "src_offset"], sums={"total": F.col("quantity")})
        assert scanned.rdd.getNumPartitions() == 40  # two for as many rows as a piece has
        assert scanned.agg(F.sum("total")).first()[0] == 40 * 55
    finally:
        spark.conf.unset(PIECE_ROWS_CONF)
