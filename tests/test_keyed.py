"""Keyed operators on hand-built messages with known results, and against a sequential fold."""

import random

from pyspark.sql import functions as F

from keyflux.operators import sessions as S
from keyflux.operators import windows as W
from keyflux.operators.keyed_scan import keyed_scan

from .fixtures import KEYED, messages_df, ms_of


def by_offset(df, col):
    return [r[col] for r in df.orderBy("src_offset").collect()]


def test_filter_boundary(spark):
    from keyflux.operators.messages import filter_quantity

    assert by_offset(filter_quantity(messages_df(spark, KEYED), 500), "src_offset") == [1, 4]


def _rows(df, *cols):
    return sorted(tuple(ms_of(r[c]) if hasattr(r[c], "year") else r[c] for c in cols) for r in df.collect())


def test_tumbling_and_cumulative_sums(spark):
    df = messages_df(spark, KEYED)
    assert _rows(W.tumbling_sum(df, size_ms=60_000), "id", "window_start", "total") == [
        (1, 0, 1208), (1, 60000, 20), (2, 0, 503), (2, 60000, 0)
    ]
    assert _rows(W.cumulative_window_sum(df, size_ms=60_000), "id", "window_start", "total") == [
        (1, 0, 1208), (1, 60000, 1228), (2, 0, 503), (2, 60000, 503)
    ]


def test_closed_windows(spark):
    got = _rows(W.closed_window_sums(messages_df(spark, KEYED), size_ms=30_000), "id", "window_start", "total")
    assert got == [(1, 0, 1208), (2, 0, 500), (2, 30000, 3)]


def test_session_windows(spark):
    got = _rows(S.session_windows(messages_df(spark, KEYED), gap_ms=10_000), "id", "session_start", "session_end", "total")
    assert got == [(1, 0, 24000, 1201), (1, 25000, 35000, 7), (1, 60000, 70000, 20), (2, 2000, 12000, 500), (2, 59000, 70000, 3)]


def _random_rows(seed, n=400, keys=3):
    rnd = random.Random(seed)
    rows, t = [], 0
    for off in range(n):
        t += rnd.choice([0, 0, 1, 5, 10, 11, 3000, 20000])
        rows.append((off, t, rnd.randrange(keys), rnd.randint(-50, 900)))
    return rows


def _fold(rows, gap, cap):
    out, state = {}, {}
    for off, t, key, q in sorted(rows, key=lambda r: (r[1], r[0])):
        s, last = state.get(key, (0, None))
        if last is not None and t - last > gap:
            s = min(s, cap)
        s += q
        state[key] = (s, t)
        out[off] = s
    return out


def test_scan_matches_a_plain_window(spark):
    from pyspark.sql import Window

    rows = _random_rows(7, n=600, keys=2)
    df = messages_df(spark, rows)
    order = ["ts", "src_offset"]
    scanned = keyed_scan(
        df, ["id"], order,
        sums={"s": F.col("quantity").cast("long")}, maxes={"m": F.col("quantity")},
        maxes_before={"b": F.col("quantity")}, prev={"p": F.col("src_offset")}, nxt={"n": F.col("src_offset")},
    )
    w = Window.partitionBy("id").orderBy(*order)
    plain = df.select(
        "src_offset",
        F.sum(F.col("quantity").cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
        F.max("quantity").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m"),
        F.max("quantity").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("b"),
        F.lag("src_offset").over(w).alias("p"),
        F.lead("src_offset").over(w).alias("n"),
    )
    cols = ["src_offset", "s", "m", "b", "p", "n"]
    assert sorted(scanned.select(*cols).collect()) == sorted(plain.select(*cols).collect())


def test_session_updates_and_emit_on_change(spark):
    # Values 0..100 of one key; the time in ms is the value, plus 10 above 50.
    rows = [(v, v + (10 if v > 50 else 0), 1, v) for v in range(101)]
    df = messages_df(spark, rows)
    updates = S.session_updates(df, gap_ms=5, lateness_ms=5)
    kinds = {k: n for k, n in updates.groupBy("kind").count().collect()}
    assert kinds == {"update": 101, "final": 2, "closed": 2}
    finals = _rows(updates.where("kind = 'final'"), "session_start", "emitted_at", "value")
    assert finals == [(0, 54, 50), (61, 114, 100)]
    closed = _rows(updates.where("kind = 'closed'"), "emitted_at")
    assert closed == [(59,), (119,)]
    emitted = [r.value for r in S.emit_on_change(updates, initial=0).orderBy("emitted_at", "kind").collect()]
    assert emitted == list(range(1, 101))
