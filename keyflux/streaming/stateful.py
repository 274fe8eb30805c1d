"""Keyed stateful processors for `transformWithStateInPandas`.

Spark groups each micro-batch's rows by key and calls a processor once per
key with that key's rows and its stored state. Every processor here sorts the
key's rows in the batch order, folds them with vectorized pandas arithmetic
starting from the stored state, and stores the new state. Event-time timers
fire idle reports and timeouts once the watermark passes them.

Rows are handled before timers within a micro-batch, so a gap that a new row
reveals is reported by the row handler itself; the timer then finds nothing
pending. Times inside the processors are epoch milliseconds of the message
time; timers are set on the shifted event time that carries the watermark
(`shift_ms`).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle


def _rows(rows: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    pdf = pd.concat(list(rows), ignore_index=True)
    return pdf.sort_values(list(order), kind="stable", ignore_index=True)


def _reset_timer(handle: StatefulProcessorHandle, at_ms: int) -> None:
    for timer in list(handle.listTimers()):
        handle.deleteTimer(timer)
    handle.registerTimer(int(at_ms))


def _on_time(pdf: pd.DataFrame, timerValues, shift_ms: int) -> pd.DataFrame:
    """Drop rows below the current micro-batch's watermark.

    Spark itself drops rows below the previous micro-batch's watermark, one
    batch behind; the processors apply the current one, so a row is late
    exactly when its time is below the greatest time of all earlier
    micro-batches minus the delay.
    """
    watermark = timerValues.getCurrentWatermarkInMs()
    if watermark <= 0:
        return pdf
    return pdf[pdf["ts_ms"].to_numpy(dtype="int64") + shift_ms >= watermark]


def _clear_timers(handle: StatefulProcessorHandle) -> None:
    for timer in list(handle.listTimers()):
        handle.deleteTimer(timer)


class MarkerPairing(StatefulProcessor):
    """Match END markers to the key's pending START within `timeout_ms`.

    State: the pending START's time. A later START replaces it, a matching END
    or an expiry timer clears it.
    """

    def __init__(self, timeout_ms: int, shift_ms: int, order: Sequence[str] = ("ts_ms", "seq")):
        self.timeout_ms, self.shift_ms, self.order = timeout_ms, shift_ms, list(order)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.pending = handle.getValueState("pending", "start_ms long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _on_time(_rows(rows, self.order), timerValues, self.shift_ms)
        if pdf.empty:
            return
        marker = pdf["marker"].to_numpy(dtype=object)
        ts = pdf["ts_ms"].to_numpy(dtype="int64")
        has_pending = self.pending.exists()
        start0 = self.pending.get()[0] if has_pending else 0
        prev_marker = np.concatenate([["START" if has_pending else ""], marker[:-1]])
        prev_ts = np.concatenate([[start0], ts[:-1]])
        emits = (marker == "END") & (prev_marker == "START") & (ts - prev_ts <= self.timeout_ms)
        if marker[-1] == "START":
            self.pending.update((int(ts[-1]),))
            _reset_timer(self.handle, ts[-1] + self.timeout_ms + 1 + self.shift_ms)
        else:
            self.pending.clear()
            _clear_timers(self.handle)
        if emits.any():
            yield pd.DataFrame(
                {"key": np.full(int(emits.sum()), key[0], dtype=object), "start_ms": prev_ts[emits],
                 "end_ms": ts[emits]}
            )

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.pending.clear()
        return iter(())

    def close(self) -> None:
        pass


class TerminatedSessions(StatefulProcessor):
    """Sessions closed by an end event at once, or by `timeout_ms` of event-time inactivity.

    State: the open session (start, last time, events). A session that ends
    with an end event is emitted and cleared immediately; a timer just past
    the open session's timeout emits it once the watermark passes.
    """

    def __init__(self, timeout_ms: int, shift_ms: int, end_events: Sequence[str], order: Sequence[str] = ("ts_ms", "seq")):
        self.timeout_ms, self.shift_ms, self.order = timeout_ms, shift_ms, list(order)
        self.end_events = list(end_events)

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.open = handle.getValueState("open", "start_ms long, last_ms long, events long")

    def _out(self, key, starts, ends, events, reasons) -> pd.DataFrame:
        n = len(starts)
        return pd.DataFrame(
            {"device_id": np.full(n, key[0], dtype="int32"), "start_ms": np.asarray(starts, dtype="int64"),
             "end_ms": np.asarray(ends, dtype="int64"), "events": np.asarray(events, dtype="int64"),
             "reason": np.asarray(reasons, dtype=object)}
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _on_time(_rows(rows, self.order), timerValues, self.shift_ms)
        if pdf.empty:
            return
        ts = pdf["ts_ms"].to_numpy(dtype="int64")
        is_end = pdf["event"].isin(self.end_events).to_numpy()
        has_open = self.open.exists()
        o_start, o_last, o_events = self.open.get() if has_open else (0, 0, 0)
        prev_ts = np.concatenate([[o_last], ts[:-1]])
        prev_end = np.concatenate([[False], is_end[:-1]])
        starts = prev_end | (ts - prev_ts > self.timeout_ms)
        starts[0] = (not has_open) or bool(ts[0] - o_last > self.timeout_ms)
        session = np.cumsum(starts)
        out = []
        frame = pd.DataFrame({"s": session, "ts": ts, "end": is_end})
        grouped = frame.groupby("s", sort=True)
        first_ts = grouped["ts"].first().to_numpy()
        last_ts = grouped["ts"].last().to_numpy()
        count = grouped["ts"].size().to_numpy().astype("int64")
        ended = grouped["end"].last().to_numpy()
        ids = grouped["ts"].first().index.to_numpy()
        if has_open and ids[0] == 0:
            first_ts[0] = o_start
            count[0] += o_events
        elif has_open:
            out.append(self._out(key, [o_start], [o_last + self.timeout_ms], [o_events], ["timeout"]))
        closed = np.ones(len(ids), dtype=bool)
        closed[-1] = bool(ended[-1])
        if closed.any():
            ends = np.where(ended, last_ts, last_ts + self.timeout_ms)
            reasons = np.where(ended, "end_event", "timeout")
            out.append(self._out(key, first_ts[closed], ends[closed], count[closed], reasons[closed]))
        if ended[-1]:
            self.open.clear()
            _clear_timers(self.handle)
        else:
            self.open.update((int(first_ts[-1]), int(last_ts[-1]), int(count[-1])))
            _reset_timer(self.handle, last_ts[-1] + self.timeout_ms + 1 + self.shift_ms)
        if out:
            yield pd.concat(out, ignore_index=True)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        if self.open.exists():
            start, last, events = self.open.get()
            self.open.clear()
            yield self._out(key, [start], [last + self.timeout_ms], [events], ["timeout"])

    def close(self) -> None:
        pass
