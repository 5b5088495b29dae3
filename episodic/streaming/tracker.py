"""Keyed, stateful episode tracking across micro-batches.

One state per vehicle holds its current span (time of the last alarm
reading) and at most one episode per catalog alarm: start, last firing,
start mileage and, under ``any_alarm``, whether it was already reported
closed.  Each micro-batch applies the vehicle's new alarm readings in time
order; the state times out when the vehicle has no alarm reading for
``idle_ms`` (event time: the watermark, i.e. the greatest reading time of
earlier micro-batches, passes ``span_last + idle_ms``), which reports the
episodes still open with status 2 and drops the state.

The function is run by ``groupBy("vin").applyInPandasWithState``: Spark
shuffles readings by vehicle, keeps the state in the checkpointed state
store, and calls the function once per vehicle with data or a due timer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

from episodic.functions.catalog import CLOSED, OPENED, TIMED_OUT

OUTPUT_SCHEMA = (
    "vin string, pos int, start_ms bigint, end_ms bigint, status int, "
    "start_mileage double, emit_ms bigint, snapshot boolean, copies int"
)
STATE_SCHEMA = (
    "span_last bigint, pos array<int>, start array<bigint>, last array<bigint>, "
    "odo array<double>, closed array<boolean>"
)
COLUMNS = ["vin", "pos", "start_ms", "end_ms", "status", "start_mileage", "emit_ms", "snapshot", "copies"]
#: Readings looked at, and rows handed on, at a time: a busy vehicle has very many.
BLOCK = 10_000


class VehicleState:
    """Episodes of one vehicle's current span, by catalog position."""

    def __init__(self, span_last=None, episodes=None):
        self.span_last = span_last
        # pos -> [start, last, odo, closed]
        self.episodes: dict[int, list] = episodes or {}

    @classmethod
    def load(cls, state) -> VehicleState:
        if not state.exists:
            return cls()
        span_last, pos, start, last, odo, closed = state.get
        eps = {int(p): [int(s), int(e), (None if o is None or pd.isna(o) else float(o)), bool(c)]
               for p, s, e, o, c in zip(pos, start, last, odo, closed)}
        return cls(int(span_last), eps)

    def dump(self) -> tuple:
        items = sorted(self.episodes.items())
        return (
            self.span_last,
            [p for p, _ in items],
            [e[0] for _, e in items],
            [e[1] for _, e in items],
            [e[2] for _, e in items],
            [e[3] for _, e in items],
        )


class Tracker:
    """The episode rules applied reading by reading for one vehicle."""

    def __init__(self, n_alarms: int, gap_ms: int, idle_ms: int, policy: str):
        self.n = n_alarms
        self.gap = gap_ms
        self.idle = idle_ms
        self.policy = policy

    def expire(self, vin: str, st: VehicleState, out: list) -> None:
        """Report the span's episodes left open with status 2 and clear it."""
        if st.span_last is None:
            return
        emit = st.span_last + self.idle
        for p, (start, last, odo, closed) in sorted(st.episodes.items()):
            if self.policy == "any_alarm" and closed:
                continue
            out.append((vin, p, start, last, TIMED_OUT, odo, emit, False, 1))
        st.episodes.clear()
        st.span_last = None

    def apply(self, vin: str, st: VehicleState, t: int, fired: list[int], odos: dict[int, float | None],
              weight: int, out: list) -> None:
        """One reading time ``t`` on which the alarms ``fired`` fire."""
        if st.span_last is not None and t - st.span_last > self.idle:
            self.expire(vin, st, out)
        fired_set = set(fired)
        for p, ep in sorted(st.episodes.items()):
            start, last, odo, closed = ep
            stale = t > last + self.gap
            if not stale:
                continue
            if self.policy == "any_alarm":
                if not closed:
                    out.append((vin, p, start, last, CLOSED, odo, t, False, 1))
                    ep[3] = True
            elif p in fired_set:
                out.append((vin, p, start, last, CLOSED, odo, t, False, 1))
            elif self.policy == "repeat":
                out.append((vin, p, start, last, CLOSED, odo, t, False, weight))
        for p in fired:
            ep = st.episodes.get(p)
            if ep is not None and t - ep[1] <= self.gap:
                ep[1] = t
            else:
                odo = odos.get(p)
                st.episodes[p] = [t, t, odo, False]
                out.append((vin, p, t, t, OPENED, odo, t, False, 1))
        st.span_last = t

    def snapshot(self, vin: str, st: VehicleState, out: list) -> None:
        """The vehicle's episodes still open, as ``snapshot`` rows."""
        for p, (start, last, odo, closed) in sorted(st.episodes.items()):
            if not closed:
                out.append((vin, p, start, last, OPENED, odo, st.span_last, True, 1))


def _compact(pdf: pd.DataFrame) -> pd.DataFrame:
    """One row per distinct (time, alarm set): least mileage and line count
    (``cnt``, 1 per line when absent)."""
    if "cnt" not in pdf.columns:
        pdf = pdf.assign(cnt=1)
    return pdf.groupby(["ts", "mask"], as_index=False, sort=False).agg(
        veh_odo=("veh_odo", "min"), cnt=("cnt", "sum")
    )


def _readings(pdfs: Iterator[pd.DataFrame]) -> pd.DataFrame:
    """All readings of one vehicle.  Most vehicles have one small chunk, which stays as
    it is.  Of a busy one, each Arrow chunk is compacted as it arrives, so copies of a
    line never pile up in memory."""
    pdf = next(pdfs)
    parts = [_compact(c[["ts", "mask", "veh_odo"]]) for c in pdfs]
    if not parts:
        return pdf
    return _compact(pd.concat([_compact(pdf[["ts", "mask", "veh_odo"]]), *parts], ignore_index=True))


def _readings_by_time(pdf: pd.DataFrame, n: int):
    """Readings of one vehicle merged per time: firing positions, least
    mileage per firing alarm, and the weight (twice the alarms firing,
    summed over lines)."""
    ts = pdf["ts"].to_numpy(dtype=np.int64)
    order = np.argsort(ts, kind="stable")
    ts = ts[order]
    masks = pdf["mask"].to_numpy(dtype=np.int64)[order]
    odo = pdf["veh_odo"].to_numpy(dtype=float)[order]
    cnt = pdf["cnt"].to_numpy(dtype=np.int64)[order] if "cnt" in pdf.columns else np.ones(len(ts), np.int64)
    cuts = np.flatnonzero(np.diff(ts, prepend=ts[0] - 1, append=ts[-1] + 1)) if len(ts) else ts  # rows are sorted: one pass, however long the batch
    for at in range(0, len(cuts) - 1, BLOCK):
        edges = cuts[at : at + BLOCK + 1]
        first = edges[0]
        bits = ((masks[first : edges[-1], None] >> np.arange(n)) & 1).astype(bool)
        weight = 2 * bits.sum(axis=1) * cnt[first : edges[-1]]
        for begin, end in zip(edges[:-1], edges[1:]):
            b, km = bits[begin - first : end - first], odo[begin:end]
            fired = np.nonzero(b.any(axis=0))[0].tolist()
            odos = {}
            for p in fired:
                vals = km[b[:, p]]
                vals = vals[~np.isnan(vals)]
                odos[p] = float(vals.min()) if len(vals) else None
            yield int(ts[begin]), fired, odos, int(weight[begin - first : end - first].sum())


def make_state_function(n_alarms: int, gap_ms: int, idle_ms: int, policy: str = "any_alarm",
                        clock: str = "event", snapshots: bool = False):
    """The function for ``applyInPandasWithState``.

    ``clock="event"`` times a vehicle out by event time (needs a watermark
    on the readings); ``"processing"`` by wall-clock time since its last
    micro-batch with data, as a live job without replay would.  A row stands for
    ``copies`` equal ones.
    """
    # Ship this module's code with the function, so Python workers need not
    # have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    tracker = Tracker(n_alarms, gap_ms, idle_ms, policy)

    def fn(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        vin = key[0]
        out: list = []
        if state.hasTimedOut:
            st = VehicleState.load(state)
            tracker.expire(vin, st, out)
            state.remove()
        else:
            pdf = _readings(pdfs)
            st = VehicleState.load(state)
            if st.span_last is not None:
                # Readings older than the vehicle's clock are late: dropped.
                pdf = pdf[pdf["ts"] >= st.span_last]
            for t, fired, odos, weight in _readings_by_time(pdf, n_alarms):
                tracker.apply(vin, st, t, fired, odos, weight, out)
                if len(out) >= BLOCK:
                    yield pd.DataFrame(out, columns=COLUMNS)
                    out.clear()
            if snapshots:
                tracker.snapshot(vin, st, out)
            if st.span_last is None:
                state.remove()
            else:
                state.update(st.dump())
                if clock == "event":
                    state.setTimeoutTimestamp(st.span_last + idle_ms - 1)  # the watermark is 1 ms behind the clock
                else:
                    state.setTimeoutDuration(idle_ms)
        if out:
            yield pd.DataFrame(out, columns=COLUMNS)

    return fn
