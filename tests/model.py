"""A plain-Python model of the episode rules, for small inputs in tests.

Input: alarm readings ``(vin, ts, veh_odo, alarms)`` (one per line, copies
kept), ``alarms`` a set of catalog names.  Output: episodes, spans and update
logs as lists of tuples.
"""

from collections import defaultdict


def episodes(readings, gap_ms):
    per = defaultdict(dict)  # (vin, alarm) -> {ts: min odo}
    for vin, ts, odo, alarms in readings:
        for a in alarms:
            d = per[(vin, a)]
            cur = d.get(ts, "unset")
            if cur == "unset":
                d[ts] = odo
            elif odo is not None and (cur is None or odo < cur):
                d[ts] = odo
    out = []
    for (vin, a), d in per.items():
        ts_list = sorted(d)
        start = prev = ts_list[0]
        for t in ts_list[1:]:
            if t - prev > gap_ms:
                out.append((vin, a, start, prev, d[start]))
                start = t
            prev = t
        out.append((vin, a, start, prev, d[start]))
    return out


def spans(readings, idle_ms):
    per = defaultdict(list)
    for vin, ts, _odo, _alarms in readings:
        per[vin].append(ts)
    out = []
    for vin, ts_list in per.items():
        ts_list.sort()
        first = prev = ts_list[0]
        n = 1
        for t in ts_list[1:]:
            if t - prev > idle_ms:
                out.append((vin, first, prev, n))
                first, n = t, 0
            prev = t
            n += 1
        out.append((vin, first, prev, n))
    return out


def update_log(readings, policy="any_alarm", gap_ms=15_000, idle_ms=900_000, as_of_ms=None):
    eps = episodes(readings, gap_ms)
    sps = spans(readings, idle_ms)
    if as_of_ms is None:
        as_of_ms = max(r[1] for r in readings)
    by_vin_spans = defaultdict(list)
    for s in sps:
        by_vin_spans[s[0]].append(s)
    vin_ts = defaultdict(list)
    weight = defaultdict(int)
    for vin, ts, _odo, alarms in readings:
        vin_ts[vin].append(ts)
        weight[(vin, ts)] += 2 * len(alarms)
    for v in vin_ts:
        vin_ts[v] = sorted(set(vin_ts[v]))
    starts = defaultdict(list)
    for vin, a, s, _e, _o in eps:
        starts[(vin, a)].append(s)
    for k in starts:
        starts[k].sort()

    def span_of(vin, t):
        for s in by_vin_spans[vin]:
            if s[1] <= t <= s[2]:
                return s
        raise AssertionError("no span")

    rows = []
    for vin, a, s, e, odo in eps:
        sp = span_of(vin, s)
        last = sp[2]
        later = any(x[1] > last for x in by_vin_spans[vin])
        expired = later or last + idle_ms < as_of_ms
        rows.append((vin, a, s, s, 1, 1, odo, s))
        close_any = next((t for t in vin_ts[vin] if t > e + gap_ms), None)
        if close_any is not None and close_any > last:
            close_any = None
        nxt = next((t for t in starts[(vin, a)] if t > s), None)
        if nxt is not None and nxt > last:
            nxt = None
        close = close_any if policy == "any_alarm" else nxt
        if close is not None:
            rows.append((vin, a, s, e, 0, 1, odo, close))
        elif expired:
            rows.append((vin, a, s, e, 2, 1, odo, last + idle_ms))
        if policy == "repeat":
            hi = nxt if nxt is not None else last + 1
            for t in vin_ts[vin]:
                if e + gap_ms < t < hi:
                    rows += [(vin, a, s, e, 0, 1, odo, t)] * weight[(vin, t)]
    return rows
