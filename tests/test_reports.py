"""Reports and log-derived queries against brute force in pandas, round
trips and merge laws, on the sf0.01 tables."""

import json
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from episodic.plans import queries as Q

DAY, HOUR = 86_400_000, 3_600_000


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def frame(df):
    return df.toPandas()


def same(got: pd.DataFrame, exp: pd.DataFrame, keys):
    cols = list(exp.columns)
    g = got[cols].sort_values(keys).reset_index(drop=True)
    e = exp[cols].sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(g, e, check_dtype=False)


def test_reject_reason_counts(spark, tables):
    parsed = frame(Q.parse_telemetry(spark, tables).select("line_id", "reject_reason"))
    lines = frame(spark.read.parquet(f"{tables}/telemetry_lines.parquet").select("line_id", "gateway"))
    m = lines.merge(parsed, on="line_id")
    exp = m.groupby(["gateway", "reject_reason"], dropna=False).size().reset_index(name="lines")
    got = frame(Q.reject_reason_counts(spark, tables))
    assert got["lines"].sum() == len(lines)
    def key(d):
        return sorted(zip(d["gateway"], d["reject_reason"].fillna("-"), d["lines"]))

    assert key(got) == key(exp)


def test_arrival_delay(spark, tables):
    acc = frame(Q.telemetry_ingest(spark, tables).select("gateway", "received_at", "ts"))
    ms = (acc["received_at"].astype("datetime64[us]").astype("int64") // 1000) - acc["ts"]
    acc = acc.assign(delay=ms)
    exp = acc.groupby("gateway").agg(
        lines=("delay", "size"), late_lines=("delay", lambda d: int((d > 900_000).sum())), max_delay_ms=("delay", "max")
    ).reset_index()
    same(frame(Q.arrival_delay_by_gateway(spark, tables)), exp, ["gateway"])


def test_firing_reports(spark, tables):
    f = frame(Q.unpivot_alarms(spark, tables).select("vin", "ts", "alarm"))
    f["hour_ms"] = (f["ts"] // HOUR) * HOUR
    exp = f.groupby(["alarm", "hour_ms"]).agg(firings=("vin", "size"), vehicles=("vin", "nunique")).reset_index()
    got = frame(
        Q.alarm_hourly_firings(spark, tables).select(
            "alarm", F.unix_millis("hour").alias("hour_ms"), "firings", "vehicles"
        )
    )
    same(got, exp, ["alarm", "hour_ms"])

    f["day"] = f["ts"] // DAY
    exact = f.groupby(["alarm", "day"])["vin"].nunique().reset_index(name="n")
    est = frame(
        Q.vehicles_per_alarm_day_approx(spark, tables).select(
            "alarm", F.unix_date("day").alias("day"), "vehicles_est"
        )
    )
    m = exact.merge(est, on=["alarm", "day"], how="outer")
    assert m["vehicles_est"].notna().all() and m["n"].notna().all()
    assert ((m["vehicles_est"] - m["n"]).abs() <= 0.05 * m["n"]).all()


def test_episode_reports(spark, tables):
    eps = frame(Q.sessionize_episodes(spark, tables))
    eps["day"] = eps["start_ms"] // DAY
    exp = eps.groupby(["alarm", "day"]).agg(
        episodes=("vin", "size"), vehicles=("vin", "nunique"), total_duration_ms=("duration_ms", "sum")
    ).reset_index()
    got = frame(Q.alarm_daily_summary(spark, tables).withColumn("day", F.unix_date("day")))
    same(got, exp, ["alarm", "day"])

    e = eps.assign(
        vb=eps["vin"].map(lambda s: s.encode()), ab=eps["alarm"].map(lambda s: s.encode())
    ).sort_values(["duration_ms", "vb", "ab", "start_ms"], ascending=[False, True, True, True])
    top = e.head(100).assign(rank=range(1, min(100, len(e)) + 1))
    cols = ["rank", "vin", "alarm", "start_ms", "end_ms", "duration_ms", "start_mileage"]
    same(frame(Q.longest_episodes(spark, tables)), top[cols], ["rank"])


def test_log_derived(spark, tables):
    log = frame(Q.alarm_updates(spark, tables))
    log["day"] = log["emit_ms"] // DAY
    exp = log.groupby(["alarm", "day", "status"]).size().reset_index(name="updates")
    got = frame(Q.update_counts_by_day(spark, tables).withColumn("day", F.unix_date("day")))
    same(got, exp, ["alarm", "day", "status"])

    closed = log[log["status"] == 0]
    rep = frame(Q.closed_episode_report(spark, tables))
    assert len(rep) == len(closed)
    assert (rep["duration_ms"] == rep["end_ms"] - rep["start_ms"]).all()
    assert all(a in m for a, m in zip(rep["alarm"], rep["message"]))

    js = frame(Q.export_updates_string_json(spark, tables))
    back = pd.DataFrame([json.loads(j) for j in js["json"]])
    assert set(back.columns) <= {"vin", "alarm", "start_ms", "end_ms", "status", "event_type", "start_mileage", "emit_ms"}
    assert all(isinstance(v, str) for v in back.drop(columns=["start_mileage"]).to_numpy().ravel())
    key = ["vin", "alarm", "start_ms", "status"]
    merged = log.merge(back.astype({"start_ms": "int64", "status": "int64"}), on=key, suffixes=("", "_j"))
    assert len(merged) == len(log)
    for c in ["end_ms", "event_type", "emit_ms"]:
        assert (merged[c].astype("int64") == merged[f"{c}_j"].astype("int64")).all()
    for a, b in zip(merged["start_mileage"], merged["start_mileage_j"]):
        if a is None or (isinstance(a, float) and math.isnan(a)):
            assert not isinstance(b, str)  # a null mileage is left out
        else:
            assert float(b) == a  # decimal text reads back to the same double

    status = frame(Q.episode_status_upsert(spark, tables))
    eps = frame(Q.sessionize_episodes(spark, tables))
    assert len(status) == len(eps) and not status.duplicated(["vin", "alarm", "start_ms"]).any()
    terminal = log[log["status"] != 1].set_index(["vin", "alarm", "start_ms"])["status"]
    s = status.set_index(["vin", "alarm", "start_ms"])
    assert (s.loc[terminal.index, "status"] == terminal).all()
    assert (s.drop(terminal.index)["status"] == 1).all()


def test_status_merge_is_idempotent(spark, tables):
    from episodic.operators import reports
    from episodic.operators import updates as U
    from episodic.plans import jobs

    tl = jobs.lines_timeline(spark.read.parquet(f"{tables}/telemetry_lines.parquet"))
    batch = reports.episode_status(U.episode_table(tl), U.update_log(tl))
    once = reports.merge_status(batch.limit(0), batch)
    twice = reports.merge_status(once, batch)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_flatten_equals_repeat_log(spark, tables):
    flat = Q.flatten_updates(spark, tables)
    log = Q.alarm_updates_repeat(spark, tables).select(*flat.columns)
    assert flat.exceptAll(log).count() == 0 and log.exceptAll(flat).count() == 0


def test_drain_ends_every_episode_once(spark, tables):
    drained = Q.alarm_updates_drain(spark, tables)
    episodes = Q.sessionize_episodes(spark, tables).count()
    per = drained.groupBy("vin", "alarm", "start_ms").agg(
        F.sum(F.when(F.col("status") == 1, 1).otherwise(0)).alias("opens"),
        F.sum(F.when(F.col("status") != 1, 1).otherwise(0)).alias("ends"),
    )
    assert per.count() == episodes
    assert per.where("opens != 1 or ends != 1").count() == 0
    # Closes agree with the default log; only time-outs are added.
    closes = Q.alarm_updates(spark, tables).where("status = 0")
    assert drained.where("status = 0").exceptAll(closes).count() == 0
