import math
from collections import defaultdict
from datetime import datetime, timedelta

from docflow.plans import stream_jobs, telemetry_jobs as J
from docflow.streaming import state as St
from tests.brute import json_literal_entries, naive, rows


def _order(r):
    return (naive(r["reading_ts"]), naive(r["arrival_ts"]), r["reading_id"])


def expected_state(folder, cutoff, until=None):
    best = {}
    for r in rows(folder, "telemetry"):
        dev = r["metadata"]["device_id"]
        if dev is None or (cutoff and not naive(r["reading_ts"]) > cutoff):
            continue
        if until and not (naive(r["reading_ts"]) is not None and naive(r["reading_ts"]) <= until):
            continue
        for k, lit, typ in json_literal_entries(r["measures"]) or []:
            if typ == "null":
                continue
            key = (dev, k)
            if key not in best or _order(r) > best[key][0]:
                best[key] = (_order(r), lit)
    upd = defaultdict(lambda: datetime.min)
    for (dev, k), (o, _) in best.items():
        upd[dev] = max(upd[dev], o[0])
    return sorted((dev, k, lit, o[0], upd[dev]) for (dev, k), (o, lit) in best.items())


def _got(df):
    return sorted((r.device_id, r.measure, r.value, r.ts, r.updated_at) for r in df.collect())


def test_current_state_matches_brute_force(spark, odd):
    cutoff = datetime(2024, 6, 1)
    assert _got(J.device_current_state(spark, odd)) == expected_state(odd, cutoff)


def test_state_stream_equals_state_without_cutoff(spark, sf, tmp_path):
    got = _got(stream_jobs.device_state_stream(spark, sf, out_dir=str(tmp_path)))
    assert got == expected_state(sf, None)


def test_state_stream_deals_readings_over_more_tasks(spark, sf, tmp_path, monkeypatch):
    monkeypatch.setattr(stream_jobs, "TASK_READINGS", 1000)
    update, tasks = St.state_updates, []

    def spy(readings):
        tasks.append(readings._jdf.queryExecution().logical().toString())
        return update(readings)

    monkeypatch.setattr(St, "state_updates", spy)
    assert _got(stream_jobs.device_state_stream(spark, sf, out_dir=str(tmp_path))) == expected_state(sf, None)
    assert f", {4 + len(rows(sf, 'telemetry')) // 1000}" in tasks[0].splitlines()[0] and "device_id" in tasks[0].splitlines()[0]


def test_measure_profile(spark, odd):
    data = rows(odd, "telemetry")
    n = len(data)
    types, counts, cur = defaultdict(set), defaultdict(int), {}
    for r in data:
        for k, lit, typ in json_literal_entries(r["measures"]) or []:
            if typ == "null":
                continue
            types[k].add(typ)
            counts[k] += 1
            if typ in ("array", "object"):
                continue
            if k not in cur or _order(r) > cur[k][0]:
                cur[k] = (_order(r), lit)
    got = {r.measure: r for r in J.measure_field_profile(spark, odd).collect()}
    assert set(got) == set(counts)
    for k, r in got.items():
        assert r.types == sorted(types[k])
        assert r.readings == counts[k]
        assert abs(r.pct - round(100 * counts[k] / n, 2)) < 1e-9
        if k in cur:
            assert r.current == cur[k][1], k


def _num(text, key):
    for k, lit, typ in json_literal_entries(text) or []:
        if k == key and typ == "number":
            return float(lit)
    return None


def test_moving_average_brute_force(spark, sf):
    after = datetime(2024, 6, 10)
    sel = []
    for r in rows(sf, "telemetry"):
        dev = r["metadata"]["device_id"]
        if dev is None or naive(r["reading_ts"]) is None or not naive(r["reading_ts"]) > after:
            continue
        if _num(r["measures"], "device_type_id") != 645:
            continue
        sel.append((r["reading_id"], dev, naive(r["reading_ts"]), _num(r["measures"], "freezer_air_temperature")))
    span = timedelta(minutes=99)
    want = []
    for rid, dev, t, temp in sel:
        vals = [x[3] for x in sel if x[1] == dev and t - span <= x[2] <= t and x[3] is not None]
        want.append((rid, dev, t, temp, round(sum(vals) / len(vals), 9) if vals else None))
    got = [(r.reading_id, r.device_id, r.reading_ts, r.temp, None if r.avg_temp is None else round(r.avg_temp, 9))
           for r in J.telemetry_moving_average(spark, sf).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_hour_buckets_brute_force(spark, odd):
    seen, pts = set(), defaultdict(list)
    for r in rows(odd, "telemetry"):
        dev, t = r["metadata"]["device_id"], naive(r["reading_ts"])
        v = _num(r["measures"], "battery_voltage")
        if dev is None or t is None or v is None or r["reading_id"] in seen:
            continue
        seen.add(r["reading_id"])
        pts[(dev, t.replace(minute=0, second=0, microsecond=0))].append((t, naive(r["arrival_ts"]), r["reading_id"], v))
    want = {}
    for key, p in pts.items():
        p.sort()
        vals = [x[3] for x in p]
        mn, mx = min(vals), max(vals)
        want[key] = (vals, len(vals), vals.index(mn), vals.index(mx), p[vals.index(mn)][0], p[vals.index(mx)][0],
                     vals[-1], p[-1][0])
    got = {(r.device_id, r.bucket_start): (r.points, r.point_count, r.point_min, r.point_max, r.min_ts, r.max_ts,
                                           r.last_value, r.last_ts)
           for r in J.telemetry_hour_buckets(spark, odd).collect()}
    assert got == want


def test_bucket_stream_equals_batch(spark, sf, tmp_path):
    batch = sorted(map(tuple, J.telemetry_hour_buckets(spark, sf).collect()))
    stream = sorted(map(tuple, stream_jobs.telemetry_bucket_stream(spark, sf, out_dir=str(tmp_path)).collect()))
    assert stream == batch
    assert not any(math.isnan(x) for r in batch for x in r[2])


def test_asset_state_merge_brute_force(spark, odd, tmp_path):
    state = defaultdict(dict)
    upd_at = {}
    for dev, k, lit, ts, upd in expected_state(odd, datetime(2024, 6, 1)):
        state[dev][k] = (lit, ts)
        upd_at[dev] = upd
    want = []
    for a in rows(odd, "assets"):
        stored = {k: (v["value"], naive(v["ts"])) for k, v in dict(a["current_state"] or []).items()}
        at = naive(a["updated_at"])
        dev = a["device_id"]
        if dev in upd_at and (at is None or upd_at[dev] > at):
            stored.update(state[dev])
            at = upd_at[dev]
        want += [(a["asset_id"], k, v[0], v[1], at) for k, v in stored.items()]
    got = [tuple(r) for r in J.asset_state_merge(spark, odd, out_dir=str(tmp_path)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_streams_resume_without_loss_or_double_count(spark, sf, tmp_path):
    import os

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from docflow.streaming.sources import table_stream

    t = pq.read_table(os.path.join(sf, "telemetry.parquet"))
    t = t.take(pc.sort_indices(t, sort_keys=[("arrival_ts", "ascending")]))
    src = tmp_path / "src"
    src.mkdir()
    n = t.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    pq.write_table(t.slice(cuts[0], cuts[1]), src / "a.parquet")
    state, buckets = str(tmp_path / "state"), str(tmp_path / "buckets")

    def run():
        r = St.flat_readings(table_stream(spark, str(src), 1))
        St.track_state(r, state, str(tmp_path / "ck1"), trigger={"availableNow": True}).awaitTermination()
        St.append_buckets(r, buckets, str(tmp_path / "ck2"), trigger={"availableNow": True}).awaitTermination()

    run()
    pq.write_table(t.slice(cuts[1], cuts[2] - cuts[1]), src / "b.parquet")
    pq.write_table(t.slice(cuts[2], cuts[3] - cuts[2]), src / "c.parquet")
    pq.write_table(t.slice(0, 500), src / "d-loaded-again.parquet")
    run()
    got = _got(St.with_updated_at(St.read_state(spark, state)))
    assert got == expected_state(sf, None)
    assert sorted(map(tuple, St.read_buckets(spark, buckets).collect())) == \
        sorted(map(tuple, J.telemetry_hour_buckets(spark, sf).collect()))


def test_state_as_of_brute_force(spark, odd):
    assert _got(J.device_state_as_of(spark, odd)) == expected_state(odd, None, datetime(2024, 6, 10))
