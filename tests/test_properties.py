"""Property tests on small generated rows, including nulls, ties and exact copies."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docflow.operators.query import sample_n
from docflow.operators.telemetry import recent_readings
from docflow.operators.updates import assign_ids

BASE = datetime(2024, 5, 1)
SCHEMA = "device_id string, reading_ts timestamp, reading_id string, arrival_ts timestamp, server_ts timestamp, measures string"

reading = st.tuples(
    st.sampled_from(["d1", "d2", "d3", None]),             # device, sometimes missing
    st.one_of(st.none(), st.integers(0, 40)),              # device time in minutes, sometimes missing
    st.integers(0, 5),                                     # arrival delay in minutes
    st.integers(0, 9),                                     # reading id suffix
)


def _rows(raw):
    out = []
    for dev, t, lag, rid in raw:
        ts = None if t is None else BASE + timedelta(minutes=t)
        arr = (ts or BASE) + timedelta(minutes=lag)
        out.append((dev, ts, f"r{rid}", arr, None, f'{{"v":{rid}}}'))
    return out


def expected_recent(rows, start, end, n):
    best = {}
    for r in rows:
        dev, ts = r[0], r[1]
        if dev is None or ts is None or not (start < ts <= end):
            continue
        key = (dev, ts)
        if key not in best or (r[3], r[2]) > (best[key][3], best[key][2]):
            best[key] = r
    out = []
    for dev in {k[0] for k in best}:
        kept = sorted((r for k, r in best.items() if k[0] == dev), key=lambda r: r[1], reverse=True)[:n]
        out += [(dev, i + 1, r[1], r[2], r[3]) for i, r in enumerate(kept)]
    return sorted(out)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(raw=st.lists(reading, max_size=40), n=st.integers(1, 4))
def test_recent_readings_property(spark, raw, n):
    rows = _rows(raw)
    rows += rows[:3]                                       # rows loaded twice
    df = spark.createDataFrame(rows, SCHEMA)
    start, end = BASE + timedelta(minutes=5), BASE + timedelta(minutes=35)
    got = sorted((r.device_id, r.rank, r.reading_ts, r.reading_id, r.arrival_ts)
                 for r in recent_readings(df, F.lit(start), F.lit(end), n=n).collect())
    assert got == expected_recent(rows, start, end, n)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.one_of(st.none(), st.integers(0, 30)), max_size=60), parts=st.integers(1, 5))
def test_assign_ids_dense_in_order(spark, keys, parts):
    rows = [(i, k) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "id int, k int")
    out = assign_ids(df, "X-", 100, [F.col("k").asc_nulls_last(), F.col("id").asc()], range_partitions=parts).collect()
    order = sorted(rows, key=lambda r: (r[1] is None, r[1] if r[1] is not None else 0, r[0]))
    want = {r[0]: 100 + i for i, r in enumerate(order)}
    assert {r.id: r.seq for r in out} == want
    assert all(r.seq_id == f"X-{r.seq}" for r in out)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.sets(st.text(min_size=1, max_size=4), max_size=50), n=st.integers(0, 60), seed=st.integers(0, 5))
def test_sample_exact_size_and_repeatable(spark, keys, n, seed):
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    a = [r.k for r in sample_n(df, n, "k", seed).collect()]
    b = [r.k for r in sample_n(df.repartition(3), n, "k", seed).collect()]
    assert len(a) == min(n, len(keys)) == len(set(a)) and sorted(a) == sorted(b)


def test_current_state_on_odd_measure_texts(spark):
    from docflow.operators.telemetry import current_state

    # made-up measure texts for the test, covering literal forms and broken input
    texts = [
        '{"a": 1.50, "b": "x\\"y", "c": null, "d": -0.0}',
        '{"a": 1E+2, "e": "caf\\u00e9", "f": true, "g": [1, 2]}',
        '{"a": 7, "a": 8}',
        'not json',
        '[1, 2]',
        None,
        '{"h": {"k": 1}}',
    ]
    rows = [("d1", BASE + timedelta(minutes=i), f"r{i}", BASE + timedelta(minutes=i), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "device_id string, reading_ts timestamp, reading_id string, arrival_ts timestamp, measures string")
    got = {r.measure: r.value for r in current_state(df).collect()}
    assert got == {"a": "8", "b": '"x\\"y"', "d": "-0.0", "e": '"café"', "f": "true", "g": "[1,2]", "h": '{"k":1}'}
