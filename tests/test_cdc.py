import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from docflow.plans import cdc_jobs as C
from docflow.streaming.replication import read_state, replicate
from docflow.streaming.sources import table_stream
from tests.brute import rows

EXCL = {"test.mytest", "test.mytest2"}


def events(folder):
    seen, out = set(), []
    for r in sorted(rows(folder, "change_feed"), key=lambda r: r["sequence"]):
        if r["sequence"] in seen:
            continue
        seen.add(r["sequence"])
        out.append(r)
    return out


def ns_of(r):
    return r["ns"]["db"] + "." + r["ns"]["coll"]


def replay(evs):
    target, log = {}, []
    for e in evs:
        ns, key, op, doc = ns_of(e), e["documentKey"]["_id"], e["operationType"], e["fullDocument"]
        if ns in EXCL:
            continue
        if op == "delete":
            prior = target.pop((ns, key), None)
            log.append((e["sequence"], op, ns, e["ns"]["coll"], prior[0] if prior else json.dumps({"_id": key}, separators=(",", ":"))))
        else:
            if doc is not None:
                target[(ns, key)] = (doc, e["sequence"])
            log.append((e["sequence"], op, ns, e["ns"]["coll"], doc if doc is not None else "ERROR Missing document"))
    return target, log


def test_replication_and_audit_replay(spark, odd):
    target, log = replay(events(odd))
    got = {(r.ns, r.doc_id): (r.document, r.last_sequence) for r in C.change_replication(spark, odd).collect()}
    assert got == target
    got_log = sorted(tuple(r) for r in C.change_audit_log(spark, odd).collect())
    assert got_log == sorted(log)


def test_stream_replication_resumes_and_ignores_replays(spark, sf, tmp_path):
    feed = pq.read_table(os.path.join(sf, "change_feed.parquet"))
    src = tmp_path / "feed"
    src.mkdir()
    n = feed.num_rows
    parts = [feed.slice(0, n // 3), feed.slice(n // 3, n // 3), feed.slice(2 * (n // 3))]
    root, ck = str(tmp_path / "targets"), str(tmp_path / "ck")
    for i, part in enumerate(parts[:2]):
        pq.write_table(part, src / f"part-{i}.parquet")
    q = replicate(table_stream(spark, str(src), 1), root, ck, EXCL, trigger={"availableNow": True})
    q.awaitTermination()
    # a stopped stream resumes from its checkpoint; a replayed copy of old rows changes nothing
    pq.write_table(parts[2], src / "part-2.parquet")
    pq.write_table(parts[0], src / "part-3-replay.parquet")
    q = replicate(table_stream(spark, str(src), 1), root, ck, EXCL, trigger={"availableNow": True})
    q.awaitTermination()
    got = {(r.ns, r.doc_id): (r.document, r.last_sequence) for r in read_state(spark, root).collect()}
    want, _ = replay(events(sf))
    assert got == want
    per_ns = {d.name.removeprefix("namespace=") for d in (tmp_path / "targets").glob("targets/*/*/namespace=*")}
    assert per_ns == {ns for ns, _ in want}
    from docflow.streaming.replication import read_namespace

    for ns in per_ns:
        rows_ns = {(ns, r.doc_id): (r.document, r.last_sequence) for r in read_namespace(spark, root, ns).collect()}
        assert rows_ns == {k: v for k, v in want.items() if k[0] == ns}
    # the audit log of committed batches equals the batch log: a delete sees documents of earlier batches
    from docflow.streaming.replication import read_audit

    got_log = sorted((r.sequence, r.op, r.ns, r.coll, r.document) for r in read_audit(spark, root).collect())
    assert got_log == sorted(replay(events(sf))[1])


def claim_versions(folder):
    return [e for e in events(folder) if ns_of(e) == "clinical.claim" and e["fullDocument"] is not None]


def test_history_tracking(spark, sf, tmp_path):
    base = {r["claim_id"]: r["claimStatus"] for r in rows(sf, "claims")}
    prev, want = {}, []
    for e in claim_versions(sf):
        cid, doc = e["documentKey"]["_id"], json.loads(e["fullDocument"])
        old = prev.get(cid, {"claimStatus": base.get(cid), "claimStatusText": None})
        for f in ("claimStatus", "claimStatusText"):
            if old.get(f) != doc.get(f):
                sid = doc.get("sequence_id")
                want.append((cid, e["sequence"], f, old.get(f), doc.get(f), None if sid is None else sid + 1))
        prev[cid] = {f: doc.get(f) for f in ("claimStatus", "claimStatusText")}
    got = sorted(tuple(r) for r in C.claim_history_tracking(spark, sf, out_dir=str(tmp_path)).collect())
    assert got == sorted(want)


def test_timeline_numbers_versions(spark, odd):
    per = defaultdict(list)
    for e in claim_versions(odd):
        per[e["documentKey"]["_id"]].append(e["sequence"])
    want = sorted((cid, i + 1, s) for cid, seqs in per.items() for i, s in enumerate(seqs))
    got = sorted((r.claim_id, r.version_no, r.sequence) for r in C.claim_timeline(spark, odd).collect())
    assert got == want


def test_cdc_assembly_ignores_arrival_order(spark, odd):
    evs = [e for e in events(odd) if ns_of(e) in ("pgcdc.claim", "pgcdc.claim_claimline")
           and (e["fullDocument"] is not None or e["operationType"] == "delete")]
    win = {}
    for e in evs:
        d = json.loads(e["fullDocument"]) if e["fullDocument"] else {}
        coll = e["ns"]["coll"]
        key = (coll, d.get("claim_id" if coll == "claim" else "claim_claimline_id") or e["documentKey"]["_id"])
        o = (d.get("modified_at") is not None, d.get("modified_at") or 0, e["sequence"])
        if key not in win or o > win[key][0]:
            win[key] = (o, d, e["operationType"])
    live = {k: v for k, v in win.items() if not (v[1].get("__deleted") == "true" or v[2] == "delete")}
    claims = {k[1]: v[1] for k, v in live.items() if k[0] == "claim"}
    lines = defaultdict(list)
    for k, v in live.items():
        if k[0] == "claim_claimline" and v[1].get("claim_id") in claims:
            lines[v[1]["claim_id"]].append((k[1], v[1].get("procedureCode"), v[1].get("paidAmount")))
    got = {r.claim_id: (r.patient_id, r.claimStatus, [tuple(x) for x in r.lines])
           for r in C.claim_cdc_assembly(spark, odd).collect()}
    want = {cid: (d.get("patient_id"), d.get("claimStatus"), sorted(lines[cid])) for cid, d in claims.items()}
    assert got == want


def test_activity_fan_out_latest_wins(spark, sf):
    best = {}
    for e in events(sf):
        if ns_of(e) != "wellness.activity" or e["fullDocument"] is None:
            continue
        for pos, a in enumerate(json.loads(e["fullDocument"]).get("data") or []):
            if (e["sequence"], pos) > best.get(a["id"], ((-1, -1), None))[0]:
                best[a["id"]] = ((e["sequence"], pos), e["documentKey"]["_id"])
    got = {r.activity_id: r.batch_id for r in C.activity_fan_out(spark, sf, write=False).collect()}
    assert got == {k: v[1] for k, v in best.items()}


def test_assembly_stream_matches_batch_in_any_order(spark, sf, tmp_path):
    from docflow.streaming.assembly import assemble_stream, read_claims

    feed = pq.read_table(os.path.join(sf, "change_feed.parquet"))
    # reversed arrival: lines tend to come before their claims
    feed = feed.take(list(range(feed.num_rows - 1, -1, -1)))
    src = tmp_path / "feed"
    src.mkdir()
    n = feed.num_rows
    for i in range(4):
        pq.write_table(feed.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4), src / f"part-{i}.parquet")
    q = assemble_stream(table_stream(spark, str(src), 1), str(tmp_path / "out"), str(tmp_path / "ck"),
                        trigger={"availableNow": True})
    q.awaitTermination()
    got = sorted(map(tuple, read_claims(spark, str(tmp_path / "out")).collect()))
    want = sorted(map(tuple, C.claim_cdc_assembly(spark, sf).collect()))
    assert got == want


def test_replication_rules_on_built_events(spark):
    from datetime import datetime, timedelta

    from docflow.operators import cdc as Cop

    t0 = datetime(2024, 6, 14)

    def ev(seq, op, db, coll, key, doc):
        return (seq, op, {"db": db, "coll": coll}, {"_id": key}, doc, t0 + timedelta(seconds=seq))

    # made-up change events for the test
    built = [
        ev(1, "insert", "clinical", "claim", "A", '{"_id":"A","v":1}'),
        ev(2, "update", "clinical", "claim", "A", None),                 # no document: changes nothing
        ev(3, "delete", "clinical", "claim", "A", None),
        ev(4, "replace", "clinical", "claim", "A", '{"_id":"A","v":4}'),  # re-created after the delete
        ev(5, "delete", "clinical", "claim", "B", None),                 # unknown key
        ev(6, "insert", "test", "mytest", "T", '{"_id":"T"}'),           # excluded namespace
        ev(7, "insert", "clinical", "member", "M", '{"_id":"M"}'),
        ev(7, "insert", "clinical", "member", "M", '{"_id":"M"}'),       # replayed copy
        ev(8, "update", "clinical", "member", "M", '{"_id":"M","x":2}'),
        ev(9, "delete", "clinical", "member", "M", None),
    ]
    schema = ("sequence long, operationType string, ns struct<db:string,coll:string>, documentKey struct<_id:string>, "
              "fullDocument string, clusterTime timestamp")
    feed = spark.createDataFrame(built, schema)
    state = Cop.live_rows(Cop.replicate_state(Cop.applying(Cop.events(feed, dedup=False), sorted(EXCL))))
    got = {(r.ns, r.doc_id): (r.document, r.last_sequence) for r in state.collect()}
    assert got == {("clinical.claim", "A"): ('{"_id":"A","v":4}', 4)}
    log = sorted(tuple(r) for r in Cop.audit_log(Cop.events(feed).filter(~F.col("ns_name").isin(sorted(EXCL)))).collect())
    rows_like = [dict(sequence=e[0], operationType=e[1], ns=e[2], documentKey=e[3], fullDocument=e[4]) for e in built]
    seen, ordered = set(), []
    for r in sorted(rows_like, key=lambda r: r["sequence"]):
        if r["sequence"] not in seen:
            seen.add(r["sequence"])
            ordered.append(r)
    assert log == sorted(replay(ordered)[1])
    assert ('{"_id":"A","v":1}' in [x[4] for x in log if x[0] == 3]) and ('{"_id":"B"}' in [x[4] for x in log if x[0] == 5])


def test_assembly_stream_moves_lines_and_resumes(spark, tmp_path):
    """Made-up changes, a file for each run of the stream: early lines, a move to another claim, deletes that name no claim."""
    from docflow.operators.cdc import events as flat_events
    from docflow.streaming.assembly import assemble_stream, read_claims

    def event(sequence, coll, key, op="update", **row):
        return (sequence, op, ("pgcdc", coll), (key,), json.dumps({"__deleted": "false", **row}) if row else None)

    def line(sequence, key, claim, at, code="A"):
        return event(sequence, "claim_claimline", key, claim_id=claim, claim_claimline_id=key, procedureCode=code, paidAmount=1.5, modified_at=at)

    def claim(sequence, key, at):
        return event(sequence, "claim", key, claim_id=key, patient_id="p", claimStatus=f"s{at}", modified_at=at)

    runs = [[line(1, "l1", "a", 10), line(2, "l2", "a", 10), line(3, "l3", "b", 10)],
            [claim(4, "a", 20), claim(5, "b", 20), line(2, "l2", "a", 10)],
            [line(6, "l1", "b", 30), line(7, "l2", "a", 5, "old"), claim(8, "a", 15)],
            [event(9, "claim_claimline", "l9", "delete"), line(10, "l3", None, 50)],
            [event(11, "claim", "c", "delete"), line(12, "l4", "a", 60)]]
    schema = "sequence long, operationType string, ns struct<db: string, coll: string>, documentKey struct<_id: string>, fullDocument string"
    src, done = str(tmp_path / "feed"), []
    for run in runs:
        done += run
        spark.createDataFrame(run, schema).coalesce(1).write.mode("append").parquet(src)
        assemble_stream(table_stream(spark, src), str(tmp_path / "out"), str(tmp_path / "ck"), {"availableNow": True}).awaitTermination()
        ev = flat_events(spark.createDataFrame(done, schema), dedup=False)
        want = C.assemble_claims(C.relational_winners(ev, "claim", C.CLAIM_HEADER, "claim_id"),
                                 C.relational_winners(ev, "claim_claimline", C.CLAIM_LINE, "claim_claimline_id"))
        got = read_claims(spark, str(tmp_path / "out"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r.claim_id: [x.claim_claimline_id for x in r.lines] for r in got.collect()} == {"a": ["l2", "l4"], "b": ["l1"]}
