from collections import defaultdict

from pyspark.sql import functions as F

from docflow.operators import reshape as R
from docflow.plans import claims_jobs as C, comm_jobs, single_view_jobs as V
from docflow.plans.common import load
from docflow.streaming.files import ingest_messages, message_files
from tests.brute import naive, rows


def _canon(v):
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    if isinstance(v, list):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "tzinfo"):
        return naive(v)
    return v


def test_shred_then_nest_gives_claims_back(spark, odd):
    claims = load(spark, odd, "claims")
    t = C.shred_claims(claims)
    assert set(t) == set(C.CLAIM_TABLE_ORDER)
    lines = R.nest(t["claim_claimline"], "claim_claimline_id",
                   [(t["claim_claimline_diagnosiscodes"].select("claim_claimline_id", "position", "diagnosisCode"),
                     "claim_claimline_id", "diagnosiscodes", (("position", True),))])
    lines = lines.select("claim_id", "position", F.struct(
        "lineNumber", "procedureCode", "attendingProvider_id", "orderingProvider_id", "referringProvider_id",
        "operatingProvider_id", F.transform("diagnosiscodes", lambda d: F.struct(d["diagnosisCode"].alias("diagnosisCode"))).alias("diagnosiscodes"),
        F.struct("paidAmount").alias("payment")).alias("elem"))
    pays = t["claim_payment"].select("claim_id", "position", F.struct("paidAmount", "patientPaidAmount", "paidDate").alias("elem"))
    diags = t["claim_diagnosiscode"].select("claim_id", "position", F.struct("code").alias("elem"))
    notes = t["claim_notes"].select("claim_id", "position", F.col("notes").alias("elem"))
    back = R.nest(t["claim"], "claim_id", [(x, "claim_id", n, (("position", True),)) for x, n in
                                           [(lines, "claimLine"), (pays, "payment"), (diags, "diagnosisCode"), (notes, "notes")]])
    back = back.select("claim_id", *[F.transform(n, lambda e: e["elem"]).alias(n) for n in
                                     ["claimLine", "payment", "diagnosisCode", "notes"]])
    orig = claims.select("claim_id", *[F.coalesce(n, F.array().cast(claims.schema[n].dataType)).alias(n) for n in
                                       ["claimLine", "payment", "diagnosisCode", "notes"]])
    # shredding keeps no row for an empty array, so null and empty arrays both come back empty
    got = sorted(_canon(r) for r in back.collect())
    want = sorted(_canon(r) for r in orig.collect())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0]
        # a null line payment struct comes back as a struct of nulls
        gl = [tuple(list(e[:7]) + [e[7] if e[7] != (None,) else None]) for e in g[1]]
        wl = [tuple(list(e[:7]) + [e[7]]) for e in w[1]]
        assert gl == wl, g[0]
        assert g[2:] == w[2:], g[0]


def test_extended_json_round_trip(spark, odd):
    claims = load(spark, odd, "claims")
    docs = C.claims_extended_json(spark, odd)
    back = C.read_extended_claims(docs, claims.schema)
    trunc = claims
    for f in ["serviceFromDate", "serviceToDate", "modified_at"]:
        trunc = trunc.withColumn(f, F.date_trunc("millisecond", f))
    trunc = trunc.withColumn("payment", F.transform("payment", lambda p: p.withField("paidDate", F.date_trunc("millisecond", p["paidDate"]))))
    assert sorted(_canon(r) for r in back.collect()) == sorted(_canon(r) for r in trunc.collect())
    assert all('"$date"' in r.doc or "Date" not in r.doc for r in docs.collect())


def test_sample_exact_and_repeatable(spark, sf):
    a = [r.claim_id for r in C.claim_sample(spark, sf).collect()]
    b = [r.claim_id for r in C.claim_sample(spark, sf).collect()]
    assert len(a) == len(set(a)) == 100 and sorted(a) == sorted(b)
    c = [r.claim_id for r in C.claim_sample(spark, sf, seed=8).collect()]
    assert sorted(a) != sorted(c)


def test_recent_paid_claims(spark, odd):
    per = defaultdict(list)
    for c in rows(odd, "claims"):
        if c["claimStatus"] in ("Paid", "Approved") and c["patient_id"] is not None:
            tot = sum((l["payment"] or {}).get("paidAmount") or 0.0 for l in (c["claimLine"] or []) if l)
            per[c["patient_id"]].append((c["claim_id"], c["claimStatus"], naive(c["serviceFromDate"]), tot))
    got = {r.member_id: (r.paid_claims, [(x.claim_id, x.claimStatus, x.serviceFromDate, round(x.total_paid, 6)) for x in r.recent])
           for r in C.member_recent_paid_claims(spark, odd).collect()}
    for m in rows(odd, "members"):
        cl = sorted(per.get(m["member_id"], []), key=lambda x: (x[2] is not None, x[2], x[0]), reverse=True)
        assert got[m["member_id"]] == (len(cl), [(a, b, c, round(d, 6)) for a, b, c, d in cl[:3]])


def test_single_view_build_against_python(spark, sf, tmp_path):
    people = rows(sf, "source_people")
    founders = {}
    for p in people:
        if p["system"] == "provider_info":
            founders.setdefault((p["first_name"], p["last_name"]), []).append(p["id"])
    parties = {p["id"]: {"name": (p["first_name"], p["last_name"]), "systems": {"provider_info"}, "member": None,
                         "attached": 0} for p in people if p["system"] == "provider_info"}
    taken = {}
    for p in sorted(people, key=lambda p: p["id"]):
        if p["system"] == "provider_info":
            continue
        cands = founders.get((p["first_name"], p["last_name"]))
        if not cands:
            parties[p["id"]] = {"name": (p["first_name"], p["last_name"]), "systems": {p["system"]},
                                "member": p["member_id"] if p["system"] == "claim_customers" else None, "attached": 0}
            continue
        pid = min(cands)
        if (pid, p["system"]) in taken:
            continue
        taken[(pid, p["system"])] = p["id"]
        parties[pid]["systems"].add(p["system"])
        parties[pid]["attached"] += 1
        if p["system"] == "claim_customers":
            parties[pid]["member"] = p["member_id"]
    claims = defaultdict(list)
    for c in rows(sf, "claims"):
        claims[c["patient_id"]].append((naive(c["serviceFromDate"]), c["claim_id"]))
    got = {r.party_id: r for r in V.single_view_build(spark, sf, out_dir=str(tmp_path)).collect()}
    assert set(got) == set(parties)
    for pid, p in parties.items():
        r = got[pid]
        cl = sorted(claims.get(p["member"], []) if p["member"] else [], key=lambda x: (-(x[0].timestamp() if x[0] else -1e18), x[1]))
        recent = [c[1] for c in cl[:10]]
        assert (r.first_name, r.last_name) == p["name"]
        assert r.systems == sorted(p["systems"]) and r.member_id == p["member"]
        assert r.recent_claims == recent
        assert r.version == ("1.1" if recent else "1.0")
        assert r.changes == 1 + p["attached"] + (1 if recent else 0)


def test_message_ingest_stream_matches_batch(spark, sf, tmp_path):
    comm_jobs.comm_message_publish(spark, sf, out_dir=str(tmp_path / "pub"))
    msgs = str(tmp_path / "pub" / "messages")
    q = ingest_messages(message_files(spark, msgs), comm_jobs.comm_schema(spark, sf), str(tmp_path / "store"), str(tmp_path / "ck"),
                        trigger={"availableNow": True})
    q.awaitTermination()
    from docflow.streaming.files import read_messages

    got = sorted(tuple(r) for r in read_messages(spark, str(tmp_path / "store")).select(
        "taxonomy_id", "old_id", "constituent_identifier", "campaign_name", "messages").collect())
    want = sorted(tuple(r) for r in comm_jobs.comm_message_ingest(spark, sf).collect())
    assert got == want


def test_single_view_matching_rules_on_built_people(spark):
    from docflow.operators.single_view import build_parties, match_sources

    # made-up people for the test
    cols = ["id", "system", "member_id", "first_name", "last_name", "address1_type", "address1_city",
            "address2_type", "address2_city"]
    people = spark.createDataFrame([
        (5, "provider_info", "M-5", "Ann", "Lee", "home", "X", None, None),
        (1, "provider_info", "M-1", "Ann", "Lee", None, None, "work", "Y"),
        (10, "claim_customers", "M-10", "Ann", "Lee", None, None, None, None),
        (11, "claim_customers", "M-11", "Ann", "Lee", None, None, None, None),
        (12, "claim_customers", "M-12", "ANN", "LEE", None, None, None, None),
        (13, "rx_customers", "RX13", "Ann", "Lee ", None, None, None, None),
        (14, "rx_customers", "RX14", "Ann", "Lee", None, None, None, None),
    ], "id long, system string, member_id string, first_name string, last_name string, address1_type string, "
       "address1_city string, address2_type string, address2_city string")
    got = {r.id: (r.party_id, r.matched, r.attached) for r in
           match_sources(people, "provider_info", ["claim_customers", "rx_customers"]).collect()}
    assert got == {10: (1, True, True), 11: (1, True, False), 12: (12, False, True),
                   13: (13, False, True), 14: (1, True, True)}
    parties = {r.party_id: r for r in build_parties(people, "provider_info", ["claim_customers", "rx_customers"],
                                                    cols).collect()}
    assert set(parties) == {1, 5, 12, 13}
    assert parties[1].systems == ["claim_customers", "provider_info", "rx_customers"]
    assert parties[1].sources.claim_customers.id == 10 and parties[1].sources.rx_customers.id == 14
    assert [(a.type, a.city) for a in parties[1].addresses] == [("work", "Y")]
    assert parties[12].systems == ["claim_customers"] and parties[12].first_name == "ANN"
