import json
import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from datetime import datetime

from docflow.plans import cards_jobs as K, cdc_jobs as C, comm_jobs, single_view_jobs as V
from docflow.plans import telemetry_jobs as J
from tests.brute import json_literal_entries, naive, rows
from tests.test_cdc import events, ns_of
from tests.test_landing_cards import RANK_TYPES, SEG_TYPES, parse_feed


def local(tag):
    return tag.rsplit("}", 1)[-1]


def test_line_replace_and_latest_attributes(spark, odd):
    win = {}
    for e in events(odd):
        if ns_of(e) != "pgcdc.claim_claimline" or e["fullDocument"] is None:
            continue
        d = json.loads(e["fullDocument"])
        key = d.get("claim_claimline_id") or e["documentKey"]["_id"]
        o = (d.get("modified_at") is not None, d.get("modified_at") or 0, e["sequence"])
        if key not in win or o > win[key][0]:
            win[key] = (o, d)
    want = []
    for c in rows(odd, "claims"):
        for i, l in enumerate(c["claimLine"] or []):
            w = win.get(f"{c['claim_id']}-{i + 1}")
            if w and w[1].get("__deleted") == "false":
                want.append((c["claim_id"], i + 1, w[1].get("procedureCode"), w[1].get("paidAmount"), True))
            else:
                want.append((c["claim_id"], i + 1, l["procedureCode"], (l["payment"] or {}).get("paidAmount"), False))
    got = sorted(tuple(r) for r in C.claim_line_replace(spark, odd, write=False).collect())
    assert got == sorted(want, key=lambda x: (x[0], x[1]))

    latest = {}
    for e in events(odd):
        if ns_of(e) == "clinical.claim" and e["fullDocument"] is not None:
            latest[e["documentKey"]["_id"]] = e
    want = {}
    for cid, e in latest.items():
        ents = json_literal_entries(e["fullDocument"]) or []
        want[cid] = {k: lit for k, lit, t in ents if t != "null" and k != "_id" and lit is not None}
    got = {r.claim_id: r.attrs for r in C.claim_latest_attributes(spark, odd).collect()}
    assert got == want


def _dtype(text):
    for k, lit, t in json_literal_entries(text) or []:
        if k == "device_type_id" and t == "number" and re.fullmatch(r"-?\d+", lit) and -2 ** 31 <= int(lit) < 2 ** 31:
            return int(lit)
    return None


def test_device_types_and_catalog(spark, odd, tmp_path):
    counts = defaultdict(int)
    first = {}
    lo, hi = datetime(2024, 5, 1), datetime(2024, 6, 14)
    for r in rows(odd, "telemetry"):
        counts[_dtype(r["measures"])] += 1
        dev, t = r["metadata"]["device_id"], naive(r["reading_ts"])
        if dev is None or t is None or not (lo < t <= hi):
            continue
        o = (t, naive(r["arrival_ts"]), r["reading_id"])
        if dev not in first or o < first[dev][0]:
            first[dev] = (o, r)
    got = {r.device_type_id: r.readings for r in J.device_type_counts(spark, odd).collect()}
    assert got == dict(counts)
    want = {d: (r["metadata"]["asset_id"], r["metadata"]["tenant"], _dtype(r["measures"])) for d, (o, r) in first.items()}
    got = {r.device_id: (r.asset_id, r.tenant, r.device_type_id)
           for r in J.device_catalog_build(spark, odd, out_dir=str(tmp_path)).collect()}
    assert got == want


def test_card_jobs_brute_force(spark, odd, tmp_path):
    seg_good, _ = parse_feed(odd, "landing/feeds/market_segment/", ".dat", "|", SEG_TYPES)
    seg = {}
    for _, _, v in seg_good:
        seg[v[0]] = v
    ranks = sorted({g[2] for g in parse_feed(odd, "landing/feeds/sku_rank/", ".csv", ",", RANK_TYPES)[0]})
    cards = rows(odd, "cards")
    per_card = defaultdict(list)
    for r in ranks:
        per_card[r[0]].append(r)
    want = {}
    for c in cards:
        n = c["XTRA_CARD_NBR"]
        s = seg.get(n)
        rk = sorted(per_card.get(n, []), key=lambda r: (r[3], r[2]))
        want[n] = (c["LAST_NAME"], s[1] if s else None, s[2] if s else None, s[7] if s else None,
                   [r[2] for r in rk][:100], max((r[4] for r in rk), default=None))
    got = {r.XTRA_CARD_NBR: (r.LAST_NAME, r.MARKET_CD, r.SEG_ID, r.HOME_STORE_NBR, r.top_skus, r.best_score)
           for r in K.card_profile_enrich(spark, odd).collect()}
    assert got == want

    best = defaultdict(lambda: [10 ** 9, set()])
    for r in ranks:
        s = seg.get(r[0])
        if s is None:
            continue
        b = best[(r[2], s[1])]
        b[0] = min(b[0], r[3])
        b[1].add(r[0])
    per_sku = defaultdict(list)
    for (sku, m), (br, cs) in best.items():
        per_sku[sku].append((br, m if m is not None else "", m, len(cs)))
    want = {(sku, m): (br, n) for sku, lst in per_sku.items() for br, _, m, n in sorted(lst)[:100]}
    got = {(r.SKU_NBR, r.MARKET_CD): (r.best_rank, r.cards) for r in K.sku_market_rankings(spark, odd).collect()}
    assert got == want

    patched = {r.XTRA_CARD_NBR: r for r in K.card_feed_patch(spark, odd, out_dir=str(tmp_path)).collect()}
    assert set(patched) == {c["XTRA_CARD_NBR"] for c in cards}
    for c in cards:
        n, p = c["XTRA_CARD_NBR"], patched[c["XTRA_CARD_NBR"]]
        touched = n in seg or n in per_card
        assert (p.updated_by == "feed-load") == touched or c["updated_by"] == "feed-load"
        assert [(x.SKU_RANK_NBR, x.SKU_NBR) for x in p.sku_rank] == sorted((r[3], r[2]) for r in per_card.get(n, []))
        assert (p.market_segment is None) == (n not in seg)


def test_recent_claims_and_message_round_trip(spark, sf):
    ids = {p["member_id"] for p in rows(sf, "source_people") if p["system"] == "claim_customers"}
    per = defaultdict(list)
    for c in rows(sf, "claims"):
        if c["patient_id"] in ids:
            per[c["patient_id"]].append((naive(c["serviceFromDate"]), c["claim_id"], c["claimStatus"]))
    got = {r.member_id: (r.total_claims, [(x.claim_id, x.serviceFromDate, x.claimStatus) for x in r.recent])
           for r in V.single_view_recent_claims(spark, sf, write=False).collect()}
    want = {}
    for m in ids:
        cl = sorted(per.get(m, []), key=lambda x: (-(x[0].timestamp() if x[0] else -1e18), x[1]))
        want[m] = (len(cl), [(b, a, c) for a, b, c in cl[:10]])
    assert got == want

    comms = {c["id"]: c for c in rows(sf, "communications")}
    for m in comm_jobs.comm_message_publish(spark, sf, write=False).collect():
        doc = json.loads(m.value)
        src = comms[m.key]
        assert doc["_id"] == m.key and m.topic == "comm_" + (src["taxonomy_cmnctn_format"] or "unknown").strip().lower()
        for k, v in src.items():
            if k == "id" or v is None:
                assert k not in doc or k == "id"
            elif isinstance(v, datetime):
                assert datetime.fromisoformat(doc[k]) == v
            elif k == "distribution":
                assert len(doc[k]) == len(v)
            else:
                assert doc[k] == v
