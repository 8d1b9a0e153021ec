"""Asset health, telemetry trends, slim claims, stock and source propagation against plain Python or SQL."""

import math
import os
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from docflow.plans import claims_jobs, single_view_jobs, stock_jobs, telemetry_jobs
from tests.brute import json_literal_entries, rows
from tests.oracle import assert_same, duck

UTC = timezone.utc


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def entries(text):
    return json_literal_entries(text) or []


def test_asset_health_report(spark, folder):
    as_of = datetime(2024, 6, 13, tzinfo=UTC)
    day = as_of - timedelta(hours=24)
    seen, alarms = defaultdict(list), defaultdict(set)
    for r in rows(folder, "telemetry"):
        device = r["metadata"]["device_id"]
        if device is None or r["reading_ts"] > as_of:
            continue
        seen[device].append(r["reading_ts"])
        if r["reading_ts"] > day:
            alarms[device] |= {v.strip('"') for k, v, t in entries(r["measures"])
                               if k == "alarm_code" and t in ("number", "string")}
    want = {}
    for a in rows(folder, "assets"):
        last = max(seen[a["device_id"]], default=None) if a["device_id"] is not None else None
        want[a["asset_id"]] = (a["customer_id"], last and last.replace(tzinfo=None), bool(last and last > day),
                               sorted(alarms[a["device_id"]]) if a["device_id"] is not None else [])
    got = telemetry_jobs.asset_health_report(spark, folder).collect()
    assert {r.asset_id: (r.customer_id, r.last_seen, r.active, r.alarms) for r in got} == want


def test_telemetry_trends(spark, folder):
    groups = defaultdict(list)
    for a in rows(folder, "assets"):
        if a["model"] is not None:
            groups[a["asset_id"]].append(("model", a["model"]))
        xy = (a["location"] or {}).get("coordinates") or []
        if len(xy) > 1 and None not in xy:
            groups[a["asset_id"]].append(("region", f"{math.floor(xy[0])},{math.floor(xy[1])}"))
    kept = {r.reading_id for r in telemetry_jobs.telemetry_timestamp_repair(spark, folder, write=False).collect()}
    newest = {}
    for r in rows(folder, "telemetry"):
        device = r["metadata"]["device_id"]
        if r["reading_id"] in kept and device is not None:
            key = device, r["reading_ts"]
            if key not in newest or (r["arrival_ts"], r["reading_id"]) > (newest[key]["arrival_ts"], newest[key]["reading_id"]):
                newest[key] = r
    values = defaultdict(list)
    for r in newest.values():
        for k, v, t in entries(r["measures"]):
            if t == "number" and k not in ("device_type_id", "alarm_code"):
                for group in groups.get(r["metadata"]["asset_id"], []):
                    values[(*group, k, r["reading_ts"].date())].append(float(v))
    got = {tuple(r)[:4]: (r.readings, r.average) for r in telemetry_jobs.telemetry_trends(spark, folder).collect()}
    assert set(got) == set(values)
    for key, (n, average) in got.items():
        assert n == len(values[key]) and average == pytest.approx(math.fsum(values[key]) / n, rel=1e-9, abs=1e-12)


def test_slim_claims(spark, folder):
    assert_same(claims_jobs.claim_slim_documents(spark, folder), duck(folder), claims_jobs.CLAIM_SLIM_DOCUMENTS_SQL)


def test_stock_after_orders(spark, folder):
    assert_same(stock_jobs.stock_order_apply(spark, folder), duck(folder), stock_jobs.STOCK_ORDER_APPLY_SQL)


def test_source_propagation(spark, folder):
    newest = {}
    for r in rows(folder, "source_people_updates"):
        if r["id"] not in newest or r["updated_at"] > newest[r["id"]]["updated_at"]:
            newest[r["id"]] = r
    before = {r.party_id: r for r in single_view_jobs.build_view(spark, folder)[0].collect()}
    after = {r.party_id: r for r in single_view_jobs.single_view_source_propagation(spark, folder).collect()}
    assert set(before) == set(after)
    touched = 0
    for party, old in before.items():
        new, want, steps = after[party], {"is_active": None, "title": None, "suffix": None}, []
        for system, fields in single_view_jobs.SOURCE_FIELDS.items():
            row = old.sources[system]
            later = newest.get(row.id) if row else None
            if later and later["updated_at"].replace(tzinfo=None) > row.updated_at:
                want |= {root: later[field] for field, root in fields.items()}
                steps.append(("propagate", system))
        touched += len(steps)
        assert {f: new[f] for f in want} == want and new.changes == old.changes + len(steps)
        assert [(h.step, h.system) for h in new.change_history[len(old.change_history):]] == steps
    assert touched
