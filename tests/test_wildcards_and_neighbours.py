"""Wildcard search and geographic neighbours against trying every term and every pair."""

import math
import random
import re

import pytest
import regex

from docflow.operators import query
from docflow.operators.query import near_pairs
from docflow.operators.search import build_text_index, pattern_search, pattern_triples, term_dictionary, wildcard_search
from docflow.plans.asset_jobs import asset_neighbours
from docflow.plans.search_jobs import COMM_FIELDS, COMM_KEYWORDS, comm_wildcard_search
from tests.brute import rows


def plain_wildcards(docs, patterns, fields, keywords):
    found = {}
    for pattern in patterns:
        shape = "".join(".*" if c == "*" else "." if c == "?" else re.escape(c) for c in pattern)
        for doc in docs:
            for field in (*fields, *keywords):
                text = doc[field]
                terms = [] if text is None else [str(text)] if field in keywords else regex.findall(r"[\p{L}\p{N}]+", str(text).lower())
                if any(re.fullmatch(shape if field in keywords else shape.lower(), t, re.S) for t in terms):
                    found.setdefault((pattern, doc["id"]), set()).add(field)
    return sorted((*key, sorted(fields)) for key, fields in found.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_wildcards_over_communications(spark, data_root, folder):
    patterns = ("P02*", "*REN*", "h?a", "41~*12", "*~00000000?1")
    got = sorted((r.pattern, r.id, r.fields) for r in comm_wildcard_search(spark, f"{data_root}/{folder}").collect())
    assert got == plain_wildcards(rows(f"{data_root}/{folder}", "communications"), patterns, COMM_FIELDS, COMM_KEYWORDS) and got


def test_wildcards_on_odd_terms(spark):
    docs = [{"id": str(i), "a": a, "k": k} for i, (a, k) in enumerate([
        ("Ren renewal", "Ren-1\n"), (None, "ren*?"), ("x", ""), ("éa \U0001f600 ab", "A b"), ("ab", None), ("R2", "\U0001f600x")])]
    patterns = ["ren*", "Ren*", "*", "?", "??", "*b", "ren[*", "", "A ?", "?x", "*-1\n", "*-1", "É*"]
    index = build_text_index(spark.createDataFrame(docs, "id string, a string, k string"), "id", ["a"], ["k"])
    got = wildcard_search(index.postings, term_dictionary(index.postings), patterns, ["k"]).collect()
    assert sorted((r.pattern, r.id, r.fields) for r in got) == plain_wildcards(docs, patterns, ["a"], ["k"])
    assert pattern_triples("a*bcd?") == ["bcd"] and pattern_triples("ab") == ["\x02ab", "ab\x03"]
    assert {r.id: r.terms for r in pattern_search(index, "Ren*", ["a"], ["k"]).collect()} == {"0": ["Ren-1\n", "ren", "renewal"]}


def metres(a, b):
    (lon1, lat1), (lon2, lat2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6378100.0 * math.asin(math.sqrt(min(1.0, h)))


def plain_neighbours(points, most):
    usable = {k: p for k, p in points.items() if p and len(p) == 2 and None not in p and not any(map(math.isnan, p)) and abs(p[0]) <= 180 and abs(p[1]) <= 90}
    return {(a, b): round(d, 3) for a in usable for b in usable if a != b and (d := metres(usable[a], usable[b])) <= most}


@pytest.mark.parametrize("most", [300.0, 16_000.0, 900_000.0, 9_000_000.0])
def test_neighbours_anywhere_on_the_globe(spark, most):
    rng = random.Random(int(most))
    spread = min(most / 111_000, 20)
    middles = [(180, 10), (-180, 60), (0, 90), (40, -90), (0, 0), (-87, 41), (179.99, 89.9)]
    points = {i: [(lon + rng.uniform(-3, 3) * spread + 180) % 360 - 180, max(-90.0, min(90.0, lat + rng.uniform(-1, 1) * spread))]
              for i, (lon, lat) in enumerate(middles * 25)}
    points |= {900: None, 901: [], 902: [1.0], 903: [None, 1.0], 904: [math.nan, 1.0], 905: [181.0, 1.0], 906: [180.0, 10.0], 907: [-180.0, 10.0]}
    got = near_pairs(spark.createDataFrame(list(points.items()), "id long, xy array<double>"), "id", "xy", most).collect()
    assert len(got) == len({r[:2] for r in got})
    assert {(r.id, r.neighbour): round(r.distance_m, 3) for r in got} == plain_neighbours(points, most)


def test_asset_neighbours_are_ranked(spark, odd):
    places = {r["asset_id"]: r["location"] and r["location"]["coordinates"] for r in rows(odd, "assets")}
    got = asset_neighbours(spark, odd).collect()
    assert {(r.asset_id, r.neighbour_id): round(r.distance_m, 3) for r in got} == plain_neighbours(places, 16_000)
    ranks = {}
    for r in sorted(got, key=lambda r: (r.asset_id, r.distance_m, r.neighbour_id)):
        ranks[r.asset_id] = ranks.get(r.asset_id, 0) + 1
        assert r["rank"] == ranks[r.asset_id]


def test_pairs_are_ranked_where_they_are_found(spark, monkeypatch):
    monkeypatch.setattr(query, "TASK_PAIRS", 500)
    rng = random.Random(3)
    points = {i: [rng.uniform(8, 8.3), rng.uniform(50, 50.2)] for i in range(150)}
    near = near_pairs(spark.createDataFrame(list(points.items()), "id long, xy array<double>"), "id", "xy", 16_000.0)
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index("Exchange")
    got = near.collect()
    assert {(r.id, r.neighbour): round(r.distance_m, 3) for r in got} == plain_neighbours(points, 16_000)
    for i in points:
        own = sorted((r.distance_m, r.neighbour, r["rank"]) for r in got if r.id == i)
        assert [place for _, _, place in own] == list(range(1, len(own) + 1))
