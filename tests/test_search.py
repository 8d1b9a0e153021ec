import math
from collections import Counter, defaultdict
from datetime import datetime

import regex

from docflow.operators.search import embed_text
from docflow.plans import search_jobs as S
from tests.brute import naive, rows


def toks(text):
    return [t.lower() for t in regex.findall(r"[\p{L}\p{N}]+", text)]


def bm25_brute_force(docs, fields, queries, k=10):
    stats, tf, dl = {}, {}, {}
    for f in fields:
        present = [(d["id"], toks(str(d[f]))) for d in docs if d[f] is not None]
        stats[f] = (len(present), sum(len(t) for _, t in present) / max(len(present), 1))
        for i, t in present:
            tf[(f, i)] = Counter(t)
            dl[(f, i)] = len(t)
    dfreq = Counter((f, term) for (f, _), c in tf.items() for term in c)
    out = []
    for qid, text in queries:
        scores = defaultdict(float)
        for term in set(toks(text)):
            for f in fields:
                n_docs, avgdl = stats[f]
                n = dfreq.get((f, term), 0)
                if not n:
                    continue
                idf = math.log(1 + (n_docs - n + 0.5) / (n + 0.5))
                for (ff, i), c in tf.items():
                    if ff == f and c.get(term):
                        x = c[term]
                        scores[i] += idf * x * 2.2 / (x + 1.2 * (0.25 + 0.75 * dl[(f, i)] / avgdl))
        ranked = sorted(((-round(s, 6), i) for i, s in scores.items() if s > 0))[:k]
        out += [(qid, r + 1, i, round(-s, 6)) for r, (s, i) in enumerate(ranked)]
    return out


def test_text_search_bm25(spark, sf):
    docs = rows(sf, "communications")
    want = bm25_brute_force(docs, S.COMM_FIELDS, S.COMM_QUERIES)
    got = [(r.query_id, r.rank, r.id, round(r.score, 6)) for r in S.comm_text_search(spark, sf).collect()]
    assert sorted(got) == sorted(want)


def test_text_index_postings(spark, sf):
    docs = rows(sf, "communications")
    post = {}
    for d in docs:
        for f in S.COMM_FIELDS:
            if d[f] is not None:
                for p, t in enumerate(toks(str(d[f]))):
                    post.setdefault((f, t, d["id"]), []).append(p)
        if d["constituent_identifier"] is not None:
            post[("constituent_identifier", d["constituent_identifier"], d["id"])] = [0]
    got = {(r.field, r.term, r.id): (r.tf, r.positions) for r in S.comm_text_index(spark, sf, write=False).collect()}
    assert got == {k: (len(v), v) for k, v in post.items()}


def test_phrase_pattern_and_multi_match(spark, sf):
    docs = rows(sf, "communications")
    want_phrase = {}
    for d in docs:
        t = toks(d["campaign_name"] or "")
        occ = sum(1 for i in range(len(t) - 1) if t[i] == "care" and t[i + 1] == "gap")
        if occ:
            want_phrase[d["id"]] = occ
    assert {r.id: r.occurrences for r in S.comm_phrase_match(spark, sf).collect()} == want_phrase

    want_pat = {}
    for d in docs:
        terms = sorted({t for f in ("campaign_name", "taxonomy_program_name") for t in toks(d[f] or "")
                        if regex.fullmatch(r"ren.*", t)})
        if terms:
            want_pat[d["id"]] = terms
    assert {r.id: r.terms for r in S.comm_pattern_search(spark, sf).collect()} == want_pat

    lo, hi = datetime(2024, 2, 1), datetime(2024, 5, 31, 23, 59, 59, 999999)
    q = {"medicaid", "refill"}
    keep = [d for d in docs if toks(d["taxonomy_cmnctn_format"] or "") == ["sms"]
            and lo <= naive(d["taxonomy_cmnctn_sent_dt"]) <= hi
            and any(q <= set(toks(d[f] or "")) for f in S.MULTI_FIELDS)]
    keep.sort(key=lambda d: (-naive(d["taxonomy_cmnctn_sent_dt"]).timestamp(), d["id"]))
    want_mm = [(i + 1, d["id"]) for i, d in enumerate(keep[:50])]
    assert [(r.pos, r.id) for r in S.comm_multi_match(spark, sf).orderBy("pos").collect()] == want_mm


def test_compound_search(spark, sf):
    docs = rows(sf, "communications")
    must = {x[2]: x[3] for x in bm25_brute_force(docs, ["taxonomy_program_name"], [("m", "reminder")], 10 ** 9)}
    should = {x[2]: x[3] for x in bm25_brute_force(docs, ["campaign_name"], [("s", "spring")], 10 ** 9)}
    lo, hi = datetime(2024, 3, 1), datetime(2024, 4, 30, 23, 59, 59, 999999)
    cand = [d["id"] for d in docs if d["vndr_nm"] == "HXA" and lo <= naive(d["taxonomy_cmnctn_sent_dt"]) <= hi
            and d["id"] in must]
    scored = sorted((-round(must[i] + should.get(i, 0.0), 6), i) for i in cand)[:50]
    want = [(r + 1, i, -s) for r, (s, i) in enumerate(scored)]
    got = [(r.rank, r.id, round(r.score, 6)) for r in S.comm_compound_search(spark, sf).orderBy("rank").collect()]
    assert [g[:2] for g in got] == [w[:2] for w in want]
    assert all(abs(g[2] - w[2]) < 1e-6 for g, w in zip(got, want))


def test_approximate_vector_search_is_close(spark, sf):
    exact = defaultdict(set)
    for r in S.passage_vector_search(spark, sf).collect():
        exact[r.query_id].add(r.passage_id)
    scores = {(r.query_id, r.passage_id): r.score for r in S.passage_vector_search(spark, sf, k=1000).collect()}
    got = defaultdict(list)
    for r in S.passage_vector_search_approx(spark, sf).collect():
        got[r.query_id].append(r)
    for q, hits in got.items():
        assert len({h.passage_id for h in hits} & exact[q]) >= 4
        for h in hits:
            assert abs(h.score - scores[(q, h.passage_id)]) <= 1e-6 * abs(scores[(q, h.passage_id)])


def test_hybrid_keeps_duplicates_and_order(spark, sf):
    hits = S.passage_hybrid_search(spark, sf).orderBy("pos").collect()
    assert len(hits) == 10
    keys = [(-h.score, h.source, h.passage_id) for h in hits]
    assert keys == sorted(keys)
    collapsed = S.passage_collapse_hits(spark, sf).collect()
    assert sum(c.n for c in collapsed) == len(hits)
    assert len({c.sentence for c in collapsed}) == len(collapsed)


def test_embed_text_offline_model(spark, sf):
    out = S.passage_embed_text(spark, sf).collect()
    assert len(out) == len(rows(sf, "passages"))
    norms = [math.sqrt(sum(x * x for x in r.embedding)) for r in out]
    assert all(abs(n - 1) < 1e-5 or n == 0 for n in norms)


def test_embedding_model_gets_few_texts_at_a_time(spark):
    texts = spark.range(0, 1000, 1, 1).selectExpr("id", "concat('text ', id) as text")
    got = embed_text(texts, "text", lambda some: [[float(len(some)), float(t.split()[1])] for t in some]).collect()
    assert sorted(r.id for r in got) == list(range(1000)) and all(r.embedding[1] == r.id for r in got)
    assert max(r.embedding[0] for r in got) <= 256
