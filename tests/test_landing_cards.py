import csv
import io
import os
import re
from collections import defaultdict
from datetime import date, datetime

from docflow.operators.ingest import _paragraph_texts
from docflow.plans import cards_jobs as K
from tests.brute import rows


def files(folder, prefix, suffix):
    return [r for r in rows(folder, "raw_files") if r["path"].startswith(prefix) and r["path"].endswith(suffix)
            and not r["path"].rsplit("/", 1)[-1].startswith(".")]


def first_date(line):
    m = re.search(r"(\d{1,2})/(\d{1,2})/(\d{1,4})", line)
    if not m:
        return None
    mo, d, y = map(int, m.groups())
    y = y + 2000 if y < 100 else y
    try:
        return datetime(y, mo, d, 11, 59)
    except ValueError:
        return None


def parse_feed(folder, prefix, suffix, sep, types):
    good, bad = [], []
    for f in sorted(files(folder, prefix, suffix), key=lambda f: f["path"]):
        for i, line in enumerate(f["content"].splitlines()):
            if not line:
                continue
            parts = line.split(sep)
            if len(parts) != len(types):
                bad.append((f["path"], i + 1))
                continue
            vals, ok = [], True
            for p, t in zip(parts, types):
                try:
                    if t == "int" or t == "int0":
                        vals.append(0 if t == "int0" and not p.strip() else int(p))
                    elif t == "float":
                        vals.append(float(p))
                    elif t == "date":
                        vals.append(date.fromisoformat(p.strip()) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", p.strip()) else int("x"))
                    elif t == "ts":
                        vals.append(datetime.strptime(p.strip(), "%Y-%m-%d %H:%M:%S"))
                    else:
                        vals.append(p)
                except ValueError:
                    ok = False
            if ok:
                good.append((f["path"], i + 1, tuple(vals)))
            else:
                bad.append((f["path"], i + 1))
    return good, bad


SEG_TYPES = ["int", "str", "int", "date", "str", "date", "date", "int0", "str"]
RANK_TYPES = ["int", "str", "int", "int", "float", "ts"]


def test_feeds_parse_like_python(spark, odd):
    good, _ = parse_feed(odd, "landing/feeds/sku_rank/", ".csv", ",", RANK_TYPES)
    got = sorted(tuple(r) for r in K.card_rank_load(spark, odd, write=False).collect())
    assert got == sorted({g[2] for g in good})
    good, _ = parse_feed(odd, "landing/feeds/market_segment/", ".dat", "|", SEG_TYPES)
    last = {}
    for path, line_no, vals in good:
        last[vals[0]] = vals
    got = {r[0]: tuple(r) for r in K.card_segment_load(spark, odd, write=False).collect()}
    assert got == last


def test_shelves_are_distinct_and_repeatable(spark, sf, tmp_path):
    a = K.card_shelf_assignment(spark, sf, write=False).collect()
    b = K.card_shelf_assignment(spark, sf, write=False).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    per = defaultdict(set)
    for r in a:
        per[r.XTRA_CARD_NBR].add(r.SKU_NBR)
        assert r.shelf_id == f"SH-{r.XTRA_CARD_NBR}-{r.position}"
    products = {r.SKU_NBR for r in K.card_rank_load(spark, sf, write=False).collect()}
    cards = {r["XTRA_CARD_NBR"] for r in rows(sf, "cards")}
    assert set(per) == cards
    assert all(len(v) == min(60, len(products)) and v <= products for v in per.values())


def test_export_ranges_hold_every_card_once(spark, sf, tmp_path):
    out = K.card_export_ranges(spark, sf, out_dir=str(tmp_path)).collect()
    cards = sorted(r["XTRA_CARD_NBR"] for r in rows(sf, "cards"))
    assert sum(r.rows for r in out) == len(cards)
    seen = []
    root = tmp_path / "card_export" if (tmp_path / "card_export").exists() else tmp_path
    for dirpath, _, names in os.walk(root):
        for n in names:
            if n.endswith(".csv"):
                text = open(os.path.join(dirpath, n)).read()
                lines = list(csv.reader(io.StringIO(text)))
                assert lines[0][0] == "XTRA_CARD_NBR"
                assert sum(1 for x in lines if x and x[0] == "XTRA_CARD_NBR") == 1
                seen += [int(x[0]) for x in lines[1:] if x]
    assert sorted(seen) == cards


def test_member_card_match_against_all_pairs(spark, sf):
    def norm(s):
        return s.strip().lower() if s is not None else None

    members = rows(sf, "members")
    cards = rows(sf, "cards")
    want = []
    for m in members:
        main = next((a for a in (m["Address"] or []) if a["name"] == "main"), None)
        probe = (norm(m["lastName"]), m["dateOfBirth"].date() if m["dateOfBirth"] else None, norm(m["firstName"]),
                 main["postalCode"] if main else None)
        cand = []
        for c in cards:
            fields = (norm(c["LAST_NAME"]), c["BIRTH_DT"], norm(c["FIRST_NAME"]), c["POSTAL_CD"])
            score = sum(1 for a, b in zip(probe, fields) if a is not None and b is not None and a == b)
            if score >= 2:
                cand.append((-score, c["XTRA_CARD_NBR"]))
        for rank, (s, card) in enumerate(sorted(cand)[:5]):
            want.append((m["member_id"], rank + 1, card, -s))
    got = sorted(tuple(r) for r in K.member_card_match(spark, sf).collect())
    assert got == sorted(want)


def test_paragraph_parser_on_made_up_html():
    # made-up page for the test: a script holding '</p>', an unclosed <p>, entities and nested markup
    page = ('<html><head><script>var t="</p>";</script></head><body><P class="x">Fish &amp; <b>chips</b>\n  here'
            '<p>second<br>line<div>block</div><p>   </p><p>caf&eacute; &#38; bar</p></body></html>')
    assert _paragraph_texts(page) == ["Fish & chips here", "secondline", "café & bar"]


def test_shelves_send_products_to_the_slots(spark):
    cards = spark.range(20).withColumnRenamed("id", "card")
    out = K.assign_shelves(cards, spark.range(500).withColumnRenamed("id", "sku"), "card", "sku", 60, 11)
    assert "BuildLeft" not in out._jdf.queryExecution().executedPlan().toString()
    assert out.where("sku is not null").distinct().count() == 20 * 60
