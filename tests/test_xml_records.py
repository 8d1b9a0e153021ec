"""XML records of any schema, on small records made up for these tests."""

import json

from docflow.operators.xml_records import expand_codes, xml_documents

RECORD = """<ar:archive xmlns:ar="urn:a" xmlns:pc="urn:p" public-id="7" when="2024-02-30T00:00:00" at="2024-02-29T01:02:03.5Z">
<referenced-entity id="o1" display-name="Old"/><referenced-entity id="o1" type="a.b.Person" display-name="Ann &amp; Bo"/>
<pc:typekey id="t0" code="open" type="x.State"/><pc:item state="t0" kind="O1" ok="TRUE" name="a">start <name>child</name> rest
<part>o1</part><part id="t9"/><part/></pc:item><note kept="no"> o1 </note></ar:archive>"""


def records(spark):
    rows = [("f", 1, RECORD), ("f", 2, "<a><b></a>"), ("f", 3, None), ("f", 4, "<a/>")]
    return spark.createDataFrame(rows, "path string, record_no int, xml string")


def test_values_and_types(spark):
    rows = {r.record_no: r for r in xml_documents(records(spark)).collect()}
    assert {(f.field, f.value, f.type) for f in rows[1].fields} == {
        ("public_id", "7", "integer"), ("when", "2024-02-30T00:00:00", "string"),
        ("at", "2024-02-29T01:02:03.5Z", "timestamp"),
        ("referenced-entity.0.id", "o1", "string"), ("referenced-entity.0.display_name", "Old", "string"),
        ("referenced-entity.1.id", "o1", "string"), ("referenced-entity.1.type", "a.b.Person", "string"),
        ("referenced-entity.1.display_name", "Ann & Bo", "string"),
        ("typekey.id", "t0", "string"), ("typekey.code", "open", "string"), ("typekey.type", "x.State", "string"),
        ("typekey.ns", "urn:p", "string"), ("item.state", "t0", "string"), ("item.kind", "O1", "string"),
        ("item.ok", "TRUE", "boolean"), ("item.name", "child", "string"), ("item._text", "start", "string"),
        ("item.part.0", "o1", "string"), ("item.part.1.id", "t9", "string"), ("item.ns", "urn:p", "string"),
        ("note", "o1", "string")}
    doc = json.loads(rows[1].document)
    assert doc["public_id"] == 7 and doc["item"]["ok"] is True and doc["item"]["part"] == ["o1", {"id": "t9"}, {}]
    assert rows[2].reason and rows[3].reason and rows[2].document is None and rows[4].document == "{}"


def test_codes_by_strategy(spark):
    done = {r.strategy: r for r in expand_codes(records(spark)).where("record_no = 1").collect()}
    codes = {(c.field, s): c for s, r in done.items() for c in r.codes}
    assert {f for f, _ in codes} == {"item.state", "item.part.0", "item.part.1.id", "note"}
    assert tuple(codes["note", "full"])[3:] == (True, "a.b.Person", None, "Ann & Bo", "", "")
    assert tuple(codes["note", "simple"])[3:] == (True, "Person", None, "Ann & Bo", None, None)
    assert tuple(codes["note", "code"])[4:] == tuple(codes["note", "full"])[4:]
    assert tuple(codes["item.state", "full"])[3:] == (True, "x.State", "open", "", None, "urn:p")
    assert tuple(codes["item.state", "simple"])[3:] == (True, "State", "open", "", None, None)
    assert tuple(codes["item.state", "code"])[3:] == (True, None, "open", None, None, None)
    assert tuple(codes["item.part.1.id", "full"])[3:] == (False, None, None, None, None, None)
    doc = json.loads(done["code"].document)
    assert doc["item"]["state"] == "open" and doc["item"]["part"][1] == {"id": "t9"} and doc["typekey"]["id"] == "t0"
    assert doc["note"]["original_code"] == "o1"
