"""XML records of any schema as nested documents, and the codes inside them spelled out.

Records need not share a schema, so a document is kept as JSON text, with its values listed
beside it as ``(field, value, type)`` rows.  Spark has no reader for XML without a schema that
also keeps namespaces, so each record is parsed by Python's own parser, in Arrow batches.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from datetime import datetime
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TIME = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(?:\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?")
DICTIONARIES = {"o": "referenced-entity", "t": "typekey"}
PARTS = ("type", "code", "display_name", "public_id", "ns")


def attribute_type(value: str) -> str:
    """boolean, integer, timestamp or string, by how the value is written."""
    if value.lower() in ("true", "false"):
        return "boolean"
    if re.fullmatch("[0-9]+", value):
        return "integer"
    found = TIME.fullmatch(value)
    if found:
        try:
            datetime.fromisoformat(found[1] + (found[2] or ""))
            return "timestamp"
        except ValueError:
            pass
    return "string"


def to_document(element: ElementTree.Element, root: bool = True):
    """An element as nested dicts and lists with ``(value, type)`` leaves.

    An element with text and no children is its text.  Any other is an object of its attributes and
    children; children that share a name form a list, and a child replaces an attribute of its name.
    """
    text = (element.text or "").strip()
    if text and not len(element) and not root:
        return text, "string"
    out = {k.rpartition("}")[2].replace("-", "_"): (v, attribute_type(v)) for k, v in element.attrib.items()}
    if text:
        out["_text"] = (text, "string")
    children: dict[str, list] = {}
    for child in element:
        children.setdefault(child.tag.rpartition("}")[2], []).append(to_document(child, False))
    out.update({name: same[0] if len(same) == 1 else same for name, same in children.items()})
    if element.tag.startswith("{") and not root:
        out["ns"] = (element.tag[1:].rpartition("}")[0], "string")
    return out


def leaves(node, path: tuple = ()) -> Iterator[tuple[tuple, str, str]]:
    """``(path, value, type)`` of every value, in document order."""
    if isinstance(node, tuple):
        yield path, *node
    else:
        for name, child in node.items() if isinstance(node, dict) else enumerate(node):
            yield from leaves(child, (*path, str(name)))


def plain(node):
    """The document as JSON data; times stay ISO text."""
    if isinstance(node, tuple):
        value, kind = node
        return value.lower() == "true" if kind == "boolean" else int(value) if kind == "integer" else value
    if isinstance(node, dict):
        return {name: plain(child) for name, child in node.items()}
    return [plain(child) for child in node]


def _parse(xml: str):
    try:
        return to_document(ElementTree.fromstring(xml)), None
    except (ElementTree.ParseError, ValueError, RecursionError) as e:
        return None, str(e) or type(e).__name__


def _documents(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for xml in batch:
            doc, reason = _parse(xml or "")
            rows.append((None, reason, []) if doc is None else (json.dumps(plain(doc), ensure_ascii=False), None, [
                (".".join(path), value, kind) for path, value, kind in leaves(doc)]))
        yield pd.DataFrame(rows, columns=["document", "reason", "fields"])


def xml_documents(records: DataFrame, xml: str = "xml") -> DataFrame:
    """Add ``document`` (JSON text), ``fields`` (its values) and, for a malformed record, the ``reason``."""
    parse = pandas_udf(_documents, "document string, reason string, fields array<struct<field:string,value:string,type:string>>")
    return records.withColumn("__d", parse(F.col(xml))).select(*records.columns, "__d.*")


def replacement(code: str, entry: dict | None, strategy: str) -> dict[str, str] | None:
    """What stands for a code: the parts of its dictionary entry that ``strategy`` gives; None without an entry."""
    if entry is None:
        return None
    part = {name: entry[name][0] if isinstance(entry.get(name), tuple) else "" for name in PARTS}
    own = "public_id" if code[0] == "o" else "code"
    if strategy == "simple":
        out = {"display_name": part["display_name"], "type": part["type"].rpartition(".")[2]}
        return out | {"code": part["code"]} if code[0] == "t" else out
    if strategy == "code" and code[0] == "t":
        return {"code": part["code"] if "code" in entry else code}
    return {name: part[name] for name in ("type", "display_name", "ns", own)}


def expand(doc: dict, strategy: str) -> tuple[dict, list[tuple]]:
    """The document as JSON data with its codes replaced, and one row per code."""
    entries = {}
    for letter, name in DICTIONARIES.items():
        listed = doc.get(name, [])
        for entry in listed if isinstance(listed, list) else [listed]:
            if isinstance(entry, dict) and isinstance(entry.get("id"), tuple):
                entries[letter, entry["id"][0]] = entry
    rows = []

    def walk(node, path: tuple):
        if isinstance(node, dict):
            return {name: plain(child) if not path and name in DICTIONARIES.values() else walk(child, (*path, name))
                    for name, child in node.items()}
        if isinstance(node, list):
            return [walk(child, (*path, str(i))) for i, child in enumerate(node)]
        code = node[0]
        if not re.fullmatch("[ot][0-9]+", code):
            return plain(node)
        new = replacement(code, entries.get((code[0], code)), strategy)
        rows.append((".".join(path), strategy, code, new is not None, *[(new or {}).get(p) for p in PARTS]))
        if new is None:
            return code
        return new["code"] if list(new) == ["code"] else {"original_code": code, **new}

    return walk(doc, ()), rows


def expand_codes(records: DataFrame, strategies=("full", "simple", "code"), xml: str = "xml") -> DataFrame:
    """One row per well-formed record and strategy: the ``document`` with codes replaced, and its ``codes``.

    Codes such as o1 and t0 name entries of the record's own dictionaries, which stay as they are.
    ``full`` gives an entry's parts, ``simple`` a short form, ``code`` a type key's bare code.
    """
    def work(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for text in batch:
                doc, _ = _parse(text or "")
                made = [] if doc is None else [(s, *expand(doc, s)) for s in strategies]
                out.append([(s, json.dumps(d, ensure_ascii=False), rows) for s, d, rows in made])
            yield pd.Series(out)

    work.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    code = "struct<field:string,strategy:string,original_code:string,found:boolean," + ",".join(
        f"{p}:string" for p in PARTS) + ">"
    udf = pandas_udf(work, f"array<struct<strategy:string,document:string,codes:array<{code}>>>")
    return records.select(*[c for c in records.columns if c != xml], F.explode(udf(F.col(xml))).alias("__d")).select(
        *[c for c in records.columns if c != xml], "__d.*")


_documents.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
