"""Plain-Python readings of the tables, used as brute-force expectations in tests."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def json_literal_entries(text):
    """(key, literal, type) of a JSON object text with numbers kept as written; None if unparsable."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_float=lambda s: ("__num", s), parse_int=lambda s: ("__num", s))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for k, v in obj.items():
        if v is None:
            out.append((k, None, "null"))
        elif isinstance(v, tuple) and v and v[0] == "__num":
            out.append((k, v[1], "number"))
        elif isinstance(v, bool):
            out.append((k, "true" if v else "false", "boolean"))
        elif isinstance(v, str):
            out.append((k, json.dumps(v, ensure_ascii=False, separators=(",", ":")), "string"))
        elif isinstance(v, list):
            out.append((k, None, "array"))
        else:
            out.append((k, None, "object"))
    return out


def naive(ts):
    if ts is None:
        return None
    return ts.replace(tzinfo=None) if ts.tzinfo else ts
