import gzip
import hashlib
import io
import json
import random

import pytest
from pyarrow import fs

from docflow.llm import warc


def page_rows():
    rng = random.Random(11)
    long = "".join(rng.choices("abc \r\n<é>", k=400_000)) + "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    same = "x" * 100
    return [(5, "http://a/ b\n", same), (3, None, same), (9, "http://c", same), (9, "http://c", same), (4, "u", "short"), (6, "u", "short"),
            (7, None, None), (8, "u", ""), (None, "u", same), (1, "u", long), (2, "u", "ö" * 50), (10, "u", "ö" * 50), (3, None, same)]


def expected(rows):
    first = {}
    for page, _, html in rows:
        if page is not None and len((html or "").encode()) >= 100:
            first[html] = min(page, first.get(html, page))
    out = []
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = page is not None and html in first and page > first[html]
        out.append((page, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first[html] if revisit else None))
    return out


def test_pages_read_back_from_their_records(spark, tmp_path):
    rows = page_rows()
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string").repartition(2)
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = [tuple(r) for r in warc.page_archive(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)


def test_each_record_is_a_member_at_its_offset(spark, tmp_path):
    pages = spark.createDataFrame(page_rows(), "page_id long, url string, html string").coalesce(1)
    warc.write_archives(pages, f"{tmp_path}/in", "2020-01-01T00:00:00Z")
    index = warc.normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out").orderBy("archive", "offset").collect()
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in sorted((tmp_path / "in").glob("*.gz")))
    again = b""
    for r in index:
        data = fs.LocalFileSystem().open_input_file(r.archive).read()[r.offset:r.offset + r.length]
        record = gzip.decompress(data)
        assert r.record_id.encode() in record and record.startswith(b"WARC/1.1\r\n")
        again += record
    assert again == whole and len(index) == len(page_rows())
    lines = [json.loads(x) for f in (tmp_path / "out").glob("*.idx") for x in f.read_text().splitlines()]
    assert {(x["record_id"], x["offset"]) for x in lines} == {(r.record_id, r.offset) for r in index}


def test_a_cut_off_archive_is_an_error():
    text = b"WARC/1.1\r\nContent-Length: 10\r\n\r\nabc"
    with pytest.raises(EOFError):
        list(warc.split_stream(io.BytesIO(text), io.BytesIO()))


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.page_archive(spark, str(tmp_path)).count() == 0
