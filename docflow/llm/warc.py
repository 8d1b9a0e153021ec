"""WARC archives: writing pages, and turning whole-file gzip streams into archives with one member per record."""

from __future__ import annotations

import gzip
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.llm.common import join_back, save
from docflow.plans.common import load
from docflow.session import work_dir

CHUNK = 1 << 20
#: Pages of fewer bytes are always stored, as a reference would be no shorter.
SHORTEST_REVISIT = 100
INDEX = "archive string, offset long, length long, record_id string, record_type string"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI as Spark writes it (``file:/a`` for ``file:///a``)."""
    return fs.FileSystem.from_uri(re.sub(r"^(\w+):/(?!/)", r"\1:///", uri))


def plan_records(pages: DataFrame) -> DataFrame:
    """Adds each page's digest, ``record_type`` and ``refers_to``.

    Of pages with the same payload of at least ``SHORTEST_REVISIT`` bytes, that with the smallest
    page_id is a response and the others revisit it. All rows with that page_id, rows without one
    and shorter pages are responses. A null html is an empty payload.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.octet_length(payload).cast("long").alias("bytes"),
                        F.sha2(payload, 256).alias("digest"))
    first = save(rows.where(F.col("bytes") >= SHORTEST_REVISIT).groupBy("digest")
                 .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1"), "repeated_pages")
    revisit = F.col("page_id") > F.col("first_id")
    return (join_back(rows, first, ["digest"], "left")
            .withColumn("record_type", F.when(revisit, "revisit").otherwise("response"))
            .withColumn("refers_to", F.when(revisit, F.col("first_id"))).drop("first_id", "n"))


def _record(date: str) -> Column:
    """The text of a planned page's record, up to the last line feed."""
    length, digest = F.col("bytes").cast("string"), F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest", F.lit("\r\n"))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), length, F.lit("\r\n\r\n"),
                     F.when(F.col("record_type") == "response", F.col("payload")).otherwise(""))
    uri = F.regexp_replace("url", r"[\x00-\x20\x7f]", "%20")
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), "record_type", F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:uuid:"), F.expr("uuid()"), F.lit(">\r\n"),
        F.when(F.col("page_id").isNotNull(), F.concat(F.lit("X-Page-ID: "), "page_id", F.lit("\r\n"))).otherwise(""),
        F.when(uri.isNotNull(), F.concat(F.lit("WARC-Target-URI: "), uri, F.lit("\r\n"))).otherwise(""),
        F.when(F.col("refers_to").isNotNull(), F.concat(
            F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nX-Refers-To-Page-ID: "),
            "refers_to", F.lit("\r\n"))).otherwise(""),
        digest, F.lit("Content-Type: application/http;msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit("\r\n\r\n"), block, F.lit("\r\n\r"))


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files, each one gzip stream over all of its records."""
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    plan_records(pages).select(_record(date)).write.option("compression", "gzip").option("lineSep", "\n").text(folder)


def _headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """The next header block as it stands and as fields with lower-case names; null at the end."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    lines = [line]
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        lines.append(line)
    fields = (x.decode("utf-8", "replace").partition(":") for x in lines[1:])
    return b"".join([*lines, b"\r\n"]), {k.strip().lower(): v.strip() for k, _, v in fields}


def split_stream(source: BinaryIO, target: BinaryIO, level: int = 6) -> Iterator[tuple[int, int, dict[str, str]]]:
    """Copy the records of one inflated stream to ``target``, each as its own gzip member; yields offset, length and headers.

    Holds one chunk at a time, so that records and archives may be of any size.
    """
    offset = 0
    while head := _headers(source):
        text, fields = head
        left, packer = int(fields["content-length"]), zlib.compressobj(level, zlib.DEFLATED, 31)
        length = target.write(packer.compress(text))
        while left:
            part = source.read(min(left, CHUNK))
            if not part:
                raise EOFError(f"archive ends within record {fields.get('warc-record-id')}")
            left -= len(part)
            length += target.write(packer.compress(part))
        length += target.write(packer.compress(b"\r\n\r\n") + packer.flush())
        yield offset, length, fields
        offset += length


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite whole-file gzip archives so that each record can be read alone; returns the offset index.

    Inflates each file of ``source`` once and writes ``<name>.warc.gz`` to ``target`` with one gzip member
    for each record, and beside it ``<name>.idx`` with a JSON line for each record. Both folders must be on a file system that
    pyarrow opens (local or mounted, HDFS, S3, GCS). A repeated task writes the same files again, and a
    file gets its name only once it is whole.
    """
    files = spark.read.format("binaryFile").load(source).select("path")
    _open(target)[0].create_dir(_open(target)[1], recursive=True)

    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = _open(target)
        for path in (p for batch in batches for p in batch["path"]):
            origin, place = _open(path)
            name = f"{folder}/{re.sub(r'([.]warc|[.]txt)?[.]gz$', '', place.rpartition('/')[2])}"
            part, rows = f".{uuid.uuid4().hex}", []
            with gzip.open(origin.open_input_stream(place, compression=None)) as stream, \
                    store.open_output_stream(f"{name}{part}", compression=None) as out:
                for offset, length, fields in split_stream(stream, out):
                    rows.append((f"{target}/{name.rpartition('/')[2]}.warc.gz", offset, length, fields.get("warc-record-id"), fields.get("warc-type")))
            index = pd.DataFrame(rows, columns=["archive", "offset", "length", "record_id", "record_type"])
            with store.open_output_stream(f"{name}{part}.idx", compression=None) as out:
                for row in index.drop(columns="archive").to_dict("records"):
                    out.write(json.dumps(row).encode() + b"\n")
            store.move(f"{name}{part}.idx", f"{name}.idx")
            store.move(f"{name}{part}", f"{name}.warc.gz")
            yield index

    spread = files.repartition(max(1, files.count()), "path")
    return save(spread.mapInPandas(rewrite, INDEX), "warc_index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names, each by its offset; returns its headers (a map) and the body of its HTTP message."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive, rows in batch.groupby("archive", sort=False):
                store, place = _open(archive)
                out, size = [], 0
                with store.open_input_file(place) as f:
                    for offset, length in zip(rows["offset"].tolist(), rows["length"].tolist()):
                        f.seek(offset)
                        record = zlib.decompress(f.read(length), 31)
                        head, _, block = record.partition(b"\r\n\r\n")
                        http, _, body = block[:-4].partition(b"\r\n\r\n")
                        pairs = (x.partition(":") for part in (http, head) for x in part.decode("utf-8", "replace").split("\r\n")[1:])
                        fields = {("http-" if i < http.count(b"\r\n") else "") + k.lower(): v.strip() for i, (k, _, v) in enumerate(pairs)}
                        out.append((fields, body))
                        size += len(record)
                        if size > 16 * CHUNK:
                            yield pd.DataFrame(out, columns=["headers", "body"])
                            out, size = [], 0
                if out:
                    yield pd.DataFrame(out, columns=["headers", "body"])

    return index.select("archive", "offset", "length").mapInPandas(read, "headers map<string,string>, body binary")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, normalise the archives, and list what reads back from them."""
    place = f"{work_dir(spark)}/warc/{uuid.uuid4().hex}"
    write_archives(load(spark, folder, "pages"), f"{place}/streams")
    records = read_records(normalise_archives(spark, f"{place}/streams", f"{place}/records"))
    field, revisit = F.col("headers").getItem, F.col("headers")["warc-type"] == "revisit"
    return records.select(
        field("x-page-id").cast("long").alias("page_id"),
        F.when(revisit, field("http-content-length").cast("long")).otherwise(F.octet_length("body").cast("long")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace(field("warc-payload-digest"), "^sha256:", "")).otherwise(F.sha2("body", 256)).alias("payload_digest"),
        field("warc-type").alias("record_type"), field("x-refers-to-page-id").cast("long").alias("refers_to"))
