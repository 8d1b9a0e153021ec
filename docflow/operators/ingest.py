"""Turning documents into rows: HTML paragraphs, passages, XML archive fields and code lookups."""

from __future__ import annotations

import sys

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType

from docflow.functions.scalar import parse_timestamp, strip

# Python helpers of this module travel to the workers by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PARAGRAPH_BREAK = r"\r?\n[ \t\f\v\r]*\n\s*"
SENTENCE_END = r"(?<=[.!?])(?=\s|$)|(?<=[。！？])"


def split_passages(df: DataFrame, col: str, id_col: str) -> DataFrame:
    """Paragraphs on blank lines, then sentences; one row per (id, para_no, sent_no).

    Sentences end after ``. ! ?`` before white space or the end, or after the full-width
    marks; they are stripped, inner line breaks become spaces, empty ones dropped.
    """
    paras = F.split(F.col(col), PARAGRAPH_BREAK, -1)
    sents = F.transform(paras, lambda p: F.filter(
        F.transform(F.split(p, SENTENCE_END, -1), lambda s: strip(F.regexp_replace(s, r"\r?\n", " "))),
        lambda s: s != ""))
    kept = F.filter(sents, lambda a: F.size(a) > 0)
    return (df.select(id_col, F.posexplode(kept).alias("__p", "__s"))
            .select(id_col, (F.col("__p") + 1).cast("int").alias("para_no"),
                    F.posexplode("__s").alias("__i", "sentence"))
            .select(id_col, "para_no", (F.col("__i") + 1).cast("int").alias("sent_no"), "sentence"))


def _paragraph_texts(doc: str | None) -> list[str]:
    """Text of each <p> element in document order (HTML rules for implicit closing)."""
    import html.parser
    import re

    block = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figcaption",
             "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "hr", "main",
             "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}

    class Collector(html.parser.HTMLParser):
        def __init__(self):
            super().__init__(convert_charrefs=True)
            self.out, self.cur, self.skip = [], None, 0

        def close_p(self):
            if self.cur is not None:
                self.out.append(" ".join("".join(self.cur).split()))
                self.cur = None

        def handle_starttag(self, tag, attrs):
            if tag in ("script", "style", "template"):
                self.skip += 1
            elif tag in block:
                self.close_p()
                if tag == "p":
                    self.cur = []

        def handle_startendtag(self, tag, attrs):
            if tag in block:
                self.close_p()

        def handle_endtag(self, tag):
            if tag in ("script", "style", "template"):
                self.skip = max(0, self.skip - 1)
            elif tag == "p" or tag in block or tag in ("body", "html", "td", "th", "li", "dd", "dt"):
                self.close_p()

        def handle_data(self, data):
            if self.cur is not None and not self.skip:
                self.cur.append(data)

    if doc is None:
        return []
    c = Collector()
    c.feed(doc)
    c.close()
    c.close_p()
    return [t for t in (re.sub(r"\s+", " ", x).strip() for x in c.out) if t]


def _paragraphs(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for s in batches:
        yield s.map(lambda h: _paragraph_texts(h) if isinstance(h, str) else None)


_paragraphs.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
paragraphs_udf = pandas_udf(_paragraphs, ArrayType(StringType()))


def html_paragraphs(df: DataFrame, col: str, keep: list[str]) -> DataFrame:
    """One row per non-empty paragraph element, numbered from 1, with the row's metadata."""
    return (df.filter(F.col(col).isNotNull())
            .select(*keep, F.posexplode(paragraphs_udf(F.col(col))).alias("__i", "text"))
            .select(*keep, (F.col("__i") + 1).cast("int").alias("para_no"), "text"))


def archive_documents(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed claim documents from parsed archive records, and the malformed records set aside."""
    d = F.col("d")
    bad = parsed.filter(d["_corrupt_record"].isNotNull() | d.isNull()).select(
        "path", "record_no", "xml", F.lit("not well-formed XML").alias("reason"))
    ok = parsed.filter(d.isNotNull() & d["_corrupt_record"].isNull())
    c = d["claim"]
    contacts = c["contact"]
    out = ok.select(
        "path", "record_no", d["_public-id"].alias("public_id"), c["_claim-number"].alias("claim_number"),
        c["_state"].alias("state"), c["_reporter"].alias("reporter"),
        parse_timestamp(c["_loss-date"]).alias("loss_date"),
        F.when(c["_is-verified"] == "true", True).when(c["_is-verified"] == "false", False).alias("is_verified"),
        F.when(c["_amount"].rlike("^[0-9]+$"), c["_amount"].try_cast("bigint")).alias("amount"),
        strip(c["description"]).alias("description"),
        F.when(contacts.isNull(), 0).otherwise(F.size(contacts)).cast("int").alias("contacts"),
        F.when(d["referenced-entity"].isNull(), 0).otherwise(F.size(d["referenced-entity"])).cast("int").alias("entities"),
        F.when(d["typekey"].isNull(), 0).otherwise(F.size(d["typekey"])).cast("int").alias("typekeys"))
    return out, bad


def resolve_code(code: Column, dictionary: Column) -> Column:
    """Display name of the record-local entry with this id; the code itself when unknown."""
    hit = F.get(F.filter(dictionary, lambda e: e["_id"] == code), 0)
    return F.coalesce(hit["_display-name"], code)


def resolve_codes(parsed: DataFrame) -> DataFrame:
    """Replace state, reporter and contact refs by display names from the record's own dictionaries."""
    d = F.col("d")
    dictionary = F.concat(F.coalesce(d["referenced-entity"], F.array().cast("array<struct<`_id`:string,`_display-name`:string>>")),
                          F.coalesce(d["typekey"], F.array().cast("array<struct<`_id`:string,`_display-name`:string>>")))
    c = d["claim"]
    ok = parsed.filter(d.isNotNull() & d["_corrupt_record"].isNull()).withColumn("__dict", dictionary)
    return ok.select("path", "record_no", resolve_code(c["_state"], F.col("__dict")).alias("state"),
                     resolve_code(c["_reporter"], F.col("__dict")).alias("reporter"),
                     F.transform(F.coalesce(c["contact"], F.array().cast("array<struct<`_role`:string,`_ref`:string>>")),
                                 lambda x: resolve_code(x["_ref"], F.col("__dict"))).alias("contact_names"))
