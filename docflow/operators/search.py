"""Text, vector and hybrid search as Spark jobs.

A text index is three DataFrames: postings ``(field, term, id, tf, positions)``, field
lengths ``(id, field, dl)`` and field statistics ``(field, docs, avgdl)``.  Queries arrive as a
DataFrame (or a small list) so one job answers a whole batch; query terms are tiny and join
the postings by term.  Top-k per query is a ``row_number`` limit, planned as a partial
``WindowGroupLimit`` so each task forwards at most k hits per query.

Relevance is BM25 (Robertson and Zaragoza, 2009) with k1 = 1.2 and b = 0.75.
"""

from __future__ import annotations

import sys

import math
import re
from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docflow.functions.scalar import bind

# Python helpers of this module travel to the workers by value, so executors need not
# have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = r"[\p{L}\p{N}]+"
K1, B = 1.2, 0.75
BROADCAST_TERMS = 100_000
EMBED_TEXTS = 256


def analyze(text: Column) -> Column:
    """Standard analyzer: maximal runs of Unicode letters or digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN), 0), lambda t: F.lower(t))


def _stack(df: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("text")) for f in fields])
    return df.select(F.col(id_col).alias("id"), F.explode(pairs).alias("p")).select(
        "id", "p.field", "p.text").filter(F.col("text").isNotNull())


class TextIndex:
    """Postings (with each posting's field length ``dl``), field lengths and per-field statistics."""

    def __init__(self, postings: DataFrame, lengths: DataFrame, stats: DataFrame):
        self.postings, self.lengths, self.stats = postings, lengths, stats

    def write(self, path: str) -> None:
        from docflow.sources.sinks import write_snapshot

        write_snapshot(self.postings, f"{path}/postings")
        write_snapshot(self.lengths, f"{path}/field_lengths")
        write_snapshot(self.stats, f"{path}/field_stats")

    @staticmethod
    def read(spark, path: str) -> "TextIndex":
        from docflow.sources.sinks import read_table

        return TextIndex(read_table(spark, f"{path}/postings"), read_table(spark, f"{path}/field_lengths"),
                         read_table(spark, f"{path}/field_stats"))


def _small(terms: DataFrame) -> DataFrame:
    """``terms``, broadcast if there are at most ``BROADCAST_TERMS``; Spark doesn't know the size of tables made from lists."""
    return F.broadcast(terms) if terms.limit(BROADCAST_TERMS + 1).count() <= BROADCAST_TERMS else terms


def build_text_index(df: DataFrame, id_col: str, fields: Sequence[str], keyword_fields: Sequence[str] = (),
                     only_terms: DataFrame | None = None, where: Column | None = None) -> TextIndex:
    """Tokenize the standard fields (positions 0, 1, ...); keyword fields give their whole value as one term.

    With ``only_terms`` (a small DataFrame with a ``term`` column, e.g. a query batch's
    terms) postings are kept only for those terms: a query-time index that never
    aggregates the whole vocabulary.  ``where``, a condition on ``term``, does the same.  Lengths and statistics always cover every document.
    """
    std = _stack(df, id_col, fields).withColumn("terms", analyze(F.col("text")))
    docs = std
    if keyword_fields:
        docs = docs.unionByName(_stack(df, id_col, keyword_fields).withColumn("terms", F.array(F.col("text"))))
    docs = docs.withColumn("dl", F.size("terms"))
    tokens = docs.select("id", "field", "dl", F.posexplode("terms").alias("pos", "term"))
    if only_terms is not None:
        tokens = tokens.join(_small(only_terms.select("term").distinct()), "term", "left_semi")
    if where is not None:
        tokens = tokens.where(where)
    postings = (tokens.groupBy("field", "term", "id")
                .agg(F.count(F.lit(1)).cast("int").alias("tf"),
                     F.sort_array(F.collect_list(F.col("pos").cast("int"))).alias("positions"),
                     F.first("dl").alias("dl")))
    lengths = docs.select("id", "field", "dl")
    stats = lengths.groupBy("field").agg(F.count(F.lit(1)).alias("docs"), F.avg("dl").alias("avgdl"))
    return TextIndex(postings, lengths, stats)


def query_terms(queries: DataFrame, text: str = "text", query_id: str = "query_id") -> DataFrame:
    """Distinct analyzed terms per query."""
    return (queries.select(query_id, F.explode(F.array_distinct(analyze(F.col(text)))).alias("term")))


def bm25_hits(index: TextIndex, terms: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Per (query, id, field, term) BM25 contributions for the query terms.

    Query terms are broadcast if they are few; postings are pruned to them before the
    document frequencies are counted.
    """
    terms = _small(terms)
    post = index.postings
    if fields is not None:
        post = post.filter(F.col("field").isin(list(fields)))
    post = post.join(terms, "term", "left_semi")
    df_counts = post.groupBy("field", "term").agg(F.count(F.lit(1)).alias("doc_freq"))
    hits = (post.join(terms, "term")
            .join(df_counts, ["field", "term"])
            .join(F.broadcast(index.stats), "field"))
    idf = F.log(F.lit(1.0) + (F.col("docs") - F.col("doc_freq") + 0.5) / (F.col("doc_freq") + 0.5))
    norm = F.col("tf") + K1 * (1 - B + B * F.col("dl") / F.col("avgdl"))
    return hits.withColumn("score", idf * F.col("tf") * (K1 + 1) / norm)


def rank_hits(scores: DataFrame, group: str | None, k: int, id_col: str = "id", rank_col: str = "rank",
              digits: int = 6) -> DataFrame:
    """Top k by score rounded to ``digits`` descending, then id ascending."""
    order = [F.round("score", digits).desc(), F.col(id_col).asc()]
    w = Window.partitionBy(group).orderBy(*order) if group else Window.orderBy(*order)
    if group is None:
        top = scores.orderBy(*order).limit(k)
        return top.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return scores.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= k)


def text_search(index: TextIndex, queries: DataFrame, k: int = 10, fields: Sequence[str] | None = None) -> DataFrame:
    """Any-term search: score = sum of BM25 over distinct query terms and fields; best k per query."""
    hits = bm25_hits(index, query_terms(queries), fields)
    scores = hits.groupBy("query_id", "id").agg(F.sum("score").alias("score")).filter(F.col("score") > 0)
    return rank_hits(scores, "query_id", k)


def clause_scores(index: TextIndex, clauses: Sequence[tuple[str, str]]) -> DataFrame:
    """The score of each (text, field) clause for each id that any of them hits: ``c0``, ``c1`` and so on, null without a hit."""
    spark = index.postings.sparkSession
    q = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(clauses)], "query_id int, text string")
    own = F.array(*[F.lit(field) for _, field in clauses])[F.col("query_id")]
    hits = bm25_hits(index, query_terms(q), sorted({field for _, field in clauses})).where(F.col("field") == own)
    return hits.groupBy("id").agg(*[F.sum(F.when(F.col("query_id") == i, F.col("score"))).alias(f"c{i}")
                                    for i in range(len(clauses))])


def literal_terms(spark, texts: Sequence[str]) -> DataFrame:
    """Analyzed terms of a few literal texts, as a one-column DataFrame for ``only_terms``."""
    q = spark.createDataFrame([(t,) for t in texts], "text string")
    return q.select(F.explode(analyze(F.col("text"))).alias("term"))


def compound_search(index: TextIndex, docs: DataFrame, id_col: str, must: Sequence[tuple[str, str]],
                    should: Sequence[tuple[str, str]], filters: Sequence[Column], k: int) -> DataFrame:
    """Required text clauses, optional scoring clauses and non-scoring filters; best k."""
    cand = docs.filter(F.lit(True))
    for f in filters:
        cand = cand.filter(f)
    cand = cand.select(F.col(id_col).alias("id"))
    total, clauses = F.lit(0.0), [*must, *should]
    if clauses:
        scores = clause_scores(index, clauses).dropna(subset=[f"c{i}" for i in range(len(must))])
        cand = cand.join(scores, "id", "inner" if must else "left")
        total = sum((F.coalesce(F.col(f"c{i}"), F.lit(0.0)) for i in range(len(clauses))), total)
    return rank_hits(cand.withColumn("score", total).select("id", "score"), None, k)


def wildcard_regex(pattern: str) -> str:
    """``*`` any run, ``?`` one character; everything else literal; anchored."""
    return r"(?s)\A" + "".join(".*" if ch == "*" else "." if ch == "?" else re.escape(ch) for ch in pattern) + r"\z"


def pattern_search(index: TextIndex, pattern: str, fields: Sequence[str], keyword_fields: Sequence[str] = ()) -> DataFrame:
    """Documents with an indexed term of the fields matching the wildcard, with the sorted matching terms.

    Case counts in ``keyword_fields`` only, whose terms are whole values.
    """
    whole = F.col("field").isin(list(keyword_fields))
    match = F.when(whole, F.col("term").rlike(wildcard_regex(pattern))).otherwise(F.col("term").rlike(wildcard_regex(pattern.lower())))
    post = index.postings.filter(F.col("field").isin([*fields, *keyword_fields]) & match)
    return post.groupBy("id").agg(F.sort_array(F.collect_set("term")).alias("terms"))


#: Marks of a term's start and end among its letter triples.
FIRST, LAST = "\x02", "\x03"


def term_dictionary(postings: DataFrame) -> DataFrame:
    """Every distinct (field, term) under each of its letter triples, ends included, and under the empty one."""
    terms = postings.select("field", "term").distinct()
    padded = F.concat(F.lit(FIRST), F.col("term"), F.lit(LAST))
    triples = F.transform(F.sequence(F.lit(1), F.greatest(F.length("term"), F.lit(1))), lambda i: F.substring(padded, i, F.lit(3)))
    return terms.select(F.explode(F.array_distinct(F.concat(triples, F.array(F.lit(""))))).alias("triple"), "field", "term")


def pattern_triples(pattern: str) -> list[str]:
    """The letter triples that each term matching the pattern holds; none if no three literal characters stand together."""
    runs = re.split(r"[*?]", f"{FIRST}{pattern}{LAST}")
    return sorted({run[i:i + 3] for run in runs for i in range(len(run) - 2)})


def wildcard_search(postings: DataFrame, dictionary: DataFrame, patterns: Sequence[str], keyword_fields: Sequence[str] = ()) -> DataFrame:
    """Documents with a term that matches, for each of a batch of wildcard patterns: ``pattern``, ``id`` and the sorted ``fields``.

    A pattern looks up the terms (see ``term_dictionary``) under its rarest letter triple and tries only those; a pattern without a
    triple tries all terms. Then only the postings of matching terms are read. Case counts in ``keyword_fields`` alone.
    """
    spark = postings.sparkSession
    forms = [(pattern, whole, form, pattern_triples(form)) for pattern in dict.fromkeys(patterns) for whole, form in ((True, pattern), (False, pattern.lower()))]
    wanted = sorted({triple for *_, triples in forms for triple in triples})
    held = dict(dictionary.where(F.col("triple").isin(wanted)).groupBy("triple").count().collect()) if wanted else {}
    keys = [(pattern, whole, wildcard_regex(form), min(triples, key=lambda t: (held.get(t, 0), t), default="")) for pattern, whole, form, triples in forms]
    looked_up = spark.createDataFrame(keys, "pattern string, whole boolean, regex string, triple string")
    matching = (dictionary.where(F.col("triple").isin(sorted({key for *_, key in keys})))
                .withColumn("whole", F.col("field").isin(list(keyword_fields)))
                .join(F.broadcast(looked_up), ["triple", "whole"]).where(F.regexp_like("term", F.col("regex"))))
    return (postings.select("field", "term", "id").join(matching.select("pattern", "field", "term"), ["field", "term"])
            .groupBy("pattern", "id").agg(F.sort_array(F.collect_set("field")).alias("fields")))


def phrase_match(index: TextIndex, phrase: str, field: str) -> DataFrame:
    """Documents where the phrase's terms occur adjacent and in order; occurrences counted."""
    terms = [t.lower() for t in re.findall(r"[^\W_]+", phrase)]
    if not terms:
        return index.postings.select("id", F.lit(0).alias("occurrences")).limit(0)
    post = index.postings.filter(F.col("field") == field)
    starts = post.filter(F.col("term") == terms[0]).select("id", F.col("positions").alias("__s"))
    for i, t in enumerate(terms[1:], start=1):
        nxt = post.filter(F.col("term") == t).select("id", F.col("positions").alias("__n"))
        starts = (starts.join(nxt, "id")
                  .withColumn("__s", F.filter("__s", lambda p: F.array_contains(F.col("__n"), p + i)))
                  .drop("__n"))
    return starts.select("id", F.size("__s").cast("int").alias("occurrences")).filter(F.col("occurrences") > 0)


def all_terms_in_one_field(index: TextIndex, query: str, fields: Sequence[str]) -> DataFrame | None:
    """Ids where every distinct query term occurs in one single field; None for an empty query."""
    terms = sorted(set(t.lower() for t in re.findall(r"[^\W_]+", query)))
    if not terms:
        return None
    post = index.postings.filter(F.col("field").isin(list(fields)) & F.col("term").isin(terms))
    return (post.groupBy("id", "field").agg(F.count_distinct("term").alias("__n"))
            .filter(F.col("__n") == len(terms)).select("id").distinct())


# ---------------------------------------------------------------- vectors

MAX_QUERY_FLOATS = 4_000_000  # queries travel in the plan as literals; cap their total size


def _norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0),
                       lambda acc, x: acc + x)


def query_array(queries: Mapping[str, Sequence[float]]) -> Column:
    """A literal array of (query_id, vector, norm) structs, size-checked."""
    total = sum(len(v) for v in queries.values())
    if total > MAX_QUERY_FLOATS:
        raise ValueError(f"query batch of {total} floats exceeds {MAX_QUERY_FLOATS}; split it")
    return F.array(*[F.struct(F.lit(qid).alias("query_id"),
                              F.array(*[F.lit(float(x)) for x in vec]).alias("vec"),
                              F.lit(math.sqrt(sum(float(x) * float(x) for x in vec))).alias("norm"))
                     for qid, vec in queries.items()])


def vector_scores(df: DataFrame, vec_col: str, queries: Mapping[str, Sequence[float]], dim: int | None = None) -> DataFrame:
    """Per (row, query): cosine and ``(1 + cos) / 2``; rows with a zero vector or another dimension are skipped."""
    qs = query_array(queries)
    with_norm = df.withColumn("__s", bind(lambda b: F.struct(b["v"].alias("v"), _norm(b["v"]).alias("n")),
                                          v=F.col(vec_col)))
    valid = (F.col("__s.n") > 0) & (F.size("__s.v") == dim) if dim else (F.col("__s.n") > 0)
    scored = with_norm.filter(valid).select("*", F.explode(bind(lambda b: F.transform(qs, lambda q: F.struct(
        q["query_id"].alias("query_id"),
        (_dot(q["vec"], b["s"]["v"]) / (q["norm"] * b["s"]["n"])).alias("cos"))), s=F.col("__s"))).alias("__q"))
    return (scored.withColumn("query_id", F.col("__q.query_id")).withColumn("cos", F.col("__q.cos"))
            .withColumn("score", (F.lit(1.0) + F.col("cos")) / 2).drop("__q", "__s"))


def vector_search(df: DataFrame, id_col: str, vec_col: str, queries: Mapping[str, Sequence[float]], k: int,
                  where: Column | None = None, dim: int | None = None) -> DataFrame:
    """Exact cosine top-k per query with a pre-filter; ties by id ascending."""
    base = df.filter(where) if where is not None else df
    scored = vector_scores(base, vec_col, queries, dim)
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col(id_col).asc())
    return scored.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def quantize(df: DataFrame, vec_col: str, code_col: str = "code", scale_col: str = "scale") -> DataFrame:
    """Scalar-quantize vectors to signed bytes with a per-vector scale (4x smaller to scan)."""
    s = F.col(vec_col)
    scale = F.array_max(F.transform(s, lambda x: F.abs(x.cast("double")))) / 127.0
    out = df.withColumn("__q", bind(lambda b: F.struct(b["sc"].alias("sc"), F.transform(
        b["v"], lambda x: F.when(b["sc"] > 0, F.round(x / b["sc"])).otherwise(F.lit(0.0)).cast("byte")).alias("code")),
        sc=scale, v=s))
    return out.withColumn(scale_col, F.col("__q.sc")).withColumn(code_col, F.col("__q.code")).drop("__q")


def approx_vector_search(codes: DataFrame, full: DataFrame, id_col: str, vec_col: str,
                         queries: Mapping[str, Sequence[float]], k: int, candidates: int = 8,
                         where: Column | None = None, dim: int | None = None) -> DataFrame:
    """Two-stage search: rank byte codes, then rescore the best ``candidates * k`` per query exactly.

    ``codes`` holds (id, code, scale) from ``quantize``; only the candidates' full vectors
    are read back, with a semi-join on their ids.
    """
    base = codes.filter(where) if where is not None else codes
    decoded = base.withColumn("__v", bind(lambda b: F.transform(b["c"], lambda c: c.cast("double") * b["sc"]),
                                          c=F.col("code"), sc=F.col("scale")))
    approx = vector_scores(decoded, "__v", queries, dim)
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col(id_col).asc())
    cand = approx.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= candidates * k).select(id_col, "query_id")
    exact_in = full.join(cand.select(id_col).distinct(), id_col, "left_semi")
    exact = vector_scores(exact_in, vec_col, queries, dim).join(cand, [id_col, "query_id"], "left_semi")
    return exact.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)


def hybrid_search(vector_hits: DataFrame, text_hits: DataFrame, id_col: str, vector_weight: float = 0.9,
                  vector_scale: float = 40.0, text_scale: float = 10.0) -> DataFrame:
    """Weighted union of vector and text hits, sorted; a document found by both appears twice."""
    v = vector_hits.withColumn("score", F.col("score") * vector_weight / vector_scale).withColumn("source", F.lit("vector"))
    t = text_hits.withColumn("score", F.col("score") * (1 - vector_weight) / text_scale).withColumn("source", F.lit("text"))
    both = v.unionByName(t, allowMissingColumns=True)
    order = [F.col("score").desc(), F.col("source").asc(), F.col(id_col).asc()]
    return both.orderBy(*order).withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))


def collapse_hits(hits: DataFrame, text: str, id_col: str, fields: Sequence[str]) -> DataFrame:
    """One hit per distinct text with a count and the best hit's fields (ties: smaller id)."""
    best = F.max_by(F.struct("score", id_col, *fields), F.struct(F.col("score"), -F.col(id_col)))
    return (hits.groupBy(text).agg(F.count(F.lit(1)).alias("n"), best.alias("b"))
            .select(text, "n", "b.*").orderBy(F.col("score").desc(), F.col(id_col).asc()))


def hashed_embedding(dim: int = 256):
    """Offline default text model: L2-normalized hashed term counts (a pandas-level callable)."""
    import numpy as np
    import zlib

    token = re.compile(r"[^\W_]+", re.UNICODE)

    def model(texts):
        out = []
        for t in texts:
            v = np.zeros(dim, dtype=np.float32)
            for w in token.findall((t or "").lower()):
                v[zlib.crc32(w.encode("utf-8")) % dim] += 1.0
            n = float(np.linalg.norm(v))
            out.append((v / n if n > 0 else v).tolist())
        return out

    return model


def embed_text(df: DataFrame, col: str, model=None, out: str = "embedding") -> DataFrame:
    """Add an embedding column from a supplied text model after replacing newlines with spaces.

    The model is a callable from a list of texts to a list of float vectors. It is loaded once
    per task (iterator pandas UDF) and gets at most ``EMBED_TEXTS`` texts at a time, so that a
    task never holds the vectors of a whole Arrow batch as Python numbers.
    """
    from collections.abc import Iterator

    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    fn = model or hashed_embedding()

    def _embed(batches):
        for s in batches:
            for at in range(0, len(s), EMBED_TEXTS):
                yield pd.Series(fn(s.iloc[at:at + EMBED_TEXTS].tolist()))

    _embed.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    embed_udf = pandas_udf(_embed, "array<float>")
    clean = F.regexp_replace(F.col(col), r"[\r\n]+", " ")
    return df.withColumn(out, embed_udf(clean))
