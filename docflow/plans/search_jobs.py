"""Search jobs over member communications and plan passages."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.operators import search as S
from docflow.operators.query import page
from docflow.operators.vector_index import build_index, neighbours
from docflow.plans.common import load, run_dir, ts
from docflow.sources import sinks

COMM_FIELDS = ("cmnctn_identifier", "taxonomy_cmnctn_format", "taxonomy_program_name", "campaign_name", "vndr_nm",
               "cmnctn_activity", "cmnctn_lang_name", "is_medicaid")
COMM_KEYWORDS = ("constituent_identifier",)
COMM_QUERIES = (("q1", "diabetes screening"), ("q2", "renewal east"), ("q3", "Flu"), ("q4", ""), ("q5", "HXA refill"))


def comm_index(spark: SparkSession, folder: str, only_terms=None) -> S.TextIndex:
    comms = load(spark, folder, "communications")
    return S.build_text_index(comms, "id", COMM_FIELDS, COMM_KEYWORDS, only_terms=only_terms)


def comm_text_index(spark: SparkSession, folder: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Postings of the communication text index; field lengths and statistics are written beside it."""
    idx = comm_index(spark, folder)
    post = idx.postings
    if write:
        base = run_dir(spark, "comm_text_index", out_dir)
        post = spark.read.parquet(sinks.write_snapshot(idx.postings, f"{base}/postings"))
        sinks.write_snapshot(idx.lengths, f"{base}/field_lengths")
        sinks.write_snapshot(idx.stats, f"{base}/field_stats")
    return post.select("field", "term", "id", "tf", "positions")


def comm_text_search(spark: SparkSession, folder: str, queries=COMM_QUERIES, k: int = 10,
                     index_dir: str | None = None) -> DataFrame:
    """Any-term BM25 search of a query batch over the standard fields; best k per query.

    With ``index_dir`` the stored index (see ``comm_text_index``) is searched; otherwise a
    query-time index holding only the batch's terms is built.
    """
    q = spark.createDataFrame(list(queries), "query_id string, text string")
    idx = (S.TextIndex.read(spark, index_dir) if index_dir else
           comm_index(spark, folder, only_terms=S.query_terms(q)))
    out = S.text_search(idx, q, k, fields=COMM_FIELDS)
    return out.select("query_id", "rank", "id", "score")


def comm_compound_search(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """Required 'reminder' in program name, optional 'spring' in campaign, vendor and date filters."""
    comms = load(spark, folder, "communications")
    idx = S.build_text_index(comms, "id", COMM_FIELDS, COMM_KEYWORDS,
                             only_terms=S.literal_terms(spark, ["reminder", "spring"]))
    t = F.col("taxonomy_cmnctn_sent_dt")
    filters = [F.col("vndr_nm") == "HXA", t >= ts("2024-03-01T00:00:00Z"), t <= ts("2024-04-30T23:59:59.999999Z")]
    out = S.compound_search(idx, comms, "id", [("reminder", "taxonomy_program_name")],
                            [("spring", "campaign_name")], filters, k)
    return out.select("rank", "id", "score")


def comm_pattern_search(spark: SparkSession, folder: str, pattern: str = "ren*",
                        fields=("campaign_name", "taxonomy_program_name")) -> DataFrame:
    """Wildcard search against whole indexed terms of several fields."""
    comms = load(spark, folder, "communications").select("id", *fields)
    idx = S.build_text_index(comms, "id", fields, where=F.col("term").rlike(S.wildcard_regex(pattern.lower())))
    return S.pattern_search(idx, pattern, fields).select("id", "terms")


def comm_wildcard_search(spark: SparkSession, folder: str, patterns=("P02*", "*REN*", "h?a", "41~*12", "*~00000000?1"),
                         out_dir: str | None = None) -> DataFrame:
    """Communications that match each of a batch of wildcard patterns in any indexed field, found through a stored term dictionary."""
    base = run_dir(spark, "comm_wildcard_search", out_dir)
    postings = spark.read.parquet(sinks.write_snapshot(comm_index(spark, folder).postings.select("field", "term", "id"), f"{base}/postings"))
    terms = spark.read.parquet(sinks.write_snapshot(S.term_dictionary(postings), f"{base}/terms", sort_within=["triple"]))
    return S.wildcard_search(postings, terms, patterns, COMM_KEYWORDS)


def comm_phrase_match(spark: SparkSession, folder: str, phrase: str = "care gap", field: str = "campaign_name") -> DataFrame:
    """Communications whose campaign name holds the phrase, with occurrence counts."""
    comms = load(spark, folder, "communications").select("id", field)
    idx = S.build_text_index(comms, "id", [field], only_terms=S.literal_terms(spark, [phrase]))
    return S.phrase_match(idx, phrase, field)


MULTI_FIELDS = ("campaign_name", "taxonomy_program_name", "cmnctn_activity", "cmnctn_lang_name", "vndr_nm")


def comm_multi_match(spark: SparkSession, folder: str, query: str = "medicaid refill", channel: str = "sms",
                     start: str = "2024-02-01T00:00:00Z", end: str = "2024-05-31T23:59:59.999999Z",
                     offset: int = 0, size: int = 50) -> DataFrame:
    """All query terms in one field, a channel phrase and a sent-date range; newest first, one page."""
    comms = load(spark, folder, "communications")
    t = F.col("taxonomy_cmnctn_sent_dt")
    chan = [w.lower() for w in re.findall(r"[^\W_]+", channel)]
    docs = comms.filter((t >= ts(start)) & (t <= ts(end)))
    docs = docs.filter(S.analyze(F.col("taxonomy_cmnctn_format")) == F.array(*[F.lit(w) for w in chan]))
    idx = S.build_text_index(docs.select("id", *MULTI_FIELDS), "id", MULTI_FIELDS,
                             only_terms=S.literal_terms(spark, [query]))
    ids = S.all_terms_in_one_field(idx, query, MULTI_FIELDS)
    if ids is not None:
        docs = docs.join(ids, "id", "left_semi")
    order = [t.desc(), F.col("id").asc()]
    return page(docs.select("id", "taxonomy_cmnctn_sent_dt"), order, offset, size, pos="pos").select(
        F.col("pos").cast("int"), "id", "taxonomy_cmnctn_sent_dt")


def comm_identifier_prefix(spark: SparkSession, folder: str, pattern: str = r"^41~[0-9]{2}0000[0-9]{4}\^") -> DataFrame:
    """Communications whose composite identifier matches an anchored pattern."""
    comms = load(spark, folder, "communications")
    head = "41~"
    return (comms.filter(F.col("cmnctn_identifier").startswith(head))  # pushed to the scan
            .filter(F.col("cmnctn_identifier").rlike(pattern))
            .select("id", "constituent_identifier"))


# ---------------------------------------------------------------- passages

PASSAGE_QUERIES = {"v1": [1.0] * 64, "v2": [(-1.0) ** i for i in range(64)], "v3": [i - 31.5 for i in range(64)]}


def passage_vector_search(spark: SparkSession, folder: str, k: int = 5, lang: str | None = "en") -> DataFrame:
    """Exact cosine top-k passages per query vector with a language pre-filter."""
    p = load(spark, folder, "passages").select("passage_id", "lang", "sentence_vec")
    where = F.col("lang") == lang if lang else None
    out = S.vector_search(p, "passage_id", "sentence_vec", PASSAGE_QUERIES, k, where=where, dim=64)
    return out.select("query_id", "rank", "passage_id", "score")


def passage_vector_search_approx(spark: SparkSession, folder: str, k: int = 5, lang: str | None = "en",
                                 candidates: int = 8) -> DataFrame:
    """Approximate top-k: byte-quantized vectors pick ``candidates * k`` per query, full vectors rescore them.

    Codes are a quarter of the vector bytes; stored once (``S.quantize``), a search scans
    only them plus the candidates' full vectors.
    """
    p = load(spark, folder, "passages").select("passage_id", "lang", "sentence_vec")
    where = F.col("lang") == lang if lang else None
    codes = S.quantize(p, "sentence_vec").select("passage_id", "lang", "code", "scale")
    out = S.approx_vector_search(codes, p, "passage_id", "sentence_vec", PASSAGE_QUERIES, k, candidates=candidates,
                                 where=where, dim=64)
    return out.select("query_id", "rank", "passage_id", "score")


def passage_vector_index_search(spark: SparkSession, folder: str, k: int = 5, out_dir: str | None = None) -> DataFrame:
    """Every passage's k most similar other passages, of any language, through a stored index."""
    path = run_dir(spark, "passage_index", out_dir)
    build_index(load(spark, folder, "passages"), "passage_id", "sentence_vec", path, dim=64, k=k)
    return neighbours(spark, path, k).withColumnRenamed("id", "passage_id")


def passage_hits(spark: SparkSession, folder: str, prompt: str = "prior authorization", k: int = 5) -> DataFrame:
    """Hybrid hits: vector (v1, all languages) and BM25 text hits on the sentence, weighted and unioned."""
    p = load(spark, folder, "passages")
    vec = (S.vector_search(p.select("passage_id", "sentence_vec"), "passage_id", "sentence_vec",
                           {"v1": PASSAGE_QUERIES["v1"]}, k, dim=64)
           .select("passage_id", "score"))
    q = spark.createDataFrame([("p", prompt)], "query_id string, text string")
    idx = S.build_text_index(p.select("passage_id", "sentence"), "passage_id", ["sentence"], only_terms=S.query_terms(q))
    txt = (S.text_search(idx, q, k).select(F.col("id").alias("passage_id"), "score"))
    hits = S.hybrid_search(vec, txt, "passage_id")
    return hits.join(p.select("passage_id", "sentence", "url", "plan"), "passage_id")


def passage_hybrid_search(spark: SparkSession, folder: str, prompt: str = "prior authorization") -> DataFrame:
    """Weighted vector and text hits, unioned and sorted; a passage found by both appears twice."""
    return passage_hits(spark, folder, prompt).select("pos", "passage_id", "source", "score", "sentence")


def passage_collapse_hits(spark: SparkSession, folder: str, prompt: str = "prior authorization") -> DataFrame:
    """Hybrid hits collapsed to one per distinct sentence with a count and the best hit."""
    hits = passage_hits(spark, folder, prompt)
    return S.collapse_hits(hits, "sentence", "passage_id", ["url", "plan"]).select(
        "sentence", "n", "score", "passage_id", "url", "plan")


def passage_embed_text(spark: SparkSession, folder: str, model=None) -> DataFrame:
    """Passages with an embedding from the supplied text model (default: hashed term counts)."""
    p = load(spark, folder, "passages").select("passage_id", "plan", "lang", "sentence")
    return S.embed_text(p, "sentence", model)


COMM_IDENTIFIER_PREFIX_SQL = r"""
SELECT id, constituent_identifier FROM communications
WHERE regexp_matches(cmnctn_identifier, '^41~[0-9]{2}0000[0-9]{4}\^')
"""

PASSAGE_VECTOR_SEARCH_SQL = """
WITH q AS (
  SELECT 'v1' AS query_id, list_transform(range(64), lambda i: 1.0) AS v
  UNION ALL SELECT 'v2', list_transform(range(64), lambda i: CASE WHEN i % 2 = 0 THEN 1.0 ELSE -1.0 END)
  UNION ALL SELECT 'v3', list_transform(range(64), lambda i: i - 31.5)
), p AS (
  SELECT passage_id, CAST(sentence_vec AS DOUBLE[]) AS s FROM passages
  WHERE lang = 'en' AND len(sentence_vec) = 64 AND list_sum(list_transform(sentence_vec, lambda x: x * x)) > 0
), s AS (
  SELECT query_id, passage_id,
         (1 + list_sum(list_transform(list_zip(q.v, p.s), lambda z: z[1] * z[2]))
              / (sqrt(list_sum(list_transform(q.v, lambda x: x * x))) * sqrt(list_sum(list_transform(p.s, lambda x: x * x))))) / 2 AS score
  FROM q, p
), r AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, passage_id) AS rank FROM s
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, passage_id, score FROM r WHERE rank <= 5
"""

COMM_PHRASE_MATCH_SQL = r"""
WITH t AS (
  SELECT id, list_transform(regexp_extract_all(campaign_name, '[\pL\pN]+'), lambda w: lower(w)) AS w
  FROM communications WHERE campaign_name IS NOT NULL
), o AS (
  SELECT id, CAST(len(list_filter(range(1, len(w)), lambda i: w[i] = 'care' AND w[i + 1] = 'gap')) AS INTEGER) AS occurrences
  FROM t
)
SELECT id, occurrences FROM o WHERE occurrences > 0
"""

COMM_PATTERN_SEARCH_SQL = r"""
WITH t AS (
  SELECT id, list_concat(
           coalesce(list_transform(regexp_extract_all(campaign_name, '[\pL\pN]+'), lambda w: lower(w)), []),
           coalesce(list_transform(regexp_extract_all(taxonomy_program_name, '[\pL\pN]+'), lambda w: lower(w)), [])) AS w
  FROM communications
), m AS (SELECT id, list_filter(w, lambda x: regexp_full_match(x, 'ren.*')) AS hits FROM t)
SELECT id, list_sort(list_distinct(hits)) AS terms FROM m WHERE len(hits) > 0
"""

COMM_MULTI_MATCH_SQL = r"""
WITH d AS (
  SELECT id, taxonomy_cmnctn_sent_dt,
         list_transform(regexp_extract_all(coalesce(taxonomy_cmnctn_format, ''), '[\pL\pN]+'), lambda w: lower(w)) AS fmt,
         [campaign_name, taxonomy_program_name, cmnctn_activity, cmnctn_lang_name, vndr_nm] AS fs
  FROM communications
  WHERE taxonomy_cmnctn_sent_dt >= TIMESTAMPTZ '2024-02-01 00:00:00+00'
    AND taxonomy_cmnctn_sent_dt <= TIMESTAMPTZ '2024-05-31 23:59:59.999999+00'
), m AS (
  SELECT * FROM d
  WHERE fmt = ['sms'] AND len(list_filter(fs, lambda f: f IS NOT NULL AND list_has_all(
          list_transform(regexp_extract_all(f, '[\pL\pN]+'), lambda w: lower(w)), ['medicaid', 'refill']))) > 0
)
SELECT CAST(row_number() OVER (ORDER BY taxonomy_cmnctn_sent_dt DESC, id) AS INTEGER) AS pos, id, taxonomy_cmnctn_sent_dt
FROM m ORDER BY taxonomy_cmnctn_sent_dt DESC, id LIMIT 50
"""

COMM_TEXT_SEARCH_SQL = r"""
WITH q AS (
  SELECT * FROM (VALUES ('q1', 'diabetes screening'), ('q2', 'renewal east'), ('q3', 'Flu'), ('q4', ''),
                        ('q5', 'HXA refill')) v(query_id, text)
), qt AS (
  SELECT DISTINCT query_id, lower(t) AS term FROM q, unnest(regexp_extract_all(text, '[\pL\pN]+')) u(t)
), f AS (
  SELECT id, 'cmnctn_identifier' AS field, cmnctn_identifier AS v FROM communications
  UNION ALL SELECT id, 'taxonomy_cmnctn_format' AS field, taxonomy_cmnctn_format AS v FROM communications
  UNION ALL SELECT id, 'taxonomy_program_name' AS field, taxonomy_program_name AS v FROM communications
  UNION ALL SELECT id, 'campaign_name' AS field, campaign_name AS v FROM communications
  UNION ALL SELECT id, 'vndr_nm' AS field, vndr_nm AS v FROM communications
  UNION ALL SELECT id, 'cmnctn_activity' AS field, cmnctn_activity AS v FROM communications
  UNION ALL SELECT id, 'cmnctn_lang_name' AS field, cmnctn_lang_name AS v FROM communications
  UNION ALL SELECT id, 'is_medicaid' AS field, is_medicaid AS v FROM communications
), d AS (
  SELECT id, field, list_transform(regexp_extract_all(v, '[\pL\pN]+'), lambda w: lower(w)) AS toks
  FROM f WHERE v IS NOT NULL
), st AS (
  SELECT field, count(*) AS n_docs, avg(len(toks)) AS avgdl FROM d GROUP BY field
), tf AS (
  SELECT d.id, d.field, t.term, len(d.toks) AS dl, len(list_filter(d.toks, lambda x: x = t.term)) AS tf
  FROM d JOIN (SELECT DISTINCT term FROM qt) t ON list_contains(d.toks, t.term)
), dfreq AS (
  SELECT field, term, count(*) AS n FROM tf GROUP BY field, term
), s AS (
  SELECT qt.query_id, tf.id,
         sum(ln(1 + (st.n_docs - dfreq.n + 0.5) / (dfreq.n + 0.5)) * tf.tf * 2.2
             / (tf.tf + 1.2 * (0.25 + 0.75 * tf.dl / st.avgdl))) AS score
  FROM qt JOIN tf ON qt.term = tf.term JOIN dfreq ON dfreq.field = tf.field AND dfreq.term = tf.term
  JOIN st ON st.field = tf.field
  GROUP BY qt.query_id, tf.id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id) AS rank FROM s WHERE score > 0
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, id, score FROM r WHERE rank <= 10
"""
