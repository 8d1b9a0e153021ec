"""Change-feed jobs: replication, audit, lag, claim versions, relational re-nesting and fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.functions.scalar import decode_epoch_micros, parse_timestamp
from docflow.operators import cdc as C
from docflow.operators import reshape as R
from docflow.operators.aggregate import array_sum, value_sets
from docflow.operators.ordered import ordinal
from docflow.operators.telemetry import latest_by
from docflow.plans.common import load, run_dir
from docflow.sources import sinks

EXCLUDED = ("test.mytest", "test.mytest2")

CLAIM_HEADER = "claim_id string, patient_id string, claimStatus string, serviceFromDate long, modified_at long, __deleted string"
CLAIM_LINE = ("claim_id string, claim_claimline_id string, procedureCode string, paidAmount double, "
              "modified_at long, __deleted string")
ACTIVITY_DOC = ("_id string, id string, data array<struct<id:string, start_time:string, user:struct<user_id:string>, "
                "metrics:array<struct<type:string,unit:string,value:double>>>>")


def feed_events(spark: SparkSession, folder: str, dedup: bool = True) -> DataFrame:
    return C.events(load(spark, folder, "change_feed"), dedup)


def change_replication(spark: SparkSession, folder: str, excluded=EXCLUDED) -> DataFrame:
    """Final state of per-namespace targets after applying the whole feed in sequence order."""
    # copies of an event are identical, so the latest-per-key fold needs no dedup shuffle
    state = C.replicate_state(C.applying(feed_events(spark, folder, dedup=False), excluded))
    return C.live_rows(state).select("ns", "doc_id", "document", "last_sequence")


def change_audit_log(spark: SparkSession, folder: str, excluded=EXCLUDED) -> DataFrame:
    """Log row per replicated change; deletes log the removed document or its key."""
    ev = feed_events(spark, folder).filter(~F.col("ns_name").isin(list(excluded)))
    return C.audit_log(ev)


def replication_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per namespace, how far its last change trails the feed head, in seconds."""
    return C.replication_lag(load(spark, folder, "change_feed"))


def claim_versions(spark: SparkSession, folder: str, ns: str = "clinical.claim") -> DataFrame:
    """Claim versions from the feed with their watched fields parsed."""
    v = C.versions(feed_events(spark, folder), ns)
    doc = F.col("fullDocument")
    return v.select(F.col("doc_id").alias("claim_id"), "sequence", "op", "fullDocument",
                    F.get_json_object(doc, "$.claimStatus").alias("claimStatus"),
                    F.get_json_object(doc, "$.claimStatusText").alias("claimStatusText"),
                    F.get_json_object(doc, "$.sequence_id").try_cast("int").alias("sequence_id"),
                    parse_timestamp(F.get_json_object(doc, "$.updated_at")).alias("updated_at"))


def claim_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim's versions in sequence order with a 1-based version number."""
    v = claim_versions(spark, folder)
    out = ordinal(v, ["claim_id"], "sequence", "version_no", F.floor(F.col("sequence") / C.SEQ_BUCKET))
    return out.select("claim_id", "version_no", "sequence", "op", "claimStatus", "updated_at")


def claim_value_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct statuses and status texts each claim has taken, with its number of versions."""
    v = claim_versions(spark, folder)
    sets = value_sets(v, ["claim_id"], ["claimStatus", "claimStatusText"], suffix="")
    counts = v.groupBy("claim_id").agg(F.count(F.lit(1)).alias("versions"))
    return (sets.join(counts, "claim_id")
            .select("claim_id", "versions", F.col("claimStatus").alias("statuses"),
                    F.col("claimStatusText").alias("status_texts")))


def claim_latest_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim's latest version as a map of attribute name to JSON literal."""
    v = claim_versions(spark, folder).select("claim_id", "sequence", "fullDocument")
    latest = latest_by(v, ["claim_id"], ["sequence"])
    return latest.select("claim_id", C.json_attrs(F.col("fullDocument")).alias("attrs"))


def claim_history_tracking(spark: SparkSession, folder: str, out_dir: str | None = None,
                           write: bool = True) -> DataFrame:
    """Old and new values of watched claim fields for every version; the first compares with the claims table."""
    v = claim_versions(spark, folder)
    base = load(spark, folder, "claims").select("claim_id", "claimStatus",
                                                F.lit(None).cast("string").alias("claimStatusText"))
    ch = C.field_changes(v, "claim_id", "sequence", ["claimStatus", "claimStatusText"], base, "claim_id")
    out = ch.select("claim_id", "sequence", "field", "old_value", "new_value",
                    (F.col("sequence_id") + 1).cast("int").alias("next_sequence_id"))
    if write:
        # history is kept beside the stored claims and never reset; a rerun adds only new entries
        path = f"{run_dir(spark, 'claim_history', out_dir)}/history"
        out = sinks.upsert_table(out, path, ["claim_id", "sequence", "field"])
    return out


def relational_changes(ev: DataFrame, table: str, schema: str, key: str) -> DataFrame:
    """Change rows of one relational table with their columns parsed, and whether they remove the row (``gone``).

    An upsert without a row image carries nothing and is ignored, as in replication.
    """
    ev = (ev.filter(F.col("ns_name") == f"pgcdc.{table}")
          .filter((F.col("op") == "delete") | F.col("fullDocument").isNotNull()))
    rows = ev.select("sequence", "op", "doc_id", F.from_json("fullDocument", schema).alias("d")).select(
        "sequence", "op", "doc_id", "d.*")
    return (rows.withColumn(key, F.coalesce(F.col(key), F.col("doc_id")))
            .withColumn("gone", F.coalesce(F.col("__deleted") == "true", F.lit(False)) | (F.col("op") == "delete")))


def relational_winners(ev: DataFrame, table: str, schema: str, key: str) -> DataFrame:
    """Latest relational change row per key (greatest modified_at, then sequence), with a ``gone`` flag."""
    return latest_by(relational_changes(ev, table, schema, key), [key], ["modified_at", "sequence"])


def relational_rows(spark: SparkSession, folder: str, table: str, schema: str, key: str) -> DataFrame:
    return relational_winners(feed_events(spark, folder, dedup=False), table, schema, key)


def assemble_claims(claims: DataFrame, lines: DataFrame) -> DataFrame:
    """Nest live lines under live claims; lines of unknown or deleted claims are left out."""
    live_claims = claims.filter(~F.col("gone"))
    live_lines = lines.filter(~F.col("gone"))
    out = R.lookup(live_claims, live_lines, "claim_id", "claim_id", "lines",
                   fields=["claim_claimline_id", "procedureCode", "paidAmount"], order=(("claim_claimline_id", True),))
    return out.select("claim_id", "patient_id", "claimStatus",
                      decode_epoch_micros("serviceFromDate").alias("serviceFromDate"),
                      decode_epoch_micros("modified_at").alias("modified_at"), "lines")


def claim_cdc_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Nested claims rebuilt from relational change rows of claims and lines, honouring deletes."""
    ev = feed_events(spark, folder, dedup=False)
    return assemble_claims(relational_winners(ev, "claim", CLAIM_HEADER, "claim_id"),
                           relational_winners(ev, "claim_claimline", CLAIM_LINE, "claim_claimline_id"))


def claim_line_replace(spark: SparkSession, folder: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Replace claim line elements matched by the latest live relational change for that line."""
    claims = load(spark, folder, "claims")
    wins = (relational_rows(spark, folder, "claim_claimline", CLAIM_LINE, "claim_claimline_id")
            .filter(F.col("__deleted") == "false")
            .select(F.col("claim_claimline_id").alias("line_id"), F.col("procedureCode").alias("__code"),
                    F.col("paidAmount").alias("__paid"), F.lit(True).alias("replaced")))
    elems = (claims.select("claim_id", F.posexplode("claimLine").alias("pos", "l"))
             .withColumn("position", (F.col("pos") + 1).cast("int"))
             .withColumn("line_id", F.concat_ws("-", "claim_id", F.col("position").cast("string"))))
    j = elems.join(wins, "line_id", "left").withColumn("replaced", F.coalesce("replaced", F.lit(False)))
    new_elem = F.when(F.col("replaced"), F.col("l").withField("procedureCode", F.col("__code"))
                      .withField("payment", F.struct(F.col("__paid").alias("paidAmount")))).otherwise(F.col("l"))
    j = j.withColumn("l", new_elem)
    out = j.select("claim_id", "position", F.col("l.procedureCode").alias("procedureCode"),
                   F.col("l.payment.paidAmount").alias("paidAmount"), "replaced")
    if write:
        arrays = (j.groupBy("claim_id").agg(F.array_sort(F.collect_list(F.struct("position", "l"))).alias("__a"))
                  .select(F.col("claim_id").alias("__cid"), F.transform("__a", lambda e: e["l"]).alias("__lines")))
        updated = (claims.join(arrays, claims["claim_id"] == arrays["__cid"], "left")
                   .withColumn("claimLine", F.when(F.col("__cid").isNotNull(), F.col("__lines")).otherwise(F.col("claimLine")))
                   .drop("__cid", "__lines"))
        sinks.write_snapshot(updated, f"{run_dir(spark, 'claim_line_replace', out_dir)}/claims")
    return out


def activities(spark: SparkSession, folder: str) -> DataFrame:
    """Wearable batch documents split into one row per activity, latest per activity id."""
    ev = feed_events(spark, folder, dedup=False).filter(
        (F.col("ns_name") == "wellness.activity") & F.col("fullDocument").isNotNull())
    rows = (ev.select("sequence", F.col("doc_id").alias("batch_id"),
                      F.posexplode(F.from_json("fullDocument", ACTIVITY_DOC)["data"]).alias("pos", "a"))
            .select("sequence", "pos", "batch_id", F.col("a.id").alias("activity_id"),
                    F.col("a.user.user_id").alias("user_id"),
                    parse_timestamp(F.col("a.start_time")).alias("start_time"), F.col("a.metrics").alias("metrics")))
    win = latest_by(rows.filter(F.col("activity_id").isNotNull()), ["activity_id"], ["sequence", "pos"])
    return win.select("activity_id", "batch_id", "user_id", "start_time", "metrics")


def activity_fan_out(spark: SparkSession, folder: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """One row per activity id (latest wins), upserted into the activity table."""
    acts = activities(spark, folder)
    if write:
        return sinks.upsert_table(acts, f"{run_dir(spark, 'activity_fan_out', out_dir)}/activity", ["activity_id"])
    return acts


def activity_counts_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Activities and total steps per user."""
    acts = activities(spark, folder)
    steps = array_sum(F.filter("metrics", lambda m: m["type"] == "steps"), "value")
    return acts.groupBy("user_id").agg(F.count(F.lit(1)).alias("activities"), F.sum(steps).alias("steps"))


CHANGE_REPLICATION_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (sequence) sequence, operationType AS op, ns.db || '.' || ns.coll AS ns,
         documentKey._id AS doc_id, fullDocument
  FROM change_feed
), ap AS (
  SELECT * FROM ev
  WHERE ns NOT IN ('test.mytest', 'test.mytest2')
    AND (op = 'delete' OR (op IN ('insert', 'update', 'replace') AND fullDocument IS NOT NULL))
), last AS (
  SELECT *, row_number() OVER (PARTITION BY ns, doc_id ORDER BY sequence DESC) AS k FROM ap
)
SELECT ns, doc_id, fullDocument AS document, sequence AS last_sequence FROM last WHERE k = 1 AND op <> 'delete'
"""

REPLICATION_LAG_SQL = """
SELECT ns.db || '.' || ns.coll AS ns, max(clusterTime) AS last_read,
       (epoch_us((SELECT max(clusterTime) FROM change_feed)) - epoch_us(max(clusterTime))) / 1000000.0 AS lag_seconds,
       count(DISTINCT sequence) AS changes
FROM change_feed GROUP BY 1
"""

CLAIM_VALUE_SETS_SQL = """
WITH v AS (
  SELECT DISTINCT ON (sequence) documentKey._id AS claim_id, sequence,
         json_extract_string(fullDocument, '$.claimStatus') AS s,
         json_extract_string(fullDocument, '$.claimStatusText') AS t
  FROM change_feed
  WHERE ns.db = 'clinical' AND ns.coll = 'claim' AND fullDocument IS NOT NULL
)
SELECT claim_id, count(*) AS versions,
       coalesce(list_sort(list(DISTINCT s) FILTER (WHERE s IS NOT NULL)), []) AS statuses,
       coalesce(list_sort(list(DISTINCT t) FILTER (WHERE t IS NOT NULL)), []) AS status_texts
FROM v GROUP BY claim_id
"""

CLAIM_TIMELINE_SQL = """
WITH v AS (
  SELECT DISTINCT ON (sequence) documentKey._id AS claim_id, sequence, operationType AS op, fullDocument
  FROM change_feed WHERE ns.db = 'clinical' AND ns.coll = 'claim' AND fullDocument IS NOT NULL
)
SELECT claim_id, CAST(row_number() OVER (PARTITION BY claim_id ORDER BY sequence) AS INTEGER) AS version_no,
       sequence, op, json_extract_string(fullDocument, '$.claimStatus') AS claimStatus,
       TRY_CAST(json_extract_string(fullDocument, '$.updated_at') AS TIMESTAMPTZ) AS updated_at
FROM v
"""

ACTIVITY_COUNTS_BY_USER_SQL = """
WITH e AS (
  SELECT DISTINCT ON (sequence) sequence, fullDocument FROM change_feed
  WHERE ns.db = 'wellness' AND ns.coll = 'activity' AND fullDocument IS NOT NULL
), a AS (
  SELECT e.sequence, p.pos, json_extract(e.fullDocument, '$.data[' || p.pos || ']') AS act
  FROM e, LATERAL (SELECT unnest(range(0, CAST(coalesce(json_array_length(e.fullDocument, '$.data'), 0) AS BIGINT))) AS pos) p
), l AS (
  SELECT *, row_number() OVER (PARTITION BY json_extract_string(act, '$.id') ORDER BY sequence DESC, pos DESC) AS k
  FROM a WHERE json_extract_string(act, '$.id') IS NOT NULL
), s AS (
  SELECT json_extract_string(act, '$.user.user_id') AS user_id,
         coalesce(list_sum(list_transform(
           list_filter(CAST(json_extract(act, '$.metrics') AS JSON[]), lambda m: json_extract_string(m, '$.type') = 'steps'),
           lambda m: CAST(json_extract(m, '$.value') AS DOUBLE))), 0.0) AS steps
  FROM l WHERE k = 1
)
SELECT user_id, count(*) AS activities, sum(steps) AS steps FROM s GROUP BY user_id
"""

CLAIM_CDC_ASSEMBLY_SQL = """
WITH e AS (
  SELECT DISTINCT ON (sequence) sequence, operationType AS op, ns.coll AS coll, documentKey._id AS doc_id, fullDocument
  FROM change_feed
  WHERE ns.db = 'pgcdc' AND (operationType = 'delete' OR fullDocument IS NOT NULL)
), h AS (
  SELECT coalesce(json_extract_string(fullDocument, '$.claim_id'), doc_id) AS claim_id, sequence, op, fullDocument,
         TRY_CAST(json_extract(fullDocument, '$.modified_at') AS BIGINT) AS m
  FROM e WHERE coll = 'claim'
), hw AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY m DESC NULLS LAST, sequence DESC) AS k FROM h)
  WHERE k = 1 AND NOT (coalesce(json_extract_string(fullDocument, '$.__deleted') = 'true', false) OR op = 'delete')
), l AS (
  SELECT coalesce(json_extract_string(fullDocument, '$.claim_claimline_id'), doc_id) AS line_id, sequence, op, fullDocument,
         TRY_CAST(json_extract(fullDocument, '$.modified_at') AS BIGINT) AS m
  FROM e WHERE coll = 'claim_claimline'
), lw AS (
  SELECT line_id, json_extract_string(fullDocument, '$.claim_id') AS claim_id,
         json_extract_string(fullDocument, '$.procedureCode') AS procedureCode,
         TRY_CAST(json_extract(fullDocument, '$.paidAmount') AS DOUBLE) AS paidAmount
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY m DESC NULLS LAST, sequence DESC) AS k FROM l)
  WHERE k = 1 AND NOT (coalesce(json_extract_string(fullDocument, '$.__deleted') = 'true', false) OR op = 'delete')
)
SELECT hw.claim_id, json_extract_string(hw.fullDocument, '$.patient_id') AS patient_id,
       json_extract_string(hw.fullDocument, '$.claimStatus') AS claimStatus,
       make_timestamp(TRY_CAST(json_extract(hw.fullDocument, '$.serviceFromDate') AS BIGINT) // 1000 * 1000) AS serviceFromDate,
       make_timestamp(hw.m // 1000 * 1000) AS modified_at,
       coalesce(list(struct_pack(claim_claimline_id := lw.line_id, procedureCode := lw.procedureCode, paidAmount := lw.paidAmount)
                     ORDER BY lw.line_id) FILTER (WHERE lw.line_id IS NOT NULL), []) AS lines
FROM hw LEFT JOIN lw ON lw.claim_id = hw.claim_id
GROUP BY hw.claim_id, hw.fullDocument, hw.m
"""

CLAIM_HISTORY_TRACKING_SQL = """
WITH v AS (
  SELECT DISTINCT ON (sequence) documentKey._id AS claim_id, sequence,
         json_extract_string(fullDocument, '$.claimStatus') AS s,
         json_extract_string(fullDocument, '$.claimStatusText') AS t,
         TRY_CAST(json_extract(fullDocument, '$.sequence_id') AS INTEGER) AS sid
  FROM change_feed WHERE ns.db = 'clinical' AND ns.coll = 'claim' AND fullDocument IS NOT NULL
), w AS (
  SELECT v.*, row_number() OVER (PARTITION BY claim_id ORDER BY sequence) AS rn,
         lag(s) OVER (PARTITION BY claim_id ORDER BY sequence) AS ps,
         lag(t) OVER (PARTITION BY claim_id ORDER BY sequence) AS pt
  FROM v
), b AS (
  SELECT w.*, CASE WHEN rn = 1 THEN c.claimStatus ELSE ps END AS old_s, CASE WHEN rn = 1 THEN NULL ELSE pt END AS old_t
  FROM w LEFT JOIN claims c ON c.claim_id = w.claim_id
)
SELECT claim_id, sequence, 'claimStatus' AS field, old_s AS old_value, s AS new_value,
       CAST(sid + 1 AS INTEGER) AS next_sequence_id
FROM b WHERE old_s IS DISTINCT FROM s
UNION ALL
SELECT claim_id, sequence, 'claimStatusText', old_t, t, CAST(sid + 1 AS INTEGER) FROM b WHERE old_t IS DISTINCT FROM t
"""

CHANGE_AUDIT_LOG_SQL = """
WITH ev AS (
  SELECT DISTINCT ON (sequence) sequence, operationType AS op, ns.db || '.' || ns.coll AS ns, ns.coll AS coll,
         documentKey._id AS doc_id, fullDocument
  FROM change_feed WHERE ns.db || '.' || ns.coll NOT IN ('test.mytest', 'test.mytest2')
), w AS (
  SELECT *,
         last_value(CASE WHEN op IN ('insert', 'update', 'replace') AND fullDocument IS NOT NULL THEN sequence END IGNORE NULLS)
           OVER (PARTITION BY ns, doc_id ORDER BY sequence ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS up_seq,
         last_value(CASE WHEN op IN ('insert', 'update', 'replace') AND fullDocument IS NOT NULL THEN fullDocument END IGNORE NULLS)
           OVER (PARTITION BY ns, doc_id ORDER BY sequence ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS up_doc,
         max(CASE WHEN op = 'delete' THEN sequence END)
           OVER (PARTITION BY ns, doc_id ORDER BY sequence ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS del_seq
  FROM ev
)
SELECT sequence, op, ns, coll,
       CASE WHEN op = 'delete'
            THEN coalesce(CASE WHEN up_seq IS NOT NULL AND (del_seq IS NULL OR up_seq > del_seq) THEN up_doc END,
                          '{"_id":"' || doc_id || '"}')
            ELSE coalesce(fullDocument, 'ERROR Missing document') END AS document
FROM w
"""

ACTIVITY_FAN_OUT_SQL = """
WITH e AS (
  SELECT DISTINCT ON (sequence) sequence, documentKey._id AS batch_id, fullDocument FROM change_feed
  WHERE ns.db = 'wellness' AND ns.coll = 'activity' AND fullDocument IS NOT NULL
), a AS (
  SELECT e.sequence, e.batch_id, p.pos, json_extract(e.fullDocument, '$.data[' || p.pos || ']') AS act
  FROM e, LATERAL (SELECT unnest(range(0, CAST(coalesce(json_array_length(e.fullDocument, '$.data'), 0) AS BIGINT))) AS pos) p
), l AS (
  SELECT *, row_number() OVER (PARTITION BY json_extract_string(act, '$.id') ORDER BY sequence DESC, pos DESC) AS k
  FROM a WHERE json_extract_string(act, '$.id') IS NOT NULL
)
SELECT json_extract_string(act, '$.id') AS activity_id, batch_id, json_extract_string(act, '$.user.user_id') AS user_id,
       TRY_CAST(json_extract_string(act, '$.start_time') AS TIMESTAMPTZ) AS start_time,
       CAST(json_extract(act, '$.metrics') AS STRUCT("type" VARCHAR, unit VARCHAR, "value" DOUBLE)[]) AS metrics
FROM l WHERE k = 1
"""

CLAIM_LINE_REPLACE_SQL = """
WITH e AS (
  SELECT DISTINCT ON (sequence) sequence, operationType AS op, documentKey._id AS doc_id, fullDocument FROM change_feed
  WHERE ns.db = 'pgcdc' AND ns.coll = 'claim_claimline' AND (operationType = 'delete' OR fullDocument IS NOT NULL)
), l AS (
  SELECT coalesce(json_extract_string(fullDocument, '$.claim_claimline_id'), doc_id) AS line_id, sequence, op, fullDocument,
         TRY_CAST(json_extract(fullDocument, '$.modified_at') AS BIGINT) AS m
  FROM e
), w AS (
  SELECT line_id, json_extract_string(fullDocument, '$.procedureCode') AS code,
         TRY_CAST(json_extract(fullDocument, '$.paidAmount') AS DOUBLE) AS paid
  FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY m DESC NULLS LAST, sequence DESC) AS k FROM l)
  WHERE k = 1 AND json_extract_string(fullDocument, '$.__deleted') = 'false'
), c AS (
  SELECT claim_id, unnest(claimLine) AS ln, unnest(range(1, len(claimLine) + 1)) AS position
  FROM claims WHERE len(claimLine) > 0
)
SELECT c.claim_id, CAST(c.position AS INTEGER) AS position,
       CASE WHEN w.line_id IS NOT NULL THEN w.code ELSE c.ln.procedureCode END AS procedureCode,
       CASE WHEN w.line_id IS NOT NULL THEN w.paid ELSE c.ln.payment.paidAmount END AS paidAmount,
       w.line_id IS NOT NULL AS replaced
FROM c LEFT JOIN w ON w.line_id = c.claim_id || '-' || CAST(c.position AS VARCHAR)
"""
