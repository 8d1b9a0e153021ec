"""Health-claim jobs: lookups, embeds, migrations, rollups, shredding and constraint checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.operators import reshape as R
from docflow.operators.aggregate import array_sum, rollup_totals
from docflow.operators.query import reshape_fields, sample_n
from docflow.operators.updates import assign_ids
from docflow.functions.scalar import date_diff
from docflow.plans.common import load, run_dir, ts
from docflow.sources import sinks
from docflow.sources.extjson import from_extended_json, to_extended_json


def active_member_claims(spark: SparkSession, folder: str) -> DataFrame:
    """Claims whose patient is an active customer in the claims system (semi-join: no repeats)."""
    people = load(spark, folder, "source_people")
    active = people.filter((F.col("system") == "claim_customers") & (F.col("is_active") == "Y"))
    claims = load(spark, folder, "claims").select("claim_id", "patient_id", "claimStatus")
    return R.restrict_to(claims, active, "patient_id", "member_id")


def claim_age_by_place(spark: SparkSession, folder: str, as_of: str = "2024-07-01T00:00:00Z",
                       claim_type: str = "Dental") -> DataFrame:
    """Average member age in years and claim age in days per place of service."""
    now = ts(as_of)
    claims = load(spark, folder, "claims").filter(F.col("claimType") == claim_type)
    members = load(spark, folder, "members").select("member_id", "dateOfBirth")
    j = claims.join(members, claims["patient_id"] == members["member_id"], "inner")
    return (j.groupBy("placeOfService")
            .agg(F.count(F.lit(1)).alias("claims"),
                 F.avg(date_diff(F.col("dateOfBirth"), now, "year")).alias("avg_age"),
                 F.avg(date_diff(F.col("serviceFromDate"), now, "day")).alias("avg_claim_age")))


def claim_line_payment_flat(spark: SparkSession, folder: str) -> DataFrame:
    """Flat join of each claim to its lines and payments; sibling arrays multiply rows."""
    c = load(spark, folder, "claims").select("claim_id", "claimLine", "payment")
    flat = R.flatten_children(c, "claim_id", ["claimLine", "payment"])
    return flat.select("claim_id", F.col("claimLine_pos").alias("line_pos"), F.col("payment_pos").alias("payment_pos"),
                       F.col("claimLine_elem.procedureCode").alias("procedureCode"),
                       F.col("claimLine_elem.payment.paidAmount").alias("line_paid"),
                       F.col("payment_elem.paidAmount").alias("paidAmount"),
                       F.col("payment_elem.paidDate").alias("paidDate"))


def claim_totals(claims: DataFrame) -> DataFrame:
    """Each claim's total of patient-paid amounts."""
    return claims.withColumn("claim_total", array_sum("payment", "patientPaidAmount"))


def claim_member_totals(spark: SparkSession, folder: str, out_dir: str | None = None,
                        write: bool = True) -> DataFrame:
    """Roll payments up to claim totals, then each member's total over all of their claims."""
    claims = claim_totals(load(spark, folder, "claims"))
    members = load(spark, folder, "members")
    totals = rollup_totals(members, claims.select("patient_id", "claim_total"), "member_id", "patient_id",
                           "claim_total", "claims", "total_payments")
    if write:
        base = run_dir(spark, "claim_member_totals", out_dir)
        sinks.write_snapshot(claims, f"{base}/claims")
        snap = sinks.write_snapshot(totals, f"{base}/members")
        totals = spark.read.parquet(snap)
    return totals.select("member_id", "claims", "total_payments")


def main_address(address_col: str = "Address"):
    return R.first_match(address_col, lambda a: a["name"] == "main")


def claim_patient_copy_down(spark: SparkSession, folder: str, version: str = "2.0", out_dir: str | None = None,
                            write: bool = True) -> DataFrame:
    """Copy each claim's member name, birth date and main address into the claim; stamp a version."""
    claims = load(spark, folder, "claims")
    members = load(spark, folder, "members")
    addr = main_address()
    fields = [F.col("firstName"), F.col("lastName"), F.col("dateOfBirth"), addr["city"].alias("city"),
              addr["state"].alias("state"), addr["postalCode"].alias("postalCode")]
    out = R.copy_down(claims, members, "patient_id", "member_id", "patient", fields, version=version)
    if write:
        snap = sinks.write_snapshot(out, f"{run_dir(spark, 'claim_copy_down', out_dir)}/claims_v{version}")
        out = spark.read.parquet(snap)
    return out.select("claim_id", "patient_id", "patient", "version")


def poll_changes(tables: dict[str, tuple[DataFrame, str, str]], marks: dict[str, object]) -> DataFrame:
    """Rows changed since each table's own mark, tagged ``<table>_change``; no cap on rows.

    ``tables`` maps a source name to (table, key column, modified column).
    """
    parts = []
    for name, (df, key, modified) in tables.items():
        parts.append(df.filter(F.col(modified) > F.lit(marks[name]))
                     .select(F.lit(name).alias("source"), F.col(key).cast("string").alias("key"),
                             F.col(modified).alias("modified_at"), F.lit(f"{name}_change").alias("tag")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def claim_poll_changes(spark: SparkSession, folder: str, claims_mark: str = "2024-03-01T00:00:00Z",
                       members_mark: str = "2024-01-01T00:00:00Z", out_dir: str | None = None,
                       write: bool = True) -> DataFrame:
    """Claims and members changed since their stored marks; writes counts and advanced marks.

    The arguments are the marks of the first run. A later run with the same ``out_dir`` goes on from the marks
    that the last one stored, so it returns only what changed since. Marks are stored after the changes: a run
    that breaks off in between is repeated, and loses none.
    """
    tables = {"claims": (load(spark, folder, "claims"), "claim_id", "modified_at"),
              "members": (load(spark, folder, "members"), "member_id", "modified_at")}
    base = run_dir(spark, "claim_poll", out_dir)
    marks = {"claims": claims_mark, "members": members_mark}
    stored = sinks.read_table(spark, f"{base}/marks") if write else None
    if stored is not None:
        marks |= {r["source"]: r["mark"] for r in stored.select("source", F.col("mark").cast("string")).collect()}  # one row a table
    changed = poll_changes(tables, {name: ts(mark) for name, mark in marks.items()})
    if write:
        changed = spark.read.parquet(sinks.write_snapshot(changed, f"{base}/changes"))
        old = spark.createDataFrame(list(marks.items()), "source string, mark string").select("source", F.col("mark").cast("timestamp").alias("old_mark"))
        seen = changed.groupBy("source").agg(F.count(F.lit(1)).alias("changed"), F.max("modified_at").alias("seen"))
        report = old.join(seen, "source", "left").select("source", F.coalesce("changed", F.lit(0)).alias("changed"),
                                                         F.greatest("old_mark", "seen").alias("mark"))
        sinks.write_snapshot(report, f"{base}/marks")
    return changed


def claim_provider_embed(spark: SparkSession, folder: str) -> DataFrame:
    """Each claim with a summary of its attending provider (null when unmatched)."""
    claims = load(spark, folder, "claims").select("claim_id", "attendingProvider_id")
    providers = load(spark, folder, "providers")
    return R.embed_one(claims, providers, "attendingProvider_id", "provider_id",
                       ["firstName", "lastName", "npi", "specialties.0.Type"], "provider")


ROLES = ("attending", "ordering", "referring", "operating")


def claim_provider_roles(spark: SparkSession, folder: str) -> DataFrame:
    """One row per claim line with provider name and NPI under four roles."""
    claims = load(spark, folder, "claims").select("claim_id", "claimLine")
    lines = claims.select("claim_id", F.posexplode("claimLine").alias("pos", "l")).select(
        "claim_id", (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col(f"l.{r}Provider_id").alias(f"{r}_id") for r in ROLES])
    providers = load(spark, folder, "providers")
    name = F.concat(F.col("firstName"), F.lit(" "), F.col("lastName"))
    out = R.join_roles(lines, providers, "provider_id", {r: f"{r}_id" for r in ROLES},
                       {"name": name, "npi": F.col("npi")}, fact_key=["claim_id", "position"])
    return out.select("claim_id", "position", *[c for r in ROLES for c in (f"{r}_name", f"{r}_npi")])


def claim_sample(spark: SparkSession, folder: str, n: int = 100, seed: int = 7) -> DataFrame:
    """Exactly ``min(n, claims)`` claims chosen by a seeded hash; same result on every run."""
    claims = load(spark, folder, "claims").select("claim_id", "patient_id", "claimStatus", "serviceFromDate")
    return sample_n(claims, n, "claim_id", seed)


def claim_sequence_ids(spark: SparkSession, folder: str, prefix: str = "CLM-", base: int = 1_000_000) -> DataFrame:
    """Dense prefixed sequence ids in service-date order (nulls last), then claim id."""
    claims = load(spark, folder, "claims").select("claim_id", "serviceFromDate")
    out = assign_ids(claims, prefix, base, [F.col("serviceFromDate").asc_nulls_last(), F.col("claim_id").asc()])
    return out.select("claim_id", "seq", "seq_id")


def claim_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Claims and paid amounts per (type, status)."""
    c = load(spark, folder, "claims").select("claimType", "claimStatus",
                                             array_sum("payment", "paidAmount").alias("paid"))
    return (c.groupBy("claimType", "claimStatus")
            .agg(F.count(F.lit(1)).alias("claims"), F.sum("paid").alias("total_paid"))
            .withColumn("avg_paid", F.col("total_paid") / F.col("claims"))
            .orderBy(F.col("claims").desc(), F.col("claimType").asc_nulls_first(), F.col("claimStatus").asc_nulls_first()))


def claims_constraint_report(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate keys and orphan references across claims, members and providers."""
    claims = load(spark, folder, "claims")
    members = load(spark, folder, "members")
    providers = load(spark, folder, "providers")
    line_refs = claims.select(F.explode("claimLine.orderingProvider_id").alias("ref"))
    return R.check_constraints([
        R.check_unique(claims, F.col("claim_id"), "claim_id unique"),
        R.check_unique(members, F.col("member_id"), "member_id unique"),
        R.check_reference(claims, F.col("patient_id"), members, "member_id", "claim.patient_id -> member"),
        R.check_reference(claims, F.col("attendingProvider_id"), providers, "provider_id",
                          "claim.attendingProvider_id -> provider"),
        R.check_reference(line_refs, F.col("ref"), providers, "provider_id", "claimline.orderingProvider_id -> provider"),
        R.check_reference(members, F.col("primaryProvider_id"), providers, "provider_id",
                          "member.primaryProvider_id -> provider"),
    ])


def claims_extended_json(spark: SparkSession, folder: str) -> DataFrame:
    """Claims as JSON documents with ``$date`` wrappers."""
    claims = load(spark, folder, "claims")
    return claims.select("claim_id", to_extended_json(claims, "doc"))


def read_extended_claims(docs: DataFrame, schema) -> DataFrame:
    """Read exported claim documents back with the claims schema."""
    return docs.select(from_extended_json(F.col("doc"), schema).alias("d")).select("d.*")


def shred_claims(claims: DataFrame) -> dict[str, DataFrame]:
    """The claim table family: claim, claim_claimline, claim_claimline_diagnosiscodes, claim_payment,
    claim_diagnosiscode and claim_notes."""
    return R.shred(claims, "claim", "claim_id")


def claims_shred_tables(spark: SparkSession, folder: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Shred claims into the relational family (all six tables written); return the claim line table."""
    tables = shred_claims(load(spark, folder, "claims"))
    line = tables["claim_claimline"]
    if write:
        base = run_dir(spark, "claims_shred", out_dir)
        for name, df in tables.items():
            snap = sinks.write_snapshot(df, f"{base}/{name}")
            if name == "claim_claimline":
                line = spark.read.parquet(snap)
    return line.select("claim_claimline_id", "claim_id", "position", "lineNumber", "procedureCode",
                       "attendingProvider_id", "orderingProvider_id", "referringProvider_id",
                       "operatingProvider_id", "paidAmount")


CLAIM_TABLE_ORDER = ("claim", "claim_claimline", "claim_claimline_diagnosiscodes", "claim_payment",
                     "claim_diagnosiscode", "claim_notes")
CLAIM_KEYS = {"claim": ["claim_id"], "claim_claimline": ["claim_claimline_id"],
              "claim_claimline_diagnosiscodes": ["claim_claimline_diagnosiscodes_id"],
              "claim_payment": ["claim_payment_id"], "claim_diagnosiscode": ["claim_diagnosiscode_id"],
              "claim_notes": ["claim_notes_id"]}
CLAIM_PARENTS = {"claim_claimline": ("claim", ["claim_id"]),
                 "claim_claimline_diagnosiscodes": ("claim_claimline", ["claim_claimline_id"]),
                 "claim_payment": ("claim", ["claim_id"]), "claim_diagnosiscode": ("claim", ["claim_id"]),
                 "claim_notes": ("claim", ["claim_id"])}


def claims_sql_load(spark: SparkSession, folder: str, url: str | None = None) -> DataFrame:
    """Rows per table of the claim family; with a JDBC ``url`` the family is created and loaded
    there, parents first, with primary and foreign keys declared."""
    tables = shred_claims(load(spark, folder, "claims"))
    if url:
        sinks.write_tables(tables, url, CLAIM_TABLE_ORDER, CLAIM_KEYS, CLAIM_PARENTS)
    counts = [tables[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n in CLAIM_TABLE_ORDER]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def diagnosis_code_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct diagnosis codes at claim and line level, with claim counts and where they occur."""
    c = load(spark, folder, "claims")
    claim_level = c.select("claim_id", F.explode("diagnosisCode.code").alias("code"), F.lit(True).alias("at_claim"))
    line_level = c.select("claim_id", F.explode(F.flatten(F.transform("claimLine", lambda l: F.coalesce(
        l["diagnosiscodes"]["diagnosisCode"], F.array().cast("array<string>"))))).alias("code"),
        F.lit(False).alias("at_claim"))
    both = claim_level.unionByName(line_level).filter(F.col("code").isNotNull())
    return (both.groupBy("code").agg(F.count_distinct("claim_id").alias("claims"),
                                     F.bool_or("at_claim").alias("at_claim"),
                                     F.bool_or(~F.col("at_claim")).alias("at_line")))


CLAIM_ORDER = (("serviceFromDate", False), ("claim_id", True))


def member_claims_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each member with their claims as a sorted array of summaries (``[]`` when none)."""
    members = load(spark, folder, "members").select("member_id")
    claims = load(spark, folder, "claims")
    out = R.lookup(members, claims, "member_id", "patient_id", "claims",
                   fields=["claim_id", "claimStatus", "serviceFromDate"], order=CLAIM_ORDER)
    return out.select("member_id", F.size("claims").cast("int").alias("claim_count"), "claims")


def member_recent_paid_claims(spark: SparkSession, folder: str, statuses=("Paid", "Approved"), n: int = 3) -> DataFrame:
    """Per member, the newest paid or approved claims (with line totals) and the count of all such claims."""
    members = load(spark, folder, "members").select("member_id")
    claims = (load(spark, folder, "claims")
              .withColumn("total_paid", array_sum("claimLine", lambda l: l["payment"]["paidAmount"])))
    out = R.lookup(members, claims, "member_id", "patient_id", "recent",
                   fields=["claim_id", "claimStatus", "serviceFromDate", "total_paid"],
                   order=(("serviceFromDate", False), ("claim_id", False)), limit=n,
                   where=F.col("claimStatus").isin(list(statuses)), count_as="paid_claims")
    return out.select("member_id", "paid_claims", "recent")


def member_preferred_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's main address and work e-mail (first qualifying element)."""
    m = load(spark, folder, "members")
    addr = main_address()
    email = R.first_match("Communication", lambda c: c["emailtype"] == "work")
    return m.select("member_id", addr["city"].alias("main_city"), addr["state"].alias("main_state"),
                    addr["postalCode"].alias("main_postalCode"), email["emailAddress"].alias("work_email"))


def provider_claims_embed(spark: SparkSession, folder: str) -> DataFrame:
    """Each provider with summaries of every claim they attend (``[]`` when none)."""
    providers = load(spark, folder, "providers").select("provider_id")
    claims = load(spark, folder, "claims")
    out = R.embed_many(providers, claims, "provider_id", "attendingProvider_id",
                       ["claim_id", "patient_id", "claimStatus", "serviceFromDate"], "claims", order=CLAIM_ORDER)
    return out.select("provider_id", F.size("claims").cast("int").alias("claim_count"), "claims")


SLIM_CLAIM = {
    "claim_id": "claim_id",
    "status": "claimStatus",
    "payments": ("payment", {"paid": "paidAmount", "paid_at": "paidDate"}),
    "lines": ("claimLine", {"line": "lineNumber", "procedure": "procedureCode", "paid": "payment.paidAmount",
                            "diagnoses": ("diagnosiscodes", {"code": "diagnosisCode"})}),
}


def claim_slim_documents(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish claims with few, renamed fields at every depth, for readers who need no patient data."""
    claims = load(spark, folder, "claims")
    slim = claims.select(*reshape_fields(claims, SLIM_CLAIM))
    return spark.read.parquet(sinks.write_snapshot(slim, f"{run_dir(spark, 'claim_slim', out_dir)}/claims"))


CLAIM_SLIM_DOCUMENTS_SQL = """
SELECT claim_id, claimStatus AS status,
       list_transform(payment, lambda p: CASE WHEN p IS NOT NULL THEN
           struct_pack(paid := p.paidAmount, paid_at := p.paidDate) END) AS payments,
       list_transform(claimLine, lambda l: CASE WHEN l IS NOT NULL THEN
           struct_pack(line := l.lineNumber, procedure := l.procedureCode, paid := l.payment.paidAmount,
                       diagnoses := list_transform(l.diagnosiscodes, lambda d: CASE WHEN d IS NOT NULL THEN
                           struct_pack(code := d.diagnosisCode) END)) END) AS lines
FROM claims
"""

ACTIVE_MEMBER_CLAIMS_SQL = """
SELECT claim_id, patient_id, claimStatus FROM claims
WHERE patient_id IN (SELECT member_id FROM source_people WHERE system = 'claim_customers' AND is_active = 'Y')
"""

CLAIM_AGE_BY_PLACE_SQL = """
SELECT placeOfService, count(*) AS claims,
       avg(2024 - year(dateOfBirth)) AS avg_age,
       avg(date_diff('day', CAST(serviceFromDate AS DATE), DATE '2024-07-01')) AS avg_claim_age
FROM claims c JOIN members m ON c.patient_id = m.member_id
WHERE claimType = 'Dental' GROUP BY placeOfService
"""

CLAIM_STATUS_SUMMARY_SQL = """
WITH p AS (
  SELECT claimType, claimStatus,
         coalesce((SELECT sum(x.paidAmount) FROM (SELECT unnest(payment) AS x)), 0.0) AS paid
  FROM claims
)
SELECT claimType, claimStatus, count(*) AS claims, sum(paid) AS total_paid, sum(paid) / count(*) AS avg_paid
FROM p GROUP BY claimType, claimStatus
"""

CLAIM_MEMBER_TOTALS_SQL = """
WITH ct AS (
  SELECT patient_id, coalesce((SELECT sum(x.patientPaidAmount) FROM (SELECT unnest(payment) AS x)), 0.0) AS t
  FROM claims
)
SELECT m.member_id, count(ct.patient_id) AS claims, coalesce(sum(ct.t), 0.0) AS total_payments
FROM members m LEFT JOIN ct ON ct.patient_id = m.member_id GROUP BY m.member_id
"""

CLAIM_SEQUENCE_IDS_SQL = """
SELECT claim_id, 1000000 + row_number() OVER (ORDER BY serviceFromDate ASC NULLS LAST, claim_id) - 1 AS seq,
       'CLM-' || CAST(1000000 + row_number() OVER (ORDER BY serviceFromDate ASC NULLS LAST, claim_id) - 1 AS VARCHAR) AS seq_id
FROM claims
"""

MEMBER_PREFERRED_CONTACT_SQL = """
SELECT member_id,
       list_filter(Address, lambda a: a.name = 'main')[1].city AS main_city,
       list_filter(Address, lambda a: a.name = 'main')[1].state AS main_state,
       list_filter(Address, lambda a: a.name = 'main')[1].postalCode AS main_postalCode,
       list_filter(Communication, lambda c: c.emailtype = 'work')[1].emailAddress AS work_email
FROM members
"""

DIAGNOSIS_CODE_VALUES_SQL = """
WITH codes AS (
  SELECT claim_id, unnest(diagnosisCode).code AS code, true AS at_claim FROM claims
  UNION ALL
  SELECT claim_id, unnest(l.diagnosiscodes).diagnosisCode AS code, false AS at_claim
  FROM (SELECT claim_id, unnest(claimLine) AS l FROM claims)
)
SELECT code, count(DISTINCT claim_id) AS claims, bool_or(at_claim) AS at_claim, bool_or(NOT at_claim) AS at_line
FROM codes WHERE code IS NOT NULL GROUP BY code
"""

CLAIM_PROVIDER_EMBED_SQL = """
SELECT c.claim_id, c.attendingProvider_id,
       CASE WHEN p.provider_id IS NULL THEN NULL ELSE
         struct_pack(firstName := p.firstName, lastName := p.lastName, npi := p.npi,
                     specialtiesType := p.specialties[1].Type) END AS provider
FROM claims c LEFT JOIN providers p ON c.attendingProvider_id = p.provider_id
"""

CLAIM_LINE_PAYMENT_FLAT_SQL = """
WITH l AS (
  SELECT claim_id, payment,
         CASE WHEN len(coalesce(claimLine, [])) = 0 THEN [NULL] ELSE claimLine END AS lines,
         CASE WHEN len(coalesce(claimLine, [])) = 0 THEN [NULL] ELSE range(1, len(claimLine) + 1) END AS lpos
  FROM claims
), le AS (
  SELECT claim_id, payment, unnest(lines) AS line, unnest(lpos) AS line_pos FROM l
), p AS (
  SELECT claim_id, line, line_pos,
         CASE WHEN len(coalesce(payment, [])) = 0 THEN [NULL] ELSE payment END AS pays,
         CASE WHEN len(coalesce(payment, [])) = 0 THEN [NULL] ELSE range(1, len(payment) + 1) END AS ppos
  FROM le
), pe AS (
  SELECT claim_id, line, line_pos, unnest(pays) AS pay, unnest(ppos) AS payment_pos FROM p
)
SELECT claim_id, CAST(line_pos AS INTEGER) AS line_pos, CAST(payment_pos AS INTEGER) AS payment_pos,
       line.procedureCode AS procedureCode, line.payment.paidAmount AS line_paid,
       pay.paidAmount AS paidAmount, pay.paidDate AS paidDate
FROM pe
"""

CLAIM_PROVIDER_ROLES_SQL = """
WITH l AS (
  SELECT claim_id, unnest(claimLine) AS l, unnest(range(1, len(claimLine) + 1)) AS position
  FROM claims WHERE len(claimLine) > 0
)
SELECT l.claim_id, CAST(l.position AS INTEGER) AS position,
       a.firstName || ' ' || a.lastName AS attending_name, a.npi AS attending_npi,
       o.firstName || ' ' || o.lastName AS ordering_name, o.npi AS ordering_npi,
       r.firstName || ' ' || r.lastName AS referring_name, r.npi AS referring_npi,
       p.firstName || ' ' || p.lastName AS operating_name, p.npi AS operating_npi
FROM l
LEFT JOIN providers a ON l.l.attendingProvider_id = a.provider_id
LEFT JOIN providers o ON l.l.orderingProvider_id = o.provider_id
LEFT JOIN providers r ON l.l.referringProvider_id = r.provider_id
LEFT JOIN providers p ON l.l.operatingProvider_id = p.provider_id
"""

CLAIMS_CONSTRAINT_REPORT_SQL = """
SELECT 'claim_id unique' AS "check", claim_id AS key_value, count(*) AS rows FROM claims GROUP BY claim_id HAVING count(*) > 1
UNION ALL
SELECT 'member_id unique', member_id, count(*) FROM members GROUP BY member_id HAVING count(*) > 1
UNION ALL
SELECT 'claim.patient_id -> member', patient_id, count(*) FROM claims
WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL) GROUP BY patient_id
UNION ALL
SELECT 'claim.attendingProvider_id -> provider', attendingProvider_id, count(*) FROM claims
WHERE attendingProvider_id IS NOT NULL AND attendingProvider_id NOT IN (SELECT provider_id FROM providers) GROUP BY 2
UNION ALL
SELECT 'claimline.orderingProvider_id -> provider', ref, count(*) FROM
  (SELECT unnest(claimLine).orderingProvider_id AS ref FROM claims)
WHERE ref IS NOT NULL AND ref NOT IN (SELECT provider_id FROM providers) GROUP BY 2
UNION ALL
SELECT 'member.primaryProvider_id -> provider', primaryProvider_id, count(*) FROM members
WHERE primaryProvider_id IS NOT NULL AND primaryProvider_id NOT IN (SELECT provider_id FROM providers) GROUP BY 2
"""

MEMBER_CLAIMS_LOOKUP_SQL = """
SELECT m.member_id, CAST(count(c.claim_id) AS INTEGER) AS claim_count,
       coalesce(list(struct_pack(claim_id := c.claim_id, claimStatus := c.claimStatus, serviceFromDate := c.serviceFromDate)
                     ORDER BY c.serviceFromDate DESC NULLS LAST, c.claim_id) FILTER (WHERE c.claim_id IS NOT NULL), []) AS claims
FROM members m LEFT JOIN claims c ON c.patient_id = m.member_id GROUP BY m.member_id
"""

PROVIDER_CLAIMS_EMBED_SQL = """
SELECT p.provider_id, CAST(count(c.claim_id) AS INTEGER) AS claim_count,
       coalesce(list(struct_pack(claim_id := c.claim_id, patient_id := c.patient_id, claimStatus := c.claimStatus,
                                 serviceFromDate := c.serviceFromDate)
                     ORDER BY c.serviceFromDate DESC NULLS LAST, c.claim_id) FILTER (WHERE c.claim_id IS NOT NULL), []) AS claims
FROM providers p LEFT JOIN claims c ON c.attendingProvider_id = p.provider_id GROUP BY p.provider_id
"""

CLAIM_PATIENT_COPY_DOWN_SQL = """
SELECT c.claim_id, c.patient_id,
       struct_pack(firstName := m.firstName, lastName := m.lastName, dateOfBirth := m.dateOfBirth,
                   city := list_filter(m.Address, lambda a: a.name = 'main')[1].city,
                   state := list_filter(m.Address, lambda a: a.name = 'main')[1].state,
                   postalCode := list_filter(m.Address, lambda a: a.name = 'main')[1].postalCode) AS patient,
       '2.0' AS version
FROM claims c JOIN members m ON c.patient_id = m.member_id
"""

CLAIM_POLL_CHANGES_SQL = """
SELECT 'claims' AS source, claim_id AS key, modified_at, 'claims_change' AS tag FROM claims
WHERE modified_at > TIMESTAMPTZ '2024-03-01 00:00:00+00'
UNION ALL
SELECT 'members', member_id, modified_at, 'members_change' FROM members
WHERE modified_at > TIMESTAMPTZ '2024-01-01 00:00:00+00'
"""

MEMBER_RECENT_PAID_CLAIMS_SQL = """
WITH c AS (
  SELECT claim_id, patient_id, claimStatus, serviceFromDate,
         coalesce(list_sum(list_transform(claimLine, lambda l: coalesce(l.payment.paidAmount, 0.0))), 0.0) AS total_paid
  FROM claims WHERE claimStatus IN ('Paid', 'Approved')
)
SELECT m.member_id, count(c.claim_id) AS paid_claims,
       coalesce(list(struct_pack(claim_id := c.claim_id, claimStatus := c.claimStatus,
                                 serviceFromDate := c.serviceFromDate, total_paid := c.total_paid)
                     ORDER BY c.serviceFromDate DESC NULLS LAST, c.claim_id DESC)
                FILTER (WHERE c.claim_id IS NOT NULL), [])[1:3] AS recent
FROM members m LEFT JOIN c ON c.patient_id = m.member_id GROUP BY m.member_id
"""
