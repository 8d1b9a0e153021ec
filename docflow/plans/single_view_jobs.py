"""Single customer view jobs: matching, building, recent claims and promotion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.operators import reshape as R
from docflow.operators import single_view as V
from docflow.operators.telemetry import latest_by
from docflow.plans.common import load, run_dir
from docflow.sources import sinks

FOUNDER = "provider_info"
OTHERS = ("claim_customers", "rx_customers")
RECENT_ORDER = (("serviceFromDate", False), ("claim_id", True))


def people(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "source_people")


def single_view_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each claims- or pharmacy-system person matched to a provider-system party by first and last name."""
    m = V.match_sources(people(spark, folder), FOUNDER, OTHERS)
    return m.select("id", "system", "party_id", "matched", "attached")


def build_view(spark: SparkSession, folder: str, n: int = 10) -> tuple[DataFrame, DataFrame]:
    """Parties with sources, history and the n newest claims; plus every matching claim with its source id."""
    p = people(spark, folder)
    parties = V.build_parties(p, FOUNDER, OTHERS, p.columns)
    parties = parties.withColumn("member_id", F.col("sources.claim_customers.member_id"))
    claims = load(spark, folder, "claims").select("claim_id", "patient_id", "serviceFromDate", "claimStatus")
    parties = R.lookup(parties, claims, "member_id", "patient_id", "__recent", fields=["claim_id"],
                       order=RECENT_ORDER, limit=n)
    recent = F.transform("__recent", lambda c: c["claim_id"])
    has = F.size("__recent") > 0
    attached = F.size(F.filter("systems", lambda s: s != F.col("change_history")[0]["system"]))
    out = (parties.withColumn("recent_claims", recent)
           .withColumn("version", F.when(has, F.lit("1.1")).otherwise(F.lit("1.0")))
           .withColumn("changes", (F.lit(1) + attached + F.when(has, 1).otherwise(0)).cast("int"))
           .withColumn("change_history", F.when(has, F.array_append("change_history", V.history_entry(
               "embed_claims", "claim_customers", "1.1"))).otherwise(F.col("change_history")))
           .drop("__recent"))
    full = (claims.join(parties.select("party_id", "member_id").filter(F.col("member_id").isNotNull()),
                        claims["patient_id"] == F.col("member_id"))
            .select("party_id", F.col("member_id").alias("source_id"), "claim_id", "serviceFromDate", "claimStatus"))
    return out, full


def single_view_build(spark: SparkSession, folder: str, out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Build and write the party table (with every person's full claim set in its own table)."""
    parties, full = build_view(spark, folder)
    if write:
        base = run_dir(spark, "single_view", out_dir)
        parties = spark.read.parquet(sinks.write_snapshot(parties, f"{base}/parties"))
        sinks.write_snapshot(full, f"{base}/party_claims")
    return parties.select("party_id", "first_name", "last_name", "systems", "member_id", "recent_claims", "version",
                          "changes")


def single_view_recent_claims(spark: SparkSession, folder: str, n: int = 10, out_dir: str | None = None,
                              write: bool = True) -> DataFrame:
    """Each claims-system customer's n newest claims and total; all matching claims written separately."""
    ids = people(spark, folder).filter(F.col("system") == "claim_customers").select("member_id").distinct()
    claims = load(spark, folder, "claims").select("claim_id", "patient_id", "serviceFromDate", "claimStatus")
    out = R.embed_recent(ids, claims, "member_id", "patient_id", ["claim_id", "serviceFromDate", "claimStatus"],
                         RECENT_ORDER, n, "recent", count_as="total_claims")
    if write:
        full = claims.join(ids, claims["patient_id"] == ids["member_id"], "left_semi").withColumnRenamed(
            "patient_id", "source_id")
        sinks.write_snapshot(full, f"{run_dir(spark, 'recent_claims', out_dir)}/claims")
    return out.select("member_id", "total_claims", "recent")


def single_view_promote(spark: SparkSession, folder: str, source: str = "claim_customers",
                        fields=("member_id", "is_active"), out_dir: str | None = None, write: bool = True) -> DataFrame:
    """Promote fields of the attached claims-system row to the party root and bump the minor version."""
    parties, _ = build_view(spark, folder)
    out = V.promote_fields(parties, source, list(fields))
    if write:
        out = spark.read.parquet(sinks.write_snapshot(out, f"{run_dir(spark, 'single_view_promote', out_dir)}/parties"))
    return out.select("party_id", "member_id", "is_active", "version", "changes")


SOURCE_FIELDS = {"claim_customers": {"is_active": "is_active"}, "rx_customers": {"title": "title", "suffix": "suffix"}}


def single_view_source_propagation(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Bring later versions of attached source rows into the parties: store them, copy mapped fields up, log each change.

    Of several versions of a row the newest counts, and only if newer than the one stored.
    """
    parties, _ = build_view(spark, folder)
    newest = latest_by(load(spark, folder, "source_people_updates"), ["id"], ["updated_at"])
    for system, fields in SOURCE_FIELDS.items():
        parties = V.propagate_sources(parties, newest.filter(F.col("system") == system), system, fields,
                                      newer="updated_at")
    stored = spark.read.parquet(sinks.write_snapshot(parties, f"{run_dir(spark, 'source_propagation', out_dir)}/parties"))
    return stored.select("party_id", "is_active", "title", "suffix", "version", "changes", "change_history")


SINGLE_VIEW_MATCH_SQL = """
WITH f AS (SELECT first_name, last_name, min(id) AS cand FROM source_people WHERE system = 'provider_info' GROUP BY 1, 2),
r AS (
  SELECT o.id, o.system, coalesce(f.cand, o.id) AS party_id, f.cand IS NOT NULL AS matched
  FROM source_people o LEFT JOIN f ON o.first_name = f.first_name AND o.last_name = f.last_name
  WHERE o.system IN ('claim_customers', 'rx_customers')
)
SELECT id, system, party_id, matched, id = min(id) OVER (PARTITION BY party_id, system) AS attached FROM r
"""

SINGLE_VIEW_RECENT_CLAIMS_SQL = """
WITH m AS (SELECT DISTINCT member_id FROM source_people WHERE system = 'claim_customers')
SELECT m.member_id, count(c.claim_id) AS total_claims,
       coalesce(list(struct_pack(claim_id := c.claim_id, serviceFromDate := c.serviceFromDate, claimStatus := c.claimStatus)
                     ORDER BY c.serviceFromDate DESC NULLS LAST, c.claim_id) FILTER (WHERE c.claim_id IS NOT NULL), [])[1:10]
         AS recent
FROM m LEFT JOIN claims c ON c.patient_id = m.member_id GROUP BY m.member_id
"""
