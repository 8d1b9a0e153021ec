"""Value samples, matching with common names, and polling from stored marks."""

import json

from pyspark.sql import functions as F

from docflow.operators.aggregate import sample_values
from docflow.plans.cards_jobs import match_people
from docflow.plans.claims_jobs import claim_poll_changes
from docflow.plans.telemetry_jobs import measure_value_samples
from tests.brute import rows


def test_samples_do_not_depend_on_partitions(spark):
    values = [(None if i % 3 == 0 else i % 3, None if i % 11 == 0 else i % (4 if i % 3 == 1 else 50)) for i in range(3000)]
    df = spark.createDataFrame(values, "k int, v int")
    got = [sorted(map(str, sample_values(df.repartition(n), ["k"], "v", 6).collect())) for n in (1, 7)]
    assert got[0] == got[1]
    for r in sample_values(df, ["k"], "v", 6).collect():
        all_values = {v for k, v in values if k == r.k and v is not None}
        assert r.distinct_samples == len(all_values)
        assert set(r.samples) <= all_values and len(r.samples) == min(6, len(all_values)) == len(set(r.samples))
    assert sample_values(df.where("false"), ["k"], "v", 6).count() == 0


def test_measures_have_samples_of_their_own_values(spark, odd):
    seen = {}
    for r in rows(odd, "telemetry"):
        try:
            measures = json.loads(r["measures"])
        except (TypeError, ValueError):
            continue
        for key, value in (measures.items() if isinstance(measures, dict) else ()):
            if value is not None:
                seen.setdefault(key, []).append(value)
    got = {r.measure: r for r in measure_value_samples(spark, odd).collect()}
    assert got.keys() == seen.keys()
    assert all(json.loads(v) in seen[k] for k, r in got.items() for v in r.samples)


def test_people_who_share_names_and_postcode_with_everyone(spark):
    """Made-up people: all 30,000 share a name and postcode with all 3,000 probes, which would be 90 million pairs."""
    fields = [F.lit("smith").alias("last"), F.when(F.col("id") % 100 == 7, F.lit("1990-01-07")).alias("birth"),
              F.when(F.col("id") % 1000 == 107, F.lit("kim")).alias("first"), F.lit("02110").alias("postal")]
    people = spark.range(30_000).select(F.col("id").alias("card"), *fields)
    probes = spark.range(3000).select(F.col("id").alias("member"), *fields)
    got = {}
    for r in match_people(people, probes.union(probes), "card", "member", 3).orderBy("rank").collect():
        got.setdefault(r.member, []).append((r.card, r.score))
    assert len(got) == 3000
    assert got[107] == [(107, 4), (1107, 4), (2107, 4)]
    assert got[7] == [(7, 3), (107, 3), (207, 3)]
    assert got[8] == [(0, 2), (1, 2), (2, 2)]


def test_polling_goes_on_from_its_stored_marks(spark, sf, tmp_path):
    first = claim_poll_changes(spark, sf, out_dir=str(tmp_path / "poll"))
    assert first.count() > 0
    assert claim_poll_changes(spark, sf, out_dir=str(tmp_path / "poll")).count() == 0

    folder = tmp_path / "later"
    newest = first.where("source = 'claims'").agg(F.max("modified_at")).first()[0]
    claims = spark.read.parquet(f"{sf}/claims.parquet")
    touched = claims.limit(3).withColumn("modified_at", F.lit(newest) + F.expr("INTERVAL 1 MICROSECOND"))
    claims.union(touched).write.parquet(str(folder / "claims.parquet"))
    spark.read.parquet(f"{sf}/members.parquet").write.parquet(str(folder / "members.parquet"))
    again = claim_poll_changes(spark, str(folder), out_dir=str(tmp_path / "poll")).collect()
    assert sorted(r.key for r in again) == sorted(r.claim_id for r in touched.collect()) and {r.source for r in again} == {"claims"}
