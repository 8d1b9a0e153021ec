"""Single customer view: parties founded by one system, people of other systems attached by name.

A party keeps every attached source row unchanged under ``sources.<system>`` and a
``change_history`` array with one entry per step, so provenance is never lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docflow.functions.scalar import bump_version


def match_sources(people: DataFrame, founder: str, others: Sequence[str], match_on: Sequence[str] = ("first_name", "last_name"),
                  id_col: str = "id", system: str = "system") -> DataFrame:
    """Assign each row of the other systems to a party.

    Candidates are founder rows with equal match keys; the smallest candidate id wins.
    Founder keys are aggregated per name first, so the join never forms all pairs of
    namesakes.  ``attached`` marks the smallest id per (party, system).
    """
    keys = list(match_on)
    parties = (people.filter(F.col(system) == founder).groupBy(*keys)
               .agg(F.min(id_col).alias("__cand")))
    rows = people.filter(F.col(system).isin(list(others)))
    j = rows.join(parties, keys, "left")
    j = (j.withColumn("matched", F.col("__cand").isNotNull())
         .withColumn("party_id", F.coalesce(F.col("__cand"), F.col(id_col))).drop("__cand"))
    first = j.groupBy("party_id", system).agg(F.min(id_col).alias("__first"))
    return (j.join(first, ["party_id", system])
            .withColumn("attached", F.col(id_col) == F.col("__first")).drop("__first"))


def fold_groups(row: Column, groups: Sequence[str], fields: Sequence[str]) -> Column:
    """Fold numbered column groups (``address1_type``, ``address2_type``...) into an array of structs.

    Groups whose fields are all null are left out.
    """
    items = [F.struct(*[row[f"{g}_{f}"].alias(f) for f in fields]) for g in groups]
    return F.filter(F.array(*items), lambda a: F.greatest(*[a[f].isNotNull() for f in fields])
                    if len(fields) > 1 else a[fields[0]].isNotNull())


def history_entry(step: str, system: Column | str | None = None, version: Column | str | None = None) -> Column:
    def lit(x):
        return x if isinstance(x, Column) else F.lit(x).cast("string")

    return F.struct(F.lit(step).alias("step"), lit(system).alias("system"), lit(version).alias("version"))


def build_parties(people: DataFrame, founder: str, others: Sequence[str], source_cols: Sequence[str],
                  match_on: Sequence[str] = ("first_name", "last_name"),
                  address_groups: Sequence[str] = ("address1", "address2"),
                  address_fields: Sequence[str] = ("type", "city")) -> DataFrame:
    """Parties with ``sources.<system>`` holding each attached raw row, and a change history.

    The founding row's numbered address columns are folded into an ``addresses`` array.
    Rows of other systems that match no founder found their own party.
    """
    systems = [founder, *others]
    raw = F.struct(*[F.col(c) for c in source_cols])
    founders = people.filter(F.col("system") == founder).select(
        F.col("id").alias("party_id"), "system", F.lit(True).alias("founding"), raw.alias("row"))
    m = match_sources(people, founder, others, match_on).filter(F.col("attached"))
    attached = m.select("party_id", "system", (~F.col("matched")).alias("founding"), raw.alias("row"))
    rows = founders.unionByName(attached)
    grouped = rows.groupBy("party_id").agg(
        *[F.first(F.when(F.col("system") == s, F.col("row")), ignorenulls=True).alias(s) for s in systems],
        F.sort_array(F.collect_set("system")).alias("systems"),
        F.min_by(F.col("row"), F.when(F.col("founding"), 0).otherwise(1)).alias("__founder"),
        F.sum(F.when(F.col("founding"), 0).otherwise(1)).alias("__attached"))
    history = F.concat(F.array(history_entry("found", F.col("__founder.system"), "1.0")),
                       F.transform(F.filter(F.array(*[F.struct(F.lit(s).alias("s"), F.col(s).isNotNull().alias("has"),
                                                               (F.col("__founder.system") == s).alias("is_founder"))
                                                      for s in others]),
                                            lambda x: x["has"] & ~x["is_founder"]),
                                   lambda x: history_entry("attach", x["s"], "1.0")))
    return grouped.select(
        "party_id", F.col("__founder.first_name").alias("first_name"), F.col("__founder.last_name").alias("last_name"),
        fold_groups(F.col("__founder"), address_groups, address_fields).alias("addresses") if address_groups else
        F.lit(None).alias("addresses"),
        "systems", F.struct(*[F.col(s) for s in systems]).alias("sources"),
        history.alias("change_history"))


def promote_fields(parties: DataFrame, source: str, fields: Sequence[str]) -> DataFrame:
    """Copy a source's fields to the root, bump the minor version and log the promotion."""
    src = F.col(f"sources.{source}")
    has = src.isNotNull()
    out = parties
    for f in fields:
        out = out.withColumn(f, F.when(has, src[f]).otherwise(F.col(f)) if f in parties.columns else
                             F.when(has, src[f]))
    return (out.withColumn("version", F.when(has, bump_version(F.col("version"))).otherwise(F.col("version")))
            .withColumn("changes", F.when(has, F.col("changes") + 1).otherwise(F.col("changes")))
            .withColumn("change_history", F.when(has, F.array_append("change_history", history_entry(
                "promote", source, F.col("version")))).otherwise(F.col("change_history"))))


def propagate_sources(parties: DataFrame, updates: DataFrame, system: str, mapping: dict[str, str],
                      key: str = "id", newer: str | None = None) -> DataFrame:
    """When an attached source row changes, store it, copy its mapped fields to the root and log it.

    ``updates`` holds one new version of each changed row of one system; ``mapping`` maps source field
    to root field.  Parties whose attached row is unchanged stay as they are, also where the version
    is not later by the ``newer`` column.
    """
    cur = F.col(f"sources.{system}")
    fields = parties.schema["sources"].dataType[system].dataType.names
    u = updates.select(F.col(key).alias("__uid"), F.struct(*[F.col(c) for c in fields]).alias("__new"))
    j = parties.join(u, cur[key] == F.col("__uid"), "left")
    differs = F.col("__new").isNotNull() & ~F.coalesce(F.to_json(F.col("__new")) == F.to_json(cur), F.lit(False))
    if newer:
        differs = differs & (F.col("__new")[newer] > cur[newer])
    out = j.withColumn("__changed", F.coalesce(differs, F.lit(False)))
    changed = F.col("__changed")
    for src_field, root in mapping.items():
        old = F.col(root) if root in parties.columns else F.lit(None)
        out = out.withColumn(root, F.when(changed, F.col("__new")[src_field]).otherwise(old))
    out = (out.withColumn("sources", F.when(changed, F.col("sources").withField(system, F.col("__new")))
                          .otherwise(F.col("sources")))
           .withColumn("changes", F.when(changed, F.col("changes") + 1).otherwise(F.col("changes")))
           .withColumn("change_history", F.when(changed, F.array_append("change_history", history_entry(
               "propagate", system, F.col("version")))).otherwise(F.col("change_history"))))
    return out.drop("__uid", "__new", "__changed")
