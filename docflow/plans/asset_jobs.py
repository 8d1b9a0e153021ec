"""Asset jobs: geo search, unassigned assets, parent-path matching and bulk moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.operators.query import any_equals, elem_match, geo_near, near_pairs
from docflow.operators.updates import update_where
from docflow.plans.common import load, run_dir, ts
from docflow.sources import sinks


def asset_geo_near(spark: SparkSession, folder: str, lon: float = -87.6298, lat: float = 41.8781,
                   max_m: float = 500.0) -> DataFrame:
    """Assets within ``max_m`` metres of a point, nearest first, with great-circle distance."""
    a = load(spark, folder, "assets").select("asset_id", "customer_id", F.col("location.coordinates").alias("xy"))
    return (geo_near(a, "xy", (lon, lat), max_m)
            .select("asset_id", "customer_id", "distance_m")
            .orderBy("distance_m", "asset_id"))


def asset_neighbours(spark: SparkSession, folder: str, max_m: float = 16_000.0) -> DataFrame:
    """Every asset's neighbours within ``max_m`` metres, nearest first."""
    a = load(spark, folder, "assets").select("asset_id", F.col("location.coordinates").alias("xy"))
    return near_pairs(a, "asset_id", "xy", max_m).select("asset_id", F.col("neighbour").alias("neighbour_id"), "rank", "distance_m")


def asset_unassigned(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the assets with no location: count and sorted ids."""
    a = load(spark, folder, "assets").filter(F.col("location_id").isNull())
    return a.groupBy("customer_id").agg(F.count(F.lit(1)).alias("unassigned"),
                                        F.sort_array(F.collect_list("asset_id")).alias("asset_ids"))


def asset_parent_elem_match(spark: SparkSession, folder: str, rtype: str = "floor", value: str = "3") -> DataFrame:
    """Assets with one parent element meeting both conditions."""
    a = load(spark, folder, "assets")
    return (a.filter(elem_match("parents", lambda p: (p["rtype"] == rtype) & (p["value"] == value)))
            .select("asset_id", "customer_id"))


def asset_parent_any_match(spark: SparkSession, folder: str, rtype: str = "floor", value: str = "floor") -> DataFrame:
    """Assets where some element has the type and some element, maybe another, has the value."""
    a = load(spark, folder, "assets")
    same = elem_match("parents", lambda p: (p["rtype"] == rtype) & (p["value"] == value))
    return (a.filter(any_equals("parents", "rtype", rtype) & any_equals("parents", "value", value))
            .select("asset_id", "customer_id", same.alias("same_element")))


def move_floor(assets: DataFrame, from_floor: str, to_floor: str, as_of) -> DataFrame:
    """Every parent element that is floor ``from_floor`` becomes ``to_floor``; touched assets get ``updated_at``."""
    on_floor = elem_match("parents", lambda p: (p["rtype"] == "floor") & (p["value"] == from_floor))
    moved = F.transform("parents", lambda p: F.when((p["rtype"] == "floor") & (p["value"] == from_floor),
                                                    p.withField("value", F.lit(to_floor))).otherwise(p))
    return update_where(assets, on_floor, set={"parents": moved, "updated_at": as_of})


def asset_floor_move(spark: SparkSession, folder: str, from_floor: str = "3", to_floor: str = "4",
                     as_of: str = "2024-06-14T00:00:00Z", out_dir: str | None = None) -> DataFrame:
    """Move every asset on one floor to another, stamp the change and write the assets table back."""
    out = move_floor(load(spark, folder, "assets"), from_floor, to_floor, ts(as_of))
    snap = sinks.write_snapshot(out, f"{run_dir(spark, 'asset_floor_move', out_dir)}/assets")
    return spark.read.parquet(snap).select("asset_id", "parents", "updated_at")


ASSET_UNASSIGNED_SQL = """
SELECT customer_id, count(*) AS unassigned, list_sort(list(asset_id)) AS asset_ids
FROM assets WHERE location_id IS NULL GROUP BY customer_id
"""

ASSET_PARENT_ELEM_MATCH_SQL = """
SELECT asset_id, customer_id FROM assets
WHERE len(list_filter(parents, lambda p: p.rtype = 'floor' AND p.value = '3')) > 0
"""

ASSET_GEO_NEAR_SQL = """
WITH p AS (
  SELECT asset_id, customer_id, location.coordinates[1] AS lon, location.coordinates[2] AS lat FROM assets
  WHERE len(location.coordinates) = 2 AND location.coordinates[1] IS NOT NULL AND location.coordinates[2] IS NOT NULL
), d AS (
  SELECT asset_id, customer_id,
         2 * 6378100.0 * asin(sqrt(least(1.0,
           pow(sin((radians(lat) - radians(41.8781)) / 2), 2)
           + cos(radians(41.8781)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(-87.6298)) / 2), 2)))) AS distance_m
  FROM p
)
SELECT asset_id, customer_id, distance_m FROM d WHERE distance_m <= 500
"""

ASSET_PARENT_ANY_MATCH_SQL = """
SELECT asset_id, customer_id, len(list_filter(parents, lambda p: p.rtype = 'floor' AND p.value = 'floor')) > 0 AS same_element
FROM assets
WHERE len(list_filter(parents, lambda p: p.rtype = 'floor')) > 0 AND len(list_filter(parents, lambda p: p.value = 'floor')) > 0
"""

ASSET_FLOOR_MOVE_SQL = """
SELECT asset_id,
       list_transform(parents, lambda p: CASE WHEN p.rtype = 'floor' AND p.value = '3'
                                              THEN struct_pack(rtype := p.rtype, value := '4') ELSE p END) AS parents,
       CASE WHEN len(list_filter(parents, lambda p: p.rtype = 'floor' AND p.value = '3')) > 0
            THEN TIMESTAMPTZ '2024-06-14 00:00:00+00' ELSE updated_at END AS updated_at
FROM assets
"""
