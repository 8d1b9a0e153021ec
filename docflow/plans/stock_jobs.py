"""Product stock jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docflow.operators.updates import apply_orders
from docflow.plans.common import load, run_dir
from docflow.sources import sinks


def stock_order_apply(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Subtract all ordered quantities from product stock and write the products back.

    An order loaded twice counts once.  Unknown stock stays unknown; stock below zero is what is still owed.
    """
    orders = load(spark, folder, "product_orders").dropDuplicates(["order_id"])
    left = apply_orders(load(spark, folder, "products"), orders, "product_id", "quantity", stock_col="quantity")
    stored = spark.read.parquet(sinks.write_snapshot(left, f"{run_dir(spark, 'stock_orders', out_dir)}/products"))
    return stored.select("product_id", "name", "ordered", F.col("quantity").alias("stock"))


STOCK_ORDER_APPLY_SQL = """
WITH o AS (SELECT DISTINCT order_id, product_id, quantity FROM product_orders),
s AS (SELECT product_id, sum(quantity) AS ordered FROM o GROUP BY product_id)
SELECT p.product_id, p.name, CAST(coalesce(s.ordered, 0) AS BIGINT) AS ordered,
       CAST(p.quantity - coalesce(s.ordered, 0) AS BIGINT) AS stock
FROM products p LEFT JOIN s USING (product_id)
"""
