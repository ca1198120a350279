"""Shared settings of the shop jobs: table names, keys, columns, time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.sources.tables import read_table

# Local time zone in which the staging models show write times.
MODEL_TZ = "Europe/Stockholm"

# Landed change logs: table -> (key cell, other cells in landed order).
SHOP_TABLES = {
    "customers": ("customer_id", ["customer_name", "customer_address", "customer_email"]),
    "products": ("product_id", ["product_name", "product_price"]),
    "orders": ("order_id", ["product_id", "customer_id", "order_quantity"]),
}


def landed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The landed change log of a shop table."""
    return read_table(spark, root, f"landed_{table}")
