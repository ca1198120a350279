"""Seeded sampling and stand-in data drawn from the current shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changelake.operators import synthetic
from changelake.plans.state import current_products, _state


def sample_keys(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """``n`` current customer ids drawn uniformly with replacement, repeatably."""
    return synthetic.sample_keys(spark, _state(spark, root, "customers"), "customer_id", n, seed)


def generate_mock_orders(spark: SparkSession, root: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """``n`` stand-in orders whose customer and product exist in current state."""
    return synthetic.generate_orders(spark, _state(spark, root, "customers"), current_products(spark, root), n, seed)
