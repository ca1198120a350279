"""Seeded, partitioning-independent sampling and stand-in rows.

Keys get a dense index 0..N-1 without collecting them: each key falls in a
hash bucket, is numbered inside its bucket in key order, and is offset by the
sizes of the earlier buckets (a window over one row per bucket).  A draw is
then ``pmod(xxhash64(seed, draw), N)`` joined back on the index, so the same
seed gives the same rows however the input is partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changelake.functions.naming import seeded_uuid

INDEX_BUCKETS = 1024


def dense_index(keys: DataFrame, key: str, buckets: int = INDEX_BUCKETS) -> DataFrame:
    """Distinct non-null keys with a dense, order-stable index ``__idx``."""
    k = keys.select(key).where(F.col(key).isNotNull()).distinct()
    k = k.withColumn("__b", F.pmod(F.xxhash64(key), F.lit(buckets)))
    k = k.withColumn("__r", F.row_number().over(Window.partitionBy("__b").orderBy(key)) - 1)
    sizes = k.groupBy("__b").agg(F.count(F.lit(1)).alias("__n"))
    # One row per bucket: a bounded table, so the unpartitioned window is small.
    offsets = sizes.select("__b", (F.sum("__n").over(Window.orderBy("__b")) - F.col("__n")).alias("__off"))
    return k.join(offsets, "__b").select(key, (F.col("__off") + F.col("__r")).alias("__idx"))


def sample_keys(spark: SparkSession, keys: DataFrame, key: str, n: int, seed: int,
                salt: str = "draw") -> DataFrame:
    """``n`` draws (``draw`` 0..n-1) of keys, uniform with replacement."""
    idx = dense_index(keys, key)
    total = idx.agg(F.count(F.lit(1))).first()[0]
    if total == 0:
        return spark.createDataFrame([], f"draw long, key {keys.schema[key].dataType.simpleString()}")
    draws = spark.range(n).select(
        F.col("id").alias("draw"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), F.col("id")), F.lit(total)).alias("__idx"))
    return draws.join(idx, "__idx").select("draw", F.col(key).alias("key"))


def generate_orders(spark: SparkSession, customers: DataFrame, products: DataFrame, n: int, seed: int,
                    customer_key: str = "customer_id", product_key: str = "product_id") -> DataFrame:
    """Stand-in orders: a repeatable UUID, a customer and a product drawn
    uniformly from existing rows, and a quantity from 1 to 5."""
    c = sample_keys(spark, customers, customer_key, n, seed, "customer").withColumnRenamed("key", "customer_id")
    p = sample_keys(spark, products, product_key, n, seed, "product").withColumnRenamed("key", "product_id")
    rows = c.join(p, "draw")
    return rows.select(
        seeded_uuid(F.lit(seed), F.lit("order"), F.col("draw")).alias("order_id"),
        "product_id", "customer_id",
        (F.pmod(F.xxhash64(F.lit(seed), F.lit("quantity"), F.col("draw")), F.lit(5)) + 1).cast("int")
        .alias("order_quantity"))
