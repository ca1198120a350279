"""Jobs over the inventory keyspace exports: snapshots, capture, merge, publish, checks."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.naming import topic_name
from changelake.functions.time import epoch_day_start_ms
from changelake.operators import capture
from changelake.session import new_run_dir
from changelake.sinks.tables import materialize_table, publish_changes
from changelake.sources.tables import read_table

SNAPSHOT_TS_MS = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC
PREFIX, KEYSPACE = "debezium", "testdb"
CUSTOMER_COLUMNS = ["first_name", "last_name", "email"]
PRODUCT_COLUMNS = ["name", "description", "weight"]


def snapshot_inventory_products(spark: SparkSession, root: str, snapshot_ts_ms: int = SNAPSHOT_TS_MS) -> DataFrame:
    """Every inventory product as an insert event, as a connector snapshot emits."""
    return capture.snapshot_to_changes(read_table(spark, root, "inv_products"), snapshot_ts_ms)


def _extracts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inv_customer_extracts")


def capture_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Insert/update/delete events between consecutive daily customer extracts."""
    ev = capture.capture_between_versions(_extracts(spark, root), "extract_day", ["id"], CUSTOMER_COLUMNS)
    return ev.select("extract_day", "id", "op", *CUSTOMER_COLUMNS, "changed_columns")


def merge_customer_extracts(spark: SparkSession, root: str) -> DataFrame:
    """Keep a customers table current by merging each day's events in order.

    Each merge reads only its own day and the one before.
    Each merged day is written to the shared folder, which cuts the plan's
    lineage; re-merging a day's events leaves the table unchanged.
    """
    extracts = _extracts(spark, root).select("extract_day", "id", *CUSTOMER_COLUMNS).distinct()
    days = [r[0] for r in extracts.select("extract_day").distinct().orderBy("extract_day").collect()]
    if not days:
        return spark.createDataFrame([], "id long, first_name string, last_name string, email string")
    base = new_run_dir(spark, "inventory_customers")
    table = materialize_table(extracts.where(F.col("extract_day") == F.lit(days[0])).drop("extract_day"),
                              f"{base}/day={days[0]}")
    on = lambda day: extracts.where(F.col("extract_day") == F.lit(day))
    for before, day in pairwise(days):
        changes = capture.capture_changes(on(before), on(day), ["id"], CUSTOMER_COLUMNS)
        table = materialize_table(capture.merge_changes(table, changes, ["id"], CUSTOMER_COLUMNS),
                                  f"{base}/day={day}")
    return table


def _customer_messages(spark: SparkSession, root: str) -> DataFrame:
    ev = capture_customer_changes(spark, root)
    source = {"keyspace": F.lit(KEYSPACE), "table": F.lit("customers"),
              "ts_ms": epoch_day_start_ms(F.col("extract_day"))}
    return capture.encode_json_changes(ev, ["id"], ["id", *CUSTOMER_COLUMNS],
                                       topic_name(PREFIX, KEYSPACE, "customers"), source)


def encode_json_changes(spark: SparkSession, root: str) -> DataFrame:
    """Captured customer events as JSON key/value messages on the table's topic."""
    return _customer_messages(spark, root).select("extract_day", "id", "topic", "key", "value")


def publish_inventory_changes(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot products and captured customer events, encoded as JSON and
    written to a folder partitioned by topic; messages written per topic."""
    snap = snapshot_inventory_products(spark, root)
    source = {"keyspace": F.lit(KEYSPACE), "table": F.lit("products"), "ts_ms": F.col("source_ts_ms")}
    products = capture.encode_json_changes(snap, ["id"], ["id", *PRODUCT_COLUMNS],
                                           topic_name(PREFIX, KEYSPACE, "products"), source)
    messages = (products.select("topic", "key", "value")
                .unionByName(_customer_messages(spark, root).select("topic", "key", "value")))
    out = new_run_dir(spark, "published")
    publish_changes(messages.select(F.col("key").cast("binary").alias("key"),
                                    F.col("value").cast("binary").alias("value"), "topic"), out)
    return spark.read.parquet(out).groupBy("topic").agg(F.count(F.lit(1)).alias("messages"))


def inventory_stock_report(spark: SparkSession, root: str) -> DataFrame:
    """Stock joined with products, flagging unknown products, missing stock rows and negatives."""
    p = read_table(spark, root, "inv_products").select("id", "name", "weight", F.lit(True).alias("__p"))
    s = read_table(spark, root, "inv_on_hand").select(F.col("product_id").alias("id"), "quantity",
                                                      F.lit(True).alias("__s"))
    j = p.join(s, "id", "full")
    status = (F.when(F.col("__p").isNull(), F.lit("unknown_product"))
              .when(F.col("__s").isNull(), F.lit("no_stock_row"))
              .when(F.col("quantity") < 0, F.lit("negative_quantity"))
              .otherwise(F.lit("ok")))
    return j.select("id", "name", "weight", "quantity",
                    (F.col("quantity").cast("double") * F.col("weight").cast("double")).alias("stock_weight"),
                    status.alias("status"))


def duplicate_inventory_names(spark: SparkSession, root: str) -> DataFrame:
    """``unique`` on inventory product names: names held by two or more ids."""
    p = read_table(spark, root, "inv_products").where(F.col("name").isNotNull())
    # Ids are unique in inv_products, so a plain count is the distinct count.
    g = p.groupBy("name").agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
    return g.where(F.col("n_ids") > 1).select("name", F.col("n_ids").cast("long").alias("n_ids"), "ids")


def customer_extract_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per extract day: rows, distinct ids, verbatim repeats, missing and unnormalized emails."""
    x = _extracts(spark, root)
    totals = x.groupBy("extract_day").agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = x.distinct()
    email = F.col("email")
    # Flags per (day, id) first (a balanced shuffle), then plain partial-aggregated
    # sums per day: a day holds every customer, so no distinct count funnels
    # one day's ids through one task.
    per_id = distinct_rows.groupBy("extract_day", "id").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.max(email.isNull().cast("int")).alias("__null"),
        F.max((email != F.lower(F.trim(email))).cast("int")).alias("__unnorm"))
    per_day = per_id.groupBy("extract_day").agg(
        F.sum("__rows").alias("__distinct_rows"),
        F.count(F.lit(1)).alias("distinct_ids"),
        F.sum("__null").alias("null_emails"),
        F.coalesce(F.sum("__unnorm"), F.lit(0)).alias("unnormalized_emails"))
    j = totals.join(per_day, "extract_day")
    return j.select("extract_day", F.col("rows").cast("long"), F.col("distinct_ids").cast("long"),
                    (F.col("rows") - F.col("__distinct_rows")).cast("long").alias("repeated_rows"),
                    F.col("null_emails").cast("long"), F.col("unnormalized_emails").cast("long"))


INVENTORY_STOCK_REPORT_SQL = """
SELECT coalesce(p.id, s.product_id) AS id, p.name, p.weight, s.quantity,
       CAST(s.quantity AS DOUBLE) * CAST(p.weight AS DOUBLE) AS stock_weight,
       CASE WHEN p.id IS NULL THEN 'unknown_product'
            WHEN s.product_id IS NULL THEN 'no_stock_row'
            WHEN s.quantity < 0 THEN 'negative_quantity'
            ELSE 'ok' END AS status
FROM inv_products p FULL OUTER JOIN inv_on_hand s ON p.id = s.product_id
"""

DUPLICATE_INVENTORY_NAMES_SQL = """
SELECT name, count(DISTINCT id) AS n_ids, list(DISTINCT id ORDER BY id) AS ids
FROM inv_products
WHERE name IS NOT NULL
GROUP BY name
HAVING count(DISTINCT id) > 1
"""
