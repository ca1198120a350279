"""Current state, whole-row variants and analyses of the shop change logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.functions.cells import cell_value, cell_written
from changelake.operators import history
from changelake.operators.quality import check_unique
from changelake.operators.state import (
    SEQ,
    TS,
    after_delete,
    apply_changes,
    current_state,
    state_as_of,
    lookup_as_of,
    state_summary,
    upsert_latest,
)
from changelake.plans.common import SHOP_TABLES, landed
from changelake.session import new_run_dir
from changelake.sinks.tables import materialize_table

AS_OF_DEFAULT_MS = 1_719_792_000_000  # 2024-07-01 00:00:00 UTC


def _state(spark: SparkSession, root: str, table: str) -> DataFrame:
    key, cols = SHOP_TABLES[table]
    return current_state(landed(spark, root, table), key, cols)


def current_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers as they stand now, rebuilt cell by cell and written to a new location."""
    return materialize_table(_state(spark, root, "customers"), new_run_dir(spark, "current_customers"))


def current_products(spark: SparkSession, root: str) -> DataFrame:
    """Products as they stand now, rebuilt cell by cell."""
    return _state(spark, root, "products")


def current_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders as they stand now, rebuilt cell by cell."""
    return _state(spark, root, "orders")


def customers_as_of(spark: SparkSession, root: str, as_of_ms: int = AS_OF_DEFAULT_MS) -> DataFrame:
    """Customers as they stood at ``as_of_ms``, from events written by then."""
    key, cols = SHOP_TABLES["customers"]
    return state_as_of(landed(spark, root, "customers"), key, as_of_ms, cols)


def product_price_as_of(spark: SparkSession, root: str, as_of_ms: int = AS_OF_DEFAULT_MS) -> DataFrame:
    """Products and their prices as they stood at ``as_of_ms``, from events written by then."""
    key, cols = SHOP_TABLES["products"]
    return state_as_of(landed(spark, root, "products"), key, as_of_ms, cols)


def upsert_latest_customers(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row upsert: each customer's newest event taken whole, deletes kept."""
    key, cols = SHOP_TABLES["customers"]
    return upsert_latest(landed(spark, root, "customers"), key, cols)


def apply_changes_customers(spark: SparkSession, root: str) -> DataFrame:
    """Whole-row change apply (merge by key) of the customer log."""
    key, cols = SHOP_TABLES["customers"]
    return apply_changes(landed(spark, root, "customers"), key, cols)


def whole_row_mismatch_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers where whole-row apply disagrees with the cell-level state.

    Both states come from one grouped pass: the cell-level summary plus each
    key's newest event taken whole.
    """
    key, cols = SHOP_TABLES["customers"]
    newest = F.max(F.struct(F.col(TS).alias("t"), F.col(SEQ).alias("s"), F.col("__op").alias("op"),
                            *[cell_value(c).alias(c) for c in cols]))
    summary = state_summary(landed(spark, root, "customers"), key, cols, extra={"__n": newest})
    cell_live = F.col("__del").isNull() | (F.col("__last") > F.col("__del"))
    a = F.when(cell_live, F.struct(*[after_delete(F.col(c), F.col("__del")).alias(c) for c in cols]))
    b = F.when(F.col("__n.op") != F.lit("d"), F.struct(*[F.col(f"__n.{c}").alias(c) for c in cols]))
    j = summary.select(key, a.alias("__a"), b.alias("__b"))
    diff = F.array_compact(F.array(*[
        F.when(~F.col(f"__a.{c}").eqNullSafe(F.col(f"__b.{c}")), F.lit(c)) for c in sorted(cols)]))
    both = F.col("__a").isNotNull() & F.col("__b").isNotNull()
    out = j.where(F.col("__a").isNotNull() | F.col("__b").isNotNull()).select(
        key, F.col("__a").isNotNull().alias("in_cell_state"), F.col("__b").isNotNull().alias("in_row_state"),
        F.when(both, diff).otherwise(F.array().cast("array<string>")).alias("differing_columns"))
    return out.where(~F.col("in_cell_state") | ~F.col("in_row_state") | (F.size("differing_columns") > 0))


def check_unique_current_customers(spark: SparkSession, root: str) -> DataFrame:
    """``unique`` on the rebuilt customers table; a correct rebuild returns nothing."""
    return check_unique(_state(spark, root, "customers"), "customer_id")


def customers_with_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current customers named (as a written customer cell) by at least one landed order."""
    orders = landed(spark, root, "orders")
    named = orders.where(cell_written("customer_id")).select(
        cell_value("customer_id").alias("customer_id")).distinct()
    return _state(spark, root, "customers").join(named, "customer_id", "left_semi")


def dangling_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current orders whose customer or product is missing or not live now.

    The live keys are written first.  Both sides of each join then have a
    shuffle of their own, so Spark can split the partition of a product that
    many orders name.
    """
    out = new_run_dir(spark, "live_keys")
    orders = _state(spark, root, "orders")
    cust = materialize_table(_state(spark, root, "customers").select(
        F.col("customer_id").alias("__c"), F.lit(True).alias("__hc")), f"{out}/customers")
    prod = materialize_table(_state(spark, root, "products").select(
        F.col("product_id").alias("__p"), F.lit(True).alias("__hp")), f"{out}/products")
    j = (orders.join(cust, orders["customer_id"] == cust["__c"], "left")
         .join(prod, orders["product_id"] == prod["__p"], "left"))
    out = j.select("order_id", "customer_id", "product_id",
                   F.col("__hc").isNull().alias("missing_customer"),
                   F.col("__hp").isNull().alias("missing_product"))
    return out.where(F.col("missing_customer") | F.col("missing_product"))


def _orders_with_times(spark: SparkSession, root: str) -> DataFrame:
    """Current orders plus ``order_ts_ms``, the first write time of each
    order, from the same grouped pass over the log."""
    key, cols = SHOP_TABLES["orders"]
    return current_state(landed(spark, root, "orders"), key, cols, extra={"order_ts_ms": F.min(TS)})


def enrich_orders_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each current order with its customer's name and product's price as they
    stood when the order was first written: one as-of scan over both logs.

    The current orders are written first, as the lookup reads them more than once."""
    orders = materialize_table(_orders_with_times(spark, root), new_run_dir(spark, "orders_with_times"))
    found = lookup_as_of(orders, "order_id", "order_ts_ms", [
        ("customers", landed(spark, root, "customers"), "customer_id", ["customer_name"], "customer_id"),
        ("products", landed(spark, root, "products"), "product_id", ["product_price"], "product_id"),
    ])
    return found.select("order_id", "order_ts_ms", "customer_id", "customer_name", "product_id",
                        F.col("product_price").alias("unit_price"), "order_quantity",
                        (F.col("order_quantity").cast("double") * F.col("product_price").cast("double"))
                        .alias("amount"))


def revenue_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Orders, quantity and as-of revenue per product (null product is its own group)."""
    e = enrich_orders_as_of(spark, root)
    return e.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("order_quantity"), F.lit(0)).cast("long").alias("total_quantity"),
        F.sum("amount").alias("revenue"))


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per current customer: current orders, total quantity, first and last order time."""
    orders = _orders_with_times(spark, root)
    per = orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_quantity").alias("total_quantity"),
        F.min("order_ts_ms").alias("first_order_ts_ms"), F.max("order_ts_ms").alias("last_order_ts_ms"))
    cust = _state(spark, root, "customers").select("customer_id")
    j = cust.join(per, "customer_id", "left")
    return j.select("customer_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    F.coalesce("total_quantity", F.lit(0)).cast("long").alias("total_quantity"),
                    "first_order_ts_ms", "last_order_ts_ms")


def churned_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose last change is a delete, with lifetime and event count."""
    return history.churned_keys(landed(spark, root, "customers"), "customer_id")


def price_change_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per product: price writes, lowest and highest written price, current price.

    Repeated events are dropped once (a balanced shuffle on whole rows); then
    one grouped pass yields the state summary and the price statistics, so
    the counts stay partial aggregates even for a hot product.
    """
    key = "product_id"
    log = landed(spark, root, "products").select(key, "product_price", "__op", TS, SEQ).distinct()
    written = cell_written("product_price")
    price = F.when(written, cell_value("product_price"))
    summary = state_summary(log, key, ["product_price"], extra={
        "price_writes": F.count_if(written), "min_price": F.min(price), "max_price": F.max(price)})
    live = F.col("__del").isNull() | (F.col("__last") > F.col("__del"))
    return summary.select(
        key, F.col("price_writes").cast("long").alias("price_writes"), "min_price", "max_price",
        F.when(live, after_delete(F.col("product_price"), F.col("__del"))).alias("current_price"))


def live_customers_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: changes written and customers live at the end of the day."""
    return history.live_keys_daily(landed(spark, root, "customers"), "customer_id").withColumnRenamed(
        "live_keys", "live_customers")


def late_events(spark: SparkSession, root: str) -> DataFrame:
    """Customer events that landed after a newer write to the same customer."""
    return history.late_events(landed(spark, root, "customers"), "customer_id")


def erase_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """The customers log rewritten at a new location, without names, addresses and emails from before a deletion."""
    key, columns = SHOP_TABLES["customers"]
    return materialize_table(history.erase_deleted(landed(spark, root, "customers"), key, columns), new_run_dir(spark, "erased_customers"))


def compact_change_logs(spark: SparkSession, root: str, cutoff_ms: int = AS_OF_DEFAULT_MS, out: str | None = None) -> DataFrame:
    """The three change logs rewritten below ``out`` without events that no table state from ``cutoff_ms`` on needs; the kept events."""
    out = out or new_run_dir(spark, "compacted_logs")
    kept = []
    for table, (key, columns) in SHOP_TABLES.items():
        log = materialize_table(history.compact_log(landed(spark, root, table), key, columns, cutoff_ms), f"{out}/landed_{table}.parquet")
        kept.append(log.select(F.lit(table).alias("target_table"), F.col(SEQ).alias("seq"), cell_value(key).alias("record_key"),
                               F.col("__op").alias("op"), F.col(TS).alias("source_ts_ms")))
    return reduce(DataFrame.unionByName, kept)


def change_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of customer edits separated by more than thirty minutes of quiet."""
    return history.change_sessions(landed(spark, root, "customers"), "customer_id", 1_800_000)


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history: every distinct live state of each customer with its validity."""
    key, cols = SHOP_TABLES["customers"]
    v = history.state_versions(landed(spark, root, "customers"), key, cols)
    return v.select(key, "version", *cols, "valid_from_ms", "valid_to_ms", "is_current")


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each price a product carried and the time range it held."""
    v = history.state_versions(landed(spark, root, "products"), "product_id", ["product_price"])
    return v.select("product_id", "version", "product_price", "valid_from_ms", "valid_to_ms")


# Reference SQL (DuckDB dialect) for the cell-level rebuild: positions are
# ranks of (time, sequence) per key; the last delete hides earlier writes and
# each column takes the newest written cell after it.
CURRENT_CUSTOMERS_SQL = """
WITH e AS (
  SELECT DISTINCT customer_id['value'] AS customer_id, __source_ts_ms AS t, __seq AS s, __op AS op,
         customer_name, customer_address, customer_email
  FROM landed_customers),
p AS (SELECT *, dense_rank() OVER (PARTITION BY customer_id ORDER BY t, s) AS pos FROM e),
d AS (SELECT customer_id, coalesce(max(pos) FILTER (WHERE op = 'd'), 0) AS dpos, max(pos) AS lpos
      FROM p GROUP BY customer_id)
SELECT p.customer_id,
  arg_max_null(p.customer_name['value'], p.pos) FILTER (
    WHERE p.customer_name IS NOT NULL AND coalesce(p.customer_name['set'], true) AND p.pos > d.dpos)
    AS customer_name,
  arg_max_null(p.customer_address['value'], p.pos) FILTER (
    WHERE p.customer_address IS NOT NULL AND coalesce(p.customer_address['set'], true) AND p.pos > d.dpos)
    AS customer_address,
  arg_max_null(p.customer_email['value'], p.pos) FILTER (
    WHERE p.customer_email IS NOT NULL AND coalesce(p.customer_email['set'], true) AND p.pos > d.dpos)
    AS customer_email
FROM p JOIN d ON p.customer_id = d.customer_id
WHERE d.lpos > d.dpos
GROUP BY p.customer_id
"""

UPSERT_LATEST_CUSTOMERS_SQL = """
SELECT customer_id['value'] AS customer_id, customer_name['value'] AS customer_name,
       customer_address['value'] AS customer_address, customer_email['value'] AS customer_email,
       __op AS op, __source_ts_ms AS source_ts_ms
FROM landed_customers
QUALIFY row_number() OVER (PARTITION BY customer_id['value'] ORDER BY __source_ts_ms DESC, __seq DESC) = 1
"""


def order_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of orders: every distinct live state of each order
    (product, customer, quantity corrections) with its validity range."""
    key, cols = SHOP_TABLES["orders"]
    v = history.state_versions(landed(spark, root, "orders"), key, cols)
    return v.select(key, "version", *cols, "valid_from_ms", "valid_to_ms", "is_current")
