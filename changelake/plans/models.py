"""Staging models over the landed change logs and their declared checks.

``customers_raw`` is the flagship model: every landed customer change as six
flat strings, with the write time as local wall-clock time.  Its declared
checks (``unique`` and ``not_null`` on ``customer_id``) run as separate
queries over the materialized model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.operators.quality import check_not_null, check_unique, run_checks
from changelake.operators.transforms import filter_not_null, flatten_structs, stage_changes
from changelake.plans.common import MODEL_TZ
from changelake.session import shared_root
from changelake.sinks.tables import materialize_model, materialize_view
from changelake.sources.tables import read_source, table_path

CUSTOMERS_RAW_COLUMNS = ["customer_id", "customer_address", "customer_name"]
PRODUCTS_RAW_COLUMNS = ["product_id", "product_name", "product_price"]
ORDERS_RAW_COLUMNS = ["order_id", "product_id", "customer_id", "order_quantity"]

# Declared checks of the staging models: model -> column -> checks.
MODEL_CHECKS = {"customers_raw": {"customer_id": ["unique", "not_null"]}}


def models_root(spark: SparkSession) -> str:
    """Where model versions live: below the session's shared folder."""
    return f"{shared_root(spark)}/changelake/models"


def shop_sources(root: str) -> dict[tuple[str, str], str]:
    """The declared source ``the_shop`` resolved to the landed tables under ``root``."""
    return {("the_shop", t): table_path(root, f"landed_{t}") for t in ("customers", "products", "orders")}


def customers_raw(spark: SparkSession, root: str) -> DataFrame:
    """The customers staging model (not materialized)."""
    src = read_source(spark, "the_shop", "customers", shop_sources(root))
    return stage_changes(src, CUSTOMERS_RAW_COLUMNS, MODEL_TZ)


def stage_customer_changes(spark: SparkSession, root: str) -> DataFrame:
    """Materialize ``customers_raw`` as a table; the model's view then reads
    the new version, replacing what it showed before."""
    return materialize_model(customers_raw(spark, root), "customers_raw", models_root(spark))


def stage_product_changes(spark: SparkSession, root: str) -> DataFrame:
    """Materialize ``products_raw``: every landed product change, flat, price as float."""
    src = read_source(spark, "the_shop", "products", shop_sources(root))
    return materialize_model(stage_changes(src, PRODUCTS_RAW_COLUMNS, MODEL_TZ), "products_raw",
                             models_root(spark))


def stage_order_changes(spark: SparkSession, root: str) -> DataFrame:
    """Materialize ``orders_raw``: every landed order change, flat."""
    src = read_source(spark, "the_shop", "orders", shop_sources(root))
    return materialize_model(stage_changes(src, ORDERS_RAW_COLUMNS, MODEL_TZ), "orders_raw",
                             models_root(spark))


def staged_customers_with_key(spark: SparkSession, root: str) -> DataFrame:
    """The staging model with its optional filter on: rows with a null id dropped
    (blank ids are kept; only null is missing)."""
    return filter_not_null(customers_raw(spark, root), ["customer_id"])


def check_unique_customer_id(spark: SparkSession, root: str) -> DataFrame:
    """``unique`` on customers_raw.customer_id: each id on more than one row.

    The model keeps every change, so any customer with an update fails.
    """
    return check_unique(customers_raw(spark, root), "customer_id")


def check_not_null_customer_id(spark: SparkSession, root: str) -> DataFrame:
    """``not_null`` on customers_raw.customer_id: every row with a null id."""
    return check_not_null(customers_raw(spark, root), "customer_id")


def run_model_checks(spark: SparkSession, root: str) -> DataFrame:
    """Materialize customers_raw, then run each declared check as its own query."""
    model = stage_customer_changes(spark, root)
    return run_checks({"customers_raw": model}, MODEL_CHECKS)


def most_changed_customer(model: DataFrame) -> DataFrame:
    """One-row frame: the id with the most model rows, ties to the smallest id."""
    counts = model.where(F.col("customer_id").isNotNull()).groupBy("customer_id").count()
    return counts.orderBy(F.desc("count"), F.asc("customer_id")).limit(1).select("customer_id")


def customer_change_history(spark: SparkSession, root: str, customer_id: str | None = None) -> DataFrame:
    """A model on customers_raw (exposed as a view) keeping one customer's changes.

    Without ``customer_id`` the busiest customer is chosen; the choice is a
    one-row aggregate joined back, never a value pulled to the driver.
    """
    view = materialize_view(customers_raw(spark, root), "customers_raw")
    if customer_id is not None:
        history = view.where(F.col("customer_id") == F.lit(customer_id))
    else:
        history = view.join(most_changed_customer(view), "customer_id", "left_semi")
    return materialize_view(history, "customer_change_history")


def flatten_landed_customers(spark: SparkSession, root: str) -> DataFrame:
    """Landed customers with every cell field as its own ``<cell>_<field>`` column."""
    src = read_source(spark, "the_shop", "customers", shop_sources(root))
    return flatten_structs(src, "_")


# Reference SQL (DuckDB dialect, views named after the tables) stating what
# the staging model and its checks return; the tests compare the jobs with it.
CUSTOMERS_RAW_SQL = """
SELECT customer_id['value'] AS customer_id,
       customer_address['value'] AS customer_address,
       customer_name['value'] AS customer_name,
       __op AS source_operation,
       __table AS source_table,
       strftime(timezone('Europe/Stockholm', to_timestamp(__source_ts_ms // 1000)),
                '%Y-%m-%d %H:%M:%S') AS source_timestamp
FROM landed_customers
"""

UNIQUE_CUSTOMER_ID_SQL = f"""
SELECT customer_id, count(*) AS n_records
FROM ({CUSTOMERS_RAW_SQL}) AS customers_raw
WHERE customer_id IS NOT NULL
GROUP BY customer_id
HAVING count(*) > 1
"""

NOT_NULL_CUSTOMER_ID_SQL = f"""
SELECT * FROM ({CUSTOMERS_RAW_SQL}) AS customers_raw WHERE customer_id IS NULL
"""

CUSTOMERS_WITH_KEY_SQL = f"""
SELECT * FROM ({CUSTOMERS_RAW_SQL}) AS customers_raw WHERE customer_id IS NOT NULL
"""
