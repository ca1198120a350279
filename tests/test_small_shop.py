"""Jobs on a small made-up shop that holds what the given tables lack: null keys, late events, keys in two partitions."""

import json

import pytest

from changelake.plans import legacy, models, state, warehouse
from changelake.plans.common import SHOP_TABLES
from changelake.plans.state import current_customers
from tests.bruteforce import events_by_key
from tests.helpers import read_rows, rows_of

HOUR = 3_600_000
CELL = "struct<value:{},deletion_ts:bigint,set:boolean>"
TYPES = {"product_price": "float", "order_quantity": "bigint"}


def write_log(spark, root, table, events):
    """``events`` are (op, time, sequence, {column: value}); columns left out are not written."""
    key, columns = SHOP_TABLES[table]
    cells = [key, *columns]
    schema = ", ".join([*(f"{c} {CELL.format(TYPES.get(c, 'string'))}" for c in cells),
                        "__op string, __table string, __source_ts_ms bigint, __seq bigint"])
    rows = [(*((written[c], None, True) if c in written else None for c in cells), op, table, at, seq) for op, at, seq, written in events]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/landed_{table}.parquet")


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shop"))
    write_log(spark, root, "customers", [
        ("i", 0, 1, {"customer_id": "a", "customer_name": "Ann", "customer_address": "Old 1"}),
        ("u", 2 * HOUR, 2, {"customer_id": "a", "customer_name": "Anna"}),
        ("u", 1 * HOUR, 3, {"customer_id": "a", "customer_address": "Late 2"}),  # landed after a newer write
        ("i", 3 * HOUR, 4, {"customer_id": None, "customer_name": "Nobody"}),
        ("i", 1500, 5, {"customer_id": "b", "customer_name": "Bob"}),
        ("d", 4 * HOUR, 6, {"customer_id": "b"}),
        ("u", 3 * HOUR, 7, {"customer_id": "b", "customer_name": "Bobby"}),
        ("i", 5 * HOUR, 8, {"customer_id": "b", "customer_name": "Bo"})])
    write_log(spark, root, "products", [
        ("i", 0, 1, {"product_id": "p", "product_name": "Pen", "product_price": 2.0}),
        ("u", 2 * HOUR, 2, {"product_id": "p", "product_price": 3.0})])
    write_log(spark, root, "orders", [
        ("i", 1 * HOUR, 1, {"order_id": "1", "product_id": "p", "customer_id": "a", "order_quantity": 2}),
        ("i", 2 * HOUR, 2, {"order_id": "2", "product_id": "p", "customer_id": "zz", "order_quantity": 1}),
        ("i", 2 * HOUR, 3, {"order_id": "3", "product_id": "gone", "customer_id": "zz", "order_quantity": None}),
        ("i", 2 * HOUR, 4, {"order_id": "4", "product_id": None, "customer_id": None, "order_quantity": 5})])
    return root


def test_checks_report_null_and_repeated_keys(spark, shop):
    checks = {r.check_name: (r.failures, r.passed) for r in models.run_model_checks(spark, shop).collect()}
    assert checks == {"unique": (2, False), "not_null": (1, False)}
    assert [r.customer_name for r in models.check_not_null_customer_id(spark, shop).collect()] == ["Nobody"]
    assert models.staged_customers_with_key(spark, shop).count() == 7


def test_staging_models(spark, shop):
    assert sorted(map(tuple, models.stage_product_changes(spark, shop).collect()), key=str) == [
        ("p", "Pen", 2.0, "i", "products", "1970-01-01 01:00:00"), ("p", None, 3.0, "u", "products", "1970-01-01 03:00:00")]
    orders = {r.order_id: tuple(r)[1:] for r in models.stage_order_changes(spark, shop).collect()}
    assert orders["3"] == ("gone", "zz", None, "i", "orders", "1970-01-01 03:00:00") and len(orders) == 4


def test_late_events(spark, shop):
    assert sorted(map(tuple, state.late_events(spark, shop).collect())) == [
        (3, "a", HOUR, 2 * HOUR, HOUR), (7, "b", 3 * HOUR, 4 * HOUR, HOUR)]


def test_revenue_uses_the_price_of_the_time(spark, shop):
    assert {r.product_id: tuple(r)[1:] for r in state.revenue_by_product(spark, shop).collect()} == {
        "p": (2, 3, 2 * 2.0 + 1 * 3.0), "gone": (1, 0, None), None: (1, 5, None)}


def test_warehouse_reports_every_model(spark, shop):
    assert {r.model: tuple(r)[1:] for r in warehouse.build_shop_warehouse(spark, shop).collect()} == {
        "customers_raw": (8, 2, 1, None, False), "customers": (3, 0, 1, None, False),
        "products_raw": (2, 1, 0, None, False), "products": (1, 0, 0, None, True),
        "orders_raw": (4, 0, 0, None, True), "orders": (4, 0, 0, 3, False)}


def test_erasure(spark, shop, odd, tmp_path):
    erased = state.erase_deleted_customers(spark, shop)
    names = {r["__seq"]: r.customer_name and r.customer_name.value for r in erased.collect()}
    assert names == {1: "Ann", 2: "Anna", 3: None, 4: "Nobody", 5: None, 6: None, 7: None, 8: "Bo"}

    key, columns = SHOP_TABLES["customers"]
    state.erase_deleted_customers(spark, odd).write.parquet(f"{tmp_path}/landed_customers.parquet")
    want = {}
    for events in events_by_key(read_rows(odd, "landed_customers"), key).values():
        last = max((k for k, e in enumerate(events) if e["__op"] == "d"), default=-1)
        for k, e in enumerate(events):
            want[e["__seq"]] = [None if e[c] is None else None if k <= last else e[c]["value"] for c in columns]
    again = spark.read.parquet(f"{tmp_path}/landed_customers.parquet")
    assert {r["__seq"]: [r[c] and r[c]["value"] for c in columns] for r in again.collect()} == want
    assert rows_of(current_customers(spark, str(tmp_path))) == rows_of(current_customers(spark, odd))
    assert rows_of(state.erase_deleted_customers(spark, str(tmp_path))) == rows_of(again)


def test_latest_schema_goes_by_number(spark, tmp_path):
    rows = [("s", 2, 7, "two"), ("s", 10, 3, "ten"), ("s", 10, 3, "ten"), ("t", 1, 9, "one")]
    spark.createDataFrame(rows, "subject string, version int, schema_id int, schema string").write.parquet(f"{tmp_path}/schema_versions.parquet")
    assert sorted(map(tuple, legacy.latest_schema_per_subject(spark, str(tmp_path)).collect())) == [("s", 10, 3, "ten"), ("t", 1, 9, "one")]
