"""Approximate aggregates within their bounds, inventory capture, and sampling on real tables."""

import json
from collections import Counter, defaultdict

import pytest

from changelake.plans import inventory, legacy, models, synthetic
from helpers import read_rows, rows_of


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_approx_senders_per_day(spark, root):
    from datetime import timezone

    senders = defaultdict(set)
    for r in read_rows(root, "avro_messages"):
        if r["key"] is not None:
            senders[r["timestamp"].astimezone(timezone.utc).date()].add(r["key"])
    got = {r.day: r.approx_senders for r in legacy.approx_distinct_senders_per_day(spark, root).collect()}
    assert set(got) == set(senders)
    for d, ks in senders.items():
        assert abs(got[d] - len(ks)) <= 0.05 * len(ks)


def test_customer_change_history_default(spark, root):
    staged = Counter(r[0] for r in models.customers_raw(spark, root).collect() if r[0] is not None)
    busiest = sorted(staged.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    got = models.customer_change_history(spark, root).collect()
    assert {r.customer_id for r in got} == {busiest} and len(got) == staged[busiest]
    assert models.customer_change_history(spark, root, "never-seen").count() == 0


def test_capture_customer_changes(spark, root):
    by_day = defaultdict(dict)
    for r in read_rows(root, "inv_customer_extracts"):
        by_day[r["extract_day"]][r["id"]] = (r["first_name"], r["last_name"], r["email"])
    days = sorted(by_day)
    want = Counter()
    names = ["first_name", "last_name", "email"]
    for old_day, day in zip(days, days[1:]):
        old, new = by_day[old_day], by_day[day]
        for i in set(old) | set(new):
            if i not in old:
                want[(day, i, "i", *new[i], ())] += 1
            elif i not in new:
                want[(day, i, "d", None, None, None, ())] += 1
            elif old[i] != new[i]:
                changed = tuple(sorted(n for n, a, b in zip(names, old[i], new[i]) if a != b))
                want[(day, i, "u", *new[i], changed)] += 1
    assert rows_of(inventory.capture_customer_changes(spark, root)) == want


def test_snapshot_and_publish(spark, root):
    products = read_rows(root, "inv_products")
    snap = inventory.snapshot_inventory_products(spark, root).collect()
    assert len(snap) == len(products)
    assert all(r.op == "i" and r.snapshot and r.source_ts_ms == inventory.SNAPSHOT_TS_MS for r in snap)
    events = inventory.capture_customer_changes(spark, root).count()
    got = {r.topic: r.messages for r in inventory.publish_inventory_changes(spark, root).collect()}
    assert got == {"debezium.testdb.products": len(products), "debezium.testdb.customers": events} or (
        events == 0 and got == {"debezium.testdb.products": len(products)})


def test_sampling_on_current_tables(spark, root):
    from changelake.plans.state import _state

    ids = {r.customer_id for r in _state(spark, root, "customers").collect()}
    draws = synthetic.sample_keys(spark, root, n=500, seed=3).collect()
    assert len(draws) == 500 and sorted(r.draw for r in draws) == list(range(500))
    assert {r.key for r in draws} <= ids
    assert sorted(synthetic.sample_keys(spark, root, n=500, seed=3).collect()) == sorted(draws)
    orders = synthetic.generate_mock_orders(spark, root, n=300, seed=5).collect()
    products = {r.product_id for r in _state(spark, root, "products").collect()}
    assert len(orders) == 300 and len({o.order_id for o in orders}) == 300
    assert all(o.customer_id in ids and o.product_id in products and 1 <= o.order_quantity <= 5 for o in orders)
    assert all(o.order_id == o.order_id.lower() and len(o.order_id) == 36 for o in orders)
