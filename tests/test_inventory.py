"""Capture and merge: applying captured events to the older extract gives the newer."""

from collections import Counter

from changelake.operators.capture import capture_changes, merge_changes
from changelake.plans import inventory
from helpers import read_rows, rows_of

COLS = ["first_name", "last_name", "email"]


def test_capture_then_merge_gives_new(spark, odd):
    x = spark.read.parquet(f"{odd}/inv_customer_extracts.parquet").distinct()
    days = sorted({r["extract_day"] for r in read_rows(odd, "inv_customer_extracts")})
    old = x.where(x.extract_day == days[0]).select("id", *COLS)
    new = x.where(x.extract_day == days[-1]).select("id", *COLS)
    ev = capture_changes(old, new, ["id"], COLS)
    merged = merge_changes(old, ev, ["id"], COLS)
    assert rows_of(merged) == rows_of(new)
    assert rows_of(merge_changes(merged, ev, ["id"], COLS)) == rows_of(new)


def test_merge_job_equals_latest_extract(spark, odd):
    rows = read_rows(odd, "inv_customer_extracts")
    last = max(r["extract_day"] for r in rows)
    want = Counter(set((r["id"], r["first_name"], r["last_name"], r["email"]) for r in rows if r["extract_day"] == last))
    assert rows_of(inventory.merge_customer_extracts(spark, odd)) == want


def test_encoded_messages_decode_back(spark, odd):
    import json

    ev = {(r.extract_day, r.id): r for r in inventory.capture_customer_changes(spark, odd).collect()}
    for m in inventory.encode_json_changes(spark, odd).collect():
        e = ev[(m.extract_day, m.id)]
        v = json.loads(m.value)
        assert json.loads(m.key) == {"id": m.id}
        assert v["op"] == e.op and v["after"] == {"id": e.id, "first_name": e.first_name,
                                                  "last_name": e.last_name, "email": e.email}
        assert m.topic == "debezium.testdb.customers"
