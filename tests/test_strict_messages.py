"""Messages that only nearly hold one JSON object, and tables without the newest columns.  All messages are made up."""

from datetime import datetime

from changelake.operators.envelopes import decode_change_envelopes, quarantine_bad_messages, route_counts

GOOD = '{"payload": {"op": "i", "ts_ms": 2, "source": {"ts_ms": 1, "table": "customers"}, "after": {}}}'
KEY = '{"payload": {"customer_id": "a"}}'


def messages(spark, pairs):
    rows = [(k.encode(), v.encode(), "debezium.the_shop.customers", 0, n, datetime(2024, 1, 1)) for n, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_text_after_the_object_is_no_json(spark):
    df = messages(spark, [(KEY, GOOD), (KEY, GOOD + " junk"), (KEY, GOOD + GOOD), (KEY, f"{GOOD},{GOOD}"), (KEY, f" {GOOD}\n"), (KEY, "{}")])
    assert {r.offset: r.reason for r in quarantine_bad_messages(df).collect()} == {1: "not_json", 2: "not_json", 3: "not_json", 5: "missing_field"}
    assert {r.offset for r in decode_change_envelopes(df).where("not corrupt").collect()} == {0, 4}


def test_record_keys_are_strings(spark):
    keys = [KEY, '{"payload": {"n": 5}}', '{"payload": {"a": "x", "b": "y"}}', '{"payload": {"a\\"b" : "5"}}', "no json"]
    got = {r.offset: r.record_key for r in decode_change_envelopes(messages(spark, [(k, GOOD) for k in keys])).collect()}
    assert got == {0: "a", 1: None, 2: None, 3: "5", 4: None}


def test_routes_need_the_table_field(spark):
    other = GOOD.replace('"table": "customers"', '"keyspace": "k"')
    null = GOOD.replace('"customers"', "null")
    rows = route_counts(messages(spark, [(KEY, GOOD), (KEY, other), (KEY, null)])).collect()
    assert sorted((r.source_table or "", r.messages) for r in rows) == [("", 1), ("customers", 1)]
