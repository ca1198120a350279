"""Report jobs against plain-Python computations over the same tables."""

import json
from collections import Counter, defaultdict

import pytest

from bruteforce import current, events_by_key, written
import avro_bytes
from changelake.plans import inventory, legacy, state
from helpers import norm, read_rows, rows_of

CUST = ["customer_name", "customer_address", "customer_email"]
ORD = ["product_id", "customer_id", "order_quantity"]


@pytest.fixture(params=["sf001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def row_state(rows, key, cols):
    out = {}
    for k, evs in events_by_key(rows, key).items():
        last = evs[-1]
        if last["__op"] != "d":
            out[k] = {c: (last[c] or {}).get("value") for c in cols}
    return out


def test_whole_row_mismatch(spark, root):
    rows = read_rows(root, "landed_customers")
    a, b = current(rows, "customer_id", CUST), row_state(rows, "customer_id", CUST)
    want = Counter()
    for k in set(a) | set(b):
        if k in a and k in b:
            diff = tuple(c for c in sorted(CUST) if a[k][c] != b[k][c])
            if diff:
                want[(k, True, True, diff)] += 1
        else:
            want[(k, k in a, k in b, ())] += 1
    assert rows_of(state.whole_row_mismatch_customers(spark, root)) == want


def test_orders_against_customers(spark, root):
    cust = current(read_rows(root, "landed_customers"), "customer_id", CUST)
    prod = current(read_rows(root, "landed_products"), "product_id", ["product_price"])
    orows = read_rows(root, "landed_orders")
    orders = current(orows, "order_id", ORD)
    first = {}
    for r in orows:
        k = r["order_id"]["value"]
        first[k] = min(first.get(k, r["__source_ts_ms"]), r["__source_ts_ms"])
    dangling = Counter()
    for oid, o in orders.items():
        mc, mp = o["customer_id"] not in cust, o["product_id"] not in prod
        if mc or mp:
            dangling[(oid, o["customer_id"], o["product_id"], mc, mp)] += 1
    assert rows_of(state.dangling_orders(spark, root)) == dangling
    per = defaultdict(list)
    for oid, o in orders.items():
        per[o["customer_id"]].append((o["order_quantity"], first[oid]))
    summary = Counter()
    for k in cust:
        os_ = per.get(k, [])
        ts = [t for _, t in os_]
        summary[(k, len(os_), sum(q for q, _ in os_ if q is not None), min(ts) if ts else None,
                 max(ts) if ts else None)] += 1
    assert rows_of(state.customer_order_summary(spark, root)) == summary
    named = {r["customer_id"]["value"] for r in orows if written(r["customer_id"])}
    with_orders = Counter((k, *[v[c] for c in CUST]) for k, v in cust.items() if k in named)
    assert rows_of(state.customers_with_orders(spark, root)) == with_orders
    assert state.check_unique_current_customers(spark, root).count() == 0


def test_customer_extract_quality(spark, root):
    rows = read_rows(root, "inv_customer_extracts")
    by_day = defaultdict(list)
    for r in rows:
        by_day[r["extract_day"]].append(r)
    want = Counter()
    for day, rs in by_day.items():
        distinct = {tuple(sorted(r.items())) for r in rs}
        drs = [dict(t) for t in distinct]
        ids = {r["id"] for r in drs}
        nulls = {r["id"] for r in drs if r["email"] is None}
        unnorm = {r["id"] for r in drs if r["email"] is not None and r["email"] != r["email"].strip(" ").lower()}
        want[(day, len(rs), len(ids), len(rs) - len(drs), len(nulls), len(unnorm))] += 1
    assert rows_of(inventory.customer_extract_quality(spark, root)) == want


def _fields(text):
    s = json.loads(text)
    if s.get("type") == "record":
        return {f["name"]: (json.dumps(f["type"], separators=(",", ":")) if not isinstance(f["type"], str)
                            else f["type"], "default" in f) for f in s["fields"]}, True
    after = [f for f in s.get("fields", []) if f.get("field") == "after"]
    if after:
        return {c["field"]: ([x["type"] for x in c["fields"] if x["field"] == "value"][0], False)
                for c in after[0]["fields"]}, False
    return {f["field"]: (f["type"], False) for f in s.get("fields", [])}, False


def test_schema_evolution_report(spark, root):
    rows = {(r["subject"], r["version"]): r["schema"] for r in read_rows(root, "schema_versions")}
    subjects = defaultdict(list)
    for (s, v) in rows:
        subjects[s].append(v)
    want = Counter()
    for s, vs in subjects.items():
        vs.sort()
        for prev, v in zip(vs, vs[1:]):
            (new, avro), (old, _) = _fields(rows[(s, v)]), _fields(rows[(s, prev)])
            added = sorted(set(new) - set(old))
            removed = sorted(set(old) - set(new))
            retyped = sorted(n for n in set(new) & set(old) if new[n][0] != old[n][0])
            ok = not removed and all((old[n][0], new[n][0]) in {("int32", "int64"), ("int", "long")} for n in retyped)
            if avro:
                ok = ok and all(new[n][1] for n in added)
            want[(s, v, prev, tuple(added), tuple(removed), tuple(retyped), ok)] += 1
    assert rows_of(legacy.schema_evolution_report(spark, root)) == want


def test_messages_per_language(spark, root):
    versions = {r["schema_id"]: avro_bytes.parse_schema(r["schema"]) for r in read_rows(root, "schema_versions")
                if r["subject"] == legacy.AVRO_SUBJECT}
    msgs = {(r["topic"], r["partition"], r["offset"]): r for r in read_rows(root, "avro_messages")}
    groups = defaultdict(list)
    for r in msgs.values():
        v = r["value"]
        if v is None or len(v) < 5 or v[0] != 0 or int.from_bytes(v[1:5], "big") not in versions:
            continue
        rec = avro_bytes.try_decode(v[5:], versions[int.from_bytes(v[1:5], "big")])
        if rec is not None:
            groups[rec.get("lang")].append(len(rec["text"]))
    want = Counter((k, len(v), norm(sum(v) / len(v))) for k, v in groups.items())
    assert rows_of(legacy.messages_per_language(spark, root)) == want


def test_order_history(spark, root):
    from bruteforce import versions

    want = Counter(tuple(norm(x) for x in r) for r in versions(read_rows(root, "landed_orders"), "order_id", ORD))
    assert rows_of(state.order_history_scd2(spark, root)) == want
