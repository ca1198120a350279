"""Stored tables: writes by key, versions, refreshes."""

import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from changelake.operators.state import delete_keys, insert_rows
from changelake.plans import state, writes
from changelake.plans.common import SHOP_TABLES, landed
from changelake.sinks.stored import StoredTable
from tests.bruteforce import events_by_key, replay
from tests.helpers import read_rows, rows_of


@pytest.fixture
def stored(spark, tmp_path):
    table = StoredTable.create(spark, str(tmp_path / "items"), spark.range(0).select("id", F.lit("").alias("name")).schema, ["id"], buckets=16)
    table.replace(spark.range(200).select("id", F.concat(F.lit("n"), "id").alias("name")))
    return table


def test_a_write_touches_only_the_buckets_of_its_keys(spark, stored):
    rows = spark.createDataFrame([(3, "three"), (1000, "new")], "id long, name string")
    before = stored._contents(stored.version())["folders"]
    touched = stored.write_keys(rows, lambda old: insert_rows(old, rows, ["id"]))
    after = stored._contents(stored.version())["folders"]
    assert 1 <= len(touched) <= 2
    assert {b for b in after if after[b] != before.get(b)} == set(map(str, touched))
    assert dict(stored.read().collect()) == {k: f"n{k}" for k in range(200)} | {3: "three", 1000: "new"}
    stored.write_keys(rows, lambda old: delete_keys(old, rows, ["id"]))
    assert stored.read().count() == 199


def test_readers_keep_their_version(spark, stored):
    version, old = stored.version(), stored.read()
    stored.truncate()
    assert old.count() == 200 and stored.read(version).count() == 200
    other = StoredTable(spark.newSession(), stored.root).read()
    assert other.count() == 0 and other.columns == ["id", "name"]
    assert StoredTable.create(spark, stored.root, other.schema).version() == version + 1


def test_a_failed_or_overtaken_write_changes_nothing(spark, stored):
    rows, version = spark.createDataFrame([(1, "x")], "id long, name string"), stored.version()
    fail = F.udf(lambda i: 1 // 0, "long")
    with pytest.raises(Exception, match="division"):
        stored.write_keys(rows, lambda old: old.withColumn("id", fail("id")))
    assert stored.version() == version

    def overtaken(old):
        StoredTable(spark, stored.root).truncate()
        return old
    with pytest.raises(FileExistsError):
        stored.write_keys(rows, overtaken)
    assert stored.read().count() == 0


def effects(root):
    found = Counter()
    for table, (key, columns) in SHOP_TABLES.items():
        for events in events_by_key(read_rows(root, f"landed_{table}"), key).values():
            before = (False, None)
            for event, (live, values) in zip(events, replay(events, columns)):
                after = (live, values if live else None)
                effect = "none" if after == before else "deleted" if not live else "changed" if before[0] else "created"
                found[table, event["__op"], effect] += 1
                before = after
    return found


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_replay_reports_each_event_once(spark, odd, sf001, folder):
    root = odd if folder == "odd" else sf001
    report = writes.replay_shop_writes(spark, root).collect()
    assert {tuple(r)[:3]: r.events for r in report} == effects(root)
    totals = defaultdict(int)
    for r in report:
        totals[r.target_table] += r.events * {"created": 1, "deleted": -1}.get(r.effect, 0)
    assert totals["customers"] == state.current_customers(spark, root).count()


@pytest.mark.parametrize("table", SHOP_TABLES)
def test_replayed_tables_equal_current_state(spark, odd, tmp_path, table):
    key, columns = SHOP_TABLES[table]
    found = writes.replay_log(landed(spark, odd, table), key, columns, f"{tmp_path}/{uuid.uuid4().hex}", batches=5)
    assert rows_of(found.read()) == rows_of(getattr(state, f"current_{table}")(spark, odd))


def test_inventory_refresh(spark, odd):
    days = defaultdict(set)
    for r in read_rows(odd, "inv_customer_extracts"):
        days[r["extract_day"]].add((r["id"], r["first_name"], r["last_name"], r["email"]))
    whole = {"products": len(read_rows(odd, "inv_products")), "products_on_hand": len(read_rows(odd, "inv_on_hand"))}
    want, before = set(), Counter()
    for day in sorted(days):
        for name, n in {"customers": len(days[day]), **whole}.items():
            want.add((day, name, before[name], n))
            before[name] = n
    assert set(map(tuple, writes.refresh_inventory_tables(spark, odd).collect())) == want
