"""Column functions, small known-answer logs and sampling properties."""

import pytest
from pyspark.sql import functions as F
from changelake.functions.time import format_epoch
from changelake.operators.state import apply_changes, current_state
from changelake.operators.synthetic import dense_index, sample_keys
from changelake.operators.transforms import flatten_structs


def test_format_epoch_edges(spark):
    cases = {1704067200999: "2024-01-01 01:00:00", 1711846799000: "2024-03-31 01:59:59",
             1711846800000: "2024-03-31 03:00:00", 1729989000000: "2024-10-27 02:30:00",
             1729992600000: "2024-10-27 02:30:00"}
    df = spark.createDataFrame([(k,) for k in cases], "ms long")
    got = {r.ms: r.s for r in df.select("ms", format_epoch(F.col("ms"), "Europe/Stockholm").alias("s")).collect()}
    assert got == cases


def test_flatten_rejects_collisions(spark):
    df = spark.createDataFrame([((1,), 2)], "a struct<b:int>, a_b int")
    with pytest.raises(ValueError):
        flatten_structs(df)


# A made-up log: '-' cells are unwritten, None inside a cell means written as null.
SMALL_LOG = [
    (1, 1000, "i", "A", "Ann", "1 Elm"), (2, 2000, "u", "A", "Anna", "-"),
    (3, 1000, "i", "B", "Bo", "2 Oak"), (4, 3000, "d", "B", "-", "-"),
    (5, 1000, "i", "C", "Cy", "3 Ash"), (6, 2000, "d", "C", "-", "-"), (7, 3000, "u", "C", "Cyd", "-"),
    (8, 1000, "i", "D", "Di", "4 Fir"), (9, 2000, "u", "D", "-", None),
    (10, 1000, "i", "E", "Ed", "5 Yew"), (11, 1000, "u", "E", "Eddy", "-"),
    (12, 1500, "u", "A", "Late", "-"), (2, 2000, "u", "A", "Anna", "-"),
]


def small_log(spark):
    def cell(v):
        return None if v == "-" else (v, None, True)

    rows = [((k, None, True), cell(n), cell(a), seq, ts, op, "customers") for seq, ts, op, k, n, a in SMALL_LOG]
    c = "struct<value:string,deletion_ts:bigint,set:boolean>"
    return spark.createDataFrame(rows, f"customer_id {c}, customer_name {c}, customer_address {c}, __seq long, "
                                       "__source_ts_ms long, __op string, __table string")


def test_small_log_cell_and_row_state(spark):
    log = small_log(spark)
    cols = ["customer_name", "customer_address"]
    cell = {r[0]: tuple(r[1:]) for r in current_state(log, "customer_id", cols).collect()}
    assert cell == {"A": ("Anna", "1 Elm"), "C": ("Cyd", None), "D": ("Di", None), "E": ("Eddy", "5 Yew")}
    row = {r[0]: tuple(r[1:]) for r in apply_changes(log, "customer_id", cols).collect()}
    assert row == {"A": ("Anna", None), "C": ("Cyd", None), "D": (None, None), "E": ("Eddy", None)}


def test_sampling_is_partitioning_independent(spark):
    keys = spark.range(500).select(F.format_string("k%05d", "id").alias("k"))
    a = sample_keys(spark, keys, "k", 300, 7).collect()
    b = sample_keys(spark, keys.repartition(13), "k", 300, 7).collect()
    assert sorted(a) == sorted(b) and len(a) == 300
    assert {r.key for r in a} <= {f"k{i:05d}" for i in range(500)}
    idx = sorted(r["__idx"] for r in dense_index(keys, "k").collect())
    assert idx == list(range(500))
    assert sample_keys(spark, keys.limit(0), "k", 10, 1).count() == 0


def test_decode_encode_avro_columns(spark):
    from changelake.operators.frames import decode_avro, encode_avro

    schema = '{"type":"record","name":"M","fields":[{"name":"id","type":"long"},{"name":"text","type":"string"}]}'
    df = spark.createDataFrame([(bytes.fromhex("000000002A02046869"),), (bytes.fromhex("0000"),)], "value binary")
    d = decode_avro(df, schema)
    assert [r.data and (r.data.id, r.data.text) for r in d.collect()] == [(1, "hi"), None]
    e = encode_avro(d.where("data is not null"), schema, 42, alias="out")
    assert [bytes(r.out) for r in e.collect()] == [bytes.fromhex("000000002A02046869")]


def test_generators_are_seeded(spark):
    from changelake.operators.synthetic import generate_orders

    customers = spark.range(50).selectExpr("concat('c', id) AS customer_id")
    products = spark.range(20).selectExpr("concat('p', id) AS product_id")
    orders = generate_orders(spark, customers, products, 200, 9).collect()
    again = generate_orders(spark, customers.repartition(7), products, 200, 9).collect()
    assert sorted(orders) == sorted(again)
    assert len(orders) == 200 and len({o.order_id for o in orders}) == 200
    assert {o.customer_id for o in orders} <= {f"c{i}" for i in range(50)}
    assert all(1 <= o.order_quantity <= 5 for o in orders)


def test_shared_root_fallbacks():
    from changelake import session

    class Conf:
        def __init__(self, value):
            self.value = value

        def get(self, key, default=None):
            return self.value if key == "spark.checkpoint.dir" else default

    class Context:
        def __init__(self, master, checkpoint=None):
            self.master, self.applicationId, self._cp = master, f"app-{master}", checkpoint

        def getConf(self):
            return Conf(None)

        def getCheckpointDir(self):
            return self._cp

    class Session:
        def __init__(self, value, master="local[2]", checkpoint=None):
            self.conf = Conf(value)
            self.sparkContext = Context(master, checkpoint)

    assert session.shared_root(Session("/shared/cp/")) == "/shared/cp"
    assert session.shared_root(Session(None, checkpoint="hdfs:///cp/x")) == "hdfs:///cp/x"
    local = session.shared_root(Session(None))
    assert local == session.shared_root(Session(None))
    with pytest.raises(RuntimeError):
        session.shared_root(Session(None, master="yarn"))
