"""Jobs over the legacy framed-Avro topic and the schema registry export."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from changelake.operators import frames
from changelake.session import new_run_dir
from changelake.sinks.tables import materialize_table, sync_table
from changelake.sources.tables import read_table, spread

AVRO_TOPIC = "test_prefix.testdb.messages"
AVRO_SUBJECT = f"{AVRO_TOPIC}-value"


def _messages(spark: SparkSession, root: str) -> DataFrame:
    return spread(read_table(spark, root, "avro_messages"))


def _versions(spark: SparkSession, root: str) -> list[frames.Registered]:
    return frames.registered_versions(read_table(spark, root, "schema_versions"), AVRO_SUBJECT)


def parse_frames(spark: SparkSession, root: str) -> DataFrame:
    """Magic byte, schema id and payload length of each message, undecoded."""
    return frames.parse_frames(_messages(spark, root))


def latest_schema_per_subject(spark: SparkSession, root: str) -> DataFrame:
    """The newest registered version of every subject."""
    return frames.latest_schema(read_table(spark, root, "schema_versions"))


def _decoded(spark: SparkSession, root: str) -> tuple[DataFrame, list[frames.Registered]]:
    versions = _versions(spark, root)
    return frames.decode_framed(_messages(spark, root), versions), versions


def decode_avro_by_schema_id(spark: SparkSession, root: str) -> DataFrame:
    """Each valid message decoded with the schema its own frame names."""
    d, versions = _decoded(spark, root)
    ok = d.where(F.col("reason").isNull())
    return ok.select(*frames.IDENTITY, "schema_version", *frames.record_columns(versions))


def quarantine_bad_frames(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be decoded safely, with their first failure and raw bytes."""
    d, _ = _decoded(spark, root)
    bad = d.where(F.col("reason").isNotNull()).select(*frames.IDENTITY, "reason", F.col("value").alias("raw"))
    return materialize_table(bad, new_run_dir(spark, "quarantine_frames"))


def encode_framed_avro(spark: SparkSession, root: str) -> DataFrame:
    """Re-encode each valid message's record; equals the original bytes."""
    d, versions = _decoded(spark, root)
    ok = d.where(F.col("reason").isNull())
    value_out = frames.encode_records(F.col("__rec"), F.col("schema_id"), versions)
    return ok.select(*frames.IDENTITY, F.col("schema_id").cast("int").alias("schema_id"), value_out.alias("value_out"))


def messages_per_language(spark: SparkSession, root: str) -> DataFrame:
    """Valid messages and mean text length (code points) per language tag."""
    d = decode_avro_by_schema_id(spark, root)
    return d.groupBy("lang").agg(F.count(F.lit(1)).alias("messages"),
                                 F.avg(F.char_length("text")).alias("avg_text_chars"))


def _keyed(spark: SparkSession, root: str) -> DataFrame:
    m = _messages(spark, root).where(F.col("key").isNotNull())
    return m.select(*frames.IDENTITY, "key", "timestamp").distinct()


def top_senders(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most messages (ties by key bytes ascending)."""
    counts = _keyed(spark, root).groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    top = counts.orderBy(F.desc("messages"), F.asc("key")).limit(n)
    w = Window.orderBy(F.desc("messages"), F.asc("key"))
    # ``top`` holds at most n rows, so the unpartitioned rank window is tiny.
    return top.select(F.row_number().over(w).alias("rank"), F.col("key").cast("string").alias("sender"), "messages")


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar day of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def approx_distinct_senders_per_day(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct keys per UTC day of arrival (HyperLogLog++)."""
    m = _messages(spark, root).where(F.col("key").isNotNull())
    return m.groupBy(utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_senders"))


def declared_tables(schemas: DataFrame) -> dict[str, list[tuple[int, StructType]]]:
    """The versions of each registered value schema, in order, as table schemas."""
    fields = schemas.where(F.endswith("subject", F.lit("-value"))).select("subject", "version", "schema").distinct() \
        .select("subject", "version", frames.schema_fields(F.col("schema")).alias("fields"))
    tables: dict[str, list[tuple[int, StructType]]] = {}
    for r in fields.orderBy("subject", "version").collect():  # a registry holds few and short schemas
        tables.setdefault(r.subject, []).append(
            (r.version, StructType([StructField(f.name, frames.column_type(f.type)) for f in r.fields or []])))
    return tables


def sync_registered_tables(spark: SparkSession, root: str, database: str | None = None, location: str | None = None) -> DataFrame:
    """Create a catalog table for each registered value schema and widen it version by version; its columns.

    The tables go into ``database`` (by default a new one), with files below ``location``.
    """
    location = location or new_run_dir(spark, "registered")
    database = database or f"registered_{location.rsplit('/', 1)[-1]}"
    columns = []
    for subject, versions in declared_tables(read_table(spark, root, "schema_versions")).items():
        table = re.sub(r"\W+", "_", subject.removesuffix("-value"))
        added: dict[str, int] = {}
        for version, schema in versions:
            sync_table(spark, f"{database}.{table}", schema, f"{location}/{table}")
            added = {f.name: version for f in schema} | added
        columns += [(subject, k, f.name, f.dataType.simpleString(), added.get(f.name))
                    for k, f in enumerate(spark.table(f"{database}.{table}").schema, 1)]
    return spark.createDataFrame(columns, "subject string, position int, column_name string, column_type string, added_in_version int")


def schema_evolution_report(spark: SparkSession, root: str) -> DataFrame:
    """Added, removed and retyped fields of each version against the previous
    one of its subject, and whether old readers stay compatible."""
    s = read_table(spark, root, "schema_versions").select("subject", "version", "schema").distinct()
    fields = s.select("subject", "version", F.explode_outer(frames.schema_fields(F.col("schema"))).alias("f"))
    fields = fields.select("subject", "version", "f.name", "f.type", "f.has_default")
    w = Window.partitionBy("subject").orderBy("version")
    pairs = s.select("subject", "version", F.lag("version").over(w).alias("previous_version")) \
        .where(F.col("previous_version").isNotNull())
    new = pairs.join(fields, ["subject", "version"]).where(F.col("name").isNotNull())
    old = pairs.join(fields.withColumnRenamed("version", "previous_version"), ["subject", "previous_version"]) \
        .where(F.col("name").isNotNull())
    n = new.select("subject", "version", "previous_version", "name", F.col("type").alias("t_new"),
                   F.col("has_default").alias("d_new"))
    o = old.select("subject", "version", "previous_version", "name", F.col("type").alias("t_old"))
    j = n.join(o, ["subject", "version", "previous_version", "name"], "full")
    widen = F.lit(False)
    for a, b in frames.WIDENINGS:
        widen = widen | ((F.col("t_old") == F.lit(a)) & (F.col("t_new") == F.lit(b)))
    added = F.col("t_old").isNull() & F.col("t_new").isNotNull()
    removed = F.col("t_new").isNull() & F.col("t_old").isNotNull()
    retyped = F.col("t_new").isNotNull() & F.col("t_old").isNotNull() & (F.col("t_new") != F.col("t_old"))
    per = j.groupBy("subject", "version", "previous_version").agg(
        F.sort_array(F.collect_list(F.when(added, F.col("name")))).alias("added_fields"),
        F.sort_array(F.collect_list(F.when(removed, F.col("name")))).alias("removed_fields"),
        F.sort_array(F.collect_list(F.when(retyped, F.col("name")))).alias("retyped_fields"),
        F.bool_and(~removed & (~retyped | widen)).alias("__ok"),
        F.bool_and(~added | F.coalesce(F.col("d_new"), F.lit(False))
                   | ~F.col("t_new").isNotNull()).alias("__defaults"))
    avro = s.select("subject", "version", (F.get_json_object("schema", "$.type") == F.lit("record")).alias("__avro"))
    out = pairs.join(per, ["subject", "version", "previous_version"], "left").join(avro, ["subject", "version"])
    empty = F.array().cast("array<string>")
    return out.select(
        "subject", "version", "previous_version",
        F.coalesce("added_fields", empty).alias("added_fields"),
        F.coalesce("removed_fields", empty).alias("removed_fields"),
        F.coalesce("retyped_fields", empty).alias("retyped_fields"),
        (F.coalesce("__ok", F.lit(True)) & (~F.col("__avro") | F.coalesce("__defaults", F.lit(True))))
        .alias("compatible"))
