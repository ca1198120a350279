"""Writing models and lake tables as Parquet folders or catalog tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType


def materialize_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a table at the new location ``path`` and return a
    reader over it, so later steps start from the written table instead of
    recomputing (and the lineage is cut).  Existing data is never replaced:
    writing to a location that exists is an error."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_model(df: DataFrame, name: str, root: str) -> DataFrame:
    """Rebuild model ``name``: write a new version below ``root/name`` and
    point the view ``name`` at it, replacing what readers saw before while
    earlier versions stay on storage untouched."""
    import uuid

    table = materialize_table(df, f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}")
    return materialize_view(table, name)


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a model as a view; Catalyst inlines it into every query."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def chain_models(df: DataFrame, *models: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Build models on models: ``chain_models(src, a, b) == b(a(src))``."""
    for m in models:
        df = df.transform(m)
    return df


def append_evolving(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Append rows to a Parquet table whose schema may grow; new columns read
    as null in older files (see :func:`read_evolving`)."""
    w = df.write.mode("append")
    if partition:
        w = w.partitionBy(partition)
    w.parquet(path)


def read_evolving(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read an evolving Parquet table with merged file schemas, or with an
    explicit (wider) schema when given."""
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def sync_table(spark: SparkSession, name: str, schema: StructType, location: str | None = None) -> bool:
    """Bring catalog table ``name`` up to a declared schema; returns whether anything changed.

    Creates the namespace and the table when absent, below ``location`` if given.
    Missing columns are added at the end and read as null in rows written before.
    Where the schema has a bigint, an int column of a table with a location
    becomes one too: the table is declared anew over its files, which are not
    rewritten.  Other differences of type are left, and no column is dropped.
    """
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.rsplit('.', 1)[0]}")
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=location, source="parquet", schema=schema)
        return True
    have = spark.table(name).schema
    known = {f.name.lower() for f in have}
    declared = {f.name.lower(): f.dataType for f in schema}
    missing = [f for f in schema if f.name.lower() not in known]
    wider = {f.name for f in have if f.dataType == IntegerType() and declared.get(f.name.lower()) == LongType()}
    if wider and location and spark.catalog.getTable(name).tableType == "EXTERNAL":
        fields = [StructField(f.name, LongType() if f.name in wider else f.dataType) for f in have] + missing
        spark.sql(f"DROP TABLE {name}")  # an external table keeps its files
        spark.catalog.createTable(name, path=location, source="parquet", schema=StructType(fields))
        return True
    if missing:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    return bool(missing)


def publish_changes(df: DataFrame, path: str, fmt: str = "parquet",
                    options: dict[str, str] | None = None) -> None:
    """Write encoded messages (``topic, key, value``) out by topic.

    With ``fmt="kafka"`` the rows go to the broker named in ``options``;
    offline they land in ``path`` partitioned by topic.
    """
    if fmt == "kafka":
        df.write.format("kafka").options(**(options or {})).save()
        return
    df.write.mode("append").partitionBy("topic").format(fmt).save(path)


def append_stream(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                  available_now: bool = False, interval: str = "1 second"):
    """Append a stream to a table folder with a checkpoint (exactly-once file sink)."""
    writer = (df.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def auto_create_table(df: DataFrame, name: str) -> None:
    """Append to catalog table ``name``, creating or widening it to hold the rows' columns.

    Columns that only the table has are null in the new rows.
    """
    sync_table(df.sparkSession, name, df.schema)
    given = {c.lower() for c in df.columns}
    df.select(*[(F.col(f"`{f.name}`") if f.name.lower() in given else F.lit(None).cast(f.dataType)).alias(f.name)
                for f in df.sparkSession.table(name).schema]).write.insertInto(name)
