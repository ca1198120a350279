"""Reading tables: Parquet folders, catalog tables and literal seed rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def scan_table(spark: SparkSession, name: str, fmt: str | None = None) -> DataFrame:
    """All rows and columns of a catalog table, or of a path when ``fmt`` is given."""
    if fmt is None:
        return spark.table(name)
    return spark.read.format(fmt).load(name)


def read_source(spark: SparkSession, source: str, table: str,
                sources: dict[tuple[str, str], str] | None = None) -> DataFrame:
    """Resolve a declared model source to a table.

    ``sources`` maps ``(source, table)`` to a path or catalog name; without an
    entry the table is ``<source>.<table>`` in the default catalog.
    """
    target = (sources or {}).get((source, table), f"{source}.{table}")
    if "/" in target:
        return spark.read.parquet(target)
    return spark.table(target)


def seed_table(spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str) -> DataFrame:
    """A small literal table, as a seed file or CQL inserts would give."""
    return spark.createDataFrame(list(rows), schema=schema)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` below ``root``.

    A table is either a single file ``<name>.parquet`` inside ``root`` or a
    folder of that name; both are streamed through a glob filter on the
    folder, since a file stream cannot point at one file.
    """
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(root, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system Hadoop can reach."""
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def lookup_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys_df`` (primary-key lookup)."""
    return df.join(keys_df.select(*keys).distinct(), list(keys), "left_semi")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a scan that is coarser than the cluster's parallelism.

    Large inputs already split into many file partitions and pass through
    untouched; a few huge row groups (one task each) are spread before
    CPU-heavy per-row work such as JSON or Avro decoding.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
