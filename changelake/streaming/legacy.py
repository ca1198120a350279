"""Landing of the legacy topic of framed Avro records, under the rules of the change topics.

Every valid message lands once, decoded with the schema that its frame names,
below ``<target_root>/messages``.  The registry is read anew for each
micro-batch, so the table gets a column as soon as a registered version declares
one.  Time fields land as wall-clock time of the sink's zone.  Messages that
can't be decoded go to ``<target_root>/_quarantine`` with their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampNTZType, TimestampType

from changelake.functions.time import convert_time_fields
from changelake.operators import frames
from changelake.sources.topics import read_topics
from changelake.streaming.common import FILES_PER_BATCH, read_batches, with_trigger, write_batch
from changelake.streaming.landing import QUARANTINE, SEEN
from changelake.streaming.seen import write_each_once

SINK_TZ = "+02:00"
MESSAGES = "messages"
SOURCE = [StructField("__partition", IntegerType()), StructField("__offset", LongType())]


def start_legacy_landing(spark: SparkSession, source_root: str, target_root: str, registry: Callable[[], Sequence[frames.Registered]],
                         tz: str = SINK_TZ, table: str = "avro_messages", available_now: bool = True, interval: str = "1 second",
                         max_files_per_trigger: int | None = FILES_PER_BATCH,
                         fmt: str = "parquet", options: dict[str, str] | None = None) -> StreamingQuery:
    """Start the landing stream; ``registry`` returns the versions that are registered when it is called."""
    messages = read_topics(spark, source_root, table, None, stream=True, fmt=fmt, options=options,
                           max_files_per_trigger=max_files_per_trigger)

    def per_batch(new: DataFrame, batch_id: int) -> None:
        versions = registry()
        decoded = frames.decode_each(new.where(F.col("value").isNotNull()), versions)
        source = [F.col("partition").alias("__partition"), F.col("offset").alias("__offset")]
        valid = decoded.where(F.col("reason").isNull()).select(*source, *frames.record_columns(versions))
        write_batch(convert_time_fields(valid, tz, as_text=False), f"{target_root}/{MESSAGES}", batch_id)
        bad = decoded.where(F.col("reason").isNotNull()).select(*frames.IDENTITY, "reason", F.col("value").alias("raw"))
        write_batch(bad, f"{target_root}/{QUARANTINE}", batch_id)

    writer = write_each_once(messages, per_batch, f"{target_root}/{SEEN}").option("checkpointLocation", f"{target_root}/_checkpoint")
    return with_trigger(writer, available_now, interval).start()


def read_legacy(spark: SparkSession, target_root: str, versions: Sequence[frames.Registered]) -> DataFrame:
    """The landed messages with the columns of all ``versions``; null where a message's version lacks one."""
    fields = [StructField(f.name, TimestampNTZType() if f.dataType == TimestampType() else f.dataType) for f in frames.reader_struct(versions)]
    return read_batches(spark, f"{target_root}/{MESSAGES}", schema=StructType(SOURCE + fields))
